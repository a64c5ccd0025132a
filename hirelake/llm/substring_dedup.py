"""Exact substring deduplication using prefix doubling.

A window of words can only be duplicated if both of its halves are. The first level compares all
short windows. Each later level doubles the window length and considers only windows whose halves
were duplicates at the previous level, until the target length is reached or no candidates remain.

Intermediate levels compare short fingerprints, since a collision only adds an extra candidate. The
final level compares 96 bits within buckets whose count scales with the corpus, so the probability
of any false match in 100 TB of text is below one in a billion.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import IntegralType

from hirelake.llm.arrays import factorize_rows, min_per_label, lengths_to_offsets
from hirelake.llm.batches import Columns, select_id_and_text, schema_with_doc_id
from hirelake.llm.chunks import Chunks, Request, plan_buckets, store_chunks
from hirelake.llm.parcels import Keys
from hirelake.llm.words import Words, join_runs, split_words, window_hashes
from hirelake.operators.frames import union_all
from hirelake.sources.files import Location
from hirelake.sources.scratch import materialize, new_scratch_path

_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    min_window: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected in the
    original input, before any removal. Doubling starts at ``min_window`` words, which only affects
    performance.

    Returns one row per input row: ``doc_id``, ``text`` (the remaining words joined by single
    spaces), ``n_words``, ``n_removed``, and ``removed`` (zero-based, end-exclusive word ranges).
    Null text has no words, and long texts are never truncated. Ids must be integers; null ids sort
    last, and rows with the same id are not deduplicated against each other. Other columns are
    ignored, and empty input returns no rows.
    """
    if min(window, min_window) < 1:
        raise ValueError("a window holds at least one word")
    chunks, scratch_dir = _stage_documents(docs, id_col, text_col)
    lengths = [
        *takewhile(lambda length: length < window, _doubling_lengths(min_window)),
        window,
    ]
    repeats = dict(
        _find_repeats_by_length(chunks, scratch_dir, lengths, decide_from=window)
    )
    remove_words = partial(_remove_repeated_words, length=window)
    return chunks.visit(
        remove_words,
        schema_with_doc_id(chunks.rows, _RESULT_SCHEMA),
        repeats.get(window),
    )


def longest_repeats(
    docs: DataFrame, min_window: int = 8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Estimate the length of each document's longest repeated passage, to help choose a window.

    Doubles the window until no candidates remain. Returns ``doc_id`` and ``repeat_length`` per
    input row: the largest length ``min_window * 2**k`` at which one of its windows also occurs at
    another position in the corpus, or 0. Edge cases are handled as in ``remove_repeated_passages``.
    """
    if min_window < 1:
        raise ValueError("a window holds at least one word")
    chunks, scratch_dir = _stage_documents(docs, id_col, text_col)
    length_dfs = [
        chunks.rows.select("row", "doc_id", lit(0).cast("long").alias("length"))
    ]
    for length, repeats in _find_repeats_by_length(
        chunks, scratch_dir, _doubling_lengths(min_window), decide_from=min_window
    ):
        matched_df = chunks.visit(_rows_with_repeats, "row long", repeats)
        length_dfs.append(matched_df.withColumn("length", lit(length)))
    aggregations = F.max("doc_id").alias("doc_id"), F.max("length").alias(
        "repeat_length"
    )
    return union_all(length_dfs).groupBy("row").agg(*aggregations).drop("row")


def _stage_documents(
    docs: DataFrame, id_col: str, text_col: str
) -> tuple[Chunks, Location]:
    texts = select_id_and_text(docs, id_col, text_col)
    if not isinstance(texts.schema["doc_id"].dataType, IntegralType):
        raise TypeError(f"{id_col} must be an integer column")
    scratch_dir = Location(
        docs.sparkSession, new_scratch_path(docs.sparkSession, "passages")
    )
    return store_chunks(texts, scratch_dir), scratch_dir


def _doubling_lengths(min_window: int) -> Iterator[int]:
    return (min_window << level for level in count())


def _find_repeats_by_length(
    chunks: Chunks, scratch_dir: Location, lengths: Iterable[int], decide_from: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each length with the replies listing its duplicate windows, until none are found."""
    buckets = plan_buckets(scratch_dir.spark, chunks.size)
    half = 0
    repeats = None
    for length in lengths:
        emit_candidates = partial(
            _emit_candidate_windows,
            half=half,
            length=length,
            decides=length >= decide_from,
        )
        repeats = materialize(
            chunks.answer(
                chunks.ask(emit_candidates, buckets, repeats), _match_windows
            ),
            scratch_dir,
        )
        if repeats.isEmpty():
            return
        yield length, repeats
        half = length


def _emit_candidate_windows(
    chunk: pa.RecordBatch, replies: Keys, half: int, length: int, decides: bool
) -> Request:
    """Route each distinct candidate window to its bucket and record duplicates within the chunk."""
    words = split_words(chunk["text"])
    is_candidate = words.begins_window(length)
    if half:
        half_repeated = _repeat_flags(words, replies)[0]
        step = length - half
        is_candidate[:-step] &= half_repeated[:-step] & half_repeated[step:]
    starts = np.flatnonzero(is_candidate).astype(np.int32)
    hashes = _hashes(words, starts, length, seeds=2 if decides else 1)
    labels, first_indices = factorize_rows(*hashes)
    keys = {
        "place": starts[first_indices],
        "fingerprint": hashes[0][first_indices].astype(np.uint32),
    }
    if decides:
        keys["check"] = hashes[1][first_indices]
        keys["doc_id"] = min_per_label(
            labels, first_indices, _word_doc_ids(chunk, words)[starts]
        )
    local_repeats = starts[np.bincount(labels)[labels] > 1]
    return Request(
        hashes[0][first_indices],
        keys,
        {"place": local_repeats, "preceded": np.zeros(len(local_repeats), bool)},
    )


def _match_windows(keys: Keys) -> tuple[np.ndarray, Keys]:
    """Flag windows that also occur in another chunk, and whether a match has a smaller doc id."""
    labels, first_indices = factorize_rows(
        *(keys[name] for name in ("fingerprint", "check") if name in keys)
    )
    has_earlier_match = np.zeros(len(labels), bool)
    if "doc_id" in keys:
        has_earlier_match = (
            keys["doc_id"]
            > min_per_label(labels, first_indices, keys["doc_id"])[labels]
        )
    return np.bincount(labels)[labels] > 1, {"preceded": has_earlier_match}


def _remove_repeated_words(
    chunk: pa.RecordBatch, replies: Keys, length: int
) -> Columns:
    words = split_words(chunk["text"])
    is_repeated, has_earlier_match = _repeat_flags(words, replies)
    starts = np.flatnonzero(is_repeated)
    labels, first_indices = factorize_rows(*_hashes(words, starts, length, seeds=2))
    doc_ids = _word_doc_ids(chunk, words)[starts]
    should_remove = has_earlier_match[starts[first_indices]][labels] | (
        doc_ids > min_per_label(labels, first_indices, doc_ids)[labels]
    )
    removal_ends = np.zeros(words.total, np.int64)
    removal_ends[starts[should_remove]] = starts[should_remove] + length
    keep_mask = np.maximum.accumulate(removal_ends) <= np.arange(words.total)
    kept_offsets = lengths_to_offsets(keep_mask)[words.bounds]
    return {
        "doc_id": chunk["doc_id"],
        "text": join_runs(words.values().filter(keep_mask), kept_offsets, b" "),
        "n_words": words.counts,
        "n_removed": words.counts - np.diff(kept_offsets),
        "removed": _build_spans(words, np.flatnonzero(~keep_mask)),
    }


def _build_spans(words: Words, positions: np.ndarray) -> pa.ListArray:
    """Merge consecutive word positions into spans for each text."""
    text_indices = words.owners()[positions]
    first_indices = np.flatnonzero(np.diff(positions + text_indices, prepend=-2) > 1)
    starts = positions[first_indices] - words.bounds[text_indices[first_indices]]
    ends = starts + np.diff(first_indices, append=len(positions))
    offsets = np.searchsorted(text_indices[first_indices], np.arange(len(words.bounds)))
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.ListArray.from_arrays(offsets, spans)


def _rows_with_repeats(chunk: pa.RecordBatch, replies: Keys) -> Columns:
    words = split_words(chunk["text"])
    return {
        "row": chunk["row"].take(
            np.unique(words.owners()[_repeat_flags(words, replies)[0]])
        )
    }


def _repeat_flags(words: Words, replies: Keys) -> np.ndarray:
    """Return two masks over window starts: repeated, and in another chunk with a smaller doc id."""
    flags = np.zeros((2, words.total), bool)
    flags[0, replies["place"]] = True
    flags[1, replies["place"][replies["preceded"]]] = True
    return flags


def _hashes(
    words: Words, starts: np.ndarray, length: int, seeds: int
) -> list[np.ndarray]:
    return [window_hashes(words.hashes(seed), length)[starts] for seed in range(seeds)]


def _word_doc_ids(chunk: pa.RecordBatch, words: Words) -> np.ndarray:
    """Return the document id of each word."""
    doc_ids = chunk["doc_id"].cast(pa.int64()).fill_null(np.iinfo(np.int64).max)
    return np.repeat(doc_ids.to_numpy(), words.counts)
