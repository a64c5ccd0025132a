"""Byte-pair encoding (BPE) and decoding, with a memory-mapped lexicon of frequent words.

``build_lexicon`` counts the pre-tokenized pieces in a corpus and compiles the most frequent ones
and their token IDs into a transducer. ``encode`` looks pieces up there and applies BPE merges only
on a miss. Both paths match the tokenizers library, so the lexicon affects only performance.
"""

import json
import os
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    desc,
    floor,
    from_json,
    get,
    lit,
    log2,
    make_valid_utf8,
    rtrim,
    transform,
    unhex,
)

from hirelake.functions.columns import column
from hirelake.llm.arrays import lengths_to_offsets
from hirelake.llm.batches import (
    Columns,
    select_id_and_text,
    map_text_batches,
    ensure_min_partitions,
    clean_text_column,
    schema_with_doc_id,
)
from hirelake.llm.bpe_rules import (
    BpeRules,
    Merges,
    Splitter,
    bytes_to_unicode,
    restore_order,
)
from hirelake.llm.transducer import Transducer, compile_transducer, mmap_transducer
from hirelake.llm.words import bytes_and_offsets, split_words
from hirelake.sources.files import Location
from hirelake.sources.scratch import materialized, new_scratch_path

# Longer pieces are rarely frequent, so they fall back to BPE merges like any other lexicon miss.
_MAX_ENTRY_BYTES = 64
_LEVELS_PER_DOUBLING = 8


@dataclass(frozen=True)
class Lexicon:
    """A transducer file in shared storage and the BPE rules it was compiled from."""

    rules: BpeRules
    path: str


def build_lexicon(
    docs: DataFrame, rules: BpeRules, max_entries: int = 50_000, text_col: str = "text"
) -> Lexicon:
    """Build a lexicon from the special tokens and the ``max_entries`` most frequent pieces.

    Ties are broken lexicographically. A corpus with no words yields only the special tokens.
    """
    spark = docs.sparkSession
    texts = ensure_min_partitions(
        docs.select(clean_text_column(text_col).alias("text"))
    )
    count_batch = partial(_count_pieces, splitter=rules.splitter)
    counts = map_text_batches(texts, count_batch, "piece string, n long")
    with materialized(counts.groupBy("piece").agg(F.sum("n").alias("n"))) as counts:
        pieces = _most_frequent_pieces(counts, max_entries)
    ids = _encode_pieces(pieces, compile_transducer({}), rules.merges)
    special_entries = {
        text.encode(): [token_id]
        for text, token_id in rules.splitter.special_ids.items()
    }
    entries = (
        dict(zip(pieces.to_pylist(), ids.to_pylist(), strict=True)) | special_entries
    )
    lexicon_file = Location(spark, new_scratch_path(spark, "lexicon"))
    lexicon_file.write_bytes(compile_transducer(entries).to_bytes())
    spark.sparkContext.addFile(lexicon_file.url)
    return Lexicon(rules, lexicon_file.path)


def encode(
    docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each document, without adding special tokens.

    Special tokens already in the text map to their IDs. Null or blank text yields an empty list,
    and no truncation or padding is applied. Each input row produces one output row, so document
    IDs may be null or duplicated. Other columns are ignored, and empty input produces no rows.
    Large inputs are not shuffled.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    rules = lexicon.rules
    file_name = os.path.basename(lexicon.path)
    encode_batch = partial(
        _encode, splitter=rules.splitter, merges=rules.merges, file_name=file_name
    )
    return map_text_batches(
        texts, encode_batch, schema_with_doc_id(texts, "ids array<int>")
    )


def decode(
    encoded_df: DataFrame, rules: BpeRules, readable: bool = False, ids_col: str = "ids"
) -> DataFrame:
    """Add or replace ``decoded`` with space-separated tokens, as in the tokenizers library.

    If ``readable`` is true, join tokens into words and restore their bytes instead, producing
    space-separated normalized pieces. Null and unknown IDs are skipped, and a null list decodes
    to an empty string.
    """
    ids = column(ids_col)
    if not readable:
        return encoded_df.withColumn("decoded", _decode_ids(ids, rules.tokens, " "))
    char_to_hex = {
        ord(char): f"{byte:02x}" for byte, char in enumerate(bytes_to_unicode())
    }

    def token_to_hex(token: str) -> str:
        ends_word = (
            token.endswith(rules.word_end) or token in rules.splitter.special_ids
        )
        return (
            token.removesuffix(rules.word_end).translate(char_to_hex)
            + b" ".hex() * ends_word
        )

    hex_text = _decode_ids(
        ids, [token and token_to_hex(token) for token in rules.tokens], ""
    )
    text = make_valid_utf8(unhex(hex_text).cast("string"))
    return encoded_df.withColumn("decoded", rtrim(text))


def _most_frequent_pieces(counts: DataFrame, max_entries: int) -> pa.Array:
    """Return the ``max_entries`` most frequent pieces.

    A frequency histogram prunes rare pieces first, so that each task does not have to emit
    ``max_entries`` candidates.
    """
    freq_bucket = floor(log2("n") * _LEVELS_PER_DOUBLING)
    min_bucket, num_candidates = 0, 0
    for min_bucket, num_pieces in sorted(
        counts.groupBy(freq_bucket).count().collect(), reverse=True
    ):
        if (num_candidates := num_candidates + num_pieces) >= max_entries:
            break
    top_pieces = (
        counts.filter(freq_bucket >= min_bucket)
        .orderBy(desc("n"), "piece")
        .limit(max_entries)
    )
    return top_pieces.toArrow()["piece"].cast(pa.binary()).combine_chunks()


def _decode_ids(ids: Column, tokens: list[str | None], separator: str) -> Column:
    """Map IDs to tokens and join them. Spark constant-folds the vocabulary into a single array."""
    vocabulary = from_json(lit(json.dumps(tokens)), "array<string>")
    return concat_ws(
        separator, transform(ids, lambda token_id: get(vocabulary, token_id))
    )


def _count_pieces(batch: pa.RecordBatch, splitter: Splitter) -> Columns:
    distinct_words, word_indices = split_words(batch["text"]).distinct()
    pieces = splitter.split(distinct_words)
    dict_encoded = pieces.flatten().dictionary_encode()
    weights = np.repeat(np.bincount(word_indices), pieces.value_lengths())
    counts = pa.array(np.bincount(dict_encoded.indices, weights).astype(np.int64))
    is_short = pc.less_equal(
        pc.binary_length(dict_encoded.dictionary), _MAX_ENTRY_BYTES
    )
    return {
        "piece": dict_encoded.dictionary.filter(is_short),
        "n": counts.filter(is_short),
    }


def _encode(
    batch: pa.RecordBatch, splitter: Splitter, merges: Merges, file_name: str
) -> Columns:
    """Encode each distinct piece once, then reassemble the token IDs by word and by document."""
    words = split_words(batch["text"])
    distinct_words, word_indices = words.distinct()
    pieces = splitter.split(distinct_words)
    dict_encoded = pieces.flatten().dictionary_encode()
    ids = _encode_pieces(
        dict_encoded.dictionary, mmap_transducer(SparkFiles.get(file_name)), merges
    )
    ids = _concat_lists(ids.take(dict_encoded.indices), pieces.offsets)
    return {
        "doc_id": batch["doc_id"],
        "ids": _concat_lists(ids.take(word_indices), words.bounds),
    }


def _encode_pieces(
    pieces: pa.Array, lexicon: Transducer, merges: Merges
) -> pa.ListArray:
    is_known, known_ids, known_counts = lexicon.look_up(*bytes_and_offsets(pieces))
    order, merged_ids, merged_counts = merges.apply(
        *bytes_and_offsets(pieces.filter(~is_known))
    )
    offsets = lengths_to_offsets(np.append(known_counts, merged_counts))
    ids = pa.ListArray.from_arrays(offsets, np.append(known_ids, merged_ids))
    original_indices = np.append(
        np.flatnonzero(is_known), np.flatnonzero(~is_known)[order]
    )
    return restore_order(ids, original_indices)


def _concat_lists(
    lists: pa.ListArray, group_offsets: np.ndarray | pa.Array
) -> pa.ListArray:
    """Concatenate the lists within each group defined by ``group_offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)
