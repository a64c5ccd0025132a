"""Detect benchmark contamination in training documents, including edited or paraphrased items.

Each item's rare word n-grams are used as seeds. Corpus passages are joined to items on these seeds,
and each candidate pair is scored by local alignment. Both sides stay distributed: only a fixed-size
Bloom filter is broadcast, to drop non-seed n-grams before the shuffle.

Seed rarity is estimated from corpus-wide word frequencies. N-gram counts would not work, because
an item that leaked into a million pages has no low-count n-grams. The number of items sharing a
seed is also ignored, since many questions may refer to the same passage.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from hirelake.functions.columns import column
from hirelake.llm.alignment import MATCH_SCORE, align
from hirelake.llm.arrays import factorize_rows, lengths_to_offsets, concat_ranges
from hirelake.llm.batches import (
    Columns,
    select_id_and_text,
    map_text_batches,
    split_batch,
    schema_with_doc_id,
)
from hirelake.llm.words import split_terms, window_hashes
from hirelake.operators.skew import lookup_join
from hirelake.sources.files import Location
from hirelake.sources.scratch import materialize, temporary_folder

# Each Bloom filter block is 64 bits, for 8 MB in total.
_BLOOM_FILTER_BLOCKS = 2**20
# Smoothing term added to the total word count, so a small corpus does not inflate frequencies.
_PRIOR_WORDS = 100_000
# Target number of items per salt when joining on a shared seed. Only affects performance.
_ITEMS_PER_SALT = 64
# Each item keeps at least this many of its rarest n-grams as seeds, even if its words are common.
_MIN_SEEDS = 4
_CELLS_PER_SLICE = 2**16
_PASSAGE_SCHEMA = "start long, words array<long>, grams array<long>, places array<long>"
_ALIGNMENT_COLUMNS = ("points", "from", "to")


def find_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.5,
    seed_words: int = 3,
    max_seed_prob: float = 1e-7,
    min_words: int = 6,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Find each document's best alignment with any benchmark item.

    Words are lowercased runs of letters and digits. An n-gram of ``seed_words`` words is a seed if
    its probability under the corpus unigram distribution is at most ``max_seed_prob``. A complete
    verbatim item has a ``score`` of 1. For an item of N words, each substitution costs 1.5/N and
    each word missing from an end costs 1/N. Alignments scoring below ``min_words`` matches are
    discarded as coincidental. Any span of an item long enough to reach ``threshold`` on its own
    contains a seed, even if its words are common.

    Returns one row per distinct id with ``doc_id``, ``contaminated`` (score >= ``threshold``),
    ``score`` (0 if there is no alignment), ``item_id`` (the smallest on ties) and the aligned range
    ``start_word`` to ``end_word``. Rows with the same id, including null, are evaluated together.
    Null text is treated as empty in both inputs, text is never truncated, and other columns are
    ignored. If the benchmark is empty, no document is flagged.
    """
    if not 1 <= seed_words <= min_words:
        raise ValueError(
            "a seed has at least one word, and no more than the shortest alignment"
        )
    texts = select_id_and_text(docs, id_col, text_col)
    with temporary_folder(docs.sparkSession, "leaks") as tmp_dir:
        items = _hash_benchmark_items(
            select_id_and_text(benchmark, item_id_col, item_text_col),
            seed_words,
            min_words,
        )
        items = materialize(items, tmp_dir)
        seeds = materialize(
            _seeds(items, texts, seed_words, max_seed_prob, threshold, tmp_dir), tmp_dir
        )
        context_words = 2 * (items.agg(F.max(size("item_words"))).first()[0] or 1)
        extract_passages = partial(
            _extract_candidate_passages,
            wanted=_build_bloom_filter(seeds, "gram"),
            length=seed_words,
            reach=context_words,
        )
        passages = map_text_batches(
            texts, extract_passages, schema_with_doc_id(texts, _PASSAGE_SCHEMA)
        )
        passages = passages.withColumn("passage", monotonically_increasing_id())
        aligned = _align_pairs(materialize(passages, tmp_dir), seeds, items)
        sort_key = struct(
            (-col("score")).alias("rank"), "item_id", "start_word", "end_word"
        )
        best = aligned.filter(col("points") >= MATCH_SCORE * min_words).groupBy(
            "doc_id"
        )
        best = materialize(best.agg(F.min(sort_key).alias("best")))

    all_docs = docs.select(column(id_col).alias("doc_id")).unionByName(best, True)
    score = coalesce(-col("best.rank"), lit(0.0))
    result_cols = [(score >= threshold).alias("contaminated"), score.alias("score")]
    best = all_docs.groupBy("doc_id").agg(F.min("best").alias("best"))
    return best.select("doc_id", *result_cols, "best.*").drop("rank")


def _hash_benchmark_items(texts: DataFrame, length: int, min_words: int) -> DataFrame:
    """Hash each item's words and n-grams, deduplicate, and assign a surrogate key ``item``."""

    def hash_items(batch):
        words = split_terms(batch["text"])
        hashes = words.hashes()
        is_ngram_start = words.begins_window(length)
        ngrams = window_hashes(hashes, length)[np.flatnonzero(is_ngram_start)]
        return {
            "doc_id": batch["doc_id"],
            "item_words": _to_list_array(hashes, words.bounds),
            "grams": _to_list_array(
                ngrams, lengths_to_offsets(is_ngram_start)[words.bounds]
            ),
        }

    return (
        map_text_batches(
            texts,
            hash_items,
            schema_with_doc_id(texts, "item_words array<long>, grams array<long>"),
        )
        .filter(size("item_words") >= min_words)
        .groupBy("item_words", "grams")
        .agg(F.min("doc_id").alias("item_id"))
        .withColumn("item", monotonically_increasing_id())
    )


def _seeds(
    items: DataFrame,
    texts: DataFrame,
    length: int,
    max_prob: float,
    threshold: float,
    tmp_dir: Location,
) -> DataFrame:
    """Select rare n-grams as seeds, returning ``gram``, ``item`` and the ``offset`` in the item."""
    words = items.select(
        "item", posexplode(arrays_zip("item_words", "grams")).alias("offset", "hashes")
    ).selectExpr("item", "offset", "hashes.item_words AS word", "hashes.grams AS gram")
    count_words = partial(_count_words, wanted=_build_bloom_filter(words, "word"))
    counts = map_text_batches(
        texts.select("text"), count_words, "word long, uses long"
    ).groupBy("word")
    counts = materialize(counts.agg(F.sum("uses").alias("uses")), tmp_dir)
    total = (counts.agg(F.sum("uses")).first()[0] or 0) + _PRIOR_WORDS

    ngram_window = (
        Window.partitionBy("item").orderBy("offset").rowsBetween(0, length - 1)
    )
    log_prob = F.sum(log((coalesce("uses", lit(0)) + 1) / total)).over(ngram_window)
    ngrams = lookup_join(words, counts, "word", "left").withColumn(
        "log_chance", log_prob
    )
    rank = row_number().over(Window.partitionBy("item").orderBy("log_chance", "offset"))
    is_seed = (col("log_chance") <= math.log(max_prob)) | (rank <= _MIN_SEEDS)
    ngrams = ngrams.dropna(subset="gram").withColumn("is_seed", is_seed)
    return (
        _fill_seed_gaps(ngrams, length, threshold)
        .filter("is_seed")
        .select("gram", "item", "offset")
    )


def _fill_seed_gaps(ngrams: DataFrame, length: int, threshold: float) -> DataFrame:
    """Add seeds to any unseeded span that is long enough to reach the threshold.

    Each gap is split into blocks of half that length, so any such span fully contains at least one
    block. The rarest n-gram in each block becomes a seed.
    """
    item_window = Window.partitionBy("item")
    item_length = count("*").over(item_window) + length - 1
    ngrams = ngrams.withColumns(
        {
            "enough": greatest(floor(item_length * threshold) - length + 1, lit(1)),
            "gap": count_if("is_seed").over(item_window.orderBy("offset")),
        }
    )
    is_long_gap = (
        count_if(~col("is_seed")).over(Window.partitionBy("item", "gap"))
        >= ngrams.enough
    )
    block_window = Window.partitionBy(
        "item", "gap", expr("offset DIV ((enough + 1) DIV 2)")
    )
    is_rarest = row_number().over(block_window.orderBy("log_chance", "offset")) == 1
    return ngrams.withColumn("is_seed", col("is_seed") | (is_long_gap & is_rarest))


def _join_seeds(hits: DataFrame, seeds: DataFrame) -> DataFrame:
    """Join hits to seeds on ``gram``, salting hot keys to spread them across tasks."""
    salt_counts = seeds.groupBy("gram").agg(
        ceil(count("*") / _ITEMS_PER_SALT).alias("salts")
    )
    seed_salt = pmod(xxhash64("item", "offset"), "salts")
    exploded_salt = explode(sequence(lit(0), col("salts") - 1))
    seeds = (
        lookup_join(seeds, salt_counts, "gram")
        .withColumn("salt", seed_salt)
        .drop("salts")
    )
    hits = (
        lookup_join(hits, salt_counts, "gram")
        .withColumn("salt", exploded_salt)
        .drop("salts")
    )
    return lookup_join(hits, seeds, ["gram", "salt"])


def _align_pairs(passages: DataFrame, seeds: DataFrame, items: DataFrame) -> DataFrame:
    """Align each passage-item pair that shares a seed, within the region around its seed hits."""
    hits = passages.select(
        "passage", inline(arrays_zip("grams", "places")).alias("gram", "at")
    )
    item_start = (col("at") - col("offset")).cast("int")
    pairs = _join_seeds(hits, seeds).groupBy("passage", "item")
    pairs = pairs.agg(F.min(item_start).alias("first"), F.max(item_start).alias("last"))
    pairs = lookup_join(
        lookup_join(pairs, items.drop("grams"), "item"), passages, "passage"
    )

    item_length = size("item_words")
    offset = greatest(col("first") - item_length, lit(0))
    pairs = pairs.select(
        "doc_id",
        "item_id",
        (col("start") + offset).alias("start"),
        "item_words",
        F.slice("words", offset + 1, col("last") + 2 * item_length - offset).alias(
            "words"
        ),
    )
    schema = (
        pairs.drop("words")
        .withColumns(dict.fromkeys(_ALIGNMENT_COLUMNS, col("start")))
        .schema
    )
    return pairs.mapInArrow(_align_batches, schema).select(
        "doc_id",
        "item_id",
        "points",
        (col("points") / (MATCH_SCORE * item_length)).alias("score"),
        (col("start") + col("from")).alias("start_word"),
        (col("start") + col("to")).alias("end_word"),
    )


def _align_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pairs in split_batch(
            batch, batch["words"].value_lengths().to_numpy(), _CELLS_PER_SLICE
        ):
            results = align(pairs["item_words"], pairs["words"])
            passthrough = pairs.drop_columns("words")
            yield pa.record_batch(
                [*passthrough.columns, *results],
                [*passthrough.column_names, *_ALIGNMENT_COLUMNS],
            )


def _build_bloom_filter(df: DataFrame, hash_col: str) -> Broadcast:
    """Build and broadcast a blocked Bloom filter in which each hash sets two bits of one block."""
    mask_expr = f"shiftleft(1L, int({hash_col} & 63)) | shiftleft(1L, int(shiftright({hash_col}, 6) & 63))"
    block_index = (shiftrightunsigned(hash_col, 32) % _BLOOM_FILTER_BLOCKS).alias(
        "cell"
    )
    masks = (
        df.dropna(subset=hash_col)
        .groupBy(block_index)
        .agg(bit_or(expr(mask_expr)).alias("bits"))
    )
    masks = masks.toArrow()
    blocks = np.zeros(_BLOOM_FILTER_BLOCKS, np.int64)
    blocks[masks["cell"].to_numpy()] = masks["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(blocks.view(np.uint64))


def _might_contain(wanted: Broadcast, hashes: np.ndarray) -> np.ndarray:
    blocks = wanted.value[(hashes >> 32).view(np.int64) & (_BLOOM_FILTER_BLOCKS - 1)]
    return ((blocks >> (hashes & 63)) & (blocks >> ((hashes >> 6) & 63)) & 1).astype(
        bool
    )


def _count_words(batch: pa.RecordBatch, wanted: Broadcast) -> Columns:
    """Count each word that passes the Bloom filter ``wanted``, grouping the rest under hash 0."""
    hashes = split_terms(batch["text"]).hashes()
    hashes *= _might_contain(wanted, hashes)
    labels, first_idx = factorize_rows(hashes)
    return {"word": hashes[first_idx].view(np.int64), "uses": np.bincount(labels)}


def _extract_candidate_passages(
    batch: pa.RecordBatch, wanted: Broadcast, length: int, reach: int
) -> Columns:
    """Extract each ``reach``-word span that may contain a seed, plus ``reach`` words per side."""
    words = split_terms(batch["text"])
    hashes = words.hashes()
    ngrams = window_hashes(hashes, length)
    hits = np.flatnonzero(_might_contain(wanted, ngrams))
    doc_idx = np.searchsorted(words.bounds, hits, side="right") - 1
    in_bounds = hits + length <= words.bounds[doc_idx + 1]
    hits = hits[in_bounds]
    doc_idx = doc_idx[in_bounds]
    span_starts = hits - (hits - words.bounds[doc_idx]) % reach
    labels, first_idx = factorize_rows(span_starts)
    doc_idx = doc_idx[first_idx]
    hit_offsets = np.append(first_idx, len(hits))
    starts = np.maximum(span_starts[first_idx] - reach, words.bounds[doc_idx])
    sizes = (
        np.minimum(span_starts[first_idx] + 2 * reach, words.bounds[doc_idx + 1])
        - starts
    )
    return {
        "doc_id": batch["doc_id"].take(doc_idx),
        "start": starts - words.bounds[doc_idx],
        "words": _to_list_array(
            hashes[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)
        ),
        "grams": _to_list_array(ngrams[hits], hit_offsets),
        "places": _to_list_array(hits - starts[labels], hit_offsets),
    }


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets, values.view(np.int64))
