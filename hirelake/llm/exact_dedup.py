"""Exact deduplication using deterministic block ids.

Texts are split into fixed-size blocks, which are sorted to give each distinct block an integer id
(the ``name`` column). Adjacent ids are paired and each pair gets a new id in the same way, until
one id remains per text (following Karp, Miller and Rosenberg, 1972). Ids come from comparing
content, and hashes are only used for partitioning, so different texts can never collide.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)

from hirelake.functions.columns import hash_bucket
from hirelake.llm.batches import (
    limit_batch_bytes,
    select_id_and_text,
    spark_and_arrow_schemas,
    schema_with_doc_id,
)
from hirelake.llm.groups import mark_canonical_rows, salt_column
from hirelake.operators.frames import union_all
from hirelake.sources.scratch import materialize, temporary_folder

# Values are sorted within this many hash buckets. An id encodes the bucket and the rank within it.
_RANGES = 2**30
# Size of the per-task block cache used to avoid shuffling duplicate blocks.
_REMEMBERED_BYTES = 64 * 1024**2
_NO_PARTNER = -1
_TO_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_SPACES = re.compile(b"  +")
_BLOCKS = (
    "text_sha256 string, row long, width int, position int, block binary,"
    " twin_row long, twin_position int"
)


def find_exact_duplicates(
    docs: DataFrame,
    block_bytes: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to one space.

    Returns one row per input row with ``doc_id``, ``keep_id`` (the smallest id in its group),
    ``group_size``, ``kept`` and ``text_sha256`` (a hash of the normalized text, which is not used
    for matching). ``block_bytes`` only affects performance.

    Null text is treated as empty, and text is never truncated. Exactly one row per group is kept,
    even with duplicate ids or rows; null ids sort last. Other columns are ignored, and empty input
    returns no rows.
    """
    if block_bytes < 1:
        raise ValueError("a block holds at least one byte")
    with temporary_folder(docs.sparkSession, "names") as tmp_dir:
        blocks = materialize(
            _assign_block_ids(select_id_and_text(docs, id_col, text_col), block_bytes),
            tmp_dir,
        )
        max_width = blocks.agg(F.max("width")).first()[0] or 1
        levels = [materialize(_propagate_block_ids(blocks), tmp_dir)]
        for _ in range((max_width - 1).bit_length()):
            levels.append(
                materialize(
                    _merge_adjacent_block_ids(levels[-1].filter("width > 1")), tmp_dir
                )
            )
        content_ids = union_all(
            block_ids.filter("width = 1").select(
                "row", lit(level).alias("level"), "name"
            )
            for level, block_ids in enumerate(levels)
        )
        texts = blocks.filter("position = 0").select("row", "doc_id", "text_sha256")
        marked = mark_canonical_rows(
            materialize(texts.join(content_ids, "row"), tmp_dir), ["level", "name"]
        )
        return materialize(
            marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
        )


def _assign_block_ids(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block, with its id (``name``) or a reference to an identical block.

    This is the only step that shuffles text. Even a block that makes up a third of the corpus is
    shuffled only about once per task; its duplicates carry no content and are distributed evenly.
    """
    # Sort so that a retried task assigns the same row ids and picks the same first occurrences.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    schema, arrow_schema = spark_and_arrow_schemas(schema_with_doc_id(texts, _BLOCKS))
    split_blocks = partial(
        _split_into_blocks, block_bytes=block_bytes, schema=arrow_schema
    )
    blocks = sorted_texts.withColumn("row", monotonically_increasing_id()).mapInArrow(
        split_blocks, schema
    )
    has_content = col("block").isNotNull()
    bucket = when(has_content, _bucket_id("block")).otherwise(
        _bucket_id("row", "position")
    )
    block_id = when(has_content, _dense_rank_id(col("block").asc_nulls_last()))
    return (
        blocks.withColumn("range", bucket)
        .withColumn("name", block_id)
        .drop("block", "range")
    )


def _propagate_block_ids(blocks: DataFrame) -> DataFrame:
    """Copy ids to duplicates, returning ``row``, ``width``, ``position`` and ``name`` per block."""
    assigned = blocks.filter("name IS NOT NULL").select(
        "row", "width", "position", "name"
    )
    id_lookup = assigned.selectExpr(
        "row AS twin_row", "position AS twin_position", "name"
    )
    duplicates = (
        blocks.filter("name IS NULL")
        .drop("name")
        .join(id_lookup, ["twin_row", "twin_position"])
    )
    return assigned.union(duplicates.select(assigned.columns))


def _merge_adjacent_block_ids(block_ids: DataFrame) -> DataFrame:
    """Replace each pair of adjacent block ids with a new id, halving each text's ``width``."""
    is_left = col("position") % 2 == 0
    new_width = shiftright(col("width") + 1, 1).alias("width")
    pairs = (
        block_ids.groupBy("row", new_width, shiftright("position", 1).alias("position"))
        .agg(
            F.max(when(is_left, col("name")).otherwise(_NO_PARTNER)).alias("left"),
            F.max(when(~is_left, col("name")).otherwise(_NO_PARTNER)).alias("right"),
        )
        .withColumn("salt", salt_column(block_ids, "row", "position"))
    )
    pair_ids = (
        pairs.select("left", "right", "salt")
        .distinct()
        .withColumn("range", _bucket_id("left", "right"))
        .withColumn("name", _dense_rank_id("left", "right"))
    )
    return pairs.join(pair_ids, ["left", "right", "salt"]).select(block_ids.columns)


def _bucket_id(*col_names: str) -> Column:
    return hash_bucket(map(col, col_names), _RANGES)


def _dense_rank_id(*value: Column | str) -> Column:
    rank = dense_rank().over(Window.partitionBy("range").orderBy(*value))
    return rank.cast("long") * _RANGES + col("range")


def _split_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    seen: dict[bytes, tuple[int, int]] = {}
    for batch in limit_batch_bytes(batches):
        if len(seen) * max(block_bytes, 256) > _REMEMBERED_BYTES:
            seen.clear()
        blocks = []
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        for index, row_id in enumerate(batch["row"].to_pylist()):
            text = _SPACES.sub(b" ", texts[index].translate(_TO_SPACES))
            starts = range(0, max(len(text), 1), block_bytes)
            for position, start in enumerate(starts):
                block = text[start : start + block_bytes]
                first_seen = seen.setdefault(block, (row_id, position))
                content = block if first_seen == (row_id, position) else None
                digest = None if position else hashlib.sha256(text).hexdigest()
                blocks.append(
                    (index, digest, row_id, len(starts), position, content, *first_seen)
                )
        indices, *columns = map(list, zip(*blocks, strict=True))
        yield pa.record_batch([batch["doc_id"].take(indices), *columns], schema=schema)
