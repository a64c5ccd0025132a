"""Match identical words or windows across a corpus while shuffling only a few bytes for each.

Shuffling one row per word would move several times the corpus size. Instead, the corpus is written
once in chunks of a few megabytes. Each chunk sends its *distinct* keys to hash buckets in shuffle
blocks (see ``parcels``), and the replies are cogrouped with the stored chunks. Even a hot key
reaches its bucket only once per chunk. Chunks are stored as a bucketed table, so their text is
never shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
)
from pyspark.sql.types import StructType

from hirelake.llm.batches import (
    BATCH_BYTES,
    Columns,
    limit_batch_bytes,
    map_text_batches,
    get_shuffle_partitions,
    spark_and_arrow_schemas,
    total_text_bytes,
)
from hirelake.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    Keys,
    Route,
    group_by_destination,
    deliver,
    unpack_shuffle_blocks,
    pack_shuffle_blocks,
    plan_route,
    forward_shuffle_blocks,
)
from hirelake.sources.files import Location

# Each bucket holds the keys for at most this much text (about two million keys).
_TEXT_BYTES_PER_BUCKET = 12 * 1024**2
_TEXT_BYTES_PER_TASK = 24 * 1024**2
# Spark's default limit on the number of buckets per table.
_MAX_TASKS = 100_000


class Request(NamedTuple):
    """``keys`` to send to buckets by ``hashes``. Their ``place`` column is echoed in the replies.

    The optional ``note`` has the reply schema and is passed through to the chunk's own replies.
    """

    hashes: np.ndarray
    keys: Keys
    note: Keys | None = None


class Buckets(NamedTuple):
    """Partitions by the upper 32 bits of a hash, leaving the lower 32 bits as a fingerprint."""

    count: int
    route: Route

    def send(self, hashes: np.ndarray, keys: Keys, sender_id: int) -> pa.Table:
        bucket_ids = ((hashes >> 32) * np.uint64(self.count) >> 32).astype(np.int64)
        return self.route.send(
            {**keys, "bucket": bucket_ids}, crc32(sender_id.to_bytes(8))
        )

    def of(self, hash_col: str) -> Column:
        return shiftright(shiftrightunsigned(hash_col, 32) * self.count, 32)


@dataclass(frozen=True)
class Chunks:
    """Stored ``rows`` with a unique ``row`` id and a ``chunk`` id. ``size`` is total text bytes."""

    rows: DataFrame
    size: int

    def visit(
        self,
        func: Callable[[pa.RecordBatch, Keys], Columns],
        schema: StructType | str,
        replies: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each chunk and its replies, and return the resulting rows."""
        schema, arrow_schema = spark_and_arrow_schemas(schema)

        def map_chunk(rows, blocks):
            (chunk,) = rows.sort_by("row").combine_chunks().to_batches()
            columns = func(chunk, unpack_shuffle_blocks(blocks))
            return pa.table(
                [columns[name] for name in arrow_schema.names], schema=arrow_schema
            )

        groups = self.rows.groupBy("chunk")
        if replies is None:
            return groups.applyInArrow(
                lambda rows: map_chunk(rows, pa.table({"payload": []})), schema
            )
        return groups.cogroup(replies.groupBy("chunk")).applyInArrow(map_chunk, schema)

    def ask(
        self,
        build_request: Callable[[pa.RecordBatch, Keys], Request],
        buckets: Buckets,
        replies: DataFrame | None = None,
    ) -> DataFrame:
        """Build a request from each chunk and its prior replies, and route it to the buckets."""

        def pack_request(chunk, prior_replies):
            (hashes, keys, passthrough), chunk_id = (
                build_request(chunk, prior_replies),
                chunk["chunk"][0].as_py(),
            )
            blocks = [
                buckets.send(
                    hashes, keys | {"chunk": np.full(len(hashes), chunk_id)}, chunk_id
                )
            ]
            if passthrough:
                blocks.append(
                    pack_shuffle_blocks(
                        passthrough, np.full(len(passthrough["place"]), -1 - chunk_id)
                    )
                )
            return pa.concat_tables(blocks)

        return deliver(
            self.visit(pack_request, SHUFFLE_BLOCK_SCHEMA, replies), buckets.route
        )

    def answer(
        self,
        requests: DataFrame,
        build_reply: Callable[..., tuple[np.ndarray, Keys]],
        lookup_table: DataFrame | None = None,
    ) -> DataFrame:
        """Process each bucket's requests and route the replies back to their chunks.

        ``build_reply`` returns which of a bucket's keys to reply to, and the reply columns. Given a
        ``lookup_table``, it also receives the rows whose ``to`` column matches the bucket.
        """
        reply_route = plan_route(
            "chunk", _num_partitions(self.rows.sparkSession, self.size, BATCH_BYTES)
        )

        def map_bucket(blocks, *rows):
            if not len(blocks) or (bucket_id := blocks["to"][0].as_py()) < 0:
                return forward_shuffle_blocks(blocks)
            keys = unpack_shuffle_blocks(blocks)
            selected, replies = build_reply(keys, *rows)
            replies |= {"chunk": keys["chunk"], "place": keys["place"]}
            return reply_route.send(
                {name: values[selected] for name, values in replies.items()}, bucket_id
            )

        if lookup_table is None:
            reply_blocks = group_by_destination(requests).applyInArrow(
                lambda blocks: map_bucket(blocks), SHUFFLE_BLOCK_SCHEMA
            )
        else:
            cogrouped = group_by_destination(requests).cogroup(
                group_by_destination(lookup_table)
            )
            reply_blocks = cogrouped.applyInArrow(
                lambda blocks, rows: map_bucket(blocks, rows), SHUFFLE_BLOCK_SCHEMA
            )
        return deliver(reply_blocks, reply_route).selectExpr(
            "if(to < 0, -1 - to, to) AS chunk", "payload"
        )


def store_chunks(texts: DataFrame, parent_dir: Location) -> Chunks:
    """Split rows with a ``text`` column into chunks and write them to a new subdirectory."""
    indexed = texts.withColumn("row", monotonically_increasing_id())

    def assign_chunk_ids(batches):
        for batch in limit_batch_bytes(batches):
            yield batch.append_column("chunk", pa.repeat(batch["row"][0], len(batch)))

    rows = indexed.mapInArrow(
        assign_chunk_ids, indexed.withColumn("chunk", col("row")).schema
    )
    return _write_chunks(rows, total_text_bytes(texts), parent_dir, "zstd")


def store_packed_chunks(
    texts: DataFrame,
    pack: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    parent_dir: Location,
) -> Chunks:
    """Like ``store_chunks``, but store each chunk as one compressed row produced by ``pack``."""
    indexed = texts.withColumn("row", monotonically_increasing_id())
    fields = [
        *spark_and_arrow_schemas(schema)[0],
        *StructType.fromDDL("row long, chunk long"),
    ]

    def pack_with_ids(batch):
        return {**pack(batch), "row": batch["row"][:1], "chunk": batch["row"][:1]}

    rows = map_text_batches(indexed, pack_with_ids, StructType(fields))
    return _write_chunks(rows, total_text_bytes(texts), parent_dir, "uncompressed")


def _write_chunks(
    rows: DataFrame, total_bytes: int, parent_dir: Location, compression: str
) -> Chunks:
    spark = rows.sparkSession
    name = f"chunks_{uuid4().hex}"
    num_buckets = min(
        _num_partitions(spark, total_bytes, _TEXT_BYTES_PER_TASK), _MAX_TASKS
    )
    writer = rows.write.bucketBy(num_buckets, "chunk")
    writer.saveAsTable(
        name, "parquet", path=str(parent_dir / name), compression=compression
    )
    try:
        return Chunks(spark.table(name), total_bytes)
    finally:
        # The catalog entry is only needed for bucketing. Dropping an external table keeps its data.
        spark.sql(f"DROP TABLE {name}")


def plan_buckets(spark: SparkSession, total_bytes: int) -> Buckets:
    """Plan key buckets for ``total_bytes`` of text that fit in memory and balance across tasks."""
    num_tasks = get_shuffle_partitions(spark)
    num_buckets = num_tasks * max(
        1, ceil(total_bytes / _TEXT_BYTES_PER_BUCKET / num_tasks)
    )
    return Buckets(num_buckets, plan_route("bucket", num_buckets))


def _num_partitions(
    spark: SparkSession, total_bytes: int, bytes_per_partition: int
) -> int:
    return max(
        spark.sparkContext.defaultParallelism, ceil(total_bytes / bytes_per_partition)
    )
