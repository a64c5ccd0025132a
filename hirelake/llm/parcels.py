"""Shuffle billions of small keys in compressed columnar blocks, at a few bytes per key.

A block is only efficient if it holds many keys, so each task's fan-out is capped. When there are
more destinations than the cap allows, keys are shuffled over several hops, each partitioning them
further, as in a radix sort. Spark runs every hop as an ordinary ``groupBy``.
"""

import pickle
from collections import defaultdict
from functools import partial
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, lit, pmod

from hirelake.llm.arrays import factorize_rows, mix64
from hirelake.llm.batches import get_shuffle_partitions

# Equal-length arrays, keyed by column name.
Keys = dict[str, np.ndarray]

SHUFFLE_BLOCK_SCHEMA = "to long, payload binary"
MOST_PARCELS_PER_SENDER = 2048


class Route(NamedTuple):
    """A shuffle plan for the destinations in column ``address``. It only affects performance."""

    address: str
    hops: int
    fan_out: int

    def send(self, keys: Keys, sender_id: int, hop: int = 1) -> pa.Table:
        """Pack keys into blocks for their next hop. Sender ids should be evenly distributed."""
        if hop == self.hops:
            payload_columns = {
                name: values for name, values in keys.items() if name != self.address
            }
            return pack_shuffle_blocks(payload_columns, keys[self.address])
        num_buckets = self.fan_out**hop
        num_salts = self.fan_out ** (self.hops - hop)
        bucket = mix64(keys[self.address].astype(np.uint64)) % num_buckets
        return pack_shuffle_blocks(
            keys, bucket.astype(np.int64) * num_salts + sender_id % num_salts
        )


def plan_route(destination_col: str, num_destinations: int) -> Route:
    """Plan the route with the fewest hops for an estimated number of destinations."""
    hops = max(1, ceil(log(num_destinations, MOST_PARCELS_PER_SENDER)))
    return Route(destination_col, hops, ceil(num_destinations ** (1 / hops)))


def deliver(blocks_df: DataFrame, route: Route, hop: int = 1) -> DataFrame:
    """Shuffle blocks until ``to`` is their final destination. A negative ``to`` passes through."""

    def route_group(group):
        destination = group["to"][0].as_py()
        return (
            forward_shuffle_blocks(group)
            if destination < 0
            else route.send(unpack_shuffle_blocks(group), destination, hop + 1)
        )

    if hop == route.hops:
        return blocks_df
    return deliver(
        group_by_destination(blocks_df).applyInArrow(route_group, SHUFFLE_BLOCK_SCHEMA),
        route,
        hop + 1,
    )


def group_by_destination(df: DataFrame) -> GroupedData:
    """Group by ``to``. Groups are few and large, so assign partitions round-robin, not by hash."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    assigned_df = df.withColumn("task", pmod("to", lit(num_partitions)).cast("int"))
    return assigned_df.repartitionById(num_partitions, col("task")).groupBy(
        "task", "to"
    )


def forward_shuffle_blocks(group: pa.Table) -> pa.Table:
    """Pass through the blocks of one ``group_by_destination`` group, dropping the ``task`` column."""
    return group.drop_columns("task")


def pack_shuffle_blocks(keys: Keys, destinations: np.ndarray) -> pa.Table:
    """Pack keys into one block per distinct destination, preserving their order."""
    codes, first_indices = factorize_rows(destinations)
    order = np.argsort(
        codes.astype(np.min_scalar_type(len(first_indices))), kind="stable"
    )
    payloads = [
        pack({name: values[indices] for name, values in keys.items()})
        for indices in np.split(order, np.cumsum(np.bincount(codes)))[:-1]
    ]
    return pa.table(
        {"to": destinations[first_indices], "payload": pa.array(payloads, pa.binary())}
    )


def unpack_shuffle_blocks(blocks: pa.Table) -> Keys:
    """Unpack and concatenate all blocks. With no blocks, any column lookup returns an empty array."""
    chunks = [unpack(payload.as_py()) for payload in blocks["payload"]]
    if not chunks:
        return defaultdict(partial(np.zeros, 0, np.int64))
    return {
        name: np.concatenate([chunk[name] for chunk in chunks]) for name in chunks[0]
    }


def pack(keys: Keys) -> bytes:
    """Serialize and compress keys.

    Signed integers (positions and ids) are delta-encoded, so they compress to about a byte each.
    """
    columns = {}
    for name, values in keys.items():
        if values.dtype.kind == "i":
            values = np.concatenate([values[:1], values[1:] - values[:-1]])
        columns[name] = values.tobytes(), values.dtype.str
    return zstandard.compress(pickle.dumps(columns), 1)


def unpack(payload: bytes) -> Keys:
    keys = {}
    for name, encoded in pickle.loads(zstandard.decompress(payload)).items():
        values = np.frombuffer(*encoded)
        keys[name] = (
            values.cumsum(dtype=values.dtype) if values.dtype.kind == "i" else values
        )
    return keys
