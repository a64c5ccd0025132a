"""Upserts into stored tables.

A merge scans the target's key columns to find the files that contain a source key, and rewrites
only those. The output is range-partitioned by key, so later merges on nearby keys, such as recent
ids, also touch few files.

In a large table that is already range-partitioned, unchanged rows are copied without a shuffle.
Only updated and inserted rows are sorted, and they are written to separate files. Once too much
data is unclustered in this way, the next merge that touches most of the table reclusters all of it.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64
from pyspark.sql.types import IntegralType, StringType

from hirelake.functions.columns import all_not_null, column
from hirelake.operators.skew import lookup_join
from hirelake.operators.upsert import (
    MAX_BROADCAST_ROWS,
    ReplaceIf,
    latest_per_key,
    prefilter_by_key_hash,
    find_non_null_duplicate_keys,
    upsert,
)
from hirelake.sources.files import Location
from hirelake.sources.scratch import (
    materialize,
    materialize_parts,
    materialized,
    temporary_folder,
)
from hirelake.sources.table import WHOLE_TABLE, TableProperties, Table
from hirelake.spreading import (
    repartition_for_write,
    range_partition_and_sort,
    input_bytes,
    is_small,
)

log = logging.getLogger(__name__)

BATCH = "batch_no"
UPDATE_ORDER = (BATCH, "update_id")
REPLACED_BY = "replaced_by_batch"

# Target file size for merges. A table up to this size is simply rewritten in full.
FILE_BYTES = 64 * 1024**2

# Table property: bytes stored outside their key range. If unset, assume all data is unclustered.
_DISPLACED = "displaced_bytes"
_MOST_DISPLACED_SHARE = 0.25

_KEY_HASH = "_key_hash"
_RECEIVED = "received_at"
_PERIOD = "delivery_period"


class DuplicateKeyError(ValueError):
    """The merge source contains duplicate keys, so the row to apply is ambiguous."""


def seed_table(table: Table, rows: DataFrame, keys: Sequence[str]) -> Table:
    """Create a merge target from materialized rows if it does not exist."""
    if not table.exists():
        _create_table(table, rows, keys, {})
    return table


def merge(
    table: Table,
    source: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    replace_if: ReplaceIf | None = None,
    notes: TableProperties | None = None,
) -> None:
    """Upsert the source: update all columns of matched rows and insert unmatched source rows.

    The source is deduplicated by key, keeping the latest row by ``order``; without an order,
    duplicates raise ``DuplicateKeyError``. A missing table is created from the source. Any error
    leaves the table unchanged.
    """
    source = _conform_to_schema(source, table, keys, order)
    if order:
        source = latest_per_key(source, keys, order)
    with materialized(source) as source:
        if not order and (
            duplicates := find_non_null_duplicate_keys(source, keys).take(5)
        ):
            sample_keys = [row.asDict() for row in duplicates]
            raise DuplicateKeyError(f"repeated keys, among them {sample_keys}")
        merge_into(
            table,
            source,
            keys,
            partial(upsert, keys=keys, replace_if=replace_if),
            notes,
        )


def merge_batches(
    table: Table,
    updates: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    history: Table | None = None,
) -> None:
    """Merge batches by ascending ``batch_no``, keeping each key's latest row by ``order``.

    Batches must arrive complete. Those up to the last committed batch are skipped, so an
    interrupted run can be retried. If ``history`` is given, the rows each batch replaces are
    archived there for ``read_after_batch``; the table then needs a ``batch_no`` column that is null
    in its initial rows.
    """
    if history and table.exists() and BATCH not in table.schema().names:
        raise ValueError(
            f"to keep a history, {table.location} needs the column {BATCH}"
        )
    pending = _conform_to_schema(
        _filter_pending_updates(table, updates), table, keys, [BATCH, *order]
    )
    _apply_batches(table, latest_per_key(pending, [BATCH, *keys], order), keys, history)


def read_after_batch(table: Table, history: Table, batch_no: int) -> DataFrame:
    """Return a snapshot of the table as of batch ``batch_no``, inclusive."""
    df = table.read()
    if history.exists():
        # A batch interrupted after writing its history has not replaced those rows yet.
        last_batch_no = table.notes().get(BATCH, batch_no)
        replaced = history.read().filter(
            col(REPLACED_BY).between(batch_no + 1, last_batch_no)
        )
        df = df.unionByName(replaced.drop(REPLACED_BY))
    return df.filter(col(BATCH).isNull() | (col(BATCH) <= batch_no)).drop(BATCH)


def merge_batches_strictly(
    table: Table, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge like ``merge_batches``, but reject an entire batch if it contains duplicate keys.

    Later batches still apply. Returns the rejected batches' duplicate keys and their ``row_count``.
    """
    updates = _conform_to_schema(updates, table, keys, [BATCH])
    duplicates = find_non_null_duplicate_keys(updates, [BATCH, *keys])
    rejected = dict(duplicates.groupBy(BATCH).count().collect())
    for batch_no, count in sorted(rejected.items()):
        log.warning(
            "Refused batch %d for %s: %d keys repeat", batch_no, table.location, count
        )
    _apply_batches(
        table,
        _filter_pending_updates(table, updates).filter(~col(BATCH).isin(*rejected)),
        keys,
    )
    return duplicates


def merge_deliveries(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    period: Column,
) -> None:
    """Upsert each key's latest row by ``received_at`` and then ``order``, one ``period`` at a time.

    The period is an integer that increases with ``received_at``. The latest merged timestamp is
    saved as a watermark in the table properties, and later runs resume from it, even mid-period.
    """
    received_at = col(_RECEIVED)
    order = [_RECEIVED, *order]
    rows = _conform_to_schema(rows, table, keys, order)
    if saved_watermark := table.notes().get(_RECEIVED):
        watermark = lit(saved_watermark).cast(rows.schema[_RECEIVED].dataType)
        # Reprocess the watermark timestamp for late rows. Only null-key rows could be duplicated.
        null_key_at_watermark = (received_at == watermark) & ~all_not_null(keys)
        missing = rows.filter(null_key_at_watermark).exceptAll(
            table.read().filter(null_key_at_watermark)
        )
        rows = rows.filter((received_at >= watermark) & ~null_key_at_watermark).union(
            missing
        )
    latest = latest_per_key(rows.withColumn(_PERIOD, period), [_PERIOD, *keys], order)
    with temporary_folder(table.spark, "deliveries") as temp_dir:
        for batch in materialize_parts(latest, _PERIOD, temp_dir).values():
            (watermark,) = batch.agg(F.max(received_at).cast("string")).first()
            merge_into(
                table, batch, keys, partial(upsert, keys=keys), {_RECEIVED: watermark}
            )


def merge_into(
    table: Table,
    source: DataFrame,
    keys: Sequence[str],
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    notes: TableProperties | None = None,
) -> None:
    """Rewrite the files that contain a source key with ``merge_fn(their rows, source)``.

    ``merge_fn`` must handle each key independently and preserve unmatched rows from either side,
    because those rows may bypass it. A missing table is created from the source. The source must be
    materialized, as it is read several times.
    """
    if not table.exists():
        _create_table(table, source, keys, notes or {})
        return
    target = table.read()
    if input_bytes(target) + input_bytes(source) <= FILE_BYTES:
        merged = repartition_for_write(merge_fn(target, source), table.partition_by())
        table.rewrite([WHOLE_TABLE], merged, notes=notes)
        return
    with temporary_folder(table.spark, "merge") as temp_dir:
        _merge_into_files(table, source, keys, merge_fn, notes or {}, temp_dir)


def _merge_into_files(
    table: Table,
    source: DataFrame,
    keys: Sequence[str],
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    notes: TableProperties,
    temp_dir: Location,
) -> None:
    table_df = table.read()
    partition_col = table.partition_by()
    key_hashes = materialize(
        _find_matching_key_hashes(table_df, source, keys), temp_dir
    )
    matches_per_file = dict(key_hashes.groupBy("_file").count().collect())
    touched_files = list(map(table.location.entry_of, matches_per_file))
    target = table.read(touched_files)
    sort_cols = [partition_col, *keys] if partition_col else keys
    table_bytes, target_bytes, source_bytes = map(
        input_bytes, (table_df, target, source)
    )
    displaced_bytes = table.notes().get(_DISPLACED, table_bytes)

    if sum(matches_per_file.values()) > MAX_BROADCAST_ROWS:
        merged = merge_fn(target, source)
    else:
        matched, unchanged = _split_by_hash(target, key_hashes, keys)
        updates, inserts = _split_by_hash(source, key_hashes, keys)
        matched = materialize(matched, temp_dir)
        inserts = inserts.select(*map(column, target.columns))
        changed = merge_fn(matched, updates).unionByName(inserts)
        total_displaced_bytes = displaced_bytes + input_bytes(matched)
        if (
            not is_small(target)
            and total_displaced_bytes <= table_bytes * _MOST_DISPLACED_SHARE
        ):
            changed = range_partition_and_sort(
                changed, sort_cols, input_bytes(matched) + source_bytes, FILE_BYTES
            )
            merged = unchanged.unionByName(changed)
            table.rewrite(
                touched_files,
                merged,
                notes={**notes, _DISPLACED: total_displaced_bytes},
            )
            return
        if not is_small(target) and target_bytes > table_bytes / 2:
            # Recluster the full table: unclustered rows may be in files this merge does not touch.
            touched_files = [WHOLE_TABLE]
            target_bytes = table_bytes
            _, unchanged = _split_by_hash(table_df, key_hashes, keys)
        merged = unchanged.unionByName(changed)
    merged = range_partition_and_sort(
        merged, sort_cols, target_bytes + source_bytes, FILE_BYTES
    )
    displaced_bytes = min(displaced_bytes, table_bytes - target_bytes)
    table.rewrite(touched_files, merged, notes={**notes, _DISPLACED: displaced_bytes})


def _create_table(
    table: Table, rows: DataFrame, keys: Sequence[str], notes: TableProperties
) -> None:
    if (size := input_bytes(rows)) > FILE_BYTES:
        rows = range_partition_and_sort(rows, keys, size, FILE_BYTES)
        notes = {**notes, _DISPLACED: 0}
    table.replace(rows, notes=notes)


def _conform_to_schema(
    source: DataFrame, table: Table, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Cast the source to the table's schema, retaining any extra ordering columns."""
    if not keys:
        raise ValueError("a merge needs at least one key column")
    if not table.exists():
        return source
    schema = table.schema()
    return source.select(
        *(column(field.name).cast(field.dataType) for field in schema),
        *(column(name) for name in order if name not in schema.names),
    )


def _filter_pending_updates(table: Table, updates: DataFrame) -> DataFrame:
    last_batch_no = table.notes().get(BATCH)
    return (
        updates if last_batch_no is None else updates.filter(col(BATCH) > last_batch_no)
    )


def _apply_batches(
    table: Table, updates: DataFrame, keys: Sequence[str], history: Table | None = None
) -> None:
    def upsert_batch(batch_no: int, target: DataFrame, batch: DataFrame) -> DataFrame:
        if history:
            replaced = lookup_join(
                target, batch.select(*map(column, keys)), keys, "semi"
            )
            replaced = replaced.withColumn(REPLACED_BY, lit(batch_no).cast("long"))
            history.rewrite([f"{REPLACED_BY}={batch_no}"], replaced, REPLACED_BY)
        return upsert(target, batch, keys)

    needs_batch_col = history or (table.exists() and BATCH in table.schema().names)
    with temporary_folder(table.spark, "batches") as temp_dir:
        for batch_no, batch in materialize_parts(updates, BATCH, temp_dir).items():
            if needs_batch_col:
                batch = batch.withColumn(
                    BATCH, lit(batch_no).cast(updates.schema[BATCH].dataType)
                )
            merge_into(
                table, batch, keys, partial(upsert_batch, batch_no), {BATCH: batch_no}
            )


def _find_matching_key_hashes(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return distinct (``_file``, key hash) pairs for target keys that may be in the source."""
    target = target.select(
        *map(column, keys), col("_metadata.file_path").alias("_file")
    )
    source = source.filter(all_not_null(keys))
    first_key = column(keys[0])
    if isinstance(target.schema[keys[0]].dataType, (StringType, IntegralType)):
        # This range filter enables data skipping when the table is clustered by key.
        target = target.filter(
            first_key.between(*source.agg(F.min(first_key), F.max(first_key)).first())
        )
    matches = prefilter_by_key_hash(target, source, keys)
    return matches.select(
        "_file", xxhash64(*map(column, keys)).alias(_KEY_HASH)
    ).distinct()


def _split_by_hash(
    rows: DataFrame, key_hashes: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (matched, unmatched) by key hash, broadcasting to avoid a shuffle."""
    hashed = rows.withColumn(_KEY_HASH, xxhash64(*map(column, keys)))
    lookup = broadcast(key_hashes.select(_KEY_HASH))
    return tuple(
        hashed.join(lookup, _KEY_HASH, how).drop(_KEY_HASH) for how in ("semi", "anti")
    )
