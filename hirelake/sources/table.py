"""A table stored as a plain directory of files, readable by any tool and safe from failed writes.

Spark's overwrite mode deletes the old data before the new data is written. Here each write is
first staged in ``_staged`` next to the table. It is then committed by moving the replaced files to
``_replaced`` and the staged files into the table. If a job fails mid-commit, the next writer
completes the commit. Concurrent writers are not supported. Nothing reads ``_replaced``, so any
retention period is safe.
"""

import json
from collections.abc import Iterable, Mapping
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hirelake.functions.columns import column
from hirelake.sources.files import Location
from hirelake.spreading import repartition_for_write

PARQUET = "parquet"
# Sentinel entry that refers to the entire table.
WHOLE_TABLE = ""

# Properties (``notes``) are committed with the data. Jobs track progress there to retry safely.
TableProperties = Mapping[str, Any]

# Stores the table properties and the schema, which cannot be inferred for an empty table.
_METADATA_FILE = "_table.json"
# Transaction logs reference data files by path, so those files must not be moved.
_TRANSACTION_LOG_DIRS = ("_spark_metadata", "_delta_log")


class Table:
    """A path-based table, optionally partitioned by a single column."""

    def __init__(self, spark: SparkSession, path: object, table_format: str = PARQUET):
        self.spark = spark
        self.location = Location(spark, path)
        self.table_format = table_format
        self._staged = self.location.beside("_staged")
        self._ready = self._staged / "ready.json"

    def exists(self) -> bool:
        self._complete()
        return (self.location / _METADATA_FILE).exists() or bool(self.location.names())

    def notes(self) -> dict[str, Any]:
        self._complete()
        return self._description().get("notes", {})

    def schema(self) -> StructType:
        self._complete()
        metadata = self._description()
        return (
            StructType.fromJson(metadata["schema"]) if metadata else self.read().schema
        )

    def partition_by(self) -> str | None:
        self._complete()
        if metadata := self._description():
            return metadata["partition_by"]
        partition_dir = next(
            (name for name in self.location.names() if "=" in name), None
        )
        if partition_dir and any(
            "=" in name for name in (self.location / partition_dir).names()
        ):
            raise ValueError(f"{self.location} is partitioned by several columns")
        return partition_dir and partition_dir.partition("=")[0]

    def read(self, entries: Iterable[str] | None = None) -> DataFrame:
        """Read the entire table, or only the given files or partition directories."""
        if self._ready.exists():
            raise OSError(
                f"{self.location} is being changed; if that job stopped, run it again"
            )
        metadata = self._description()
        schema = StructType.fromJson(metadata["schema"]) if metadata else None
        reader = self.spark.read.format(metadata.get("format", self.table_format))
        if entries is None:
            df = reader.load(self.location.path, schema=schema)
        else:
            schema = schema or self.read().schema
            paths = [f"{self.location}/{entry}" for entry in entries]
            df = reader.load(paths, schema=schema, basePath=self.location.path)
        column_order_matches = schema is None or df.columns == schema.names
        return df if column_order_matches else df.select(*map(column, schema.names))

    def declare(self, schema: StructType, partition_by: str | None = None) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._describe(self.location, schema, partition_by, {})

    def replace(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        notes: TableProperties | None = None,
        **options: object,
    ) -> None:
        """Overwrite the table with ``rows``, without repartitioning them."""
        self._complete()
        self._change([WHOLE_TABLE], rows, partition_by, notes or {}, options)

    def append(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        notes: TableProperties | None = None,
    ) -> None:
        """Append ``rows``, repartitioning to limit the number of files per partition."""
        self.rewrite([], repartition_for_write(rows, partition_by), partition_by, notes)

    def rewrite(
        self,
        entries: Iterable[str],
        rows: DataFrame,
        partition_by: str | None = None,
        notes: TableProperties | None = None,
    ) -> None:
        """Replace the given files or partitions with ``rows`` and update the table properties.

        ``partition_by`` applies only if the table has to be created.
        """
        if not self.exists():
            self.replace(rows, partition_by, notes)
            return
        self.table_format = self._description().get("format", self.table_format)
        table_dtypes = {
            field.name: field.dataType.simpleString() for field in self.schema()
        }
        if table_dtypes != dict(rows.dtypes):
            raise ValueError(
                f"{self.location} has the columns {table_dtypes}, not {rows.dtypes}"
            )
        if rows.columns != list(table_dtypes):
            rows = rows.select(*map(column, table_dtypes))
        entries = {*entries, _METADATA_FILE}
        if WHOLE_TABLE in entries or entries.issuperset(self.location.names()):
            entries = {WHOLE_TABLE}
        self._change(
            entries, rows, self.partition_by(), {**self.notes(), **(notes or {})}, {}
        )

    def _change(
        self,
        entries: Iterable[str],
        rows: DataFrame,
        partition_by: str | None,
        notes: TableProperties,
        options: Mapping[str, object],
    ) -> None:
        is_new = not self.location.exists()
        if not is_new and any(
            (self.location / name).exists() for name in _TRANSACTION_LOG_DIRS
        ):
            raise ValueError(
                f"{self.location} belongs to a stream or to Delta; change a copy"
            )
        staging_dir = self._staged / uuid4().hex
        try:
            writer = rows.write.options(**options)
            writer.save(staging_dir.path, self.table_format, partitionBy=partition_by)
            self._describe(staging_dir, rows.schema, partition_by, notes)
        except Exception:
            staging_dir.remove_own()
            raise
        if is_new:
            staging_dir.move_to(self.location)
            return
        replaced = [entry for entry in entries if (self.location / entry).exists()]
        manifest_file = staging_dir / "_moves.json"
        manifest_file.write_text(
            json.dumps({"change": staging_dir.name, "replaced": replaced})
        )
        manifest_file.move_to(self._ready)
        self._complete()
        staging_dir.remove_own()

    def _complete(self) -> None:
        """Complete a pending commit, if any, by applying its remaining file moves."""
        if not self._ready.exists():
            return
        manifest = json.loads(self._ready.read_text())
        archive_dir = self.location.beside("_replaced") / manifest["change"]
        for entry in manifest["replaced"]:
            if not (archive_dir / entry).exists():
                (self.location / entry).move_to(archive_dir / entry)
        _move_table_files(self._staged / manifest["change"], self.location)
        self._ready.move_to(archive_dir / f"_moves-{manifest['change']}.json")

    def _description(self) -> dict[str, Any]:
        metadata_file = self.location / _METADATA_FILE
        return json.loads(metadata_file.read_text()) if metadata_file.exists() else {}

    def _describe(
        self,
        table_dir: Location,
        schema: StructType,
        partition_by: str | None,
        notes: TableProperties,
    ) -> None:
        metadata = {
            "format": self.table_format,
            "schema": schema.toNullable().jsonValue(),
            "partition_by": partition_by,
            "notes": notes,
        }
        (table_dir / _METADATA_FILE).write_text(json.dumps(metadata))


def _move_table_files(source: Location, target: Location) -> None:
    if not source.exists():
        return
    if not target.exists():
        source.move_to(target)
        return
    for name in [*source.names(), _METADATA_FILE]:
        _move_table_files(source / name, target / name)
