"""Table access for data lake layers and directories of Parquet extracts."""

from collections.abc import Mapping
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from hirelake import schemas
from hirelake.concurrency import run_concurrently
from hirelake.sources.files import Location
from hirelake.sources.table import PARQUET, Table
from hirelake.spreading import repartition_for_write

DELTA = "delta"
TABLE_FORMATS = (PARQUET, "orc", DELTA)


class TableSource(Protocol):
    """A source of tables that jobs can read by name."""

    def read(self, name: str) -> DataFrame:
        """Read the named table with all its columns."""


class Layer:
    """A data lake layer with one subdirectory per table."""

    def __init__(self, location: Location, table_format: str = PARQUET):
        self.spark = location.spark
        self.location = location
        self.table_format = table_format

    def path(self, name: str) -> str:
        return str(self.location / name)

    def table_names(self) -> list[str]:
        return [
            name for name in self.location.names() if (self.location / name).is_folder()
        ]

    def table(self, name: str) -> Table:
        """Return a table for in-place updates. These need plain files, so Parquet replaces Delta."""
        table_format = PARQUET if self.table_format == DELTA else self.table_format
        return Table(self.spark, self.location / name, table_format)

    def has(self, name: str) -> bool:
        return self.table(name).exists()

    def read(self, name: str) -> DataFrame:
        return Table(self.spark, self.location / name, self.table_format).read()

    def store(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        **options: object,
    ) -> DataFrame:
        """Overwrite the table and read it back. A failed write leaves existing data intact."""
        rows = repartition_for_write(rows, partition_by)
        if self.table_format == DELTA:
            rows.write.save(
                self.path(name), DELTA, "overwrite", partition_by, **options
            )
        else:
            self.table(name).replace(rows, partition_by, **options)
        return self.read(name)

    def store_all(
        self,
        tables: Mapping[str, DataFrame],
        partitions: Mapping[str, str] | None = None,
    ) -> dict[str, DataFrame]:
        """Overwrite tables concurrently, with optional partition columns, and read them back."""
        partition_cols = partitions or {}
        writes = [
            partial(self.store, name, df, partition_cols.get(name))
            for name, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, writes), strict=True))

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to the named table, creating it if it does not exist."""
        if self.table_format == DELTA:
            rows.write.save(self.path(name), DELTA, "append")
        else:
            self.table(name).append(rows)


class Lake:
    """The data lake layers under one base path. The ``delta`` format requires the Delta connector.

    ``by_delivery_day`` partitions ingested events in bronze and silver by ``received_date``, so
    daily runs scan only new partitions. This is worthwhile once a day's data fills a file.
    """

    def __init__(
        self,
        spark: SparkSession,
        base: object,
        table_format: str = PARQUET,
        by_delivery_day: bool = False,
    ):
        if table_format not in TABLE_FORMATS:
            raise ValueError(f"the table format must be one of {TABLE_FORMATS}")
        self.spark = spark
        self.base = Location(spark, base)
        self.table_format = table_format
        self.partitions = (
            {"workflow_events": schemas.RECEIVED_DATE} if by_delivery_day else {}
        )
        self.bronze = self.layer("bronze")
        self.silver = self.layer("silver")
        self.gold = self.layer("gold")
        self.quality = self.layer("quality")
        self.reporting = self.layer("reporting")

    def layer(self, name: str) -> Layer:
        return Layer(self.base / name, self.table_format)


def _declared_table_property(name: str) -> property:
    return property(lambda extract: extract.declared(name))


class Extract:
    """A directory of Parquet tables named ``<name>.parquet``, or ``<name>`` as in a bronze layer.

    Each table is exposed as a property that reads it through ``declared``.
    """

    jobs = _declared_table_property("jobs")
    candidates = _declared_table_property("candidates")
    education = _declared_table_property("education")
    applications = _declared_table_property("applications")
    workflow_events = _declared_table_property("workflow_events")
    application_updates = _declared_table_property("application_updates")
    job_updates = _declared_table_property("job_updates")
    raw_files = _declared_table_property("raw_files")
    volume_history = _declared_table_property("volume_history")

    def __init__(self, spark: SparkSession, data_dir: object):
        self.spark = spark
        self.folder = Location(spark, data_dir)
        self._opened: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        suffixed_path = self.folder / f"{name}.parquet"
        return str(suffixed_path if suffixed_path.exists() else self.folder / name)

    def read(self, name: str) -> DataFrame:
        """Read the table with the schema inferred from its files."""
        if name not in self._opened:
            self._opened[name] = self.spark.read.parquet(self.path(name))
        return self._opened[name]

    def declared(self, name: str) -> DataFrame:
        """Read only the table's declared columns, without opening files to infer the schema."""
        df = self.as_stored(name)
        declared_cols = schemas.TABLES[name].names
        return df if df.columns == declared_cols else df.select(declared_cols)

    def as_stored(self, name: str) -> DataFrame:
        """Read like ``declared``, but with all partition columns last, even undeclared ones."""
        return self.spark.read.schema(schemas.TABLES[name]).parquet(self.path(name))

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """Read several tables with their declared schemas, keyed by table name."""
        return {name: self.declared(name) for name in names}
