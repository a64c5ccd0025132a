"""Helpers for passing text to Python workers in size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from hirelake.functions.columns import column
from hirelake.spreading import input_bytes

# Approximate text bytes per batch. A batch may exceed this by one document of any length.
BATCH_BYTES = 4 * 1024**2

Columns = Mapping[str, object]


def clean_text_column(col_name: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(column(col_name).cast("string")), lit(""))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's columns."""
    texts = docs.select(
        column(id_col).alias("doc_id"), clean_text_column(text_col).alias("text")
    )
    return ensure_min_partitions(texts)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition the input if it is too small for its scan to produce one task per core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if input_bytes(df) < parallelism * BATCH_BYTES
        else df
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def total_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


def schema_with_doc_id(texts: DataFrame, ddl: str) -> StructType:
    """Build a schema with ``doc_id``, typed as in ``texts``, followed by the fields in ``ddl``."""
    id_field = StructField("doc_id", texts.schema["doc_id"].dataType)
    return StructType([id_field, *StructType.fromDDL(ddl)])


def spark_and_arrow_schemas(schema: StructType | str) -> tuple[StructType, pa.Schema]:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return schema, to_arrow_schema(schema)


def split_batch(
    batch: pa.RecordBatch, row_sizes: np.ndarray, most: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch evenly, limiting the total row size of each slice to roughly ``most``."""
    cumulative_sizes = np.cumsum(row_sizes + 1)
    total_size = cumulative_sizes.max(initial=1)
    offsets = np.searchsorted(
        cumulative_sizes,
        np.linspace(0, total_size, -(-total_size // most) + 1),
        side="right",
    )
    return filter(len, map(batch.slice, offsets, np.diff(offsets)))


def limit_batch_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches, limiting the ``text`` in each slice to roughly ``BATCH_BYTES``."""
    for batch in batches:
        yield from split_batch(
            batch, pc.binary_length(batch["text"]).to_numpy(), BATCH_BYTES
        )


def map_text_batches(
    texts: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``batch_fn`` to each size-limited batch. It must return arrays keyed by column name."""
    schema, arrow_schema = spark_and_arrow_schemas(schema)

    def process_partition(batches):
        for batch in limit_batch_bytes(batches):
            yield pa.RecordBatch.from_pydict(batch_fn(batch), arrow_schema)

    return texts.mapInArrow(process_partition, schema)
