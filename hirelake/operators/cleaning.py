"""Row-level cleaning: parse date strings and flatten nested columns."""

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, to_json
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from hirelake.functions.columns import column
from hirelake.functions.dates import DateStyle, column_as_date, parse_date
from hirelake.operators.frames import count_by


def clean_dates(
    df: DataFrame, *date_cols: str, style: DateStyle = DateStyle.LENIENT
) -> DataFrame:
    """Replace the given columns with parsed dates. Idempotent and never drops rows."""
    return df.withColumns({name: column_as_date(df, name, style) for name in date_cols})


def profile_date_strings(df: DataFrame, date_col: str) -> DataFrame:
    """Return each distinct date string with its row count and lenient and strict parse results."""
    raw_text = col("raw_text")
    return count_by(
        df.select(column(date_col).alias("raw_text")), "raw_text"
    ).withColumns(
        {
            "date_value": parse_date(raw_text),
            "strict_date": parse_date(raw_text, DateStyle.STRICT),
        }
    )


def flatten(df: DataFrame, separator: str = ".") -> DataFrame:
    """Flatten structs into columns named by field path, and serialize arrays and maps as JSON."""
    leaves = list(_iter_leaf_fields([], df.schema))
    name_counts = Counter(separator.join(path) for path, _ in leaves)
    if duplicates := [name for name, count in name_counts.items() if count > 1]:
        raise ValueError(
            f"flattening with {separator!r} gives several columns named {duplicates}"
        )
    return df.select(
        *(
            _flatten_leaf(path, data_type).alias(separator.join(path))
            for path, data_type in leaves
        )
    )


def leaf_types(df: DataFrame, separator: str = ".") -> dict[str, DataType]:
    """Map each column name produced by ``flatten`` to its data type before flattening."""
    return {
        separator.join(path): data_type
        for path, data_type in _iter_leaf_fields([], df.schema)
    }


def _iter_leaf_fields(
    path: list[str], data_type: DataType
) -> Iterator[tuple[list[str], DataType]]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_leaf_fields([*path, field.name], field.dataType)
    else:
        yield path, data_type


def _flatten_leaf(path: list[str], data_type: DataType) -> Column:
    value = reduce(getitem, path[1:], column(path[0]))
    if isinstance(data_type, (ArrayType, MapType)):
        return to_json(value, {"ignoreNullFields": "false"})
    return value
