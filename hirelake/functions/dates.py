"""Date parsing for columns that mix three formats: 2024-03-05, 03/05/2024 and 05-Mar-2024.

Each string is matched to a format, reordered to year-month-day and cast. This takes one cast per
row, returns null instead of raising on invalid input, and is independent of ANSI mode and the
session's time parser policy.
"""

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat_ws,
    dayofmonth,
    instr,
    length,
    lit,
    locate,
    lower,
    ltrim,
    split,
    substring,
    substring_index,
    when,
)
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from hirelake.functions.columns import column, prevent_filter_pushdown

# English month names; abbreviations use the first three letters.
_MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
_SHORT_MONTHS = tuple(month[:3] for month in _MONTHS)


class DateStyle(Enum):
    """Parsing strictness for the three supported date formats."""

    STRICT = "strict"
    """The entire string must be a zero-padded date with a numeric or three-letter month."""

    UNPADDED = "unpadded"
    """Like ``STRICT``, but allows single-digit days and months."""

    LENIENT = "lenient"
    """Like ``UNPADDED``, but allows surrounding spaces, full month names and a trailing time."""


def _date_patterns(style: DateStyle) -> list[str]:
    """Return regexes for the year-first, month-first and day-first formats."""
    is_lenient = style is DateStyle.LENIENT
    digits = r"\d\d" if style is DateStyle.STRICT else r"\d\d?"
    year = r"(?!0000)\d{4}"
    month_names = "|".join(_SHORT_MONTHS + _MONTHS if is_lenient else _SHORT_MONTHS)
    start, end = (r"^ *", r"(?:[T ]|\s*\z)") if is_lenient else ("^", r"\z")
    return [
        f"{start}{year}-{digits}-{digits}{end}",
        f"{start}{digits}/{digits}/{year}{end}",
        f"{start}{digits}-(?i:{month_names})-{year}{end}",
    ]


def _split_date_parts(text: Column, separator: str) -> tuple[Column, Column, Column]:
    """Split a date string into its two leading fields and the year."""
    prefix = substring_index(text, separator, 2)
    year = substring(text, length(prefix) + 2, 4)
    first, second = (substring_index(prefix, separator, count) for count in (1, -1))
    return ltrim(first), second, year


def _month_first_to_iso(text: Column) -> Column:
    month, day, year = _split_date_parts(text, "/")
    return concat_ws("-", year, month, day)


def _day_first_to_iso(text: Column) -> Column:
    day, month_name, year = _split_date_parts(text, "-")
    short_months = split(lit(" ".join(_SHORT_MONTHS)), " ")
    month = array_position(short_months, lower(substring(month_name, 1, 3)))
    return concat_ws("-", year, month, day)


def parse_date(text: Column, style: DateStyle = DateStyle.LENIENT) -> Column:
    """Parse a date string, ignoring any time and UTC offset. Return null for invalid dates."""
    year_first, month_first, day_first = _date_patterns(style)
    iso_text = (
        when(text.rlike(month_first), _month_first_to_iso(text))
        .when(text.rlike(day_first), _day_first_to_iso(text))
        .when(text.rlike(year_first), text)
    )
    if style is DateStyle.LENIENT:
        # Most values start with yyyy-MM-; checking the dashes is several times faster than a regex.
        has_iso_prefix = (
            (instr(text, "-") == 5) & (locate("-", text, 6) == 8) & (text >= "0001")
        )
        iso_text = when(has_iso_prefix, text).otherwise(iso_text)
    return iso_text.try_cast("date")


def column_as_date(
    df: DataFrame, col_name: str, style: DateStyle = DateStyle.LENIENT
) -> Column:
    """Return a column as a date, casting date and timestamp types and parsing strings."""
    if isinstance(
        df.schema[col_name].dataType, (DateType, TimestampType, TimestampNTZType)
    ):
        return column(col_name).cast("date")
    return parse_date(column(col_name), style)


def with_date(df: DataFrame, col_name: str, alias: str | None = None) -> DataFrame:
    """Convert a column to a date, in place or as ``alias``, blocking predicate pushdown on it."""
    return df.withColumn(
        alias or col_name, prevent_filter_pushdown(column_as_date(df, col_name))
    )


def with_valid_date(
    df: DataFrame, col_name: str, alias: str | None = None
) -> DataFrame:
    """Apply ``with_date`` and drop rows whose date is null or cannot be parsed."""
    return with_date(df, col_name, alias).filter(column(alias or col_name).isNotNull())


def date_key(date_col: Column) -> Column:
    """Return the date as an integer key in yyyyMMdd format."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + dayofmonth(date_col)
