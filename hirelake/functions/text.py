"""Normalization of user-entered text fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    trim,
    when,
)

MIN_PHONE_DIGITS = 7


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase the text."""
    return lower(trim(text))


def normalize_email(email: Column) -> Column:
    """Trim and lowercase an email address. Return null for placeholders without an ``@``."""
    return when(email.contains("@"), normalize_text(email))


def normalize_phone(phone: Column) -> Column:
    """Strip non-digit characters. Return null if fewer than ``MIN_PHONE_DIGITS`` remain."""
    digits = regexp_replace(phone, "[^0-9]+", "")
    return when(length(digits) >= MIN_PHONE_DIGITS, digits)


def words(text: Column | str) -> Column:
    """Split the text into lowercase alphanumeric tokens."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)
