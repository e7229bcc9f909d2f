"""Strict parsers for CSV fields. Each returns null for invalid input instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, when

_UNSIGNED_INT_PATTERN = r"\A[0-9]{1,18}\z"
_UNSIGNED_NUMBER_PATTERN = r"\A[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def strip(text: Column) -> Column:
    """Remove spaces and carriage returns from both ends."""
    return btrim(text, lit(" \r"))


def parse_unsigned_int(text: Column, max_value: int | None = None) -> Column:
    """Parse 1 to 18 ASCII digits as a long, rejecting values above ``max_value`` if given."""
    number = when(text.rlike(_UNSIGNED_INT_PATTERN), text.try_cast("long"))
    return number if max_value is None else when(number <= max_value, number)


def probability(text: Column) -> Column:
    """Parse an unsigned number in [0, 1], such as ``1``, ``0.25`` or ``3e-05``."""
    number = when(text.rlike(_UNSIGNED_NUMBER_PATTERN), text.try_cast("double"))
    return when(number <= 1, number)


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a valid timestamp formatted exactly as ``yyyy-MM-dd HH:mm:ss``."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
