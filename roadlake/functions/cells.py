"""Strict parsers for string cells. Invalid input yields null and never raises."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A-?[0-9]+\z"
PLAIN_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"

# Wide enough for any real price, and narrow enough for Spark to sum and average without rounding.
DECIMAL_TYPE = "decimal(28,14)"


def integer(text: Column, data_type: str = "int") -> Column:
    """Parse digits with an optional minus sign as ``data_type``; null if invalid or on overflow."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def is_null_or_integer(text: Column) -> Column:
    """Check whether a cell is null or a 32-bit integer."""
    return text.isNull() | integer(text).isNotNull()


def is_plain_decimal(text: Column) -> Column:
    """Check whether a string is a number with no exponent, spaces or decimal comma."""
    return text.rlike(PLAIN_DECIMAL_PATTERN)


def parse_plain_decimal(text: Column) -> Column:
    """Parse a plain decimal string as a double."""
    return F.when(is_plain_decimal(text), text.try_cast("double"))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def normalize_text(text: Column) -> Column:
    """Trim and lowercase a string for name matching, preserving accents."""
    return F.lower(F.trim(text))
