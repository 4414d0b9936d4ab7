"""Strict string parsers that return null for invalid input instead of raising.

Spark's casts alone are too lenient for ingestion: they trim whitespace and accept exponents, NaN and partial dates.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import length, split, when

Parser = Callable[[Column], Column]


def make_text_parser(max_code_points: int) -> Parser:
    return lambda text: when(length(text) <= max_code_points, text)


def whole_number(text: Column) -> Column:
    return _null_unless_matches(text, r"-?[0-9]{1,18}").try_cast("bigint")


def decimal_number(text: Column) -> Column:
    return _null_unless_matches(text, r"-?[0-9]{1,18}(\.[0-9]+)?").try_cast("double")


def iso_date(text: Column) -> Column:
    """Parse a valid yyyy-MM-dd date in the years 0001 to 9999."""
    return _null_unless_matches(text, r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}").try_cast(
        "date"
    )


def clock_time(text: Column) -> Column:
    """Validate a time from 00:00 to 23:59 and return it as a string."""
    return _null_unless_matches(text, r"([01][0-9]|2[0-3]):[0-5][0-9]")


def version_numbers(text: Column) -> Column:
    """Parse a dotted version into an integer array that sorts numerically (1.9 < 1.9.1 < 1.10)."""
    return split(
        _null_unless_matches(text, r"[0-9]{1,9}+(?:\.[0-9]{1,9}+)*+"), r"\."
    ).cast("array<int>")


def _null_unless_matches(text: Column, pattern: str) -> Column:
    # Anchor with \z because $ would accept a trailing newline.
    return when(text.rlike(rf"\A(?:{pattern})\z"), text)
