"""Strict casts for staged strings. Leading and trailing spaces are ignored; invalid values become null.

Spark's built-in casts are too lenient for a feed: they accept ``1e2`` as a decimal, ``yes`` as a boolean and ``2024``
as a date. Each cast therefore validates the format first and leaves range checks and rounding to ``try_cast``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import when

# Accepted formats, by type.
_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_FALSE = r"(?i:false)|[+-]?0++"
_TRUE = r"(?i:true)|[+-]?0*+[1-9][0-9]*+"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *+(?:{pattern}) *+\z")


def safe_smallint(text: Column) -> Column:
    """Parse an optionally signed integer from -32768 to 32767."""
    return when(_matches_pattern(text, _INTEGER), text.try_cast("smallint"))


def safe_decimal(text: Column, decimal_type: str) -> Column:
    """Parse an optionally signed number in plain decimal notation, rounding half away from zero to ``decimal_type``."""
    return when(_matches_pattern(text, _DECIMAL), text.try_cast(decimal_type))


def safe_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return when(_matches_pattern(text, _DATE), text.try_cast("date"))


def safe_flag(text: Column) -> Column:
    """Parse a boolean from case-insensitive ``true``/``false`` or an integer of any length (nonzero is true)."""
    return when(_matches_pattern(text, _FALSE), False).when(
        _matches_pattern(text, _TRUE), True
    )


def cast_text(text: Column, type_name: str) -> Column:
    """Cast ``text`` to the Spark type named ``type_name``."""
    if type_name == "string":
        return text
    if type_name.startswith("decimal"):
        return safe_decimal(text, type_name)
    return {"smallint": safe_smallint, "date": safe_date, "boolean": safe_flag}[
        type_name
    ](text)
