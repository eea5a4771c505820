"""Predicates and normalization for staged strings, which are otherwise compared exactly."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import rtrim, translate, trim


def is_blank(text: Column) -> Column:
    """Return true for null, empty or space-only strings. The result is never null."""
    return text.isNull() | (trim(text) == "")


def normalize_id(text: Column) -> Column:
    """Trim trailing spaces and lowercase ASCII letters, matching how a case-insensitive database compares IDs."""
    return translate(rtrim(text), ascii_uppercase, ascii_lowercase)
