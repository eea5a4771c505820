"""Column expressions that parse a line of text into RFC 4180 CSV cells.

Spark's CSV reader silently repairs malformed quoting and applies the first file's header to every file. The load has
to detect malformed files in order to reject them, so lines are split with these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    rtrim,
    split,
    substring,
    when,
)

# Cell values that represent null in source exports.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_QUOTED = r'"(?:[^"]++|"")*+"'
_CELL = rf'{_QUOTED}|[^",]*+'
_LINE = rf"\A(?>{_CELL})(?:,(?>{_CELL}))*+\z"
_LINES = rf'\A(?:(?>{_QUOTED}|[^",\r]*+)(?:[,\r]|\z))++\z'


def split_cells(line: Column) -> Column:
    """Split a line into cells, preserving their quotes. Return null if the quoting is malformed."""
    quoted_cells = regexp_extract_all(concat(lit(","), line), lit(f",({_CELL})"))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE), quoted_cells
    )


def has_valid_quoting(text: Column) -> Column:
    """Check that the quoting is valid in ``text``, which may hold several records separated by carriage returns."""
    return text.rlike(_LINES)


def split_on_unquoted_cr(line: Column) -> Column:
    """Split an LF-delimited line into records at carriage returns outside quotes."""
    text = rtrim(line, lit("\r"))
    records = regexp_extract_all(
        concat(text, lit("\r")), lit(r'((?:"[^"]*+"|[^\r])*+)\r')
    )
    return when(text.contains("\r"), records).otherwise(array(text))


def unquote(cell: Column) -> Column:
    """Strip the enclosing quotes from a ``split_cells`` cell and unescape doubled quotes."""
    inner = substring(cell, 2, length(cell) - 2)
    return when(cell.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        cell
    )


def null_if_token(text: Column) -> Column:
    """Replace values that exactly match one of the ``NULL_TOKENS`` with null."""
    return when(~text.isin(*NULL_TOKENS), text)
