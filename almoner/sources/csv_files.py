"""Strict validation and parsing of CSV files from a DataFrame of lines, using each file's own header.

All deliveries and feeds are validated in a single aggregation, and only one result per delivery and feed is collected.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode_outer,
    expr,
    first,
    get,
    isnotnull,
    isnull,
    lit,
    row_number,
    size,
    split,
    struct,
    transform,
    when,
)

from almoner.functions.csv_cells import null_if_token, split_cells, unquote
from almoner.sources.scratch import materialize

_FEED_KEYS = ["delivery", "feed"]
_BLOCK_KEYS = [*_FEED_KEYS, "file", "block"]


class FeedValidationResult(NamedTuple):
    """A feed's record count, including malformed records, and the error for its first invalid file, if any."""

    records: int
    fault: str | None


class CsvFiles:
    """Validates and parses the files in ``lines``. ``headers`` maps each feed's allowed header names to column names.

    Each row is one header or record, with columns ``line``, ``delivery``, ``feed``, ``file`` and ``src_file_name``.
    Within a file, lines are ordered by ``block`` and then ``place``, and a block must fit in a single task. One summary
    row per block is materialized in ``folder``.
    """

    def __init__(
        self, lines: DataFrame, headers: Mapping[str, Mapping[str, str]], folder: str
    ):
        self._lines = lines.where(col("feed").isin(*headers))
        self._headers = headers
        self._blocks = materialize(self._summaries(), folder)
        first_error = F.min(concat("src_file_name", lit(": "), "fault"))
        totals = self._blocks.groupBy(_FEED_KEYS).agg(F.sum("records"), first_error)
        self.verdicts = {
            (delivery, feed): FeedValidationResult(*result)
            for delivery, feed, *result in totals.collect()
        }

    def records(self, feed: str, number_as: str | None = None) -> DataFrame:
        """Return a feed's well-formed records, with ``delivery`` and ``src_file_name``.

        Missing cells and null tokens become null. ``number_as`` names an optional column for the 1-based row number
        within each delivery, ordered by file name and then by line. The window is partitioned by block and the offsets
        come from the block summaries, so the numbering is independent of block size.
        """
        lines = self._record_lines().where(col("feed") == feed)
        metadata_cols = ["delivery", "src_file_name"]
        if number_as:
            block_row_number = row_number().over(
                Window.partitionBy(_BLOCK_KEYS).orderBy("place")
            )
            lines = lines.withColumn(
                number_as, col("records_before") + block_row_number
            )
            metadata_cols.append(number_as)
        values = transform(
            "positions", lambda position: unquote(get("cells", position))
        )
        valid_lines = _with_cells(lines).where(_is_well_formed())
        parsed_records = valid_lines.select(
            *metadata_cols, transform(values, null_if_token).alias("row")
        )
        column_exprs = (
            f"`row`[{index}] AS `{column}`"
            for index, column in enumerate(self._headers[feed].values())
        )
        return parsed_records.selectExpr(*metadata_cols, *column_exprs)

    def malformed(self) -> DataFrame:
        """Return the records ``records`` excludes, as ``delivery``, ``feed``, ``src_file_name`` and ``line_text``."""
        candidates = _with_cells(self._record_lines().where(isnotnull("fault")))
        return candidates.where(~_is_well_formed()).selectExpr(
            *_FEED_KEYS, "src_file_name", "line AS line_text"
        )

    def _record_lines(self) -> DataFrame:
        is_record = (col("line") != "") & ~col("place").eqNullSafe(col("header_place"))
        return (
            self._lines.drop("src_file_name")
            .join(self._blocks, _BLOCK_KEYS)
            .where(is_record)
        )

    def _summaries(self) -> DataFrame:
        lines_with_width = self._lines.withColumn(
            "width", array_size(split_cells(col("line")))
        )
        blocks = lines_with_width.groupBy(*_BLOCK_KEYS, "src_file_name").agg(
            F.min(struct("place", "line")).alias("first"),
            count_if(col("line") != "").alias("filled_lines"),
            count_if(isnull("width")).alias("broken_lines"),
            # collect_set makes Spark use hash aggregation. Without it, Spark would sort all lines to find the first.
            array_max(collect_set("width")).alias("widest_line"),
        )
        file_window = Window.partitionBy(*_FEED_KEYS, "file").orderBy("block")
        is_first_block = row_number().over(file_window) == 1
        blocks_with_header = blocks.repartition(*_FEED_KEYS).withColumns(
            {
                "header_line": first("first.line").over(file_window),
                "header_place": when(is_first_block, col("first.place")),
                "records": col("filled_lines")
                - (is_first_block & (col("first.line") != "")).cast("long"),
                "names": coalesce(
                    *(
                        _header_names_for_feed(feed, names)
                        for feed, names in self._headers.items()
                    )
                ),
            }
        )
        is_valid_header = size(array_intersect("header", "names")) == array_size(
            "header"
        )
        error_message = (
            when(col("records") == 0, None)
            .when(
                ~is_valid_header.eqNullSafe(True),
                "the header has broken quoting or a repeated or unknown name",
            )
            .when(col("broken_lines") > 0, "a record has broken quoting")
            .when(
                col("widest_line") > size("header"),
                "a record has more cells than the header",
            )
        )
        running_total = F.sum("records").over(
            Window.partitionBy(_FEED_KEYS).orderBy("src_file_name", "file", "block")
        )
        return blocks_with_header.withColumn(
            "header", transform(split_cells(col("header_line")), unquote)
        ).select(
            *_BLOCK_KEYS,
            "src_file_name",
            "header_place",
            "records",
            error_message.alias("fault"),
            when(is_valid_header, size("header")).otherwise(0).alias("header_width"),
            expr(
                "transform(names, name -> int(array_position(header, name)) - 1) AS positions"
            ),
            (running_total - col("records")).alias("records_before"),
        )


def _header_names_for_feed(feed: str, headers: Mapping[str, str]) -> Column:
    return when(col("feed") == feed, split(lit("\n".join(headers)), "\n"))


def _with_cells(lines: DataFrame) -> DataFrame:
    """Add ``cells`` using a generator, which Spark does not inline into filters, so each line is split only once."""
    return lines.withColumn("cells", explode_outer(array(split_cells(col("line")))))


def _is_well_formed() -> Column:
    return coalesce(array_size("cells") <= col("header_width"), lit(False))
