"""Read CSV records into a DataFrame of lines, each with its position in its source file.

Files are read as splittable text, so a large file is spread over many tasks even if its quoted cells contain line
breaks. The parity of the preceding quotes determines whether a line starts inside a quoted cell, so only one count per
split has to be carried across split boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    replace,
    shiftright,
    sort_array,
    struct,
    substring_index,
    url_decode,
    when,
)

from almoner.functions.csv_cells import has_valid_quoting, split_on_unquoted_cr
from almoner.operators.sieve import split_by_bloom_filter
from almoner.sources.scratch import materialize

# A quote still open after this many bytes is treated as unterminated, so the record is reported as malformed.
MAX_RECORD_BYTES = 64 << 20

# A compressed file is a single split. Group lines into blocks of 2 ** _BLOCK_BITS so later stages can run in parallel.
_BLOCK_BITS = 20

# A chunk (the "stretch" column) is 2 ** _STRETCH_BITS lines, so one bitmask can flag those with an odd quote count.
_STRETCH_BITS = 5


def read_lines(
    spark: SparkSession, paths: Sequence[str], line_separator: str | None = None
) -> DataFrame:
    """Read the files at or under ``paths`` as text lines, for ``assemble_records``."""
    return _with_file_metadata(
        spark.read.text(
            list(paths), lineSep=line_separator or "\n", recursiveFileLookup=True
        )
    )


def stream_lines(
    spark: SparkSession,
    pattern: str,
    line_separator: str | None = None,
    **options: object,
) -> DataFrame:
    """Stream lines from the files that arrive under a glob pattern, with the same schema as ``read_lines``."""
    reader = spark.readStream.options(**options)
    return _with_file_metadata(
        reader.text(pattern, lineSep=line_separator or "\n", recursiveFileLookup=True)
    )


def _with_file_metadata(raw_lines: DataFrame) -> DataFrame:
    return raw_lines.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "value AS line",
    )


def assemble_records(
    raw_lines: DataFrame, folder: str, line_separator: str | None = None
) -> DataFrame:
    """Return one ``line`` per record, with ``file``, ``src_file_name`` and the sort keys ``block`` and ``place``.

    An unquoted LF, CRLF or CR ends a record. If the files were read with a ``line_separator``, only that separator ends
    a record, even inside quotes. Other columns of ``raw_lines`` must be constant within a file, and are preserved. The
    lines are materialized in ``folder`` because a second scan might split the files differently.
    """
    position = col("place")
    observation = Observation()
    numbered_lines = raw_lines.withColumn(
        "place", monotonically_increasing_id()
    ).withColumns(
        {
            "block": struct("block", shiftright(position, _BLOCK_BITS).alias("part")),
            "odd": (octet_length("line") - octet_length(replace("line", lit('"')))) % 2,
        }
    )
    lines = materialize(
        numbered_lines.observe(observation, F.max("odd").alias("odd")),
        f"{folder}/lines",
        "zstd",
    )
    if not line_separator:
        if observation.get["odd"]:
            lines = materialize(
                _merge_multiline_records(lines, f"{folder}/stretches"),
                f"{folder}/records",
                "zstd",
            )
        records = posexplode(split_on_unquoted_cr(col("line"))).alias("index", "record")
        lines = lines.select("*", records).withColumns(
            {"place": struct(position, "index"), "line": col("record")}
        )
    file_name = url_decode(
        replace(substring_index("file", "/", -1), lit("+"), lit("%2B"))
    )
    return lines.select(*raw_lines.columns, "place", file_name.alias("src_file_name"))


def _merge_multiline_records(lines: DataFrame, folder: str) -> DataFrame:
    """Merge the lines from one with an odd quote count through the next such line, if the result has valid quoting.

    Otherwise the lines stay separate, so an unmatched quote corrupts only its own record. Quotes are counted per chunk
    of lines. Chunks that overlap a multiline record are materialized in ``folder``, and only those are shuffled.
    """

    def count_preceding_odd_lines(window) -> Column:
        return F.sum("odd").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ) - col("odd")

    chunk_keys = ["file", "block", "stretch"]
    line_bit = expr(f"shiftleft(1L, int(place % {2**_STRETCH_BITS}))")
    chunked_lines = lines.withColumn("stretch", shiftright("place", _STRETCH_BITS))
    chunks = chunked_lines.groupBy(chunk_keys).agg(
        bit_or(line_bit * col("odd")).alias("odd_lines"), F.sum("odd").alias("odd")
    )
    blocks = lines.groupBy("file", "block").agg(F.sum("odd").alias("odd"))
    block_offsets = blocks.select(
        "file",
        "block",
        count_preceding_odd_lines(Window.partitionBy("file").orderBy("block")).alias(
            "before"
        ),
    )
    preceding_count = col("before") + count_preceding_odd_lines(
        Window.partitionBy("file", "block").orderBy("stretch")
    )
    chunks = chunks.join(block_offsets, ["file", "block"]).select(
        *chunk_keys, "odd_lines", preceding_count.alias("before")
    )
    multiline_chunks = materialize(
        chunks.where("odd_lines != 0 OR before % 2 = 1"), folder
    )
    candidate_lines, passthrough_lines = split_by_bloom_filter(
        chunked_lines, multiline_chunks.select("stretch")
    )
    preceding_count = coalesce(
        col("before") + bit_count(col("odd_lines").bitwiseAND(line_bit - 1)), lit(0)
    )
    # Force a sort-merge join: file names compress so well on disk that Spark would broadcast an oversized chunk table.
    counted_lines = candidate_lines.join(
        multiline_chunks.hint("merge"), chunk_keys, "left"
    ).withColumn("before", preceding_count)
    is_fragment = (col("odd") == 1) | (col("before") % 2 == 1)

    fragments = counted_lines.where(is_fragment).withColumn(
        "pair", expr("before div 2")
    )
    size_checks = fragments.groupBy("file", "pair").agg(
        (F.sum(octet_length("line") + 1) <= MAX_RECORD_BYTES).alias("short")
    )
    line_cols = ["block", "place", "line"]
    file_cols = [
        column for column in lines.columns if column not in (*line_cols, "odd")
    ]
    grouped_fragments = (
        fragments.join(size_checks, ["file", "pair"])
        .groupBy(*file_cols, "pair", when(~col("short"), col("place")))
        .agg(sort_array(collect_list(struct(*line_cols))).alias("parts"))
    )
    merged_text = array_join("parts.line", "\n")
    merged_record = array(col("parts")[0].withField("line", merged_text))
    records = when(has_valid_quoting(merged_text), merged_record).otherwise(
        col("parts")
    )
    single_line_records = (
        counted_lines.where(~is_fragment)
        .select(*file_cols, *line_cols)
        .union(passthrough_lines.select(*file_cols, *line_cols))
    )
    return single_line_records.union(
        grouped_fragments.select(*file_cols, inline(records))
    )
