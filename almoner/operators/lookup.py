"""Hot key detection and skew-resistant many-to-one joins."""

import math
import re

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    grouping,
    isnull,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
)

from almoner.sources.tables import create_literal_df

MAX_HOT_KEYS = 100_000

# Salt buckets per average shuffle partition. A key is hot if its rows would fill more than one bucket.
_PIECES_PER_PARTITION = 8

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10

# Multipliers for the broadcast threshold, which Spark compares with compressed file sizes. The first caps the input
# size worth measuring; the second converts the threshold to an equivalent in-memory size.
_WORTH_MEASURING, _UNCOMPRESSED = 10, 5


def input_fits_broadcast(rows: DataFrame) -> bool:
    """Whether all the input that ``rows`` are made from is within ``spark.sql.autoBroadcastJoinThreshold``.

    Spark's own estimate shrinks with the share of columns read, and can be far too low for the id of a wide table.
    """
    return _get_total_input_bytes(rows) <= _get_broadcast_threshold(rows)


def measured_size_fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` is small enough to broadcast even if its input is not. May trigger a small Spark job."""
    threshold = _get_broadcast_threshold(rows)
    if _get_total_input_bytes(rows) > _WORTH_MEASURING * threshold:
        return False
    string_sizes = [
        coalesce(octet_length(name), lit(0))
        for name, dtype in rows.dtypes
        if dtype == "string"
    ]
    row_bytes = sum(string_sizes, lit(8 * (len(rows.columns) + 1)))
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= _UNCOMPRESSED * threshold


def with_join_hint(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to prevent a broadcast, unless ``rows`` passes ``input_fits_broadcast``."""
    return rows if input_fits_broadcast(rows) else rows.hint("merge")


def hot_keys(rows: DataFrame, key: str) -> dict[object, int]:
    """Map each skewed value of ``key``, including null, to the number of salt buckets it needs.

    Counts are estimated from a sample and affect only partitioning, never results. Returns at most ``MAX_HOT_KEYS``.
    """
    total_buckets = _PIECES_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample = rows.select(key).sample(_SAMPLE_FRACTION, seed=0)
    counts = sample.rollup(key).agg(
        grouping(key).alias("is_total"), F.count("*").alias("size")
    )
    frequent_keys = counts.where(col("size") >= _MIN_SAMPLED_ROWS).orderBy(
        desc("is_total"), desc("size")
    )
    top_counts = frequent_keys.take(1 + min(total_buckets, MAX_HOT_KEYS))
    buckets_by_key = {
        row[key]: math.ceil(total_buckets * row.size / top_counts[0].size)
        for row in top_counts[1:]
    }
    return {value: count for value, count in buckets_by_key.items() if count > 1}


def lookup(
    rows: DataFrame,
    members: DataFrame,
    key: str,
    profile: DataFrame | None = None,
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to the lookup table ``members``, which must be unique on ``key``. ``how`` is ``left`` or ``inner``.

    The lookup table is broadcast if it is small enough. Otherwise, rows with hot keys are salted and the matching
    lookup rows are replicated once per salt. The salt is derived from the partition id, so it also spreads identical
    rows and is stable across task retries. Hot keys are detected in ``profile`` if given, which can be a cheaper table
    with a key distribution similar to that of ``rows``.
    """
    if input_fits_broadcast(members) or measured_size_fits_broadcast(members):
        return rows.join(broadcast(members), key, how)
    skewed_keys = hot_keys(rows if profile is None else profile, key)
    if not skewed_keys:
        return rows.join(with_join_hint(members), key, how)
    salts = broadcast(
        create_literal_df(
            rows.sparkSession,
            skewed_keys.items(),
            {key: dict(rows.dtypes)[key], "_salts": "int"},
        )
    )
    salt_count = when(isnull(key), skewed_keys.get(None, 1)).otherwise(
        coalesce("_salts", lit(1))
    )
    salted_rows = rows.join(salts, key, "left").withColumn(
        "_salt", spark_partition_id() % salt_count
    )
    exploded_salts = explode(sequence(lit(0), salt_count - 1))
    salted_members = members.join(salts, key, "left").withColumn(
        "_salt", exploded_salts
    )
    return salted_rows.join(with_join_hint(salted_members), [key, "_salt"], how).drop(
        "_salts", "_salt"
    )


def find_unmatched(aggregated_df: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Return the aggregated rows whose ``key`` is null or missing from ``members``, which must be unique on ``key``.

    This avoids an anti join because Spark may push it below the aggregation, which would shuffle all rows of a hot key
    to a single task.
    """
    member_keys = members.select(key, lit(True).alias("_known"))
    return (
        aggregated_df.join(member_keys, key, "left")
        .where(isnull("_known"))
        .drop("_known")
    )


def parse_byte_size(setting: str) -> int:
    """Parse a Spark size string, such as ``10MB``, into a number of bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def get_input_sizes(rows: DataFrame) -> list[float]:
    """Return the size in bytes of each input to ``rows``. Uses the JVM query plan, as Spark has no public API for this.

    If the plan is not accessible, the size is treated as infinite. Nothing is then broadcast up front, and adaptive
    query execution decides based on runtime statistics.
    """
    try:
        leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
        return [
            int(str(leaf_nodes.apply(index).stats().sizeInBytes()))
            for index in range(leaf_nodes.size())
        ]
    except (AttributeError, Py4JError):
        return [math.inf]


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return parse_byte_size(
        rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )


def _get_total_input_bytes(rows: DataFrame) -> float:
    return sum(get_input_sizes(rows))
