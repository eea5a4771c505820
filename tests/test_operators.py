"""Tests for the generic operators: correctness against brute-force results, and partition balance under key skew."""

import random
from itertools import groupby
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    spark_partition_id,
    when,
)

from almoner.operators.constraints import (
    ConstraintError,
    ForeignKey,
    Unique,
    max_length,
    not_null,
    find_violations,
    require,
)
from almoner.operators.lookup import (
    input_fits_broadcast,
    hot_keys,
    lookup,
    measured_size_fits_broadcast,
    find_unmatched,
)
from almoner.operators.newest import get_latest_batch, get_latest_records
from almoner.operators.numbering import PARTITION_ID, number_rows, rank_within_group
from almoner.operators.reshape import pivot_periods, unpivot_periods
from almoner.operators.streaks import compute_streaks
from almoner.sources.scratch import materialize
from almoner.sources.tables import create_literal_df
from tests.compare import to_sorted_tuples
from tests.made_up import utc

NUM_ROWS = 120_000


@pytest.fixture
def skewed(spark):
    """A skewed DataFrame where a third of the rows have key 7 and another third have a null key."""
    return spark.range(0, NUM_ROWS, 1, 24).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )


def get_max_partition_fraction(df, partition_id) -> float:
    return (
        max(
            size
            for _, size in df.select(partition_id.alias("part"))
            .groupBy("part")
            .count()
            .collect()
        )
        / NUM_ROWS
    )


def test_get_latest_records_breaks_ties_in_column_order(spark):
    columns = {
        "id": "string",
        "first": "string",
        "second": "string",
        "loaded_at_utc": "timestamp",
    }
    earlier, later = utc(2025, 1, 1), utc(2025, 1, 2)
    rows = [
        ("a", "A", "old", earlier),
        ("a", None, "null", later),
        ("a", "C", "0", later),
        ("a", "B", "winner", later),
    ]
    assert to_sorted_tuples(
        get_latest_records(create_literal_df(spark, rows, columns), ["id"], ["second"]),
        "second",
    ) == [("winner",)]


def test_get_latest_batch_returns_full_batch_and_breaks_ties_by_highest_id(spark):
    df = create_literal_df(
        spark,
        [("a", 9), ("b", 9), ("b", 1), ("c", 8)],
        {"batch": "string", "time": "int"},
    )
    assert to_sorted_tuples(get_latest_batch(df, "batch", "time")) == [
        ("b", 1, 9),
        ("b", 9, 9),
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_lookup_distributes_hot_and_null_keys_without_dropping_rows(
    spark, configure, skewed
):
    configure({"spark.sql.shuffle.partitions": "16"})
    lookup_df = spark.range(0, NUM_ROWS, 7).selectExpr("id AS key", "id * 2 AS value")
    assert set(hot_keys(skewed, "key")) == {7, None}
    joined_df = lookup(skewed, lookup_df, "key")
    assert get_max_partition_fraction(joined_df, spark_partition_id()) < 0.2
    has_expected_value = col("value").eqNullSafe(
        when(col("key") % 7 == 0, col("key") * 2)
    )
    assert to_sorted_tuples(
        joined_df.agg(count("*"), count_distinct("id"), count_if(has_expected_value))
    ) == [(NUM_ROWS, NUM_ROWS, NUM_ROWS)]


def test_narrow_projection_fits_broadcast_by_measured_size(spark, configure):
    df = materialize(
        spark.range(0, 2_000, 1, 1).selectExpr(
            "id AS key", "sha2(string(id), 512) AS text"
        )
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "50000"})
    assert not input_fits_broadcast(df.select("key"))
    assert (
        measured_size_fits_broadcast(df.select("key")),
        measured_size_fits_broadcast(df),
    ) == (True, False)


@pytest.mark.parametrize(
    "threshold, fits", [("-1", False), ("7999b", False), ("7k", False), ("8KB", True)]
)
def test_broadcast_threshold_supports_size_units(spark, configure, threshold, fits):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    assert input_fits_broadcast(spark.range(1_000)) is fits


def test_dataframe_of_unknown_size_is_not_broadcast(spark):
    df_without_plan = SimpleNamespace(sparkSession=spark)
    assert not input_fits_broadcast(
        df_without_plan
    ) and not measured_size_fits_broadcast(df_without_plan)


def test_find_unmatched_joins_after_aggregation(spark, skewed):
    lookup_df = spark.range(7, NUM_ROWS).selectExpr("id AS key").distinct()
    unmatched_df = find_unmatched(skewed.groupBy("key").count(), lookup_df, "key")
    assert to_sorted_tuples(unmatched_df) == [(None, NUM_ROWS // 3), (1, 1), (4, 1)]
    plan = unmatched_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("count(1)")


@pytest.mark.usefixtures("like_a_cluster")
def test_row_numbering_is_gapless_ordered_and_balanced(configure, skewed):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.files.maxRecordsPerFile": "1000",
        }
    )
    numbered_df = number_rows(skewed.orderBy("key", "id"))
    assert get_max_partition_fraction(numbered_df, col(PARTITION_ID)) < 0.15
    positions = numbered_df.orderBy("key", "id").toArrow()["position"].to_pylist()
    assert positions == list(range(1, NUM_ROWS + 1))


@pytest.mark.usefixtures("like_a_cluster")
def test_ranks_restart_in_each_group(spark):
    rows = [
        (group, value)
        for group, size in ((None, 3), ("big", 90), ("one", 1))
        for value in range(size)
    ]
    ranked_df = rank_within_group(
        create_literal_df(spark, rows, {"group": "string", "value": "int"}),
        "group",
        [col("value")],
    )
    assert to_sorted_tuples(ranked_df) == [
        (group, value, value + 1) for group, value in rows
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_streaks_span_partition_boundaries(spark, configure):
    configure({"spark.sql.shuffle.partitions": "23"})
    rng = random.Random(1)
    flags_by_group = {
        str(rate): [rng.random() < rate for _ in range(150)]
        for rate in (0, 0.3, 0.9, 0.99, 1)
    }
    rows = [
        (group, position, flag)
        for group, flags in flags_by_group.items()
        for position, flag in enumerate(flags)
    ]
    df = create_literal_df(
        spark, rows, {"group": "string", "at": "int", "holds": "boolean"}
    )
    streak_lengths = {
        group: [sum(run) for _, run in groupby(flags)]
        for group, flags in flags_by_group.items()
    }
    expected = [
        (group, max(lengths), lengths[-1]) for group, lengths in streak_lengths.items()
    ]
    assert (
        to_sorted_tuples(compute_streaks(df, "group", ["at"], col("holds"))) == expected
    )


def test_unpivot_keeps_null_periods_and_round_trips_with_pivot(spark):
    wide_df = create_literal_df(
        spark, [("s", 4, None)], {"id": "string", "a_units": "int", "b_units": "int"}
    )
    prefixes = {1: "a_", 2: "b_"}
    long_df = wide_df.select("id", unpivot_periods("period", prefixes, ["units"]))
    assert to_sorted_tuples(long_df) == [("s", 1, 4), ("s", 2, None)]
    assert to_sorted_tuples(
        pivot_periods(long_df, "id", "period", prefixes, ["units"])
    ) == to_sorted_tuples(wide_df)


def test_constraints_report_violating_keys(spark):
    columns = {"id": "string", "parent": "string"}
    df = create_literal_df(
        spark,
        [("a", "p"), ("a", "lost"), (None, None), (None, "free"), ("long", "p")],
        columns,
    )
    parent_df = create_literal_df(spark, [("p",), ("p",)], {"parent": "string"})
    foreign_key = ForeignKey("fk", "parent", parent_df, exempt=["free"])
    constraints = [
        not_null("id"),
        max_length("id", 3),
        Unique("unique", ["id"]),
        foreign_key,
    ]
    assert to_sorted_tuples(find_violations(df, constraints, ["id"])) == [
        ("fk", "lost", 1),
        ("id_length", "long", 1),
        ("id_not_null", "(null)", 2),
        ("unique", "a", 2),
    ]
    with pytest.raises(
        ConstraintError, match=r"things breaks fk: lost .* unique: a \(2 rows\)"
    ):
        require("things", df, constraints, ["id"])
    require("things", df.where("id = 'a' AND parent = 'p'"), constraints, ["id"])
