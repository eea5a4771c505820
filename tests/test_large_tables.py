"""Broadcast, sort and shuffle behavior for tables above the broadcast threshold. All test data is synthetic."""

from functools import partial

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    expr,
    lit,
    sha2,
    shiftright,
)

from almoner.operators import merge, shorthand, task_size
from almoner.operators.lookup import lookup
from almoner.ops.reports import gift_lineage
from almoner.ops.run_log import RUN_LOG_COLUMNS
from almoner.plans.views import publish_views
from almoner.quality.gift_audits import merge_change_counts
from almoner.settings import REPORT_DATE
from almoner.sources.csv_lines import read_lines, assemble_records
from almoner.sources.scratch import materialize
from almoner.sources.tables import conform_to_schema
from almoner.staging.feeds import DONATIONS
from almoner.streaming import monitors, totals
from almoner.streaming.batches import build_stream_writer
from almoner.streaming.replay import replay
from almoner.warehouse import conform, facts, model
from tests.compare import to_sorted_tuples
from tests.effort import measured, get_executed_plan

NUM_DONATIONS = 3_000

# Total size of the campaign column in ``wide_gifts``. It barely compresses, so one full shuffle moves this many bytes.
TEXT_BYTES = NUM_DONATIONS * 1_024

NOTES_TABLE = merge.Table(
    "notes",
    {"key": "bigint", "id": "string", "a": "string", "b": "string"},
    ("id",),
    "key",
)


@pytest.fixture
def wide_gifts(spark, like_a_cluster):
    """Staged donations with amount 10 and long campaign text. The first 20 are resent twice a month later with amount 15."""
    campaign_text = concat(
        *(sha2(concat("donation_id", lit(f"/{i}")), 512) for i in range(8))
    )
    df = spark.range(0, NUM_DONATIONS + 40, 1, 2).selectExpr(
        f"concat('G', if(id < {NUM_DONATIONS}, id, id % 20)) AS donation_id",
        f"if(id < {NUM_DONATIONS}, '10', '15') AS amount",
        f"if(id < {NUM_DONATIONS}, timestamp'2025-01-15', timestamp'2025-02-15') AS loaded_at_utc",
        f"if(id < {NUM_DONATIONS}, 'first', 'second') AS load_batch_id",
        "'A' AS donor_id",
        "'2025-01-05' AS donation_date",
    )
    return materialize(
        conform_to_schema(
            df.withColumn("campaign", campaign_text), DONATIONS.staged_columns
        )
    )


@pytest.fixture
def notes(store, wide_gifts):
    """Create and populate ``NOTES_TABLE``, and return its source rows."""
    df = wide_gifts.where("amount = '10'").selectExpr(
        "donation_id AS id", "campaign AS a", "string(NULL) AS b"
    )
    store.create({NOTES_TABLE.name: NOTES_TABLE.columns})
    store.publish(merge.insert_missing(store, NOTES_TABLE, df).snapshot)
    return df


@pytest.mark.parametrize("key", ["id", "7L"])
def test_projection_of_large_table_is_not_broadcast_on_size_estimate(
    spark, configure, key
):
    flag_columns = (lit("x").alias(f"flag{i}") for i in range(40))
    lookup_df = materialize(
        spark.range(0, 50_000, 1, 1).select(col("id").alias("key"), *flag_columns)
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "50000"})
    joined_df = lookup(
        spark.range(100_000).selectExpr(f"{key} AS key"),
        lookup_df.select("key", "flag0"),
        "key",
    )
    assert "SortMergeJoin" in get_executed_plan(joined_df)
    assert joined_df.count() == 100_000


def test_views_do_not_broadcast_large_student_tables(spark, configure, warehouse):
    students_df = spark.range(1, 20_001, 1, 1).selectExpr(
        "id AS student_key",
        "string(id) AS student_id",
        "1 AS term_number",
        "'Dropout' AS outcome_status",
    )
    for table in (
        model.DIM_STUDENT,
        model.FACT_STUDENT_TERM,
        model.FACT_STUDENT_OUTCOME,
    ):
        warehouse.store.publish(warehouse.store.appending(table.name, students_df))
    configure({"spark.sql.autoBroadcastJoinThreshold": "60000"})
    publish_views(warehouse, REPORT_DATE)
    for view in (
        "vw_student_summary",
        "vw_student_risk_features",
        "vw_student_risk_training",
    ):
        assert "BroadcastHashJoin [student_" not in get_executed_plan(spark.table(view))
        assert spark.table(view).count() == 20_000


def test_restate_shuffles_only_changed_rows(spark, store, notes):
    source_df = notes.selectExpr(
        "if(id = 'G1', 'new', id) AS id",
        "if(id = 'G2', b, a) AS a",
        "if(id = 'G2', a, b) AS b",
    )
    with measured(spark) as metrics:
        result = merge.restate(store, NOTES_TABLE, source_df)
    assert metrics.shuffled_bytes < TEXT_BYTES / 4
    assert to_sorted_tuples(result.replaced, "id") == [("G1",), ("G2",)]
    assert to_sorted_tuples(
        store.scan(result.snapshot), "id", "a", "b"
    ) == to_sorted_tuples(source_df)


def test_repeated_upsert_of_large_batch_shuffles_only_changed_rows(spark, store, notes):
    batch_df = notes.withColumn("b", expr("if(id = 'G2', 'edited', b)"))
    original_keys = to_sorted_tuples(store.read("notes"), "id", "key")
    with measured(spark) as metrics:
        result = merge.upsert_changed(store, NOTES_TABLE, batch_df, ["a", "b"])
    assert metrics.shuffled_bytes < TEXT_BYTES / 4
    assert to_sorted_tuples(result.written, "id", "b") == [("G2", "edited")]
    assert to_sorted_tuples(store.scan(result.snapshot), "id", "key") == original_keys


def test_upsert_of_large_batch_inserts_new_rows_without_shuffle(spark, store, notes):
    batch_df = notes.selectExpr(
        "if(id IN ('G1', 'G2'), id, lower(id)) AS id",
        "a",
        "if(id = 'G2', 'edited', b) AS b",
    )
    with measured(spark) as metrics:
        result = merge.upsert_changed(store, NOTES_TABLE, batch_df, ["a", "b"])
    assert metrics.shuffled_bytes < TEXT_BYTES / 4
    assert (result.inserted, result.updated) == (NUM_DONATIONS - 2, 1)
    counts_df = store.scan(result.snapshot).agg(
        count("*"), count_distinct("id"), count_distinct("key")
    )
    assert to_sorted_tuples(counts_df) == [(2 * NUM_DONATIONS - 2,) * 3]


def test_only_lines_near_a_quoted_line_break_are_shuffled(
    spark, tmp_path, configure, wide_gifts
):
    records = [text for (text,) in to_sorted_tuples(wide_gifts, "campaign")]
    records[31], records[900] = '"two\nlines"', '"' + "\n".join(records[:150]) + '"'
    (tmp_path / "gifts.csv").write_text("\n".join(records))
    configure({"spark.sql.files.maxPartitionBytes": "1000000"})
    with measured(spark) as metrics:
        records_df = assemble_records(
            read_lines(spark, [str(tmp_path / "gifts.csv")]), str(tmp_path / "scratch")
        )
    assert metrics.shuffled_bytes < TEXT_BYTES / 2
    assert [
        row.line for row in records_df.orderBy("block", "place").collect()
    ] == records


def test_deduplication_does_not_shuffle_unique_donations(spark, wide_gifts):
    with measured(spark) as metrics:
        donations = to_sorted_tuples(
            conform.current_gifts(wide_gifts, "campaign"),
            "donation_id",
            "amount",
            "campaign",
        )
    assert metrics.shuffled_bytes < TEXT_BYTES / 4
    assert [row[:2] for row in donations] == sorted(
        (f"G{i}", 15 if i < 20 else 10) for i in range(NUM_DONATIONS)
    )


def test_write_partitioned_by_month_does_not_sort(spark, store):
    with measured(spark) as metrics:
        path = store.write(
            "things",
            spark.range(0, 1_200, 1, 1).selectExpr("id", "id % 12 AS month"),
            "month",
        )
    assert metrics.task_memory == 0
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None
    assert (
        spark.read.parquet(f"{store.folder}/{path}").where("month = id % 12").count()
        == 1_200
    )


def test_streaming_deduplication_shuffles_only_duplicate_rows(spark, store, wide_gifts):
    with measured(spark) as metrics:
        replay(wide_gifts, partial(monitors.start_distinct_gifts, store), arrivals=1)
    assert metrics.shuffled_bytes < TEXT_BYTES / 4
    replay(wide_gifts, partial(monitors.start_distinct_gifts, store), arrivals=1)
    distinct_df = store.read(monitors.DISTINCT_GIFTS_TABLE)
    assert to_sorted_tuples(distinct_df) == to_sorted_tuples(
        wide_gifts.select(distinct_df.columns).distinct()
    )


def test_donor_join_runs_before_donation_values_are_parsed(warehouse, wide_gifts):
    donations_df = facts.gift_rows(warehouse, wide_gifts)
    _, plan_below_join = get_executed_plan(donations_df).split("SortMergeJoin", 1)
    assert "source_amount" not in plan_below_join
    assert to_sorted_tuples(donations_df.groupBy("donor_key", "amount").count()) == [
        (-1, 10, NUM_DONATIONS - 20),
        (-1, 15, 20),
    ]


def test_donation_fact_load_shuffles_full_rows_only_once(spark, warehouse, wide_gifts):
    with measured(spark) as metrics:
        result = facts.merge_gifts(warehouse, wide_gifts)
    assert metrics.shuffled_bytes < 1.5 * TEXT_BYTES
    assert result.inserted == NUM_DONATIONS


def test_donor_join_does_not_shuffle_frequent_values(spark, warehouse, like_a_cluster):
    num_rows, text_bytes = 100_000, 256
    df = spark.range(0, num_rows, 1, 2).selectExpr(
        "concat('G', id) AS donation_id",
        "concat('D', id % 997) AS donor_id",
        "'10' AS amount",
        "concat(sha2(string(id % 199), 512), sha2(string(-1 - id % 199), 512)) AS campaign",
        "timestamp'2025-01-15' AS loaded_at_utc",
    )
    staged_df = materialize(conform_to_schema(df, DONATIONS.staged_columns))
    with measured(spark) as metrics:
        donations_df = materialize(facts.gift_rows(warehouse, staged_df))
    assert metrics.shuffled_bytes < num_rows * text_bytes / 4
    columns = [
        column for column in staged_df.columns if column not in DONATIONS.typed_columns
    ]
    assert (
        donations_df.count() == num_rows
        and staged_df.select(columns).exceptAll(donations_df.select(columns)).isEmpty()
    )


@pytest.mark.parametrize("codes", [0, 2, 100])
def test_dictionary_encoding_round_trips_frequent_rare_and_null_values(
    spark, like_a_cluster, monkeypatch, codes
):
    monkeypatch.setattr(shorthand, "MAX_CODES", codes)
    df = spark.range(0, 6_000, 1, 2).selectExpr(
        "id",
        "CASE id % 4 WHEN 0 THEN '' WHEN 1 THEN 'common' WHEN 2 THEN string(id) END AS text",
        "if(id % 3 = 0, NULL, timestamp_seconds(1762056000 + id % 3 DIV 2 * 3600)) AS time",
    )
    decoded_df = shorthand.apply_with_dictionary_encoding(
        df, ["text", "time"], lambda encoded_df: encoded_df.repartition("id"), df
    )
    comparison_exprs = "id", "text", "unix_micros(time)"
    assert decoded_df.dtypes == df.dtypes
    assert to_sorted_tuples(
        decoded_df.selectExpr(*comparison_exprs)
    ) == to_sorted_tuples(df.selectExpr(*comparison_exprs))


def test_larger_merge_increases_task_count_not_task_size(
    spark, store, configure, monkeypatch
):
    monkeypatch.setattr(task_size, "TASK_BYTES", 100_000)
    configure(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "200k",
        }
    )
    store.create({NOTES_TABLE.name: NOTES_TABLE.columns})

    def measure_max_rows_per_task(num_rows: int) -> int:
        df = materialize(
            spark.range(0, num_rows, 1, 4).selectExpr("sha2(string(id), 256) AS id")
        )
        result = merge.insert_missing(store, NOTES_TABLE, df.distinct())
        assert result.inserted == num_rows
        return max(
            size
            for _, size in result.written.groupBy(shiftright(col("key") - 1, 33))
            .count()
            .collect()
        )

    assert measure_max_rows_per_task(80_000) < 2 * measure_max_rows_per_task(20_000)


def test_bounded_tasks_keeps_stricter_limits_and_restores_config_on_last_exit(
    spark, configure
):
    max_bytes_key = "spark.sql.files.maxPartitionBytes"
    num_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    configure({max_bytes_key: "1k"})
    original_conf = spark.conf.getAll
    rows_per_task = task_size.TASK_BYTES // 8
    with pytest.raises(InterruptedError), task_size.bounded_tasks(
        spark.range(20 * rows_per_task)
    ):
        with task_size.bounded_tasks(spark.range(50 * rows_per_task)):
            pass
        assert (spark.conf.get(max_bytes_key), spark.conf.get(num_partitions_key)) == (
            "1024",
            "50",
        )
        raise InterruptedError
    assert spark.conf.getAll == original_conf


def test_running_totals_shuffle_only_duplicate_donations(
    spark, store, warehouse, wide_gifts
):
    start_query = partial(
        totals.start_fiscal_totals, store, warehouse.calendar.days(spark)
    )
    with measured(spark) as metrics:
        replay(
            wide_gifts.withColumn("donor_id", col("campaign")), start_query, arrivals=1
        )
    assert metrics.shuffled_bytes < TEXT_BYTES / 4
    assert to_sorted_tuples(
        totals.read_fiscal_totals(store), "gift_count", "total_raised"
    ) == [(NUM_DONATIONS, 10 * NUM_DONATIONS + 100)]


def test_change_counts_shuffle_only_duplicate_donations(spark, wide_gifts):
    with measured(spark) as metrics:
        counts = to_sorted_tuples(
            merge_change_counts(wide_gifts),
            "rows_read",
            "duplicates",
            "inserted",
            "changed",
        )
    assert metrics.shuffled_bytes < TEXT_BYTES / 4
    assert counts == [(40, 20, 0, 20), (NUM_DONATIONS, 0, NUM_DONATIONS, 0)]


def test_lineage_joins_small_run_log_without_shuffling_donations(
    spark, configure, wide_gifts
):
    run_log_df = spark.range(1).selectExpr(
        "'second' load_batch_id", "'stg.donation_raw' target_object", "7 run_log_key"
    )
    donations_df = materialize(wide_gifts.withColumn("src_file_name", col("campaign")))
    configure({"spark.sql.autoBroadcastJoinThreshold": "50000"})
    with measured(spark) as metrics:
        lineage = gift_lineage(
            donations_df, conform_to_schema(run_log_df, RUN_LOG_COLUMNS)
        ).collect()
    assert metrics.shuffled_bytes < TEXT_BYTES / 4
    assert (len(lineage), sum(row.run_log_key == 7 for row in lineage)) == (
        NUM_DONATIONS,
        20,
    )


def test_replay_splits_rows_into_micro_batches_without_sorting(
    spark, tmp_path, wide_gifts
):
    def start_copy_query(stream_df, checkpoint):
        return build_stream_writer(stream_df, checkpoint, None).start(
            str(tmp_path / "copy"), "parquet"
        )

    with measured(spark) as metrics:
        replay(wide_gifts, start_copy_query)
    assert metrics.task_memory == 0
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "copy"))
    ) == to_sorted_tuples(wide_gifts)
