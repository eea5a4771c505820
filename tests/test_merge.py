"""Tests for upserts into stored tables."""

import random
from dataclasses import replace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from almoner.operators.merge import (
    CREATED_AT,
    UPDATED_AT,
    Merge,
    SurrogateKeyStrategy,
    Table,
    insert_missing,
    restate,
    upsert,
    update_rows,
)
from almoner.sources.tables import create_literal_df
from tests.compare import to_sorted_tuples
from tests.made_up import utc

SOURCE_COLUMNS = {
    "id": "string",
    "value": "string",
    CREATED_AT: "timestamp",
    UPDATED_AT: "timestamp",
}
TARGET_TABLE = Table(
    "things",
    {"key": "bigint", **SOURCE_COLUMNS},
    ("id",),
    "key",
    SurrogateKeyStrategy.ORDERED,
    tie_break=("value",),
)


def upsert_batch(store, table, rows) -> Merge:
    return upsert(
        store, table, rows, staged=rows.withColumnRenamed(UPDATED_AT, "loaded_at_utc")
    )


def merge_and_publish(store, rows, table=TARGET_TABLE, merge_fn=upsert_batch) -> Merge:
    """Merge (id, value, load month) tuples into ``table`` and publish the resulting snapshot."""
    store.create({table.name: table.columns})
    timestamped_rows = [
        (row_id, value, utc(2025, month, 1), utc(2025, month, 1))
        for row_id, value, month in rows
    ]
    result = merge_fn(
        store, table, create_literal_df(store.spark, timestamped_rows, SOURCE_COLUMNS)
    )
    store.publish(result.snapshot)
    return result


def stored(store) -> list[tuple]:
    return to_sorted_tuples(
        store.read("things").select(
            "key", "id", "value", F.month(CREATED_AT), F.month(UPDATED_AT)
        )
    )


def test_upsert_overwrites_with_nulls_keeps_unmatched_rows_and_continues_key_sequence(
    store,
):
    merge_and_publish(store, [("b", "old", 1), ("c", "stays", 1)])
    result = merge_and_publish(store, [("a", "new", 2), ("b", None, 2)])
    assert stored(store) == [
        (1, "b", None, 1, 2),
        (2, "c", "stays", 1, 1),
        (3, "a", "new", 2, 2),
    ]
    assert (result.inserted, result.updated) == (1, 1)
    assert to_sorted_tuples(result.written, "id", "value") == [
        ("a", "new"),
        ("b", None),
    ]
    assert to_sorted_tuples(result.replaced, "id", "value") == [("b", "old")]


def test_insert_missing_preserves_existing_rows_and_seeds_unknown_member_once(store):
    table = replace(TARGET_TABLE, unknown={"key": -1, "id": "UNKNOWN"})
    assert (
        merge_and_publish(store, [("a", "first", 1)], table, insert_missing).inserted
        == 1
    )
    merge_and_publish(
        store, [("a", "second", 2), ("b", "new", 2)], table, insert_missing
    )
    assert stored(store) == [
        (-1, "UNKNOWN", None, None, None),
        (1, "a", "first", 1, 1),
        (2, "b", "new", 2, 2),
    ]


def test_merging_unchanged_or_stale_rows_rewrites_no_files(store):
    original_paths = merge_and_publish(
        store, [("a", "now", 2), ("b", "now", 2)]
    ).snapshot.paths
    result = merge_and_publish(store, [("a", "now", 2), ("b", "before", 1)])
    assert (result.changed, result.snapshot.paths) == (0, original_paths)


def list_partition_files(store) -> set[tuple[str, str]]:
    return {(file.split("/")[-2], file) for file in store.read("things").inputFiles()}


@pytest.mark.parametrize("compacted", [False, True])
def test_only_partitions_with_changed_rows_are_rewritten(
    store, like_a_cluster, compacted
):
    merge_and_publish(store, [(f"id{i:02}", "old", 1 + i % 3) for i in range(30)])
    if compacted:
        store.compact("things")
    for row_id, partition in (
        ("id00", "load_month=202501"),
        ("id02", "load_month=202503"),
    ):
        files_before = list_partition_files(store)
        merge_and_publish(store, [(row_id, "new", 12)])
        replaced_files = files_before - list_partition_files(store)
        assert dict(replaced_files).keys() == {partition} and {
            file for _, file in replaced_files
        } <= set(store.unused_paths())
    assert to_sorted_tuples(store.read("things").groupBy("value").count()) == [
        ("new", 2),
        ("old", 28),
    ]


@pytest.mark.parametrize("compacted", [False, True])
def test_upsert_updates_rows_in_unpartitioned_files(spark, store, compacted):
    store.create({TARGET_TABLE.name: TARGET_TABLE.columns})
    existing_rows = [
        (key, row_id, "old", utc(2015, 1, 1), utc(2015, 1, 1))
        for key, row_id in enumerate("ab", 1)
    ]
    store.publish(
        store.appending(
            TARGET_TABLE.name,
            create_literal_df(spark, existing_rows, TARGET_TABLE.columns),
            last_key=2,
        )
    )
    merge_and_publish(store, [("c", "later", 5)])
    if compacted:
        store.compact("things")
    merge_and_publish(store, [("a", "new", 6)])
    assert stored(store) == [
        (1, "a", "new", 1, 6),
        (2, "b", "old", 1, 1),
        (3, "c", "later", 5, 5),
    ]


def test_update_rows_preserves_surrogate_keys(store):
    merge_and_publish(
        store,
        [("a", "waiting", 1), ("b", "waiting", 1), ("c", None, 1), ("d", "other", 2)],
    )
    is_waiting = col("value") == "waiting"
    files_before = list_partition_files(store)
    updates_df = (
        store.read("things")
        .where(is_waiting)
        .where("id = 'a'")
        .withColumn("value", lit("done"))
    )
    store.publish(update_rows(store, TARGET_TABLE, updates_df, is_waiting).snapshot)
    assert to_sorted_tuples(store.read("things"), "key", "value") == [
        (1, "done"),
        (2, "waiting"),
        (3, None),
        (4, "other"),
    ]
    assert dict(files_before & list_partition_files(store)).keys() == {
        "load_month=202502"
    }


def test_restate_applies_older_versions_deletes_missing_rows_and_never_reuses_keys(
    store,
):
    table = replace(TARGET_TABLE, unknown={"key": -1, "id": "UNKNOWN"})
    merge_and_publish(
        store, [("a", "same", 3), ("b", "newer", 3), ("c", "goes", 3)], table
    )
    rows = [("a", "same", 3), ("b", "older", 1), ("d", "comes", 2)]
    result = merge_and_publish(store, rows, table, restate)
    assert stored(store)[1:] == [
        (1, "a", "same", 3, 3),
        (2, "b", "older", 3, 1),
        (4, "d", "comes", 2, 2),
    ]
    assert to_sorted_tuples(result.replaced, "value") == [("goes",), ("newer",)]
    assert (
        merge_and_publish(store, rows, table, restate).snapshot.paths
        == result.snapshot.paths
    )


def test_merges_small_batch_into_large_table(store, configure):
    merge_and_publish(store, [(f"id{i}", str(i), 1) for i in range(20_000)])
    configure({"spark.sql.autoBroadcastJoinThreshold": "20000"})
    tied_rows = [("id6", "6", 1), ("id7", "0", 1), ("id8", "9", 1)]
    result = merge_and_publish(
        store, [("id5", "changed", 2), *tied_rows, ("other", "new", 2)]
    )
    assert to_sorted_tuples(result.written, "id") == [("id5",), ("id7",), ("other",)]
    assert store.read("things").count() == 20_001


@pytest.mark.parametrize("numbering", list(SurrogateKeyStrategy))
def test_values_are_independent_of_merge_order_and_surrogate_keys_are_stable(
    store, like_a_cluster, numbering
):
    rng = random.Random(numbering.value)
    all_rows = []
    previous_keys = {}
    for _ in range(4):
        row_ids = rng.sample("abcdefghij", 6)
        batch = [
            (row_id, rng.choice(["x", "y", None]), rng.randint(1, 2))
            for row_id in row_ids
        ]
        merge_and_publish(store, batch, replace(TARGET_TABLE, numbering=numbering))
        all_rows += batch
        current_keys = dict(to_sorted_tuples(store.read("things"), "id", "key"))
        assert previous_keys.items() <= current_keys.items()
        previous_keys = current_keys
    rows_by_priority_asc = sorted(
        all_rows, key=lambda row: (-row[2], row[1] is None, row[1]), reverse=True
    )
    assert dict(to_sorted_tuples(store.read("things"), "id", "value")) == {
        row_id: value for row_id, value, _ in rows_by_priority_asc
    }
    assert (
        min(previous_keys.values()) > 0
        and len(set(previous_keys.values())) == store.read("things").count()
    )


@pytest.mark.parametrize(
    "numbering", [SurrogateKeyStrategy.SPARSE, SurrogateKeyStrategy.DENSE]
)
def test_task_retries_do_not_drop_or_duplicate_rows_or_keys(
    spark, store, configure, numbering
):
    def fail_on_first_attempt(batches):
        for i, batch in enumerate(batches):
            if i == 3 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("A made-up loss of the executor")
            yield batch

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    df = spark.range(0, 2_000, 1, 2).selectExpr(
        "CAST(id AS string) AS id", f"timestamp'2025-01-01' AS {UPDATED_AT}"
    )
    store.create({TARGET_TABLE.name: TARGET_TABLE.columns})
    result = upsert(
        store,
        replace(TARGET_TABLE, numbering=numbering),
        df.mapInArrow(fail_on_first_attempt, df.schema),
    )
    counts_df = store.scan(result.snapshot).agg(
        count("*"), count_distinct("id"), count_distinct("key")
    )
    assert to_sorted_tuples(counts_df) == [(2_000, 2_000, 2_000)]
