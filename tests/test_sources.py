"""Tests for the table store, CSV exports, scratch directory and run log."""

from pathlib import Path

import pytest

from almoner.ops.reports import unfinished_runs
from almoner.ops.run_log import Run, RunLog
from almoner.session import run_in_parallel
from almoner.sources.csv_export import export_csv, read_export
from almoner.sources.scratch import materialize, get_scratch_root, temporary_folder
from almoner.sources.store import ConcurrentWriteError, TableStore
from almoner.sources.tables import create_literal_df, create_single_row_df
from tests.compare import to_sorted_tuples


def test_writes_become_visible_atomically_on_publish(spark, store):
    store.create({"a": {"n": "int"}, "b": {"n": "int"}})
    reader = TableStore(spark, store.folder)
    pending_snapshots = [
        store.appending(name, create_single_row_df(spark, n=1)) for name in "ab"
    ]
    assert (
        to_sorted_tuples(reader.read("a")) == to_sorted_tuples(reader.read("b")) == []
    )
    store.publish(*pending_snapshots)
    assert (
        to_sorted_tuples(reader.read("a"))
        == to_sorted_tuples(reader.read("b"))
        == [(1,)]
    )


def test_reader_keeps_its_snapshot_when_table_is_overwritten(spark, store):
    store.create({"a": {"n": "int"}})
    store.publish(store.appending("a", create_single_row_df(spark, n=1)))
    original_df = store.read("a")
    store.publish(store.replacing("a", create_single_row_df(spark, n=2)))
    store.create({"a": {"other": "string"}})
    assert (to_sorted_tuples(original_df), to_sorted_tuples(store.read("a"))) == (
        [(1,)],
        [(2,)],
    )


def test_rejects_write_based_on_stale_snapshot(spark, store):
    store.create({"a": {"n": "int"}})
    concurrent_writer = TableStore(spark, store.folder)
    stale_snapshot = store.appending("a", create_single_row_df(spark, n=1))
    concurrent_writer.publish(
        concurrent_writer.appending("a", create_single_row_df(spark, n=2))
    )
    with pytest.raises(ConcurrentWriteError):
        store.publish(stale_snapshot)


def test_compaction_preserves_rows_and_metadata_and_deletes_no_files(spark, store):
    store.create({"a": {"n": "int"}})
    for i in range(3):
        store.publish(
            store.appending("a", create_single_row_df(spark, n=i), source=f"batch {i}")
        )
    store.compact("a")
    assert (
        to_sorted_tuples(store.read("a")) == [(0,), (1,), (2,)]
        and store.snapshot("a").source == "batch 2"
    )
    assert (len(store.read("a").inputFiles()), len(store.unused_paths())) == (1, 3)
    with pytest.raises(KeyError):
        store.discard(*store.snapshot("a").paths)


def test_added_column_is_null_in_existing_rows(spark, store):
    store.create({"a": {"n": "int"}})
    store.publish(
        store.appending("a", create_single_row_df(spark, n=1, grade="dropped"))
    )
    assert [store.add_column("a", "grade", "string") for _ in range(2)] == [True, False]
    with pytest.raises(ValueError, match="already exists"):
        store.add_column("a", "grade", "int")
    store.publish(store.appending("a", create_single_row_df(spark, grade="kept", n=2)))
    assert to_sorted_tuples(TableStore(spark, store.folder).read("a")) == [
        (1, None),
        (2, "kept"),
    ]


@pytest.mark.parametrize("width", [1, 3])
def test_csv_export_round_trips_and_supersedes_previous_export(spark, tmp_path, width):
    # Synthetic edge cases that CSV writers and readers tend to corrupt.
    values = [
        'a,"b"',
        '"',
        '""',
        "back\\",
        '\\"',
        " pad ",
        " ",
        "\t",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "#x",
        "NA",
        "c0",
    ]
    values += ["é", "\ufeffx", "a\0b", "x" * 100_000, None]
    schema = {f"c{i}": "string" for i in range(width)}
    first_export = export_csv(
        create_literal_df(spark, [("earlier",) * width], schema), str(tmp_path)
    )
    second_export = export_csv(
        create_literal_df(spark, [(value,) * width for value in [*values, ""]], schema),
        str(tmp_path),
    )
    expected_df = create_literal_df(
        spark, [(value,) * width for value in [*values, None]], schema
    )
    assert to_sorted_tuples(
        read_export(spark, str(tmp_path), list(schema))
    ) == to_sorted_tuples(expected_df)
    assert {
        file.read_text().split("\n")[0]
        for file in Path(second_export.files).glob("*.csv")
    } == {",".join(schema)}
    assert (first_export.superseded, second_export.superseded) == (
        [],
        [first_export.files],
    )


def test_temporary_folder_is_under_scratch_root_and_cleanup_preserves_other_data(spark):
    retained_df = materialize(spark.range(3))
    with temporary_folder(spark, "test") as temp_dir:
        assert materialize(spark.range(2), temp_dir).count() == 2
    assert temp_dir.startswith(get_scratch_root(spark) + "/")
    assert not Path(temp_dir.removeprefix("file:")).exists()
    assert retained_df.count() == 3


def test_parallel_actions_all_finish_before_an_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]


def test_run_log_records_running_and_failed_steps(spark, tmp_path):
    log = RunLog(spark, str(tmp_path / "log"))
    assert log.read().count() == 0
    with pytest.raises(RuntimeError), log.run("job") as run:
        with run.step("good", "table") as step:
            step.rows_written = 3
            assert to_sorted_tuples(
                log.read(), "step_name", "run_status", "duration_seconds"
            ) == [("good", "Started", None)]
        with run.step("bad"):
            raise RuntimeError("x" * 5_000)
    assert to_sorted_tuples(
        log.read().selectExpr(
            "step_name", "run_status", "rows_written", "length(error_message)"
        )
    ) == [
        ("bad", "Failed", None, 2_000),
        ("good", "Succeeded", 3, None),
        ("job_failure", "Failed", None, 2_000),
    ]
    with log.run("job"):
        pass
    assert to_sorted_tuples(
        unfinished_runs(log.read()), "load_batch_id", "steps_done"
    ) == [(run.batch_id, 1)]
    with Run(log, "killed between steps", "batch").step("done"):
        pass
    assert to_sorted_tuples(log.incomplete_runs(), "job_name", "step_name") == [
        ("job", "bad"),
        ("killed between steps", "done"),
    ]
