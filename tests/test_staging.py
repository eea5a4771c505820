"""Tests for staging CSV deliveries. All files, including the malformed ones, are synthetic."""

import csv
import gzip
import random
from datetime import date

import pytest

from almoner.sources.tables import create_single_row_df
from almoner.staging import queries
from almoner.staging.delivery import (
    DeliveryError,
    find_malformed_records,
    stage_delivery,
)
from almoner.staging.feeds import DONORS, FEEDS, STUDENTS
from almoner.staging.schema import prepare_staging_tables
from almoner.staging.tables import Staging
from almoner.streaming.queries import stream_stage_gift_files
from tests.compare import to_sorted_tuples
from tests.made_up import write_delivery


def run_staging(warehouse, delivery_dir, **options) -> dict[str, int]:
    with warehouse.log.run("stage_delivery") as run:
        return stage_delivery(warehouse.store, run, str(delivery_dir), **options)


def test_delivery_overwrites_all_feeds_under_one_batch_id(warehouse, tmp_path):
    delivery_dir = write_delivery(tmp_path / "delivery")
    run_staging(warehouse, delivery_dir)
    row_counts = run_staging(warehouse, delivery_dir)
    assert row_counts == {
        "students": 24,
        "donors": 1,
        "donations": 2,
        "employees": 1,
        "staff_hours": 1,
    }
    staged_dfs = [warehouse.store.read(feed.table) for feed in FEEDS]
    lineage = [
        row
        for df in staged_dfs
        for row in to_sorted_tuples(df, "load_batch_id", "loaded_at_utc")
    ]
    assert len(lineage) == sum(row_counts.values()) and len(set(lineage)) == 1


def test_schema_evolution_adds_missing_staging_column_once(spark, warehouse, tmp_path):
    store = warehouse.store
    store.create(
        {
            "donor_raw": {
                name: data_type
                for name, data_type in DONORS.staged_columns.items()
                if name != "donor_name"
            }
        }
    )
    store.publish(
        store.appending("donor_raw", create_single_row_df(spark, donor_id="old"))
    )
    assert [prepare_staging_tables(store, DONORS) for _ in range(2)] == [
        ["donor_raw.donor_name"],
        [],
    ]
    run_staging(
        warehouse,
        write_delivery(tmp_path / "delivery"),
        feeds=[DONORS],
        keep_history=True,
    )
    donors_df = Staging.from_store(store).rows(DONORS)
    assert donors_df.columns == list(DONORS.staged_columns)
    assert to_sorted_tuples(donors_df, "donor_id", "donor_name") == [
        ("A", "First Donor"),
        ("old", None),
    ]


def test_failed_delivery_is_logged_and_leaves_tables_unchanged(warehouse, tmp_path):
    run_staging(warehouse, write_delivery(tmp_path / "good"))
    snapshots_before = warehouse.store.snapshots()
    with pytest.raises(DeliveryError, match="No donations file"), warehouse.log.run(
        "second"
    ) as run:
        stage_delivery(
            warehouse.store,
            run,
            write_delivery(tmp_path / "short", {"donations.csv": None}),
        )
    assert warehouse.store.snapshots() == snapshots_before
    assert to_sorted_tuples(
        warehouse.log.read().where("job_name = 'second'"),
        "step_name",
        "run_status",
        "rows_read",
    ) == [
        ("job_failure", "Failed", None),
        ("load_stg.donation_raw", "Failed", None),
        ("load_stg.donor_raw", "Succeeded", 1),
        ("load_stg.student_raw", "Succeeded", 24),
    ]


@pytest.mark.parametrize(
    ("text", "fault"),
    [
        ('donor_id,region\nA,"open\nB,x', "a record has broken quoting"),
        ("donor_id,region\nA,x,", "more cells than the header"),
        ("donor_id,donor_id\nA,A", "the header"),
        ("donor_id,Region\nA,x", "the header"),
        ('donor_id,"region\nA,x', "the header"),
        ("\ndonor_id\nA", "the header"),
    ],
)
def test_rejects_feed_with_malformed_record(warehouse, tmp_path, text, fault):
    (tmp_path / "donors.csv").write_text(text)
    with pytest.raises(DeliveryError, match=f"donors.csv: .*{fault}"):
        run_staging(warehouse, tmp_path, feeds=[DONORS])


def test_each_file_is_parsed_with_its_own_header(warehouse, tmp_path):
    feed_dir = tmp_path / "donors"
    feed_dir.mkdir()
    (feed_dir / "a b.csv").write_bytes(
        b'\xef\xbb\xbfdonor_id,donor_name,region\r\nA,"x, ""y"" \\","NA"\r\n\r\nB\r\n'
    )
    (feed_dir / "c.csv.gz").write_bytes(
        gzip.compress(b'"region","donor_id"\n NA,none\nregion,donor_id')
    )
    (feed_dir / "no records.csv").write_text("not,a,header\n\n")
    assert run_staging(warehouse, tmp_path, feeds=[DONORS]) == {"donors": 4}
    assert to_sorted_tuples(
        warehouse.store.read("donor_raw"),
        "donor_id",
        "donor_name",
        "region",
        "src_file_name",
    ) == [
        ("A", 'x, "y" \\', None, "a b.csv"),
        ("B", None, None, "a b.csv"),
        ("donor_id", None, "region", "c.csv.gz"),
        ("none", None, " NA", "c.csv.gz"),
    ]


def test_student_ids_follow_file_order_regardless_of_input_splits(
    warehouse, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "50000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    for file_name, numbers in (
        ("students_b.csv", range(11, 100_006)),
        ("students_a.csv", range(1, 11)),
    ):
        lines = (
            f"{number}\n\n" if number % 7 == 0 else f"{number}\n" for number in numbers
        )
        (tmp_path / file_name).write_text("Course\n" + "".join(lines))
    run_staging(warehouse, tmp_path, feeds=[STUDENTS])
    students = warehouse.store.read("student_raw").toArrow()
    id_by_course = dict(
        zip(
            students["course"].to_pylist(),
            students["student_id"].to_pylist(),
            strict=True,
        )
    )
    assert id_by_course == {
        str(number): f"STU{number:05}" for number in range(1, 100_006)
    }
    assert students["admission_grade"].null_count == students.num_rows == 100_005


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_quoted_multiline_fields_are_preserved_across_input_splits(
    warehouse, tmp_path, configure, line_end
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    rng = random.Random(0)
    fields = [
        f"{n}{''.join(rng.choices(['\n', '\r', '\r\n', '\"', ',', 'x'], k=n % 9))}"
        for n in range(300)
    ]
    fields[100] = "longer than a split\n" * 100
    with open(tmp_path / "students.csv", "w", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("Course", "Gender"), *zip(fields, reversed(fields))]
        )
    assert run_staging(warehouse, tmp_path, feeds=[STUDENTS]) == {"students": 300}
    expected = [
        (f"STU{n:05}", *pair) for n, pair in enumerate(zip(fields, reversed(fields)), 1)
    ]
    assert (
        to_sorted_tuples(
            warehouse.store.read("student_raw"), "student_id", "course", "gender"
        )
        == expected
    )


def test_unbalanced_quotes_invalidate_only_their_own_records(spark, tmp_path):
    (tmp_path / "donors.csv").write_text(
        'donor_id,region\nA,"two\nlines"\nB,6" tall\nC,fine\nD,"cut off\nE,fine\n'
    )
    assert to_sorted_tuples(
        find_malformed_records(spark, str(tmp_path)), "line_text"
    ) == [('B,6" tall',), ('D,"cut off',)]


def test_archived_line_is_parsed_as_one_untrimmed_record(spark, tables):
    file_name = "выгрузка_" * 25
    files = {
        (1, "donors"): ["donor_id,donor_name", 'A,"x\r\ny"', "B,b\r"],
        (2, "donors"): ["\ufeffdonor_id", "C"],
        (1, "donations"): [
            "donation_id,amount,campaign",
            'G1,5,"a\r\nG9,999\r\nb"',
            "\ufeffG2,6,\n\r",
        ],
        (2, "donations"): ["\ufeffdonation_id", "G3"],
    }
    # Space the line numbers far enough apart that each line falls in a separate block.
    lines = [
        dict(
            delivery_date=date(2026, month, 1),
            feed=feed,
            file_name=file_name,
            line_no=10**6 * i,
            line_text=text,
        )
        for (month, feed), file_lines in files.items()
        for i, text in enumerate(file_lines)
    ]
    data_dir = tables(feed_lines=lines)
    donors = to_sorted_tuples(
        queries.stage_donor_feed(spark, data_dir),
        "donor_id",
        "donor_name",
        "src_file_name",
    )
    assert donors == [("A", "x\r\ny", file_name), ("B", "b\r", file_name)]
    donations = to_sorted_tuples(
        stream_stage_gift_files(spark, data_dir),
        "donation_id",
        "campaign",
        "src_file_name",
    )
    assert donations == [
        ("G1", "a\r\nG9,999\r\nb", file_name),
        ("\ufeffG2", "\n\r", file_name),
    ]
