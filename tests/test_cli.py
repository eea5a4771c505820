"""End-to-end CLI tests, from staging delivered files to exporting a report."""

from almoner.cli import main
from almoner.sources.csv_export import read_export
from almoner.warehouse.listings import list_programs
from tests.compare import to_sorted_tuples
from tests.made_up import write_delivery


def test_pipeline_runs_end_to_end(spark, tmp_path, capsys):
    warehouse_dir = str(tmp_path / "warehouse")
    export_dir = str(tmp_path / "export")
    statement = "SELECT program_name, count(*) AS scored FROM vw_student_risk_latest GROUP BY program_name"
    for command in (
        ["stage", write_delivery(tmp_path / "delivery")],
        ["load", "--sample-courses"],
        ["check", "--fail-on-error"],
        ["rekey"],
        ["compact", "dim_student"],
        [
            "sql",
            "SELECT step_name FROM etl_run_log JOIN fact_donation USING (load_batch_id)",
        ],
        ["train", "--trees", "2"],
        ["sql", statement, "--export", export_dir],
        ["status"],
    ):
        assert main([warehouse_dir, *command]) == 0
    assert to_sorted_tuples(
        read_export(spark, export_dir, ["program_name", "scored"])
    ) == [("STEM Preparation", "24")]
    stdout = capsys.readouterr().out
    assert (
        "24 students, 1 donors, 2 donations" in stdout
        and "load_stg.donation_raw" in stdout
    )


def test_rejected_delivery_returns_nonzero_exit_code(spark, tmp_path, capsys):
    delivery_dir = write_delivery(tmp_path / "delivery", {"students.csv": None})
    assert main([str(tmp_path / "warehouse"), "stage", delivery_dir]) == 1
    assert "No students file" in capsys.readouterr().err
    assert main([str(tmp_path / "warehouse"), "refresh", delivery_dir]) == 1


def test_prints_malformed_records(spark, tmp_path, capsys):
    # The donors file is intentionally malformed: it has an unterminated quote.
    delivery_dir = write_delivery(
        tmp_path / "delivery", {"donors.csv": 'donor_id\nA\n"cut off\n'}
    )
    assert main([str(tmp_path / "warehouse"), "malformed", delivery_dir]) == 0
    assert '|donors|donors.csv   |"cut off |' in capsys.readouterr().out


def test_exports_all_malformed_records(spark, tmp_path):
    # The donors file is intentionally malformed: every record has an extra field.
    delivery_dir = write_delivery(
        tmp_path / "delivery", {"donors.csv": "donor_id\n" + "A,extra\n" * 70}
    )
    assert (
        main(
            [
                str(tmp_path / "warehouse"),
                "malformed",
                delivery_dir,
                "--export",
                str(tmp_path / "export"),
            ]
        )
        == 0
    )
    assert (
        read_export(
            spark, str(tmp_path / "export"), ["feed", "src_file_name", "line_text"]
        ).count()
        == 70
    )


def test_load_without_lookup_preserves_program_names(
    spark, warehouse, tables, tmp_path
):
    lookup_path = (
        tables(course_lookup_raw=[{"course_code": "2", "program_name": "Our Own"}])
        + "/course_lookup_raw.parquet"
    )
    for command in (
        ["stage", write_delivery(tmp_path / "delivery")],
        ["load", "--courses", lookup_path],
        ["load"],
    ):
        assert main([warehouse.store.folder, *command]) == 0
    assert to_sorted_tuples(list_programs(warehouse), "program_name") == [("Our Own",)]


def test_job_run_before_staging_reports_missing_inputs(spark, tmp_path, capsys):
    assert main([str(tmp_path), "status"]) == main([str(tmp_path), "load"]) == 1
    assert "have been staged" in capsys.readouterr().err
