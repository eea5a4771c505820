"""Run the warehouse's jobs from a shell or a scheduler. The exit status is 1 if a job refuses its data."""

import argparse
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from almoner.operators.constraints import ConstraintError
from almoner.plans.dropout_risk import train_and_score
from almoner.plans.load import check_warehouse, load_warehouse, refresh_warehouse
from almoner.plans.views import publish_tables, publish_views
from almoner.quality.checks import QualityError
from almoner.quality.history import data_quality_latest, quality_scorecard
from almoner.risk.models import TREES, TrainingError
from almoner.session import session_builder
from almoner.sources.csv_export import export_csv
from almoner.sources.store import ConcurrentWriteError, MissingTableError
from almoner.staging.courses import sample_courses, write_courses
from almoner.staging.delivery import (
    DeliveryError,
    find_malformed_records,
    stage_delivery,
)
from almoner.staging.tables import Staging
from almoner.warehouse.late_donors import rekey_donations
from almoner.warehouse.listings import (
    get_calendar_coverage,
    count_table_rows,
    count_unknown_member_rows,
)
from almoner.warehouse.load import ALL_TABLES
from almoner.warehouse.tables import Warehouse
from almoner.warehouse.withdrawal import roll_back_loads

Command = Callable[[Warehouse, argparse.Namespace], None]

_MAX_DISPLAY_ROWS = 50

# Errors whose message says all there is to know, so they are shown without a traceback.
_EXPECTED_ERRORS = (
    AnalysisException,
    ConcurrentWriteError,
    ConstraintError,
    DeliveryError,
    MissingTableError,
    QualityError,
    TrainingError,
)


def stage(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Replace the staging tables with one delivery's CSV files."""
    with warehouse.log.run("stage_delivery") as run:
        counts = stage_delivery(
            warehouse.store, run, options.delivery, keep_history=options.keep_history
        )
    print(
        f"Staged batch {run.batch_id}: {', '.join(f'{count} {feed}' for feed, count in counts.items())}"
    )


def malformed(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Show or export the records for which a delivery is refused."""
    _show_or_export(
        find_malformed_records(warehouse.spark, options.delivery), options.export
    )


def load(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Merge staging into the dimensions and facts."""
    with warehouse.log.run("load_warehouse") as run:
        load_warehouse(warehouse, _staging(warehouse, options), run, options.resume)
    _show_or_export(count_table_rows(warehouse, ALL_TABLES))


def check(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run and record the data-quality checks."""
    with warehouse.log.run("check_warehouse") as run:
        results = check_warehouse(
            warehouse,
            _staging(warehouse, options),
            run,
            fail_on_error=options.fail_on_error,
        )
    _show_or_export(data_quality_latest(results).orderBy("position"))
    _show_or_export(quality_scorecard(results))


def refresh(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Stage, load and check each of several deliveries in turn."""
    published = refresh_warehouse(
        warehouse, options.deliveries, _load_courses(warehouse, options)
    )
    if refused := [
        folder for folder, went_through in published.items() if not went_through
    ]:
        raise DeliveryError(f"Refused {', '.join(refused)}; the run log says why")


def rekey(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Move gifts from the Unknown donor to donors that have since been loaded."""
    with warehouse.log.run("rekey_late_donors") as run:
        print(f"Moved {rekey_donations(warehouse, run).count()} gifts")


def withdraw(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Take the loads of a period back out of the warehouse."""
    history = Staging.from_folder(warehouse.spark, options.history)
    with warehouse.log.run("withdraw_load") as run:
        _show_or_export(
            roll_back_loads(warehouse, history, options.start, options.end, run)
        )


def train(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Choose a dropout model and append its score for every student."""
    with warehouse.log.run("train_and_score") as run:
        selection = train_and_score(warehouse, run, options.trees)
    if options.save_model:
        selection.model.save(options.save_model)
    _show_or_export(selection.comparison)


def sql(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Query the tables and reporting views, and show the result or export it as CSV."""
    publish_tables(warehouse)
    publish_views(warehouse, options.as_of)
    _show_or_export(warehouse.spark.sql(options.statement), options.export)


def status(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Show table sizes, unmatched facts, the calendar's range and the runs that did not finish."""
    _show_or_export(count_table_rows(warehouse, ALL_TABLES))
    _show_or_export(count_unknown_member_rows(warehouse))
    _show_or_export(get_calendar_coverage(warehouse))
    _show_or_export(
        warehouse.log.incomplete_runs().orderBy("started_at_utc", ascending=False),
        options.export,
    )


def compact(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Rewrite a table that has gathered many small files."""
    warehouse.store.compact(options.table)


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    try:
        options.command(Warehouse(spark, options.warehouse), options)
    except _EXPECTED_ERRORS as error:
        print(f"Failed: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="almoner", description=__doc__)
    parser.add_argument(
        "warehouse", help="the folder that holds, or will hold, the warehouse"
    )
    commands = parser.add_subparsers(required=True)

    def add(
        command: Command, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__, help=command.__doc__, parents=shared
        )
        added.set_defaults(command=command)
        return added

    courses = argparse.ArgumentParser(add_help=False)
    courses.add_argument(
        "--courses",
        metavar="PATH",
        help="a Parquet course lookup to store and use from now on",
    )
    courses.add_argument(
        "--sample-courses",
        action="store_true",
        help="store and use 17 sample courses as the lookup",
    )
    export = argparse.ArgumentParser(add_help=False)
    export.add_argument(
        "--export",
        metavar="FOLDER",
        help="write the whole list there as CSV instead of showing some",
    )
    staged = argparse.ArgumentParser(add_help=False, parents=[courses])
    staged.add_argument(
        "--staged",
        metavar="FOLDER",
        help="read staging from this folder of Parquet tables",
    )

    stage_options = add(stage)
    stage_options.add_argument("delivery", help="the delivery's folder")
    stage_options.add_argument(
        "--keep-history",
        action="store_true",
        help="append to staging instead of replacing it",
    )
    add(malformed, export).add_argument("delivery", help="the delivery's folder")
    add(load, staged).add_argument(
        "--resume",
        action="store_true",
        help="skip the tables a stopped load had finished",
    )
    add(check, staged).add_argument(
        "--fail-on-error", action="store_true", help="fail if an Error check does"
    )
    add(refresh, courses).add_argument(
        "deliveries", nargs="+", help="the deliveries' folders, oldest first"
    )
    add(rekey)
    withdraw_options = add(withdraw)
    withdraw_options.add_argument(
        "history",
        help="a folder of staged Parquet tables with every load taken in so far",
    )
    withdraw_options.add_argument(
        "start", type=_time, help="the first load time to withdraw, in UTC by default"
    )
    withdraw_options.add_argument(
        "end", type=_time, help="the first load time after it to keep"
    )
    train_options = add(train)
    train_options.add_argument(
        "--trees", type=int, default=TREES, help="the number of boosted trees"
    )
    train_options.add_argument(
        "--save-model",
        metavar="FOLDER",
        help="a new folder to save the chosen model in",
    )
    sql_options = add(sql, export)
    sql_options.add_argument("statement")
    sql_options.add_argument(
        "--as-of", type=date.fromisoformat, default=datetime.now(UTC).date()
    )
    add(status, export)
    add(compact).add_argument("table")
    return parser


def _staging(warehouse: Warehouse, options: argparse.Namespace) -> Staging:
    if (courses := _load_courses(warehouse, options)) is not None:
        write_courses(warehouse.store, courses)
    if options.staged:
        return Staging.from_folder(warehouse.spark, options.staged, courses)
    return Staging.from_store(warehouse.store)


def _load_courses(
    warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame | None:
    if options.courses:
        return warehouse.spark.read.parquet(options.courses)
    return sample_courses(warehouse.spark) if options.sample_courses else None


def _time(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _show_or_export(rows: DataFrame, export_folder: str | None = None) -> None:
    """Print the first rows, saying so if there are more, or export all of them."""
    if not export_folder:
        rows.show(_MAX_DISPLAY_ROWS, truncate=False)
        return
    export = export_csv(rows, export_folder)
    print(export.files)
    for folder in export.superseded:
        print(f"Superseded: {folder}", file=sys.stderr)
