"""Jobs that load delivered files or staged data into the warehouse."""

from collections.abc import Iterable
from contextlib import suppress
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from almoner.ops.run_log import Run
from almoner.quality.checks import QUALITY_RESULTS, record_duplicate_gifts, run_checks
from almoner.session import run_in_parallel
from almoner.sources import followers
from almoner.staging.courses import write_courses
from almoner.staging.delivery import Delivery, DeliveryError, stage_delivery
from almoner.staging.tables import Staging
from almoner.warehouse.load import load_tables
from almoner.warehouse.tables import Warehouse


def load_warehouse(
    warehouse: Warehouse, staging: Staging, run: Run, resume: bool = False
) -> None:
    """Merge staged data into all tables and record the duplicate donation count as a data quality result.

    Set ``resume`` to skip the tables that an interrupted load already completed.
    """

    def record_duplicates() -> None:
        with run.step("record_duplicate_gifts", f"ops.{QUALITY_RESULTS}"):
            record_duplicate_gifts(warehouse, staging)

    with followers.told_afterwards(warehouse.store.folder):
        run_in_parallel(
            warehouse.spark,
            [
                lambda: load_tables(warehouse, staging, run, resume=resume),
                record_duplicates,
            ],
        )


def check_warehouse(
    warehouse: Warehouse,
    staging: Staging,
    run: Run,
    now: datetime | None = None,
    fail_on_error: bool = False,
) -> DataFrame:
    """Run and record the data quality checks as a logged step, and return their results."""
    with run.step("run_quality_checks", f"ops.{QUALITY_RESULTS}"):
        return run_checks(warehouse, staging, now or datetime.now(UTC), fail_on_error)


def refresh_warehouse(
    warehouse: Warehouse,
    deliveries: Iterable[str | Delivery],
    courses_df: DataFrame | None = None,
    line_separator: str | None = None,
) -> dict[str | date, bool]:
    """Stage, merge and validate each delivery in order under its own batch ID, and return whether each was published.

    A delivery with a missing or malformed feed is logged and skipped without modifying any table or blocking later
    deliveries. If provided, ``courses_df`` overwrites the stored course lookup.
    """
    warehouse.create_tables()
    if courses_df is not None:
        write_courses(warehouse.store, courses_df)
    publish_status = {}
    for delivery in deliveries:
        name = delivery.name if isinstance(delivery, Delivery) else delivery
        publish_status[name] = False
        with suppress(DeliveryError), warehouse.log.run("refresh_warehouse") as run:
            stage_delivery(
                warehouse.store, run, delivery, line_separator=line_separator
            )
            staging = Staging.from_store(warehouse.store)
            load_warehouse(warehouse, staging, run)
            check_warehouse(warehouse, staging, run)
            publish_status[name] = True
    return publish_status
