"""Tests that published views refresh when the stored tables change."""

import time

from almoner.plans.views import publish_tables
from almoner.sources import followers
from almoner.sources.store import TableStore
from almoner.sources.tables import create_single_row_df

COLUMNS = {"n": "int"}


def test_view_refresh_is_deferred_until_job_ends(spark, warehouse):
    writer = TableStore(spark, warehouse.store.folder)
    writer.create({"things": COLUMNS})
    publish_tables(warehouse)
    writer.append("things", COLUMNS, create_single_row_df(spark, n=1))
    with followers.told_afterwards(writer.folder):
        writer.append("things", COLUMNS, create_single_row_df(spark, n=2))
        assert spark.table("things").count() == 1
    assert spark.table("things").count() == 2


def test_view_refreshes_when_another_application_publishes(spark, warehouse, tmp_path):
    warehouse.store.create({"things": COLUMNS})
    publish_tables(warehouse, poll_seconds=0.1)
    # Writing through a symlink bypasses in-process notifications, simulating a writer in another application.
    (tmp_path / "alias").symlink_to(warehouse.store.folder)
    TableStore(spark, str(tmp_path / "alias")).append(
        "things", COLUMNS, create_single_row_df(spark, n=1)
    )
    deadline = time.monotonic() + 30
    while not spark.table("things").count():
        assert time.monotonic() < deadline
    assert "things" in publish_tables(warehouse)
