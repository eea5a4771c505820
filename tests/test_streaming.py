"""Tests for streaming queries with late data, crashes and replayed input."""

import os
from decimal import Decimal
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from almoner.staging.feeds import DONATIONS
from almoner.streaming import gift_files, monitors, totals
from almoner.streaming.replay import replay
from almoner.warehouse.calendar import Calendar
from tests.compare import to_sorted_tuples
from tests.made_up import make_donation


@pytest.fixture
def send_gifts(spark, store, staged, tmp_path):
    """Provide a function that lands any given donation rows, runs the stream and returns the fiscal totals."""
    landing_dir = tmp_path / "landing"
    batch_counter = count()

    def send(*rows: dict) -> list[tuple]:
        donations_df = staged(donation_raw=list(rows)).rows(DONATIONS)
        if rows:
            donations_df.write.parquet(str(landing_dir / str(next(batch_counter))))
        stream_df = spark.readStream.schema(donations_df.schema).parquet(
            f"{landing_dir}/*"
        )
        calendar_df = Calendar().days(spark)
        totals.start_fiscal_totals(
            store, calendar_df, stream_df, str(tmp_path / "checkpoint")
        ).awaitTermination()
        return to_sorted_tuples(totals.read_fiscal_totals(store))

    return send


def test_correction_retracts_previous_amount_and_late_stale_row_is_ignored(send_gifts):
    assert send_gifts(make_donation("G", "900000", "2024-01-01", at=1)) == [
        (2024, 0, 0, 1, Decimal(900_000))
    ]
    assert send_gifts(make_donation("G", "90", "2025-01-01", at=2)) == [
        (2025, 1, Decimal(90), 0, 0)
    ]
    assert send_gifts(make_donation("G", "1", "2023-01-01", at=0)) == [
        (2025, 1, Decimal(90), 0, 0)
    ]


@pytest.mark.parametrize("published", [False, True])
def test_batch_is_applied_exactly_once_on_crash_before_or_after_publish(
    store, send_gifts, monkeypatch, published
):
    send_gifts(make_donation("first", "1"))
    original_publish = store.publish

    def simulate_crash(*snapshots):
        if published:
            original_publish(*snapshots)
        raise RuntimeError("A made-up crash")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(store, "publish", simulate_crash)
        send_gifts(make_donation("second", "2"))
    snapshots_before_restart = store.snapshots()
    assert send_gifts() == [(2025, 2, Decimal(3), 0, 0)]
    assert (store.snapshots() == snapshots_before_restart) == published


def test_replaying_input_appends_only_new_rows(store, staged):
    rows = [
        make_donation("G", None),
        make_donation("G", None),
        make_donation("G", None, at=1),
        make_donation(None, "1"),
    ]
    for new_rows in ([], [make_donation("H", "1")]):
        donations_df = staged(donation_raw=rows + new_rows).rows(DONATIONS)
        replay(donations_df, partial(monitors.start_distinct_gifts, store), arrivals=1)
    assert to_sorted_tuples(
        store.read(monitors.DISTINCT_GIFTS_TABLE), "donation_id"
    ) == [("G",), ("G",), ("H",)]


def test_running_stream_stages_each_file_once_and_quarantines_malformed_records(
    store, tmp_path
):
    # Synthetic files, some deliberately malformed. The second delivery's mtime is years earlier than the first's.
    deliveries = {
        "2026-02-01": {"gifts.csv": 'amount,donation_id\n5,G1\n6,"G2\n7,G3,extra\n'},
        "2026-01-01": {"gifts.csv": "donation_id\nG4\n", "other.csv": "id\nG5\n"},
    }
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    query = gift_files.start_gift_file_staging(
        store, str(landing_dir), str(tmp_path / "checkpoint"), "100 milliseconds"
    )
    try:
        for i, (delivery_date, files) in enumerate(deliveries.items()):
            feed_dir = tmp_path / delivery_date / "feed=donations"
            feed_dir.mkdir(parents=True)
            for file_name, text in files.items():
                (feed_dir / file_name).write_text(text)
                os.utime(feed_dir / file_name, (0, 1_700_000_000 - i * 100_000_000))
            feed_dir.parent.rename(landing_dir / f"delivery_date={delivery_date}")
            query.processAllAvailable()
    finally:
        query.stop()
    landed_df = store.read(gift_files.LANDED_GIFTS_TABLE).selectExpr(
        "string(delivery_date)", "donation_id", "amount"
    )
    assert to_sorted_tuples(landed_df) == [
        ("2026-01-01", "G4", None),
        ("2026-02-01", "G1", "5"),
    ]
    assert to_sorted_tuples(
        store.read(gift_files.MALFORMED_LINES_TABLE), "src_file_name", "line_text"
    ) == [
        ("gifts.csv", '6,"G2'),
        ("gifts.csv", "7,G3,extra"),
        ("other.csv", "G5"),
    ]
