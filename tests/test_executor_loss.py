"""Test that jobs using row numbering or salting return the same results under repeated shuffle output loss."""

from threading import Event, Thread

import pytest

from almoner.warehouse import queries, sql
from tests.compare import assert_matches_sql
from tests.made_up import make_donation

NUM_EXECUTOR_LOSSES = 12


@pytest.fixture
def losing_shuffle_output(spark):
    """Simulate executor loss by unregistering all completed shuffle map outputs once per second."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event = Event()

    def simulate_executor_losses() -> None:
        for _ in range(NUM_EXECUTOR_LOSSES):
            if stop_event.wait(1):
                return
            tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))

    thread = Thread(target=simulate_executor_losses)
    thread.start()
    yield
    stop_event.set()
    thread.join()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.load_fact_donation, sql.LOAD_FACT_DONATION_SQL),
        (queries.assign_surrogate_keys, sql.ASSIGN_SURROGATE_KEYS_SQL),
    ],
    ids=["salted merge", "gapless keys"],
)
@pytest.mark.usefixtures("like_a_cluster", "losing_shuffle_output")
def test_results_match_sql_after_executor_loss(
    spark, tables, configure, query, statement
):
    configure({"spark.sql.shuffle.partitions": "20"})
    donations = [
        make_donation(
            f"G{i % 9_000}",
            str(i),
            donor=str(i % 500) if i % 3 else "7",
            at=i % 7 * 100,
        )
        for i in range(12_000)
    ]
    data_dir = tables(
        donation_raw=donations, donor_raw=[{"donor_id": str(i)} for i in range(400)]
    )
    assert_matches_sql(query(spark, data_dir), data_dir, statement)
