"""Test that operators that number, rank or write rows are deterministic under repeated loss of shuffle output."""

from threading import Event, Thread

import pytest

from almoner.llm import queries

NUM_EXECUTOR_LOSSES = 12


@pytest.mark.parametrize(
    "query",
    [
        queries.source_mix,
        queries.training_shards,
        queries.text_near_duplicates,
        queries.packed_documents,
    ],
)
def test_results_are_deterministic_under_executor_loss(
    spark, small_dir, like_a_cluster, query
):
    expected = sorted(query(spark, small_dir).collect())
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event = Event()

    def simulate_executor_losses() -> None:
        for _ in range(NUM_EXECUTOR_LOSSES):
            if stop_event.wait(0.4):
                return
            tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))

    thread = Thread(target=simulate_executor_losses)
    thread.start()
    try:
        assert sorted(query(spark, small_dir).collect()) == expected
    finally:
        stop_event.set()
        thread.join()
