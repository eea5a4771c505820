"""Write streaming micro-batches to stored tables with exactly-once semantics.

Late data must never be dropped, because a correction can arrive years after the original gift. State that can never be
evicted does not belong in Spark's state store, so the jobs persist it in tables.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from almoner.operators.constraints import recording_offenders
from almoner.operators.reshape import union_all
from almoner.sources.store import Snapshot, TableStore


def build_stream_writer(
    stream: DataFrame, checkpoint: str, every: str | None
) -> DataStreamWriter:
    """Build a writer with trigger interval ``every`` (e.g. ``5 minutes``), or an ``availableNow`` trigger if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return stream.writeStream.option("checkpointLocation", checkpoint).trigger(
        **trigger
    )


def start_publishing(
    stream: DataFrame,
    store: TableStore,
    build_snapshots: Callable[[DataFrame], Sequence[Snapshot]],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that atomically publishes the snapshots returned by ``build_snapshots`` for each micro-batch.

    The batch ID is stored with the snapshots to make the write idempotent. If the query stops after publishing but
    before checkpointing, Spark replays the batch, which is then recognized by its ID and skipped.
    """

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        source = f"batch {batch_id} of query {query_id} at {checkpoint}"
        if all(snapshot.source != source for snapshot in store.snapshots().values()):
            with recording_offenders(store, f"{query_id}-{batch_id}"):
                store.publish(
                    *(
                        replace(snapshot, source=source)
                        for snapshot in build_snapshots(batch)
                    )
                )

    return (
        build_stream_writer(stream, checkpoint, every)
        .foreachBatch(publish_batch)
        .start()
    )


def add_to_totals(
    store: TableStore, table: str, keys: Sequence[str], *deltas: DataFrame
) -> Snapshot:
    """Return a snapshot of the running totals with ``deltas`` added per key. Missing delta columns count as zero."""
    combined = union_all([store.read(table), *deltas])
    sums = (
        coalesce(F.sum(column), lit(0)).alias(column)
        for column in combined.columns
        if column not in keys
    )
    return store.replacing(table, combined.groupBy(*keys).agg(*sums))
