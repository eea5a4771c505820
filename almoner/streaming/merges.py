"""Streaming upserts into warehouse tables, using the same merge logic as the batch load.

A merge never overwrites a newer row with an older one, so rows can arrive out of order.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from almoner.sources.store import Snapshot
from almoner.streaming.batches import start_publishing
from almoner.warehouse.dimensions import merge_donors
from almoner.warehouse.facts import merge_gifts
from almoner.warehouse.tables import Warehouse


def start_donor_merge(
    warehouse: Warehouse, stream: DataFrame, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Merge a stream of staged donor rows into the donor dimension. Surrogate keys never change once assigned."""
    warehouse.create_tables()

    def build_snapshots(batch: DataFrame) -> list[Snapshot]:
        return [merge_donors(warehouse, batch).snapshot]

    return start_publishing(stream, warehouse.store, build_snapshots, checkpoint, every)


def start_gift_merge(
    warehouse: Warehouse, stream: DataFrame, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch of staged gifts into the gift fact table, using the current donor and date dimensions."""

    def build_snapshots(batch: DataFrame) -> list[Snapshot]:
        return [merge_gifts(warehouse, batch).snapshot]

    return start_publishing(stream, warehouse.store, build_snapshots, checkpoint, every)
