"""Schema evolution that keeps the staging tables in sync with the feeds' declared columns."""

from pyspark.sql import DataFrame

from almoner.sources.store import TableStore
from almoner.staging.feeds import Feed


def prepare_staging_tables(store: TableStore, *feeds: Feed) -> list[str]:
    """Create the feeds' staging tables if they do not exist, and add any missing columns to existing ones.

    Returns the added columns, which are null in existing rows. This operation is idempotent.
    """
    store.create({feed.table: feed.staged_columns for feed in feeds})
    snapshots = store.snapshots()
    missing = [
        (feed, name)
        for feed in feeds
        for name in feed.staged_columns
        if name not in snapshots[feed.table].columns
    ]
    for feed, name in missing:
        store.add_column(feed.table, name, feed.staged_columns[name])
    return [f"{feed.table}.{name}" for feed, name in missing]


def append_staged(store: TableStore, feed: Feed, df: DataFrame) -> DataFrame:
    """Append rows that already have lineage columns to a feed's staging table and return the full table."""
    prepare_staging_tables(store, feed)
    store.publish(store.appending(feed.table, df))
    return store.read(feed.table)
