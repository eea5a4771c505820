"""Streaming deduplication, outlier alerts and data quality metrics for staged gift rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from almoner.functions.dates import utc_date
from almoner.operators.lookup import with_join_hint, lookup, find_unmatched
from almoner.operators.newest import LOADED_AT
from almoner.operators.sieve import split_duplicate_candidates
from almoner.settings import OUTLIER_CAP
from almoner.sources.scratch import materialize, temporary_folder
from almoner.sources.store import Snapshot, TableStore
from almoner.staging.feeds import DONATIONS
from almoner.streaming.batches import add_to_totals, start_publishing
from almoner.warehouse.calendar import with_calendar
from almoner.warehouse.model import UNKNOWN_DONOR_NAME, UNKNOWN_ID

DISTINCT_GIFTS_TABLE = "distinct_gift_rows"
DISTINCT_GIFT_COLUMNS = {
    **dict.fromkeys(DONATIONS.types, "string"),
    LOADED_AT: "timestamp",
}

OUTLIER_ALERTS_TABLE = "outlier_alerts"
OUTLIER_ALERT_COLUMNS = {
    "donation_id": "string",
    "donor_id": "string",
    "amount": DONATIONS.types["amount"],
    "donor_name": "string",
}

DAILY_QUALITY_TABLE = "daily_gift_quality"
_DAILY_COUNTS = (
    "rows_read",
    "missing_ids",
    "surplus_rows",
    "bad_amounts",
    "undated",
    "orphans",
    "outliers",
)
DAILY_QUALITY_COLUMNS = {"load_date": "date", **dict.fromkeys(_DAILY_COUNTS, "bigint")}
_DAILY_IDS_TABLE = "daily_gift_ids"
_DAILY_ID_COLUMNS = {"load_date": "date", "donation_id": "string"}


def start_distinct_gifts(
    store: TableStore, stream: DataFrame, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append gift rows, dropping exact duplicates within a load. Conflicting rows and later resends are kept."""
    store.create({DISTINCT_GIFTS_TABLE: DISTINCT_GIFT_COLUMNS})

    def build_snapshots(batch: DataFrame) -> list[Snapshot]:
        gifts = batch.where(isnotnull("donation_id")).select(*DISTINCT_GIFT_COLUMNS)
        return [
            _append_new_rows(
                store, DISTINCT_GIFTS_TABLE, gifts, gifts.columns, time=LOADED_AT
            )
        ]

    return start_publishing(stream, store, build_snapshots, checkpoint, every)


def start_outlier_alerts(
    store: TableStore,
    donors: DataFrame,
    stream: DataFrame,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append one alert per gift, donor and amount above the outlier cap. Alerts are never duplicated or retracted.

    ``donors`` must have one row per known ``donor_id``, with its ``donor_name``.
    """
    store.create({OUTLIER_ALERTS_TABLE: OUTLIER_ALERT_COLUMNS})
    donor_lookup = donors.select("donor_id", "donor_name", lit(True).alias("known"))

    def build_snapshots(batch: DataFrame) -> list[Snapshot]:
        gifts = batch.withColumn("amount", DONATIONS.typed("amount"))
        outliers = gifts.where(isnotnull("donation_id") & (col("amount") > OUTLIER_CAP))
        alerts = lookup(outliers, donor_lookup, "donor_id").select(
            "donation_id",
            when(col("known"), col("donor_id")).otherwise(UNKNOWN_ID).alias("donor_id"),
            "amount",
            when(col("known"), col("donor_name"))
            .otherwise(UNKNOWN_DONOR_NAME)
            .alias("donor_name"),
        )
        with temporary_folder(store.spark, "alerts") as temp_dir:
            dedup_keys = ["donation_id", "donor_id", "amount"]
            return [
                _append_new_rows(
                    store,
                    OUTLIER_ALERTS_TABLE,
                    materialize(alerts, temp_dir),
                    dedup_keys,
                )
            ]

    return start_publishing(stream, store, build_snapshots, checkpoint, every)


def start_quality_monitor(
    store: TableStore,
    days: DataFrame,
    donors: DataFrame,
    stream: DataFrame,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain data quality counts per UTC load date. ``donors`` must have one row per known ``donor_id``.

    The ``surplus_rows`` count is exact because the IDs seen on each day are also persisted.
    """
    store.create(
        {
            DAILY_QUALITY_TABLE: DAILY_QUALITY_COLUMNS,
            _DAILY_IDS_TABLE: _DAILY_ID_COLUMNS,
        }
    )

    def build_snapshots(batch: DataFrame) -> list[Snapshot]:
        gifts = batch.withColumns(
            {"load_date": utc_date(col(LOADED_AT)), "amount": DONATIONS.typed("amount")}
        )
        ids = gifts.where(isnotnull("donation_id")).select(*_DAILY_ID_COLUMNS)
        ids_snapshot = _append_new_rows(
            store, _DAILY_IDS_TABLE, ids, ids.columns, time="load_date"
        )
        counts = (
            with_calendar(gifts, "donation_date", days)
            .groupBy("load_date")
            .agg(
                count("*").alias("rows_read"),
                count_if(isnull("donation_id")).alias("missing_ids"),
                count("*").alias("surplus_rows"),
                count_if(isnull("amount")).alias("bad_amounts"),
                count_if(isnull("full_date")).alias("undated"),
                count_if(col("amount") > OUTLIER_CAP).alias("outliers"),
            )
        )
        # Every row was counted as surplus above, so subtract each ID's first occurrence of the day.
        adjustments = store.scan(ids_snapshot.last_added()).select(
            "load_date", lit(-1).alias("surplus_rows")
        )
        counts_by_donor = gifts.groupBy("load_date", "donor_id").agg(
            count("*").alias("orphans")
        )
        orphans = find_unmatched(counts_by_donor, donors, "donor_id").drop("donor_id")
        return [
            ids_snapshot,
            add_to_totals(
                store, DAILY_QUALITY_TABLE, ["load_date"], counts, adjustments, orphans
            ),
        ]

    return start_publishing(stream, store, build_snapshots, checkpoint, every)


def _append_new_rows(
    store: TableStore,
    table: str,
    df: DataFrame,
    dedup_keys: Sequence[str],
    time: str | None = None,
) -> Snapshot:
    """Return a snapshot with one row appended per new ``dedup_keys`` value, using null-safe equality.

    If ``time`` names one of the key columns, only stored rows within the batch's time range are compared. Parquet
    statistics then let Spark skip older files, so the cost of a batch does not grow with the table. Rows whose key
    occurs only once bypass the anti join.
    """
    stored = store.read(table)
    if time and store.snapshot(table).paths:
        # Arrow preserves the time zone, whereas collect() returns naive local times that may be ambiguous.
        (time_range,) = df.agg(F.min(time), F.max(time)).toArrow().to_pylist()
        stored = stored.where(col(time).between(*time_range.values()))
    join_condition = expr(
        " AND ".join(f"arrived.{column} <=> stored.{column}" for column in dedup_keys)
    )
    combined = df.withColumn("_arrived", lit(True)).unionByName(
        stored.withColumn("_arrived", lit(False))
    )
    candidates, unique_rows = split_duplicate_candidates(combined, dedup_keys)
    incoming = candidates.where("_arrived").distinct()
    existing = with_join_hint(candidates.where("NOT _arrived"))
    new_rows = incoming.alias("arrived").join(
        existing.alias("stored"), join_condition, "left_anti"
    )
    return store.appending(table, new_rows.union(unique_rows.where("_arrived")))
