"""Audits of staged gift rows: retained, dropped, duplicate, corrected and orphaned records."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    nth_value,
    sequence,
    struct,
    when,
)

from almoner.functions.numbers import TOTAL_TYPE, total
from almoner.functions.text import normalize_id
from almoner.operators.lookup import hot_keys, find_unmatched
from almoner.operators.newest import LOADED_AT, latest_first_order, get_latest_records
from almoner.operators.reshape import union_all
from almoner.operators.sieve import split_duplicate_candidates
from almoner.settings import OUTLIER_CAP
from almoner.sources.store import TableStore
from almoner.staging.feeds import DONATIONS
from almoner.warehouse.calendar import Calendar, with_calendar
from almoner.warehouse.conform import is_gift_row
from almoner.warehouse.star import StarSchema

GIFT_QUARANTINE_TABLE = "gift_quarantine"

# The non-key columns of the donations feed.
_VALUE_COLUMNS = [column for column in DONATIONS.types if column != "donation_id"]


def duplicate_gift_report(staged: DataFrame) -> DataFrame:
    """Return gift ids duplicated within a load, flagged as ``conflicting`` if their raw string values differ."""
    versions = (
        staged.dropna(subset="donation_id")
        .groupBy("donation_id", LOADED_AT, *_VALUE_COLUMNS)
        .count()
    )
    return (
        versions.withColumn("amount", DONATIONS.typed("amount"))
        .groupBy("donation_id", LOADED_AT)
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("variants"),
            (count("*") > 1).alias("conflicting"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
        .where(col("row_count") > 1)
    )


def orphan_donor_ids(star: StarSchema) -> DataFrame:
    """Return donor ids mapped to the Unknown donor, with any likely match ignoring case and trailing spaces."""
    known_donors = star.donor_keys().select("donor_id")
    donor_totals = (
        star.gifts()
        .groupBy(col("source_donor_id").alias("donor_id"))
        .agg(count("*").alias("gift_count"), total("amount").alias("total_amount"))
        .where(isnotnull("donor_id"))
    )
    normalized_id = normalize_id(col("donor_id")).alias("spelling")
    likely_matches = known_donors.groupBy(normalized_id).agg(
        F.min("donor_id").alias("likely_donor_id")
    )
    return (
        find_unmatched(donor_totals, known_donors, "donor_id")
        .select("*", normalized_id)
        .join(likely_matches, "spelling", "left")
        .drop("spelling")
    )


def dropped_gift_rows(staged: DataFrame) -> DataFrame:
    """Return the rows of a staged Parquet table that are excluded from the gift fact table, with a ``reason``.

    Exact duplicates are distinguished by file and row index, so only one is retained. Most ids have few rows and are
    deduplicated with a window. For hot keys, the retained row is broadcast to avoid a skewed shuffle.
    """
    row_id_columns = ["file_hash", "row_index"]
    indexed_rows = staged.selectExpr(
        "*", "xxhash64(_metadata.file_path) AS file_hash", "_metadata.row_index"
    )
    valid_rows = indexed_rows.where(is_gift_row())
    row_id = struct(LOADED_AT, *row_id_columns)
    is_hot_key = col("donation_id").isin(
        list(hot_keys(staged.dropna(subset="donation_id"), "donation_id"))
    )
    gift_window = Window.partitionBy("donation_id").orderBy(
        *latest_first_order(valid_rows.columns)
    )
    latest_row_id = nth_value(row_id, 1).over(
        gift_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    non_hot_rows = valid_rows.where(~is_hot_key).withColumn("kept", latest_row_id)
    latest_hot_rows = get_latest_records(
        valid_rows.where(is_hot_key), ["donation_id"], row_id_columns
    ).select("donation_id", row_id.alias("kept"))
    redundant_rows = (
        non_hot_rows.unionByName(
            valid_rows.where(is_hot_key).join(broadcast(latest_hot_rows), "donation_id")
        )
        .where(row_id != col("kept"))
        .withColumn(
            "reason",
            when(col("kept")[LOADED_AT] > col(LOADED_AT), "superseded").otherwise(
                "duplicate"
            ),
        )
    )
    invalid_rows = staged.where(~is_gift_row()).withColumn(
        "reason", when(isnull("donation_id"), "missing_id").otherwise("bad_amount")
    )
    return invalid_rows.union(redundant_rows.select(invalid_rows.columns))


def quarantine_gifts(store: TableStore, staged: DataFrame) -> DataFrame:
    """Overwrite the quarantine table with ``dropped_gift_rows``, including lineage columns, and return its rows."""
    store.create(
        {GIFT_QUARANTINE_TABLE: {**DONATIONS.staged_columns, "reason": "string"}}
    )
    store.publish(store.replacing(GIFT_QUARANTINE_TABLE, dropped_gift_rows(staged)))
    return store.read(GIFT_QUARANTINE_TABLE)


def merge_change_counts(staged: DataFrame) -> DataFrame:
    """Count the rejected, duplicate, inserted, changed and unchanged rows in each load's merge."""
    duplicate_candidates, unique_rows = split_duplicate_candidates(
        staged.dropna(subset="donation_id"), ["donation_id"]
    )
    versions = _get_gift_versions(duplicate_candidates, _VALUE_COLUMNS).select(
        "donation_id", LOADED_AT, struct(*_VALUE_COLUMNS).alias("after")
    )
    # A gift that appears only once has no previous version, so it can skip the window sort.
    single_versions = unique_rows.where(is_gift_row()).select(LOADED_AT)
    before, after = col("before"), col("after")
    change_counts = (
        union_all(
            [
                versions.withColumn("before", lag(after).over(_gift_history_window())),
                single_versions,
            ]
        )
        .groupBy(LOADED_AT)
        .agg(
            count_if(before.isNull()).alias("inserted"),
            count_if(before != after).alias("changed"),
            count_if(before == after).alias("unchanged"),
        )
    )
    load_counts = staged.groupBy(LOADED_AT).agg(
        count("*").alias("rows_read"), count_if(~is_gift_row()).alias("rejected")
    )
    return (
        load_counts.join(change_counts, LOADED_AT, "left")
        .fillna(0)
        .select(
            LOADED_AT,
            "rows_read",
            "rejected",
            expr("rows_read - rejected - inserted - changed - unchanged").alias(
                "duplicates"
            ),
            "inserted",
            "changed",
            "unchanged",
            # An unpartitioned window is safe here because there is only one row per load.
            F.sum("inserted").over(Window.orderBy(LOADED_AT)).alias("fact_rows_after"),
        )
    )


def restated_fiscal_totals(
    staged: DataFrame, calendar: Calendar = Calendar()
) -> DataFrame:
    """Return fiscal year totals as of each load, excluding outliers, with the change from the previous load.

    Totals are running sums of deltas, which avoids recomputing them per load. Each gift version adds an entry when it
    is loaded and a reversing entry when it is superseded.
    """
    versions = _get_gift_versions(staged, ["donation_date", "amount"]).withColumns(
        {
            "amount": DONATIONS.typed("amount"),
            "replaced_at": lead(LOADED_AT).over(_gift_history_window()),
        }
    )
    clean_versions = with_calendar(
        versions, "donation_date", calendar.days(staged.sparkSession)
    ).where(isnotnull("fiscal_year") & (col("amount") <= OUTLIER_CAP))
    deltas = clean_versions.selectExpr(
        "fiscal_year",
        f"stack(2, {LOADED_AT}, 1, amount, replaced_at, -1, -amount) AS ({LOADED_AT}, gifts, amount)",
    ).where(isnotnull(LOADED_AT))
    # A placeholder per load and year carries unchanged totals forward. The calendar spans few years, so this is cheap.
    years = sequence(lit(calendar.first_day.year), lit(calendar.last_day.year + 1))
    placeholders = (
        staged.select(LOADED_AT).distinct().withColumn("fiscal_year", explode(years))
    )
    cumulative_window = Window.partitionBy("fiscal_year").orderBy(LOADED_AT)
    return (
        union_all([deltas, placeholders])
        .groupBy(LOADED_AT, "fiscal_year")
        .agg(F.sum("gifts").alias("gifts"), total("amount").alias("change"))
        .select(
            LOADED_AT,
            "fiscal_year",
            F.sum("gifts").over(cumulative_window).alias("gift_count"),
            F.sum("change").over(cumulative_window).alias("total_raised"),
            coalesce("change", lit(0).cast(TOTAL_TYPE)).alias("total_change"),
        )
        .where(col("gift_count") > 0)
    )


def _get_gift_versions(staged: DataFrame, columns: list[str]) -> DataFrame:
    """Deduplicate valid gift rows to one record per gift and load."""
    valid_rows = staged.where(is_gift_row())
    return get_latest_records(valid_rows, ["donation_id", LOADED_AT], columns)


def _gift_history_window() -> WindowSpec:
    """Return a per-gift window ordered by load time. Assumes at most one row per load, as in ``_get_gift_versions``."""
    return Window.partitionBy("donation_id").orderBy(LOADED_AT)
