"""Fundraising reports. "Clean" reports exclude gifts above the outlier cap; zero and negative amounts always count."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    array_union,
    arrays_zip,
    asc,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    row_number,
    transform,
    when,
    xxhash64,
)

from almoner.functions.numbers import (
    TOTAL_TYPE,
    indicator,
    percentage,
    rounded_ratio,
    total,
    sum_or_zero,
)
from almoner.operators.lookup import with_join_hint, lookup
from almoner.settings import OUTLIER_CAP
from almoner.warehouse.model import (
    DIM_DATE,
    UNKNOWN_DATE,
    UNKNOWN_DONOR_NAME,
    UNKNOWN_NAME,
)
from almoner.warehouse.star import StarSchema

# Maximum days since the last gift for a donor to be classified as active or lapsing, respectively.
ACTIVE_DAYS, LAPSING_DAYS = 365, 730


def donations_by_fiscal_year(
    star: StarSchema, max_amount: int | None = None
) -> DataFrame:
    """Aggregate gifts, donors and amount raised per fiscal year, over dated gifts of at most ``max_amount`` if set.

    All unknown donors count as one. Gifts are pre-aggregated by donor and year to avoid skew in the donor join, so a
    high-volume donor contributes only one row per year.
    """
    donor_totals = (
        _dated(star.gifts(), max_amount)
        .groupBy("fiscal_year", "donor_key")
        .agg(count("*").alias("gifts"), F.sum("amount").alias("raised"))
        .join(with_join_hint(star.donor_keys()), "donor_key", "left")
    )
    is_unknown_donor = isnull("donor_id")
    return donor_totals.groupBy("fiscal_year").agg(
        F.sum("gifts").alias("gift_count"),
        (count("donor_id") + F.max(indicator(is_unknown_donor))).alias(
            "unique_donor_count"
        ),
        total("raised").alias("total_raised"),
        rounded_ratio(F.sum("raised"), F.sum("gifts"), 12, 2).alias("avg_gift_size"),
        sum_or_zero(when(is_unknown_donor, col("raised"))).alias(
            "raised_from_unknown_donors"
        ),
    )


def donations_by_fiscal_year_clean(star: StarSchema) -> DataFrame:
    """Return ``donations_by_fiscal_year`` excluding outliers."""
    return donations_by_fiscal_year(star, OUTLIER_CAP)


def donation_exclusions(star: StarSchema) -> DataFrame:
    """Return the outliers excluded from the clean reports, including undated gifts and gifts from unknown donors."""
    outliers = star.gifts("campaign").where(col("amount") > OUTLIER_CAP)
    donors = star.donors().select("donor_key", "donor_id", "donor_name")
    return lookup(outliers, donors, "donor_key", star.gift_donor_keys()).select(
        "donation_id",
        when(isnull("donor_id"), UNKNOWN_DONOR_NAME)
        .otherwise(col("donor_name"))
        .alias("donor_name"),
        coalesce("full_date", lit(UNKNOWN_DATE)).alias("donation_date"),
        "amount",
        "campaign",
        lit("amount_over_100k").alias("exclusion_reason"),
    )


def donation_reconciliation(star: StarSchema) -> DataFrame:
    """Reconcile the raw total against the clean total plus exclusions in a single row.

    The yearly reports include only dated gifts while the exclusions include all outliers, so the delta is the negated
    sum of undated outliers. A total over no gifts is null, which also makes the delta null.
    """
    amount = col("amount")
    has_date = isnotnull("full_date")
    raw_total = F.sum(when(has_date, amount))
    clean_total = F.sum(when(has_date & (amount <= OUTLIER_CAP), amount))
    excluded_total = F.sum(when(amount > OUTLIER_CAP, amount))
    totals = {
        "raw_total": raw_total,
        "clean_total": clean_total,
        "excluded_total": excluded_total,
        "reconciliation_delta": raw_total - clean_total - excluded_total,
    }
    return star.gifts().agg(
        *(value.cast(TOTAL_TYPE).alias(name) for name, value in totals.items())
    )


def donor_giving_summary(star: StarSchema, as_of: date) -> DataFrame:
    """Return each donor's lifetime giving, including outliers, and lifecycle stage. Undated gifts default to 1900."""
    gift_date = coalesce("full_date", lit(UNKNOWN_DATE))
    donor_totals = (
        star.gifts()
        .groupBy("donor_key")
        .agg(
            count("*").alias("gifts"),
            total("amount").alias("given"),
            F.min(gift_date).alias("first_gift_date"),
            F.max(gift_date).alias("most_recent_gift_date"),
        )
    )
    days_since_last_gift = datediff(lit(as_of), "most_recent_gift_date")
    lifecycle_stage = (
        when(isnull("gifts"), "never_gave")
        .when(days_since_last_gift <= ACTIVE_DAYS, "active")
        .when(days_since_last_gift <= LAPSING_DAYS, "lapsing")
        .otherwise("lapsed")
    )
    return (
        star.donors()
        .join(with_join_hint(donor_totals), "donor_key", "left")
        .select(
            "donor_id",
            "donor_name",
            "donor_type",
            "region",
            "donor_since_date",
            coalesce("gifts", lit(0)).alias("lifetime_gift_count"),
            coalesce("given", lit(0).cast(TOTAL_TYPE)).alias("lifetime_giving"),
            "first_gift_date",
            "most_recent_gift_date",
            days_since_last_gift.alias("days_since_last_gift"),
            lifecycle_stage.alias("lifecycle_stage"),
        )
    )


def top_donors(summary: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top donors in a ``donor_giving_summary`` by lifetime giving, breaking ties by ascending donor id."""
    sort_order = [desc("lifetime_giving"), asc("donor_id")]
    position = row_number().over(Window.orderBy(*sort_order)).alias("position")
    top_rows = summary.orderBy(*sort_order).limit(limit)
    return top_rows.select(
        position, "donor_id", "donor_name", "lifetime_gift_count", "lifetime_giving"
    )


def donor_lifecycle_by_segment(summary: DataFrame) -> DataFrame:
    """Aggregate donor counts and giving from a ``donor_giving_summary`` by donor type, region and lifecycle stage."""
    segment_columns = ["donor_type", "region"]
    stage_totals = (
        summary.fillna(UNKNOWN_NAME, segment_columns)
        .groupBy(*segment_columns, "lifecycle_stage")
        .agg(
            count("*").alias("donors"),
            total("lifetime_giving").alias("lifetime_giving"),
        )
    )
    segment_donor_count = F.sum("donors").over(Window.partitionBy(segment_columns))
    return stage_totals.withColumn(
        "segment_pct", percentage(col("donors"), segment_donor_count)
    )


def donor_retention(star: StarSchema) -> DataFrame:
    """Count each fiscal year's known donors as new, retained or regained, plus those lost since the prior year."""
    # The size of each collected set is bounded by the calendar's years, regardless of gift volume.
    donor_years = (
        _dated(star.gifts())
        .groupBy("donor_key")
        .agg(collect_set("fiscal_year").alias("years"))
        .join(star.donor_keys(), "donor_key")
    )
    reporting_years = array_union("years", transform("years", lambda year: year + 1))
    year = col("fiscal_year")
    gave_this_year = array_contains("years", year)
    gave_prior_year = array_contains("years", year - 1)
    is_first_year = year == array_min("years")
    return (
        donor_years.select("years", explode(reporting_years).alias("fiscal_year"))
        .groupBy("fiscal_year")
        .agg(
            count_if(gave_this_year).alias("donors"),
            count_if(is_first_year).alias("new_donors"),
            count_if(gave_this_year & gave_prior_year).alias("retained_donors"),
            count_if(gave_this_year & ~gave_prior_year & ~is_first_year).alias(
                "regained_donors"
            ),
            count_if(~gave_this_year).alias("lost_donors"),
            percentage(
                count_if(gave_this_year & gave_prior_year), count_if(gave_prior_year)
            ).alias("retention_pct"),
        )
        .where(col("donors") > 0)
    )


def campaign_results(star: StarSchema) -> DataFrame:
    """Aggregate clean giving by campaign and fiscal quarter, with recurring and year-to-date totals."""
    quarterly_totals = (
        _dated(star.gifts("campaign", "is_recurring"), OUTLIER_CAP)
        .fillna({"campaign": UNKNOWN_NAME})
        .groupBy("campaign", "fiscal_year", "fiscal_quarter")
        .agg(
            count("*").alias("gift_count"),
            total("amount").alias("total_raised"),
            sum_or_zero(when(col("is_recurring"), col("amount"))).alias(
                "recurring_raised"
            ),
        )
    )
    ytd_window = Window.partitionBy("campaign", "fiscal_year").orderBy("fiscal_quarter")
    return quarterly_totals.withColumn(
        "year_to_date", F.sum("total_raised").over(ytd_window)
    )


def daily_giving(star: StarSchema) -> DataFrame:
    """Return clean giving and date attributes for every calendar day, zero-filling days with no gifts."""
    daily_totals = (
        _dated(star.gifts(), OUTLIER_CAP)
        .groupBy("full_date")
        .agg(count("*").alias("gift_count"), total("amount").alias("total_raised"))
    )
    measures = ["gift_count", "total_raised"]
    return (
        star.days.join(daily_totals, "full_date", "left")
        .select(*DIM_DATE.columns, *measures)
        .fillna(0, measures)
    )


def giving_by_quarter(star: StarSchema) -> DataFrame:
    """Aggregate clean giving by fiscal quarter."""
    gifts_by_quarter = _dated(star.gifts(), OUTLIER_CAP).groupBy(
        "fiscal_year", "fiscal_quarter"
    )
    return gifts_by_quarter.agg(
        count("*").alias("gift_count"), total("amount").alias("total_raised")
    )


def approx_unique_donors(star: StarSchema) -> DataFrame:
    """Estimate the number of distinct donor ids per campaign, for each fiscal year and for ``all`` years.

    The yearly HyperLogLog sketches have a standard error under 1% and are merged for ``all``. Ids are hashed first
    because the sketches ignore empty strings.
    """
    donor_id = col("source_donor_id")
    yearly_sketches = (
        _dated(star.gifts("campaign"))
        .fillna({"campaign": UNKNOWN_NAME})
        .groupBy("campaign", "fiscal_year")
        .agg(
            count("*").alias("gifts"),
            hll_sketch_agg(when(donor_id.isNotNull(), xxhash64(donor_id)), 15).alias(
                "sketch"
            ),
        )
    )
    periods = array(col("fiscal_year").cast("string"), lit("all"))
    return (
        yearly_sketches.withColumn("period", explode(periods))
        .groupBy("campaign", "period")
        .agg(
            F.sum("gifts").alias("gift_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("donor_estimate"),
        )
    )


def approx_gift_quantiles(
    star: StarSchema, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate gift amount percentiles per fiscal year, including outliers.

    Each estimate is an observed amount with a rank error of at most 0.01%.
    """
    cents = (col("amount") * 100).cast("bigint")
    yearly_percentiles = (
        _dated(star.gifts())
        .groupBy("fiscal_year")
        .agg(
            count("*").alias("gift_count"),
            percentile_approx(
                cents, [percentile / 100 for percentile in percentiles], 10_000
            ).alias("cents"),
        )
    )
    exploded_percentiles = inline(arrays_zip(lit(list(percentiles)), "cents")).alias(
        "percentile", "cents"
    )
    return yearly_percentiles.select(
        "fiscal_year", "gift_count", exploded_percentiles
    ).selectExpr(
        "fiscal_year",
        "percentile",
        "gift_count",
        "CAST(cents * 0.01 AS decimal(12,2)) AS amount",
    )


def _dated(gifts: DataFrame, max_amount: int | None = None) -> DataFrame:
    dated_gifts = gifts.where(isnotnull("full_date"))
    return (
        dated_gifts
        if max_amount is None
        else dated_gifts.where(col("amount") <= max_amount)
    )
