"""Audits of the raw staged feeds, before any filtering or type casting."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    get,
    isnull,
    lit,
    posexplode,
    struct,
    trim,
    when,
)

from almoner.functions.casts import cast_text
from almoner.operators.constraints import (
    ForeignKey,
    RowRule,
    Rule,
    Unique,
    max_length,
    not_null,
    find_violations,
)
from almoner.operators.lookup import find_unmatched
from almoner.operators.newest import LOADED_AT
from almoner.operators.reshape import combine_aggregates, union_all
from almoner.quality.checks import check_freshness
from almoner.settings import OUTLIER_CAP
from almoner.sources.store import TableStore
from almoner.sources.tables import create_single_row_df
from almoner.staging.feeds import (
    DONATIONS,
    DONORS,
    EMPLOYEES,
    FEEDS,
    STAFF_HOURS,
    STUDENTS,
    Feed,
)
from almoner.staging.tables import Staging
from almoner.warehouse.guarded import DONOR_MAX_LENGTHS
from almoner.warehouse.model import OUTCOMES, UNKNOWN_ID

OFFENDERS_TABLE = "constraint_offenders"
OFFENDER_COLUMNS = {
    "rule_name": "string",
    "offending_key": "string",
    "violating_rows": "bigint",
}


def staging_freshness(staging: Staging, now: datetime) -> DataFrame:
    """Return the age of each feed's latest load and whether it meets the freshness threshold."""
    latest_loads_df = union_all(
        staging.rows(feed).agg(
            lit(feed.table).alias("table_name"), F.max(LOADED_AT).alias("newest_load")
        )
        for feed in FEEDS
    )
    check = check_freshness("staging_freshness", "stg", "newest_load", now)
    return latest_loads_df.withColumns(
        {"actual_value": check.actual, "check_passed": check.passed}
    )


def raw_defect_profile(staging: Staging) -> DataFrame:
    """Count the staged rows affected by each of five known defects."""
    donations_df = staging.rows(DONATIONS)
    donors_df = staging.rows(DONORS)
    orphans_df = find_unmatched(
        donations_df.groupBy("donor_id").count(),
        donors_df.select("donor_id").distinct(),
        "donor_id",
    )
    counts_df = combine_aggregates(
        orphans_df.agg(F.sum("count").alias("orphaned_donor_id")),
        donations_df.groupBy("donation_id")
        .count()
        .agg(F.sum(col("count") - 1).alias("duplicate_donation_id")),
        donors_df.agg(count_if(isnull("email")).alias("null_donor_email")),
        staging.rows(EMPLOYEES).agg(
            count_if(isnull("department")).alias("null_employee_department")
        ),
        donations_df.agg(
            count_if(DONATIONS.typed("amount") > OUTLIER_CAP).alias("outlier_amount")
        ),
    )
    return counts_df.fillna(0).unpivot([], counts_df.columns, "defect", "n")


def unreadable_value_audit(staging: Staging) -> DataFrame:
    """Count null, blank, parseable and unparseable values per typed column, and find the most common unparseable value.

    Values are pre-aggregated by column index, so each distinct string is cast only once per column.
    """
    typed_columns = [
        (feed.table, column, feed.types[column])
        for feed in FEEDS
        for column in feed.typed_columns
    ]
    tables, columns, types = map(list, zip(*typed_columns))
    values_df = union_all(
        staging.rows(feed)
        .select(posexplode(array(*feed.typed_columns)).alias("offset", "text"))
        .selectExpr(
            f"offset + {tables.index(feed.table)} AS number", "text", "1L AS weight"
        )
        for feed in FEEDS
    )
    # Add a zero-weight row per column so the columns of empty feeds still appear in the result.
    placeholders_df = staging.spark.range(0, len(typed_columns), 1, 1).selectExpr(
        "CAST(id AS int) AS number", "0L AS weight"
    )
    value_counts_df = (
        union_all([values_df, placeholders_df])
        .groupBy("number", "text")
        .agg(F.sum("weight").alias("weight"))
    )

    text = col("text")
    weight = col("weight")
    kind = col("kind")
    table_name, column_name, type_name = (
        get(lit(labels), col("number")) for labels in (tables, columns, types)
    )
    is_parseable = coalesce(
        *(
            when(type_name == name, cast_text(text, name).isNotNull())
            for name in sorted(set(types))
        )
    )
    kind_expr = (
        when(text.isNull(), "null")
        .when(trim(text) == "", "blank")
        .when(is_parseable, "readable")
    )
    return (
        value_counts_df.withColumn("kind", kind_expr.otherwise("unreadable"))
        .groupBy(table_name.alias("table_name"), column_name.alias("column_name"))
        .agg(
            *(
                F.sum(when(kind == name, weight).otherwise(0)).alias(f"{name}_count")
                for name in ("null", "blank", "readable", "unreadable")
            ),
            F.min(when(kind == "unreadable", struct(-weight, text)))["text"].alias(
                "top_unreadable"
            ),
        )
    )


def constraint_offenders(staging: Staging) -> DataFrame:
    """Return each staged key that violates a warehouse constraint, with the rule name and violating row count."""
    return _find_violations(staging, _build_staging_rules(staging))


def record_constraint_violations(store: TableStore, staging: Staging) -> DataFrame:
    """Overwrite the ``constraint_offenders`` table and return the number of violating rows per rule."""
    rules = _build_staging_rules(staging)
    store.create({OFFENDERS_TABLE: OFFENDER_COLUMNS})
    store.publish(store.replacing(OFFENDERS_TABLE, _find_violations(staging, rules)))
    rule_names = [rule.name for _, feed_rules in rules.values() for rule in feed_rules]
    all_rules_df = create_single_row_df(staging.spark, violating_rows=0).withColumn(
        "rule_name", explode(lit(rule_names))
    )
    violation_count = F.sum("violating_rows")
    grouped_by_rule = union_all([store.read(OFFENDERS_TABLE), all_rules_df]).groupBy(
        "rule_name"
    )
    return grouped_by_rule.agg(
        violation_count.alias("violating_rows"), (violation_count == 0).alias("passed")
    )


def _find_violations(
    staging: Staging, rules: dict[Feed, tuple[str, Sequence[Rule]]]
) -> DataFrame:
    violations_df = union_all(
        find_violations(staging.rows(feed), feed_rules, [key])
        for feed, (key, feed_rules) in rules.items()
    )
    return violations_df.groupBy("rule_name", "offending_key").agg(
        F.sum("violating_rows").alias("violating_rows")
    )


def _build_staging_rules(staging: Staging) -> dict[Feed, tuple[str, Sequence[Rule]]]:
    """Map each feed to the key column used to report violations and its rules. Uniqueness is checked per load."""
    load_columns = [LOADED_AT]
    donor_ids_df = staging.rows(DONORS).select("donor_id").distinct()
    employee_ids_df = staging.rows(EMPLOYEES).select("employee_id").distinct()
    donor_rules = [
        not_null("donor_id"),
        max_length("donor_name", DONOR_MAX_LENGTHS["donor_name"]),
        Unique("donor_id_unique", ["donor_id"], load_columns),
    ]
    donation_rules = [
        not_null("donation_id"),
        RowRule("amount_not_null", DONATIONS.typed("amount").isNull()),
        max_length("campaign", 100),
        Unique("donation_id_unique", ["donation_id"], load_columns),
        ForeignKey("donation_donor_fk", "donor_id", donor_ids_df, exempt=[UNKNOWN_ID]),
    ]
    employee_rules = [
        max_length("job_title", 100),
        Unique("employee_id_unique", ["employee_id"], load_columns),
    ]
    timesheet_rules = [
        Unique(
            "staff_hours_grain_unique",
            ["employee_id", "week_ending_date"],
            load_columns,
        ),
        ForeignKey(
            "staff_hours_employee_fk",
            "employee_id",
            employee_ids_df,
            exempt=[UNKNOWN_ID],
        ),
    ]
    student_rules = [
        max_length("attendance_type", 20),
        RowRule("outcome_status_domain", ~col("target").isin(*OUTCOMES)),
    ]
    return {
        DONORS: ("donor_id", donor_rules),
        DONATIONS: ("donation_id", donation_rules),
        EMPLOYEES: ("employee_id", employee_rules),
        STAFF_HOURS: ("employee_id", timesheet_rules),
        STUDENTS: ("student_id", student_rules),
    }
