"""Validate table constraints that Parquet does not enforce: not null, length, domain, uniqueness and foreign keys."""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    format_string,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from almoner.operators.lookup import with_join_hint
from almoner.operators.newest import top_n_per_key
from almoner.operators.reshape import union_all
from almoner.operators.task_size import bounded_tasks
from almoner.sources.store import TableStore

# Audit table of every key that caused a table, load or run to be rejected.
REJECTED_KEYS = "refused_keys"
REJECTED_KEY_COLUMNS = {
    "load_batch_id": "string",
    "refused": "string",
    "rule_name": "string",
    "offending_key": "string",
    "violating_rows": "bigint",
}

# Maximum number of example keys listed alongside each rule's totals in an error message.
_MAX_EXAMPLE_KEYS = 5


class ConstraintError(ValueError):
    """Raised when rows about to be published violate a constraint. ``found`` holds the ``find_violations`` output."""

    def __init__(self, message: str, violations: DataFrame | None = None):
        super().__init__(message)
        self.found = violations


@dataclass(frozen=True, eq=False)
class RowRule:
    """Row-level constraint that is violated when ``broken`` is true. A null result is not a violation."""

    name: str
    broken: Column


@dataclass(frozen=True, eq=False)
class Unique:
    """Requires ``columns`` to be unique per ``within`` group. All rows with a duplicate key fail; nulls are exempt."""

    name: str
    columns: Sequence[str]
    within: Sequence[str] = ()


@dataclass(frozen=True, eq=False)
class ForeignKey:
    """Requires each non-null ``column`` value to be in ``exempt`` or in ``parent``, whose keys must be unique."""

    name: str
    column: str
    parent: DataFrame
    exempt: Collection = ()


Rule = RowRule | Unique | ForeignKey


def not_null(column: str) -> RowRule:
    return RowRule(f"{column}_not_null", isnull(column))


def max_length(column: str, max_code_points: int) -> RowRule:
    return RowRule(f"{column}_length", length(column) > max_code_points)


def one_of(column: str, values: Collection) -> RowRule:
    return RowRule(f"{column}_domain", ~col(column).isin(*values))


def in_range(column: str, low: float, high: float) -> RowRule:
    return RowRule(f"{column}_range", ~col(column).between(low, high))


def find_violations(
    rows: DataFrame, rules: Sequence[Rule], key: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Return one row per violated rule and key: ``per``, ``rule_name``, ``offending_key`` and ``violating_rows``.

    Row rules report the row's ``key``; other rules report the duplicate or unmatched value. All rules are evaluated as
    grouping sets of a single aggregation, so the input is scanned once and a hot key shuffles only one row per task.
    """
    if row_checks := [
        when(rule.broken, rule.name) for rule in rules if isinstance(rule, RowRule)
    ]:
        row_violation = struct(array(*row_checks).alias("rules"), _format_key(key))
        rows = rows.withColumn(
            "_breach", when(coalesce(*row_checks).isNotNull(), row_violation)
        )
    grouping_sets = {
        rule: frozenset([*per, *_grouping_columns(rule)]) for rule in rules
    }
    columns = sorted(frozenset.union(*grouping_sets.values()))
    counts = rows.groupingSets(
        sorted(map(sorted, set(grouping_sets.values()))), *columns
    ).agg(F.grouping_id().alias("_set"), count("*").alias("violating_rows"))

    def check_rule(rule: Rule) -> Column:
        grouping_id = sum(
            1 << bit
            for bit, column in enumerate(reversed(columns))
            if column not in grouping_sets[rule]
        )
        condition, key_text = _get_violation_condition_and_key(rule)
        return when(
            (col("_set") == grouping_id) & condition,
            struct(lit(rule.name).alias("rule_name"), key_text),
        )

    candidates = counts.select(
        *per, inline(array(*map(check_rule, rules))), "violating_rows"
    ).dropna(subset="rule_name")
    parent_keys = [
        rule.parent.dropna(subset=rule.column).select(
            lit(rule.name).alias("rule_name"), _format_key([rule.column])
        )
        for rule in rules
        if isinstance(rule, ForeignKey)
    ]
    if not parent_keys:
        return candidates
    return candidates.join(
        with_join_hint(union_all(parent_keys)),
        ["rule_name", "offending_key"],
        "left_anti",
    ).select(candidates.columns)


def _grouping_columns(rule: Rule) -> Sequence[str]:
    if isinstance(rule, Unique):
        return [*rule.within, *rule.columns]
    return [rule.column] if isinstance(rule, ForeignKey) else ["_breach"]


def _get_violation_condition_and_key(rule: Rule) -> tuple[Column, Column]:
    """Return the violation condition and formatted key for a rule's aggregated groups.

    For foreign keys, the condition only selects candidates, which must still be checked against the parent table.
    """
    if isinstance(rule, Unique):
        all_not_null = least(lit(True), *map(isnotnull, rule.columns))
        return all_not_null & (col("violating_rows") > 1), _format_key(rule.columns)
    if isinstance(rule, ForeignKey):
        return isnotnull(rule.column) & ~col(rule.column).isin(
            list(rule.exempt)
        ), _format_key([rule.column])
    return array_contains("_breach.rules", rule.name), col(
        "_breach.offending_key"
    ).alias("offending_key")


def _format_key(columns: Sequence[str]) -> Column:
    values = array(*(col(column).cast("string") for column in columns))
    return array_join(values, " / ", "(null)").alias("offending_key")


def summarize_violations(violations: DataFrame, per: Sequence[str]) -> DataFrame:
    """Build a ``message`` for each ``per`` group of ``violations``, listing each rule's first keys and totals."""
    group_cols = [*per, "rule_name"]
    first_keys = top_n_per_key(
        violations, group_cols, [col("offending_key")], _MAX_EXAMPLE_KEYS
    )
    examples = first_keys.groupBy(group_cols).agg(
        sort_array(collect_list("offending_key")).alias("examples")
    )
    totals = violations.groupBy(group_cols).agg(
        count("*").alias("keys"), F.sum("violating_rows").alias("rows")
    )
    omitted_count = col("keys") - size("examples")
    keys = concat_ws(
        ", ",
        "examples",
        when(omitted_count > 0, format_string("and %d more keys", omitted_count)),
    )
    rule_messages = sort_array(
        collect_list(format_string("%s: %s (%d rows)", "rule_name", keys, "rows"))
    )
    return (
        totals.join(examples, group_cols)
        .groupBy(*per)
        .agg(array_join(rule_messages, "; ").alias("message"))
    )


def require(
    table: str, rows: DataFrame, rules: Sequence[Rule], key: Sequence[str]
) -> None:
    """Validate ``rows`` against ``rules``, raising ``ConstraintError`` with all violations if any rule fails."""
    violations = find_violations(rows, rules, key)
    with bounded_tasks(violations):
        if violations.count():
            message = f"{table} breaks {summarize_violations(violations, per=()).first().message}"
            raise ConstraintError(message, violations.withColumn("refused", lit(table)))


def record_violations(store: TableStore, batch_id: str, violations: DataFrame) -> str:
    """Append ``violations`` to the audit table and return an error message prefix that says where to find them.

    ``violations`` must include a ``refused`` column that identifies what was rejected.
    """
    store.append(
        REJECTED_KEYS,
        REJECTED_KEY_COLUMNS,
        violations.withColumn("load_batch_id", lit(batch_id)),
    )
    return f"All keys are in {REJECTED_KEYS} under {batch_id}. "


@contextmanager
def recording_offenders(store: TableStore, batch_id: str) -> Iterator[None]:
    """Record any violations from a ``ConstraintError`` raised in the block, then re-raise with their location."""
    try:
        yield
    except ConstraintError as error:
        if error.found is None:
            raise
        raise ConstraintError(
            record_violations(store, batch_id, error.found) + str(error)
        ) from None
