"""Upserts into stored Parquet tables, with stable surrogate keys.

A table is partitioned by the month in which each row was last loaded. A merge writes the new and changed rows and
rewrites only the partitions that contained a changed row. It does not publish the resulting snapshot: the caller
publishes it, alone or together with other tables.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    date_from_unix_date,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    unix_seconds,
    when,
    year,
)

from almoner.operators.constraints import Rule, require
from almoner.operators.lookup import input_fits_broadcast, with_join_hint
from almoner.operators.newest import LOADED_AT
from almoner.operators.numbering import extract_partition_id, to_contiguous_index
from almoner.operators.reshape import union_all
from almoner.operators.sieve import compare_by_key, split_by_bloom_filter
from almoner.operators.task_size import bounded_tasks
from almoner.session import run_in_parallel
from almoner.sources.scratch import materialize, temporary_folder
from almoner.sources.store import Snapshot, TableStore
from almoner.sources.tables import Columns, create_single_row_df, conform_to_schema

CREATED_AT = "dw_created_at_utc"
UPDATED_AT = "dw_updated_at_utc"
UNKNOWN_KEY = -1

# Broadcast up to this many 8-byte keys of changed rows to avoid shuffling the unchanged rows.
MAX_BROADCAST_KEYS = 2_000_000

LOAD_MONTH = "load_month"

# The month partition of the existing row that a written row replaces.
_OLD_MONTH = "_old_month"


class SurrogateKeyStrategy(Enum):
    """How surrogate keys are assigned to new rows. Every strategy starts above the highest key assigned so far."""

    # Unique but not contiguous. Assigned during the write at no extra cost.
    SPARSE = auto()
    # Contiguous, in no particular order. New rows that span several partitions are written twice.
    DENSE = auto()
    # Contiguous, ordered by creation time and then by grain. Also requires sorting the new rows.
    ORDERED = auto()


@dataclass(frozen=True, eq=False)
class Table:
    """A stored table with one row per ``grain``.

    ``key`` is its optional surrogate key, and ``unknown`` holds the values of its Unknown member. ``tie_break`` ranks
    rows from the same load that arrive in different merges. ``resolved`` columns are looked up in other tables, so
    their values can change even when the source row does not.
    """

    name: str
    columns: Columns
    grain: tuple[str, ...]
    key: str | None = None
    numbering: SurrogateKeyStrategy = SurrogateKeyStrategy.SPARSE
    unknown: Mapping[str, object] | None = None
    tie_break: tuple[str, ...] = ()
    resolved: tuple[str, ...] = ()


@dataclass(frozen=True)
class Merge:
    """An unpublished merge: the table's next snapshot, the ``written`` rows and the old rows they ``replaced``."""

    snapshot: Snapshot
    inserted: int
    updated: int
    written: DataFrame
    replaced: DataFrame

    @property
    def changed(self) -> int:
        return self.inserted + self.updated


def upsert(
    store: TableStore,
    table: Table,
    rows: DataFrame,
    staged: DataFrame | None = None,
    rules: Sequence[Rule] = (),
) -> Merge:
    """Insert new rows and overwrite matched rows, including with nulls, unless the existing row is newer.

    ``rows`` has one row per grain, with its load time in ``UPDATED_AT``. A matched row keeps its surrogate key and
    ``CREATED_AT``. The merge is idempotent, and the order in which loads are merged does not affect the values. A load
    may be split across several merges only if the table has a ``tie_break``; without one, the first row to arrive is
    kept. Raises ``ConstraintError`` if a new or changed row violates one of the ``rules``.

    ``staged`` is the optional source batch of ``rows``. Its size and load times limit how much of a large table has
    to be read and shuffled.
    """
    compared = (UPDATED_AT, *table.tie_break, *table.resolved)

    def select_candidates(stored: DataFrame) -> DataFrame:
        existing = _select_existing_rows(stored, table, compared)
        if staged is None or input_fits_broadcast(stored):
            return existing
        if table.tie_break:
            # Rows older than the batch (usually all of them) cannot tie, so skip reading their tie-break columns.
            may_tie = col(UPDATED_AT) >= staged.agg(F.min(LOADED_AT)).scalar()
            older = _select_existing_rows(stored.where(~may_tie), table, [UPDATED_AT])
            existing = union_all(
                [_select_existing_rows(stored.where(may_tie), table, compared), older]
            )
        if input_fits_broadcast(staged):
            existing = existing.join(
                broadcast(rows.select(*table.grain)), list(table.grain), "left_semi"
            )
        return existing

    incoming_rank, existing_rank = (
        _precedence(table, prefix) for prefix in ("", "_old.")
    )
    should_update = (incoming_rank < existing_rank) | (
        (incoming_rank == existing_rank) & _has_changes(table.resolved)
    )
    return _merge(
        store, table, rows, compared, select_candidates, should_update, rules, staged
    )


def insert_missing(
    store: TableStore, table: Table, rows: DataFrame, rules: Sequence[Rule] = ()
) -> Merge:
    """Insert rows whose grain is not yet in the table, leaving existing rows unchanged."""
    return upsert_changed(store, table, rows, (), rules)


def upsert_changed(
    store: TableStore,
    table: Table,
    rows: DataFrame,
    columns: Sequence[str],
    rules: Sequence[Rule] = (),
) -> Merge:
    """Insert new rows and overwrite matched rows that differ in ``columns``, regardless of load time."""
    select_candidates = partial(_select_existing_rows, table=table, compared=columns)
    return _merge(
        store, table, rows, columns, select_candidates, _has_changes(columns), rules
    )


def update_rows(
    store: TableStore,
    table: Table,
    updates: DataFrame,
    among: Column,
    rules: Sequence[Rule] = (),
) -> Merge:
    """Overwrite existing rows with ``updates``, which must keep their original key and load time.

    ``updates`` are modified copies of rows that match the ``among`` predicate. No join is needed to find their
    partition, and no other existing row is shuffled.
    """
    return _apply_changes(
        store,
        table,
        updates.withColumn(_OLD_MONTH, _partition_month(table)),
        rules,
        among,
    )


def restate(
    store: TableStore, table: Table, rows: DataFrame, keep_created: bool = True
) -> Merge:
    """Replace the table's contents with ``rows``, one per grain, and its Unknown member.

    This is the only merge that deletes rows, and ``replaced`` includes them. A matched row keeps its surrogate key and
    is written only if it changed.
    """
    preserved_columns = _get_preserved_columns(table) if keep_created else [table.key]
    compared = [
        column
        for column in table.columns
        if column not in (*table.grain, *preserved_columns)
    ]
    stored = store.read(table.name).where(col(table.key) != UNKNOWN_KEY)
    incoming = conform_to_schema(rows, table.columns).withColumn("_offered", lit(True))
    with temporary_folder(store.spark, "restate") as folder, bounded_tasks(
        incoming, stored
    ):
        if not input_fits_broadcast(stored):
            incoming = materialize(incoming, f"{folder}/offered", "zstd")
            keys = (
                compare_by_key(incoming, stored, table.grain, compared)
                .where("NOT same")
                .select(*table.grain)
            )
            keys = materialize(keys, f"{folder}/keys", "zstd")
            incoming, stored = (
                split_by_bloom_filter(df, keys)[0] for df in (incoming, stored)
            )
        joined = incoming.join(
            _select_existing_rows(stored, table, compared), list(table.grain), "full"
        )
        diff = _carry_over_columns(
            joined.where(isnull("_old") | isnull("_offered") | _has_changes(compared)),
            preserved_columns,
        )
        changes = materialize(diff.drop("_old"))
    deleted = changes.where(isnull("_offered"))
    return _apply_changes(store, table, changes.where("_offered"), deleted=deleted)


def _partition_month(table: Table) -> Column:
    """Return a row's partition value: its UTC load month as ``yyyyMM``, or 0 if it has no load time."""
    if UPDATED_AT not in table.columns:
        return lit(0)
    load_date = date_from_unix_date(
        floor(unix_seconds(UPDATED_AT) / 86_400).cast("int")
    )
    return coalesce(year(load_date) * 100 + F.month(load_date), lit(0))


def _select_existing_rows(
    stored: DataFrame, table: Table, compared: Sequence[str]
) -> DataFrame:
    """Select the grain and an ``_old`` struct of the partition month, preserved columns and ``compared`` columns."""
    values = struct(
        _partition_month(table).alias(_OLD_MONTH),
        *dict.fromkeys([*_get_preserved_columns(table), *compared]),
    )
    return stored.select(*table.grain, values.alias("_old"))


def _carry_over_columns(
    joined: DataFrame, preserved_columns: Sequence[str]
) -> DataFrame:
    preserved_values = {
        column: coalesce(f"_old.{column}", column) for column in preserved_columns
    }
    return joined.withColumns(
        {**preserved_values, _OLD_MONTH: col(f"_old.{_OLD_MONTH}")}
    )


def _get_preserved_columns(table: Table) -> list[str]:
    return [column for column in (table.key, CREATED_AT) if column in table.columns]


def _precedence(table: Table, prefix: str) -> Column:
    """Build a sort key where the lowest value wins: latest load first, then the tie-break columns with nulls last."""
    fields = [f"-unix_micros({prefix}{UPDATED_AT}) AS age"]
    for column in table.tie_break:
        fields += [
            f"{prefix}{column} IS NULL AS no_{column}",
            f"{prefix}{column} AS {column}",
        ]
    return expr(f"struct({', '.join(fields)})")


def _has_changes(columns: Sequence[str]) -> Column:
    return expr(
        " OR ".join(f"{column} IS DISTINCT FROM _old.{column}" for column in columns)
        or "false"
    )


def _merge(
    store: TableStore,
    table: Table,
    rows: DataFrame,
    compared: Sequence[str],
    select_candidates: Callable[[DataFrame], DataFrame],
    should_update: Column,
    rules: Sequence[Rule] = (),
    staged: DataFrame | None = None,
) -> Merge:
    """Insert new rows, and update matched rows from ``select_candidates`` where ``should_update`` is true.

    ``should_update`` must not be true for rows that are equal in ``compared``. If both sides are large, either the
    unchanged rows or the new rows, whichever set is larger, bypass the join.
    """

    def find_changes(incoming: DataFrame, stored: DataFrame) -> DataFrame:
        joined = incoming.join(
            with_join_hint(select_candidates(stored)), list(table.grain), "left"
        )
        return _carry_over_columns(
            joined.where(isnull("_old") | should_update), _get_preserved_columns(table)
        ).drop("_old")

    current = store.snapshot(table.name)
    incoming = conform_to_schema(rows, current.columns)
    if not current.paths:
        return _apply_changes(store, table, incoming, rules)
    stored = store.scan(current)
    if input_fits_broadcast(stored) or input_fits_broadcast(
        rows if staged is None else staged
    ):
        return _apply_changes(store, table, find_changes(incoming, stored), rules)
    with temporary_folder(store.spark, "merge") as folder, bounded_tasks(
        incoming, stored
    ):
        incoming = materialize(incoming, f"{folder}/offered", "zstd")
        keys = compare_by_key(incoming, stored, table.grain, compared).where("in_new")
        keys = materialize(keys, f"{folder}/keys", "zstd")
        if keys.agg(count_if(~col("in_old")) > count_if("same")).first()[0]:
            matched_keys = keys.where("in_old").select(*table.grain)
            incoming, new_rows = split_by_bloom_filter(incoming, matched_keys)
            changes = union_all(
                [
                    find_changes(
                        incoming, split_by_bloom_filter(stored, matched_keys)[0]
                    ),
                    new_rows,
                ]
            )
        else:
            changed_keys = keys.where("NOT same").select(*table.grain)
            changes = find_changes(
                *(
                    split_by_bloom_filter(df, changed_keys)[0]
                    for df in (incoming, stored)
                )
            )
        return _apply_changes(store, table, changes, rules)


def _apply_changes(
    store: TableStore,
    table: Table,
    changes: DataFrame,
    rules: Sequence[Rule] = (),
    among: Column | None = None,
    deleted: DataFrame | None = None,
) -> Merge:
    """Build the next snapshot: write ``changes`` and remove replaced or deleted rows from their ``_OLD_MONTH``."""
    current = store.snapshot(table.name)
    with bounded_tasks(changes):
        written, inserted, updated, months = _write_changes(
            store, table, current, changes
        )
    new_rows = store.scan(written)
    rows_to_remove = new_rows.where(isnotnull(_OLD_MONTH))
    remove_count = updated
    if deleted is not None:
        deletes_by_month = dict(deleted.groupBy(_OLD_MONTH).count().collect())
        rows_to_remove = union_all([rows_to_remove, deleted])
        remove_count = updated + sum(deletes_by_month.values())
        months = {*months, *deletes_by_month}

    actions = [
        partial(
            _delete_from_partitions,
            store,
            table,
            current,
            rows_to_remove,
            remove_count,
            months,
            among,
        )
    ]
    if rules and written.paths:
        # Validate only the written rows: existing rows already passed, and any with the same grain are being replaced.
        actions.append(partial(require, table.name, new_rows, rules, table.grain))
    paths, replaced = run_in_parallel(store.spark, actions)[0]
    snapshot = replace(
        current, paths=(*paths, *written.paths), last_key=written.last_key
    )
    return Merge(snapshot, inserted, updated, new_rows.drop(_OLD_MONTH), replaced)


def _write_changes(
    store: TableStore, table: Table, current: Snapshot, changes: DataFrame
) -> tuple[Snapshot, int, int, Collection[int]]:
    """Assign keys and write ``changes``. Return their snapshot, insert and update counts, and the months to rewrite."""
    columns = {**current.columns, _OLD_MONTH: "int"}
    changes = conform_to_schema(changes, columns)
    if table.key:
        changes = _assign_surrogate_keys(changes, table, current.last_key)
    if seed_unknown := bool(table.unknown and not current.paths):
        changes = changes.union(
            conform_to_schema(
                create_single_row_df(store.spark, **table.unknown), columns
            )
        )

    key = col(table.key) if table.key else lit(0)
    observation = Observation()
    metrics = F.count("*"), F.count(_OLD_MONTH), collect_set(_OLD_MONTH), F.max(key)
    observed = changes.observe(
        observation, *(metric.alias(str(index)) for index, metric in enumerate(metrics))
    )
    path = _write_by_month(store, table, observed)
    count, updated, months, max_key = (
        value for _, value in sorted(observation.get.items())
    )
    written = Snapshot(
        table.name, columns, (path,), last_key=max(current.last_key, max_key or 0)
    )
    inserted = count - updated - seed_unknown

    if not count:
        written = replace(written, paths=())
    elif (
        table.numbering is not SurrogateKeyStrategy.SPARSE
        and written.last_key > current.last_key + inserted
    ):
        renumbered_path = _write_by_month(
            store,
            table,
            _close_key_gaps(store.scan(written), table.key, current.last_key),
        )
        written = replace(
            written, paths=(renumbered_path,), last_key=current.last_key + inserted
        )
    if path not in written.paths:
        store.discard(path)
    return written, inserted, updated, months


def _write_by_month(store: TableStore, table: Table, rows: DataFrame) -> str:
    if UPDATED_AT not in table.columns:
        return store.write(table.name, rows)
    return store.write(
        table.name, rows.withColumn(LOAD_MONTH, _partition_month(table)), LOAD_MONTH
    )


def _assign_surrogate_keys(
    changes: DataFrame, table: Table, last_key: int
) -> DataFrame:
    """Assign keys to new rows during the write. No shuffle follows, so a retried task cannot duplicate a key."""
    new_rows_first = [isnotnull(table.key), CREATED_AT, *table.grain]
    if table.numbering is SurrogateKeyStrategy.ORDERED:
        changes = changes.orderBy(new_rows_first)
    elif table.numbering is SurrogateKeyStrategy.DENSE:
        changes = changes.sortWithinPartitions(new_rows_first)
    return changes.withColumn(
        table.key, coalesce(table.key, monotonically_increasing_id() + last_key + 1)
    )


def _close_key_gaps(written: DataFrame, key: str, last_key: int) -> DataFrame:
    """Make the keys assigned by different tasks contiguous. Collects one count per task to the driver."""
    is_new = col(key) > last_key
    row_id = col(key) - last_key - 1
    partition_sizes = dict(
        written.where(is_new).groupBy(extract_partition_id(row_id)).count().collect()
    )
    return written.withColumn(
        key,
        when(
            is_new, to_contiguous_index(row_id, partition_sizes) + last_key + 1
        ).otherwise(col(key)),
    )


def _delete_from_partitions(
    store: TableStore,
    table: Table,
    current: Snapshot,
    leaving: DataFrame,
    count: int,
    months: Collection[int],
    among: Column | None,
) -> tuple[tuple[str, ...], DataFrame]:
    """Rewrite the ``months`` partitions without the ``leaving`` rows. Return all remaining paths and the removed rows."""
    if not count:
        return current.paths, store.scan(replace(current, paths=()))
    affected, unaffected = store.split(
        current, {f"{LOAD_MONTH}={month}" for month in months}
    )
    join_keys = [table.key] if table.key else list(table.grain)
    leaving = leaving.select(join_keys)
    candidates, passthrough = store.scan(affected), []
    if among is not None:
        candidates, passthrough = candidates.where(among), [
            candidates.where(~among.eqNullSafe(True))
        ]
    if table.key and count <= MAX_BROADCAST_KEYS:
        leaving = broadcast(leaving)
    elif not input_fits_broadcast(candidates):
        candidates, unmatched = split_by_bloom_filter(candidates, leaving)
        leaving = with_join_hint(leaving)
        passthrough = [*passthrough, unmatched]
    retained = union_all(
        [candidates.join(leaving, join_keys, "left_anti"), *passthrough]
    )
    return (
        *unaffected.paths,
        _write_by_month(store, table, retained),
    ), candidates.join(leaving, join_keys, "left_semi")
