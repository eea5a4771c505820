"""Mix sources by target weight, using a schedule that keeps every contiguous range of the mix close to those weights.

Each source's documents are permuted, concatenated and split into fixed-size blocks. The van der Corput sequence,
mapped through the cumulative weights, assigns a source to each slot of the mix, and a source's n-th slot holds its
n-th block. Only ids and sizes are shuffled; texts are joined at the end if needed.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    xxhash64,
)

from almoner.llm.ordering import with_group_running_totals
from almoner.llm.steps import materialize
from almoner.sources.tables import create_literal_df

# Weights are configuration, one per source, so the mix plan is held in memory and broadcast.
MAX_SOURCES = 200_000

_POINTS_PER_CELL = 64
_MAX_CELLS = 1 << 18

Weights = Mapping[str | None, float]


@dataclass(frozen=True)
class Mix:
    """The result of ``mix_sources``.

    ``sizes`` has one row per input row: ``doc_id, source, size, source_size, target``. ``spans`` defines the mix: each
    row maps words ``start`` to ``start + length`` of document ``doc_id`` in a given ``epoch`` to ``offset`` in block
    ``slot``. Slots are consecutive from 0. Both tables include ``row`` to distinguish input rows with the same id.
    """

    sizes: DataFrame
    spans: DataFrame

    def taken(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken`` (including repeats), ``source, first_slot`` per input row."""
        usage_df = self.spans.groupBy("row").agg(
            F.sum("length").alias("taken"), F.min("slot").alias("first_slot")
        )
        joined_df = self.sizes.join(usage_df, "row", "left").fillna({"taken": 0})
        return joined_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of ``docs`` with their full text, once per occurrence in the mix.

        An occurrence truncated by the source's target counts if at least half of it is included. Rows with the same id,
        source and text split their occurrences as evenly as possible and keep their other columns.
        """
        usage_df = self.spans.groupBy("row", "identity", "size").agg(
            F.sum("length").alias("taken")
        )
        occurrences_df = usage_df.groupBy("identity").agg(
            F.sum(F.round(col("taken") / col("size")).cast("long")).alias("uses")
        )
        counts_df = occurrences_df.join(
            self.sizes.groupBy("identity").count(), "identity"
        )
        allocations_df = materialize(
            counts_df.selectExpr(
                "identity", "int(uses div count) AS each", "uses % count AS spare"
            )
        )
        keyed_df = docs.select(
            struct("*").alias("document"), _row_identity_key().alias("identity")
        )
        repeated_df = keyed_df.join(allocations_df, "identity").select(
            "document", explode(array_repeat(lit(0), col("each")))
        )
        return (
            repeated_df.select("document")
            .union(_allocate_remainder(keyed_df, allocations_df))
            .select("document.*")
        )


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def cycle_weights(*pattern: float) -> Callable[[Sequence[str | None]], Weights]:
    """Return a function that assigns weights to sources in order by cycling through ``pattern``."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[str | None]], Weights],
    *,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_size: int = 1024,
    size: Column | None = None,
    seed: int = 0,
) -> Mix:
    """Build a weighted mix of ``docs`` (``doc_id, source, text``), targeting ``budget`` times their total size.

    ``weights`` maps sources to weights, or is a function that builds that mapping from the sources in code point order,
    null last. Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed by weight.
    Every source contributes exactly its target, rounded to a whole word, so its last block may be partial. ``size``
    defaults to the word count.

    Null is treated as a regular source. Sources without a weight and null or empty texts contribute nothing. Long
    documents span multiple blocks. Duplicate rows and rows with a null id count as separate documents. Other columns
    are ignored, and empty input returns an empty mix. The result is deterministic for the same rows and seed,
    regardless of partitioning.
    """
    if budget < 0 or max_epochs < 1 or block_size < 1:
        raise ValueError(
            "budget must not be negative, and max_epochs and block_size must be positive"
        )
    size = word_count("text") if size is None else greatest(size.cast("long"), lit(0))
    metadata_columns = {
        "size": size,
        "identity": _row_identity_key(),
        "row": monotonically_increasing_id(),
    }
    source = col("source").cast("string")
    metadata_df = materialize(
        docs.select(
            "doc_id",
            source,
            *(column.alias(name) for name, column in metadata_columns.items()),
        )
    )

    plan_df, num_blocks = _build_mix_plan(
        metadata_df, weights, budget, max_epochs, block_size
    )
    sizes_df = metadata_df.join(
        broadcast(plan_df), col("source").eqNullSafe(col("planned_source"))
    )
    spans_df = _build_block_spans(sizes_df, block_size, seed).join(
        build_source_schedule(plan_df, num_blocks), ["source_number", "block"]
    )
    return Mix(
        sizes_df.select(
            "doc_id", "source", "size", "source_size", "target", "row", "identity"
        ),
        spans_df.select(
            "slot",
            "offset",
            "doc_id",
            "source",
            "epoch",
            "start",
            "length",
            "size",
            "row",
            "identity",
        ),
    )


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_epochs: int
) -> list[Fraction]:
    """Allocate ``budget`` times the total size by weight, capping each source at ``max_epochs`` times its size."""
    if any(weight < 0 for weight in weights):
        raise ValueError("Weights must not be negative")
    positive_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight
    }
    remaining_budget = Fraction(budget) * sum(sizes)
    remaining_weight = sum(positive_weights.values())
    targets = [Fraction(0)] * len(sizes)
    for i in sorted(positive_weights, key=lambda i: sizes[i] / positive_weights[i]):
        targets[i] = min(
            Fraction(max_epochs * sizes[i]),
            remaining_budget * positive_weights[i] / remaining_weight,
        )
        remaining_budget = remaining_budget - targets[i]
        remaining_weight = remaining_weight - positive_weights[i]
    return targets


def build_source_schedule(plan_df: DataFrame, num_blocks: int) -> DataFrame:
    """Return ``(slot, source_number, block)`` for ``num_blocks`` slots; ``block`` is the slot's rank within its source.

    ``plan_df`` assigns each source the points in ``[low, high)``, one per block. Scaled to integers, the first 2 ** k
    van der Corput points are the bit-reversal permutation of the k-bit integers. Every point appears once, so each
    source gets exactly its block count; unassigned points are skipped. Ranks are computed from the bits without a sort.
    """
    num_bits = max(num_blocks - 1, 1).bit_length()
    cell_width = max(_POINTS_PER_CELL, num_blocks // _MAX_CELLS)
    cells = explode(
        expr(f"sequence(low div {cell_width}, (high - 1) div {cell_width})")
    )
    ranges_df = plan_df.where("low < high").select(
        "source_number", "low", "high", cells.alias("cell")
    )
    points_df = plan_df.sparkSession.range(num_blocks).selectExpr(
        "id AS point", f"id div {cell_width} AS cell"
    )
    assigned_df = points_df.join(broadcast(ranges_df), "cell").where(
        "low <= point AND point < high"
    )
    block = _count_earlier_points_below("high", num_bits) - _count_earlier_points_below(
        "low", num_bits
    )
    return assigned_df.select(
        _count_earlier_points_below(f"{num_blocks}L", num_bits).alias("slot"),
        "source_number",
        block.alias("block"),
    )


def _count_earlier_points_below(bound: str, num_bits: int) -> Column:
    """Count the points less than ``bound`` that precede ``point`` in the van der Corput sequence.

    An earlier point matches ``point`` below some bit, and has 0 at that bit where ``point`` has 1. For each such bit,
    these points form an arithmetic progression, so a single division counts the terms below the bound.
    """
    terms = (
        f"getbit(point, {bit}) * shiftright({bound} - point % {1 << bit}L + {(2 << bit) - 1}L, {bit + 1})"
        for bit in range(num_bits)
    )
    return expr(" + ".join(terms))


def _row_identity_key() -> Column:
    """Build a non-null join key shared only by rows with the same id, source and text."""
    return struct(
        col("doc_id"), xxhash64("source", isnull("source"), "text").alias("content")
    )


def _allocate_remainder(keyed_df: DataFrame, allocations_df: DataFrame) -> DataFrame:
    """Select the ``spare`` documents in each group of duplicates that get one extra occurrence.

    Duplicates are adjacent within an epoch, so a target splits at most one group per source. Its rows are ranked by a
    hash of all their columns, which is independent of partitioning. Texts are dropped before ranking.
    """
    split_groups_df = keyed_df.join(
        broadcast(allocations_df.where("spare > 0")), "identity"
    )
    sort_columns = {
        "draw": xxhash64(col("document").cast("string")),
        "row": monotonically_increasing_id(),
    }
    candidates_df = materialize(split_groups_df.withColumns(sort_columns))
    ranked_df = with_group_running_totals(
        candidates_df.drop("document"),
        ["identity"],
        shuffle_key=col("draw"),
        ties=["row"],
        amount=lit(1),
    )
    return candidates_df.join(
        ranked_df.where("before < spare").select("row"), "row", "left_semi"
    ).select("document")


def _build_mix_plan(
    metadata_df: DataFrame, weights, budget: float, max_epochs: int, block_size: int
) -> tuple[DataFrame, int]:
    """Return a DataFrame of each source's target and cumulative block range, along with the total block count."""
    source_sizes = dict(
        metadata_df.groupBy("source").agg(F.sum("size")).take(MAX_SOURCES + 1)
    )
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(
            f"More than {MAX_SOURCES} sources; group them into fewer before mixing"
        )
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = weights(sources) if callable(weights) else weights
    targets = compute_capped_targets(
        [source_sizes[s] for s in sources],
        [weights.get(s, 0) for s in sources],
        budget,
        max_epochs,
    )
    bounds = list(
        accumulate((-(-round(target) // block_size) for target in targets), initial=0)
    )
    rows = [
        (
            source,
            i,
            float(target),
            source_sizes[source],
            round(target),
            bounds[i],
            bounds[i + 1],
        )
        for i, (source, target) in enumerate(zip(sources, targets, strict=True))
    ]
    schema = {"planned_source": "string", "source_number": "int", "target": "double"}
    schema |= dict.fromkeys(("source_size", "quota", "low", "high"), "bigint")
    return create_literal_df(metadata_df.sparkSession, rows, schema), bounds[-1]


def _build_block_spans(sizes_df: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Reshuffle each source for every epoch, truncate it at its quota, and split documents at block boundaries."""
    epochs = explode(expr("sequence(0, int((quota - 1) div source_size))"))
    occurrences_df = with_group_running_totals(
        sizes_df.where("size > 0 AND quota > 0")
        .select("*", epochs.alias("epoch"))
        .drop("planned_source", "low", "high"),
        ["source_number", "epoch"],
        shuffle_key=xxhash64(lit(seed), "epoch", "identity"),
        ties=["identity", "row"],
        amount=col("size"),
    )
    doc_start = col("epoch") * col("source_size") + col("before")
    offsets_df = occurrences_df.withColumns(
        {"begin": doc_start, "end": least(doc_start + col("size"), "quota")}
    ).where("begin < quota")
    spans_df = offsets_df.withColumn(
        "block",
        explode(expr(f"sequence(begin div {block_size}, (end - 1) div {block_size})")),
    )
    block_start = col("block") * block_size
    span_start = greatest("begin", block_start)
    span_end = least("end", block_start + block_size)
    return spans_df.withColumns(
        {
            "offset": span_start - block_start,
            "start": span_start - col("begin"),
            "length": span_end - span_start,
        }
    )
