"""Key-based prefiltering that lets rows skip an unnecessary sort or join.

Only keys are shuffled. Keys that need processing go into a broadcast Bloom filter of at most 8 MB. It has no false
negatives, and its false positive rate rises as it fills, so its size affects performance but never the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    isnull,
    lit,
    map_from_entries,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from almoner.operators.lookup import input_fits_broadcast

# The filter has 2 ** 14 rows of 64 words. A key's hash slot selects one word; its low bits select three bits in that word.
_ROW_BITS, _PLACE_BITS, _PLACES = 14, 6, 3
_WORD_SHIFT = _PLACES * _PLACE_BITS
_ROW_SHIFT = _WORD_SHIFT + _PLACE_BITS
_WIDTH = 2**_PLACE_BITS


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys`` and definite non-matches. Key comparison is null-safe.

    The columns of ``keys`` must have the same names and types in ``rows``. Rows with equal keys go to the same output.
    """
    return _split_by_membership(
        rows, keys.columns, keys.select(_hash_slot(keys.columns))
    )


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible duplicates on ``keys`` and definitely unique rows. Key comparison is null-safe.

    This scans ``rows`` three times. A small table is not worth that cost and is returned whole as the first output.
    """
    if input_fits_broadcast(rows):
        return rows, rows.limit(0)
    return _split_by_membership(
        rows,
        keys,
        rows.groupBy(_hash_slot(keys)).count().where("count > 1").select("_slot"),
    )


def compare_by_key(
    new: DataFrame, old: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return every key in either table, with ``in_new``, ``in_old`` and ``same`` flags.

    Keys must be unique in each table. Rows are compared by a 64-bit hash of ``columns``. Null keys never match.
    """
    # xxhash64 skips nulls, so hash a null flag too. Otherwise a value moving to the next column could go undetected.
    row_hash = xxhash64(
        lit(0), *(expr for column in columns for expr in (isnull(column), col(column)))
    )
    new = new.select(*keys, row_hash.alias("_new"))
    old = old.select(*keys, row_hash.alias("_old"))
    joined = new.join(old.hint("merge"), list(keys), "full")
    return joined.selectExpr(
        *keys,
        "_new IS NOT NULL AS in_new",
        "_old IS NOT NULL AS in_old",
        "_new <=> _old AS same",
    )


def _hash_slot(keys: Sequence[str]) -> Column:
    return shiftrightunsigned(xxhash64(*keys), 64 - _ROW_SHIFT - _ROW_BITS).alias(
        "_slot"
    )


def _split_by_membership(
    rows: DataFrame, keys: Sequence[str], slots: DataFrame
) -> tuple[DataFrame, DataFrame]:
    row_index = shiftright("_slot", _ROW_SHIFT)
    word_index = (shiftright("_slot", _WORD_SHIFT) % _WIDTH).cast("int")
    bit_positions = (
        f"int(shiftright(_slot, {index * _PLACE_BITS}) % {_WIDTH})"
        for index in range(_PLACES)
    )
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    dense_words_sql = f"transform(sequence(0, {_WIDTH - 1}), word -> coalesce(try_element_at(filled, word), 0L))"
    bloom_filter = (
        slots.withColumn("_row", row_index)
        .repartition("_row")
        .groupBy("_row", word_index.alias("word"))
        .agg(bit_or(bitmask).alias("bits"))
        .groupBy("_row")
        .agg(map_from_entries(collect_list(struct("word", "bits"))).alias("filled"))
        .select("_row", F.expr(dense_words_sql).alias("_words"))
    )
    joined = rows.select("*", _hash_slot(keys)).join(
        broadcast(bloom_filter), row_index == col("_row"), "left"
    )
    might_contain = (
        coalesce(get("_words", word_index), lit(0)).bitwiseAND(bitmask) == bitmask
    )
    return joined.where(might_contain).select(rows.columns), joined.where(
        ~might_contain
    ).select(rows.columns)
