"""Near-duplicate detection using SuperMinHash signatures, LSH banding, exact Jaccard verification and union-find.

Two documents are candidates if they share a bucket in any band. The resulting groups are identical to those from
verifying every candidate pair, but the pairs are never materialized, and no bucket is capped or skipped:

1. Deduplicate documents with identical shingle sets.
2. Verify each candidate against one earlier document, the most frequent representative of its buckets. This takes
   linear time and connects most near-duplicate groups, regardless of their size.
3. Treat buckets whose members all belong to one group as resolved. From the rest, prune documents with too many
   shingles that occur in no other remaining document, such as those that only quote a common passage.
4. Split the remaining candidates into blocks of bounded size and compare the blocks across groups, returning only
   edges that merge two groups.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from almoner.llm.components import connected_components, relabel_nodes
from almoner.llm.steps import IntermediateStore, job_steps, materialize
from almoner.llm.superminhash import (
    compute_band_keys,
    hash_shingles,
    compute_signatures,
)
from almoner.llm.tasks import UnionFind, ship_package, iter_text_slices, to_utf8_bytes

_BLOCK_DOCUMENTS = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    With the default bands, the false negative rate is one in ten thousand at similarity 0.75, and one in two million at
    0.8. Each task compares two blocks, each limited to roughly ``block_shingles`` shingles and 256 documents.
    """

    threshold: float = 0.75
    words_per_shingle: int = 5
    bands: int = 48
    band_rows: int = 6
    block_shingles: int = 1 << 17
    seed: int = 0

    def __post_init__(self):
        sizes = self.words_per_shingle, self.bands, self.band_rows, self.block_shingles
        if not 0 < self.threshold <= 1 or min(sizes) < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and the sizes must be positive"
            )

    def reached(self, intersection_size, union_size):
        """Check ``intersection_size / union_size >= threshold`` using integer arithmetic on columns or arrays."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return intersection_size * ratio.denominator >= union_size * ratio.numerator


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each row of ``docs`` (``doc_id, text``).

    Documents are linked if the Jaccard similarity of their shingle sets meets the threshold. ``component_id`` is the
    smallest id in the connected component, and the document with that id is kept.

    Null texts and texts without words have no shingles and match nothing. Long texts are shingled without truncation.
    Rows with the same id count as one document: each is returned, and they share all their edges. Rows with a null id
    have no component and are not kept. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts_df = docs.select(
        col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )
    with job_steps(spark, "near-duplicates") as store:
        sketches_df = store.save(_compute_sketches(texts_df, config))
        duplicate_edges_df, unique_df = _split_exact_duplicates(
            sketches_df.where("n_shingles > 0 AND doc_id IS NOT NULL"), store
        )
        members = _find_candidate_buckets(unique_df, store)
        shingles_df = store.save(
            _compute_shingle_sets(
                texts_df.join(members.select("doc_id").distinct(), "doc_id"), config
            )
        )

        components = connected_components(
            duplicate_edges_df.union(
                _link_to_representatives(members, shingles_df, config)
            ),
            store,
        )
        grouped_df = relabel_nodes(
            members.selectExpr("bucket", "doc_id", "n_shingles", "doc_id AS group"),
            "group",
            components,
        )
        merged_components = connected_components(
            _find_cross_group_edges(grouped_df, shingles_df, config, store), store
        )

        all_docs_df = sketches_df.select(
            "doc_id", "n_shingles", col("doc_id").alias("component_id")
        )
        labelled_df = relabel_nodes(
            relabel_nodes(all_docs_df, "component_id", components),
            "component_id",
            merged_components,
        )
        return materialize(
            labelled_df.withColumn(
                "kept", coalesce(col("doc_id") == col("component_id"), lit(False))
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Filter ``docs`` to the rows with the smallest id in each near-duplicate group."""
    representatives_df = find_near_duplicate_groups(docs, config).where("kept")
    # Use a sort-merge join to avoid a broadcast: the retained ids grow with the corpus, however well they compress.
    return docs.join(
        representatives_df.hint("merge"),
        docs["doc_id"] == representatives_df["doc_id"],
        "left_semi",
    )


def _compute_sketches(texts_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each document's shingle count, 128-bit shingle set fingerprint and LSH bucket for each band."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for text_slice in iter_text_slices(batch["text"]):
                shingle_sets = [
                    hash_shingles(text, config.words_per_shingle) for text in text_slice
                ]
                padded_sets = [
                    shingles if len(shingles) else np.zeros(1, np.uint64)
                    for shingles in shingle_sets
                ]
                signatures = compute_signatures(
                    padded_sets, config.bands * config.band_rows, config.seed
                )
                columns = {
                    "doc_id": batch["doc_id"].slice(offset, len(text_slice)),
                    "n_shingles": list(map(len, shingle_sets)),
                    "fingerprint": list(map(xxh3_128_digest, shingle_sets)),
                    "buckets": list(compute_band_keys(signatures, config.bands)),
                }
                offset += len(text_slice)
                yield pa.record_batch(columns)

    return texts_df.mapInArrow(
        sketch_batches,
        "doc_id bigint, n_shingles bigint, fingerprint binary, buckets array<bigint>",
    )


def _compute_shingle_sets(texts_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    @arrow_udf("array<bigint>")
    def shingle_batch(batch: pa.Array) -> pa.Array:
        shingle_sets = [
            hash_shingles(text.as_py(), config.words_per_shingle).view(np.int64)
            for text in batch
        ]
        return pa.array(shingle_sets, pa.list_(pa.int64()))

    return texts_df.select(
        "doc_id",
        monotonically_increasing_id().alias("row"),
        shingle_batch("text").alias("shingles"),
    )


def _split_exact_duplicates(
    sketches_df: DataFrame, store: IntermediateStore
) -> tuple[DataFrame, DataFrame]:
    """Return edges from exact duplicates to the smallest id with the same shingle set, and the remaining sketches."""
    representatives_df = _find_representatives(sketches_df, "fingerprint", store)
    joined_df = sketches_df.join(representatives_df, "fingerprint", "left")
    unique_df = joined_df.where("leader IS NULL OR leader = doc_id").drop("leader")
    return joined_df.where("leader < doc_id").select("doc_id", "leader"), unique_df


def _find_candidate_buckets(
    sketches_df: DataFrame, store: IntermediateStore
) -> DataFrame:
    """Return ``(bucket, doc_id, n_shingles, leader)`` for the members of buckets with more than one document."""
    entries_df = sketches_df.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    return store.save(
        entries_df.join(_find_representatives(entries_df, "bucket", store), "bucket")
    )


def _find_representatives(
    df: DataFrame, key: str, store: IntermediateStore
) -> DataFrame:
    """Return the smallest id as ``leader`` for each key shared by multiple documents."""
    id_bounds_df = df.groupBy(key).agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    return store.save(id_bounds_df.where("leader < last").drop("last"))


def _link_to_representatives(
    members: DataFrame, shingles_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    bucket_counts_df = (
        members.where("leader < doc_id").groupBy("doc_id", "leader").count()
    )
    pairs_df = bucket_counts_df.groupBy("doc_id").agg(
        min_by("leader", struct(-col("count"), "leader")).alias("leader")
    )
    joined_df = pairs_df.join(shingles_df, "doc_id").join(
        shingles_df.selectExpr("doc_id AS leader", "shingles AS others"), "leader"
    )
    total_size = F.size("shingles").cast("long") + F.size("others")
    # Wrap in a single-element array so the intersection is not recomputed for each reference.
    intersection_size = array(
        F.size(array_intersect("shingles", "others")).cast("long")
    )
    return joined_df.where(
        exists(intersection_size, lambda size: config.reached(size, total_size - size))
    ).select("doc_id", "leader")


def _find_cross_group_edges(
    members: DataFrame,
    shingles_df: DataFrame,
    config: SimilarityConfig,
    store: IntermediateStore,
) -> DataFrame:
    """Return edges that connect any two groups with a near-duplicate pair in a shared bucket."""
    members = store.save(members)
    bucket_status_df = members.groupBy("bucket").agg(
        (F.min("group") < F.max("group")).alias("is_open")
    )
    unresolved_df = store.save(
        members.join(
            store.save(bucket_status_df.where("is_open").select("bucket")), "bucket"
        )
    )
    unresolved_shingles_df = shingles_df.join(
        unresolved_df.select("doc_id").distinct(), "doc_id"
    )
    candidates_df = store.save(_prune_candidates(unresolved_shingles_df, config))
    remaining_df = unresolved_df.join(
        candidates_df.select("doc_id"), "doc_id", "left_semi"
    )
    block_pairs_df = _assign_block_pairs(
        store.save(remaining_df), config.block_shingles, store
    ).join(candidates_df, "doc_id")

    def compare(block_pair: pa.Table) -> pa.Table:
        return _compare_blocks(block_pair, config)

    return block_pairs_df.groupBy("bucket", "low", "high").applyInArrow(
        compare, "group bigint, reaches bigint"
    )


def _prune_candidates(shingles_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Drop sets that share too few shingles with all other sets combined to meet the threshold with any one of them."""
    by_shingle = shingles_df.select(
        "row", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unshared_df = by_shingle.agg(
        F.min("row").alias("row"), count("*").alias("holders")
    ).where("holders = 1")
    counts_df = shingles_df.join(
        unshared_df.groupBy("row").agg(count("*").alias("unshared")), "row", "left"
    )
    size = F.size("shingles").cast("long")
    return counts_df.where(
        config.reached(size - coalesce("unshared", lit(0)), size)
    ).select("doc_id", "shingles")


def _assign_block_pairs(
    members: DataFrame, block_shingles: int, store: IntermediateStore
) -> DataFrame:
    """Replicate each bucket member once for every ``(low, high)`` block pair it belongs to.

    A bucket's largest group is assigned to the last blocks, which are never compared with each other. This keeps the
    cost linear for a huge near-duplicate group with a few outliers. Buckets that fit in one block are not split.
    """

    def count_blocks(num_shingles: Column) -> Column:
        return ceil(num_shingles / block_shingles).cast("int")

    weight = greatest("n_shingles", lit(block_shingles // _BLOCK_DOCUMENTS))
    weights_df = members.groupBy("bucket", "group").agg(F.sum(weight).alias("weight"))
    largest_group = F.max(struct("weight", "group")).alias("main")
    totals_df = weights_df.groupBy("bucket").agg(
        F.sum("weight").alias("total"), largest_group
    )
    needs_split = col("total") > block_shingles
    layout_df = totals_df.where("main.weight < total").select(
        "bucket",
        when(needs_split, col("main.group")).alias("main"),
        count_blocks(col("total") - col("main.weight")).alias("other_blocks"),
        when(needs_split, count_blocks(col("main.weight")))
        .otherwise(0)
        .alias("main_blocks"),
    )
    in_main_group = col("group") == col("main")
    doc_hash = xxhash64("doc_id")
    block_id = when(
        in_main_group, col("other_blocks") + pmod(doc_hash, "main_blocks")
    ).otherwise(pmod(doc_hash, "other_blocks"))
    num_pairs = col("other_blocks") + when(in_main_group, 0).otherwise(
        col("main_blocks")
    )
    paired_df = members.join(store.save(layout_df), "bucket").select(
        "bucket",
        "doc_id",
        "group",
        block_id.alias("own"),
        explode(sequence(lit(0), num_pairs - 1)).alias("partner"),
    )
    return paired_df.withColumns(
        {"low": least("own", "partner"), "high": greatest("own", "partner")}
    ).drop("partner")


def _compare_blocks(block_pair: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Compare documents in the ``low`` block with those in the ``high`` block, skipping already connected pairs."""
    group_ids, group_codes = np.unique(
        block_pair["group"].to_numpy(), return_inverse=True
    )
    block_ids = block_pair["own"].to_numpy()
    shingle_sets = block_pair["shingles"].combine_chunks()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    offsets = sizes.cumsum() - sizes
    unique_shingles, shingle_codes = np.unique(
        shingle_sets.flatten().to_numpy(), return_inverse=True
    )

    is_probe = block_ids == block_pair["low"][0].as_py()
    is_target = block_ids == block_pair["high"][0].as_py()
    if is_target.all():
        is_probe &= group_codes != np.bincount(group_codes).argmax()
    union_find = UnionFind(len(group_ids))
    in_probe_set = np.zeros(len(unique_shingles), bool)
    for row in np.flatnonzero(is_probe):
        is_candidate = is_target & (
            union_find.roots[group_codes] != union_find.roots[group_codes[row]]
        )
        if is_candidate.any():
            shingles = shingle_codes[offsets[row] : offsets[row] + sizes[row]]
            in_probe_set[shingles] = True
            overlaps = np.add.reduceat(
                in_probe_set.take(shingle_codes), offsets, dtype=np.int64
            )
            in_probe_set[shingles] = False
            matched_groups = group_codes[
                is_candidate & config.reached(overlaps, sizes + sizes[row] - overlaps)
            ]
            union_find.join(
                matched_groups, np.full(len(matched_groups), group_codes[row])
            )
    return pa.table(
        {"group": group_ids, "reaches": group_ids[union_find.roots]}
    ).filter(group_ids != group_ids[union_find.roots])
