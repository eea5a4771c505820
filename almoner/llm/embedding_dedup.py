"""Near-duplicate embedding detection using an exact, tiled similarity search in principal component order.

After rotation to the principal axes, the leading dimensions account for most of a dot product, and the remainder is
bounded by the product of the two suffix norms. A tile is pruned as soon as none of its pairs can reach the threshold.
Vectors are range-partitioned into blocks along the direction of maximum variance, and blocks that are too far apart
on that axis are never compared.

Tasks never emit pairs. Each returns one row per linked vector, with its link count and the minimum ID reachable
within that task.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    hypot,
    lit,
    mode,
    monotonically_increasing_id,
    sequence,
    size,
    zip_with,
)

from almoner.llm.components import connected_components, relabel_nodes
from almoner.llm.steps import job_steps, materialize
from almoner.llm.tasks import UnionFind, ship_package
from almoner.llm.vectors import (
    as_matrix,
    filter_valid_embeddings,
    is_valid_embedding_row,
)

_TILE_ROWS = 512
_STAGES = 4

# Safety margin for pruning bounds, which are computed in single precision. Links are verified in double precision.
_MARGIN = 1e-3


def find_embedding_duplicates(
    df: DataFrame, threshold: float = 0.9, *, block_values: int = 1 << 21
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each row of ``df`` (``vec_id, embedding``).

    Two vectors are linked if their cosine similarity is at least ``threshold``, and every such link is found.
    ``component_id`` is the minimum ID in the connected component, and the row with that ID is kept. Each task holds at
    most two blocks of about ``block_values`` values.

    Vectors that are null, empty, zero or contain a null or non-finite element have no links, and vectors of different
    lengths are never linked. Identical vectors are linked to each other but deduplicated before comparison. Rows with
    a duplicate ID count as separate vectors and share a component. A row with a null ID has no links or component and
    is not kept. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    spark = df.sparkSession
    ship_package(spark)
    vectors_df = df.select(col("vec_id").cast("long"), "embedding")
    with job_steps(spark, "embedding-duplicates") as store:
        grouped_df = (
            filter_valid_embeddings(vectors_df)
            .groupBy("embedding", "dimensions")
            .agg(F.min("vec_id"), F.count("*"))
        )
        indexed_df = grouped_df.withColumn("vector", monotonically_increasing_id())
        distinct_df = store.save(
            indexed_df.toDF("embedding", "dimensions", "first_id", "copies", "vector")
        )
        matches_df = store.save(
            _find_similarity_edges(distinct_df, threshold, block_values)
        )
        link_counts_df = matches_df.groupBy("vector").agg(F.sum("links").alias("links"))
        n_links = (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links")
        degrees_df = store.save(
            distinct_df.join(link_counts_df, "vector", "left").select(
                "embedding", "first_id", n_links
            )
        )
        valid_df = store.save(
            filter_valid_embeddings(vectors_df)
            .join(degrees_df, "embedding")
            .select("vec_id", "first_id", "n_links")
        )

        edges = matches_df.select("first_id", "reaches").union(
            valid_df.select("vec_id", "first_id")
        )
        invalid_df = vectors_df.where(~is_valid_embedding_row()).select(
            "vec_id", lit(0).cast("long").alias("n_links")
        )
        combined_df = (
            valid_df.select("vec_id", "n_links")
            .union(invalid_df)
            .withColumn("component_id", col("vec_id"))
        )
        clustered_df = relabel_nodes(
            combined_df, "component_id", connected_components(edges, store)
        )
        return materialize(
            clustered_df.withColumn(
                "kept", coalesce(col("vec_id") == col("component_id"), lit(False))
            )
        )


def compute_principal_axes(
    df: DataFrame, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the principal axes (as columns) and the direction of maximum variance of the normalized vectors.

    Only vectors with ``dimensions`` elements are used. Like the dot products, the axes are not mean-centred, so the
    first may be a direction that all vectors share.
    """

    def sum_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions + 1, dimensions + 1))
        for batch in batches:
            matrix, norms = as_matrix(batch["embedding"])
            augmented = np.column_stack([matrix, norms]) / norms[:, None]
            total += augmented.T @ augmented
        yield pa.record_batch(
            {"place": np.flatnonzero(total), "moment": total[total != 0]}
        )

    embeddings_df = df.where(size("embedding") == dimensions).select("embedding")
    sums = (
        embeddings_df.mapInArrow(sum_second_moments, "place bigint, moment double")
        .groupBy("place")
        .sum("moment")
        .toArrow()
    )
    moments = np.zeros((dimensions + 1, dimensions + 1))
    moments.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    products = moments[:-1, :-1]
    total = moments[-1, :-1]
    count = max(moments[-1, -1], 1)
    uncentred_axes, centred_axes = np.linalg.eigh(
        [products, products - np.outer(total, total) / count]
    ).eigenvectors
    return uncentred_axes[:, ::-1].copy(), centred_axes[:, -1]


def _find_similarity_edges(
    distinct_df: DataFrame, threshold: float, block_values: int
) -> DataFrame:
    """Return ``(vector, first_id, links, reaches)`` for each vector and each block pair in which it has links."""
    spark = distinct_df.sparkSession
    num_vectors, num_values, modal_dimensions = distinct_df.agg(
        F.count("*"), F.sum("dimensions"), mode("dimensions", True)
    ).first()
    axes, max_variance_axis = compute_principal_axes(distinct_df, modal_dimensions or 1)
    blocks_for_parallelism = math.isqrt(
        2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    num_blocks = max(
        1,
        math.ceil((num_values or 0) / block_values),
        min(blocks_for_parallelism, num_vectors // _TILE_ROWS),
    )
    broadcast_axes = spark.sparkContext.broadcast(axes)

    def compare_block_pair(block_pair: pa.Table) -> pa.Table:
        return _compare_blocks(block_pair, broadcast_axes.value, threshold)

    block_pairs_df = _assign_block_pairs(
        distinct_df, max_variance_axis, num_blocks, threshold
    ).repartitionById(num_blocks * (num_blocks + 1) // 2, "cell")
    schema = "vector bigint, first_id bigint, links bigint, reaches bigint"
    return block_pairs_df.groupBy("cell", "dimensions").applyInArrow(
        compare_block_pair, schema
    )


def _assign_block_pairs(
    distinct_df: DataFrame, axis: np.ndarray, num_blocks: int, threshold: float
) -> DataFrame:
    """Replicate each vector to every block pair (``cell``) in which it may have a link.

    ``upper`` is true if the vector belongs to the higher block of the pair.
    """
    vector = col("embedding").cast("array<double>")
    products = zip_with(
        vector, lit(axis.tolist()), lambda a, b: coalesce(a * b, lit(0.0))
    )
    projection = aggregate(products, lit(0.0), lambda acc, x: acc + x) / aggregate(
        vector, lit(0.0), hypot
    )
    # Add a small jitter to spread vectors with equal projections across blocks.
    projected_df = distinct_df.withColumn(
        "place", projection + F.hash("embedding") * (_MARGIN / 2**33)
    )
    boundaries = np.array(
        projected_df.approxQuantile(
            "place", [i / num_blocks for i in range(num_blocks)], 0.05 / num_blocks
        )
    )[1:]
    max_distance = math.sqrt(2 - 2 * threshold) + _MARGIN

    @arrow_udf("int")
    def get_block_id(projections: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(boundaries, projections), pa.int32())

    candidate_blocks = sequence(
        get_block_id(col("place") - max_distance),
        get_block_id(col("place") + max_distance),
    )
    blocked_df = projected_df.withColumns(
        {"own": get_block_id("place"), "within_reach": candidate_blocks}
    )
    exploded_df = blocked_df.withColumn("other", explode("within_reach"))
    block_pair_id = expr(
        "int(greatest(own, other) * (greatest(own, other) + 1L) div 2 + least(own, other))"
    )
    side_flags = expr("own > other AS upper"), expr("own = other AS alone")
    return exploded_df.select(
        *distinct_df.columns, block_pair_id.alias("cell"), *side_flags
    )


@dataclass(frozen=True)
class _Tiles:
    """One task's original vectors and norms, plus the rotated dimensions and suffix norms for each pruning stage."""

    matrix: np.ndarray
    norms: np.ndarray
    stages: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, vectors: pa.ChunkedArray, axes: np.ndarray) -> "_Tiles":
        matrix, norms = as_matrix(vectors)
        unit_vectors = (matrix / norms[:, None]).astype(np.float32)
        suffix = (
            unit_vectors @ axes.astype(np.float32)
            if len(axes) == unit_vectors.shape[1]
            else unit_vectors
        )
        stage_width = -(-unit_vectors.shape[1] // _STAGES)
        stages = []
        while suffix.shape[1]:
            leading, suffix = np.hsplit(suffix, [stage_width])
            stages.append((leading.copy(), np.linalg.norm(suffix, axis=1)))
        return cls(matrix, norms, stages)

    def links(
        self, left: np.ndarray, right: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the linked pairs in one tile, pruning rows and columns with no candidate pairs after each stage."""
        dot_products = np.zeros((len(left), len(right)), np.float32)
        if left[0] == right[0]:
            dot_products[np.tril_indices_from(dot_products)] = -np.inf
        for leading, suffix_norms in self.stages:
            dot_products += leading[left] @ leading[right].T
            is_candidate = (
                dot_products + np.outer(suffix_norms[left], suffix_norms[right])
                >= threshold - _MARGIN
            )
            rows = is_candidate.any(axis=1)
            columns = is_candidate.any(axis=0)
            left, right = left[rows], right[columns]
            if not len(left):
                return left, right
            dot_products = dot_products[rows].compress(columns, axis=1)
        similarities = (
            self.matrix[left]
            @ self.matrix[right].T
            / np.outer(self.norms[left], self.norms[right])
        )
        rows, columns = np.nonzero(
            (similarities >= threshold) & (left[:, None] < right)
        )
        return left[rows], right[columns]


def _compare_blocks(
    block_pair: pa.Table, axes: np.ndarray, threshold: float
) -> pa.Table:
    block_pair = block_pair.sort_by([("upper", "ascending"), ("first_id", "ascending")])
    num_rows = block_pair.num_rows
    is_same_block = block_pair["alone"][0].as_py()
    num_lower_rows = num_rows - block_pair["upper"].to_numpy().sum()
    tiles = _Tiles.of(block_pair["embedding"], axes)
    copies = block_pair["copies"].to_numpy()
    ids = block_pair["first_id"].to_numpy()
    link_counts = np.zeros(num_rows, np.int64)
    union_find = UnionFind(num_rows)
    for row_start in range(0, num_lower_rows, _TILE_ROWS):
        rows = np.arange(row_start, min(row_start + _TILE_ROWS, num_lower_rows))
        for col_start in range(
            row_start if is_same_block else num_lower_rows, num_rows, _TILE_ROWS
        ):
            left, right = tiles.links(
                rows,
                np.arange(col_start, min(col_start + _TILE_ROWS, num_rows)),
                threshold,
            )
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            union_find.join(left, right)
    min_ids = ids.copy()
    np.minimum.at(min_ids, union_find.roots, ids)
    result = pa.table(
        {
            "vector": block_pair["vector"],
            "first_id": ids,
            "links": link_counts,
            "reaches": min_ids[union_find.roots],
        }
    )
    return result.filter(link_counts > 0)
