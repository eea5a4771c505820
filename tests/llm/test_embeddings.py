import math
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import lit

from almoner.llm import queries, sql
from almoner.llm.embedding_dedup import (
    find_embedding_duplicates,
    compute_principal_axes,
)
from almoner.llm.hash_forest import HashForest
from almoner.llm.nearest import find_nearest_neighbours
from tests.compare import assert_matches_sql
from tests.llm.rows import find_connected_components, table

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
    [1.0, -math.inf],
]
CONFLICTING_COLUMN_NAMES = [
    "dimensions",
    "cell",
    "vector",
    "query",
    "score",
    "n_links",
    "component_id",
]


def compute_cosine_similarities(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -2)
    return similarities


def make_clustered_vectors(count, dimensions, noise):
    """Generate anisotropic clustered data with some exact duplicates and a third of the vectors in one cluster."""
    rng = np.random.default_rng(0)
    centres = (
        rng.normal(size=(count // 4, dimensions)) * 0.9 ** np.arange(dimensions)[::-1]
    )
    matrix = centres[
        rng.integers(len(centres), size=count) * (np.arange(count) % 3 > 0)
    ]
    matrix += noise * rng.normal(size=matrix.shape)
    matrix[::9] = matrix[0]
    return matrix


@pytest.mark.parametrize(
    ("threshold", "noise", "block_values"), [(0.9, 0.17, 1 << 21), (0.98, 0.07, 4000)]
)
def test_link_counts_and_components_match_brute_force(
    spark, configure, threshold, noise, block_values
):
    configure(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    matrix = make_clustered_vectors(1600, 22, noise)
    adjacency = compute_cosine_similarities(matrix) >= threshold
    roots = find_connected_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    vectors = table(spark, enumerate(matrix.tolist()), EMBEDDING_SCHEMA)
    actual = find_embedding_duplicates(vectors, threshold, block_values=block_values)
    assert sorted(actual.collect()) == [
        (n, adjacency[n].sum(), roots[n], roots[n] == n) for n in range(len(matrix))
    ]


def test_principal_axes_start_with_mean_direction_and_blocking_axis_has_max_variance(
    spark,
):
    matrix = np.random.default_rng(0).normal(size=(300, 3)) * [1, 9, 3] + [30, 0, 0]
    axes, blocking_axis = compute_principal_axes(
        table(spark, enumerate(matrix.tolist()), EMBEDDING_SCHEMA), 3
    )
    assert (
        np.abs(axes).argmax(axis=0).tolist() == [0, 1, 2]
        and np.abs(blocking_axis).argmax() == 1
    )


def test_deduplication_handles_edge_case_vectors(spark):
    duplicates = [
        (10, [3.0, 4.0]),
        (11, [3e200, 4e200]),
        (12, [3e-200, 4e-200]),
        (13, [3.0, 4.0]),
        (13, [3.0, 4.0]),
    ]
    singletons = [
        *enumerate(INVALID_VECTORS),
        (20, [3.0, 4.0, 0.0]),
        (21, [-3.0, -4.0]),
        (22, [1.0] * 20_000),
    ]
    vectors = table(
        spark, [*duplicates, *singletons, (None, [3.0, 4.0])], EMBEDDING_SCHEMA
    )
    vectors = vectors.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("x")))
    expected = [
        *((n, 4, 10, n == 10) for n, _ in duplicates),
        *((n, 0, n, True) for n, _ in singletons),
        (None, 0, None, False),
    ]
    assert Counter(map(tuple, find_embedding_duplicates(vectors).collect())) == Counter(
        expected
    )


def test_empty_and_single_vector_inputs(spark):
    empty = table(spark, [], EMBEDDING_SCHEMA)
    single = table(spark, [(1, [1.0])], EMBEDDING_SCHEMA)
    assert find_embedding_duplicates(empty).count() == 0
    assert [
        find_nearest_neighbours(*inputs).count()
        for inputs in ((empty, single), (single, empty), (single, single))
    ] == [0, 0, 0]


def test_sample_embedding_duplicates_match_sql(spark, small_dir):
    actual = queries.embedding_near_duplicates(spark, small_dir)
    assert_matches_sql(actual, small_dir, sql.EMBEDDING_NEAR_DUPLICATES_SQL)


@pytest.mark.parametrize(
    "matrix",
    [
        np.random.default_rng(1).normal(size=(3000, 48)),
        make_clustered_vectors(3000, 24, 0.1),
    ],
)
def test_recall_and_exact_scores_across_shards_and_blocks(spark, matrix):
    vectors = table(spark, enumerate(matrix.tolist()), EMBEDDING_SCHEMA)
    exact = compute_cosine_similarities(matrix)
    actual = find_nearest_neighbours(
        vectors, vectors.where("vec_id < 200"), shard_rows=1000, block_rows=100
    ).collect()
    assert sorted((row.query_id, row.rank) for row in actual) == [
        (n, rank) for n in range(200) for rank in range(1, 6)
    ]
    assert [row.score for row in actual] == pytest.approx(
        [exact[row.query_id, row.vec_id] for row in actual], abs=1e-12
    )
    top_k_cutoffs = np.sort(exact[:200], axis=1)[:, -5]
    assert (
        np.mean([row.score >= top_k_cutoffs[row.query_id] - 1e-12 for row in actual])
        >= 0.95
    )


def test_hash_forest_scores_few_candidates_when_neighbours_are_close():
    rng = np.random.default_rng(2)
    matrix = np.repeat(rng.normal(size=(400, 32)), 10, axis=0) + 0.2 * rng.normal(
        size=(4000, 32)
    )
    norms = np.linalg.norm(matrix, axis=1)
    forest = HashForest(matrix, norms, trees=64, seed=0)
    indices, _, num_scored = forest.search(
        matrix[0], norms[0], forest.hash_strings(matrix[:1])[0], 5, 0.95, slice(0, 1)
    )
    assert set(indices) <= set(range(1, 10)) and num_scored < 100


def test_nearest_neighbours_handle_edge_case_vectors(spark):
    duplicates = [(n, [1.0, 2.0]) for n in range(100, 160)]
    others = [
        (20, [1.0, 0.0, 0.0]),
        (21, [-2.0, 0.0, 0.0]),
        (22, [0.0, 1e300, 0.0]),
        (None, [1.0, 2.0]),
    ]
    vectors = table(
        spark, [*duplicates, *others, *enumerate(INVALID_VECTORS)], EMBEDDING_SCHEMA
    )
    vectors = vectors.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("x")))
    query_vectors = vectors.where("vec_id <= 20 OR vec_id = 102")
    actual = (
        find_nearest_neighbours(
            vectors, query_vectors.union(query_vectors), 3, shard_rows=20
        )
        .orderBy("query_id", "rank")
        .collect()
    )
    assert [(row.query_id, row.vec_id) for row in actual] == [
        (20, 22),
        (20, 21),
        (102, 100),
        (102, 101),
        (102, 103),
    ]
    assert [row.score for row in actual] == pytest.approx([0, -1, 1, 1, 1])


def test_recall_on_sample_embeddings(spark, medium_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{medium_dir}/embeddings.parquet").create_view("embeddings")
    exact = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in conn.sql(
            sql.EXACT_NEAREST_EMBEDDINGS_SQL
        ).fetchall()
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_embeddings(spark, medium_dir).collect()
    }
    assert len(actual) == len(exact) and len(actual & exact) >= 0.9 * len(exact)
