"""Approximate nearest neighbour search by cosine similarity, using LSH forests.

Each vector is indexed in one shard of bounded size. Query blocks are searched against every shard's forest, and the
per-shard top results are merged. Sharding is by id hash, so duplicate vectors and dense clusters do not cause skew.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from almoner.llm.hash_forest import MAX_TREES, HashForest
from almoner.llm.tasks import ship_package
from almoner.llm.vectors import as_matrix, filter_valid_embeddings

_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "query": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    *,
    recall: float = 0.95,
    trees: int = 128,
    shard_rows: int = 20_000,
    block_rows: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for the approximate ``k`` nearest ``vectors`` to each query.

    Both inputs must have ``vec_id`` and ``embedding``. Each true neighbour is found with probability at least
    ``recall``, regardless of the data. ``score`` is the exact cosine similarity in double precision, ranks start at 1,
    and ties go to the smaller id. A query never matches its own id, and returns all candidates if there are fewer than
    ``k``. Each task holds about ``shard_rows`` vectors and ``block_rows`` queries.

    Rows are skipped if the id is null, or the vector is null, empty, zero or has a null or non-finite component. Only
    vectors of the same dimension are compared. Queries are deduplicated, but duplicate vector rows can occupy several
    ranks. Other columns are ignored, and the result is empty if either input is empty.
    """
    if (
        min(k, shard_rows, block_rows) < 1
        or not 0 < recall <= 1
        or not 1 <= trees < MAX_TREES
    ):
        raise ValueError(
            f"k and the sizes must be positive, recall above 0 and at most 1, and trees below {MAX_TREES}"
        )
    ship_package(vectors.sparkSession)
    num_shards = max(1, math.ceil(vectors.count() / shard_rows))
    num_blocks = max(1, math.ceil(queries.count() / block_rows))

    def bucket_and_replicate(
        df: DataFrame,
        bucket_column: str,
        num_buckets: int,
        replica_column: str,
        num_replicas: int,
    ) -> DataFrame:
        bucketed_df = df.withColumn("vec_id", col("vec_id").cast("long"))
        bucketed_df = bucketed_df.withColumn(
            bucket_column, pmod(xxhash64("vec_id"), lit(num_buckets))
        )
        return bucketed_df.withColumn(
            replica_column, explode(sequence(lit(0), lit(num_replicas - 1)))
        )

    index_df = bucket_and_replicate(
        filter_valid_embeddings(vectors), "shard", num_shards, "block", num_blocks
    )
    query_blocks_df = bucket_and_replicate(
        filter_valid_embeddings(queries).distinct(),
        "block",
        num_blocks,
        "shard",
        num_shards,
    )
    combined_df = index_df.unionByName(
        query_blocks_df.withColumn("query", xxhash64("embedding")),
        allowMissingColumns=True,
    )
    cells_df = combined_df.withColumn(
        "cell", (col("shard") * num_blocks + col("block")).cast("int")
    ).drop("shard", "block")

    def search(cell: pa.Table) -> pa.Table:
        return _search_shard(cell, k, recall, trees, seed)

    by_cell = cells_df.repartitionById(num_shards * num_blocks, "cell").groupBy(
        "cell", "dimensions"
    )
    candidates_df = by_cell.applyInArrow(
        search, "query_id bigint, query bigint, vec_id bigint, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "query").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(col("rank") <= k)


def _search_shard(
    cell: pa.Table, k: int, recall: float, trees: int, seed: int
) -> pa.Table:
    shard = cell.filter(pc.is_null(cell["query"])).sort_by("vec_id")
    queries = cell.filter(pc.is_valid(cell["query"]))
    if not shard.num_rows or not queries.num_rows:
        return _RESULT_SCHEMA.empty_table()
    forest = HashForest(*as_matrix(shard["embedding"]), trees, seed)
    vec_ids = shard["vec_id"].to_numpy()
    matrix, norms = as_matrix(queries["embedding"])
    query_ids = queries["vec_id"].to_numpy()
    self_matches = map(
        slice, vec_ids.searchsorted(query_ids), vec_ids.searchsorted(query_ids, "right")
    )
    search_args = zip(
        matrix, norms, forest.hash_strings(matrix), self_matches, strict=True
    )
    results = [
        forest.search(query, norm, hashes, k, recall, excluded)
        for query, norm, hashes, excluded in search_args
    ]
    rows, scores, _ = zip(*results)
    query_indices = np.repeat(
        np.arange(queries.num_rows), [len(neighbours) for neighbours in rows]
    )
    columns = [
        query_ids[query_indices],
        queries["query"].take(query_indices),
        vec_ids[np.concatenate(rows)],
        np.concatenate(scores),
    ]
    return pa.table(columns, schema=_RESULT_SCHEMA)
