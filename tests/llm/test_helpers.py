import random
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from almoner.llm.components import connected_components
from almoner.llm.ordering import with_group_running_totals, with_running_total
from almoner.llm.steps import job_steps, materialize
from almoner.llm.tasks import UnionFind
from tests.llm.rows import find_connected_components, table


def test_connected_components_of_path_star_and_cycle_graphs(
    spark, like_a_cluster, without_python_tasks
):
    path = random.Random(1).sample(range(40), 40)
    cycles = [(51, 52), (52, 50), (50, 51), (51, 50), (60, 60)]
    edges = [*pairwise(path), *((999, leaf) for leaf in range(100, 400)), *cycles]
    with job_steps(spark, "test") as steps:
        actual = connected_components(
            table(spark, [*edges, (None, 7), (70, None)], "a int, b int"), steps
        ).collect()
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1))
def test_union_find(edges):
    union_find = UnionFind(31)
    for batch in np.array_split(np.array(edges), 3):
        union_find.join(batch[:, 0], batch[:, 1])
    assert dict(enumerate(union_find.roots)) == find_connected_components(
        range(31), edges
    )


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_running_totals_follow_sort_key_regardless_of_partitioning(
    spark, configure, partitions
):
    configure({"spark.sql.shuffle.partitions": partitions})
    df = spark.range(500).selectExpr(
        "id", "least(id % 9, 2) AS kind", "xxhash64(id div 2) AS key"
    )
    options = {"shuffle_key": col("key"), "ties": ["id"], "amount": col("id")}
    by_kind = (
        with_group_running_totals(df, ["kind"], **options)
        .orderBy("key", "id")
        .collect()
    )
    with job_steps(spark, "test") as steps:
        overall = (
            with_running_total(df, steps, **options).orderBy("key", "id").collect()
        )
    assert len(by_kind) == len(overall) == 500
    for group in (
        overall,
        *([row for row in by_kind if row.kind == kind] for kind in range(3)),
    ):
        assert [row.before for row in group] == list(
            accumulate((row.id for row in group[:-1]), initial=0)
        )


def test_materialize_leaves_spark_conf_unchanged(spark):
    original_conf = dict(spark.conf.getAll)
    assert materialize(spark.range(3)).count() == 3
    assert dict(spark.conf.getAll) == original_conf
