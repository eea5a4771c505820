import random
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import lit

from almoner.llm import queries
from almoner.llm.mixing import (
    compute_capped_targets,
    mix_sources,
    cycle_weights,
    build_source_schedule,
)
from tests.llm.rows import table

DOCUMENT_SCHEMA = "doc_id bigint, source string, text string"


def compute_capped_allocation(sizes, weights, budget, cap):
    capped = set()
    while True:
        uncapped = [i for i in range(len(sizes)) if i not in capped]
        remaining_budget = budget * sum(sizes) - cap * sum(sizes[i] for i in capped)
        targets = {
            i: remaining_budget * weights[i] / sum(weights[j] for j in uncapped)
            for i in uncapped
        }
        if not (over_cap := {i for i in uncapped if targets[i] > cap * sizes[i]}):
            return [targets.get(i, cap * size) for i, size in enumerate(sizes)]
        capped |= over_cap


def test_capped_targets_match_iterative_redistribution():
    rng = random.Random(0)
    for _ in range(300):
        sizes = [
            rng.choice([0, 1, 50, rng.randrange(10_000)])
            for _ in range(rng.randrange(1, 9))
        ]
        params = [rng.randrange(1, 5) for _ in sizes], rng.choice([0.3, 1.5, 2, 3]), 2
        expected = compute_capped_allocation(sizes, *params)
        assert list(
            map(float, compute_capped_targets(sizes, *params))
        ) == pytest.approx(expected)


@pytest.mark.parametrize("quotas", [[1], [5, 0, 3], [301, 2, 97, 150]])
def test_schedule_maps_van_der_corput_sequence_to_cumulative_weights(spark, quotas):
    bounds = list(accumulate(quotas, initial=0))
    points = [int(f"{i:012b}"[::-1], 2) for i in range(2**12)]
    sources = [
        bisect_right(bounds, point) - 1 for point in points if point < bounds[-1]
    ]
    expected = [
        (slot, source, sources[:slot].count(source))
        for slot, source in enumerate(sources)
    ]
    source_ranges = [
        (source, *interval) for source, interval in enumerate(pairwise(bounds))
    ]
    plan = table(spark, source_ranges, "source_number int, low bigint, high bigint")
    assert sorted(build_source_schedule(plan, bounds[-1]).collect()) == expected
    assert all(
        abs(block - slot * quotas[source] / bounds[-1]) < 4
        for slot, source, block in expected
    )


def test_blocks_are_full_and_documents_complete_with_skewed_sources(
    spark, like_a_cluster
):
    rng = random.Random(1)
    rows = [
        (n, rng.choice(["hot"] * 4 + ["b", "c", None]), "w " * rng.randrange(40))
        for n in range(300)
    ]
    docs = table(spark, [*rows, (300, "b", "w " * 3000)], DOCUMENT_SCHEMA)

    def mix_and_collect_spans(docs):
        mix = mix_sources(
            docs, {"hot": 1, "b": 2, "c": 5, None: 0.25}, budget=1.25, block_size=16
        )
        return mix, sorted(mix.spans.drop("row", "identity").collect())

    mix, spans = mix_and_collect_spans(docs)
    assert spans == mix_and_collect_spans(docs.repartition(5))[1]
    block_sizes = Counter()
    doc_offsets = Counter()
    source_totals = Counter()
    for span in spans:
        assert (span.offset, span.start) == (
            block_sizes[span.slot],
            doc_offsets[span.doc_id, span.epoch],
        )
        block_sizes[span.slot] += span.length
        doc_offsets[span.doc_id, span.epoch] += span.length
        source_totals[span.source] += span.length
    assert (
        list(block_sizes) == list(range(len(block_sizes)))
        and sum(size != 16 for size in block_sizes.values()) <= 4
    )
    assert len({(span.slot, span.source) for span in spans}) == len(block_sizes)
    assert (
        len(
            {
                span.doc_id
                for span in spans
                if doc_offsets[span.doc_id, span.epoch] != span.size
            }
        )
        <= 4
    )
    assert source_totals == {
        row.source: round(row.target) for row in mix.sizes.collect()
    }


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", None),
        (2, "a", ""),
        (3, None, "x\u00a0y\vz"),
        (4, "b", "p q"),
        (4, "b", "p q"),
        (None, "b", "r"),
    ]
    docs = table(spark, [*rows, (5, "unweighted", "s")], DOCUMENT_SCHEMA)
    docs = docs.withColumns(
        dict.fromkeys(
            ["size", "row", "identity", "uses", "document", "target"], lit("kept")
        )
    )
    mix = mix_sources(docs, {"a": 1, "b": 1, None: 1}, budget=5)
    actual = Counter(
        map(tuple, mix.taken().select("doc_id", "size", "taken").collect())
    )
    assert actual == Counter(
        [(1, 0, 0), (2, 0, 0), (3, 2, 4), (4, 2, 4), (4, 2, 4), (None, 1, 2), (5, 1, 0)]
    )
    assert Counter(map(tuple, mix.documents(docs).collect())) == Counter(
        row + ("kept",) * 6 for row in 2 * rows[2:]
    )


@pytest.mark.parametrize("uses", [400, 1400, 1500])
def test_duplicate_row_counts_match_schedule(spark, uses):
    docs = table(spark, [(1, "a", "p q")] * 1000, DOCUMENT_SCHEMA)
    actual = mix_sources(docs, {"a": 1}, budget=uses / 1000).documents(docs)
    assert Counter(map(tuple, actual.collect())) == {(1, "a", "p q"): uses}


def test_duplicate_rows_preserve_extra_columns_regardless_of_partitioning(spark):
    docs = table(
        spark,
        [(None, None, "p q", {"copy": n}) for n in range(10)],
        f"{DOCUMENT_SCHEMA}, tags map<string, int>",
    )

    def count_sampled_rows(docs):
        return Counter(
            row.tags["copy"]
            for row in mix_sources(docs, {None: 1}, budget=1.4)
            .documents(docs)
            .collect()
        )

    counts = count_sampled_rows(docs)
    assert sorted(counts.values()) == [1] * 6 + [
        2
    ] * 4 and counts == count_sampled_rows(docs.repartition(3))


def test_empty_input(spark):
    docs = table(spark, [], DOCUMENT_SCHEMA)
    mix = mix_sources(docs, cycle_weights(1))
    assert mix.taken().count() == mix.documents(docs).count() == 0


def test_sample_document_mix_matches_capped_targets(spark, medium_dir):
    docs = {
        row.doc_id: row
        for row in queries.read_table(spark, medium_dir, "documents").collect()
    }
    by_source = defaultdict(list)
    for row in queries.source_mix(spark, medium_dir).orderBy("source").collect():
        assert (
            row.size == len(re.findall(r"[^ \t-\r]+", docs.pop(row.doc_id).text))
            and row.taken <= 2 * row.size
        )
        by_source[row.source].append(row)
    sizes = [sum(row.size for row in rows) for rows in by_source.values()]
    targets = compute_capped_allocation(sizes, [3, 1, 2] * len(sizes), 1.5, 2)
    for rows, size, target in zip(by_source.values(), sizes, targets, strict=True):
        assert (rows[0].source_size, rows[0].target) == (size, pytest.approx(target))
        assert sum(row.taken for row in rows) == pytest.approx(target, abs=0.5)
    assert not docs
