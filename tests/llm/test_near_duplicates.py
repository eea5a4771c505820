import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from almoner.llm import queries, sql
from almoner.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from almoner.llm.superminhash import (
    compute_band_keys,
    hash_shingles,
    compute_signatures,
)
from tests.compare import assert_matches_sql
from tests.llm.rows import (
    DOCUMENT_SCHEMA,
    find_connected_components,
    table,
    generate_words,
)


def deduplicate_brute_force(texts):
    tokenized = [text.encode().lower().split() for text in texts]
    shingles = [
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        for words in tokenized
    ]
    pairs = combinations(range(len(shingles)), 2)
    edges = (
        (a, b)
        for a, b in pairs
        if 4 * len(shingles[a] & shingles[b]) >= 3 * len(shingles[a] | shingles[b])
    )
    roots = find_connected_components(range(len(shingles)), edges)
    return [
        (n, len(shingles[n]), roots[n], roots[n] == n) for n in range(len(shingles))
    ]


def make_overlapping_signatures(num_pairs, size, overlap):
    unions = (
        np.random.default_rng(0)
        .integers(2**63, size=(num_pairs, 2 * size - overlap))
        .astype(np.uint64)
    )
    return compute_signatures(list(unions[:, :size]), 288, seed=0), compute_signatures(
        list(unions[:, -size:]), 288, seed=0
    )


def test_early_termination_does_not_change_signatures():
    elements = np.random.default_rng(0).integers(2**63, size=3000).astype(np.uint64)
    # Singleton sets never terminate early, and a union's signature is the element-wise minimum of its parts' signatures.
    singleton_signatures = compute_signatures(list(elements[:, None]), 64, seed=3)
    sizes = [1, 2, 40, 3000]
    assert np.array_equal(
        compute_signatures([elements[:n] for n in sizes], 64, seed=3),
        [singleton_signatures[:n].min(axis=0) for n in sizes],
    )


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    left, right = make_overlapping_signatures(2000, 30, 20)
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.002)
    assert estimates.var() < 0.6 * 0.5 * 0.5 / 288


@pytest.mark.parametrize("size", [7, 70, 700])
def test_pairs_at_threshold_share_an_lsh_band(size):
    left, right = make_overlapping_signatures(3000, size, size * 6 // 7)
    assert (compute_band_keys(left, 48) == compute_band_keys(right, 48)).any(
        axis=1
    ).mean() >= 0.999


@pytest.mark.parametrize("lengths", [(7, 8), (8, 9), (10, 12)])
def test_lsh_recall_does_not_degrade_for_short_texts(lengths):
    texts = [
        [b"w%dx%d" % (pair, position) for position in range(max(lengths))]
        for pair in range(30_000)
    ]
    shingle_batches = (
        [hash_shingles(b" ".join(text[:length]), 5) for text in texts]
        for length in lengths
    )
    left, right = (
        compute_band_keys(compute_signatures(batch, 288, seed=0), 48)
        for batch in shingle_batches
    )
    assert (left == right).any(axis=1).mean() >= 0.9997


@pytest.mark.parametrize("block_shingles", [1 << 17, 400])
def test_groups_match_brute_force_with_skewed_buckets_and_chains(
    spark, like_a_cluster, block_shingles
):
    rng = random.Random(0)
    base = generate_words(rng, 70)
    passage = generate_words(rng, 50)
    chain_words = generate_words(rng, 300)
    edited = [
        [*base[:n], *generate_words(rng, rng.randrange(1, 9)), *base[n + 1 :]]
        for n in rng.choices(range(70), k=120)
    ]
    shared_prefix = [
        passage + generate_words(rng, rng.randrange(5, 30)) for _ in range(80)
    ]
    chain = [chain_words[start : start + 74] for start in range(0, 220, 10)]
    below_threshold = [(words := generate_words(rng, 85))[:74], words[11:]]
    texts = [
        " ".join(words)
        for words in [
            *edited,
            *shared_prefix,
            *chain,
            *below_threshold,
            *[generate_words(rng, 20)] * 100,
        ]
    ]
    rng.shuffle(texts)
    actual = find_near_duplicate_groups(
        table(spark, enumerate(texts), DOCUMENT_SCHEMA),
        SimilarityConfig(block_shingles=block_shingles),
    )
    assert sorted(actual.collect()) == deduplicate_brute_force(texts)


def test_handles_edge_case_rows(spark):
    long_doc_words = generate_words(random.Random(0), 100_004)
    cases = [
        (1, None, 0, 1),
        (2, "", 0, 2),
        (3, " \t\n", 0, 3),
        (4, "Few  WORDS\x0bhere", 1, 4),
        (5, "few words here", 1, 4),
        (5, "few words here", 1, 4),
        (6, "few words\u00a0here", 1, 6),
        (7, "É", 1, 7),
        (8, "é", 1, 8),
        (9, "a " * 5000, 1, 9),
        (10, "a a a a a", 1, 9),
        (11, "a a a a", 1, 11),
        (12, " ".join(long_doc_words), 100_000, 12),
        (13, " ".join(long_doc_words[25_000:]), 75_000, 12),
        (14, " ".join(long_doc_words[:-25_001]), 74_999, 14),
        (None, "few words here", 1, None),
    ]
    docs = table(spark, [case[:2] for case in cases], DOCUMENT_SCHEMA)
    docs = docs.withColumns(
        dict.fromkeys(["kept", "component_id", "bucket", "leader", "row"], lit("x"))
    )
    expected = Counter(
        (n, size, root, n is not None and n == root) for n, _, size, root in cases
    )
    assert Counter(map(tuple, find_near_duplicate_groups(docs).collect())) == expected


def test_empty_input(spark):
    docs = table(spark, [], DOCUMENT_SCHEMA).withColumn("kept", lit("x"))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.count() == 0 and deduplicated.columns == docs.columns


def test_sample_document_duplicates_match_sql(spark, medium_dir):
    assert_matches_sql(
        queries.text_near_duplicates(spark, medium_dir),
        medium_dir,
        sql.TEXT_NEAR_DUPLICATES_SQL,
    )
