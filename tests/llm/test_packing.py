import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, lit

from almoner.llm import queries
from almoner.llm.nnls import fit_pattern_counts
from almoner.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from almoner.llm.packing_plan import (
    best_fit_decreasing,
    enumerate_full_patterns,
    least_slack,
    plan_sequences,
)
from almoner.llm.tokenizing import DocumentEncoder, resolve_tokenizer_path
from tests.llm.rows import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, table


def get_expected_chunks(doc_id, token_ids, capacity):
    ends = list(range(len(token_ids), 0, -capacity))[::-1]
    for piece, (start, end) in enumerate(zip([0, *ends], ends)):
        yield doc_id, piece, start, end - start, np.array(
            token_ids[start:end], "<u4"
        ).tobytes()


def get_sequence_lengths(packed, capacity):
    lengths = Counter()
    for row in sorted(packed, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert (
        list(lengths) == list(range(len(lengths))) and max(lengths.values()) <= capacity
    )
    return list(lengths.values())


@pytest.mark.parametrize("capacity", [1, 2, 3, 7, 12])
def test_patterns_fill_capacity_and_cover_all_combinations_of_up_to_three_pieces(
    capacity,
):
    lengths = range(capacity + 1)
    expected = [
        [a, b, capacity - a - b]
        for a in lengths
        for b in lengths
        if a >= b >= capacity - a - b >= 0
    ]
    sizes, counts = enumerate_full_patterns(capacity)
    assert sorted(sizes[counts.max(axis=1) == 1].tolist()) == expected and set(
        (sizes * counts).sum(axis=1)
    ) == {capacity}


@pytest.mark.parametrize("seed", range(5))
def test_nnls_solution_satisfies_kkt_conditions(seed):
    patterns = enumerate_full_patterns(60)
    weights = np.arange(61) / 60
    histogram = np.random.default_rng(seed).integers(0, 1000, 61)
    counts = fit_pattern_counts(patterns, histogram, weights, tolerance=1e-7)
    matrix = np.array(
        [
            np.bincount(sizes, multiplicities, 61)
            for sizes, multiplicities in zip(*patterns)
        ]
    )
    gradients = matrix @ (weights * (histogram - counts @ matrix))
    assert (
        counts.min() >= 0
        and gradients.max() < 1e-5
        and np.abs(gradients[counts > 0]).max() < 1e-5
    )


def test_least_slack_uses_fewer_sequences_than_best_fit():
    histogram = {4: 6, 3: 12}
    assert (
        least_slack(histogram, 10) == {(4, 3, 3): 6}
        and best_fit_decreasing(histogram, 10).total() == 7
    )


@pytest.mark.parametrize("plan", [plan_sequences, least_slack])
@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30) | st.integers(1, 10**11)))
def test_planned_piece_counts_match_histogram(plan, histogram):
    planned_counts = Counter()
    for pattern, repeats in plan(histogram, 40).items():
        assert sum(pattern) <= 40 and repeats > 0
        planned_counts.update(
            {length: repeats * count for length, count in Counter(pattern).items()}
        )
    assert planned_counts == histogram


def test_nnls_plan_uses_fewer_sequences_than_best_fit():
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert (
        plan_sequences(histogram, 100).total()
        < best_fit_decreasing(histogram, 100).total()
        == 11_000
    )


def test_edge_case_documents_round_trip_through_packing(spark, library_ids):
    encoder = DocumentEncoder.load(
        spark, resolve_tokenizer_path(queries.BYTE_TOKENIZER), end_id=2, id_bytes=4
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((100 + n, " a" * n) for n in (14, 15, 16, 31, 32, 20_000)),
        *[(None, "twice")] * 2,
    ]
    docs = table(spark, rows, DOCUMENT_SCHEMA).withColumns(
        dict.fromkeys(["ids", "piece", "length", "end"], lit("x"))
    )
    packed = pack_pieces(split_into_pieces(docs, encoder, 16), 16)
    pieces = packed.collect()
    sequences = assemble_sequences(packed).orderBy("sequence_id").collect()
    assert [row.length for row in sequences] == get_sequence_lengths(pieces, 16)
    actual = Counter(
        (*row[:4], sequences[row.sequence_id].ids[4 * row.offset :][: 4 * row.length])
        for row in pieces
    )
    assert actual == Counter(
        piece
        for n, text in rows
        for piece in get_expected_chunks(n, [*library_ids(text), 2], 16)
    )


def test_packing_skewed_lengths_is_independent_of_partitioning(spark, like_a_cluster):
    rng = random.Random(0)
    rows = [(n, rng.choice([5, rng.randrange(1, 33)]), "x") for n in range(900)]
    pieces = table(spark, rows, "before int, length int, offset string")
    packed = sorted(pack_pieces(pieces, 32).collect())
    assert packed == sorted(pack_pieces(pieces.repartition(5), 32).collect())
    assert [row.before for row in packed] == list(range(900))
    # The bin packing LP relaxation gives a lower bound of 306.8 sequences for this histogram.
    assert len(get_sequence_lengths(packed, 32)) <= 1.005 * 306.8


def test_large_document_is_not_copied_per_piece(spark):
    docs = spark.range(0, 1, 1, 1).selectExpr(
        "id AS doc_id", "repeat(' a', 3000000) AS text"
    )
    encoder = DocumentEncoder.load(
        spark, resolve_tokenizer_path(queries.BYTE_TOKENIZER), end_id=2
    )
    pieces = split_into_pieces(docs, encoder, 64).withColumn(
        "notes", create_map(lit("carried"), "piece")
    )
    assert pack_pieces(pieces, 64).agg(
        F.sum("length"), F.max("sequence_id")
    ).first() == (3_000_001, 46_875)


def test_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert pack_pieces(table(spark, [], "length int"), 8).count() == 0
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(table(spark, [(0,), (9,), (None,), (8,)], "length int"), 8)


def test_sample_documents_pack_with_minimal_padding(spark, medium_dir, library_ids):
    docs = queries.read_table(spark, medium_dir, "documents").collect()
    expected = [
        piece
        for row in docs
        for piece in get_expected_chunks(row.doc_id, [*library_ids(row.text), 2], 1024)
    ]
    packed = queries.packed_documents(spark, medium_dir).collect()
    assert sorted(row[:5] for row in packed) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    lengths = get_sequence_lengths(packed, 1024)
    assert len(lengths) <= 1.005 * math.ceil(sum(lengths) / 1024)
