from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from almoner.llm import queries
from almoner.llm.token_counts import UnigramCounter, get_piece_scores, with_token_counts
from almoner.llm.tokenizing import resolve_tokenizer_path
from tests.llm.rows import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, table

# Protocol buffers merge repeated fields, so appending ``trainer_spec { model_type: UNIGRAM }`` changes a model's type.
UNIGRAM_MODEL_TYPE_BYTES = b"\x12\x02\x18\x01"


def make_reference_token_counter(scores, byte_fallback):
    min_score = min(scores.values())
    pieces = [
        ("<unk>", min_score),
        *scores.items(),
        *((f"<0x{byte:02X}>", min_score) for byte in range(256)),
    ]
    model = Unigram(pieces, 0, byte_fallback)
    return lambda text: len(model.tokenize(text))


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path(queries.PIECE_TOKENIZER)


@settings(deadline=None, max_examples=600)
@given(
    scores=st.dictionaries(
        st.text("abé▁", min_size=1, max_size=3),
        st.integers(-4, -1).map(float),
        min_size=1,
    ),
    text=st.text("abé▁?", max_size=30),
    byte_fallback=st.booleans(),
)
def test_counts_match_tokenizers_library_for_ties_and_unknown_characters(
    scores, text, byte_fallback
):
    assert UnigramCounter(scores, byte_fallback).count(
        text
    ) == make_reference_token_counter(scores, byte_fallback)(text)


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces():
    scores = {"a": -1.0, "b": -1.0, "cd": -1.0, "abc": -2.0, "d": -1.0, "c": -9.0}
    assert (
        UnigramCounter(scores, False).count("abcd")
        == 3
        == make_reference_token_counter(scores, False)("abcd")
    )


def test_edge_case_counts_match_tokenizers_and_sentencepiece(spark, model_path):
    unigram = SentencePieceProcessor(
        model_proto=Path(model_path).read_bytes() + UNIGRAM_MODEL_TYPE_BYTES
    )
    count_tokens = make_reference_token_counter(
        get_piece_scores(unigram), byte_fallback=True
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "twice"),
        (None, "twice"),
        (20, "the " * 50_000),
        (21, "in" * 50_000),
    ]
    actual = with_token_counts(
        table(spark, rows, DOCUMENT_SCHEMA).withColumn("n_tokens", lit("x")), model_path
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (*row, count_tokens(unigram.normalize(row[1] or ""))) for row in rows
    )
    assert all(
        row.n_tokens == len(unigram.encode(row.text or ""))
        for row in actual
        if row.text in EDGE_CASE_TEXTS
    )


def test_handles_invalid_utf8_and_empty_input(spark, model_path):
    # The first text is deliberately invalid UTF-8.
    texts = spark.sql("SELECT explode(array(string(X'61FF62'), 'a\ufffdb')) AS text")
    assert (
        with_token_counts(texts, model_path).select("n_tokens").distinct().count() == 1
    )
    assert (
        with_token_counts(table(spark, [], DOCUMENT_SCHEMA), model_path).collect() == []
    )


def test_sample_document_counts_match_tokenizers_library(spark, medium_dir, model_path):
    model = SentencePieceProcessor(model_file=model_path)
    count_tokens = make_reference_token_counter(
        get_piece_scores(model), byte_fallback=True
    )
    docs = queries.read_table(spark, medium_dir, "documents").collect()
    expected = {row.doc_id: count_tokens(model.normalize(row.text)) for row in docs}
    assert dict(queries.unigram_token_counts(spark, medium_dir).collect()) == expected
