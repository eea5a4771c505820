import json
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from almoner.llm import queries
from almoner.llm.feistel import FeistelPermutation
from almoner.llm.queries import BYTE_TOKENIZER, END_OF_TEXT_ID
from almoner.llm.token_shards import (
    iter_sequences,
    read_layout,
    read_token_shards,
    write_token_shards,
)
from almoner.llm.tokenizing import DocumentEncoder, text_encoder, resolve_tokenizer_path
from tests.llm.rows import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, table


@pytest.fixture(scope="module")
def encoder(spark):
    return DocumentEncoder.load(
        spark, resolve_tokenizer_path(BYTE_TOKENIZER), END_OF_TEXT_ID
    )


@pytest.fixture(scope="module")
def encode():
    return text_encoder(Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text())


@settings(deadline=None, max_examples=500, derandomize=True)
@given(
    st.lists(
        st.text("".join(EDGE_CASE_TEXTS[1:])) | st.text(" \n\xa0aé1'!s"), min_size=1
    )
)
@example(["a" * 50_000 + " " * 50_000 + "b"])
def test_token_ids_match_tokenizers_library(encode, library_ids, texts):
    assert [ids.tolist() for ids in encode(texts)] == list(map(library_ids, texts))


def test_other_tokenizer_types_fall_back_to_tokenizers_library():
    tokenizer_json = Path(resolve_tokenizer_path("word_bpe_49k.json")).read_text()
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode(EDGE_CASE_TEXTS[5], add_special_tokens=False)
        .ids
    )
    assert text_encoder(tokenizer_json)([EDGE_CASE_TEXTS[5]])[0].tolist() == expected


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, key=5)
    slots = permutation.apply(np.arange(size))
    assert sorted(slots) == list(range(size)) == permutation.invert(slots).tolist()


def test_permutation_is_uncorrelated_and_key_dependent():
    indices = np.arange(5000)
    slots_a, slots_b = (FeistelPermutation(5000, key).apply(indices) for key in (0, 1))
    assert (
        np.abs(
            np.corrcoef([indices, slots_a, slots_b, np.roll(slots_a, 1)]) - np.eye(4)
        ).max()
        < 0.05
    )
    large_permutation = FeistelPermutation(3 * 10**12, key=0)
    assert (large_permutation.invert(large_permutation.apply(indices)) == indices).all()


def test_documents_round_trip_through_shards(
    spark, encoder, library_ids, tmp_path, like_a_cluster
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "long text " * 2000),
        (21, "twice"),
        (21, "twice"),
        (None, "no id"),
    ]
    docs = table(spark, rows, DOCUMENT_SCHEMA).withColumns(
        dict.fromkeys(["ids", "slot", "before", "length"], lit("x"))
    )
    output_dir = tmp_path / "the shards"
    rerun_dir = tmp_path / "again"
    options = {"sequence_length": 32, "shard_sequences": 25, "key": 7}
    index = (
        write_token_shards(docs, str(output_dir), encoder, waves=3, **options)
        .orderBy("slot")
        .collect()
    )
    layout = read_layout(str(output_dir))
    sequences = np.array(list(iter_sequences(str(output_dir))))

    assert (
        [row.slot for row in index]
        == list(range(layout.sequences))
        != [row.sequence for row in index]
    )
    stream = sequences[layout.order.apply(np.arange(layout.sequences))].ravel()[
        : sum(row.n_tokens for row in index)
    ]
    documents = np.split(stream, np.flatnonzero(stream == END_OF_TEXT_ID)[:-1] + 1)
    assert Counter(tuple(ids[:-1]) for ids in documents) == Counter(
        tuple(library_ids(text)) for _, text in rows
    )
    assert {doc_id for row in index for doc_id in row.doc_ids} == dict(rows).keys()
    for row in index:
        stored_bytes = (output_dir / f"shard-{row.shard:06d}.bin").read_bytes()[
            row.byte_offset :
        ][: layout.stride]
        assert (
            zlib.crc32(stored_bytes) == row.crc32
            and stored_bytes == sequences[row.slot].tobytes()
        )

    assert np.array_equal(
        list(iter_sequences(str(output_dir), from_slot=60)), sequences[60:]
    )
    resumed = read_token_shards(spark, str(output_dir), from_slot=60).collect()
    assert dict(resumed) == {
        slot: sequences[slot].tobytes() for slot in range(60, layout.sequences)
    }

    write_token_shards(docs.repartition(3), str(rerun_dir), encoder, waves=1, **options)
    assert all(
        shard.read_bytes() == (rerun_dir / shard.name).read_bytes()
        for shard in output_dir.glob("*.bin")
    )
    with pytest.raises(FileExistsError):
        write_token_shards(docs, str(output_dir), encoder)

    # Deliberately truncate a shard to trigger the size check.
    (rerun_dir / "shard-000000.bin").write_bytes(b"\0\0")
    with pytest.raises(OSError, match="size"):
        next(iter_sequences(str(rerun_dir)))


def test_large_document_is_not_copied_per_sequence(spark, encoder, tmp_path):
    docs = spark.range(0, 1, 1, 1).selectExpr(
        "id AS doc_id", "repeat(' a', 3000000) AS text"
    )
    index = write_token_shards(docs, str(tmp_path), encoder, sequence_length=64)
    assert index.agg(F.sum("n_tokens")).first()[0] == 3_000_001


def test_empty_input(spark, encoder, tmp_path):
    assert (
        write_token_shards(
            table(spark, [], DOCUMENT_SCHEMA), str(tmp_path), encoder
        ).count()
        == 0
    )
    assert json.loads((tmp_path / "manifest.json").read_text())["tokens"] == 0
    assert list(iter_sequences(str(tmp_path))) == []


def test_writes_all_sample_documents(spark, small_dir, library_ids):
    texts = dict(
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    tokens_written = Counter()
    for row in queries.training_shards(spark, small_dir).collect():
        tokens_written.update(
            dict(
                zip(row.doc_ids, np.diff([*row.doc_offsets, row.n_tokens]), strict=True)
            )
        )
    assert tokens_written == {
        doc_id: len(library_ids(text)) + 1 for doc_id, text in texts.items()
    }
