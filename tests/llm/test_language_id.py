import random
import re
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from almoner.llm import queries
from almoner.llm.cross_parsing import CrossParser, TextBatch
from almoner.llm.language_id import (
    LanguageSamples,
    filter_by_language_score,
    with_language,
)
from tests.llm.rows import DOCUMENT_SCHEMA, table

MODEL = LanguageSamples(
    (
        (
            "de",
            "der kleine hund schläft unter dem tisch und die katze sieht aus dem fenster",
        ),
        (
            "en",
            "the little dog sleeps under the table and the cat looks out of the window",
        ),
    )
)

HAN_CHARACTERS = [chr(0x4E00 + offset) for offset in range(20_000)]


def count_greedy_phrases(sample, text):
    sample, text = (
        re.sub("[^a-z\u4e00-\u9fff]+", " ", value.lower()).lstrip()
        for value in (sample, text)
    )
    count, phrase = 0, ""
    for character in text:
        phrase += character
        if len(phrase) == 1 or phrase not in sample:
            count, phrase = count + 1, character
    return count


@settings(deadline=None)
@given(
    st.text("abC ,", max_size=60),
    st.lists(st.text("aBcd 1", max_size=300), min_size=1, max_size=30),
)
def test_phrase_counts_match_greedy_substring_search(sample, texts):
    assert CrossParser(sample).phrases(TextBatch(texts)).tolist() == [
        count_greedy_phrases(sample, text) for text in texts
    ]


def test_phrases_span_lane_boundaries_in_periodic_and_copied_text():
    rng = random.Random(0)
    sample = "".join(rng.choices("abc ", k=1500)) + "z" * 7
    texts = [
        "z" * 5000,
        "".join(rng.choices("abcd ", k=9000)),
        sample * 3,
        "",
        "ab" * 2000,
        "z" * 777,
    ]
    assert CrossParser(sample).phrases(TextBatch(texts)).tolist() == [
        count_greedy_phrases(sample, text) for text in texts
    ]


def test_detects_language_with_large_alphabet():
    rng = random.Random(0)
    vocabulary = [
        "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(3)) for _ in range(600)
    ]
    model = LanguageSamples(
        (*MODEL.samples, ("zh", "".join(rng.choices(vocabulary, k=5000))))
    )
    languages, scores = model.predict(["".join(rng.choices(vocabulary, k=40))])
    assert languages[0] == "zh" and scores[0] > 0.5


@pytest.mark.parametrize("letters", [126, 127, 254, 255, 3000, 20_000])
def test_phrase_counts_are_exact_for_alphabets_of_any_size(letters):
    rng = random.Random(0)
    alphabet = HAN_CHARACTERS[:letters]
    sample = (
        "".join(alphabet + rng.choices(alphabet, k=4 * letters)) + HAN_CHARACTERS[0] * 7
    )
    texts = [
        "".join(rng.choices(alphabet, k=900)),
        sample[-700:] * 2,
        "",
        HAN_CHARACTERS[0] * 2000,
        "other letters",
    ]
    assert CrossParser(sample).phrases(TextBatch(texts)).tolist() == [
        count_greedy_phrases(sample, text) for text in texts
    ]


def test_rare_characters_in_large_alphabet_do_not_match_latin_text_or_noise():
    # Synthetic sample: random Han characters plus one occurrence of each Latin letter.
    rng = random.Random(0)
    sample = (
        "".join(rng.choices(HAN_CHARACTERS[:3000], k=20_000))
        + " abcdefghijklmnopqrstuvwxyzä"
    )
    model = LanguageSamples((*MODEL.samples, ("zh", sample)))
    noise = "".join(rng.choices(HAN_CHARACTERS[:3000], k=200))
    languages, scores = model.predict(
        [
            "die katze schläft unter dem fenster",
            "the cat sleeps under the window",
            noise,
        ]
    )
    assert (
        languages[:2].tolist() == ["de", "en"]
        and scores[:2].min() > 0.5
        and scores[2] < 0.01
    )


def test_detects_large_alphabet_language_despite_short_phrases():
    # Synthetic sample: words of one or two Han characters in random order, so the mean phrase length is below two.
    rng = random.Random(0)
    vocabulary = [
        "".join(rng.choices(HAN_CHARACTERS[:3000], k=size))
        for size in [1, 2, 2, 2] * 700
    ]
    sample, text = ("".join(rng.choices(vocabulary, k=size)) for size in (20_000, 300))
    assert CrossParser(sample).phrases(TextBatch([text]))[0] > len(text) / 2
    languages, scores = LanguageSamples(
        (("en", MODEL.samples[1][1] * 3), ("zh", sample))
    ).predict([text])
    assert languages[0] == "zh" and scores[0] > 0.5


def test_handles_edge_case_rows(spark):
    expected = {
        None: "und",
        "": "und",
        "12 + 3 = ²? _ \x00": "und",
        "THE CAT SLEEPS": "en",
        "die katze schläft": "de",
        "der hund " * 1000 + "the window " * 200_000: "en",
    }
    docs = table(
        spark, [(None, text) for text in [*expected, *expected]], DOCUMENT_SCHEMA
    )
    docs = docs.withColumns(dict.fromkeys(["lang_pred", "score"], lit("x")))
    actual = with_language(docs, MODEL).collect()
    assert len(actual) == 12 and {row.text: row.lang_pred for row in actual} == expected
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in actual
    )
    assert filter_by_language_score(docs, MODEL).groupBy("score").count().collect() == [
        ("x", 6)
    ]


def test_handles_ties_unknown_scripts_and_empty_model(spark):
    tied_model = LanguageSamples((("a", "same sample"), ("b", "same sample")))
    languages, scores = tied_model.predict(["same sample" * 9, "совсем другое"])
    assert languages.tolist() == ["a", "a"] and scores.tolist() == pytest.approx(
        [0.5, 0], abs=0.01
    )
    invalid_docs = table(
        spark, [(None, "text"), ("en", None), ("en", "123")], "lang string, text string"
    )
    assert (
        LanguageSamples.fit(invalid_docs)
        == LanguageSamples.fit(invalid_docs.limit(0))
        == LanguageSamples(())
    )
    assert {
        row.lang_pred
        for row in with_language(invalid_docs, LanguageSamples(())).collect()
    } == {"und"}
    assert with_language(invalid_docs.limit(0), MODEL).collect() == []


def test_held_out_accuracy_on_sample_documents(spark, medium_dir):
    docs = queries.read_table(spark, medium_dir, "documents")
    actual = (
        queries.document_languages(spark, medium_dir).join(docs, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in actual
    )
    assert np.mean([row.lang_pred == row.lang for row in actual if row.held_out]) > 0.98


def test_model_has_bounded_size_and_ignores_held_out_rows_duplicates_and_order(
    spark, medium_dir
):
    docs = queries.read_table(spark, medium_dir, "documents")
    mislabelled = docs.withColumn(
        "lang", expr("if(crc32(string(doc_id)) % 5 = 0, 'xx', lang)")
    )
    model = queries.fit_language_samples(docs)
    assert model == queries.fit_language_samples(mislabelled.union(docs).repartition(3))
    assert all(len(sample) <= 128 * 513 for _, sample in model.samples)
