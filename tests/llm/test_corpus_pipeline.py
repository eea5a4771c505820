import random
from collections import Counter

from pyspark.sql.functions import desc, lit

import corpus_pipeline
from almoner.llm import queries
from almoner.llm.steps import materialize
from tests.llm.rows import table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_processes_previous_stage_output(spark, small_dir, library_ids):
    sample_docs = queries.read_table(spark, small_dir, "documents")
    longest = sample_docs.orderBy(desc("n_chars"), "doc_id").first()
    # Synthetic documents that match no trained language, plus an exact and a near-duplicate of a sample document.
    noise = "".join(random.Random(0).choices("qxzkvjw ", k=400))
    rejected = {
        -1: None,
        -2: "",
        -3: "12 34 ?!",
        -4: "совсем другой алфавит " * 9,
        -5: noise,
    }
    duplicates = {10_001: longest.text, 10_002: longest.text + " and the end"}
    extra_docs = table(
        spark,
        [
            (doc_id, text, None, None, None)
            for doc_id, text in (rejected | duplicates).items()
        ],
        DOCUMENT_SCHEMA,
    )
    results = [
        sample_docs.union(extra_docs).withColumns(
            dict.fromkeys(["score", "kept", "size", "ids"], lit("x"))
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], small_dir)))

    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    raw, identified, deduplicated, mixed = (
        Counter(result.collect()) for result in results[:-1]
    )
    assert mixed.keys() <= deduplicated.keys() <= identified.keys() <= raw.keys()
    assert {row.doc_id for row in raw - identified} >= rejected.keys() and len(
        identified
    ) > 0.95 * len(raw)
    assert {row.doc_id for row in identified - deduplicated} >= duplicates.keys()
    assert longest.doc_id in {row.doc_id for row in deduplicated}
    assert len({row.text for row in deduplicated}) == len(deduplicated) and set(
        mixed.values()
    ) == {1, 2}
    expected_token_counts = {
        row.doc_id: count * (len(library_ids(row.text)) + 1)
        for row, count in mixed.items()
    }
    assert (
        dict(results[-1].groupBy("doc_id").sum("length").collect())
        == expected_token_counts
    )


def test_empty_input_returns_empty_manifest(spark, tmp_path):
    table(spark, [], DOCUMENT_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.count() == 0
    assert packed.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
