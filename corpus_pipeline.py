"""Turn raw documents into training sequences: language identification, near-deduplication, source mixing and packing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession

from almoner.llm.language_id import filter_by_language_score
from almoner.llm.near_duplicates import drop_near_duplicates
from almoner.llm.queries import (
    fit_language_samples,
    build_packing_manifest,
    read_table,
    build_training_mix,
)
from almoner.llm.steps import job_steps, materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters, or for which no trained language has a probability above 0.5.

    If there are no labeled documents to train on, no language can be identified and all documents are dropped.
    """
    return filter_by_language_score(docs, fit_language_samples(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the documents to match the training mix. Each appears zero, one or two times."""
    return build_training_mix(docs).documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each document occurrence, with its position in a packed sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_to_weights),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents`` in ``sf_dir``, materializing each result as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    *document_stages, (_, final_stage) = STAGES
    with job_steps(spark, "corpus-pipeline") as steps:
        for _, stage in document_stages:
            docs = steps.save(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
