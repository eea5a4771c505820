"""The corpus operators with production settings, as functions of ``(spark, data_dir)`` over Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from almoner.llm import chat_template
from almoner.llm.embedding_dedup import find_embedding_duplicates
from almoner.llm.language_id import LanguageSamples, with_language
from almoner.llm.mixing import Mix, mix_sources, cycle_weights
from almoner.llm.near_duplicates import find_near_duplicate_groups
from almoner.llm.nearest import find_nearest_neighbours
from almoner.llm.packing import split_into_pieces, pack_pieces
from almoner.llm.reply_trees import build_reply_chains, format_reply_trees
from almoner.llm.token_counts import with_token_counts
from almoner.llm.token_shards import write_token_shards
from almoner.llm.tokenizing import DocumentEncoder, resolve_tokenizer_path
from almoner.llm.url_filter import ALLOW, BLOCK, apply_url_rules, build_rule_table
from almoner.sources.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
END_OF_TEXT_ID = 50256

PACKED_LENGTH = 1024
PACKED_END_ID = 2

QUERY_ID_STRIDE = 50
FOLDS = 5

URL_RULES = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return build_training_mix(read_table(spark, data_dir, "documents")).taken()


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count and duplicate group at a cosine similarity of at least 0.9."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"), 0.9)


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled binary shards to a new scratch directory and return the sequence manifest."""
    output_dir = new_scratch_path(spark, "token-shards")
    encoder = DocumentEncoder.load(
        spark, resolve_tokenizer_path(BYTE_TOKENIZER), END_OF_TEXT_ID
    )
    return write_token_shards(
        read_table(spark, data_dir, "documents"),
        output_dir,
        encoder,
        shard_sequences=4096,
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document, using the SentencePiece vocabulary as a unigram model."""
    counts_df = with_token_counts(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(PIECE_TOKENIZER),
    )
    return counts_df.select("doc_id", "n_tokens")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained with one of five folds held out."""
    docs_df = read_table(spark, data_dir, "documents")
    predictions_df = with_language(docs_df, fit_language_samples(docs_df))
    return predictions_df.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each vector whose id is divisible by 50."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors_df, vectors_df.where(col("vec_id") % QUERY_ID_STRIDE == 0), 5
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the rule matching its URL, falling back to its aliases."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), build_rule_table(spark, URL_RULES)
    )


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's sequence and offset."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_training_mix(docs_df: DataFrame) -> Mix:
    """Build a mix 1.5 times the corpus size, with source weights cycling through 3, 1, 2 and at most two epochs each."""
    return mix_sources(docs_df, cycle_weights(3, 1, 2), budget=1.5, max_epochs=2)


def fit_language_samples(docs_df: DataFrame) -> LanguageSamples:
    return LanguageSamples.fit(docs_df.where(~_is_held_out()))


def build_packing_manifest(docs_df: DataFrame) -> DataFrame:
    """Return the packed pieces of ``docs_df``, replacing each piece's 32-bit token ids with their checksum."""
    encoder = DocumentEncoder.load(
        docs_df.sparkSession,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        PACKED_END_ID,
        id_bytes=4,
    )
    pieces_df = split_into_pieces(docs_df, encoder, PACKED_LENGTH)
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), PACKED_LENGTH
    )


def chat_round_trip(turns_df: DataFrame) -> DataFrame:
    """Format a ``conv_id, turn, role, text`` log, parse it back, and return counts and hashes per conversation."""
    formatted = col("formatted")
    parsed_df = format_reply_trees(build_reply_chains(turns_df)).select(
        col("tree_id").alias("conv_id"),
        chat_template.parse_turns(formatted).alias("turns"),
        chat_template.extract_loss_text(formatted, col("loss_spans")).alias(
            "loss_text"
        ),
        length(formatted).cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0
