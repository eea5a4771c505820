"""Pack documents into training sequences with little padding, splitting only those that exceed the sequence length.

``split_into_pieces`` tokenizes, ``pack_pieces`` assigns each piece a sequence and offset, and ``assemble_sequences``
concatenates the token ids. Packing is global across the corpus, but only the length histogram is collected to the driver.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    struct,
    when,
    xxhash64,
)

from almoner.llm.ordering import with_group_running_totals
from almoner.llm.packing_plan import MAX_CAPACITY, Pattern, plan_sequences
from almoner.llm.steps import materialize
from almoner.llm.tasks import to_utf8_bytes
from almoner.llm.tokenizing import DocumentEncoder
from almoner.sources.tables import to_ddl, create_literal_df

_PIECE_COLUMNS = {
    "piece": "int",
    "start": "bigint",
    "length": "bigint",
    "ids": "binary",
}
_RUN_COLUMNS = dict.fromkeys(
    ("length", "first_rank", "end_rank", "first_sequence", "first_offset", "each"),
    "bigint",
)


def split_into_pieces(
    docs_df: DataFrame, encoder: DocumentEncoder, capacity: int = 1024
) -> DataFrame:
    """Tokenize ``docs_df`` (``doc_id, text``) into ``(doc_id, piece, start, length, ids)`` rows that fit a sequence.

    A document longer than ``capacity`` is split so that all pieces but the first are full. ``start`` is the piece's
    token offset in the document. Null or empty text yields one piece containing only the end token. Duplicate rows and
    null document ids are processed normally. Other columns are ignored, and empty input yields empty output.
    """
    id_bytes = encoder.id_bytes

    def split_document(row_index: int, ids: bytes) -> Iterator[tuple]:
        ends = range(len(ids) // id_bytes, 0, -capacity)[::-1]
        for piece_index, (start, end) in enumerate(pairwise([0, *ends])):
            yield row_index, piece_index, start, end - start, ids[
                start * id_bytes : end * id_bytes
            ]

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for encoded_docs in encoder.encode(batch["text"]):
                row_indices, piece_indices, *other_cols = zip(
                    *(
                        piece
                        for doc in enumerate(encoded_docs, row_offset)
                        for piece in split_document(*doc)
                    )
                )
                columns = [
                    batch["doc_id"].take(row_indices),
                    pa.array(piece_indices, pa.int32()),
                    *map(pa.array, other_cols),
                ]
                yield pa.record_batch(columns, ["doc_id", *_PIECE_COLUMNS])
                row_offset += len(encoded_docs)

    schema = to_ddl({"doc_id": dict(docs_df.dtypes)["doc_id"], **_PIECE_COLUMNS})
    return docs_df.select("doc_id", to_utf8_bytes("text").alias("text")).mapInArrow(
        split_batches, schema
    )


def pack_pieces(
    pieces_df: DataFrame, capacity: int = 1024, *, seed: int = 0
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    Each row needs a ``length`` from 1 to ``capacity``; any other value, including null, raises ``ValueError``. Other
    columns pass through, but an existing ``sequence_id`` or ``offset`` is replaced. Pieces of equal length are ranked
    by row hash and fill that length's slots in order, so duplicate rows get separate slots and the result does not
    depend on partitioning. Empty input yields empty output.
    """
    if not 1 <= capacity <= MAX_CAPACITY:
        raise ValueError(f"capacity must be from 1 to {MAX_CAPACITY}")
    length = (
        when(col("length").between(1, capacity), col("length"))
        .otherwise(0)
        .cast("long")
    )
    pieces_df = pieces_df.drop("sequence_id", "offset")
    materialized_df = materialize(
        pieces_df.select(struct("*").alias("piece"), length.alias("length"))
    )
    histogram = dict(materialized_df.groupBy("length").count().collect())
    if 0 in histogram:
        raise ValueError(
            f"{histogram[0]} pieces do not have a length from 1 to {capacity}"
        )
    sortable_cols = [
        col("piece")[name]
        for name, dtype in pieces_df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    shuffle_key = xxhash64(lit(seed), *sortable_cols)
    ranked_df = with_group_running_totals(
        materialized_df,
        ["length"],
        shuffle_key=shuffle_key,
        ties=sortable_cols,
        amount=lit(1),
    )
    # Safe to broadcast: the number of rank ranges is at most a small multiple of the capacity, regardless of input size.
    rank_ranges_df = create_literal_df(
        pieces_df.sparkSession,
        _iter_rank_ranges(plan_sequences(histogram, capacity)),
        _RUN_COLUMNS,
    )
    assigned_df = ranked_df.join(broadcast(rank_ranges_df), "length").where(
        "first_rank <= before AND before < end_rank"
    )
    return assigned_df.selectExpr(
        "piece.*",
        "first_sequence + (before - first_rank) div each AS sequence_id",
        "first_offset + (before - first_rank) % each * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate pieces into ``(sequence_id, length, ids, doc_ids, offsets)``, keeping boundaries for attention masks."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    grouped_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), pieces.alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    boundary_cols = col("pieces.doc_id").alias("doc_ids"), col("pieces.offset").alias(
        "offsets"
    )
    return grouped_df.select("sequence_id", "length", ids.alias("ids"), *boundary_cols)


def _iter_rank_ranges(plan: Mapping[Pattern, int]) -> Iterator[tuple[int, ...]]:
    """Yield the range of piece ranks assigned to each length of each pattern, as a ``_RUN_COLUMNS`` row."""
    next_rank, first_sequence = Counter(), 0
    for pattern, num_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, per_sequence in Counter(pattern).items():
            yield length, next_rank[length], next_rank[
                length
            ] + per_sequence * num_sequences, first_sequence, offset, per_sequence
            next_rank[length] += per_sequence * num_sequences
            offset += per_sequence * length
        first_sequence += num_sequences
