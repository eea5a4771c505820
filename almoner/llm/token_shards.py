"""Store token ids in training order as binary shards that support sequential reads and resuming from any sequence.

Documents are shuffled, concatenated and split into fixed-length sequences. A keyed Feistel permutation assigns each
sequence a slot (its position in the training order), and each range of slots is written to one file of raw
little-endian ids. The output folder contains:

- ``shard-000000.bin``, etc.: ``shard_sequences`` slots of ``stride`` bytes each. The last shard may be smaller.
- ``index/``: a Parquet table with one row per sequence, including its checksum and source documents.
- ``manifest.json``: the ``ShardLayout``. It is written last, so it also serves as a completion marker.
"""

import json
import os
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from almoner.llm.feistel import FeistelPermutation
from almoner.llm.ordering import with_running_total
from almoner.llm.steps import job_steps, materialize
from almoner.llm.tasks import concat_ranges, ship_package
from almoner.llm.tokenizing import DocumentEncoder
from almoner.sources.files import FileSystemClient

_MANIFEST = "manifest.json"
_READ_BYTES = 4 << 20


@dataclass(frozen=True)
class ShardLayout:
    """Metadata that a reader needs to locate any sequence in the shards."""

    tokens: int
    sequence_length: int
    shard_sequences: int
    id_bytes: int
    end_id: int
    key: int

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        return self.sequence_length * self.id_bytes

    @property
    def order(self) -> FeistelPermutation:
        """The permutation that maps a sequence's index in the token stream to its slot."""
        return FeistelPermutation(self.sequences, self.key)


def write_token_shards(
    docs: DataFrame,
    folder: str,
    encoder: DocumentEncoder,
    *,
    sequence_length: int = 2048,
    shard_sequences: int = 32_768,
    key: int = 0,
    waves: int = 4,
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id, text``), write the shards to ``folder`` and return the index.

    ``folder`` must be new or empty, and accessible from all executors.

    The index contains ``slot, sequence, shard, byte_offset, n_tokens, crc32``, plus the ``doc_ids`` in each sequence
    and the ``doc_offsets`` where they start or continue. The same rows and ``key`` produce byte-identical shards on any
    cluster. Shards are written in up to ``waves`` passes, so shuffle files hold only one pass's share of the ids at a
    time. Each shard is renamed to its final path only once complete, so task retries are safe.

    A null or empty text produces only the end id, and long texts span multiple sequences. The last sequence in the
    stream is padded with end ids, which are excluded from ``n_tokens``. Duplicate rows and rows with a null id are all
    written. Other columns are ignored. Empty input produces a manifest and no shards.
    """
    if min(sequence_length, shard_sequences, waves) < 1:
        raise ValueError("sequence_length, shard_sequences and waves must be positive")
    spark = docs.sparkSession
    fs_client = FileSystemClient(spark, folder)
    folder = fs_client.qualified(folder)
    if fs_client.matching(f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty")
    index_schema = StructType.fromDDL(
        "slot bigint, sequence bigint, shard bigint, byte_offset bigint, n_tokens int, crc32 bigint, "
        f"doc_ids array<{dict(docs.dtypes)['doc_id']}>, doc_offsets array<int>"
    )
    with job_steps(spark, "token-shards") as steps:
        encoded_docs = docs.select("doc_id", encoder.ids("text").alias("ids"))
        stream = with_running_total(
            encoded_docs.withColumn(
                "length", expr(f"length(ids) div {encoder.id_bytes}")
            ),
            steps,
            shuffle_key=xxhash64(lit(key), "doc_id", "ids"),
            ties=["doc_id", "ids"],
            amount=col("length"),
        )
        total_tokens = stream.agg(F.sum("length")).first()[0] or 0
        layout = ShardLayout(
            total_tokens,
            sequence_length,
            shard_sequences,
            encoder.id_bytes,
            encoder.end_id,
            key,
        )
        shards_per_wave = max(1, -(-layout.shards // waves))
        for first_shard in range(0, max(1, layout.shards), shards_per_wave):
            shards = range(first_shard, first_shard + shards_per_wave)
            index = _write_shards(
                _split_into_fragments(stream, shards, layout),
                shards,
                folder,
                layout,
                index_schema,
            )
            materialize(index, f"{folder}/index/from-{first_shard:06d}")
    fs_client.create_text(f"{folder}/{_MANIFEST}", json.dumps(asdict(layout), indent=2))
    return spark.read.schema(index_schema).parquet(
        f"{folder}/index", recursiveFileLookup=True
    )


def read_layout(folder: str) -> ShardLayout:
    filesystem, path = _resolve_file_system(folder)
    with filesystem.open_input_stream(f"{path}/{_MANIFEST}") as manifest:
        return ShardLayout(**json.loads(manifest.read()))


def iter_sequences(folder: str, from_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order without using Spark. Resuming at ``from_slot`` takes a single seek."""
    layout = read_layout(folder)
    for shard in range(from_slot // layout.shard_sequences, layout.shards):
        for _, sequences in _read_shard(folder, layout, shard, from_slot):
            yield from sequences


def read_token_shards(
    spark: SparkSession, folder: str, from_slot: int = 0
) -> DataFrame:
    """Return ``(slot, ids)`` for each sequence from ``from_slot`` onward, with ids in their stored binary format."""
    ship_package(spark)
    folder = FileSystemClient(spark, folder).qualified(folder)
    layout = read_layout(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for slot, sequences in _read_shard(folder, layout, shard, from_slot):
                yield pa.record_batch(
                    {
                        "slot": slot + np.arange(len(sequences)),
                        "ids": list(map(bytes, sequences)),
                    }
                )

    return spark.range(from_slot // layout.shard_sequences, layout.shards).mapInArrow(
        read_partition, "slot bigint, ids binary"
    )


def _split_into_fragments(
    stream: DataFrame, shards: range, layout: ShardLayout
) -> DataFrame:
    """Split documents at sequence boundaries and keep the fragments whose slot belongs to one of ``shards``."""
    seq_len = layout.sequence_length
    id_bytes = layout.id_bytes

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_starts = batch["before"].to_numpy()
            doc_lengths = batch["length"].to_numpy()
            first_seq = doc_starts // seq_len
            end_seq = (doc_starts + doc_lengths - 1) // seq_len + 1
            rows, seq_ids = np.repeat(
                np.arange(len(batch)), end_seq - first_seq
            ), concat_ranges(first_seq, end_seq)
            slots = layout.order.apply(seq_ids)
            mask = (shards.start <= slots // layout.shard_sequences) & (
                slots // layout.shard_sequences < shards.stop
            )
            rows, seq_ids, slots = rows[mask], seq_ids[mask], slots[mask]
            # Start offset of each sequence, relative to the start of the document.
            starts, ids = seq_ids * seq_len - doc_starts[rows], batch["ids"]
            fragments = [
                bytes(
                    memoryview(ids[row].as_buffer())[
                        max(start, 0) * id_bytes : (start + seq_len) * id_bytes
                    ]
                )
                for row, start in zip(rows.tolist(), starts.tolist())
            ]
            columns = [
                batch["doc_id"].take(rows),
                slots,
                seq_ids,
                (-starts).clip(0),
                pa.array(fragments, pa.binary()),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "slot", "sequence", "offset", "ids"]
            )

    schema = f"doc_id {dict(stream.dtypes)['doc_id']}, slot bigint, sequence bigint, offset bigint, ids binary"
    return stream.mapInArrow(split_documents, schema)


def _write_shards(
    fragments: DataFrame,
    shards: range,
    folder: str,
    layout: ShardLayout,
    schema: StructType,
) -> DataFrame:
    """Stream sorted fragments to the shard files, using one task per shard, and return their index rows."""
    arrow_schema = to_arrow_schema(schema)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard, shard_fragments in groupby(
            rows, lambda row: row["slot"] // layout.shard_sequences
        ):
            yield pa.RecordBatch.from_pylist(
                _write_shard(folder, layout, shard, shard_fragments), arrow_schema
            )

    partition_id = (expr(f"slot div {layout.shard_sequences}") - shards.start).cast(
        "int"
    )
    partitioned = fragments.repartitionById(len(shards), partition_id)
    return partitioned.sortWithinPartitions("slot", "offset").mapInArrow(
        write_partition, schema
    )


def _write_shard(
    folder: str, layout: ShardLayout, shard: int, fragments: Iterator[dict]
) -> list[dict]:
    filesystem, path = _resolve_file_system(folder)
    filesystem.create_dir(path)
    temp_path = f"{path}/_draft-{uuid4().hex}"
    index_rows = []
    padding = layout.end_id.to_bytes(layout.id_bytes, "little") * layout.sequence_length
    with filesystem.open_output_stream(temp_path, buffer_size=_READ_BYTES) as file:
        for slot, group in groupby(fragments, itemgetter("slot")):
            slot_fragments = list(group)
            ids = b"".join(fragment["ids"] for fragment in slot_fragments)
            record = ids + padding[len(ids) :]
            file.write(record)
            index_rows.append(
                {
                    "slot": slot,
                    "sequence": slot_fragments[0]["sequence"],
                    "shard": shard,
                    "byte_offset": len(index_rows) * layout.stride,
                    "n_tokens": len(ids) // layout.id_bytes,
                    "crc32": zlib.crc32(record),
                    "doc_ids": [fragment["doc_id"] for fragment in slot_fragments],
                    "doc_offsets": [fragment["offset"] for fragment in slot_fragments],
                }
            )
    filesystem.move(temp_path, _shard_path(path, shard))
    return index_rows


def _read_shard(
    folder: str, layout: ShardLayout, shard: int, from_slot: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Read a shard in batches, yielding each batch's starting slot and its sequences."""
    filesystem, path = _resolve_file_system(folder)
    first_slot = shard * layout.shard_sequences
    end = min(first_slot + layout.shard_sequences, layout.sequences)
    batch_size = max(1, _READ_BYTES // layout.stride)
    with filesystem.open_input_file(_shard_path(path, shard)) as file:
        if file.size() != (end - first_slot) * layout.stride:
            raise OSError(
                f"{_shard_path(folder, shard)} does not have the size that the manifest gives"
            )
        for slot in range(max(first_slot, from_slot), end, batch_size):
            content = file.read_at(
                min(batch_size, end - slot) * layout.stride,
                (slot - first_slot) * layout.stride,
            )
            yield slot, np.frombuffer(content, f"<u{layout.id_bytes}").reshape(
                -1, layout.sequence_length
            )


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:06d}.bin"


def _resolve_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path or URI to a PyArrow file system and path."""
    if folder.startswith("file:") or "://" not in folder:
        return fs.LocalFileSystem(), os.path.abspath(folder.removeprefix("file:"))
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
