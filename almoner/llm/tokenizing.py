"""Encode text as token ids using a Hugging Face ``tokenizers`` file."""

import json
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from almoner.llm.byte_level import ByteLevelEncoder
from almoner.llm.tasks import ship_package, iter_text_slices, to_utf8_bytes

# Larger batches contain a higher proportion of duplicate words.
_ENCODE_BATCH_BYTES = 4 << 20


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("Give the tokenizers' folder, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


@dataclass(frozen=True)
class DocumentEncoder:
    """Encodes text as token ids followed by ``end_id``, each a little-endian unsigned integer of ``id_bytes`` bytes.

    Special token strings are encoded as ordinary text, so documents cannot inject special tokens. Invalid UTF-8 is
    decoded as U+FFFD.
    """

    definition: Broadcast
    end_id: int
    id_bytes: int

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, end_id: int, id_bytes: int | None = None
    ) -> "DocumentEncoder":
        """Load and broadcast a tokenizer JSON file, which only needs to be accessible from the driver.

        ``id_bytes`` defaults to the smallest supported width that fits every id.
        """
        definition = Path(path).read_text(encoding="utf-8")
        min_id_bytes = (
            2
            if max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
            < 1 << 16
            else 4
        )
        if end_id < 0 or id_bytes not in (None, min_id_bytes, 4):
            raise ValueError(
                f"end_id must not be negative, and id_bytes must be 2 or 4, and at least {min_id_bytes}"
            )
        ship_package(spark)
        return cls(
            spark.sparkContext.broadcast(definition), end_id, id_bytes or min_id_bytes
        )

    def encode(self, texts: pa.Array) -> Iterator[list[bytes]]:
        """Encode a batch of ``to_utf8_bytes`` values on an executor, yielding one list per chunk of texts."""
        encode = text_encoder(self.definition.value)
        end_bytes = self.end_id.to_bytes(self.id_bytes, "little")
        for chunk in iter_text_slices(texts, _ENCODE_BATCH_BYTES):
            ids_per_text = encode([text.decode(errors="replace") for text in chunk])
            yield [
                ids.astype(f"<u{self.id_bytes}").tobytes() + end_bytes
                for ids in ids_per_text
            ]

    def ids(self, text_column: str) -> Column:
        """Return the token ids of ``text_column`` as a binary column. Null text is treated as empty."""

        @arrow_udf("binary")
        def token_ids(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(list(map(pa.array, self.encode(texts))))

        # Mark the UDF nondeterministic so Spark does not copy it into a filter and encode every text twice.
        return token_ids.asNondeterministic()(to_utf8_bytes(text_column))


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> Callable[[Sequence[str]], list[np.ndarray]]:
    """Return a function that encodes texts as token ids using the given JSON tokenizer definition."""
    if byte_level_encoder := ByteLevelEncoder.if_equivalent(json.loads(definition)):
        return byte_level_encoder.encode
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        np.array(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts
    ]
