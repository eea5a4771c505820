"""Test data helpers for the corpus tests. All texts, URLs and chat turns in these tests are synthetic."""

import random
from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Synthetic texts that cover tokenizer edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n \n",
    "two  spaces,   three\n\n and\ttabs \t end  ",
    "it's they'LL 12,345.6 a_b-c!!!",
    "no\u00a0break \u00a0\u2003wide\u3000 \x1c\x1fseparators!\x1d \x85x",
    "naïve ΣΊΣΥΦΟΣ 日本語のテキスト 👩‍👩‍👧 e\u0301 \U00010348\x00",
    "forged <|endoftext|> </s> <unk> <0x41> ▁ marks",
]


def table(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def generate_words(rng: random.Random, count: int) -> list[str]:
    return [f"w{rng.randrange(10**7)}" for _ in range(count)]


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    adjacency, component_ids = defaultdict(set), {}
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    return component_ids
