from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from almoner.llm.queries import BYTE_TOKENIZER
from almoner.llm.tokenizing import resolve_tokenizer_path


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes text to reference token ids using the ``tokenizers`` library directly."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def without_python_tasks(spark, monkeypatch, capsys) -> Iterator[None]:
    """Fail the test if the plan of any DataFrame it writes runs Python on the executors or contains a cross join."""
    df_class = type(spark.range(0))
    original_write = df_class.write

    def write_with_explain(df: DataFrame):
        df.explain()
        return original_write.fget(df)

    monkeypatch.setattr(df_class, "write", property(write_with_explain))
    yield
    plans = capsys.readouterr().out
    assert "Physical Plan" in plans
    assert not [
        node
        for node in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
        if node in plans
    ]
