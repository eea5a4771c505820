"""Shared scratch storage for intermediate results, so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from almoner.sources.files import FileSystemClient


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root: ``spark.checkpoint.dir``, falling back to the SparkContext's checkpoint directory.

    Only a local-mode session may leave both unset, in which case a temporary folder is used. Also sets the context's
    checkpoint directory if it has none.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="almoner-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{label}-{uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new scratch path and delete it on exit."""
    folder = new_scratch_path(spark, label)
    try:
        yield folder
    finally:
        FileSystemClient(spark, folder).remove_folder(folder)


def materialize(
    df: DataFrame, folder: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to Parquet and read it back, truncating its lineage."""
    spark = df.sparkSession
    folder = folder or new_scratch_path(spark, "rows")
    df.write.parquet(folder, compression=compression)
    return spark.read.schema(df.schema).parquet(folder)
