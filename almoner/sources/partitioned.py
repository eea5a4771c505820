"""Partitioned Parquet writes that avoid a sort when there are few partitions."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

# Maximum open files per task. If a task encounters more partitions, Spark falls back to sorting its remaining rows.
MAX_CONCURRENT_WRITERS = 32

_CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

_lock = Lock()
_active_writes: dict[SparkSession, int] = {}


def write_partitioned(df: DataFrame, folder: str, partition_col: str) -> None:
    """Write ``df`` to a new folder as Parquet, partitioned by ``partition_col``."""
    with _enable_concurrent_writers(df.sparkSession):
        df.write.parquet(folder, partitionBy=partition_col)


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers, unless the caller has already configured them.

    Spark only exposes this as a session-level config, so it stays set until the last active write finishes.
    """
    with _lock:
        if (
            owns_conf := spark in _active_writes
            or spark.conf.get(_CONCURRENT_WRITERS_CONF, None) is None
        ):
            spark.conf.set(_CONCURRENT_WRITERS_CONF, MAX_CONCURRENT_WRITERS)
            _active_writes[spark] = _active_writes.get(spark, 0) + 1
    try:
        yield
    finally:
        if owns_conf:
            with _lock:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(_CONCURRENT_WRITERS_CONF)
