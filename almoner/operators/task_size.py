"""Partition size tuning that keeps each task's input small enough to sort or hash in memory.

Spark sizes tasks by compressed bytes, and a feed's repetitive text can expand by up to about 75 times when read. With
the default 128 MB splits and a fixed number of shuffle partitions, tasks grow with the table until they spill.
"""

import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from almoner.operators.lookup import parse_byte_size, get_input_sizes

# Target Parquet bytes per task, unless that would split a table into more than ``MAX_TASKS`` tasks.
TASK_BYTES = 4 * 2**20
MAX_TASKS = 10_000

# Each setting's multiplier of the task size, and its Spark default. Shuffle data compresses less than Parquet.
_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": (1, "128m"),
    "spark.sql.files.openCostInBytes": (1 / 32, "4m"),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": (4, "64m"),
}
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# The size Spark reports for an input without statistics.
_UNKNOWN_SIZE = 2**63 - 1

_lock = Lock()
_blocks: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str | None]] = {}


@contextmanager
def bounded_tasks(rows: DataFrame, *others: DataFrame) -> Iterator[None]:
    """Scale the task count of the block's jobs to the largest input table of the given DataFrames.

    Spark exposes this only through session settings, so they apply until the last active block exits. Finer-grained
    settings made by the caller are kept. Small inputs and inputs of unknown size have no effect.
    """
    spark = rows.sparkSession
    max_input_bytes = max(
        (
            size
            for df in (rows, *others)
            for size in get_input_sizes(df)
            if size < _UNKNOWN_SIZE
        ),
        default=0,
    )
    if max_input_bytes <= TASK_BYTES:
        yield
        return
    with _lock:
        _original_settings.setdefault(
            spark,
            {
                name: spark.conf.get(name, None)
                for name in (*_SIZE_SETTINGS, _INITIAL_PARTITIONS_CONF)
            },
        )
        _blocks[spark] += 1
    try:
        with _lock:
            _tune_partition_settings(spark, max_input_bytes)
        yield
    finally:
        with _lock:
            _blocks[spark] -= 1
            if not _blocks[spark]:
                del _blocks[spark]
                _restore_settings(spark)


def _tune_partition_settings(spark: SparkSession, table_bytes: int) -> None:
    task_bytes = max(TASK_BYTES, table_bytes / MAX_TASKS)
    for name, (multiplier, default) in _SIZE_SETTINGS.items():
        spark.conf.set(
            name,
            min(
                math.ceil(multiplier * task_bytes),
                parse_byte_size(spark.conf.get(name, default)),
            ),
        )
    num_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS_CONF, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    spark.conf.set(
        _INITIAL_PARTITIONS_CONF,
        max(num_partitions, math.ceil(table_bytes / task_bytes)),
    )


def _restore_settings(spark: SparkSession) -> None:
    for name, value in _original_settings.pop(spark).items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
