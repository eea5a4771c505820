"""Materialize the intermediate tables of a multi-step job.

Tables are written to the cluster's shared scratch directory, so losing an executor recomputes at most the current step.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit

from almoner.sources.scratch import new_scratch_path, temporary_folder

# Applied during each write: split skewed join partitions, keep Arrow batches small, and clean up shuffle files as soon
# as the write finishes.
_WRITE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# A table of ids can be fifty times its compressed size, so broadcast joins are chosen from runtime statistics only.
_STATIC_BROADCAST_CONF = "spark.sql.autoBroadcastJoinThreshold"
_ADAPTIVE_BROADCAST_CONF = "spark.sql.adaptive.autoBroadcastJoinThreshold"


def materialize(
    df: DataFrame, folder: str | None = None, settings: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` as Parquet to ``folder`` (a new scratch directory by default) and read it back.

    ``settings`` overrides session settings for this write only.
    """
    spark = df.sparkSession
    folder = folder or new_scratch_path(spark, "result")
    broadcast_threshold = spark.conf.get(
        _ADAPTIVE_BROADCAST_CONF, None
    ) or spark.conf.get(_STATIC_BROADCAST_CONF)
    broadcast_settings = {
        _ADAPTIVE_BROADCAST_CONF: broadcast_threshold,
        _STATIC_BROADCAST_CONF: "-1",
    }
    with _override_settings(
        spark, {**_WRITE_SETTINGS, **broadcast_settings, **(settings or {})}
    ):
        df.write.parquet(folder, compression="zstd")
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override settings. Any that another thread already set to the same value are left for it to restore."""
    originals = {
        name: old_value
        for name, value in settings.items()
        if (old_value := spark.conf.get(name, None)) != value
    }
    try:
        for name in originals:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name, old_value in originals.items():
            if old_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, old_value)


class IntermediateStore:
    """Materializes intermediate tables for the duration of a ``job_steps`` block."""

    def __init__(self, folder: str):
        self._folders = (f"{folder}/{index}" for index in count())

    def save(self, df: DataFrame) -> DataFrame:
        return materialize(df, next(self._folders))

    def save_and_count(
        self, df: DataFrame, condition: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Save ``df`` and, in the same pass, count the rows matching ``condition`` (all rows by default)."""
        observation = Observation()
        row_count = count_if(lit(True) if condition is None else condition).alias(
            "rows"
        )
        return self.save(df.observe(observation, row_count)), observation.get["rows"]


@contextmanager
def job_steps(spark: SparkSession, label: str) -> Iterator[IntermediateStore]:
    """Yield a temporary store for intermediate tables. Use ``materialize`` for results that must outlive the block."""
    with temporary_folder(spark, label) as folder:
        yield IntermediateStore(folder)
