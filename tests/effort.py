"""Execution metrics for the Spark jobs run by a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass
class ExecutionMetrics:
    shuffled_bytes: int = 0
    task_memory: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Yield metrics summed over all stages run in the block. They are populated when the block exits."""
    context = spark.sparkContext._jsc.sc()
    metrics = ExecutionMetrics()

    def iter_stages():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages_latest_first = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages_latest_first.hasNext():
            yield stages_latest_first.next()

    baseline_stage_id = next((stage.stageId() for stage in iter_stages()), -1)
    yield metrics
    for stage in iter_stages():
        if stage.stageId() <= baseline_stage_id:
            break
        metrics.shuffled_bytes += stage.shuffleWriteBytes()
        metrics.task_memory += stage.peakExecutionMemory()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
