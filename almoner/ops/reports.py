"""Reports on the run log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, isnull

from almoner.functions.dates import count_time_boundaries
from almoner.operators.lookup import input_fits_broadcast, lookup
from almoner.operators.newest import LOADED_AT, top_n_per_key
from almoner.ops.run_log import FAILED, STARTED, SUCCEEDED, WARNING
from almoner.sources.scratch import materialize
from almoner.staging.delivery import staging_target
from almoner.staging.feeds import DONATIONS
from almoner.warehouse.conform import current_gifts


def run_step_durations(run_log: DataFrame) -> DataFrame:
    """Aggregate attempts, failures, unfinished attempts, duration and rows written per job step."""
    duration_seconds = count_time_boundaries(
        "second", col("started_at_utc"), col("ended_at_utc")
    )
    return run_log.groupBy("job_name", "step_name").agg(
        count("*").alias("attempts"),
        count_if(col("run_status") == FAILED).alias("failures"),
        count_if(isnull("ended_at_utc")).alias("unfinished"),
        F.sum(duration_seconds).alias("total_seconds"),
        F.max(duration_seconds).alias("max_seconds"),
        F.sum("rows_written").alias("rows_written"),
    )


def unfinished_runs(run_log: DataFrame) -> DataFrame:
    """Return the runs whose last step failed or never ended, with that step and the number of completed steps."""
    status = col("run_status")
    completed_step_counts = (
        run_log.where(status.isin(SUCCEEDED, WARNING))
        .groupBy("load_batch_id")
        .agg(count_distinct("step_name").alias("steps_done"))
    )
    return (
        _get_last_step_per_run(run_log)
        .where(status.isin(FAILED, STARTED))
        .select(
            "load_batch_id",
            "job_name",
            "step_name",
            "run_status",
            "started_at_utc",
            "error_message",
        )
        .join(completed_step_counts, "load_batch_id", "left")
        .fillna({"steps_done": 0})
    )


def gift_lineage(staged: DataFrame, run_log: DataFrame) -> DataFrame:
    """Return each gift's source file, batch and load time, and the logged step that staged the batch, if any.

    The gifts come from only a few batches. Filtering the log to those first usually lets Spark broadcast it.
    """
    batch_ids = staged.select("load_batch_id").distinct()
    steps = (
        _get_last_step_per_run(
            run_log.where(col("target_object") == staging_target(DONATIONS))
        )
        .select("load_batch_id", "run_log_key", "run_status", "started_at_utc")
        .join(batch_ids, "load_batch_id", "left_semi")
    )
    if not input_fits_broadcast(steps):
        # Materialize the steps so that the broadcast decision uses their own size, not that of their source tables.
        steps = materialize(steps)
    gifts = current_gifts(staged, "src_file_name", "load_batch_id")
    return lookup(gifts, steps, "load_batch_id", profile=staged).select(
        "donation_id",
        "src_file_name",
        "load_batch_id",
        LOADED_AT,
        "run_log_key",
        "run_status",
        "started_at_utc",
    )


def _get_last_step_per_run(run_log: DataFrame) -> DataFrame:
    return top_n_per_key(
        run_log, ["load_batch_id"], [desc("started_at_utc"), desc("run_log_key")]
    )
