"""The run log: one row per step of every job, with its timestamps, row counts and status.

Rows are appended as small JSON files, separately from the tables and without a Spark job, so they persist even if the
step fails. A step is logged when it starts and again when it ends, and reads return the later entry: a step whose
application was killed stays ``Started``.
"""

import json
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    substring,
    when,
)

from almoner.functions.dates import count_time_boundaries
from almoner.operators.newest import top_n_per_key
from almoner.sources.files import FileSystemClient
from almoner.sources.tables import to_ddl, conform_to_schema

STARTED = "Started"
SUCCEEDED = "Succeeded"
FAILED = "Failed"
WARNING = "Warning"

# Step names for the final row of a run.
JOB_FINISHED = "job_finished"
JOB_FAILURE = "job_failure"

MAX_MESSAGE_LENGTH = 2_000

RUN_LOG_COLUMNS = {
    "run_log_key": "bigint",
    "load_batch_id": "string",
    "job_name": "string",
    "step_name": "string",
    "target_object": "string",
    "started_at_utc": "timestamp",
    "ended_at_utc": "timestamp",
    "rows_read": "bigint",
    "rows_written": "bigint",
    "rows_rejected": "bigint",
    "run_status": "string",
    "error_message": "string",
}

_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


@dataclass
class Step:
    """A run log entry. The caller fills in the row counts, and may set a message or the ``Warning`` status."""

    run_log_key: int
    load_batch_id: str
    job_name: str
    step_name: str
    target_object: str | None
    started_at_utc: datetime
    ended_at_utc: datetime | None = None
    rows_read: int | None = None
    rows_written: int | None = None
    rows_rejected: int | None = None
    run_status: str = STARTED
    error_message: str | None = None


class RunLog:
    """Reader and writer for the run log stored in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._files = FileSystemClient(spark, folder)

    @contextmanager
    def run(self, job_name: str, batch_id: str | None = None) -> Iterator["Run"]:
        """Start a run under one batch id. On exit, log ``job_finished``, or ``job_failure`` if the block raises."""
        run = Run(self, job_name, batch_id or str(uuid4()))
        try:
            yield run
        except BaseException as error:
            self.close(run.new_step(JOB_FAILURE), error)
            raise
        self.close(run.new_step(JOB_FINISHED))

    def append(self, step: Step) -> None:
        payload = json.dumps(
            asdict(step),
            default=lambda timestamp: timestamp.isoformat(timespec="microseconds"),
        )
        self._files.create_text(
            f"{self._folder}/{step.run_log_key}-{uuid4().hex}.json", payload
        )

    def close(self, step: Step, error: BaseException | None = None) -> None:
        """Log the end of a step."""
        step.ended_at_utc = datetime.now(UTC)
        if error is not None:
            step.run_status, step.error_message = (
                FAILED,
                str(error) or type(error).__name__,
            )
        elif step.run_status == STARTED:
            step.run_status = SUCCEEDED
        step.error_message = (
            step.error_message and step.error_message[:MAX_MESSAGE_LENGTH]
        )
        self.append(step)

    def append_all(self, steps: DataFrame) -> None:
        rows = conform_to_schema(steps, RUN_LOG_COLUMNS)
        rows = rows.withColumn(
            "error_message", substring("error_message", 1, MAX_MESSAGE_LENGTH)
        )
        rows.write.json(f"{self._folder}/{uuid4().hex}", timestampFormat=_TIME_FORMAT)

    def read(self) -> DataFrame:
        """Return the latest entry for each step, with ``duration_seconds`` added."""
        reader = self._spark.read.schema(to_ddl(RUN_LOG_COLUMNS))
        folders = [self._folder] if self._files.exists(self._folder) else []
        entries = reader.json(
            folders, timestampFormat=_TIME_FORMAT, recursiveFileLookup=True
        )
        steps = top_n_per_key(
            entries, ["load_batch_id", "run_log_key"], [desc_nulls_last("ended_at_utc")]
        )
        duration = count_time_boundaries(
            "second", col("started_at_utc"), col("ended_at_utc")
        )
        return steps.withColumn("duration_seconds", duration)

    def incomplete_runs(self) -> DataFrame:
        """Return failed, killed and in-progress runs, each with its first failed or unfinished step.

        A run that was killed between steps has no such step, so its last step is returned instead.
        """
        is_incomplete = col("run_status").isin(FAILED, STARTED)
        is_job_finished = col("step_name") == JOB_FINISHED
        order_by = [
            is_job_finished.desc(),
            when(is_incomplete, col("run_log_key")).asc_nulls_last(),
            desc("run_log_key"),
        ]
        reported_steps = top_n_per_key(self.read(), ["load_batch_id"], order_by).where(
            ~is_job_finished
        )
        return reported_steps.select(
            "load_batch_id",
            "job_name",
            "step_name",
            "run_status",
            "started_at_utc",
            "error_message",
        )


class Run:
    """A single job run. Its batch id and start time are recorded on the rows it writes."""

    def __init__(self, run_log: RunLog, job_name: str, batch_id: str):
        self._log = run_log
        self._keys = count(time.time_ns())
        self.job_name = job_name
        self.batch_id = batch_id
        self.started_at = datetime.now(UTC)

    def new_step(self, name: str, target: str | None = None) -> Step:
        return Step(
            next(self._keys),
            self.batch_id,
            self.job_name,
            name,
            target,
            datetime.now(UTC),
        )

    @contextmanager
    def step(self, name: str, target: str | None = None) -> Iterator[Step]:
        """Log the block as one step. Exceptions are logged as ``Failed`` and re-raised."""
        step = self.new_step(name, target)
        self._log.append(step)
        try:
            yield step
        except BaseException as error:
            self._log.close(step, error)
            raise
        self._log.close(step)

    def log_verdicts(self, validation_results: DataFrame, target: str) -> None:
        """Log validation results for multiple loads, given their ``step_name``, ``rows_read`` and ``error_message``.

        A load with an error message was rejected in full and is logged as ``Failed``.
        """
        is_rejected = col("error_message").isNotNull()
        audit_columns = {
            "run_log_key": monotonically_increasing_id() + time.time_ns(),
            "load_batch_id": lit(self.batch_id),
            "job_name": lit(self.job_name),
            "target_object": lit(target),
            "started_at_utc": lit(self.started_at),
            "ended_at_utc": lit(datetime.now(UTC)),
            "rows_rejected": when(is_rejected, col("rows_read")).otherwise(0),
            "run_status": when(is_rejected, FAILED).otherwise(SUCCEEDED),
        }
        self._log.append_all(validation_results.withColumns(audit_columns))
