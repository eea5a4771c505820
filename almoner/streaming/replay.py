"""Replay a staged table as a stream, to test a streaming job on historical data before it receives live input."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from almoner.operators.newest import LOADED_AT
from almoner.sources.files import FileSystemClient
from almoner.sources.partitioned import write_partitioned
from almoner.sources.scratch import temporary_folder

DEFAULT_REPLAY_BATCHES = 3


def replay(
    df: DataFrame,
    start_job: Callable[[DataFrame, str], StreamingQuery],
    arrivals: int = DEFAULT_REPLAY_BATCHES,
) -> None:
    """Replay ``df`` as ``arrivals`` file batches, running ``start_job(stream, checkpoint)`` to completion after each.

    The job stops between batches and resumes from its checkpoint. Whole loads are hash-partitioned across the batches,
    so they can arrive out of order.
    """
    spark = df.sparkSession
    with temporary_folder(spark, "replay") as temp_dir:
        fs = FileSystemClient(spark, temp_dir)
        batched = df.withColumn(
            "arrival", pmod(xxhash64(LOADED_AT, "load_batch_id"), lit(arrivals))
        )
        write_partitioned(batched, f"{temp_dir}/waiting", "arrival")
        fs.make_folder(f"{temp_dir}/landing")
        stream = spark.readStream.schema(df.schema).parquet(
            f"{temp_dir}/landing", recursiveFileLookup=True
        )
        for batch_index in range(arrivals):
            if fs.exists(pending_dir := f"{temp_dir}/waiting/arrival={batch_index}"):
                fs.move(pending_dir, f"{temp_dir}/landing/{batch_index}")
            start_job(stream, f"{temp_dir}/checkpoint").awaitTermination()
