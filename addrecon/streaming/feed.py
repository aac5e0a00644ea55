"""Streaming sources: read files from a landing directory, or replay a stored table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from addrecon.schemas import SCHEMAS
from addrecon.session import estimate_size_bytes
from addrecon.sources.extract import read_table
from addrecon.sources.filesystem import FileSystem
from addrecon.sources.scratch import new_scratch_path
from addrecon.streaming.job import StreamJob

#: Target bytes of source table per state partition during a replay.
BYTES_PER_PART = 128 * 1024 * 1024


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive under ``input_dir``, using the schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(input_dir)


def replay_table_as_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    build_job: Callable[[DataFrame, str], StreamJob],
    num_batches: int = 3,
) -> DataFrame:
    """Run a streaming job over an entire extract table and return its final result.

    Rows are hashed into micro-batches regardless of event time, so many arrive late. The job stops
    after each batch and restarts from its checkpoint, as a scheduled job would.

    Args:
        spark: The Spark session.
        data_dir: The extract directory.
        table: The name of the table to stream.
        build_job: Builds the job from the stream and an empty output directory.
        num_batches: The number of micro-batches.
    """
    replay_dir = new_scratch_path(spark, f"{table}_replay")
    fs = FileSystem(spark, replay_dir)
    df = read_table(spark, data_dir, table)
    batch_index = F.pmod(F.xxhash64(df.columns[0]), F.lit(num_batches))
    df.withColumn("delivery", batch_index).write.partitionBy("delivery").parquet(
        f"{replay_dir}/pending"
    )
    pending_paths = fs.glob(f"{replay_dir}/pending/delivery=*")
    if not pending_paths:
        # Write one empty file for an empty table so that the job still produces a result.
        pending_paths = [f"{replay_dir}/pending/empty"]
        df.write.parquet(pending_paths[0])
    fs.make_folder(f"{replay_dir}/arrived")
    job = build_job(
        read_parquet_stream(spark, f"{replay_dir}/arrived", table),
        f"{replay_dir}/output",
    )
    # Each state partition adds a commit to every micro-batch, so use no more than needed.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, estimate_size_bytes(df) // BYTES_PER_PART
    )
    job = replace(job, state_partitions=num_partitions)
    for index, path in enumerate(pending_paths):
        fs.move(path, f"{replay_dir}/arrived/{index}")
        job.catch_up()
    return job.result()
