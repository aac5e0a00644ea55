"""Storage layout of snapshot tables, chosen to minimize scans and shuffles in candidate selection.

Addresses and lots are looked up by ID, so they are bucketed and sorted by ID and can be joined
without being shuffled. Properties and dealings are filtered by age, so they are partitioned by
month and partitions before a time window are pruned. Any Parquet reader can still read every table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from addrecon.functions.times import MONTH_COLUMN, creation_month
from addrecon.schemas import SCHEMAS
from addrecon.session import estimate_size_bytes, set_defaults
from addrecon.sources.filesystem import FileSystem

#: Tables bucketed by their first column. That column is unique, which avoids bucket skew.
BUCKETED_TABLES = ("reg_address", "reg_lot")
MONTHLY_TABLES = ("reg_property", "reg_change_event")

#: Column metadata key that records the number of buckets on the bucketing column.
BUCKET_LAYOUT = "buckets"

#: Column metadata key that marks the ID column of a table range-partitioned across multiple files.
RANGE_LAYOUT = "ranges"

#: Target input size per bucket or write task, and Spark's maximum number of buckets.
PART_BYTES = 256 * 1024 * 1024
MAX_PARTS = 100_000

_BUCKET_MARKER_PREFIX = "_buckets_"


def write_with_layout(df: DataFrame, table: str, path: str) -> None:
    """Write a register table to a new directory using that table's storage layout."""
    spark, key = df.sparkSession, df.columns[0]
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = min(
        max(math.ceil(estimate_size_bytes(df) / PART_BYTES), parallelism), MAX_PARTS
    )
    # An empty table has no buckets or partitions, so no file would be written to hold the schema.
    if table not in (*BUCKETED_TABLES, *MONTHLY_TABLES) or df.isEmpty():
        df.write.parquet(path)
    elif table in BUCKETED_TABLES:
        write_bucketed(df, key, num_partitions, path)
    else:
        # Ending the range key with the ID splits a skewed month or nightly load across tasks.
        sort_cols = (MONTH_COLUMN, "create_date", key)
        partitioned_df = df.withColumn(
            MONTH_COLUMN, creation_month()
        ).repartitionByRange(num_partitions, *sort_cols)
        partitioned_df.sortWithinPartitions(*sort_cols).write.partitionBy(
            MONTH_COLUMN
        ).parquet(path)


def read_with_layout(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read a table with its declared schema, using its bucketing or partitioning if present.

    Tables partitioned by month also include ``MONTH_COLUMN``.
    """
    schema = SCHEMAS[table]
    if table not in BUCKETED_TABLES:
        return spark.read.schema(schema).parquet(path)
    markers = FileSystem(spark, path).glob(f"{path}/{_BUCKET_MARKER_PREFIX}*")
    if not markers:
        return spark.read.schema(schema).parquet(path)
    folder, _, num_buckets = markers[0].rpartition(f"/{_BUCKET_MARKER_PREFIX}")
    return read_bucketed(spark, schema, schema.names[0], int(num_buckets), folder)


def write_bucketed(df: DataFrame, key: str, num_buckets: int, path: str) -> None:
    """Write ``df`` to a new directory, bucketed and sorted by ``key``, one file per bucket."""
    spark = df.sparkSession
    writer = (
        df.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    with _temp_table_name(spark) as table_name:
        writer.saveAsTable(
            table_name, format="parquet", path=FileSystem(spark, path).qualified(path)
        )
    FileSystem(spark, path).create(f"{path}/{_BUCKET_MARKER_PREFIX}{num_buckets}")


def read_bucketed(
    spark: SparkSession, schema: StructType, key: str, num_buckets: int, path: str
) -> DataFrame:
    """Read the output of ``write_bucketed`` so that joins on ``key`` do not shuffle or sort it."""
    # Without this setting, Spark re-sorts buckets that are already sorted.
    set_defaults(spark, {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"})
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet
                CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS
                LOCATION {{folder}}""",
            folder=FileSystem(spark, path).qualified(path),
        )
        return spark.table(table_name).withMetadata(key, {BUCKET_LAYOUT: num_buckets})


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary name for an external table, as Spark tracks bucketing only in its catalog.

    The table is dropped on exit, which leaves its data files intact.
    """
    table_name = f"addrecon_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
