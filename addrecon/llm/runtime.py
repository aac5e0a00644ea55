"""Spark helpers shared by the operators: session setup, Arrow UDFs and DataFrame staging."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from addrecon.llm.arrays import TextArray
from addrecon.session import JOB_SETTINGS, overridden, set_defaults
from addrecon.sources import layout, scratch
from addrecon.sources.shipping import ship_package

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def configure_session(spark: SparkSession) -> None:
    """Apply defaults for unset session configs and distribute this package to the executors."""
    set_defaults(spark, JOB_SETTINGS)
    ship_package(spark)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Materialise ``df`` in shared scratch storage with shuffle file cleanup enabled."""
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return scratch.stage(df, name)


def stage_bucketed_aggregate(
    df: DataFrame, key: str, agg_expr: Column, name: str
) -> DataFrame:
    """Aggregate ``df`` by ``key`` and stage the result bucketed and sorted, in a single shuffle."""
    spark = df.sparkSession
    num_buckets = min(get_shuffle_partitions(spark), layout.MAX_PARTS)
    agg_df = df.repartition(num_buckets, key).groupBy(key).agg(agg_expr)
    path = scratch.new_scratch_path(spark, name)
    with overridden(spark, _SHUFFLE_CLEANUP_CONF):
        layout.write_bucketed(agg_df, key, num_buckets, path)
    return layout.read_bucketed(spark, agg_df.schema, key, num_buckets, path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def to_utf8(text_col: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(text_col), F.lit("")).cast("binary")


def to_valid_utf8(text_col: str = "text") -> Column:
    """Like ``to_utf8``, but replace invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text_col), F.lit("")).cast("binary")


def row_key() -> Column:
    """Build a non-null key that distinguishes documents even if ids are null or duplicated."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
        F.xxhash64("text").alias("content"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing any columns with the same names."""
    temp_col = unique_column_name(df, "result")
    df = df.withColumn(temp_col, struct_col)
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({name: F.col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )


def call_arrow_udf(
    func: Callable[[Iterator], Iterator], return_type: str, *cols: Column
) -> Column:
    """Apply ``func`` to ``cols`` as an iterator-style Arrow UDF, invoked once per task."""
    configure_session(SparkSession.active())
    # Mark the UDF nondeterministic so the optimiser does not duplicate the call in every filter
    # and field that references it.
    return F.arrow_udf(_with_memory_release(func), return_type).asNondeterministic()(
        *cols
    )


def map_texts(
    func: Callable[[TextArray], pa.Array], return_type: str, text_col: Column
) -> Column:
    """Apply ``func`` to the binary ``text_col`` in size-bounded batches of whole texts."""

    def kernel(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            yield from map(func, TextArray.from_arrow(array).groups())

    return call_arrow_udf(kernel, return_type, text_col)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each non-empty Arrow batch of ``df`` and return the rows it yields."""
    configure_session(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from func(batch)

    return df.mapInArrow(_with_memory_release(process_partition), schema)


def _with_memory_release(
    func: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap ``func`` to release unused Arrow memory afterwards, so idle workers do not retain it."""

    @wraps(func)
    def wrapper(batches: Iterator) -> Iterator:
        yield from func(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return wrapper
