"""Distributed prefix sums that avoid moving the whole table into a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from addrecon.llm.runtime import unique_column_name, stage
from addrecon.operators.skew import broadcast_if_small


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], **sums: Column | str
) -> DataFrame:
    """For each ``name=value``, add a column summing the value over all earlier rows in ``order_by``.

    The rows are range-partitioned evenly. Each partition is summed independently and offset by
    the totals of the preceding partitions. There is one total per shuffle partition, so they are
    small enough to broadcast. The partitions are staged because their bounds come from sampling.
    ``order_by`` must define a total order, with no ties.
    """
    partitioned_df = _stage_range_partitions(df, order_by, sums)
    totals_df = partitioned_df.groupBy("_slice").agg(
        *(F.sum(name).alias(name) for name in sums)
    )
    base_offsets = F.struct(
        *(_before(name, Window.orderBy("_slice")).alias(name) for name in sums)
    )
    partition_window = Window.partitionBy("_slice").orderBy(*order_by)
    return (
        _repartition_by_slice(partitioned_df)
        .withColumns({name: _before(name, partition_window) for name in sums})
        .join(
            F.broadcast(totals_df.select("_slice", base_offsets.alias("_base"))),
            "_slice",
        )
        .withColumns({name: F.col(name) + F.col("_base")[name] for name in sums})
        .drop("_slice", "_base")
    )


def with_group_prefix_sums(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    **sums: Column | str,
) -> DataFrame:
    """Like ``with_prefix_sums``, but restart for each value of ``group_col``, which must be non-null.

    A group may span many partitions. Only a partition's first group can start in an earlier one,
    so there is still at most one total to broadcast per partition, whatever the number of groups.
    """
    partitioned_df = _stage_range_partitions(df, [group_col, *order_by], sums)
    group_window = Window.partitionBy(group_col).orderBy("_slice")
    base_offsets = F.struct(*(_before(name, group_window).alias(name) for name in sums))
    offsets_df = (
        partitioned_df.groupBy(group_col, "_slice")
        .agg(*(F.sum(name).alias(name) for name in sums))
        .select(
            group_col,
            "_slice",
            F.when(F.row_number().over(group_window) > 1, base_offsets).alias("_base"),
        )
        .filter("_base IS NOT NULL")
    )
    partition_window = Window.partitionBy("_slice", group_col).orderBy(*order_by)
    return (
        _repartition_by_slice(partitioned_df)
        .withColumns({name: _before(name, partition_window) for name in sums})
        .join(F.broadcast(offsets_df), [group_col, "_slice"], "left")
        .withColumns(
            {name: F.col(name) + F.zeroifnull(F.col("_base")[name]) for name in sums}
        )
        .drop("_slice", "_base")
    )


def with_stored_positions(df: DataFrame) -> DataFrame:
    """Add each row's zero-based ``position`` in the order in which Spark wrote the Parquet table.

    Spark reads the largest files first, so the write order is otherwise lost. A position is the
    row's index in its file plus the row counts of earlier files, so only those counts are sorted.
    Input that is not read directly from files is staged first. An existing ``position`` column
    is replaced.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return with_stored_positions(stage(df, "in_order"))
    file_col = unique_column_name(df, "file")
    start_col = unique_column_name(df, "start")
    indexed_df = df.withColumns(
        {file_col: metadata["file_path"], "position": metadata["row_index"]}
    )
    # Sort by length first, because part numbers outgrow their zero padding at 100,000.
    file_order = [F.length(file_col), file_col]
    file_starts_df = with_prefix_sums(
        indexed_df.groupBy(file_col).count(), file_order, **{start_col: "count"}
    )
    return (
        indexed_df.join(
            broadcast_if_small(stage(file_starts_df.drop("count"), "file_starts")),
            file_col,
        )
        .withColumn("position", F.col(start_col) + F.col("position"))
        .drop(file_col, start_col)
    )


def _stage_range_partitions(
    df: DataFrame, order_by: Sequence[Column | str], sums: Mapping[str, Column | str]
) -> DataFrame:
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    return stage(
        partitioned_df.withColumns(
            {name: _to_column(value) for name, value in sums.items()}
        ),
        "sums",
    )


def _repartition_by_slice(df: DataFrame) -> DataFrame:
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(num_partitions, "_slice")


def _before(name: str, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(name).over(preceding_rows), F.lit(0))


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
