"""Skew-resistant joins, aggregations and ranking.

Three rules prevent a hot key from overloading a single task:

* Use partial aggregation, so a hot group is reduced to one row per task before the shuffle.
* Keep joins in a form that adaptive query execution (AQE) can split: see ``enable_skew_split``.
  Use ``join_many`` for many-to-many joins.
* Apply windows only to a bounded number of rows per key, such as one per salt or per day.
  Otherwise, use ``with_group_totals``, ``with_rank`` or ``top_n_per_group``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from addrecon.operators.bloom import bloom_prefilter
from addrecon.session import estimate_size_bytes
from addrecon.sources.layout import BUCKET_LAYOUT, RANGE_LAYOUT
from addrecon.sources.scratch import stage

#: Number of salt buckets that a hot group is split into. Empty buckets add no overhead.
NUM_SALTS = 1024

#: Number of ranges (bands) that ``with_running_totals`` splits the sort order into.
NUM_BANDS = 64

#: Maximum matches per row for which a join's output is treated as proportional to its input.
FEW_PARTNERS = 64

#: Target output rows per grid cell when splitting a hot key in a many-to-many join.
CELL_ROWS = 250_000

#: Target input bytes per partition in ``repartition_for_compute``, beyond one partition per core.
SPREAD_BYTES = 1024 * 1024

#: Maximum estimated size of a lookup table to broadcast.
BROADCAST_BYTES = 8 * 1024 * 1024

#: An aggregate function that can merge its own partial results (sum, min or max), and its input.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def is_broadcastable(lookup: DataFrame) -> bool:
    """Return whether a lookup table's estimated file size is within the broadcast threshold."""
    return estimate_size_bytes(lookup) <= BROADCAST_BYTES


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup table is small enough; larger ones use a shuffle join."""
    return F.broadcast(lookup) if is_broadcastable(lookup) else lookup


def equal_by_hash(key_pairs: Mapping[str, str]) -> Column:
    """Build a join condition requiring each pair of SQL expressions to be equal and non-null.

    A broadcast relation with a string key allocates a full memory page, up to 64 MB on the driver
    and every executor, regardless of row count. A numeric key allocates only what it needs. The
    join key is therefore a hash, and the values are compared with inequalities so that Spark does
    not add them to the key.
    """
    sides = (
        ", ".join(f"string({value})" for value in side)
        for side in (key_pairs, key_pairs.values())
    )
    hash_condition = " = ".join(f"xxhash64({side})" for side in sides)
    value_conditions = (
        f"{left} >= {right} AND {left} <= {right}" for left, right in key_pairs.items()
    )
    return F.expr(" AND ".join([hash_condition, *value_conditions]))


def enable_skew_split(rows: DataFrame, *keys: str) -> DataFrame:
    """Return the same rows in a form that lets AQE split a skewed join on ``keys``.

    AQE splits a skewed join only if both sides read directly from a shuffle. Rows that were just
    grouped or joined on the keys are already partitioned by them, so Spark would skip that
    shuffle and send all of the other side's rows for a hot key to one task. Replacing each key
    with an equivalent expression forces a new shuffle.
    """
    return rows.withColumns({key: F.expr(f"greatest({key}, {key})") for key in keys})


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a table that was aggregated by the join keys."""
    return rows.join(enable_skew_split(summary, *keys), list(keys), how)


def having(rows: DataFrame, others: DataFrame, *keys: str) -> DataFrame:
    """Left semi join ``rows`` to ``others`` on ``keys``. Either side may have duplicate keys."""
    return join_summary(rows, others.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, others: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose keys do not occur in ``others``."""
    return join_summary(rows, others.select(*keys).distinct(), keys, "left_anti")


def join_stored_table(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Join rows to a table on its unique ``key``, using the table's layout to minimise shuffling.

    A bucketed table is not shuffled, but AQE cannot split a bucketed join, so a hot key would
    overload one task. The table is therefore semi-joined to the distinct keys first, and the
    matches are joined back to the rows. A range-partitioned table is prefiltered at scan time
    with a Bloom filter of the keys.
    """
    layout = table.schema[key].metadata
    if rows.isStreaming or not layout.keys() & {BUCKET_LAYOUT, RANGE_LAYOUT}:
        return rows.join(table, key)
    rows = stage(rows, f"by_{key}")
    if RANGE_LAYOUT in layout:
        return rows.join(bloom_prefilter(table, rows, key), key)
    distinct_keys = rows.select(key).distinct().repartition(layout[BUCKET_LAYOUT], key)
    return join_summary(rows, table.join(distinct_keys, key, "left_semi"), [key])


def join_many(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform an inner join that stays balanced even if a key is frequent on both sides.

    AQE detects skew from input size, so it misses two moderate groups whose product is very
    large. Each such key is salted over a grid: a left row is hashed to one grid row and replicated
    across the columns, and vice versa for a right row, so each pair matches in exactly one cell.
    ``right`` is read multiple times, so stage it if it is expensive to compute.
    """
    hot_keys = (
        right.groupBy(*keys)
        .agg(F.count("*").alias("width"))
        .filter(f"width > {FEW_PARTNERS}")
    )
    if hot_keys.isEmpty():
        return left.join(right, list(keys))
    left = stage(left, "fan_out")
    grids = (
        left.groupBy(*keys)
        .agg(F.count("*").alias("height"))
        .join(hot_keys, list(keys))
        .selectExpr(
            *keys,
            f"ceil(height / {CELL_ROWS} * width) AS cells",
            "least(ceil(sqrt(cells / width * height)), cells) AS _rows",
            "ceil(cells / _rows) AS _columns",
        )
    )
    grids = stage(grids.filter("cells > 1").drop("cells"), "grids")

    def assign_cells(rows: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        with_grid = rows.join(broadcast_if_small(grids), list(keys), "left")
        return with_grid.selectExpr(
            *rows.columns,
            f"coalesce(pmod(xxhash64({', '.join(rows.columns)}), {hash_axis}s), 0) AS {hash_axis}",
            f"explode(sequence(0L, coalesce({replicate_axis}s, 1) - 1)) AS {replicate_axis}",
        )

    # Force a sort-merge join: Spark's size estimates ignore the replication, so it might broadcast.
    replicated_right = assign_cells(right, "_column", "_row").hint("merge")
    cell_keys = ["_row", "_column"]
    return (
        assign_cells(left, "_row", "_column")
        .join(replicated_right, [*keys, *cell_keys])
        .drop(*cell_keys)
    )


def repartition_for_compute(rows: DataFrame) -> DataFrame:
    """Repartition distinct rows to increase parallelism before a compute-heavy step.

    AQE would otherwise coalesce them into a few partitions based on their size in bytes.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    target_partitions = max(num_cores, estimate_size_bytes(rows) // SPREAD_BYTES)
    return rows.repartition(
        min(target_partitions, _get_shuffle_partitions(rows)), *rows.columns
    )


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each distinct row ``count_col`` (> 0) times, splitting large counts across tasks."""
    chunks = rows.selectExpr(
        "*", f"explode(sequence(0, {count_col} - 1, {CELL_ROWS})) AS _made"
    )
    copy_index = F.explode(
        F.expr(f"sequence(1, least({count_col} - _made, {CELL_ROWS}))")
    )
    return (
        repartition_for_compute(chunks)
        .withColumn("_made", copy_index)
        .drop(count_col, "_made")
    )


def salt(*columns: Column | str) -> Column:
    """Hash ``columns`` to one of ``NUM_SALTS`` salts, so the result is stable on task retry."""
    return F.pmod(F.xxhash64(*columns), F.lit(NUM_SALTS))


def with_group_totals(
    rows: DataFrame,
    row_key: Sequence[str],
    aggregates: Mapping[tuple[str, ...], Mapping[str, AggregateSpec]],
) -> DataFrame:
    """Add group-level aggregates to each row, equivalent to a window over the whole group.

    Each group is pre-aggregated by salt, a window merges the at most ``NUM_SALTS`` partial results,
    and the totals are joined back on the group keys and salt. ``rows`` is read once per grouping
    plus once more, so stage it if it is expensive to compute.

    Args:
        rows: Input rows. Group keys must be non-null.
        row_key: Columns that identify a row within its group.
        aggregates: Mapping from each tuple of group keys to the aggregate columns to add.
    """
    result = salted = rows.withColumn("_salt", salt(*row_key))
    for keys, specs in aggregates.items():
        partials = salted.groupBy(*keys, "_salt").agg(
            *(agg_fn(value).alias(name) for name, (agg_fn, value) in specs.items())
        )
        group_window = Window.partitionBy(*keys)
        group_totals = {
            name: agg_fn(name).over(group_window) for name, (agg_fn, _) in specs.items()
        }
        result = result.join(partials.withColumns(group_totals), [*keys, "_salt"])
    return result.drop("_salt")


def with_rank(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by ``order``, which must have no ties.

    Range partitioning splits the rows evenly regardless of group size. Rows are numbered within
    each partition, then offset by their group's row count in preceding partitions. The partitioned
    rows are staged because range boundaries are sampled and could change on recomputation.
    """
    partitioned = rows.repartitionByRange(*keys, *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    partitioned = stage(partitioned, "slices")
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .count()
        .select(*keys, "_slice", F.sum("count").over(preceding_window).alias("_offset"))
        .filter("_offset > 0")
    )
    local_rank = F.row_number().over(
        Window.partitionBy(*keys, "_slice").orderBy(*order)
    )
    # Only a partition's first group can start in an earlier one, so each has at most one offset.
    return (
        partitioned.repartitionById(_get_shuffle_partitions(rows), "_slice")
        .withColumn(name, local_rank)
        .join(F.broadcast(offsets), [*keys, "_slice"], "left")
        .selectExpr(*rows.columns, f"int({name} + coalesce(_offset, 0)) AS {name}")
    )


def with_running_totals(
    rows: DataFrame, order: Column, band: Column, **totals: str
) -> DataFrame:
    """For each ``name=column``, add the column's inclusive cumulative sum in ``order``.

    ``band`` numbers contiguous ranges of that order from 0 to ``NUM_BANDS - 1``. Each band is summed
    separately and its total is carried into later bands, which avoids a single-partition window.
    """
    value_cols = sorted(set(totals.values()))
    banded = rows.withColumn("_band", band.cast("int"))
    carried_totals = (
        banded.groupBy("_band")
        .agg(*(F.sum(column).alias(column) for column in value_cols))
        .selectExpr(
            f"posexplode(sequence(_band, {NUM_BANDS - 1})) AS (_carried, _band)",
            *value_cols,
        )
        .filter("_carried > 0")
    )
    running_window = Window.partitionBy("_band").orderBy(
        F.asc_nulls_last("_carried"), order
    )
    return (
        banded.unionByName(carried_totals, allowMissingColumns=True)
        .withColumns(
            {
                name: F.sum(column).over(running_window)
                for name, column in totals.items()
            }
        )
        .filter("_carried IS NULL")
        .drop("_band", "_carried")
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group in ascending ``order``, which must have no ties.

    The top rows are first selected within each salt bucket, so the final window holds at most
    ``n * NUM_SALTS`` rows per group.
    """
    rows = rows.withColumn("_salt", salt(*order))
    for partition_cols in ([*keys, "_salt"], keys):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        rows = rows.withColumn("_position", row_number).filter(f"_position <= {n}")
    return rows.drop("_salt", "_position")


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
