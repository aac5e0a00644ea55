"""Pruning a range-partitioned register reduces scans and shuffles without changing results."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from addrecon.functions.times import prune_month_partitions
from addrecon.operators.skew import join_stored_table
from addrecon.plans.follow_up import publish_resolutions, undo_run
from addrecon.sources.ranged import RANGE_ROWS_SETTING, RangePartitionedTable
from tests.compare import to_multiset, collect_with_plan_leaves, get_physical_plan


@pytest.fixture
def table(spark, tmp_path, configure):
    """Return a table of wide rows in ten range partitions, one row created per hour from 2020."""
    configure({RANGE_ROWS_SETTING: "3000"})
    df = spark.range(30_000).selectExpr(
        "id",
        "sha2(string(id), 512) AS value",
        "TIMESTAMP_NTZ '2020-01-01' + id * INTERVAL 1 HOUR AS create_date",
    )
    return RangePartitionedTable(spark, str(tmp_path), df.schema.toNullable()).fill(
        df, "first"
    )


def test_reads_only_ranges_containing_requested_ids(spark, table):
    ids_df = spark.sql(
        "SELECT explode(array(10000L, 10000L, 29999L, 99999L, NULL)) AS id"
    )
    pruned_df = table.read_near(ids_df)
    assert (len(pruned_df.inputFiles()), len(table.ranges)) == (2, 10)
    assert to_multiset(pruned_df.join(ids_df, "id").collect()) == to_multiset(
        table.read().join(ids_df, "id").collect()
    )
    assert table.read_near(ids_df.limit(0)).isEmpty()


def test_join_shuffles_only_matching_rows(spark, table, no_broadcasts):
    keys_df = spark.range(900).selectExpr("IF(id < 300, 7, nullif(id, 500) * 50) AS id")

    def collect_with_shuffle_bytes(joined_df):
        rows, stages = collect_with_plan_leaves(joined_df)
        return rows, sum(stage.getRuntimeStatistics().sizeInBytes() for stage in stages)

    prefiltered_df = join_stored_table(keys_df, table.read(), "id")
    baseline_rows, baseline_bytes = collect_with_shuffle_bytes(
        keys_df.join(table.read(), "id")
    )
    prefiltered_rows, prefiltered_bytes = collect_with_shuffle_bytes(prefiltered_df)
    assert prefiltered_rows == baseline_rows and baseline_rows.total() == 599
    assert prefiltered_bytes < 0.02 * baseline_bytes
    plan_above_scan = get_physical_plan(prefiltered_df).partition("/first/")[0]
    assert "BroadcastHashJoin [_block" in plan_above_scan.rpartition("Exchange")[2]


def test_month_filter_prunes_older_ranges(table, configure):
    configure({"spark.sql.adaptive.forceApply": "true"})
    start = datetime(2023, 4, 1)
    recent_df = prune_month_partitions(table.read_with_months(), start).select("id")
    actual_rows, (scan,) = collect_with_plan_leaves(recent_df)
    expected_df = (
        table.read().filter(F.to_date("create_date") >= start.date()).select("id")
    )
    assert actual_rows == to_multiset(expected_df.collect())
    assert actual_rows.total() <= scan.metrics().apply("numOutputRows").value() < 4000
