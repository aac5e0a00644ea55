"""Bloom filters, bucketing and month partitions cut scans and shuffles without changing results."""

import re

import pytest

from addrecon.operators import candidates
from addrecon.operators.bloom import rows_with_keys
from addrecon.operators.skew import having
from addrecon.plans.register_snapshot import load_register, get_snapshot_table
from addrecon.queries.catalog import QUERIES
from addrecon.queries.common import DEFAULT_SETTINGS
from addrecon.sources.extract import read_register
from addrecon.sources.scratch import stage
from tests.compare import (
    to_multiset,
    get_reference_rows,
    collect_with_plan_leaves,
    find_table_scans,
)


@pytest.fixture(scope="module")
def snapshot_dir(spark, messy_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("snapshot"))
    load_register(spark, messy_dir, output_dir, "run")
    return get_snapshot_table(spark, output_dir).folder()


def test_bloom_filter_shuffle_size_scales_with_match_count(spark, no_broadcasts):
    wide_df = spark.range(60_000).selectExpr(
        "sha2(string(id), 512)", "nullif(id DIV 2, 9) AS propid"
    )
    wide_df = stage(wide_df, "wide")

    def collect_with_shuffle_bytes(key_step, join_fn):
        keys_df = spark.range(0, 80_000, key_step).selectExpr(
            "explode(array(int(id), NULL)) AS propid"
        )
        joined_df = join_fn(wide_df, keys_df.union(keys_df), "propid")
        rows, stages = collect_with_plan_leaves(joined_df.select(*wide_df.columns))
        return rows, sum(stage.getRuntimeStatistics().sizeInBytes() for stage in stages)

    baseline_rows, baseline_bytes = collect_with_shuffle_bytes(100, having)
    filtered_rows, sparse_bytes = collect_with_shuffle_bytes(100, rows_with_keys)
    _, dense_bytes = collect_with_shuffle_bytes(10, rows_with_keys)
    assert filtered_rows == baseline_rows and baseline_rows.total() == 600
    assert sparse_bytes < 0.02 * baseline_bytes and 8 < dense_bytes / sparse_bytes < 11

    unfiltered_rows, unfiltered_bytes = collect_with_shuffle_bytes(
        100, lambda *args: rows_with_keys(*args, max_blocks=1)
    )
    assert unfiltered_rows == baseline_rows and unfiltered_bytes > 0.9 * baseline_bytes


@pytest.mark.parametrize(
    "name", ["address_labels", "incomplete_backlog", "daily_window_load"]
)
def test_snapshot_can_be_queried_as_extract(spark, messy_dir, snapshot_dir, name):
    assert to_multiset(QUERIES[name](spark, snapshot_dir).collect()) == to_multiset(
        get_reference_rows(messy_dir, name)
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_bucketed_tables_join_without_shuffle_or_sort(
    spark, messy_dir, snapshot_dir, plans
):
    candidates_df = QUERIES["select_candidates"](spark, snapshot_dir)
    assert to_multiset(candidates_df.collect()) == to_multiset(
        get_reference_rows(messy_dir, "select_candidates")
    )
    for table in ("reg_address", "reg_lot"):
        (scan,) = find_table_scans(plans, table)
        plan_above_scan = next(plan for plan in plans if scan in plan).partition(scan)[
            0
        ]
        assert "Bucketed: true" in scan
        assert not re.search(
            r"Exchange|Sort \[", plan_above_scan.rpartition("SortMergeJoin")[2]
        )
    assert "PartitionFilters: [isnotnull(create_month" in "".join(
        find_table_scans(plans, "reg_property")
    )


def test_scans_only_month_partitions_in_window(spark, snapshot_dir, no_broadcasts):
    register = read_register(spark, snapshot_dir)
    months = [
        row[0] or 0
        for row in register.events.select("create_month").distinct().collect()
    ]
    _, (scan, _) = collect_with_plan_leaves(
        candidates.filter_recent_dealings(
            register.events, register.codes, DEFAULT_SETTINGS
        )
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*create_month#\d+ >= 202311", scan.toString()
    )
    partitions_read = scan.metrics().apply("numPartitions").value()
    assert partitions_read == sum(month >= 202311 for month in months) < len(months)
