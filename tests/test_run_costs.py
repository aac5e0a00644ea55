"""Steps executed on every run avoid unnecessary shuffles and data copies."""

import re

from addrecon.operators.lookup import AuthoritySnapshot, find_records
from addrecon.operators.skew import join_stored_table
from addrecon.queries import steps
from addrecon.sources.layout import RANGE_LAYOUT
from addrecon.sources.scratch import stage
from tests.compare import to_multiset, get_reference_rows, get_physical_plan


def test_record_deduplication_groups_by_single_key(spark, messy_dir):
    authority = AuthoritySnapshot.read(spark, messy_dir)
    plan = get_physical_plan(find_records(authority.xref, authority))
    grouping_keys = re.findall(r"HashAggregate\(keys=\[([^]]*)", plan)
    assert grouping_keys and not [keys for keys in grouping_keys if "," in keys]


def test_exception_report_prefilters_records_at_scan(spark, messy_dir, plans):
    report_df = steps.exception_report(spark, messy_dir)
    assert to_multiset(report_df.collect()) == to_multiset(
        get_reference_rows(messy_dir, "exception_report")
    )
    plan_above_scan = plans[-1].partition("/records-")[0]
    assert "BroadcastHashJoin [_block" in plan_above_scan.rpartition("Exchange")[2]


def test_range_partitioned_table_uses_single_shuffle_join(spark, no_broadcasts):
    stored_df = stage(spark.range(1000).selectExpr("id", "-id AS value"), "stored")
    keys_df = spark.sql("SELECT explode(array(7, 7, 8, 5000, NULL)) AS id")
    joined_df = join_stored_table(
        keys_df, stored_df.withMetadata("id", {RANGE_LAYOUT: True}), "id"
    )
    assert get_physical_plan(joined_df).count("SortMergeJoin") == 1
    assert to_multiset(joined_df.collect()) == to_multiset([(7, -7), (7, -7), (8, -8)])
