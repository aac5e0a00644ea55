"""Diffing two table snapshots does not buffer both in task memory."""

from addrecon.operators.differences import diff_rows
from addrecon.sources.extract import read_table
from tests.compare import get_physical_plan


def test_diff_of_small_partitions_avoids_sort(spark, messy_dir, no_broadcasts):
    before_df = read_table(spark, messy_dir, "reg_address")
    diff_df = diff_rows(before_df, before_df.filter("address_id % 2 = 0"))
    removed_count = before_df.filter("address_id % 2 <> 0").count()
    assert (
        removed_count
        and [row.change for row in diff_df.collect()] == ["REMOVED"] * removed_count
    )
    assert "Sort [" not in get_physical_plan(diff_df).partition("== Initial Plan ==")[0]
