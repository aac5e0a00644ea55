"""Each rewrite task handles one range partition, regardless of how many a commit modifies."""

import re

import pytest

from addrecon.sources.ranged import (
    RANGE_ROWS_SETTING,
    RangePartitionedTable,
    to_changeset,
)
from tests.compare import to_multiset


@pytest.mark.parametrize("touched", [range(8), (1, 4, 7)])
def test_each_modified_range_is_rewritten_by_separate_task(
    spark, tmp_path, configure, touched
):
    configure({RANGE_ROWS_SETTING: "100"})
    df = spark.range(800).selectExpr("id", "'old' AS value")
    table = RangePartitionedTable(spark, str(tmp_path), df.schema.toNullable()).fill(
        df, "first"
    )
    updated_ids = [table.ranges[index].low for index in touched]
    changeset = to_changeset(
        df.filter(df.id.isin(updated_ids)).selectExpr("id", "'new' AS value")
    )

    updated_table = table.revise(changeset, "second")
    rewritten_ranges = set(updated_table.ranges) - set(table.ranges)
    task_ids = {
        re.search(r"part-(\d+)", key_range.file)[1] for key_range in rewritten_ranges
    }
    assert len(rewritten_ranges) == len(task_ids) == len(touched)
    expected_rows = [
        (row_id, "new" if row_id in updated_ids else "old") for row_id in range(800)
    ]
    assert to_multiset(updated_table.read().collect()) == to_multiset(expected_rows)


def test_table_smaller_than_one_range_is_still_partitioned_across_cores(
    spark, tmp_path
):
    df = spark.range(600_000)
    table = RangePartitionedTable(spark, str(tmp_path), df.schema.toNullable()).fill(
        df, "first"
    )
    assert len(table.ranges) == min(3, spark.sparkContext.defaultParallelism)
    assert (
        sum(key_range.rows for key_range in table.ranges)
        == table.read().count()
        == 600_000
    )
