"""Tests that the two selection rules compute their holdings in separate Spark tasks."""

from pyspark.sql import functions as F

from addrecon.operators import candidates
from addrecon.queries.common import DEFAULT_SETTINGS
from addrecon.sources.extract import read_register


def test_selection_rules_use_disjoint_partitions(
    spark, messy_dir, no_broadcasts, many_partitions, monkeypatch
):
    monkeypatch.setattr(candidates, "_repeated_rows", lambda df, *_: df)
    holdings_df = candidates.select_candidates(
        read_register(spark, messy_dir), DEFAULT_SETTINGS
    )
    rows = holdings_df.withColumn("task", F.spark_partition_id()).collect()
    transacted_tasks = {row.task for row in rows if row.is_transacted}
    created_tasks = {row.task for row in rows if not row.is_transacted}
    assert (
        transacted_tasks
        and created_tasks
        and transacted_tasks.isdisjoint(created_tasks)
    )
