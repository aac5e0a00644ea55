"""Large id sets used by a run or its undo are not broadcast through the driver."""

from addrecon.operators.reports import unmatched_report
from addrecon.sources.extract import read_register
from tests.compare import get_physical_plan


def test_large_set_of_matched_addresses_is_not_broadcast(spark, empty_dir):
    read_register(spark, empty_dir)
    candidates_df = spark.range(2_000_000).selectExpr("id AS address_id")
    unmatched_df = unmatched_report(
        candidates_df, candidates_df.filter("address_id % 5 = 0")
    )
    count_df = unmatched_df.selectExpr("count(*)")
    assert count_df.collect() == [(1_600_000,)]
    assert "BroadcastExchange" not in get_physical_plan(count_df)
