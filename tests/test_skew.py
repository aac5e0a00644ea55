"""Tests that the skew helpers match plain window functions and spread hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from addrecon.operators import skew
from addrecon.operators.lookup import Lookup
from addrecon.operators.matching import summarize_property_matches
from addrecon.sources.scratch import stage
from tests.compare import to_multiset

NUM_ROWS = 30_000


@pytest.fixture
def rows(spark, configure):
    """Build a DataFrame with half its rows on key 0, and scale Spark's thresholds to its size."""
    configure(
        {
            "spark.sql.shuffle.partitions": "12",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        }
    )
    return spark.range(NUM_ROWS, numPartitions=12).selectExpr(
        "id", "IF(id % 2 = 0, 0, id % 1001) AS key", "xxhash64(id) % 50 AS value"
    )


def assert_balanced_and_equal(actual_df, expected_df):
    actual_rows = actual_df.select(
        *expected_df.columns, F.spark_partition_id()
    ).collect()
    assert to_multiset(row[:-1] for row in actual_rows) == to_multiset(
        expected_df.collect()
    )
    assert max(to_multiset(row[-1:] for row in actual_rows).values()) < NUM_ROWS / 5


def test_join_summary(rows):
    joined_df = skew.join_summary(rows, rows.groupBy("key").count(), ["key"])
    assert_balanced_and_equal(
        joined_df,
        rows.withColumn("count", F.count("*").over(Window.partitionBy("key"))),
    )


def test_join_many_balances_many_to_many_fan_out(rows, monkeypatch):
    monkeypatch.setattr(skew, "CELL_ROWS", 200)
    left_df = rows.filter("id < 400").select("key", "value")
    right_df = rows.filter("id < 300").select("key", "id")
    assert_balanced_and_equal(
        skew.join_many(left_df, right_df, ["key"]), left_df.join(right_df, "key")
    )


def test_group_totals(rows):
    aggregations = {
        ("key",): {"total": (F.sum, "value"), "first": (F.min, "id")},
        ("value",): {"last": (F.max, "id")},
    }
    expected_df = rows.selectExpr(
        "*",
        "sum(value) OVER (PARTITION BY key) AS total",
        "min(id) OVER (PARTITION BY key) AS first",
        "max(id) OVER (PARTITION BY value) AS last",
    )
    assert_balanced_and_equal(
        skew.with_group_totals(rows, ["id"], aggregations), expected_df
    )


def test_rank(rows):
    order_by = [F.desc("value"), F.asc("id")]
    expected_df = rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy("key").orderBy(*order_by))
    )
    assert_balanced_and_equal(
        skew.with_rank(rows, ["key"], order_by, "rank"), expected_df
    )


def test_running_totals(rows):
    range_bucket = F.expr(f"id * {skew.NUM_BANDS} DIV {NUM_ROWS}")
    expected_df = rows.withColumn("so_far", F.sum("value").over(Window.orderBy("id")))
    assert_balanced_and_equal(
        skew.with_running_totals(rows, F.col("id"), range_bucket, so_far="value"),
        expected_df,
    )


def test_top_n_per_group(rows):
    ranked_df = rows.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY value, id) AS n"
    )
    top_n_df = skew.top_n_per_group(rows, ["key"], ["value", "id"], 3)
    assert to_multiset(top_n_df.collect()) == to_multiset(
        ranked_df.filter("n <= 3").drop("n").collect()
    )


def test_broadcasts_only_below_size_threshold(rows, monkeypatch):
    lookup_df = stage(rows.select("id"), "list")

    def is_broadcast():
        joined_df = rows.join(skew.broadcast_if_small(lookup_df), "id")
        return (
            "BroadcastHashJoin"
            in joined_df._jdf.queryExecution().executedPlan().toString()
        )

    assert is_broadcast()
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1000)
    assert not is_broadcast()


def test_match_summary_avoids_materializing_ten_billion_pairs_for_hot_key(spark):
    ids_df = spark.range(100_000)
    lookup = Lookup(
        candidates=ids_df.selectExpr(
            "id AS property_id",
            "'Parks' AS current_responsible_party",
            "id AS address_id",
            "string(id) AS ptlotsecpn",
        ),
        xref=ids_df.selectExpr(
            "string(id) AS ptlotsecpn",
            "1L AS propid",
            "1L AS sppropid",
            "1L AS unique_id",
        ),
        records=ids_df.selectExpr("id AS objectid", "1L AS unique_id"),
    )
    assert summarize_property_matches(lookup).groupBy("single").count().collect() == [
        (False, 100_000)
    ]
