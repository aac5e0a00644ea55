"""Tests that upserting responses into the address snapshot sorts only records that share a key."""

import pytest

from addrecon.operators.bloom import split_by_bloom_filter
from addrecon.operators.snapshots import upsert_records
from addrecon.schemas import SCHEMAS
from addrecon.sources.scratch import stage
from tests.compare import to_multiset, collect_with_plan_leaves

NUM_RECORDS = 5_000


@pytest.fixture
def records(spark):
    """Return a factory that builds authority records from (objectid, roadname) pairs."""

    def make_records(pairs):
        df = spark.createDataFrame(pairs, "objectid long, roadname string")
        return stage(df.to(SCHEMAS["authority_address"].toNullable()), "records")

    return make_records


def test_records_without_updates_or_duplicates_are_not_shuffled(records, no_broadcasts):
    road_names = {
        objectid: "Mill" if objectid % 2 else "" for objectid in range(NUM_RECORDS)
    }
    existing_df = records(
        [*road_names.items(), (5, "Mill"), (None, "Ash"), (None, "Ash")]
    )
    updates_df = records([(1, "Mill"), (3, "Gorse"), (NUM_RECORDS, "New")]).selectExpr(
        "*",
        "1 AS sent_at",
        "1 AS response_id",
        "1 AS feature_no",
        "string(NULL) AS bad_feature",
    )
    merged_df = upsert_records(existing_df, updates_df).select(
        "objectid", "roadname", "action"
    )
    actual, plan_leaves = collect_with_plan_leaves(merged_df)

    expected = {
        objectid: (name or None, "KEPT") for objectid, name in road_names.items()
    } | {
        None: ("Ash", "KEPT"),
        1: ("Mill", "UNCHANGED"),
        3: ("Gorse", "UPDATED"),
        NUM_RECORDS: ("New", "INSERTED"),
    }
    assert actual == to_multiset(
        (objectid, *values) for objectid, values in expected.items()
    )
    (shuffle_stage,) = (
        leaf for leaf in plan_leaves if leaf.nodeName() == "ShuffleQueryStage"
    )
    assert shuffle_stage.getRuntimeStatistics().rowCount().get() < NUM_RECORDS / 100


@pytest.mark.parametrize(("keys", "max_blocks"), [(0, 1), (100, 1), (200, 1), (200, 8)])
def test_bloom_filter_split_preserves_all_rows_at_any_saturation(
    spark, no_broadcasts, keys, max_blocks
):
    splits = split_by_bloom_filter(
        spark.range(1_000), spark.range(keys), "id", max_blocks
    )
    candidate_ids, unmatched_ids = ([row.id for row in df.collect()] for df in splits)
    assert sorted(candidate_ids + unmatched_ids) == list(range(1_000))
    assert set(range(keys)) <= set(candidate_ids)
