"""A merge shuffles full address rows only for addresses changed by the newer extract."""

import pytest

from addrecon.operators import merging
from addrecon.schemas import SCHEMAS
from addrecon.sources.scratch import stage
from tests.compare import to_multiset, get_physical_plan


@pytest.fixture
def addresses(spark):
    """Return a factory that stages an address table from a mapping of ids to road names."""

    def make_addresses(road_names_by_id):
        df = spark.createDataFrame(
            list(road_names_by_id.items()), "address_id long, road_1_name string"
        )
        return stage(df.fillna(0).to(SCHEMAS["reg_address"]), "addresses")

    return make_addresses


def test_conflicts_prefilter_both_address_tables_at_scan(addresses, no_broadcasts):
    base_df, incoming_df, published_df = (
        addresses({1: "a", 2: road}) for road in "abc"
    )
    diff_df = stage(
        merging.compare_addresses(base_df, incoming_df, published_df), "compared"
    )
    conflicts_df = merging.conflicts(diff_df, incoming_df, published_df)
    assert get_physical_plan(conflicts_df).count("BroadcastHashJoin [_block") == 2
    roads_df = conflicts_df.select(
        "address_id", "dropped_repair.road_1_name", "register_values.road_1_name"
    )
    assert to_multiset(roads_df.collect()) == to_multiset([(2, "c", "b")])


def test_address_changes_prefilter_incoming_addresses(addresses, no_broadcasts):
    base_df = addresses({1: "a", 2: "a", 3: "a"})
    incoming_df = addresses({1: "a", 2: "b", 4: "c"})
    diff_df = stage(
        merging.compare_addresses(base_df, incoming_df, base_df), "compared"
    )
    changes_df = merging.get_address_changes(diff_df, incoming_df)
    assert "BroadcastHashJoin [_block" in get_physical_plan(changes_df)
    actual_rows = changes_df.select("address_id", "road_1_name", "is_removed").collect()
    assert to_multiset(actual_rows) == to_multiset(
        [(2, "b", False), (3, None, True), (4, "c", False)]
    )
