"""Tests that split planning broadcasts only the groups being moved."""

from dataclasses import replace

from addrecon.operators.splitting import plan_moves
from addrecon.schemas import SCHEMAS
from addrecon.sources.extract import read_register
from tests.compare import collect_with_plan_leaves


def test_broadcast_stays_small_when_few_groups_move(spark, empty_dir):
    ids_df = spark.range(100).selectExpr(
        "id AS property_id", "1L AS address_id", "id AS house_no_1"
    )
    register = replace(
        read_register(spark, empty_dir), properties=ids_df.to(SCHEMAS["reg_property"])
    )
    updates_df = ids_df.to(SCHEMAS["reg_address"]).selectExpr(
        "*", "house_no_1 AS property_id"
    )
    moves_df = plan_moves(updates_df, register).select("action", "address_id")
    actual, (_, broadcast_stage) = collect_with_plan_leaves(moves_df)
    assert sorted(actual.elements()) == [
        ("MOVED", address_id) for address_id in range(2, 102)
    ]
    assert broadcast_stage.getRuntimeStatistics().sizeInBytes() < 2 * 1024 * 1024
