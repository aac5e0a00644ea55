"""Small lookup tables use about their own size in driver memory, and hashed-key joins are exact."""

import pytest

from addrecon.operators import validation
from addrecon.operators.skew import equal_by_hash
from addrecon.sources.extract import read_tables
from tests.compare import to_multiset, collect_with_plan_leaves


def test_suburb_and_type_broadcasts_stay_small(spark, messy_dir):
    tables = read_tables(
        spark, messy_dir, "authority_address", "reg_suburb", "reg_code"
    )
    _, (_, *broadcasts) = collect_with_plan_leaves(validation.with_validity(*tables))
    sizes = [broadcast.getRuntimeStatistics().sizeInBytes() for broadcast in broadcasts]
    assert len(sizes) == 5 and max(sizes) < 2 * 1024 * 1024


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hashed_key_join_matches_equi_join(spark, how):
    # Spark's hash functions skip nulls, so some of these rows collide without being equal.
    values = [
        ("a", "b"),
        ("a", "b"),
        ("A", "b"),
        ("", ""),
        ("a", None),
        (None, "a"),
        (None, None),
    ]
    left = spark.createDataFrame(
        [(*row, 7) for row in values], "a string, b string, c int"
    )
    right = spark.createDataFrame(
        [(*row, 7) for row in values[2:]], "x string, y string, z long"
    )
    actual_df = left.join(right, equal_by_hash({"a": "x", "b": "y", "c": "z"}), how)
    expected_df = left.join(
        right, [left.a == right.x, left.b == right.y, left.c == right.z], how
    )
    assert to_multiset(actual_df.collect()) == to_multiset(expected_df.collect())
