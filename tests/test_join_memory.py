"""Joins of small partitions hold only one side in task memory and aggregate the result once."""

import re

from addrecon.operators import candidates
from addrecon.queries.common import DEFAULT_SETTINGS
from addrecon.sources.extract import read_register
from tests.compare import to_multiset, get_reference_rows, get_physical_plan


def get_final_plan(df):
    """Return the final adaptive (AQE) plan of a DataFrame that has already been collected."""
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


def test_select_candidates_has_no_sort_and_two_aggregations(
    spark, messy_dir, no_broadcasts
):
    candidates_df = candidates.select_candidates(
        read_register(spark, messy_dir), DEFAULT_SETTINGS
    )
    assert to_multiset(candidates_df.collect()) == to_multiset(
        get_reference_rows(messy_dir, "select_candidates")
    )
    plan = get_final_plan(candidates_df)
    assert "Sort [" not in plan
    # Holdings and candidates each have a partial and a final aggregate around a shuffle.
    assert len(re.findall(r"HashAggregate\(", plan)) == 4
