"""Check catalog query results on the sample, messy and empty extracts."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from addrecon.queries.catalog import QUERIES

# These results are approximate or not fully specified. Other modules test their guarantees.
QUERIES_WITHOUT_SQL = {
    "approx_latency_quantiles",
    "approx_lookup_volume",
    "chained_runs_history",
    "hot_lookup_keys",
    "lookup_request_batches",
    "predict_missing_suburb",
    "rank_ambiguous_matches",
    "recheck_published_repairs",
    "register_commit_sequence",
    "resolve_remaining_exceptions",
    "review_sample",
    "split_shared_addresses",
    "undo_address_update",
}

# Invariants that every result row must satisfy, regardless of the input data.
ROW_INVARIANTS = {
    "ambiguity_causes": lambda row: row.addresses <= row.records <= row.match_rows,
    "chained_runs_history": lambda row: (row.base_run_id is None)
    == (row.run_id == "initial"),
    "daily_window_load": lambda row: (
        max(row.new_properties, row.window_addresses) <= row.window_properties
    ),
    "duplicate_principal_records": lambda row: row.survivor_objectid <= row.objectid,
    "incomplete_backlog": lambda row: row.aged_out <= row.incomplete <= row.properties,
    "lot_coverage": lambda row: row.propids <= row.xref_rows,
    "match_indicator": lambda row: row.candidate_rows > row.hidden_properties,
    "repeat_run": lambda row: row.first_updates + row.second_updates > 0,
    "shared_address_conflicts": lambda row: (
        (row.overridden == 0) == (row.variants == 1)
        and row.overridden < row.updates <= row.properties_at_address
    ),
    "split_shared_addresses": lambda row: (
        (row.action == "MOVED") == (row.address_id != row.old_address_id)
    ),
    "stream_authority_changes": lambda row: row.changes < row.sightings,
}

# Filtering each query on the given column value yields exactly the keys of another query.
MATCHING_KEY_CASES = {
    "auto_created_exclusions": (
        "verdict",
        "SELECTED",
        "property_id",
        "auto_created_candidates",
    ),
    "chained_runs_history": (
        "run_id",
        "20240201_000000",
        "address_id",
        "address_updates",
    ),
    "match_indicator": ("side", "left_only", "address_id", "unmatched_report"),
}


@pytest.fixture(scope="module", params=["sample_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    """Run the selected queries concurrently, since each is too small to use all the cores."""

    def run_query(name):
        result_df = QUERIES[name](spark, data_dir)
        return result_df.columns, result_df.collect()

    query_names = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    )
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_query_without_sql_is_empty_iff_input_is_empty(
    name, data_dir, empty_dir, results
):
    _, rows = results[name].result()
    assert bool(rows) == (data_dir != empty_dir)


@pytest.mark.parametrize("name", ROW_INVARIANTS)
def test_all_rows_satisfy_invariant(name, results):
    assert [
        row for row in results[name].result()[1] if not ROW_INVARIANTS[name](row)
    ] == []
