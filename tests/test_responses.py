"""Validation and type casting of raw responses. All test bodies, valid or corrupt, are synthetic."""

import json
import tracemalloc

import pytest
from pyspark.errors import PythonException

from addrecon.functions.answers import parse_response
from addrecon.operators import responses
from addrecon.operators.requests import ADDRESS_LAYER, LOT_LAYER
from addrecon.plans.response_log import ResponseLog
from tests.compare import to_multiset, index_by_key
from tests.extracts import make_response_body, days_ago, make_df, make_response_row

VERDICT_CASES = {
    None: ("MALFORMED", None),
    " ": ("MALFORMED", None),
    "null": ("MALFORMED", None),
    "<html>Down</html>": ("MALFORMED", None),
    '{"features": [{': ("MALFORMED", None),
    '{"features": []} and more': ("MALFORMED", None),
    '{"features": []}{"features": []}': ("MALFORMED", None),
    '{"features": []},{}': ("MALFORMED", None),
    '{"features": []}]': ("MALFORMED", None),
    '{"features":[]},18': ("MALFORMED", None),
    '{"features":[]},25] junk!': ("MALFORMED", None),
    '[{"features": []}]': ("MALFORMED", None),
    "{'features': []}": ("MALFORMED", None),
    '{"features": [1,]}': ("MALFORMED", None),
    '{"features": [NaN]}': ("MALFORMED", None),
    "{}": ("NO_FEATURES", None),
    '{"Features": []}': ("NO_FEATURES", None),
    '{"features": "[]"}': ("NO_FEATURES", None),
    '{"features": {}, "exceededTransferLimit": true}': ("NO_FEATURES", None),
    '{"error": {"features": []}}': ("NO_FEATURES", None),
    '\n{ "more": 1,\t"features" : [ ] }\n': ("EMPTY", 0),
    '{"features": [], "exceededTransferLimit": "true"}': ("EMPTY", 0),
    '{"features": [1], "features": []}': ("EMPTY", 0),
    '{"exceededTransferLimit": true, "features": []}': ("TRUNCATED", 0),
    '{"features": [1, null, "é", [], {}], "exceededTransferLimit": false}': ("OK", 5),
}

INVALID_VALUE = "bad"

# Maps each raw JSON postcode to its expected parsed value.
NUMBERS = {
    "12": 12,
    "12.0": 12,
    "12.7": 12,
    "-12.7": -12,
    "1.2e1": 12,
    "1e9": 10**9,
    "1e-9": 0,
    '"012"': 12,
    '"-12.9"': -12,
    "2147483647.9": 2**31 - 1,
    "null": None,
    '""': None,
    "2147483648": INVALID_VALUE,
    "1e10": INVALID_VALUE,
    '"12A"': INVALID_VALUE,
    '" 12"': INVALID_VALUE,
    '"12\\n"': INVALID_VALUE,
    '"1.0E9"': INVALID_VALUE,
    "true": INVALID_VALUE,
    "[12]": INVALID_VALUE,
}


def log(spark, *rows):
    return make_df(spark, "service_response", *rows)


@pytest.fixture(scope="module")
def screened(spark):
    rows = (
        make_response_row(response_id, body)
        for response_id, body in enumerate(VERDICT_CASES)
    )
    return dict(
        zip(VERDICT_CASES, responses.screen(log(spark, *rows)).collect(), strict=True)
    )


@pytest.fixture(scope="module")
def typed(spark):
    features = ",".join(
        f'{{"attributes": {{"postcode": {raw_value}}}}}' for raw_value in NUMBERS
    )
    log_df = log(
        spark, make_response_row(1, f'{{"features": [{features}]}}', layer="address")
    )
    return dict(
        zip(NUMBERS, responses.unpack(log_df, ADDRESS_LAYER).collect(), strict=True)
    )


@pytest.mark.parametrize("body", VERDICT_CASES)
def test_classifies_response_body(screened, body):
    assert (screened[body].verdict, screened[body].feature_count) == VERDICT_CASES[body]


@pytest.mark.parametrize("sent", NUMBERS)
def test_casts_numeric_attribute(typed, sent):
    assert (
        INVALID_VALUE if typed[sent].bad_feature else typed[sent].postcode
    ) == NUMBERS[sent]


def test_features_preserve_position_text_and_precision(spark):
    body = """{"features": [7, {"attributes": {"unitnumber": "n/a"}}, {"attributes":
        {"objectid": 9007199254740993.5, "levelnumber": 3,
         "roadname": " \\u00c9\\"\\n", "RoadType": "ST"}}]}"""
    unpacked_df = responses.unpack(
        log(spark, make_response_row(1, body, layer="address")), ADDRESS_LAYER
    )
    features_df = responses.get_address_features(unpacked_df).select(
        "feature_no", "objectid", "levelnumber", "roadname", "roadtype", "unique_id"
    )
    assert to_multiset(features_df.collect()) == to_multiset(
        [(1, None, None, None, None, 0), (3, 9007199254740993, "3", ' É"\n', None, 0)]
    )


def test_scientific_notation_preserves_exact_value(spark):
    cases = [
        ("levelnumber", "1e2", "100"),
        ("levelnumber", "1E7", "10000000"),
        ("levelnumber", "30.0", "30"),
        ("levelnumber", "0.0", "0"),
        ("levelnumber", "25e-1", "2.5"),
        ("levelnumber", "true", "true"),
        ("levelnumber", '"\\ud800"', "?"),
        ("objectid", "12345678901234567e0", 12345678901234567),
        ("objectid", "9.223372036854775807e18", 2**63 - 1),
        ("objectid", "-9.223372036854775808e18", -(2**63)),
        ("objectid", "9.223372036854775808e18", INVALID_VALUE),
        ("objectid", "1e999999999", INVALID_VALUE),
        ("objectid", "1e-999999999", 0),
        ("objectid", "9" * 5000, INVALID_VALUE),
    ]
    features = ",".join(
        f'{{"attributes": {{"{name}": {raw_value}}}}}' for name, raw_value, _ in cases
    )
    log_df = log(
        spark, make_response_row(1, f'{{"features": [{features}]}}', layer="address")
    )
    rows = responses.unpack(log_df, ADDRESS_LAYER).collect()
    parsed_values = [
        INVALID_VALUE if row.bad_feature else row[case[0]]
        for row, case in zip(rows, cases, strict=True)
    ]
    assert parsed_values == [case[2] for case in cases]


def test_large_body_is_not_treated_as_malformed(spark):
    many_features_body = make_response_body(
        *[{"propid": 1, "note": "x" * 100_000}] * 1401
    )
    long_string_body = make_response_body({"propid": 2, "ptlotsecpn": "x" * 21_000_000})
    unpacked_df = responses.unpack(
        log(
            spark,
            make_response_row(1, many_features_body),
            make_response_row(2, long_string_body),
        ),
        LOT_LAYER,
    )
    xref_df = responses.xref_rows(unpacked_df).selectExpr(
        "propid", "feature_no", "length(ptlotsecpn)"
    )
    assert sorted(xref_df.collect()) == [
        *((1, n, None) for n in range(1, 1402)),
        (2, 1, 21_000_000),
    ]


@pytest.mark.parametrize("window", [1, 2, 3, 7, 40])
def test_parse_result_is_independent_of_window_size(window):
    def materialize(parsed):
        return parsed and (
            *parsed[:2],
            [feature for batch in parsed.batches for feature in batch],
        )

    features = " ,".join(
        f'{{"attributes": {{"né🙂": {raw_value}}}}},{raw_value}'
        for raw_value in NUMBERS
    )
    complex_body = f'{{"fields": [[1], 2], "n": -1.5e+10, "features": [{features}], "x": "\\"]"}} '.encode()
    bodies = [body.encode() for body in VERDICT_CASES if body] + [
        complex_body.replace(b"\xa9", b"\xff")
    ]
    bodies += [complex_body[:end] for end in range(0, len(complex_body), 13)] + [
        complex_body
    ]
    bodies += [
        complex_body[:offset] + complex_body[offset + 1 :]
        for offset in range(0, len(complex_body), 3)
    ]
    for body in bodies:
        assert materialize(parse_response(body, window)) == materialize(
            parse_response(body)
        ), body
    assert parse_response(complex_body, window).feature_count == 2 * len(NUMBERS)


def test_parser_peak_memory_is_fraction_of_body_size():
    body = make_response_body(
        *({"propid": n, "roadname": "É" * 30} for n in range(50_000))
    ).encode()
    tracemalloc.start()
    batches = parse_response(body, 65_536).batches
    total = sum(int(attributes["propid"]) for batch in batches for attributes in batch)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert total == sum(range(50_000)) and peak_bytes < len(body) / 10


def test_nesting_beyond_recursion_limit_fails_job(spark):
    body = '{"features": ' + "[" * 500_000 + "]" * 500_000 + "}"
    with pytest.raises(PythonException, match="RecursionError"):
        responses.screen(log(spark, make_response_row(1, body))).collect()


def test_quarantine_deduplicates_invalid_responses_and_features(spark, tmp_path):
    rows = [
        make_response_row(1, "<html>"),
        make_response_row(2, None, status_code=None),
        make_response_row(3, make_response_body({"propid": 5}, {"propid": "n/a"})),
    ]
    job = ResponseLog(log(spark, *rows, *rows), str(tmp_path), "run")
    for step in (job.screen, job.as_authority):
        step()
        assert to_multiset(
            job.table("quarantine/responses").read().collect()
        ) == to_multiset(
            [(1, "lot", "MALFORMED", "<html>"), (2, "lot", "NO_RESPONSE", None)]
        )
    (invalid_row,) = job.table("quarantine/lot_features").read().collect()
    assert (
        invalid_row.response_id,
        invalid_row.feature_no,
        json.loads(invalid_row.bad_feature),
    ) == (
        3,
        2,
        {"attributes": {"propid": "n/a"}},
    )


def test_unanswered_requests_are_written_with_where_clause(spark, tmp_path):
    rows = [
        make_response_row(n, "", request_id=1, attempt=n, where_clause="given up")
        for n in range(1, 11)
    ]
    rows += [make_response_row(11, "", request_id=2, where_clause="waiting")] * 10
    rows += [
        make_response_row(12, "", request_id=3),
        make_response_row(13, make_response_body(), request_id=3, attempt=2),
    ]
    job = ResponseLog(log(spark, *rows), str(tmp_path), "run")
    assert (
        index_by_key(job.settle_requests(), "request_id")[3].accepted_response_id == 13
    )
    unanswered_df = (
        job.table("unanswered_requests").read().select("outcome", "where_clause")
    )
    assert to_multiset(unanswered_df.collect()) == to_multiset(
        [("EXHAUSTED", "given up"), ("PENDING", "waiting")]
    )


def test_only_complete_response_deletes_lot(spark, tmp_path):
    existing_df = make_df(
        spark,
        "lot_xref",
        *(
            {"ptlotsecpn": key, "propid": 1}
            for key in ("o'gone", "cut", "bad", "moved")
        ),
    )
    rows = [
        make_response_row(
            1,
            make_response_body({"ptlotsecpn": "moved", "propid": 2}),
            where_clause="ptlotsecpn in ('o''gone','moved')",
        ),
        make_response_row(
            2,
            make_response_body({"ptlotsecpn": "moved", "propid": 3}),
            where_clause="ptlotsecpn in ('moved')",
            sent_at=days_ago(20),
        ),
        make_response_row(
            3,
            make_response_body(exceededTransferLimit=True),
            where_clause="ptlotsecpn in ('cut')",
        ),
        make_response_row(
            4,
            make_response_body({"propid": "n/a"}),
            where_clause="ptlotsecpn in ('bad')",
        ),
    ]
    refreshed_df = ResponseLog(log(spark, *rows), str(tmp_path), "run").refresh_xref(
        existing_df
    )
    assert to_multiset(refreshed_df.drop("sppropid").collect()) == to_multiset(
        [("cut", 1, None), ("bad", 1, None), ("moved", 2, 1)]
    )


@pytest.mark.parametrize(
    "layer", [LOT_LAYER, ADDRESS_LAYER], ids=lambda layer: layer.name
)
def test_filters_do_not_cause_duplicate_body_parsing(spark, messy_dir, layer):
    log_df = spark.read.parquet(f"{messy_dir}/service_response.parquet")
    usable_df = responses.get_valid_features(responses.unpack(log_df, layer)).filter(
        responses.is_usable()
    )
    assert (
        usable_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("parse_answers(")
        == 1
    )
