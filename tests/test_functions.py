"""Tests for column expressions."""

import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from addrecon.functions.addresses import address_label, is_incomplete, suburb_label
from addrecon.functions.keys import normalize_lot_key, lot_key, unique_id
from addrecon.functions.text import empty_to_null, hash_columns, title_case
from addrecon.functions.times import (
    timestamp_literal,
    time_bucket_start,
    format_timestamp,
)
from addrecon.settings import RunSettings
from tests.extracts import AS_OF, DST_GAP_TIME, make_df

STREET = {"road_1_name": "Gorse", "road_1_type": "Street"}
LABEL_CASES = [
    ({}, None),
    ({"building_name": "", "road_1_suffix": "North", "unit_no": 4}, None),
    ({"building_name": "Depot"}, "Depot,"),
    ({"house_no_1": 1, "house_no_2": 3, **STREET}, "1-3 Gorse Street"),
    (
        {"house_no_1": 1, "house_no_2": 3, "house_no_2_suffix": "B", **STREET},
        "1-3B  Gorse Street",
    ),
    (
        {
            "level_type": "Level",
            "level_no": "2",
            "unit_type": "Unit",
            "unit_no": 5,
            "house_no_1": 10,
            "house_no_1_suffix": "A",
            **STREET,
        },
        "Level 2 ,Unit 5/10A Gorse Street",
    ),
    (
        {
            "lot_no": "7",
            "road_2_name": "Mill",
            "road_2_type": "Road",
            "location_descriptor": "Rear",
            **STREET,
        },
        "Lot 7, Gorse Street / Mill Road, Rear",
    ),
]


def values(df, column):
    return [row[0] for row in df.select(column).collect()]


def make_names_df(spark, *names):
    return make_df(spark, "reg_suburb", *({"name": name} for name in names))


def test_address_label(spark):
    addresses_df = make_df(
        spark, "reg_address", *(address for address, _ in LABEL_CASES)
    )
    assert values(addresses_df, address_label()) == [label for _, label in LABEL_CASES]


def test_suburb_label(spark):
    suburbs_df = make_df(
        spark,
        "reg_suburb",
        {"name": " Velnith  ", "postcode": 8000},
        {"name": "Velnith"},
        {"name": "", "postcode": 1},
    )
    assert values(suburbs_df, suburb_label()) == [" Velnith 8000", "Velnith ", None]


def test_empty_string_is_missing_but_space_and_zero_are_not(spark):
    addresses_df = make_df(
        spark,
        "reg_address",
        {"building_name": "Depot"},
        {"lot_no": ""},
        {"lot_no": " "},
        {"house_no_1": 0},
    )
    assert values(addresses_df, is_incomplete()) == [True, True, False, False]
    assert values(empty_to_null(addresses_df), "lot_no") == [None, None, " ", None]


def test_lot_key_keeps_delimiters_for_null_components(spark):
    lots_df = make_df(
        spark, "reg_lot", {"plan_type": "DP", "lot_no": "1", "plan_no": "75"}, {}
    )
    assert values(lots_df, lot_key()) == ["DP/1//75", "///"]


def test_normalize_lot_key(spark):
    keys_df = make_names_df(spark, " dp/007//10 ", "00", "SP/0 01/0A/100")
    assert values(keys_df, normalize_lot_key("name")) == [
        "DP/7//10",
        "0",
        "SP/1/0A/100",
    ]


def test_unique_id_prefers_strata_id_even_when_zero(spark):
    xref_df = make_df(
        spark,
        "lot_xref",
        {"propid": 5, "sppropid": 9},
        {"propid": 5},
        {"propid": 5, "sppropid": 0},
        {},
    )
    assert values(xref_df, unique_id()) == [9, 5, 0, 0]


def test_title_case_matches_str_title_on_random_text(spark):
    rng = random.Random(0)
    names = [
        "".join(rng.choices("abZQéÉöÖłЖ  '-1,\n\t\\$_", k=rng.randint(0, 14)))
        for _ in range(3000)
    ]
    assert values(make_names_df(spark, *names), title_case("name")) == [
        name.title() for name in names
    ]


def test_hash_columns_distinguishes_values_shifted_between_columns(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
        ("a", None),
    ]
    lots_df = make_df(
        spark, "reg_lot", *({"lot_no": a, "plan_no": b} for a, b in pairs)
    )
    assert len(set(values(lots_df, F.hex(hash_columns("lot_no", "plan_no"))))) == len(
        set(pairs)
    )


def test_timestamp_functions_ignore_session_time_zone(spark):
    timestamps_df = spark.range(1).select(timestamp_literal(DST_GAP_TIME).alias("at"))
    assert values(timestamps_df, time_bucket_start("at", timedelta(hours=1))) == [
        datetime(2023, 10, 1, 2)
    ]
    assert values(timestamps_df, format_timestamp("at")) == [
        "2023-10-01 02:30:00.000000"
    ]


@pytest.mark.parametrize(
    "wrong", [{"as_of": AS_OF.replace(tzinfo=UTC)}, {"as_of": AS_OF, "window_days": 0}]
)
def test_run_settings_reject_invalid_values(wrong):
    with pytest.raises(ValueError):
        RunSettings(**wrong)
