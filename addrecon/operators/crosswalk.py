"""Build the crosswalk from current properties to their principal authority records.

Unlike a run's matching step, the crosswalk ignores the state of the address and joins on both
``propid`` and ``sppropid``, so id collisions do not create false links.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from addrecon.functions.keys import has_propid, is_principal, unique_id
from addrecon.functions.text import normalize_text
from addrecon.functions.times import is_current
from addrecon.operators.lookup import AuthoritySnapshot
from addrecon.operators.lots import with_lot_keys
from addrecon.operators.skew import (
    broadcast_if_small,
    join_many,
    join_summary,
    with_group_totals,
)
from addrecon.operators.validation import deduplicate_records
from addrecon.sources.extract import Register
from addrecon.sources.scratch import stage

# Encodes (propid, sppropid) without nulls so that it works as a plain equi-join key.
_SITE_KEY_COLUMNS = ("propid", "is_strata", "unique_id")


def build_property_links(
    register: Register, authority: AuthoritySnapshot, attributes: Sequence[str] = ()
) -> DataFrame:
    """Return one row per current property and record linked by its lots, with ``attributes``.

    ``lot_keys`` counts the lot keys that link the pair. ``records_of_property`` and
    ``properties_of_record`` count the rows with the same property and record, respectively.
    """
    xref = _with_site_key(authority.xref, "ptlotsecpn").distinct()
    principal_records = authority.addresses.filter(is_principal())
    records = stage(
        _with_site_key(principal_records, "objectid", *attributes).distinct(), "sites"
    )
    record_counts = records.groupBy(*_SITE_KEY_COLUMNS).agg(
        F.count("*").alias("records")
    )
    matched_xref = stage(
        join_summary(xref, record_counts, _SITE_KEY_COLUMNS), "site_leads"
    )
    site_links = (
        join_many(
            _get_current_lot_keys(register).distinct(), matched_xref, ["ptlotsecpn"]
        )
        .groupBy("property_id", "address_id", *_SITE_KEY_COLUMNS, "records")
        .agg(F.count("*").alias("lot_keys"))
    )
    links_with_counts = with_group_totals(
        stage(site_links, "site_links"),
        ["property_id", *_SITE_KEY_COLUMNS],
        {
            ("property_id",): {"records_of_property": (F.sum, "records")},
            _SITE_KEY_COLUMNS: {"properties_of_record": (F.sum, F.lit(1))},
        },
    )
    return join_many(links_with_counts, records, _SITE_KEY_COLUMNS).select(
        "property_id",
        "address_id",
        "objectid",
        "lot_keys",
        "records_of_property",
        "properties_of_record",
        *attributes,
    )


def get_single_record_matches(
    register: Register, authority: AuthoritySnapshot, attributes: Sequence[str]
) -> DataFrame:
    """Return current properties that match exactly one record, with that record's ``attributes``.

    A match is unique when the minimum and maximum matched ``objectid`` are equal, which avoids
    materializing the individual links.
    """
    principal_records = authority.addresses.filter(is_principal() & has_propid())
    min_max_aggs = [F.min("least").alias("least"), F.max("greatest").alias("greatest")]
    site_bounds = (
        _with_site_key(principal_records, "objectid")
        .groupBy(*_SITE_KEY_COLUMNS)
        .agg(F.min("objectid").alias("least"), F.max("objectid").alias("greatest"))
    )
    lot_key_bounds = (
        join_summary(
            _with_site_key(authority.xref, "ptlotsecpn"), site_bounds, _SITE_KEY_COLUMNS
        )
        .groupBy("ptlotsecpn")
        .agg(*min_max_aggs)
    )
    return (
        join_summary(_get_current_lot_keys(register), lot_key_bounds, ["ptlotsecpn"])
        .groupBy("property_id", "address_id")
        .agg(*min_max_aggs)
        .filter("least = greatest")
        .selectExpr("property_id", "address_id", "least AS objectid")
        .join(deduplicate_records(principal_records, attributes), "objectid")
    )


def detect_address_drift(register: Register, authority: AuthoritySnapshot) -> DataFrame:
    """Find stored street addresses that differ from their single match, flagging each component."""
    attributes = (
        "housenumberfirst",
        "roadname",
        "roadtype",
        "unitnumber",
        "suburbname",
        "postcode",
    )
    suburbs = register.suburbs.selectExpr(
        "suburb_id", "name AS stored_suburb", "postcode AS stored_postcode"
    )
    street_addresses = register.addresses.filter(
        F.isnotnull("house_no_1") | normalize_text("road_1_name").isNotNull()
    )
    same_suburb = normalize_text("stored_suburb").eqNullSafe(
        normalize_text("suburbname")
    )
    match_conditions = {
        "house_differs": F.expr("house_no_1 <=> housenumberfirst"),
        "road_name_differs": normalize_text("road_1_name").eqNullSafe(
            normalize_text("roadname")
        ),
        "road_type_differs": normalize_text("road_1_type").eqNullSafe(
            normalize_text("roadtype")
        ),
        "unit_differs": F.expr("unit_no <=> unitnumber"),
        "suburb_differs": same_suburb & F.expr("stored_postcode <=> postcode"),
    }
    return (
        get_single_record_matches(register, authority, attributes)
        .join(street_addresses, "address_id")
        .join(broadcast_if_small(suburbs), "suburb_id", "left")
        .select(
            "property_id",
            "address_id",
            "objectid",
            *((~is_match).alias(name) for name, is_match in match_conditions.items()),
        )
        .filter(" OR ".join(match_conditions))
    )


def _with_site_key(df: DataFrame, *columns: str) -> DataFrame:
    site_key = [
        "propid",
        F.isnotnull("sppropid").alias("is_strata"),
        unique_id().alias("unique_id"),
    ]
    return df.filter(has_propid()).select(*columns, *site_key)


def _get_current_lot_keys(register: Register) -> DataFrame:
    current_properties = register.properties.filter(is_current()).select(
        "property_id", "address_id"
    )
    return with_lot_keys(current_properties, register.property_lots, register.lots)
