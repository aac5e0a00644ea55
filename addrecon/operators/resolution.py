"""Propose resolutions for a run's exceptions, using rules that mirror manual review.

A property's records agree on a column exactly when its minimum equals its maximum. Both are
aggregated per unique id and then per property, so records are never duplicated across the
properties that share them.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from addrecon.functions.text import normalize_text
from addrecon.operators.lookup import Lookup
from addrecon.operators.matching import AMBIGUOUS_MATCH, VALID, ambiguous_links, links
from addrecon.operators.reports import get_rejections
from addrecon.operators.skew import equal_by_hash, having, join_summary, anti_join
from addrecon.operators.suburbs import suggest_suburbs
from addrecon.operators.validation import (
    OTHER_ADDRESS,
    STREET_ADDRESS,
    TYPE_RULES,
    all_types_valid,
    to_register_addresses,
    with_components,
    with_suburb,
    with_types,
)
from addrecon.schemas import (
    ADDRESS_ATTRIBUTES,
    ADDRESS_VALUES,
    COMPONENTS,
    get_string_columns,
)
from addrecon.sources.extract import Register
from addrecon.sources.scratch import stage

#: The location descriptor of a property whose records cannot be combined into one address.
MULTIPLE_ADDRESSES = "(Multiple Addresses)"

#: The methods ``accept_resolutions`` uses to resolve an ambiguous match, in order of preference.
METHODS = ("MERGED", "RANGE", "NOTE")

#: The record attributes that ``propose_ranges`` reads.
RANGE_ATTRIBUTES = (
    "housenumberfirst",
    "housenumbersecond",
    "roadname",
    "roadtype",
    "roadsuffix",
    "suburbname",
    "postcode",
)

_ROAD_COLUMNS = ("road_1_name", "road_1_type", "road_1_suffix")

# Maps a component name prefix to the components it requires, e.g. a house number requires a road.
_COMPONENT_DEPENDENCIES = {
    "house_no_1": ("road_1_name", "house_no_1"),
    "house_no_2": ("road_1_name", "house_no_1", "house_no_2"),
    "road_1": ("road_1_name",),
    "road_2": ("road_2_name",),
    "unit": ("unit_type", "unit_no"),
    "level": ("level_type", "level_no"),
}

# The components that a method overrides, as SQL over the min/max aggregates.
_OVERRIDES_BY_METHOD = {
    "house_no_1": {"NUMBER_RANGE": "min_house_no_1"},
    "house_no_2": {"NUMBER_RANGE": "last_number"},
    "location_descriptor": {"MULTIPLE_ADDRESSES": f"'{MULTIPLE_ADDRESSES}'"},
}


def merge_compatible(ambiguous: DataFrame, records: DataFrame) -> DataFrame:
    """Return one raw address per property in ``ambiguous_links`` whose records do not conflict."""
    return (
        _aggregate_min_max(ambiguous, records.select("unique_id", *ADDRESS_ATTRIBUTES))
        .filter(_no_conflicts_sql(ADDRESS_ATTRIBUTES))
        .selectExpr(
            "property_id",
            "address_id",
            "record_count",
            *(f"min_{name} AS {name}" for name in ADDRESS_ATTRIBUTES),
        )
    )


def propose_ranges(ambiguous: DataFrame, records: DataFrame) -> DataFrame:
    """Propose a house number range on one road, or else a note, for each multi-record property."""
    return _compute_number_ranges(ambiguous, records).selectExpr(
        "property_id",
        "record_count",
        "IF(is_range, housenumberfirst, NULL) AS house_no_1",
        "IF(is_range, housenumbersecond, NULL) AS house_no_2",
        "IF(is_range, roadname, NULL) AS roadname",
        "IF(is_range, roadtype, NULL) AS roadtype",
        f"IF(is_range, NULL, '{MULTIPLE_ADDRESSES}') AS location_descriptor",
    )


def accept_resolutions(
    lookup: Lookup,
    decisions: DataFrame,
    register: Register,
    methods: Collection[str] = METHODS,
) -> DataFrame:
    """Return an update and its ``method`` for each ambiguous property at an address not yet updated.

    A property is assigned the first applicable method in ``METHODS``, and gets no update if that is
    not in ``methods``. A merge or a range must pass the same validation as a record, or it is
    dropped. A note changes only the location descriptor.
    """
    unresolved = anti_join(
        decisions.filter(f"outcome = '{AMBIGUOUS_MATCH}'").select(
            "property_id", "address_id"
        ),
        decisions.filter(f"outcome = '{VALID}'"),
        "address_id",
    )
    ambiguous = having(ambiguous_links(lookup), unresolved, "property_id")
    merged = merge_compatible(ambiguous, lookup.records).withColumn(
        "method", F.lit("MERGED")
    )
    merged = stage(merged, "merged")
    ranges = anti_join(
        _compute_number_ranges(ambiguous, lookup.records).filter("is_range"),
        merged,
        "property_id",
    )
    ranges = stage(ranges.withColumn("method", F.lit("RANGE")), "ranges")
    proposed = merged.unionByName(ranges, allowMissingColumns=True)
    validated = to_register_addresses(proposed, register.suburbs, register.codes)
    notes = (
        anti_join(unresolved, proposed, "property_id")
        .join(register.addresses, "address_id")
        .withColumns(
            {"method": F.lit("NOTE"), "location_descriptor": F.lit(MULTIPLE_ADDRESSES)}
        )
    )
    columns = ("property_id", "address_id", "method", *ADDRESS_VALUES)
    valid = validated.filter("suburb_valid AND types_valid")
    resolutions = valid.select(*columns).union(notes.select(*columns))
    return resolutions.filter(F.col("method").isin(*methods))


def resolve_exceptions(
    lookup: Lookup, decisions: DataFrame, register: Register, spellings: DataFrame
) -> DataFrame:
    """Derive the best available register address for each rejected property from its records.

    Records are repaired and standardised first, so that ``ST`` and ``Street`` no longer conflict.
    ``method`` is then the first of these that applies:

    * ``SINGLE_RECORD``: there is one record.
    * ``MERGED``: the records have no conflicting values and are coalesced.
    * ``WHOLE_BUILDING``: they share a road and house number, but differ in unit or another detail.
    * ``NUMBER_RANGE``: they are house numbers on one road, combined into a range such as 1-3.
    * ``MULTIPLE_ADDRESSES``: all other cases, flagged in the location descriptor.

    Records in different suburbs, known to the register or not, are always multiple addresses.
    The last three methods keep only the values common to all records. ``suburb_source`` indicates
    whether the suburb came from the ``AUTHORITY``, was ``SUGGESTED`` by fuzzy matching, or remains
    as ``STORED``. ``types_guessed`` flags a type that matched neither a code list nor an alias.

    Args:
        lookup: The run's lookup, with at least the address attributes.
        decisions: The run's decisions.
        register: The register.
        spellings: The code lists with any trusted aliases, from ``spellings_with_aliases``.
    """
    rejected = stage(
        links(lookup).join(get_rejections(decisions), "property_id"), "rejected_links"
    )
    records = _repair_records(
        having(lookup.records, rejected, "unique_id"), register.suburbs, spellings
    )
    not_null_flags = (
        f"{name} IS NOT NULL AS has_{name}" for name in (*COMPONENTS, "place")
    )
    aggregates = _aggregate_min_max(
        rejected, records.selectExpr("*", *not_null_flags), "exception_reason"
    )
    same_road = _no_conflicts_sql([*_ROAD_COLUMNS, "place", "has_place"])
    numbered_on_same_road = (
        f"min_has_house_no_1 AND min_has_road_1_name AND {same_road}"
    )
    stored_addresses = register.addresses.selectExpr(
        "address_id", "nullif(lot_no, '') AS lot_no", "suburb_id AS stored_suburb_id"
    )
    classified = aggregates.join(stored_addresses, "address_id").selectExpr(
        "*",
        "greatest(max_house_no_1, max_house_no_2) AS last_number",
        f"""CASE WHEN record_count = 1 THEN 'SINGLE_RECORD'
                 WHEN {_no_conflicts_sql([*COMPONENTS, 'place'])} THEN 'MERGED'
                 WHEN NOT ({numbered_on_same_road}) THEN 'MULTIPLE_ADDRESSES'
                 WHEN last_number = min_house_no_1 THEN 'WHOLE_BUILDING'
                 ELSE 'NUMBER_RANGE' END AS method""",
        """CASE WHEN min_suburb_id IS NULL OR min_place <> max_place THEN 'STORED'
                WHEN max_suburb_valid THEN 'AUTHORITY'
                ELSE 'SUGGESTED' END AS suburb_source""",
    )
    return classified.selectExpr(
        "property_id",
        "address_id",
        "exception_reason",
        "record_count",
        "method",
        "suburb_source",
        "max_types_guessed AS types_guessed",
        "lot_no",
        *(f"{_proposed_component_sql(name)} AS {name}" for name in COMPONENTS),
        "IF(suburb_source = 'STORED', stored_suburb_id, min_suburb_id) AS suburb_id",
        f"IF(road_1_name IS NULL, {OTHER_ADDRESS}, {STREET_ADDRESS}) AS address_type_id",
    )


def _compute_number_ranges(ambiguous: DataFrame, records: DataFrame) -> DataFrame:
    """Return an ``is_range`` flag and the range attributes for each multi-record property."""
    number_bounds = records.selectExpr(
        "unique_id",
        "housenumberfirst IS NOT NULL AND roadname IS NOT NULL AS numbered",
        """struct(upper(roadname) AS roadname, upper(roadtype) AS roadtype,
                  upper(roadsuffix) AS roadsuffix, upper(suburbname) AS suburbname,
                  postcode) AS road""",
        "housenumberfirst AS first",
        "greatest(housenumberfirst, housenumbersecond) AS last",
    )
    return (
        _aggregate_min_max(ambiguous, number_bounds)
        .filter("record_count > 1")
        .selectExpr(
            "property_id",
            "address_id",
            "record_count",
            "min_numbered AND min_road = max_road AS is_range",
            "min_first AS housenumberfirst",
            "IF(max_last > min_first, max_last, NULL) AS housenumbersecond",
            "min_road.*",
        )
    )


def _aggregate_min_max(
    property_links: DataFrame, records: DataFrame, *group_keys: str
) -> DataFrame:
    """Compute ``record_count`` and each record column's ``min_`` and ``max_`` per linked property."""
    value_columns = [name for name in records.columns if name != "unique_id"]
    agg_specs = [(func, name) for name in value_columns for func in ("min", "max")]
    per_unique_id = (
        having(records, property_links, "unique_id")
        .groupBy("unique_id")
        .agg(
            F.expr("count(*) AS record_count"),
            *(F.expr(f"{func}({name}) AS {func}_{name}") for func, name in agg_specs),
        )
    )
    link_keys = property_links.select(
        "property_id", "address_id", *group_keys, "unique_id"
    ).distinct()
    return (
        join_summary(link_keys, per_unique_id, ["unique_id"])
        .groupBy("property_id", "address_id", *group_keys)
        .agg(
            F.expr("sum(record_count) AS record_count"),
            *(
                F.expr(f"{func}({func}_{name}) AS {func}_{name}")
                for func, name in agg_specs
            ),
        )
    )


def _no_conflicts_sql(columns: Iterable[str]) -> str:
    """Build a SQL predicate that checks each column has at most one distinct non-null value."""
    return " AND ".join(f"min_{name} <=> max_{name}" for name in columns)


def _repair_records(
    records: DataFrame, suburbs: DataFrame, spellings: DataFrame
) -> DataFrame:
    """Convert records to register addresses with valid types and, where possible, a suburb.

    A suggested suburb is used only if its name or its postcode matches the record's exactly.
    ``place`` distinguishes suburbs even if they do not resolve. It is null if a record has none.
    """
    normalized = records.withColumns(
        {name: normalize_text(name) for name in get_string_columns(records.schema)}
    )
    normalized = stage(normalized, "rejected_records")
    suggestions = (
        suggest_suburbs(normalized, suburbs)
        .filter("same_postcode OR distance = 0")
        .selectExpr("suburb_name", "postcode AS suburb_postcode", "suggested_suburb_id")
    )
    join_condition = equal_by_hash(
        {"suburbname": "suburb_name", "postcode": "suburb_postcode"}
    )
    validated = with_suburb(
        with_types(normalized, spellings).withColumns(_type_fallbacks()), suburbs
    )
    suburb_id_sql = "IF(suburb_valid, suburb_id, suggested_suburb_id)"
    raw_suburb_sql = "concat(postcode, ' ', nvl(suburbname, ''))"
    return (
        with_components(validated)
        .fillna(0, ["postcode"])
        .join(stage(suggestions, "suggested_suburbs"), join_condition, "left")
        .selectExpr(
            "unique_id",
            *COMPONENTS,
            f"{suburb_id_sql} AS suburb_id",
            f"coalesce(string({suburb_id_sql}), nullif({raw_suburb_sql}, '0 ')) AS place",
            "suburb_valid",
            "types_guessed",
        )
    )


def _type_fallbacks() -> dict[str, Column]:
    """Return the fallback column expressions for invalid types.

    An invalid road type is appended to the road name. An invalid unit or level type is replaced
    with the default, or set to null if there is no unit or level number.
    """
    fallbacks = {
        name: f"IF({road}_valid, {name}, concat({name}, ' ', {raw_type}))"
        for road, name, raw_type in (
            ("road_1", "roadname", "roadtype"),
            ("road_2", "secondroadname", "secondroadtype"),
        )
    }
    for rule in TYPE_RULES:
        if rule.number:
            column = f"{rule.name}_type"
            fallbacks[column] = (
                f"nvl2({rule.number}, coalesce({column}, '{rule.default}'), NULL)"
            )
    columns = {name: F.expr(sql) for name, sql in fallbacks.items()}
    return {**columns, "types_guessed": ~all_types_valid()}


def _proposed_component_sql(name: str) -> str:
    """Build the SQL for one proposed component from its min/max aggregates and the ``method``."""
    required = [
        name,
        *(
            dep
            for prefix, deps in _COMPONENT_DEPENDENCIES.items()
            if name.startswith(prefix)
            for dep in deps
        ),
    ]
    all_records_agree = " AND ".join(
        [*(f"min_has_{dep}" for dep in required), _no_conflicts_sql(required)]
    )
    sql_by_method = {
        "SINGLE_RECORD": f"min_{name}",
        "MERGED": f"min_{name}",
        **_OVERRIDES_BY_METHOD.get(name, {}),
    }
    when_clauses = " ".join(
        f"WHEN '{method}' THEN {value}" for method, value in sql_by_method.items()
    )
    return (
        f"CASE method {when_clauses} ELSE IF({all_records_agree}, min_{name}, NULL) END"
    )
