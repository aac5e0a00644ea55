"""Map authority records to register addresses and validate them against the reference tables.

These functions expect empty strings to have been converted to null already, as in the output of
``deduplicate_records`` and the lookups.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from addrecon.functions.text import empty_to_null, title_case
from addrecon.operators.skew import broadcast_if_small, equal_by_hash

#: Address components copied unchanged from an authority attribute.
COPIED_COMPONENTS = {
    "house_no_1_prefix": "housenumberfirstprefix",
    "house_no_1": "housenumberfirst",
    "house_no_1_suffix": "housenumberfirstsuffix",
    "house_no_2_prefix": "housenumbersecondprefix",
    "house_no_2": "housenumbersecond",
    "house_no_2_suffix": "housenumbersecondsuffix",
    "unit_no_prefix": "unitnumberprefix",
    "unit_no": "unitnumber",
    "unit_no_suffix": "unitnumbersuffix",
    "level_no_prefix": "levelnumberprefix",
    "level_no": "levelnumber",
    "level_no_suffix": "levelnumbersuffix",
}

#: Address components copied from an authority attribute and converted to title case.
NAMED_COMPONENTS = {
    "road_1_name": "roadname",
    "road_1_suffix": "roadsuffix",
    "road_2_name": "secondroadname",
    "road_2_suffix": "secondroadsuffix",
    "building_name": "buildingname",
    "location_descriptor": "locationdescription",
}

# The register's address types.
STREET_ADDRESS = 3
OTHER_ADDRESS = 6


@dataclass(frozen=True)
class TypeRule:
    """A rule for validating one type attribute of an authority record against a code list.

    Attributes:
        name: The prefix of the two result columns, ``<name>_type`` and ``<name>_valid``.
        kind: The code list that holds the allowed values.
        attribute: The authority's column for the type.
        number: The authority's column for the number that the type requires, if any.
        default: The type to use when a number is present but the type is missing.
        aliases: A case-sensitive mapping from accepted unlisted values to their canonical types.
    """

    name: str
    kind: str
    attribute: str
    number: str | None = None
    default: str | None = None
    aliases: Mapping[str, str] = field(default_factory=dict)


TYPE_RULES = (
    TypeRule("road_1", "road_type", "roadtype"),
    TypeRule("road_2", "road_type", "secondroadtype"),
    TypeRule("unit", "unit_type", "unittype", "unitnumber", "Unit", {"U": "Unit"}),
    TypeRule("level", "level_type", "leveltype", "levelnumber", "Level"),
)

#: The attributes that determine whether a record is valid.
CHECKED_ATTRIBUTES = (
    *(name for rule in TYPE_RULES for name in (rule.attribute, rule.number) if name),
    "suburbname",
    "postcode",
)


def deduplicate_records(addresses: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return the distinct ``objectid`` and ``attributes`` rows, with empty strings set to null."""
    return empty_to_null(addresses.select("objectid", *attributes).distinct())


def with_components(records: DataFrame) -> DataFrame:
    """Add the address type and the 18 components that need no lookup (all but the four types)."""
    return records.select(
        "*",
        *(
            F.expr(f"{attribute} AS {name}")
            for name, attribute in COPIED_COMPONENTS.items()
        ),
        *(
            title_case(attribute).alias(name)
            for name, attribute in NAMED_COMPONENTS.items()
        ),
        F.expr(
            f"IF(roadname IS NULL, {OTHER_ADDRESS}, {STREET_ADDRESS}) AS address_type_id"
        ),
    )


def get_type_spellings(codes: DataFrame) -> DataFrame:
    """Return the canonical ``spelling`` for each ``kind`` and upper-case ``type_value``.

    If values in a code list differ only by case, the maximum is used: ``Lane`` over ``LANE``.
    """
    return (
        codes.filter("name <> ''")
        .groupBy("kind", F.upper("name").alias("type_value"))
        .agg(F.max("name").alias("spelling"))
    )


def with_spellings(
    df: DataFrame, spellings: DataFrame, lookups: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add the canonical spelling for each ``name: (kind, column)`` lookup, or null if unlisted.

    ``spellings`` has the schema of ``get_type_spellings``. All lookups share one copy of it.
    """
    spelling_lookup = broadcast_if_small(
        spellings.selectExpr("concat(kind, ':', type_value) AS entry", "spelling")
    )
    join_condition = equal_by_hash({"sought": "entry"})
    for name, (kind, column) in lookups.items():
        df = (
            df.withColumn("sought", F.expr(f"concat('{kind}:', upper({column}))"))
            .join(
                spelling_lookup.withColumnRenamed("spelling", name),
                join_condition,
                "left",
            )
            .drop("sought", "entry")
        )
    return df


def with_types(
    records: DataFrame, spellings: DataFrame, rules: Sequence[TypeRule] = TYPE_RULES
) -> DataFrame:
    """Add each rule's type, in the register's spelling or null, and its validity flag."""
    lookups = {f"{rule.name}_listed": (rule.kind, rule.attribute) for rule in rules}
    validity_flags = {
        f"{rule.name}_valid": F.expr(
            f"{rule.attribute} IS NULL OR {rule.name}_type IS NOT NULL"
        )
        for rule in rules
    }
    return (
        with_spellings(records, spellings, lookups)
        .withColumns({f"{rule.name}_type": _accepted_type(rule) for rule in rules})
        .withColumns(validity_flags)
        .drop(*lookups)
    )


def build_suburb_lookup(suburbs: DataFrame) -> DataFrame:
    """Return the lowest ``suburb_id`` per postcode and upper-case, right-trimmed suburb name."""
    return (
        suburbs.selectExpr("upper(rtrim(name)) AS suburb_name", "postcode", "suburb_id")
        .filter("suburb_name <> ''")
        .groupBy("suburb_name", "postcode")
        .agg(F.min("suburb_id").alias("suburb_id"))
    )


def with_suburb(records: DataFrame, suburbs: DataFrame) -> DataFrame:
    """Add ``suburb_id``, looked up by name and postcode (0 if unmatched), and ``suburb_valid``."""
    suburb_lookup = broadcast_if_small(
        build_suburb_lookup(suburbs).withColumnRenamed("postcode", "suburb_postcode")
    )
    join_condition = equal_by_hash(
        {"upper(suburbname)": "suburb_name", "coalesce(postcode, 0)": "suburb_postcode"}
    )
    return (
        records.join(suburb_lookup, join_condition, "left")
        .drop("suburb_name", "suburb_postcode")
        .withColumn("suburb_id", F.expr("coalesce(suburb_id, 0)"))
        .withColumn("suburb_valid", F.expr("suburb_id > 0"))
    )


def with_validity(
    records: DataFrame, suburbs: DataFrame, codes: DataFrame
) -> DataFrame:
    """Add the register's suburb and types, with ``suburb_valid`` and ``types_valid``."""
    validated = with_suburb(with_types(records, get_type_spellings(codes)), suburbs)
    return validated.withColumn("types_valid", all_types_valid())


def to_register_addresses(
    records: DataFrame, suburbs: DataFrame, codes: DataFrame
) -> DataFrame:
    """Add all the values that an update writes, with ``suburb_valid`` and ``types_valid``."""
    return with_components(with_validity(records, suburbs, codes))


def all_types_valid() -> Column:
    """Return a condition that is true when every flag added by ``with_types`` is true."""
    return F.expr(" AND ".join(f"{rule.name}_valid" for rule in TYPE_RULES))


def _accepted_type(rule: TypeRule) -> Column:
    raw_type = F.col(rule.attribute)
    resolved_type = F.col(f"{rule.name}_listed")
    for alias, canonical_type in rule.aliases.items():
        resolved_type = F.coalesce(
            resolved_type, F.when(raw_type == alias, canonical_type)
        )
    if rule.number is None:
        return resolved_type
    return F.when(
        F.isnotnull(rule.number), F.nvl2(raw_type, resolved_type, F.lit(rule.default))
    )
