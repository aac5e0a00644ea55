"""Predicates and display formatting for stored addresses and suburbs."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# The register's address display format, as (required columns, template) pairs in output order. A
# template is rendered only if all its required columns are non-empty. Other nulls render as "".
LABEL_FORMAT = (
    (("building_name",), "{building_name},"),
    (("level_type",), "{level_type}{level_no_prefix} {level_no} {level_no_suffix},"),
    (("unit_type",), "{unit_type}{unit_no_prefix} {unit_no}"),
    (("unit_type", "unit_no_suffix"), " {unit_no_suffix}"),
    (("unit_type",), "/"),
    (("lot_no",), "Lot {lot_no}, "),
    (("house_no_1_prefix",), "{house_no_1_prefix} "),
    ((), "{house_no_1}{house_no_1_suffix}"),
    (("house_no_2",), "-"),
    (("house_no_2_prefix",), "{house_no_2_prefix} "),
    ((), "{house_no_2}"),
    (("house_no_2_suffix",), "{house_no_2_suffix} "),
    (("house_no_1",), " "),
    (("road_1_name",), "{road_1_name} "),
    ((), "{road_1_type}"),
    (("road_1_type", "road_1_suffix"), " {road_1_suffix}"),
    (("road_2_name",), " / {road_2_name} {road_2_type}"),
    (("road_2_name", "road_2_suffix"), " {road_2_suffix}"),
    (("road_1_name", "location_descriptor"), ", "),
    ((), "{location_descriptor}"),
)


def is_incomplete() -> Column:
    """Check whether house number, lot number, road name and location descriptor are all missing."""
    blank_conditions = (
        f"({name} IS NULL OR {name} = '')"
        for name in ("lot_no", "road_1_name", "location_descriptor")
    )
    return F.expr(" AND ".join(["house_no_1 IS NULL", *blank_conditions]))


def address_label() -> Column:
    """Format an address for display, e.g. ``Flat 7/22B Velnith Road``, or null if it is empty."""
    segments = ", ".join(
        _label_segment_sql(required_columns, template)
        for required_columns, template in LABEL_FORMAT
    )
    return F.expr(f"nullif(concat_ws('', {segments}), '')")


def suburb_label() -> Column:
    """Format a suburb as its right-trimmed name, a space and its postcode, or null if unnamed."""
    return F.expr(
        "IF(name <> '', concat_ws('', rtrim(name), ' ', string(postcode)), NULL)"
    )


def _label_segment_sql(required_columns: tuple[str, ...], template: str) -> str:
    """Build the SQL expression for one ``LABEL_FORMAT`` entry."""
    parts = []
    for literal, column, _, _ in Formatter().parse(template):
        if literal:
            parts.append(f"'{literal}'")
        if column:
            parts.append(f"string({column})")
    condition = (
        " AND ".join(f"string({column}) <> ''" for column in required_columns) or "true"
    )
    return f"IF({condition}, concat_ws('', {', '.join(parts)}), NULL)"
