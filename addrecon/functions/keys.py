"""Join keys between the register and the address authority."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOT_KEY_PARTS = ("plan_type", "lot_no", "section_no", "plan_no")


def lot_key() -> Column:
    """Build the ``plan_type/lot_no/section_no/plan_no`` lot key, leaving null parts empty."""
    parts_sql = ", ".join(f"coalesce({part}, '')" for part in LOT_KEY_PARTS)
    return F.expr(f"concat_ws('/', {parts_sql})")


def normalize_lot_key(key: Column | str) -> Column:
    """Normalize case, spaces and leading zeros: ``' dp/007//10 '`` becomes ``DP/7//10``."""
    compact_key = F.translate(F.upper(key), " ", "")
    return F.regexp_replace(compact_key, r"(?<![^/])0+(?=[0-9])", "")


def has_propid() -> Column:
    """Check whether an authority row has a property ID. Both null and 0 mean missing."""
    return F.expr("propid IS NOT NULL AND propid <> 0")


def is_principal() -> Column:
    """Check whether an authority record is a principal address of its property."""
    return F.expr("principaladdresstype = 1")


def unique_id() -> Column:
    """Return the join key of the two authority layers: strata unit ID, else property ID, else 0."""
    return F.expr("coalesce(sppropid, propid, 0)")
