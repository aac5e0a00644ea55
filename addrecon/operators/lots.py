"""Land parcels: lot keys, property links and key reconciliation against the authority."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from addrecon.functions.keys import normalize_lot_key, has_propid, lot_key
from addrecon.functions.times import is_current
from addrecon.operators.skew import (
    having,
    join_stored_table,
    join_summary,
    anti_join,
    enable_skew_split,
    with_group_totals,
)
from addrecon.sources.scratch import stage


def get_current_lots(lots: DataFrame) -> DataFrame:
    """Return the ``lot_id`` and lot key (``ptlotsecpn``) of every current lot."""
    return lots.filter(is_current()).select("lot_id", lot_key().alias("ptlotsecpn"))


def get_current_links(property_lots: DataFrame) -> DataFrame:
    """Return the ``property_id`` and ``lot_id`` of every current link, including duplicates."""
    return property_lots.filter(is_current()).select("property_id", "lot_id")


def with_lot_keys(
    properties: DataFrame, property_lots: DataFrame, lots: DataFrame
) -> DataFrame:
    """Join properties to current lots and add the lot key, giving one row per current link."""
    linked = enable_skew_split(properties, "property_id").join(
        get_current_links(property_lots), "property_id"
    )
    return join_stored_table(linked, get_current_lots(lots), "lot_id").drop("lot_id")


def count_lots_per_key(lots: DataFrame) -> DataFrame:
    """Return every lot with its key and the number of current lots that share that key."""
    keyed_lots = lots.select(
        "lot_id", lot_key().alias("ptlotsecpn"), is_current().alias("is_current")
    )
    current_count_agg = (F.sum, F.col("is_current").cast("long"))
    lots_with_counts = with_group_totals(
        keyed_lots,
        ["lot_id"],
        {("ptlotsecpn",): {"current_lots_with_key": current_count_agg}},
    )
    return lots_with_counts.select(*keyed_lots.columns, "current_lots_with_key")


def compare_lot_keys(lots: DataFrame, xref: DataFrame) -> DataFrame:
    """Return one row per lot key in the register or the authority, with counts for each side."""
    register_keys = get_current_lots(lots).selectExpr(
        "ptlotsecpn", "true AS in_register"
    )
    authority_keys = xref.filter("ptlotsecpn <> ''").withColumn(
        "in_register", F.lit(False)
    )
    return (
        register_keys.unionByName(authority_keys, allowMissingColumns=True)
        .groupBy("ptlotsecpn", "in_register", "propid", "sppropid")
        .count()
        .groupBy("ptlotsecpn")
        .agg(
            F.expr("sum(IF(in_register, count, 0)) AS register_lots"),
            F.expr("count_if(NOT in_register) AS xref_rows"),
            F.count_distinct(F.when(has_propid(), F.col("propid"))).alias("propids"),
        )
        .selectExpr(
            "ptlotsecpn",
            """CASE WHEN xref_rows = 0 THEN 'register_only'
                    WHEN register_lots = 0 THEN 'authority_only'
                    ELSE 'both' END AS side""",
            "register_lots",
            "xref_rows",
            "propids",
        )
    )


def repair_keys(lots: DataFrame, xref: DataFrame) -> DataFrame:
    """Find current lots that match the authority only after normalizing their keys.

    Normalization covers case, whitespace and zero padding. ``repaired_key`` is the smallest
    matching authority key, and ``propids`` counts the distinct properties across all matches.
    """
    authority_keys = xref.filter(has_propid()).select("ptlotsecpn", "propid")
    normalized_key = normalize_lot_key("ptlotsecpn")
    unmatched_lots = anti_join(
        get_current_lots(lots), authority_keys, "ptlotsecpn"
    ).withColumn("clean_key", normalized_key)
    unmatched_lots = stage(unmatched_lots, "missed_lots")
    repairs = (
        having(
            authority_keys.withColumn("clean_key", normalized_key),
            unmatched_lots,
            "clean_key",
        )
        .groupBy("clean_key")
        .agg(
            F.min("ptlotsecpn").alias("repaired_key"),
            F.count_distinct("propid").alias("propids"),
        )
    )
    return join_summary(unmatched_lots, repairs, ["clean_key"]).select(
        "lot_id", "ptlotsecpn", "repaired_key", "propids"
    )
