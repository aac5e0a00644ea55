"""Suburb suggestions for unresolved authority records and properties with an unknown suburb."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from addrecon.functions.text import normalize_text
from addrecon.functions.times import is_current
from addrecon.operators.lots import get_current_links
from addrecon.operators.similarity import edit_distance_join
from addrecon.operators.skew import (
    broadcast_if_small,
    equal_by_hash,
    having,
    join_summary,
)
from addrecon.operators.unions import UnionParts, split_unions
from addrecon.operators.validation import build_suburb_lookup
from addrecon.sources.extract import Register
from addrecon.sources.scratch import stage


def with_unknown_suburb(addresses: DataFrame, suburbs: DataFrame) -> DataFrame:
    """Add ``unknown_suburb``, true if the suburb is missing, unnamed or named ``Unknown``."""
    named_suburbs = suburbs.filter(normalize_text("name") != "UNKNOWN")
    known_suburbs = broadcast_if_small(
        named_suburbs.selectExpr("suburb_id", "false AS unknown_suburb")
    )
    return addresses.join(known_suburbs, "suburb_id", "left").fillna(
        {"unknown_suburb": True}
    )


def suggest_suburbs(
    records: DataFrame, suburbs: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest suburb for each unresolved suburb name and postcode in ``records``.

    Matches are ranked by edit distance, then by matching postcode, then by lowest suburb id.
    """
    suburb_lookup = build_suburb_lookup(suburbs.filter("suburb_id > 0"))
    targets = suburb_lookup.selectExpr(
        "suburb_name AS target", "postcode AS target_postcode", "suburb_id"
    )
    exact_match = equal_by_hash(
        {"suburb_name": "target", "postcode": "target_postcode"}
    )
    unresolved = (
        records.filter("suburbname <> ''")
        .selectExpr(
            "objectid",
            "upper(suburbname) AS suburb_name",
            "coalesce(postcode, 0) AS postcode",
        )
        .join(broadcast_if_small(targets), exact_match, "left_anti")
        .groupBy("suburb_name", "postcode")
        .agg(F.count_distinct("objectid").alias("records"))
    )
    unresolved = stage(unresolved, "unresolved_suburbs")
    probes = unresolved.selectExpr("suburb_name AS name", "postcode")
    best_matches = (
        edit_distance_join(probes, targets, max_edits)
        .withColumn("elsewhere", F.expr("postcode IS DISTINCT FROM target_postcode"))
        .groupBy("name", F.col("postcode").alias("probe_postcode"))
        .agg(F.expr("min(struct(distance, elsewhere, suburb_id)) AS best"))
    )
    join_condition = equal_by_hash(
        {"suburb_name": "name", "postcode": "probe_postcode"}
    )
    return unresolved.join(best_matches, join_condition, "left").selectExpr(
        *unresolved.columns,
        "best.suburb_id AS suggested_suburb_id",
        "best.distance",
        "NOT best.elsewhere AS same_postcode",
    )


def infer_from_neighbours(register: Register) -> DataFrame:
    """Propose the most common neighbouring suburb for each current property with an unknown one.

    Neighbours are properties with a known suburb and a lot on one of the same plans. Each counts
    as one vote. Plan sizes can be heavily skewed, so votes from large plans are pre-aggregated and
    shared between properties, and only small plans are expanded to one row per neighbour.
    """
    property_suburbs = stage(_get_property_suburbs(register), "placed_properties")
    plan_members = stage(_with_plans(property_suburbs, register), "plan_members")
    unresolved = plan_members.filter("suburb_id IS NULL").selectExpr(
        "property_id AS owner", "plan AS group"
    )
    neighbours = plan_members.dropna().selectExpr(
        "plan AS group", "property_id AS member", "suburb_id"
    )
    neighbours = stage(having(neighbours, unresolved, "group"), "plan_voters")
    top_suburbs = _tally_suburb_votes(split_unions(unresolved, neighbours), neighbours)
    return (
        property_suburbs.filter("suburb_id IS NULL")
        .join(top_suburbs, F.expr("property_id = owner"), "left")
        .selectExpr(
            "property_id",
            "coalesce(neighbours, 0) AS neighbours",
            "winner.suburb_id AS proposed_suburb_id",
            "coalesce(-winner.deficit, 0) AS votes",
        )
    )


def _get_property_suburbs(register: Register) -> DataFrame:
    """Return the ``suburb_id`` (null if unknown) of each current property that has an address."""
    return (
        register.properties.filter(is_current())
        .join(with_unknown_suburb(register.addresses, register.suburbs), "address_id")
        .selectExpr("property_id", "IF(unknown_suburb, NULL, suburb_id) AS suburb_id")
    )


def _with_plans(properties: DataFrame, register: Register) -> DataFrame:
    """Return one row per property and distinct ``plan`` of its current lots."""
    lots = register.lots.filter(is_current()).filter(
        "plan_type <> '' AND plan_no <> ''"
    )
    plans = lots.selectExpr(
        "lot_id", "concat(length(plan_type), ':', plan_type, plan_no) AS plan"
    )
    property_lots = properties.join(
        get_current_links(register.property_lots), "property_id"
    )
    return property_lots.join(plans, "lot_id").drop("lot_id").distinct()


def _tally_suburb_votes(union_parts: UnionParts, neighbours: DataFrame) -> DataFrame:
    """Return each ``owner``'s count of ``neighbours`` and their most common suburb, ``winner``.

    Votes accumulate across the parts of the union, and each part selects the suburb with the
    highest running total among those it contains. The overall winner is always selected by the
    last part it appears in. Totals are negated, so the minimum struct has the most votes, with
    ties broken by lowest suburb id.
    """
    result, previous_counts = union_parts.owners, {}
    for key, part in (
        ("group", neighbours),
        ("coalition", union_parts.shared),
        ("owner", union_parts.own),
    ):
        vote_counts = part.groupBy(*previous_counts, key, "suburb_id").agg(
            F.count("*").alias(f"{key}_votes")
        )
        totals = vote_counts
        for previous_key, counts in previous_counts.items():
            totals = join_summary(totals, counts, [previous_key, "suburb_id"], "left")
        previous_counts[key] = vote_counts.select(key, "suburb_id", f"{key}_votes")
        total_sql = " + ".join(f"nvl({name}_votes, 0)" for name in previous_counts)
        top_suburbs = totals.groupBy(key).agg(
            F.sum(f"{key}_votes").alias(f"{key}_voters"),
            F.expr(
                f"min(struct(-({total_sql}) AS deficit, suburb_id)) AS {key}_leader"
            ),
        )
        result = join_summary(result, top_suburbs, [key], "left")
    return result.selectExpr(
        "owner",
        "group_voters + nvl(coalition_voters, 0) + nvl(owner_voters, 0) AS neighbours",
        "least(group_leader, coalition_leader, owner_leader) AS winner",
    )
