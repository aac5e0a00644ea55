"""Diagnose why a run did not repair an address: ambiguous, unmatched or never selected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from addrecon.functions.addresses import is_incomplete
from addrecon.functions.keys import has_propid, is_principal
from addrecon.functions.text import hash_columns
from addrecon.functions.times import created_after, is_current, timestamp_literal
from addrecon.operators.candidates import EVENT_ID, PARTY, candidate_lots, is_automatic
from addrecon.operators.lookup import AuthoritySnapshot, Lookup
from addrecon.operators.lots import get_current_links, get_current_lots
from addrecon.operators.matching import ambiguous_links
from addrecon.operators.skew import broadcast_if_small, having, join_summary
from addrecon.operators.suburbs import with_unknown_suburb
from addrecon.operators.unions import split_unions
from addrecon.schemas import ADDRESS_ATTRIBUTES
from addrecon.settings import RunSettings
from addrecon.sources.extract import Register
from addrecon.sources.scratch import stage

#: The steps at which a lot lookup can fail, in execution order.
LOOKUP_STEPS = ("NO_XREF", "NO_PROPID", "NO_RECORD", "NO_PRINCIPAL", "UNIQUE_ID_MISS")


def ambiguity_causes(lookup: Lookup) -> DataFrame:
    """Count each ambiguous property's parties, records and distinct addresses, and assign a cause.

    A property's addresses are the union of the addresses of its unique ids. ``split_unions``
    lets us count them without duplicating a large id's addresses for each of its properties.
    """
    links = ambiguous_links(lookup)
    unique_ids = links.select("property_id", "unique_id", "records").distinct()
    addresses = having(lookup.records, links, "unique_id").select(
        F.col("unique_id").alias("group"),
        hash_columns(*ADDRESS_ATTRIBUTES).alias("member"),
    )
    unions = split_unions(
        unique_ids.selectExpr("property_id AS owner", "unique_id AS group"),
        stage(addresses.distinct(), "addresses_per_id"),
    )
    shared_counts = unions.shared.groupBy("coalition").agg(F.count("*").alias("shared"))
    address_counts = (
        join_summary(unions.owners, shared_counts, ["coalition"], "left")
        .join(
            unions.own.groupBy("owner").agg(F.count("*").alias("own")), "owner", "left"
        )
        .selectExpr(
            "owner AS property_id", "size + nvl(shared, 0) + nvl(own, 0) AS addresses"
        )
    )
    match_counts = links.groupBy("property_id").agg(
        F.sum("records").alias("match_rows"),
        F.count_distinct(F.struct(PARTY)).alias("parties"),
    )
    record_counts = unique_ids.groupBy("property_id").agg(
        F.sum("records").alias("records")
    )
    return (
        match_counts.join(record_counts, "property_id")
        .join(address_counts, "property_id")
        .selectExpr(
            "*",
            """CASE WHEN addresses > 1 THEN 'DIFFERENT_ADDRESSES'
                    WHEN records > 1 THEN 'DUPLICATE_RECORDS'
                    WHEN parties > 1 THEN 'SEVERAL_PARTIES'
                    ELSE 'SEVERAL_XREFS' END AS cause""",
        )
    )


def diagnose_unmatched_lots(
    unmatched: DataFrame, authority: AuthoritySnapshot
) -> DataFrame:
    """Return the property count and furthest lookup step for each key in an unmatched report."""
    lot_keys = unmatched.groupBy("ptlotsecpn").agg(
        F.count_distinct("property_id").alias("properties")
    )
    lot_keys = stage(lot_keys, "unmatched_keys")
    principal_counts = (
        authority.addresses.filter(has_propid())
        .groupBy("propid")
        .agg(F.count_if(is_principal()).alias("principals"))
    )
    failed_step = (
        F.when(~has_propid(), LOOKUP_STEPS.index("NO_PROPID"))
        .when(F.isnull("principals"), LOOKUP_STEPS.index("NO_RECORD"))
        .when(F.expr("principals = 0"), LOOKUP_STEPS.index("NO_PRINCIPAL"))
        .otherwise(LOOKUP_STEPS.index("UNIQUE_ID_MISS"))
    )
    xref = authority.xref.join(lot_keys, "ptlotsecpn", "left_semi")
    furthest_steps = (
        join_summary(xref, principal_counts, ["propid"], "left")
        .groupBy("ptlotsecpn")
        .agg(F.max(failed_step).alias("step"))
    )
    return (
        lot_keys.join(furthest_steps, "ptlotsecpn", "left")
        .fillna({"step": LOOKUP_STEPS.index("NO_XREF")})
        .select(
            "ptlotsecpn",
            "properties",
            F.get(F.lit(list(LOOKUP_STEPS)), "step").alias("cause"),
        )
    )


def auto_created_exclusions(register: Register, settings: RunSettings) -> DataFrame:
    """Report the first auto-created check failed by each property with an incomplete address."""
    holder_counts = (
        register.responsibilities.filter(is_current())
        .groupBy("property_id")
        .agg(F.count("*").alias("current_holders"))
    )
    lot_counts = (
        get_current_links(register.property_lots)
        .join(get_current_lots(register.lots), "lot_id", "left_semi")
        .groupBy("property_id")
        .agg(F.count_distinct("lot_id").alias("current_lots"))
    )
    suburbs = broadcast_if_small(
        register.suburbs.selectExpr("suburb_id", "true AS has_suburb")
    )
    addresses = register.addresses.filter(is_incomplete()).join(
        suburbs, "suburb_id", "left"
    )
    checks = {
        "NOT_AUTOMATIC": is_automatic(settings),
        "EXPIRED": is_current(),
        "NOT_RECENT": created_after(settings.window_start),
        "NO_SUBURB": F.col("has_suburb"),
        "NO_HOLDER": F.expr("current_holders > 0"),
        "NO_LOT": F.expr("current_lots > 0"),
    }
    failures = (
        F.when(~passed.eqNullSafe(True), reason) for reason, passed in checks.items()
    )
    return (
        register.properties.join(addresses, "address_id")
        .join(holder_counts, "property_id", "left")
        .join(lot_counts, "property_id", "left")
        .select(
            "property_id",
            F.coalesce(*failures, F.lit("SELECTED")).alias("verdict"),
            "current_holders",
            "current_lots",
        )
        .fillna(0, ["current_holders", "current_lots"])
    )


def select_widened_candidates(
    register: Register, settings: RunSettings, months: int = 3
) -> DataFrame:
    """Select new properties that a relaxed rule would repair, flagging those the job selects.

    The relaxed rule also includes complete addresses in an unknown suburb, accepts a dealing of
    any age, and requires neither a lot nor a current holder.
    """
    addresses = (
        with_unknown_suburb(register.addresses, register.suburbs)
        .withColumn("incomplete", is_incomplete())
        .filter("incomplete OR unknown_suburb")
    )
    dealing_changes = register.changes.join(
        register.events.filter("dealing_no <> ''"), EVENT_ID, "left_semi"
    )
    transferee_ids = dealing_changes.selectExpr(
        "to_responsibility_id AS responsibility_id"
    )
    acquisitions = having(
        register.responsibilities, transferee_ids, "responsibility_id"
    )
    job_candidates = candidate_lots(register, settings)
    window_start = timestamp_literal(settings.as_of) - F.expr(
        f"INTERVAL {months} MONTHS"
    )
    flags = [
        "incomplete",
        "unknown_suburb",
        "transacted",
        "auto_created",
        "selected_by_job",
    ]
    return (
        register.properties.filter(F.col("create_date") > window_start)
        .withColumn("auto_created", is_automatic(settings))
        .join(addresses, "address_id")
        .join(_flag_properties(acquisitions, "transacted"), "property_id", "left")
        .filter("transacted OR auto_created")
        .join(
            _flag_properties(job_candidates, "selected_by_job"), "property_id", "left"
        )
        .select("property_id", "address_id", *flags)
        .fillna(False, flags)
    )


def _flag_properties(df: DataFrame, flag_column: str) -> DataFrame:
    return df.select("property_id", F.lit(True).alias(flag_column)).distinct()
