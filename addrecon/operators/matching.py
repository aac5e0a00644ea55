"""Match candidates to authority records and decide which matches may update the register.

A *match* is a distinct combination of a property, its party, a pair of authority ids that one of
its lots maps to, and a principal record with the same unique id. Lots that map to the same ids
count once. A property may be updated only if it has exactly one match and that record is valid.

The join on unique id is many-to-many, so matches can far outnumber the input rows.
``decide_outcomes`` therefore never materialises them; only the functions that return matches do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from addrecon.operators.candidates import PARTY
from addrecon.operators.lookup import IncompleteLookups, Lookup
from addrecon.operators.skew import having, join_many, join_summary, with_group_totals
from addrecon.operators.validation import with_components, with_validity
from addrecon.schemas import ADDRESS_VALUES
from addrecon.sources.extract import Register
from addrecon.sources.scratch import stage

VALID = "VALID"
AMBIGUOUS_MATCH = "AMBIGUOUS_MATCH"
SUBURB_NOT_MATCHED = "SUBURB_NOT_MATCHED"
INVALID_TYPE = "INVALID_TYPE"
BAD_FEATURE = "BAD_FEATURE"

MATCH_COLUMNS = (
    "property_id",
    PARTY,
    "xref_propid",
    "xref_sppropid",
    "objectid",
    "address_id",
)


def links(lookup: Lookup) -> DataFrame:
    """Return one row per property, party and distinct id pair that links its lots to a record.

    Ids without a record are filtered out before the join to limit fan-out on skewed lot keys.
    """
    return _join_xref(
        lookup.candidates, having(lookup.xref, lookup.records, "unique_id")
    )


def get_links_with_record_counts(lookup: Lookup) -> DataFrame:
    """Return the links that have at least one record, with their match count in ``records``."""
    record_counts = lookup.records.groupBy("unique_id").agg(
        F.count("*").alias("records")
    )
    return _join_xref(
        lookup.candidates, join_summary(lookup.xref, record_counts, ["unique_id"])
    )


def ambiguous_links(lookup: Lookup) -> DataFrame:
    """Stage and return the links, with record counts, of properties with more than one match."""
    counted_links = stage(get_links_with_record_counts(lookup), "links")
    ambiguous = (
        counted_links.groupBy("property_id")
        .agg(F.sum("records").alias("matches"))
        .filter("matches > 1")
    )
    return stage(
        join_summary(counted_links, ambiguous, ["property_id"], "left_semi"),
        "ambiguous_links",
    )


def get_matched_candidates(lookup: Lookup) -> DataFrame:
    """Return the candidate rows whose lot maps to at least one record."""
    return having(
        lookup.candidates,
        having(lookup.xref, lookup.records, "unique_id"),
        "ptlotsecpn",
    )


def get_links_with_match_counts(lookup: Lookup) -> DataFrame:
    """Return every link to a record, with match counts per property and per unique id."""
    counted_links = with_group_totals(
        stage(get_links_with_record_counts(lookup), "links"),
        ["property_id", PARTY, "xref_propid", "xref_sppropid"],
        {
            ("property_id",): {"property_id_count": (F.sum, "records")},
            ("unique_id",): {"unique_id_count": (F.sum, "records")},
        },
    )
    return counted_links.drop("records")


def with_records(property_links: DataFrame, records: DataFrame) -> DataFrame:
    """Join links to records to produce matches. This join fans out, so it should come last."""
    return join_many(property_links, records, ["unique_id"])


def summarize_property_matches(lookup: Lookup) -> DataFrame:
    """Return each matched property's address id, minimum ``objectid`` and ``single`` match flag.

    A set has one member exactly when its minimum equals its maximum, and both can be aggregated
    in stages: per unique id, then per lot key, then per property. Every join here is therefore
    many-to-one, and the cost is linear in the input regardless of key skew.
    """
    per_unique_id = lookup.records.groupBy("unique_id").agg(
        F.count("*").alias("records"), F.min("objectid").alias("objectid")
    )
    per_lot_key = (
        join_summary(lookup.xref, per_unique_id, ["unique_id"])
        .groupBy("ptlotsecpn")
        .agg(
            F.sum("records").alias("records"),
            *(F.min(name).alias(name) for name in ("propid", "sppropid", "objectid")),
        )
    )
    match_sql = f"struct({PARTY}, propid, sppropid, objectid)"
    return (
        join_summary(lookup.candidates, per_lot_key, ["ptlotsecpn"])
        .groupBy("property_id", "address_id")
        .agg(
            F.expr(
                f"max(records) = 1 AND min({match_sql}) = max({match_sql}) AS single"
            ),
            F.min("objectid").alias("objectid"),
        )
    )


def outcomes(lookup: Lookup, register: Register) -> DataFrame:
    """Return one row per matched property with its ``outcome``. Needs only ``CHECKED_ATTRIBUTES``.

    The first failed check determines the outcome: more than one match, then a suburb missing from
    the register, then a road, unit or level type that the register does not accept.
    """
    matched = summarize_property_matches(lookup).join(lookup.records, "objectid")
    return with_validity(matched, register.suburbs, register.codes).selectExpr(
        "*",
        f"""CASE WHEN NOT single THEN '{AMBIGUOUS_MATCH}'
                 WHEN NOT suburb_valid THEN '{SUBURB_NOT_MATCHED}'
                 WHEN NOT types_valid THEN '{INVALID_TYPE}'
                 ELSE '{VALID}' END AS outcome""",
    )


def decide_outcomes(
    lookup: Lookup, register: Register, incomplete: IncompleteLookups | None = None
) -> DataFrame:
    """Return the ``outcomes``, with ``new_address`` populated for valid matches.

    A match is not valid if its record, or the response for any lot of its property, is incomplete:
    the unparsed data may contain a house number or link to a second record.
    """
    decisions = outcomes(lookup, register)
    if incomplete is not None:
        incomplete_candidates = having(
            lookup.candidates, incomplete.lot_keys, "ptlotsecpn"
        )
        adjusted_outcome = F.expr(
            f"IF(outcome = '{VALID}' AND doubtful, '{BAD_FEATURE}', outcome)"
        )
        for df, key in (
            (incomplete.records, "objectid"),
            (incomplete_candidates, "property_id"),
        ):
            flags = df.selectExpr(key, "true AS doubtful").distinct()
            decisions = join_summary(decisions, flags, [key], "left")
            decisions = decisions.withColumn("outcome", adjusted_outcome).drop(
                "doubtful"
            )
    return with_components(decisions).selectExpr(
        "property_id",
        "address_id",
        "objectid",
        "outcome",
        f"IF(outcome = '{VALID}', struct({', '.join(ADDRESS_VALUES)}), NULL) AS new_address",
    )


def classified_matches(lookup: Lookup, decisions: DataFrame) -> DataFrame:
    """Return every match with the outcome of its property."""
    classified_links = links(lookup).join(
        decisions.select("property_id", "outcome"), "property_id"
    )
    records = lookup.records.select("unique_id", "objectid")
    return with_records(classified_links, records).select(*MATCH_COLUMNS, "outcome")


def _join_xref(candidates: DataFrame, xref: DataFrame) -> DataFrame:
    """Join candidates to ``xref`` on the lot key and deduplicate per property and party."""
    xref = xref.withColumnsRenamed(
        {"propid": "xref_propid", "sppropid": "xref_sppropid"}
    )
    lots = candidates.select(
        "property_id", PARTY, "address_id", "ptlotsecpn"
    ).distinct()
    return (
        join_many(lots, stage(xref, "leads"), ["ptlotsecpn"])
        .drop("ptlotsecpn")
        .distinct()
    )
