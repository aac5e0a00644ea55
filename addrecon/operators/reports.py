"""Reports for reviewing a run: exceptions, unmatched candidates, summary counts and samples."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from addrecon.operators.bloom import bloom_prefilter
from addrecon.operators.candidates import PARTY, PRIVATE_PARTY
from addrecon.operators.lookup import Lookup
from addrecon.operators.matching import (
    VALID,
    get_links_with_match_counts,
    get_links_with_record_counts,
    with_records,
)
from addrecon.operators.skew import top_n_per_group, join_summary, anti_join
from addrecon.schemas import AUTHORITY_COLUMNS, CANDIDATE_COLUMNS
from addrecon.sources.scratch import stage

EXCEPTION_COLUMNS = (
    "exception_reason",
    *(name for name in CANDIDATE_COLUMNS if name != "ptlotsecpn"),
    "xref_propid",
    "xref_sppropid",
    "unique_id",
    *AUTHORITY_COLUMNS,
    "property_id_count",
    "unique_id_count",
)


def get_rejections(decisions: DataFrame) -> DataFrame:
    """Return the ``property_id`` and ``exception_reason`` of every matched but invalid property."""
    rejected = decisions.filter(f"outcome <> '{VALID}'")
    return rejected.selectExpr("property_id", "outcome AS exception_reason")


def exception_report(lookup: Lookup, decisions: DataFrame) -> DataFrame:
    """Return every rejected match: the reason first, then the candidate and the raw record."""
    # Count matches on ids alone, and join the descriptive columns only to the reported rows.
    candidate_details = lookup.candidates.drop(
        PARTY, "address_id", "ptlotsecpn"
    ).distinct()
    reasons = candidate_details.join(get_rejections(decisions), "property_id")
    rejected = stage(
        join_summary(get_links_with_match_counts(lookup), reasons, ["property_id"]),
        "rejected",
    )
    # Prefilter the records: they are wide, and most belong to valid matches or other estate units.
    records = bloom_prefilter(lookup.records, rejected, "unique_id")
    return with_records(rejected, records).select(*EXCEPTION_COLUMNS)


def unmatched_report(candidates: DataFrame, matched: DataFrame) -> DataFrame:
    """Return the candidate rows, including duplicates, whose address id is not in ``matched``.

    The anti join is per address: one matched lot excludes all lots and properties at that address.
    """
    return anti_join(candidates, matched, "address_id").select(*candidates.columns)


def count_rows(key: str, **tables: DataFrame) -> DataFrame:
    """Count the rows per value of ``key`` in each table, using a single shuffle."""
    tagged = (df.selectExpr(key, f"'{name}' AS source") for name, df in tables.items())
    counts = (F.expr(f"count_if(source = '{name}') AS {name}") for name in tables)
    return reduce(DataFrame.union, tagged).groupBy(key).agg(*counts)


def run_summary(
    candidates: DataFrame, decisions: DataFrame, operator: str
) -> DataFrame:
    """Build the run log row: total, updated, rejected and unmatched counts, and the operator.

    ``unmatched_residual`` is the total minus the updates and the exceptions. It undercounts when
    properties share an address; ``unmatched_addresses`` is the exact count.
    """
    outcomes = candidates.select("address_id").unionByName(
        decisions.select("address_id", "outcome"), allowMissingColumns=True
    )
    per_address = outcomes.groupBy("address_id").agg(
        F.expr(f"count_if(outcome = '{VALID}') AS valid"),
        F.expr(f"count_if(outcome <> '{VALID}') AS rejected"),
    )
    return per_address.selectExpr(
        "count(*) AS total_addresses",
        "coalesce(sum(valid), 0) AS updated",
        "count_if(rejected > 0) AS exception_addresses",
        "total_addresses - updated - exception_addresses AS unmatched_residual",
        "count_if(valid + rejected = 0) AS unmatched_addresses",
    ).withColumn("operator", F.lit(operator))


def match_indicator(lookup: Lookup) -> DataFrame:
    """Count candidate rows, matches, and unmatched properties masked by a match, per address.

    Matches are derived from candidates, so ``side`` is always ``both`` or ``left_only``.
    """
    keys = ("address_id", "property_id")
    candidates = lookup.candidates.selectExpr(
        *keys, "1L AS candidate_rows", "0L AS match_rows"
    )
    matches = get_links_with_record_counts(lookup).selectExpr(
        *keys, "0L AS candidate_rows", "records AS match_rows"
    )
    sums = [F.sum(name).alias(name) for name in ("candidate_rows", "match_rows")]
    return (
        candidates.unionByName(matches)
        .groupBy(*keys)
        .agg(*sums)
        .groupBy("address_id")
        .agg(F.expr("count_if(match_rows = 0) AS unmatched"), *sums)
        .selectExpr(
            "address_id",
            "IF(match_rows > 0, 'both', 'left_only') AS side",
            "candidate_rows",
            "match_rows",
            "IF(match_rows > 0, unmatched, 0) AS hidden_properties",
        )
    )


def build_party_outcome_cube(candidates: DataFrame, decisions: DataFrame) -> DataFrame:
    """Cube exact distinct counts of properties, addresses and lot keys by party and outcome."""
    level_sql = """CASE grouping_id() WHEN 0 THEN 'party_outcome'
                                  WHEN 1 THEN 'party'
                                  WHEN 2 THEN 'outcome'
                                  ELSE 'total' END"""
    return (
        candidates.join(
            decisions.select("property_id", "outcome"), "property_id", "left"
        )
        .withColumnRenamed(PARTY, "party")
        .fillna({"party": PRIVATE_PARTY, "outcome": "UNMATCHED"})
        .cube("party", "outcome")
        .agg(
            F.expr(level_sql).alias("level"),
            F.count_distinct("property_id").alias("properties"),
            F.count_distinct("address_id").alias("addresses"),
            F.count_distinct("ptlotsecpn").alias("lot_keys"),
        )
        .fillna("*", ["party", "outcome"])
        .select("level", "party", "outcome", "properties", "addresses", "lot_keys")
    )


def compare_outcomes(
    candidates: DataFrame,
    previous: DataFrame,
    decisions: DataFrame,
    corrected: DataFrame,
) -> DataFrame:
    """Return each candidate property's previous and current outcome, and flag rewritten addresses.

    A property without a match is ``UNMATCHED``.
    """
    outcomes = (
        candidates.select("property_id", "address_id")
        .distinct()
        .join(
            previous.selectExpr("property_id", "outcome AS previous"),
            "property_id",
            "left",
        )
        .join(decisions.select("property_id", "outcome"), "property_id", "left")
    )
    rewritten = corrected.selectExpr("address_id", "true AS rewritten")
    return outcomes.join(rewritten, "address_id", "left").selectExpr(
        "property_id",
        "address_id",
        "coalesce(previous, 'UNMATCHED') AS previous_outcome",
        "coalesce(outcome, 'UNMATCHED') AS outcome",
        "rewritten IS NOT NULL AS rewritten",
    )


def find_lapsed_repairs(outcome_diff: DataFrame, previous: DataFrame) -> DataFrame:
    """Return the properties that are no longer valid, with their previous record and values."""
    lapsed = outcome_diff.filter(
        f"previous_outcome = '{VALID}' AND outcome <> '{VALID}'"
    )
    repairs = previous.selectExpr("property_id", "objectid", "new_address AS repair")
    return lapsed.drop("previous_outcome").join(repairs, "property_id")


def compare_exception_reports(previous: DataFrame, latest: DataFrame) -> DataFrame:
    """Classify the exception of each property in either report as new, cleared, changed or open."""

    def count_by_property(report: DataFrame, prefix: str) -> DataFrame:
        reason = F.col("exception_reason").alias(f"{prefix}_reason")
        return report.groupBy("property_id", reason).agg(
            F.count("*").alias(f"{prefix}_rows")
        )

    previous_counts = count_by_property(previous, "previous")
    latest_counts = count_by_property(latest, "latest")
    return previous_counts.join(latest_counts, "property_id", "full").selectExpr(
        "property_id",
        "previous_reason",
        "latest_reason",
        "coalesce(previous_rows, 0) AS previous_rows",
        "coalesce(latest_rows, 0) AS latest_rows",
        """CASE WHEN previous_reason IS NULL THEN 'NEW'
                WHEN latest_reason IS NULL THEN 'CLEARED'
                WHEN previous_reason <> latest_reason THEN 'CHANGED'
                ELSE 'OPEN' END AS status""",
    )


def sample_per_outcome(
    decisions: DataFrame, size: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a stratified sample of up to ``size`` properties per outcome, with sampling weights.

    Sampling is uniform within each outcome. Properties are ordered by a seeded hash, so the result
    does not depend on row order.
    """
    outcomes = stage(decisions.select("property_id", "outcome"), "outcomes")
    sort_key = F.xxhash64(F.lit(seed), "property_id")
    sampled = top_n_per_group(outcomes, ["outcome"], [sort_key, "property_id"], size)
    populations = outcomes.groupBy("outcome").agg(F.count("*").alias("population"))
    return sampled.join(populations, "outcome").selectExpr(
        "property_id",
        "outcome",
        "population",
        f"population / least(population, {size}) AS weight",
    )
