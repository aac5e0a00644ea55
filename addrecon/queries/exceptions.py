"""Queries that diagnose why a run left addresses unrepaired and propose resolutions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from addrecon.operators import (
    diagnosis,
    matching,
    reports,
    resolution,
    type_lists,
    updates,
)
from addrecon.operators.candidates import candidate_lots, select_candidates
from addrecon.operators.lookup import AuthoritySnapshot, look_up
from addrecon.operators.validation import CHECKED_ATTRIBUTES
from addrecon.queries import steps
from addrecon.queries.common import DEFAULT_SETTINGS, load_register_and_lookup
from addrecon.schemas import ADDRESS_ATTRIBUTES
from addrecon.session import run_concurrently
from addrecon.settings import RunSettings
from addrecon.sources.extract import read_register, read_table
from addrecon.sources.scratch import stage


def match_indicator(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare candidates to matches per address, showing properties masked by a shared match."""
    _, lookup = load_register_and_lookup(
        spark, data_dir, settings, (), select_candidates
    )
    return reports.match_indicator(lookup)


def party_outcome_cube(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate a run's results by responsible party and outcome, with subtotals."""
    register, lookup = load_register_and_lookup(
        spark, data_dir, settings, CHECKED_ATTRIBUTES
    )
    return reports.build_party_outcome_cube(
        lookup.candidates, matching.outcomes(lookup, register)
    )


def review_sample(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a reproducible random sample of 100 properties per outcome, for spot checks."""
    register, lookup = load_register_and_lookup(
        spark, data_dir, settings, CHECKED_ATTRIBUTES
    )
    return reports.sample_per_outcome(matching.outcomes(lookup, register))


def shared_address_conflicts(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find addresses that multiple properties would overwrite, and flag conflicting updates."""
    return updates.shared_address_conflicts(
        steps.address_updates(spark, data_dir, settings),
        read_table(spark, data_dir, "reg_property"),
    )


def ambiguity_causes(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify ambiguous properties by whether they actually have multiple distinct addresses."""
    _, lookup = load_register_and_lookup(spark, data_dir, settings)
    return diagnosis.ambiguity_causes(lookup)


def unmatched_causes(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Identify the lookup step that failed for each unmatched lot."""
    _, lookup = load_register_and_lookup(spark, data_dir, settings, attributes=())
    unmatched = reports.unmatched_report(
        lookup.candidates, matching.get_matched_candidates(lookup)
    )
    return diagnosis.diagnose_unmatched_lots(
        unmatched, AuthoritySnapshot.read(spark, data_dir)
    )


def auto_created_exclusions(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Explain why each auto-created property with an incomplete address is selected or excluded."""
    return diagnosis.auto_created_exclusions(read_register(spark, data_dir), settings)


def documented_candidates(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Select repair candidates using a broader rule that also includes unknown suburbs."""
    return diagnosis.select_widened_candidates(read_register(spark, data_dir), settings)


def merge_compatible_matches(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge each ambiguous property's records into one address if their populated fields agree."""
    _, lookup = load_register_and_lookup(spark, data_dir, settings)
    return resolution.merge_compatible(matching.ambiguous_links(lookup), lookup.records)


def propose_number_ranges(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Propose a house number range, or else a note, for each property with multiple records."""
    _, lookup = load_register_and_lookup(
        spark, data_dir, settings, resolution.RANGE_ATTRIBUTES
    )
    return resolution.propose_ranges(matching.ambiguous_links(lookup), lookup.records)


def resolve_remaining_exceptions(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Select the best address per exception from merges, ranges, aliases and suburb suggestions."""
    register = read_register(spark, data_dir)
    authority = AuthoritySnapshot.read(spark, data_dir)

    def mine_spellings() -> DataFrame:
        aliases = type_lists.mine_aliases(register, authority)
        return stage(
            type_lists.spellings_with_aliases(register.codes, aliases), "spellings"
        )

    run_lookup = partial(
        look_up, candidate_lots(register, settings), authority, ADDRESS_ATTRIBUTES
    )
    lookup, spellings = run_concurrently(spark, [run_lookup, mine_spellings])
    decisions = matching.decide_outcomes(lookup, register)
    return resolution.resolve_exceptions(lookup, decisions, register, spellings)
