"""Standalone queries for each step of the address update pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from addrecon.functions.addresses import address_label, suburb_label
from addrecon.operators import candidates, lots, matching, reports, updates, validation
from addrecon.operators.lookup import (
    Authority,
    AuthoritySnapshot,
    find_propids,
    find_records,
)
from addrecon.operators.skew import broadcast_if_small
from addrecon.operators.validation import CHECKED_ATTRIBUTES
from addrecon.plans import register_snapshot
from addrecon.plans.address_update import publish_updates
from addrecon.queries.common import (
    DEFAULT_SETTINGS,
    resolve_output_dir,
    load_register_and_lookup,
    get_run_outputs,
)
from addrecon.schemas import AUTHORITY_COLUMNS, COMPONENTS
from addrecon.settings import RunSettings
from addrecon.sources.extract import read_register, read_table, read_tables

_RULE_COLUMNS = (
    "property_id",
    candidates.PARTY,
    "ptlotsecpn",
    "property_status",
    "address_id",
)


def load_register(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a validated register snapshot and return row and null counts per column."""
    return register_snapshot.load_register(
        spark, data_dir, resolve_output_dir(spark, output_dir), settings.run_id
    )


def address_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every stored address and its suburb as display text."""
    addresses, suburbs = read_tables(spark, data_dir, "reg_address", "reg_suburb")
    suburb_labels = broadcast_if_small(
        suburbs.select("suburb_id", suburb_label().alias("suburb_and_postcode"))
    )
    return addresses.join(suburb_labels, "suburb_id", "left").select(
        "address_id", address_label().alias("address"), "suburb_and_postcode"
    )


def build_lot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's key and the count of current lots with it, to detect duplicate parcels."""
    return lots.count_lots_per_key(read_table(spark, data_dir, "reg_lot"))


def transacted_candidates(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Select properties with a recent dealing and an incomplete address.

    The result includes each property's new responsible party and its lots.
    """
    return candidates.select_transacted_candidates(
        read_register(spark, data_dir), settings, _RULE_COLUMNS
    )


def auto_created_candidates(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Select new, automatically created properties with an incomplete address.

    The result includes each property's responsible parties and its lots.
    """
    return candidates.auto_created_candidates(
        read_register(spark, data_dir), settings, _RULE_COLUMNS
    )


def select_candidates(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Stage the candidates from both selection rules, overwriting any previously staged."""
    selected = candidates.select_candidates(read_register(spark, data_dir), settings)
    return get_run_outputs(spark, output_dir).candidates.publish(
        selected, settings.run_id
    )


def lookup_lot_xref(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    authority: Authority | None = None,
) -> DataFrame:
    """Look up authority ids for the candidates' lots in the snapshot or a ``LookupService``."""
    selected = candidates.candidate_lots(read_register(spark, data_dir), settings)
    return find_propids(selected, authority or AuthoritySnapshot.read(spark, data_dir))


def lookup_principal_addresses(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    authority: Authority | None = None,
) -> DataFrame:
    """Look up principal records for candidate propids in the snapshot or a ``LookupService``."""
    authority = authority or AuthoritySnapshot.read(spark, data_dir)
    return find_records(
        lookup_lot_xref(spark, data_dir, settings, authority), authority
    )


def match_addresses(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Match candidates to principal records and include the match count for each side."""
    _, lookup = load_register_and_lookup(spark, data_dir, settings, attributes=())
    matches = matching.with_records(
        matching.get_links_with_match_counts(lookup), lookup.records
    )
    return matches.select(
        *matching.MATCH_COLUMNS, "unique_id", "property_id_count", "unique_id_count"
    )


def standardise_authority_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise every authority record to the register's address schema and spelling."""
    column_mapping = validation.COPIED_COMPONENTS | validation.NAMED_COMPONENTS
    records = validation.deduplicate_records(
        read_table(spark, data_dir, "authority_address"), list(column_mapping.values())
    )
    return validation.with_components(records).select(
        "objectid",
        *(name for name in COMPONENTS if name in column_mapping),
        "address_type_id",
    )


def validate_address_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise and validate each record's road, unit and level types against register codes."""
    addresses, codes = read_tables(spark, data_dir, "authority_address", "reg_code")
    rules = validation.TYPE_RULES
    attributes = [
        name for rule in rules for name in (rule.attribute, rule.number) if name
    ]
    validated = validation.with_types(
        validation.deduplicate_records(addresses, attributes),
        validation.get_type_spellings(codes),
    )
    return validated.select(
        "objectid",
        *(f"{rule.name}_{suffix}" for rule in rules for suffix in ("type", "valid")),
    )


def resolve_suburbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the register's suburb id for every authority record, or 0 if unmatched."""
    addresses, suburbs = read_tables(spark, data_dir, "authority_address", "reg_suburb")
    return (
        validation.with_suburb(addresses, suburbs)
        .select("objectid", "suburb_id", "suburb_valid")
        .distinct()
    )


def classify_matches(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every match with its outcome: either valid or an exception reason."""
    register, lookup = load_register_and_lookup(
        spark, data_dir, settings, CHECKED_ATTRIBUTES
    )
    return matching.classified_matches(lookup, matching.outcomes(lookup, register))


def address_updates(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the values that a run would write for each valid property (dry run)."""
    register, lookup = load_register_and_lookup(spark, data_dir, settings)
    return updates.get_valid_updates(matching.decide_outcomes(lookup, register))


def publish_addresses(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge the valid updates into the address table and publish it atomically."""
    return publish_updates(
        get_run_outputs(spark, output_dir), data_dir, settings
    ).addresses


def address_change_log(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a change log, under the run id, of every value the run fills, replaces or clears."""
    addresses = read_table(spark, data_dir, "reg_address")
    revised = updates.revised_rows(
        addresses, address_updates(spark, data_dir, settings), settings
    )
    return get_run_outputs(spark, output_dir).change_log.publish(
        updates.change_log(addresses, revised), settings.run_id
    )


def exception_report(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write every rejected match, with its reason and full record, under the run id."""
    register, lookup = load_register_and_lookup(
        spark, data_dir, settings, AUTHORITY_COLUMNS, candidates.select_candidates
    )
    report = reports.exception_report(
        lookup, matching.decide_outcomes(lookup, register)
    )
    return get_run_outputs(spark, output_dir).exceptions.publish(
        report, settings.run_id
    )


def unmatched_report(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the candidate rows whose address matched no authority record, under the run id."""
    _, lookup = load_register_and_lookup(
        spark, data_dir, settings, (), candidates.select_candidates
    )
    report = reports.unmatched_report(
        lookup.candidates, matching.get_matched_candidates(lookup)
    )
    return get_run_outputs(spark, output_dir).unmatched.publish(report, settings.run_id)


def run_summary(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the counts of examined, updated, rejected and unmatched addresses to the run log."""
    register, lookup = load_register_and_lookup(
        spark, data_dir, settings, CHECKED_ATTRIBUTES
    )
    summary = reports.run_summary(
        lookup.candidates, matching.outcomes(lookup, register), settings.operator
    )
    log_entry = get_run_outputs(spark, output_dir).run_log.publish(
        summary, settings.run_id
    )
    return log_entry.select(F.lit(settings.run_id).alias("run_id"), "*").drop(
        "operator"
    )
