"""Data quality checks and suggested fixes for the full register and authority datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from addrecon.operators import (
    audits,
    crosswalk,
    lots,
    models,
    similarity,
    suburbs,
    type_lists,
)
from addrecon.operators.lookup import AuthoritySnapshot
from addrecon.queries.common import DEFAULT_SETTINGS
from addrecon.settings import RunSettings
from addrecon.sources.extract import read_register, read_table, read_tables


def register_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the null and dangling foreign keys that cause a run to silently drop rows."""
    return audits.audit_referential_integrity(read_register(spark, data_dir))


def incomplete_backlog(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank suburbs by incomplete addresses, and count those that have aged out of the window."""
    return audits.incomplete_backlog(read_register(spark, data_dir), settings)


def daily_window_load(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the incomplete auto-created properties in each day's trailing window."""
    return audits.daily_window_load(
        *read_tables(spark, data_dir, "reg_property", "reg_address"), settings
    )


def lot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the register's current lot keys with the authority's, in both directions."""
    return lots.compare_lot_keys(*read_tables(spark, data_dir, "reg_lot", "lot_xref"))


def repair_lot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lot keys that differ from the cross-reference only in case, spaces or leading zeros."""
    return lots.repair_keys(*read_tables(spark, data_dir, "reg_lot", "lot_xref"))


def property_authority_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the crosswalk from every current property to its principal authority records."""
    return crosswalk.build_property_links(
        read_register(spark, data_dir), AuthoritySnapshot.read(spark, data_dir)
    ).drop("address_id")


def address_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored street addresses that no longer match their single authority record."""
    return crosswalk.detect_address_drift(
        read_register(spark, data_dir), AuthoritySnapshot.read(spark, data_dir)
    )


def link_addresses_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match stored street addresses to records by text alone, tolerating misspelt roads."""
    return similarity.link_by_text(
        *read_tables(spark, data_dir, "reg_address", "reg_suburb", "authority_address")
    )


def duplicate_principal_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate principal records under the same ids, each with its surviving record."""
    return audits.find_duplicate_records(
        read_table(spark, data_dir, "authority_address")
    )


def similar_road_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate road names within a postcode: misspellings that a run would propagate."""
    return similarity.similar_road_names(
        read_table(spark, data_dir, "authority_address")
    )


def unknown_type_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List road, unit and level types missing from the register's codes, most frequent first."""
    return type_lists.find_unknown_types(
        *read_tables(spark, data_dir, "authority_address", "reg_code")
    )


def mine_type_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer aliases for unlisted types, such as ST for Street, from stored addresses."""
    return type_lists.mine_aliases(
        read_register(spark, data_dir), AuthoritySnapshot.read(spark, data_dir)
    )


def suggest_suburbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest matching register suburb for each unresolved name and postcode."""
    return suburbs.suggest_suburbs(
        *read_tables(spark, data_dir, "authority_address", "reg_suburb")
    )


def infer_unknown_suburbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each property's unknown suburb by a vote among properties on the same plans."""
    return suburbs.infer_from_neighbours(read_register(spark, data_dir))


def predict_missing_suburb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each principal record's suburb from its postcode, council and road."""
    return models.predict_suburbs(
        *read_tables(spark, data_dir, "authority_address", "reg_suburb")
    )


def rank_ambiguous_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each ambiguous property's records using a model trained on stored addresses."""
    register = read_register(spark, data_dir)
    authority = AuthoritySnapshot.read(spark, data_dir)
    links = crosswalk.build_property_links(register, authority, models.MATCH_ATTRIBUTES)
    return models.rank_matches(links, register.addresses)
