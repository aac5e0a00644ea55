"""Register history queries: ownership changes, property lineage and related properties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from addrecon.operators import audits, lineage
from addrecon.sources.extract import read_tables


def agency_acquisitions_disposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agency's monthly acquisitions and disposals, with a running balance."""
    return audits.summarize_agency_transactions(
        *read_tables(
            spark, data_dir, "reg_change", "reg_change_event", "reg_responsibility"
        )
    )


def property_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster properties that share lots or addresses and so must be corrected together."""
    return lineage.cluster_properties(
        *read_tables(spark, data_dir, "reg_property", "reg_property_lot", "reg_lot")
    )


def responsibility_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each responsibility back through its transfers to the original holder."""
    return lineage.trace_responsibilities(
        *read_tables(spark, data_dir, "reg_responsibility", "reg_change")
    )


def successor_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the current properties that inherited the lots of each expired property."""
    return lineage.find_successors(
        *read_tables(spark, data_dir, "reg_property", "reg_property_lot")
    )
