"""Lookup service queries: request batching, response ingestion and capacity planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from addrecon.functions.keys import has_propid
from addrecon.operators import capacity, responses
from addrecon.operators.candidates import candidate_lots
from addrecon.operators.lots import get_current_lots
from addrecon.operators.requests import ADDRESS_LAYER, LOT_LAYER, build_request_batches
from addrecon.operators.skew import having
from addrecon.plans.response_log import ResponseLog
from addrecon.queries.common import DEFAULT_SETTINGS, resolve_output_dir
from addrecon.settings import RunSettings
from addrecon.sources.extract import read_register, read_table, read_tables


def lookup_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lookup requests, in batches of 200 keys, for every current lot and its propids."""
    lots, xref = read_tables(spark, data_dir, "reg_lot", "lot_xref")
    lot_keys = get_current_lots(lots)
    propids = having(xref.filter(has_propid()), lot_keys, "ptlotsecpn")
    return build_request_batches(lot_keys, LOT_LAYER).union(
        build_request_batches(propids, ADDRESS_LAYER)
    )


def screen_service_responses(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Classify every response and quarantine those that could be mistaken for missing data."""
    return _log(spark, data_dir, settings, output_dir).screen()


def lookup_retry_outcomes(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Derive each request's outcome from its attempts and write out the requests to retry."""
    return _log(spark, data_dir, settings, output_dir).settle_requests()


def ingest_xref_responses(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Parse all lot responses into cross-reference rows, quarantining invalid features."""
    return responses.xref_rows(
        _log(spark, data_dir, settings, output_dir).ingest(LOT_LAYER)
    ).drop("sent_at")


def ingest_address_responses(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Parse all address responses into typed records, quarantining invalid features."""
    return responses.get_address_features(
        _log(spark, data_dir, settings, output_dir).ingest(ADDRESS_LAYER)
    ).drop("sent_at")


def upsert_authority_snapshot(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert the latest responses into the address snapshot and publish it with per-row actions."""
    return _log(spark, data_dir, settings, output_dir).upsert_addresses(
        read_table(spark, data_dir, "authority_address")
    )


def refresh_xref_snapshot(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh and publish the cross-reference using each lot's latest complete response, if any."""
    return _log(spark, data_dir, settings, output_dir).refresh_xref(
        read_table(spark, data_dir, "lot_xref")
    )


def lookup_gaps(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the candidate lot keys and propids that have no complete response in the log."""
    candidates = candidate_lots(read_register(spark, data_dir), settings)
    return _log(spark, data_dir, settings, output_dir).gaps(candidates)


def approx_lookup_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of lot keys and requests needed for each agency's properties."""
    return capacity.estimate_lookup_volume(
        *read_tables(
            spark, data_dir, "reg_responsibility", "reg_property_lot", "reg_lot"
        )
    )


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the service's latency quantiles by layer and request size."""
    return capacity.estimate_latency_quantiles(
        read_table(spark, data_dir, "service_response")
    )


def hot_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the propids that account for at least 1% of the rows in either authority layer."""
    xref, addresses = read_tables(spark, data_dir, "lot_xref", "authority_address")
    return capacity.find_hot_keys(lot_xref=xref, authority_address=addresses)


def _log(
    spark: SparkSession, data_dir: str, settings: RunSettings, output_dir: str | None
) -> ResponseLog:
    return ResponseLog(
        read_table(spark, data_dir, "service_response"),
        resolve_output_dir(spark, output_dir),
        settings.run_id,
    )
