"""Streaming jobs, each replaying a full table in several micro-batches with restarts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from addrecon.operators.lookup import AuthoritySnapshot
from addrecon.queries.common import DEFAULT_SETTINGS
from addrecon.settings import RunSettings
from addrecon.sources.extract import read_register
from addrecon.streaming import service
from addrecon.streaming.feed import replay_table_as_stream
from addrecon.streaming.register import queue_transacted, repair_new_properties


def stream_transacted_candidates(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the queue of properties to repair from the stream of dealings."""
    job = partial(
        queue_transacted, register=read_register(spark, data_dir), settings=settings
    )
    return replay_table_as_stream(spark, data_dir, "reg_change_event", job)


def stream_new_property_repair(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the addresses repaired as automatically created properties arrive."""
    register = read_register(spark, data_dir)
    authority = AuthoritySnapshot.read(spark, data_dir)
    job = partial(
        repair_new_properties, register=register, authority=authority, settings=settings
    )
    return replay_table_as_stream(spark, data_dir, "reg_property", job)


def stream_authority_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each record's occurrences and street change count in the response stream."""
    return replay_table_as_stream(
        spark, data_dir, "service_response", service.track_record_changes
    )


def stream_service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the lookup service's attempts, retries, failures and latency by layer and hour."""
    return replay_table_as_stream(
        spark, data_dir, "service_response", service.monitor_health
    )


def stream_service_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed lookups into session windows, with at most ten minutes between failures."""
    return replay_table_as_stream(
        spark, data_dir, "service_response", service.track_outages
    )


def stream_lookup_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each propid in a lot response to its follow-up address lookup within a week, if any."""
    return replay_table_as_stream(
        spark, data_dir, "service_response", service.pair_followups
    )
