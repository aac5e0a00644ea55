"""Incremental address repair from streams of dealings and new properties, without window rescans.

Static inputs are precomputed once when a job is built, so each micro-batch costs one or two joins
instead of a full register scan. Rebuild the job to pick up changes to the static tables; its
checkpoint stays valid.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from addrecon.operators import candidates
from addrecon.operators.candidates import EVENT_ID, PARTY
from addrecon.operators.crosswalk import get_single_record_matches
from addrecon.operators.lookup import AuthoritySnapshot
from addrecon.operators.lots import with_lot_keys
from addrecon.operators.updates import revised_rows
from addrecon.operators.validation import to_register_addresses
from addrecon.schemas import ADDRESS_ATTRIBUTES, ADDRESS_VALUES, SCHEMAS
from addrecon.settings import RunSettings
from addrecon.sources.extract import Register
from addrecon.sources.published import PublishedTable
from addrecon.sources.scratch import stage
from addrecon.streaming.job import (
    TieredAppendTable,
    UpsertTable,
    StreamJob,
    format_batch_id,
)


def queue_transacted(
    events: DataFrame, output_dir: str, register: Register, settings: RunSettings
) -> StreamJob:
    """Build a job that queues candidate properties, parties and lots from incoming dealings.

    One bulk dealing can transfer a large share of all properties, so the join runs in
    ``foreachBatch``, where adaptive query execution can split skewed partitions. The stream is
    deduplicated by event id, so each batch stores its own counts, which are summed on read.

    Args:
        events: A stream of ``reg_change_event`` rows.
        output_dir: The directory for the queue and the checkpoint.
        register: The static register tables.
        settings: The criteria for qualifying dealings.
    """
    acquisitions = stage(_get_repairable_acquisitions(register), "acquired")
    property_ids = acquisitions.select("property_id").distinct()
    lots = with_lot_keys(property_ids, register.property_lots, register.lots)
    lots = stage(lots.distinct(), "acquired_lots")
    dealings_table = PublishedTable(
        events.sparkSession, f"{output_dir}/dealings", "batch"
    )
    queue_table = TieredAppendTable(
        events.sparkSession, f"{output_dir}/queue", "property_id"
    )

    def enqueue_candidates(batch_df: DataFrame, batch_id: int) -> None:
        event_stats = (
            acquisitions.join(
                dealings_table.publish(batch_df, format_batch_id(batch_id)), EVENT_ID
            )
            .groupBy("property_id", PARTY, "address_id")
            .agg(
                F.count("*").alias("events"),
                F.min("create_date").alias("first_event_at"),
                F.max("create_date").alias("last_event_at"),
            )
        )
        queue_table.append(event_stats.join(lots, "property_id"), batch_id)

    def read_queue() -> DataFrame:
        batch_stats = queue_table.read()
        return batch_stats.groupBy(
            "property_id", PARTY, "ptlotsecpn", "address_id"
        ).agg(
            F.sum("events").alias("events"),
            F.min("first_event_at").alias("first_event_at"),
            F.max("last_event_at").alias("last_event_at"),
        )

    recent_dealings = candidates.filter_recent_dealings(
        events, register.codes, settings
    )
    return StreamJob(
        recent_dealings.dropDuplicates([EVENT_ID]),
        enqueue_candidates,
        read_queue,
        output_dir,
    )


def repair_new_properties(
    properties: DataFrame,
    output_dir: str,
    register: Register,
    authority: AuthoritySnapshot,
    settings: RunSettings,
) -> StreamJob:
    """Build a job that repairs the address of each automatically created property as it arrives.

    A property produces an update if it has exactly one current party and one matching record, and
    that record is valid. The streaming state holds the property ids seen, plus the update count and
    selected update per address. Each micro-batch upserts its changed rows into the job's result
    table of repaired addresses. Use ``updates.replace_rows`` to apply it to the register's table.

    Args:
        properties: A stream of ``reg_property`` rows.
        output_dir: The directory for the repaired addresses and the checkpoint.
        register: The static register tables.
        authority: The authority's snapshots.
        settings: The criteria for qualifying properties, and the audit column values.
    """
    repairs = stage(_get_repair_values_by_property(register, authority), "repairs")
    incomplete = candidates.get_incomplete_addresses(
        register.addresses, register.suburbs
    )
    repairable = stage(
        incomplete.select("address_id", "lot_no", "version_no"), "repairable"
    )
    updates = (
        properties.filter(candidates.is_new_automatic(settings))
        .select("property_id", "address_id")
        .dropDuplicates(["property_id"])
        .join(repairs, "property_id")
    )
    updated_addresses = revised_rows(repairable, updates, settings)
    repaired_table = UpsertTable(
        properties.sparkSession, f"{output_dir}/addresses", ["address_id"]
    )
    return StreamJob(
        updated_addresses, repaired_table.merge, repaired_table.read, output_dir
    )


def _get_repairable_acquisitions(register: Register) -> DataFrame:
    """Return each event's transferred properties with incomplete addresses, and their acquirers."""
    acquisitions = candidates.get_acquisitions(register.changes, register).distinct()
    return (
        candidates.holdings(register.properties, acquisitions)
        .join(
            candidates.get_incomplete_addresses(register.addresses, register.suburbs),
            "address_id",
        )
        .select(EVENT_ID, "property_id", PARTY, "address_id")
    )


def _get_repair_values_by_property(
    register: Register, authority: AuthoritySnapshot
) -> DataFrame:
    """Precompute the repaired address values for each property id with a single current party."""
    single_party_ids = (
        candidates.current_holders(register)
        .groupBy("property_id")
        .agg(F.expr(f"min(struct({PARTY})) = max(struct({PARTY})) AS single"))
        .filter("single")
    )
    # The property rows have not arrived yet, so use id-only placeholder rows.
    placeholder_register = replace(
        register, properties=single_party_ids.to(SCHEMAS["reg_property"])
    )
    records = get_single_record_matches(
        placeholder_register, authority, ADDRESS_ATTRIBUTES
    )
    validated = to_register_addresses(records, register.suburbs, register.codes)
    return validated.filter("suburb_valid AND types_valid").select(
        "property_id", *ADDRESS_VALUES
    )
