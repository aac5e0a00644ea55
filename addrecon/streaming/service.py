"""Streaming jobs that monitor the lookup service through its response log.

Each job takes a stream of ``service_response`` rows and a directory for its tables and checkpoint.
Late rows must be processed in event-time order, so order-dependent jobs keep a narrow history table
and recompute only the results that a micro-batch affects.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from addrecon.functions.times import timestamp_literal, time_bucket_start
from addrecon.operators import timelines
from addrecon.operators.requests import ADDRESS_LAYER, LOT_LAYER, parse_requested_keys
from addrecon.operators.responses import (
    ANSWER_ORDER,
    get_records_with_id,
    is_usable,
    screen,
    unpack,
    xref_rows,
)
from addrecon.operators.skew import having
from addrecon.sources.published import PublishedTable
from addrecon.sources.scratch import stage
from addrecon.streaming.job import (
    TieredAppendTable,
    UpsertTable,
    StreamJob,
    format_batch_id,
)

#: Number of record id hash buckets. Records and their observations are stored sorted by bucket.
RECORD_BUCKETS = 4096


def monitor_health(responses: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that aggregates responses, retries, failures and latency by layer and hour."""
    hourly_metrics = (
        screen(responses)
        .select(
            "response_id",
            "layer",
            time_bucket_start("sent_at", timedelta(hours=1)).alias("hour_start"),
            "attempt",
            "elapsed_ms",
            is_usable().alias("usable"),
        )
        .dropDuplicates(["response_id"])
        .groupBy("layer", "hour_start")
        .agg(
            F.expr("count(*) AS responses"),
            F.expr("count_if(attempt > 1) AS retries"),
            F.expr("count_if(NOT usable) AS failures"),
            F.expr("avg(elapsed_ms) AS mean_elapsed_ms"),
            F.expr("max(elapsed_ms) AS max_elapsed_ms"),
        )
    )
    health_table = UpsertTable(
        responses.sparkSession, f"{output_dir}/health", ["layer", "hour_start"]
    )
    return StreamJob(hourly_metrics, health_table.merge, health_table.read, output_dir)


def track_outages(
    responses: DataFrame, output_dir: str, gap: timedelta = timedelta(minutes=10)
) -> StreamJob:
    """Build a job that sessionizes failures into outages, which late failures may extend or merge.

    A session window would process each of the two layers in a single task, so outages are built
    from time buckets instead. Outages that ended more than ``gap`` before a micro-batch's earliest
    failure are left unchanged.
    """
    spark = responses.sparkSession
    history_table = TieredAppendTable(spark, f"{output_dir}/failures", "sent_at")
    outages_table = PublishedTable(spark, f"{output_dir}/spells", "batch")

    def update_outages(batch_df: DataFrame, batch_id: int) -> None:
        new_failures = history_table.append(batch_df, batch_id)
        if not outages_table.labels():
            outages_table.publish(
                timelines.sessionize_outages(new_failures, gap),
                format_batch_id(batch_id),
            )
        elif min_sent_at := new_failures.agg(F.min("sent_at")).first()[0]:
            existing = outages_table.read()
            is_affected = F.col("ended_at") + gap >= timestamp_literal(min_sent_at)
            affected_start = (
                existing.filter(is_affected).agg(F.min("started_at")).first()[0]
                or min_sent_at
            )
            recent_failures = history_table.read().filter(
                F.col("sent_at") >= timestamp_literal(min(affected_start, min_sent_at))
            )
            recomputed = timelines.sessionize_outages(recent_failures, gap).filter(
                is_affected
            )
            outages_table.publish(
                existing.filter(~is_affected).union(recomputed),
                format_batch_id(batch_id),
            )

    failures = (
        screen(responses)
        .filter(~is_usable())
        .select("layer", "response_id", "request_id", "sent_at")
    )
    return StreamJob(failures, update_outages, outages_table.read, output_dir)


def track_record_changes(responses: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that tracks each authority record's latest street address and change count.

    In-order observations update a record's stored row incrementally. The history is read only for
    records with late observations, and reads of both tables are pruned to the affected buckets.
    """
    spark = responses.sparkSession
    history_table = TieredAppendTable(spark, f"{output_dir}/sightings", "bucket")
    records_table = UpsertTable(spark, f"{output_dir}/records", ["bucket", "objectid"])
    bucket = F.pmod(F.hash("objectid"), F.lit(RECORD_BUCKETS)).alias("bucket")

    def update_records(batch_df: DataFrame, batch_id: int) -> None:
        new_observations = history_table.append(batch_df, batch_id)
        existing = records_table.read_before(
            batch_id, lambda df: _filter_by_records(df, new_observations)
        )
        if existing is None:
            updated = timelines.summarize_record_changes(new_observations)
        else:
            earliest_times = new_observations.groupBy("objectid").agg(
                F.min("sent_at").alias("news_at")
            )
            existing = stage(
                existing.join(earliest_times, "objectid"), "touched_records"
            )
            late_records = existing.filter("news_at <= last_seen_at")
            in_order = new_observations.join(late_records, "objectid", "left_anti")
            observations = in_order.unionByName(
                _filter_by_records(history_table.read(), late_records)
            )
            updated = timelines.extend_record_changes(
                existing.filter("news_at > last_seen_at"), observations
            )
        records_table.merge(updated.select("*", bucket), batch_id)

    address_records = get_records_with_id(unpack(responses, ADDRESS_LAYER))
    observations = address_records.select(
        "objectid", *ANSWER_ORDER, *timelines.STREET, bucket
    )
    return StreamJob(
        observations,
        update_records,
        lambda: records_table.read().drop("bucket"),
        output_dir,
    )


def pair_followups(
    responses: DataFrame, output_dir: str, within: timedelta = timedelta(days=7)
) -> StreamJob:
    """Build a job that matches each lot response's propids to their first follow-up address lookup.

    A micro-batch can only affect responses that share one of its propids and were sent between
    ``within`` before its earliest row and its latest row, so only a bounded time range of the
    history is read.
    """
    spark = responses.sparkSession
    history_table = TieredAppendTable(spark, f"{output_dir}/mentions", "sent_at")
    followups_table = UpsertTable(
        spark, f"{output_dir}/followups", ["response_id", "propid"]
    )

    def update_followups(batch_df: DataFrame, batch_id: int) -> None:
        new_events = history_table.append(batch_df, batch_id)
        min_sent_at, max_sent_at = new_events.agg(
            F.min("sent_at"), F.max("sent_at")
        ).first()
        if min_sent_at is None:
            followups_table.merge(
                timelines.find_first_followups(new_events, within), batch_id
            )
            return
        events_in_range = history_table.read().filter(
            F.col("sent_at").between(
                timestamp_literal(min_sent_at) - within,
                timestamp_literal(max_sent_at) + within,
            )
        )
        matched = timelines.find_first_followups(
            having(events_in_range, new_events, "propid"), within
        )
        followups_table.merge(
            matched.filter(F.col("sent_at") <= timestamp_literal(max_sent_at)), batch_id
        )

    returned_propids = xref_rows(unpack(responses, LOT_LAYER)).selectExpr(
        "response_id", "sent_at", "false AS is_followup", "propid"
    )
    requested_propids = (
        screen(responses.filter(f"layer = '{ADDRESS_LAYER.name}'"))
        .filter(is_usable())
        .select(
            "response_id",
            "sent_at",
            F.lit(True),
            F.explode(parse_requested_keys(ADDRESS_LAYER)),
        )
    )
    return StreamJob(
        returned_propids.union(requested_propids),
        update_followups,
        followups_table.read,
        output_dir,
    )


def _filter_by_records(df: DataFrame, records: DataFrame) -> DataFrame:
    """Semi-join ``df`` with ``records`` on ``objectid``, pushing a bucket filter down to the scan."""
    (buckets,) = records.agg(F.collect_set("bucket")).first()
    buckets_sql = ", ".join(map(str, buckets)) or "NULL"
    return having(df.filter(f"bucket IN ({buckets_sql})"), records, "objectid")
