"""Time-ordered analysis of service responses: outage sessions, record changes and follow-ups.

The log can be heavily skewed towards one layer, record or propid. Rows are therefore sorted only
within a time bucket. A second window then combines each key's buckets using one aggregated row per
bucket, so its partition size is bounded by the number of buckets in the time range.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from addrecon.functions.times import time_bucket_start
from addrecon.operators.responses import ANSWER_ORDER

OUTAGE_GAP = timedelta(minutes=10)

#: The attributes that make up a record's street address.
STREET = ("housenumberfirst", "roadname", "roadtype")


def sessionize_outages(failures: DataFrame, gap: timedelta) -> DataFrame:
    """Group each layer's failed responses into sessions separated by more than ``gap``.

    The bucket width equals the gap, so a session can only start at the first failure in a bucket.
    """
    bucketed = failures.distinct().withColumn("slot", time_bucket_start("sent_at", gap))
    layer_window = Window.partitionBy("layer").orderBy("slot")
    session_starts = (
        bucketed.groupBy("layer", "slot")
        .agg(F.min("sent_at").alias("first"), F.max("sent_at").alias("last"))
        .withColumn(
            "continues", F.col("first") <= F.lag("last").over(layer_window) + gap
        )
        .select(
            "layer",
            "slot",
            F.expr("max(IF(continues, NULL, first))")
            .over(layer_window)
            .alias("started_at"),
        )
    )
    return (
        bucketed.join(session_starts, ["layer", "slot"])
        .groupBy("layer", "started_at")
        .agg(
            F.max("sent_at").alias("ended_at"),
            F.count("*").alias("failures"),
            F.count_distinct("request_id").alias("requests"),
        )
    )


def summarize_record_changes(observations: DataFrame) -> DataFrame:
    """Return each record's first and last seen times, latest street address and change count."""
    bucket_window = Window.partitionBy("objectid", "slot").orderBy(*ANSWER_ORDER)
    sort_key = f"struct({', '.join(ANSWER_ORDER)})"
    bucket_summaries = (
        observations.distinct()
        .withColumns(
            {
                "slot": time_bucket_start("sent_at", OUTAGE_GAP),
                "street": F.struct(*STREET),
            }
        )
        .withColumn("before", F.lag("street").over(bucket_window))
        .groupBy("objectid", "slot")
        .agg(
            F.expr("count(*) AS sightings"),
            F.expr("min(sent_at) AS first_seen_at"),
            F.expr("max(sent_at) AS last_seen_at"),
            F.expr(f"min_by(street, {sort_key}) AS first"),
            F.expr(f"max_by(street, {sort_key}) AS last"),
            F.expr("count_if(street <> before) AS changes"),
        )
    )
    record_window = Window.partitionBy("objectid").orderBy("slot")
    return (
        bucket_summaries.withColumn("before", F.lag("last").over(record_window))
        .groupBy("objectid")
        .agg(
            F.expr("sum(sightings) AS sightings"),
            F.expr("min(first_seen_at) AS first_seen_at"),
            F.expr("max(last_seen_at) AS last_seen_at"),
            *(F.expr(f"max_by(last, slot).{name} AS {name}") for name in STREET),
            F.expr("sum(changes) + count_if(first <> before) AS changes"),
        )
    )


def extend_record_changes(
    previous_summary: DataFrame, observations: DataFrame
) -> DataFrame:
    """Incrementally update a ``summarize_record_changes`` result with later observations.

    Only a record's latest observation from ``previous_summary`` is needed to detect the next change.
    """
    last_observations = previous_summary.selectExpr(
        "objectid", "last_seen_at AS sent_at", *STREET
    )
    previous_stats = previous_summary.selectExpr(
        "objectid", "struct(sightings, first_seen_at, changes) AS known"
    )
    return (
        summarize_record_changes(
            observations.unionByName(last_observations, allowMissingColumns=True)
        )
        .join(previous_stats, "objectid", "left")
        .withColumn("sightings", F.expr("sightings + nvl(known.sightings - 1, 0)"))
        .withColumn("first_seen_at", F.expr("nvl(known.first_seen_at, first_seen_at)"))
        .withColumn("changes", F.expr("changes + nvl(known.changes, 0)"))
        .drop("known")
    )


def find_first_followups(propid_events: DataFrame, max_delay: timedelta) -> DataFrame:
    """For each propid in a lot response, find the earliest address lookup within ``max_delay``.

    ``propid_events`` holds ``propid``, ``response_id``, ``sent_at`` and ``is_followup`` for both
    kinds of response. This is a forward as-of join, implemented as a running minimum in descending
    time order to avoid joining every lot response to every follow-up.
    """
    bucketed = propid_events.distinct().withColumns(
        {
            "slot": time_bucket_start("sent_at", OUTAGE_GAP),
            "followup": F.expr("IF(is_followup, struct(sent_at, response_id), NULL)"),
        }
    )
    bucket_window = Window.partitionBy("propid", "slot").orderBy(F.desc("sent_at"))
    later_buckets_window = (
        Window.partitionBy("propid")
        .orderBy(F.desc("slot"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_followups = (
        bucketed.groupBy("propid", "slot")
        .agg(F.min("followup").alias("followup"))
        .select(
            "propid",
            "slot",
            F.min("followup").over(later_buckets_window).alias("after_slot"),
        )
    )
    return (
        bucketed.withColumn("in_slot", F.min("followup").over(bucket_window))
        .filter("NOT is_followup")
        .join(later_followups, ["propid", "slot"])
        .withColumn("next", F.coalesce("in_slot", "after_slot"))
        .withColumn("in_time", F.col("next.sent_at") <= F.col("sent_at") + max_delay)
        .selectExpr(
            "response_id",
            "propid",
            "sent_at",
            "IF(in_time, next.response_id, NULL) AS followup_response_id",
            "IF(in_time, next.sent_at, NULL) AS followup_at",
        )
    )
