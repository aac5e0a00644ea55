"""Capacity estimates for lookups: distinct keys per agency, service latency and hot keys.

All three use mergeable sketches, so their shuffle size does not grow with cardinality.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from addrecon.functions.keys import has_propid
from addrecon.functions.times import is_current
from addrecon.operators.lots import with_lot_keys
from addrecon.operators.requests import BATCH_SIZE

#: HyperLogLog precision: 2**15 registers give a standard error of 0.6%.
HLL_LOG_REGISTERS = 15

#: Accuracy for ``percentile_approx``. The relative rank error is at most its reciprocal.
QUANTILE_ACCURACY = 2000

#: Minimum number of keys tracked by the top-k sketch. Count error is below 0.1% of all rows.
TRACKED_KEYS = 3000

#: Number of groups in which per-partition sketches are pre-aggregated before the final merge.
MERGE_GROUPS = 256


def estimate_lookup_volume(
    responsibilities: DataFrame,
    property_lots: DataFrame,
    lots: DataFrame,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Estimate distinct lot keys and request counts per current holder, plus an ``all`` total."""
    holders = (
        responsibilities.filter(is_current())
        .select("property_id", "agency_id")
        .distinct()
    )
    sketches = (
        with_lot_keys(holders, property_lots, lots)
        .groupBy("agency_id")
        .agg(F.hll_sketch_agg("ptlotsecpn", HLL_LOG_REGISTERS).alias("sketch"))
    )
    return (
        sketches.selectExpr(
            "explode(array(coalesce(string(agency_id), 'private'), 'all')) AS holder",
            "sketch",
        )
        .groupBy("holder")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("lot_keys"))
        .withColumn(
            "requests", F.expr(f"(lot_keys + {batch_size - 1}) DIV {batch_size}")
        )
    )


def estimate_latency_quantiles(responses: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 latency per layer and request size band."""
    latencies = responses.filter("elapsed_ms IS NOT NULL").selectExpr(
        "response_id",
        "layer",
        "elapsed_ms",
        "1 + octet_length(where_clause) - octet_length(replace(where_clause, ',')) AS keys",
    )
    size_band_sql = (
        "CASE WHEN keys < 10 THEN '1-9' WHEN keys < 200 THEN '10-199' ELSE '200+' END"
    )
    quantiles = F.percentile_approx("elapsed_ms", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        latencies.distinct()
        .groupBy("layer", F.expr(size_band_sql).alias("size_band"))
        .agg(
            F.count("*").alias("responses"),
            *(
                quantiles[i].alias(name)
                for i, name in enumerate(("p50_ms", "p90_ms", "p99_ms"))
            ),
        )
    )


def find_hot_keys(min_share: float = 0.01, **sources: DataFrame) -> DataFrame:
    """Find propids that account for at least ``min_share`` of a source's rows, in one scan each.

    The threshold is 75% of ``min_share``, so sketch error cannot cause false negatives.
    """
    tagged_sources = (
        df.filter(has_propid()).selectExpr(f"'{name}' AS source", "propid")
        for name, df in sources.items()
    )
    threshold = 0.75 * min_share
    max_tracked = max(TRACKED_KEYS, int(30 / min_share))
    return (
        reduce(DataFrame.union, tagged_sources)
        .groupBy("source", F.spark_partition_id() % MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(propid, {max_tracked}) AS sketch"),
            F.count("*").alias("rows"),
        )
        .groupBy("source")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
            F.sum("rows").alias("total_rows"),
        )
        .selectExpr(
            "source",
            f"inline(approx_top_k_estimate(sketch, {int(2 / threshold)})) AS (propid, estimated_rows)",
            "total_rows",
        )
        .filter(F.col("estimated_rows") >= F.col("total_rows") * threshold)
    )
