"""Sharding by proportional stratified interleaving, using only DataFrame operations.

Rows are shuffled with a seed and ranked within each source. A row's fractional rank is the fraction
of its source that precedes it. Sorting by fractional rank interleaves the sources proportionally,
so every contiguous range preserves the corpus's source distribution. Shards are equal-sized ranges,
so a trainer reading a shard sequentially also sees that distribution throughout.

Only ids and sizes are sorted. Both ranks are computed over range partitions, so neither a source
nor a shard has to fit in a single task, and there is no limit on the number of sources.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from addrecon.llm.prefix_sums import with_group_prefix_sums, with_prefix_sums
from addrecon.llm.runtime import unique_column_name, stage, to_utf8
from addrecon.operators.skew import broadcast_if_small, join_summary

#: Bounds the size of the broadcast table of shard start positions.
MAX_SHARDS = 1_000_000


@dataclass(frozen=True)
class ShardingConfig:
    """Configuration for assigning documents to shards.

    Attributes:
        shards: The number of shards.
        balance: The metric to balance across shards, both overall and per source. With ``rows``,
            counts differ by at most one. With ``bytes``, each shard's size is within one document
            of the mean.
        seed: Random seed for the row order within each source.
    """

    shards: int
    balance: Literal["rows", "bytes"] = "rows"
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.shards <= MAX_SHARDS:
            raise ValueError(f"shards must be from 1 to {MAX_SHARDS}")
        if self.balance not in ("rows", "bytes"):
            raise ValueError("balance must be 'rows' or 'bytes'")


def plan_shards(docs: DataFrame, config: ShardingConfig) -> DataFrame:
    """Assign each row of ``docs`` a ``shard`` and a contiguous, zero-based ``slot`` within it.

    The output also has ``doc_id``, ``source``, ``size`` (UTF-8 bytes plus one for a separator),
    ``text_crc32`` (the checksum of the UTF-8 text) and the row's ``key``.

    Null text is treated as empty, and a null source is its own stratum. Duplicate texts, duplicate
    rows and null ids each get their own slot. The result is independent of input order and
    partitioning. Other columns only break ties between rows with the same id and text. If there are
    fewer rows than shards, some shards are empty. Empty input produces an empty plan.
    """
    df = docs.select(
        "doc_id",
        F.struct("source").alias("stratum"),
        (F.length(to_utf8()).cast("long") + 1).alias("size"),
        F.crc32(to_utf8()).alias("text_crc32"),
        _content_key(docs).alias("key"),
    )
    weight = F.col("size") if config.balance == "bytes" else F.lit(1).cast("long")
    df = df.withColumns({"weight": weight, "row": F.monotonically_increasing_id()})
    assigned_df = stage(_interleave(stage(df, "sizes"), config), "interleaved")
    shard_starts_df = assigned_df.groupBy("shard").agg(F.min("position").alias("start"))
    return assigned_df.join(F.broadcast(shard_starts_df), "shard").selectExpr(
        "doc_id",
        "stratum.source",
        "size",
        "text_crc32",
        "shard",
        "position - start AS slot",
        "key",
    )


def write_shards(docs: DataFrame, output_dir: str, config: ShardingConfig) -> None:
    """Write all rows and columns of ``docs`` to ``<output_dir>/shard=<n>``, adding ``slot``.

    A shard may be written by multiple tasks. Reading its files in filename order yields rows in
    slot order. Existing ``shard`` and ``slot`` columns are replaced. ``output_dir`` must not exist.
    """
    docs = docs.drop("shard", "slot")
    join_key = unique_column_name(docs, "key")
    slots_df = plan_shards(docs, config).select(
        F.col("key").alias(join_key), "shard", "slot"
    )
    # Duplicate rows share a join key, so deduplicate one side to avoid a many-to-many join.
    deduped_df = docs.withColumn(join_key, _content_key(docs)).dropDuplicates(
        [join_key]
    )
    (
        join_summary(slots_df, deduped_df, [join_key])
        .select(*docs.columns, "shard", "slot")
        .orderBy("shard", "slot")
        .write.partitionBy("shard")
        .parquet(output_dir)
    )


def _interleave(df: DataFrame, config: ShardingConfig) -> DataFrame:
    """Add each row's ``position`` in the interleaved order and its assigned ``shard``."""
    strata_df = _compute_strata(df)
    (total_weight,) = strata_df.agg(F.coalesce(F.sum("total"), F.lit(1))).first()
    shuffle_order = [
        F.xxhash64(F.lit(config.seed), "doc_id", "text_crc32"),
        "key",
        "row",
    ]
    ranked_df = (
        with_group_prefix_sums(df, "stratum", shuffle_order, rank="weight")
        .join(broadcast_if_small(strata_df), "stratum")
        .withColumn("fraction", F.expr("(rank + phase * weight) / total"))
        .drop("row", "phase", "total")
    )
    ordered_df = with_prefix_sums(
        ranked_df, ["fraction", "stratum", "rank"], position=F.lit(1), filled="weight"
    )
    # Assign each row to the shard containing its midpoint. Use decimal because the product may
    # overflow 64 bits.
    midpoint = "CAST(filled + weight DIV 2 AS decimal(20))"
    shard = F.expr(f"int({midpoint} * {config.shards} DIV {total_weight}) AS shard")
    return ordered_df.select(
        "doc_id", "stratum", "size", "text_crc32", "key", "position", shard
    )


def _compute_strata(df: DataFrame) -> DataFrame:
    """Compute each source's ``total`` weight and ``phase``, the rank offset within a row's weight.

    The phase is 0.5, except that sources with equal totals are staggered evenly. Otherwise a
    thousand single-row sources would all have fractional rank 0.5 and displace every other source
    from the middle shard.
    """
    totals_df = df.groupBy("stratum").agg(F.sum("weight").alias("total"))
    tie_ranks_df = with_group_prefix_sums(
        totals_df, "total", ["stratum"], turn=F.lit(1)
    )
    tie_counts_df = totals_df.groupBy("total").agg(F.count("*").alias("peers"))
    ties_df = join_summary(tie_ranks_df, tie_counts_df, ["total"])
    return stage(
        ties_df.selectExpr("stratum", "total", "(turn + 0.5D) / peers AS phase"),
        "strata",
    )


def _content_key(docs: DataFrame) -> Column:
    """Build a non-null key from a row's id and a hash of all its columns."""
    metadata = F.struct(*(docs[f"`{name}`"] for name in docs.columns if name != "text"))
    return F.struct("doc_id", F.xxhash64(F.to_json(metadata), "text").alias("content"))
