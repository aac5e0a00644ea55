"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of its shuffled documents, repeated for a number of epochs. An entry's
virtual finish time is its queue's cumulative word count up to and including that entry, divided by
the source's target. The mix is all entries sorted by finish time and truncated at the budget, so
every prefix of it also has the target source proportions (Demers et al., SIGCOMM 1989).

Only ids and sizes are sorted. Both prefix sums are computed over range partitions, so a source
that dominates the corpus does not cause skew, and there is no limit on the number of sources.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from addrecon.llm.prefix_sums import with_prefix_sums
from addrecon.llm.runtime import unique_column_name, row_key, stage
from addrecon.operators.skew import broadcast_if_small

#: Matches a word: a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Maps a source's name and zero-based index (in code point order, nulls last) to its weight.
WeightFunction = Callable[[Column, Column], Column]


def cycled_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a weight function that assigns ``weights`` to the sources in round-robin order."""
    return lambda _, index: F.lit([float(weight) for weight in weights])[
        index % len(weights)
    ]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    Attributes:
        weights: The relative weight of each source. Sources without a positive weight are excluded.
        share: The word budget, as a multiple of the corpus word count.
        epochs: The maximum number of times a document is sampled. If a source cannot meet its
            target within this limit, the shortfall is redistributed to the others by weight.
        seed: The seed for the shuffle order within each source.
    """

    weights: WeightFunction
    share: float = 1.0
    epochs: int = 3
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many times, and where, each row of ``docs`` appears in the mix.

    The output columns are ``doc_id``, ``source``, ``size`` (in words), ``source_size``, the
    source's ``target``, ``positions`` (the word offset in the mix of each copy of the row),
    and the row's ``key``.

    Null or blank text has size 0 and is never sampled. A null source is treated as its own source.
    Duplicate rows and null ids get no special handling. Ties in finish time are broken by source
    order. Other columns are ignored, and empty input produces an empty plan.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    doc_sizes = docs.select(
        "doc_id", "source", word_count.alias("size"), row_key().alias("key")
    )
    doc_sizes = stage(
        doc_sizes.withColumn("row", F.monotonically_increasing_id()), "sizes"
    )
    sources, budget = _with_targets(doc_sizes, config)
    sources = broadcast_if_small(sources)
    rows = doc_sizes.join(sources, doc_sizes.source.eqNullSafe(sources.name)).drop(
        "name"
    )
    shuffle_order = ["queue", F.xxhash64("key", F.lit(config.seed)), "row"]
    eligible_rows = rows.filter("size > 0 AND target > 0").drop("doc_id", "source")
    entries = (
        with_prefix_sums(eligible_rows, shuffle_order, words_before="size")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(config.epochs - 1))))
        .selectExpr(
            "row",
            "queue",
            "size",
            "(epoch * source_size + words_before - queue_start + size) / target AS finish",
        )
    )
    # Include the entry that crosses the budget if at least half of it fits.
    selected = (
        with_prefix_sums(entries, ["finish", "queue", "row"], position="size")
        .filter(F.col("position") + F.col("size") / 2 <= budget)
        .groupBy("row")
        .agg(F.sort_array(F.collect_list("position")).alias("positions"))
    )
    positions = F.coalesce("positions", F.array().cast("array<long>")).alias(
        "positions"
    )
    return rows.join(selected, "row", "left").select(
        "doc_id", "source", "size", "source_size", "target", positions, "key"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the rows of ``docs`` with all their columns, resampled according to ``plan_mix``.

    Rows are in mix order both across and within partitions, so every output file has the target
    mixture. Rows with the same id, text and source are all represented by copies of one of them.
    """
    key_col = unique_column_name(docs, "key")
    position_col = unique_column_name(docs, "position")
    entries = plan_mix(docs, config).select(
        F.struct("key", "source").alias(key_col),
        F.explode("positions").alias(position_col),
    )
    entries = stage(entries, "mix_entries")
    # Positions are word offsets, so equal-width ranges give balanced partitions without sampling.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_width = (
        entries.agg(F.max(position_col)).first()[0] or 0
    ) // num_partitions + 1
    return (
        docs.withColumn(key_col, F.struct(row_key().alias("key"), "source"))
        .dropDuplicates([key_col])
        .join(entries.hint("merge"), key_col)
        .repartitionById(
            num_partitions, F.expr(f"int({position_col} DIV {range_width})")
        )
        .sortWithinPartitions(position_col)
        .drop(key_col, position_col)
    )


def _with_targets(doc_sizes: DataFrame, config: MixConfig) -> tuple[DataFrame, float]:
    """Return each source's queue index, size and target, along with the total word budget."""
    source_sizes = doc_sizes.groupBy(F.col("source").alias("name")).agg(
        F.sum("size").alias("source_size")
    )
    name_order = [F.asc_nulls_last("name")]
    sources = with_prefix_sums(
        source_sizes, name_order, queue=F.lit(1), queue_start="source_size"
    )
    weight = F.greatest(
        config.weights(F.col("name"), F.col("queue")).cast("double"), F.lit(0.0)
    )
    sources = stage(sources.withColumn("weight", weight), "sources")
    capacity = config.epochs * F.col("source_size")
    # Water-filling: raise the words per unit of weight until no more sources are exhausted.
    words_per_weight, num_exhausted = 0.0, -1
    while True:
        is_exhausted = capacity < words_per_weight * F.col("weight")
        totals = sources.agg(
            F.zeroifnull(F.sum("source_size")).alias("words"),
            F.count_if(is_exhausted).alias("exhausted"),
            F.zeroifnull(F.sum(F.when(is_exhausted, capacity))).alias("supplied"),
            F.sum(F.when(~is_exhausted, F.col("weight"))).alias("open_weight"),
        ).first()
        budget = config.share * totals.words
        if totals.exhausted <= num_exhausted or not totals.open_weight:
            break
        words_per_weight = (budget - totals.supplied) / totals.open_weight
        num_exhausted = totals.exhausted
    target = F.least(words_per_weight * F.col("weight"), capacity.cast("double"))
    return sources.withColumn("target", target).drop("weight"), budget
