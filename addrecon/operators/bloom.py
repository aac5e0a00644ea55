"""Bloom filter semi join for filtering a large, wide table by a key set too large to broadcast.

A plain semi join would shuffle the whole table. Instead, a Bloom filter of the keys is applied at
the scan, and only the rows that pass it are shuffled for the exact join. The filter is a table of
eight-word blocks. Each key hashes to one block and to one bit in each of its words (Putze et al.,
"Cache-, hash- and space-efficient Bloom filters", 2007), so the filter is built with an aggregation
and probed with a broadcast join.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from addrecon.session import would_broadcast
from addrecon.sources.scratch import stage

_WORD_COLUMNS = [f"_word_{index}" for index in range(8)]

#: Target and maximum keys per block. The false positive rate is about 1 in 1,000 at the target and
#: about a third at the maximum, beyond which the filter is not worth broadcasting.
KEYS_PER_BLOCK, MOST_KEYS_PER_BLOCK = 32, 128

#: Caps the size of the broadcast filter at 64 MB, which supports up to 134 million keys.
MAX_BLOCKS = 1 << 20


def rows_with_keys(
    rows: DataFrame, keys: DataFrame, key: str, max_blocks: int = MAX_BLOCKS
) -> DataFrame:
    """Semi join ``rows`` to ``keys`` on ``key``. Duplicate keys are allowed and nulls never match.

    The Bloom filter is skipped if Spark would already broadcast either side, or if there are too
    many keys for ``max_blocks``. The result is the same with or without it.
    """
    distinct_keys = (
        keys.select(F.col(key).cast(rows.schema[key].dataType)).dropna().distinct()
    )
    if would_broadcast(rows) or would_broadcast(distinct_keys):
        return rows.join(distinct_keys, key, "left_semi").select(*rows.columns)
    distinct_keys = stage(distinct_keys, "keys")
    # Use an inner join because the optimizer would push a semi join below the Bloom filter.
    return (
        bloom_prefilter(rows, distinct_keys, key, max_blocks)
        .join(distinct_keys, key)
        .select(*rows.columns)
    )


def bloom_prefilter(
    rows: DataFrame, keys: DataFrame, key: str, max_blocks: int = MAX_BLOCKS
) -> DataFrame:
    """Return a superset of the rows whose ``key`` is in ``keys``, for use before an exact join.

    ``keys`` may contain duplicates. It is counted eagerly and read again later, so materialize it
    first.
    """
    num_blocks = _blocks(rows, keys, max_blocks)
    return apply_bloom_filter(rows, keys, key, num_blocks) if num_blocks else rows


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: str, max_blocks: int = MAX_BLOCKS
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches (see ``bloom_prefilter``) and definite non-matches.

    Rows with the same key go to the same output. Both outputs scan ``rows``, so materialize it
    first.
    """
    if num_blocks := _blocks(rows, keys, max_blocks):
        return apply_bloom_filter(rows, keys, key, num_blocks), apply_bloom_filter(
            rows, keys, key, num_blocks, rejected=True
        )
    return rows, rows.limit(0)


def apply_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: str, num_blocks: int, rejected: bool = False
) -> DataFrame:
    """Return rows whose ``key`` is in ``keys``, plus false positives, without shuffling ``rows``.

    If ``rejected`` is true, return the rows that fail the filter instead.
    """
    cast_keys = keys.select(F.col(key).cast(rows.schema[key].dataType))
    block_id = F.pmod(F.xxhash64(key), F.lit(num_blocks)).alias("_block")
    bit_hash = F.xxhash64(F.lit("bits"), key).alias("_spots")
    masks = {word: _bit_mask(index) for index, word in enumerate(_WORD_COLUMNS)}
    word_aggs = (F.bit_or(mask).alias(word) for word, mask in masks.items())
    bloom_df = cast_keys.select(block_id, bit_hash).groupBy("_block").agg(*word_aggs)
    might_contain = reduce(
        and_, (F.col(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
    )
    return (
        rows.select("*", block_id, bit_hash)
        .join(F.broadcast(bloom_df), "_block", "left" if rejected else "inner")
        .filter(~might_contain.eqNullSafe(True) if rejected else might_contain)
        .select(*rows.columns)
    )


def _blocks(rows: DataFrame, keys: DataFrame, max_blocks: int) -> int:
    """Return the number of filter blocks for ``keys``, or 0 if a filter is not worth building."""
    if (
        would_broadcast(rows)
        or (num_keys := keys.count()) > max_blocks * MOST_KEYS_PER_BLOCK
    ):
        return 0
    return min(math.ceil(num_keys / KEYS_PER_BLOCK) or 1, max_blocks)


def _bit_mask(word_index: int) -> Column:
    """Return a key's single-bit mask for one word, selected by six bits of the key's hash."""
    return F.expr(f"shiftleft(1L, int(shiftright(_spots, {6 * word_index}) & 63))")
