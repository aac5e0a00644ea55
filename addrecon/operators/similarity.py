"""String similarity joins that avoid an all-pairs comparison.

Both the edit distance and Jaccard joins are exact. They generate candidates by joining on
signatures that every matching pair must share, then score only those candidates.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from addrecon.functions.keys import is_principal
from addrecon.functions.text import normalize_text
from addrecon.operators.skew import (
    broadcast_if_small,
    having,
    join_many,
    join_summary,
    repartition_for_compute,
)
from addrecon.sources.scratch import stage

#: Blocks with more names than this are joined on signatures instead of compared pairwise.
LARGE_BLOCK_THRESHOLD = 32

#: Names with more bigrams than this are indexed by single bigrams, to avoid generating many pairs.
LONG_NAME_LENGTH = 40


def edit_distance_join(
    probes: DataFrame, targets: DataFrame, max_edits: int, block: str | None = None
) -> DataFrame:
    """Return all pairs of ``name`` and ``target`` within ``max_edits``, with their ``distance``.

    Each target is split into ``max_edits + 1`` segments. In any match, at least one segment is
    unedited and shifted by a bounded offset, so a probe only needs to look up a few of its
    substrings (Li et al., "Pass-Join", VLDB 2011).

    Args:
        probes: Distinct rows with a ``name`` column.
        targets: Distinct rows with a ``target`` column. Read multiple times.
        max_edits: Maximum Levenshtein distance, in characters.
        block: Optional blocking column that must be equal on both sides.
    """
    join_keys = ["segment"]
    probe_keys, target_keys = _probe_segments(max_edits), _target_segments(max_edits)
    if block is not None:
        block_sizes = targets.groupBy(block).agg(F.count("*").alias("crowd"))
        large_blocks = stage(
            block_sizes.filter(f"crowd > {LARGE_BLOCK_THRESHOLD}"), "crowded_blocks"
        )
        probes, targets = (
            side.join(large_blocks, block, "left") for side in (probes, targets)
        )
        probe_keys, target_keys = (
            F.when(F.isnotnull("crowd"), segments).otherwise(F.expr("array(0L)"))
            for segments in (probe_keys, target_keys)
        )
        join_keys.append(block)
    probes = (
        repartition_for_compute(probes)
        .withColumn("segment", F.explode(probe_keys))
        .drop("crowd")
    )
    targets = targets.withColumn("segment", F.explode(target_keys)).drop("crowd")
    return (
        join_many(probes, targets, join_keys)
        .drop("segment")
        .withColumn("distance", F.levenshtein("name", "target", max_edits))
        .filter("distance >= 0")
        .distinct()
    )


def link_by_text(
    addresses: DataFrame, suburbs: DataFrame, records: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Match each street address to the principal record with the closest road name in its block."""
    suburb_lookup = broadcast_if_small(
        suburbs.selectExpr("suburb_id", "name AS suburbname", "postcode")
    )
    street_addresses = (
        addresses.filter("house_no_1 IS NOT NULL AND trim(road_1_name) <> ''")
        .join(suburb_lookup, "suburb_id", "left")
        .select(
            "address_id",
            _blocking_key("house_no_1", "unit_no").alias("door"),
            normalize_text("road_1_name").alias("name"),
        )
    )
    street_addresses = stage(street_addresses, "street_addresses")
    principal_records = records.filter(is_principal()).select(
        "objectid",
        _blocking_key("housenumberfirst", "unitnumber").alias("door"),
        normalize_text("roadname").alias("target"),
    )
    candidate_roads = (
        having(principal_records.dropna(), street_addresses, "door")
        .groupBy("door", "target")
        .agg(
            F.count_distinct("objectid").alias("records"),
            F.min("objectid").alias("objectid"),
        )
    )
    probes = street_addresses.select("door", "name").dropna().distinct()
    best_matches = (
        edit_distance_join(
            probes, stage(candidate_roads, "roads"), max_edits, block="door"
        )
        .groupBy("door", "name")
        .agg(
            F.expr("min(struct(distance, objectid)) AS best"),
            F.sum("records").alias("records"),
        )
    )
    return join_summary(
        street_addresses, best_matches, ["door", "name"], "left"
    ).selectExpr(
        "address_id",
        "best.objectid",
        "best.distance",
        "coalesce(records, 0) AS fitting_records",
    )


def similar_road_names(records: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Return road name pairs per postcode with bigram Jaccard similarity of at least ``threshold``.

    Uses prefix filtering: with bigrams sorted by ascending global frequency, two similar names must
    share two bigrams in their prefixes (Wang et al., "Can we beat the prefix filtering?", SIGMOD
    2012). A bitmask filter then prunes most candidates, which keeps large postcodes cheap.
    """
    names = (
        records.select("objectid", "postcode", normalize_text("roadname").alias("name"))
        .filter("postcode IS NOT NULL AND length(name) > 1")
        .groupBy("postcode", "name")
        .agg(F.count_distinct("objectid").alias("records"))
    )
    tokenized = stage(_with_bigrams(stage(names, "road_names")), "road_bigrams")
    # Two names match if and only if their overlap is at least this fraction of their combined size.
    min_jaccard = Fraction(str(threshold))
    overlap_ratio = min_jaccard / (1 + min_jaccard)
    smaller = _explode_signatures(tokenized, "small", 2 * overlap_ratio, threshold)
    larger = _explode_signatures(tokenized, "large", min_jaccard, threshold)
    total_size = "(size_small + size_large)"
    min_overlap = _min_overlap_sql(overlap_ratio, total_size)
    overlap_upper_bound = f"({total_size} - bit_count(mask_small ^ mask_large)) DIV 2"
    overlap = "size(array_intersect(bigrams_small, bigrams_large))"
    # The IF evaluates the cheap bitmask check first, even if the optimiser reorders predicates.
    return (
        join_many(smaller, larger.hint("merge"), ["postcode", "first", "second"])
        .filter(
            "size_small < size_large OR (size_small = size_large AND name_small < name_large)"
        )
        .filter(
            f"IF({overlap_upper_bound} >= {min_overlap}, {overlap} >= {min_overlap}, false)"
        )
        .selectExpr(
            "postcode",
            "least(name_small, name_large) AS name_a",
            "greatest(name_small, name_large) AS name_b",
            f"{overlap} / ({total_size} - {overlap}) AS similarity",
            "IF(name_small < name_large, records_small, records_large) AS records_a",
            "IF(name_small < name_large, records_large, records_small) AS records_b",
        )
        .distinct()
    )


def _blocking_key(house_number: str, unit: str) -> Column:
    """Build a key from postcode, house number, unit and suburb. Only the unit may be null."""
    prefix = F.expr(
        f"concat(postcode, '|', {house_number}, '|', coalesce(string({unit}), ''), '|')"
    )
    return F.concat(prefix, normalize_text("suburbname"))


def _segment_hash_sql(
    column: str, length: str, index: int, num_segments: int, shift: int = 0
) -> str:
    """Return SQL that hashes segment ``index`` of ``column``, split like a target of ``length``."""
    start, end = (
        f"int(({length}) * {boundary} DIV {num_segments})"
        for boundary in (index, index + 1)
    )
    substring = f"substr({column}, {start} + {shift + 1}, {end} - {start})"
    return f"xxhash64({length}, {index}, {substring})"


def _target_segments(max_edits: int) -> Column:
    num_segments = max_edits + 1
    segments = [
        _segment_hash_sql("target", "length(target)", i, num_segments)
        for i in range(num_segments)
    ]
    return F.expr(f"array({', '.join(segments)})")


def _probe_segments(max_edits: int) -> Column:
    """Return the hashes of the probe substrings that could match a target segment.

    In any match, some segment ``i`` is unedited, with at most ``i`` edits before it and at most
    ``max_edits - i`` after it.
    """
    num_segments = max_edits + 1
    segments = [
        _segment_hash_sql(
            "name", f"length(name) + {-length_diff}", i, num_segments, shift
        )
        for length_diff in range(-max_edits, max_edits + 1)
        for i in range(num_segments)
        for shift in range(-i, i + 1)
        if abs(length_diff - shift) <= max_edits - i
    ]
    return F.expr(f"array({', '.join(segments)})")


def _with_bigrams(names: DataFrame) -> DataFrame:
    """Add each ``name``'s distinct ``bigrams``, rarest first, their ``size`` and their ``mask``.

    A bigram is encoded as two code points packed into a bigint. Each sets one bit of the mask, so
    the Hamming distance of two masks is a lower bound on the number of bigrams not shared.
    """
    bigram_sql = "shiftleft(bigint(ascii(substr(name, i, 1))), 32) + ascii(substr(name, i + 1, 1))"
    bigrams = (
        repartition_for_compute(names)
        .withColumn("i", F.expr("explode(sequence(1, length(name) - 1))"))
        .withColumn("bigram", F.expr(bigram_sql))
    )
    return (
        join_summary(bigrams, bigrams.groupBy("bigram").count(), ["bigram"])
        .groupBy(*names.columns)
        .agg(
            F.expr("sort_array(collect_set(struct(count, bigram))).bigram AS bigrams"),
            F.expr("bit_or(shiftleft(1L, hash(bigram) & 63)) AS mask"),
        )
        .withColumn("size", F.size("bigrams"))
    )


def _min_overlap_sql(share: Fraction, size: str) -> str:
    """Return SQL for ``ceil(share * size)``, using integers to avoid floating-point error."""
    return f"int(({size} * {share.numerator} - 1) DIV {share.denominator} + 1)"


def _explode_signatures(
    names: DataFrame, side: str, min_overlap_ratio: Fraction, threshold: float
) -> DataFrame:
    """Explode each name into one row per prefix signature.

    ``min_overlap_ratio`` is the minimum fraction of a name's bigrams that a match must contain.
    A signature is a (``first``, ``second``) pair of prefix bigrams. If a name needs an overlap of
    only one, or could match a long name, each prefix bigram is also paired with itself.
    """
    min_overlap = _min_overlap_sql(min_overlap_ratio, "size")
    singles_sql = f"IF(needed < 2 OR size >= {threshold * LONG_NAME_LENGTH}, array(first), array())"
    pairs_sql = (
        f"IF(size <= {LONG_NAME_LENGTH}, slice(bigrams, i + 2, front - i), array())"
    )
    suffixed_cols = (
        f"{name} AS {name}_{side}" for name in names.columns if name != "postcode"
    )
    return (
        repartition_for_compute(names)
        .selectExpr("*", f"{min_overlap} AS needed", "size - needed + 1 AS front")
        .selectExpr("*", "posexplode(slice(bigrams, 1, front)) AS (i, first)")
        .selectExpr(
            "postcode",
            "first",
            f"explode(concat({singles_sql}, {pairs_sql})) AS second",
            *suffixed_cols,
        )
    )
