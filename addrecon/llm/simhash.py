"""Near-duplicate document detection using SimHash fingerprints and sharded BK-trees.

Exact duplicates share a fingerprint, so only distinct fingerprints are searched. Two fingerprints
within the Hamming radius match under at least one of a few blocking masks (Manku et al., WWW 2007).
Each mask partitions the fingerprints into shards, executors build a BK-tree per shard, and each
fingerprint probes only the trees of its own shards. Tasks emit a spanning forest of their matches
rather than all matching pairs.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from addrecon.llm.arrays import (
    ASCII_NORMALIZATION_TABLE,
    GROUP_BYTES,
    SPACE,
    TextArray,
    lengths_to_offsets,
    owners,
    ranges,
    find_run_starts,
    to_list_array,
    union_sets,
)
from addrecon.llm.bk_tree import BKTree
from addrecon.llm.runtime import (
    unique_column_name,
    map_batches,
    map_texts,
    row_key,
    stage,
    to_utf8,
)
from addrecon.operators.graphs import connected_components
from addrecon.operators.skew import broadcast_if_small, join_summary

HASH_SEED = 42

#: Target number of fingerprints per shard.
SHARD_SIZE = 256

#: Shards above this size, skewed by a large near-duplicate cluster, are split into several trees.
TREE_SIZE = 2048

#: Number of shingles hashed and counted per batch, regardless of text length.
SHINGLE_BATCH_SIZE = 50_000

_WHITESPACE_PATTERN = re.compile(rb"\s")


def simhash_fingerprint(shingle_words: int = 3) -> Column:
    """Compute the SimHash of the ``text`` column as a signed 64-bit integer.

    Text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes, counting duplicates. A text with fewer than
    ``shingle_words`` words is treated as a single shingle. Null or blank text has fingerprint 0.
    """
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long", to_utf8()
    )


def cluster_by_simhash(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Cluster near duplicates, returning each row's ``doc_id``, ``fingerprint``, ``component_id``.

    Fingerprints are connected if their Hamming distance is at most ``radius``. The component id is
    the minimum ``doc_id`` in the connected component. Blank texts are duplicates of each other.
    Duplicate rows are preserved. Rows with a null id are clustered normally but never supply the
    component id. Other columns are ignored, and empty input produces no rows.
    """
    hashed_df, clusters_df = _compute_components(docs, shingle_words, radius)
    min_id = F.when(~F.col("first.unnamed"), F.col("first.id")).alias("component_id")
    labels_df = join_summary(
        clusters_df.drop("first"), _first_row_per_component(clusters_df), ["component"]
    )
    return join_summary(hashed_df, labels_df, ["fingerprint"]).select(
        "doc_id", "fingerprint", min_id
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the row with the lowest id in each ``cluster_by_simhash`` cluster, with all columns."""
    _, clusters_df = _compute_components(docs, shingle_words, radius)
    join_key = unique_column_name(docs, "key")
    canonical_keys_df = _first_row_per_component(clusters_df).select(
        F.col("first").alias(join_key)
    )
    deduped_df = docs.withColumn(join_key, row_key()).dropDuplicates([join_key])
    return deduped_df.join(canonical_keys_df, join_key).drop(join_key)


def find_fingerprint_edges(
    df: DataFrame, radius: int, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` between the distinct fingerprints in ``df``.

    The edges produce the same connected components as the set of all pairs within ``radius``.
    The trees are broadcast if their stored size is small enough. Otherwise they are matched to the
    probes of their shard with a shuffle join.
    """
    num_fingerprints = df.count()
    num_shards = math.ceil(max(num_fingerprints, 1) / SHARD_SIZE)
    shard_ids = [
        i * num_shards
        + F.pmod(F.xxhash64(F.col("fingerprint").bitwiseAND(mask)), F.lit(num_shards))
        for i, mask in enumerate(build_blocking_masks(radius, num_fingerprints))
    ]
    sharded_df = df.select("fingerprint", F.explode(F.array(*shard_ids)).alias("shard"))
    splits_df = sharded_df.groupBy("shard").agg(
        F.ceil(F.count("*") / tree_size).alias("parts")
    )
    nodes_df = (
        join_summary(sharded_df, splits_df.filter("parts > 1"), ["shard"], "left")
        .groupBy(
            "shard",
            F.expr("pmod(xxhash64(fingerprint, shard), nvl(parts, 1))").alias("part"),
        )
        .agg(F.collect_list("fingerprint").alias("nodes"))
    )
    schema = "shard long, part long, nodes array<long>, edges array<long>"
    trees_df = stage(map_batches(nodes_df, _build_trees, schema), "trees")
    probes_df = trees_df.selectExpr(
        "shard", "nodes AS probes", "explode(sequence(0L, part)) AS part"
    )
    joined_df = probes_df.repartition("shard", "part").join(
        broadcast_if_small(trees_df), ["shard", "part"]
    )
    return map_batches(
        joined_df, partial(_search_trees, radius=radius), "a long, b long"
    )


def build_blocking_masks(radius: int, num_fingerprints: int) -> list[int]:
    """Build signed bit masks such that fingerprints within ``radius`` match under at least one.

    The 64 bits are split into blocks, and each mask excludes ``radius`` of them. More blocks give
    more and wider masks, so this uses the fewest blocks that can distribute ``num_fingerprints``
    across shards of the target size.
    """
    if not 0 <= radius < 32:
        raise ValueError("the radius must be between 0 and 31 bits")
    num_blocks = radius + 1
    while SHARD_SIZE << (64 * (num_blocks - radius) // num_blocks) < num_fingerprints:
        num_blocks += 1
    blocks = [
        (1 << 64 * (i + 1) // num_blocks) - (1 << 64 * i // num_blocks)
        for i in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, num_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compute_components(
    docs: DataFrame, shingle_words: int, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and each fingerprint's ``component`` and ``first`` row key."""
    fingerprint = simhash_fingerprint(shingle_words).alias("fingerprint")
    hashed_df = stage(
        docs.select("doc_id", row_key().alias("key"), fingerprint), "fingerprints"
    )
    distinct_df = stage(
        hashed_df.groupBy("fingerprint").agg(F.min("key").alias("first")), "distinct"
    )
    edges_df = stage(find_fingerprint_edges(distinct_df, radius).distinct(), "links")
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    clusters_df = distinct_df.join(components_df, "fingerprint", "left")
    return hashed_df, clusters_df.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )


def _first_row_per_component(clusters_df: DataFrame) -> DataFrame:
    return clusters_df.groupBy("component").agg(F.min("first").alias("first"))


def _compute_fingerprints(
    texts: TextArray, shingle_words: int, size: int = GROUP_BYTES
) -> pa.Array:
    is_oversized = len(texts) == 1 and len(texts.data) > size
    chunks = (
        _iter_overlapping_chunks(texts.data, shingle_words, size)
        if is_oversized
        else [texts]
    )
    net_votes = sum(_count_bit_votes(chunk, shingle_words) for chunk in chunks)
    return pa.array(np.packbits(net_votes > 0).view("<i8"))


def _iter_overlapping_chunks(
    text: np.ndarray, shingle_words: int, size: int
) -> Iterator[TextArray]:
    """Yield overlapping chunks of about ``size`` bytes, with each shingle in exactly one chunk."""
    words, start, is_first = [], 0, True
    while start < len(text):
        separator = _WHITESPACE_PATTERN.search(text, start + size)
        end = separator.start() if separator else len(text)
        words += text[start:end].tobytes().split()
        if len(words) >= shingle_words or (is_first and end == len(text)):
            yield TextArray.from_arrow(pa.array([b" ".join(words)]))
            words = words[len(words) - shingle_words + 1 :]
            is_first = False
        start = end


def _count_bit_votes(texts: TextArray, shingle_words: int) -> np.ndarray:
    """For each text and bit, count the shingle hashes with the bit set minus those without it."""
    # Normalise to one space after every word so that each shingle is a contiguous slice.
    normalized = np.insert(
        texts.translated(ASCII_NORMALIZATION_TABLE).data, texts.offsets[1:], SPACE
    )
    in_word = normalized != SPACE
    is_word_end = np.append(False, in_word[:-1] & ~in_word[1:])
    word_offsets = np.searchsorted(
        np.flatnonzero(is_word_end), texts.offsets + np.arange(len(texts) + 1)
    )
    normalized = normalized[in_word | is_word_end]
    word_starts = np.append(0, np.flatnonzero(normalized == SPACE) + 1)

    word_counts = np.diff(word_offsets)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    text_idx = owners(shingle_counts)
    first_word_idx = ranges(word_offsets[:-1], shingle_counts)
    starts = word_starts[first_word_idx]
    ends = (
        word_starts[first_word_idx + np.minimum(word_counts, shingle_words)[text_idx]]
        - 1
    )

    data = normalized.tobytes()
    votes = np.zeros((len(texts), 64), np.int64)
    for batch_start in range(0, len(text_idx), SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + SHINGLE_BATCH_SIZE)
        shingles = [
            data[a:b] for a, b in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(shingles)
        )
        bits = np.unpackbits(hashes.view(np.uint8)).astype(np.uint16)
        # Sum four 16-bit counters at a time as one uint64. None can overflow within a batch.
        run_starts = find_run_starts(text_idx[batch])
        packed_counts = np.add.reduceat(
            bits.view(np.uint64).reshape(-1, 16), run_starts
        )
        votes[text_idx[batch][run_starts]] += packed_counts.view(np.uint16)
    return 2 * votes - shingle_counts[:, None]


def _to_uint64(fingerprints: pa.ListScalar) -> np.ndarray:
    return fingerprints.values.to_numpy().view(np.uint64)


def _build_trees(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    trees = [BKTree.build(_to_uint64(nodes)) for nodes in batch["nodes"]]
    sizes = np.array([len(tree.fingerprints) for tree in trees])
    nodes = np.concatenate([tree.fingerprints for tree in trees]).view(np.int64)
    edges = np.concatenate([tree.edges for tree in trees])
    yield pa.record_batch(
        {
            "shard": batch["shard"],
            "part": batch["part"],
            "nodes": to_list_array(nodes, lengths_to_offsets(sizes)),
            "edges": to_list_array(edges, lengths_to_offsets(sizes - 1)),
        }
    )


def _search_trees(batch: pa.RecordBatch, radius: int) -> Iterator[pa.RecordBatch]:
    match_edges = []
    for probes, nodes, edges in zip(batch["probes"], batch["nodes"], batch["edges"]):
        tree = BKTree(_to_uint64(nodes), edges.values.to_numpy())
        probes = _to_uint64(probes)
        vertices = np.concatenate([probes, tree.fingerprints]).view(np.int64)
        parent = np.arange(len(vertices))
        for probe_idx, node_idx in tree.search(probes, radius):
            union_sets(parent, probe_idx, len(probes) + node_idx)
        forest = np.stack([vertices, vertices[parent]])
        match_edges.append(forest[:, forest[0] != forest[1]])
    yield pa.record_batch(list(np.concatenate(match_edges, axis=1)), ["a", "b"])
