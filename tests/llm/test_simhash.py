"""SimHash fingerprints and clusters match a brute-force pairwise comparison."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from addrecon.llm import queries, simhash
from addrecon.llm.arrays import TextArray
from addrecon.llm.bk_tree import BKTree
from addrecon.llm.simhash import (
    build_blocking_masks,
    drop_near_duplicates,
    find_fingerprint_edges,
    cluster_by_simhash,
)
from addrecon.operators import skew
from tests.llm.brute_force import connected_components
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_pairs_within_radius(a, b, radius=3):
    return set(zip(*np.nonzero(np.bitwise_count(a[:, None] ^ b) <= radius)))


def reference_duplicate_groups(rows):
    fingerprints = np.array(
        [reference_fingerprint(text) for _, text in rows], np.uint64
    )
    components = connected_components(
        len(rows), find_pairs_within_radius(fingerprints, fingerprints)
    )
    min_doc_ids = {}
    for doc_id, component in sorted(
        (row[0], c) for row, c in zip(rows, components) if row[0] is not None
    ):
        min_doc_ids.setdefault(component, doc_id)
    return [
        (row[0], int(fp), min_doc_ids.get(c))
        for row, fp, c in zip(rows, fingerprints, components)
    ]


def generate_chained_fingerprints(count):
    """Generate chains and dense clusters by flipping a few bits of earlier fingerprints."""
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(5))]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return np.unique(np.array(fingerprints, np.uint64))


@pytest.mark.parametrize("radius", [0, 3, 10])
def test_bk_tree_radius_search_matches_brute_force(radius):
    fingerprints = generate_chained_fingerprints(900)
    tree = BKTree.build(fingerprints[::2])
    actual = {
        pair for level in tree.search(fingerprints, radius) for pair in zip(*level)
    }
    assert sorted(tree.fingerprints) == sorted(fingerprints[::2])
    assert actual == find_pairs_within_radius(fingerprints, tree.fingerprints, radius)


@pytest.mark.parametrize("count, masks", [(1000, 4), (10**9, 10), (10**11, 20)])
def test_three_bit_flips_preserve_at_least_one_blocking_key(count, masks):
    blocking_masks = build_blocking_masks(3, count)
    rng = random.Random(0)
    assert len(blocking_masks) == masks
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(mask & flipped_bits == 0 for mask in blocking_masks)


@pytest.mark.parametrize("broadcast_bytes", [0, skew.BROADCAST_BYTES])
def test_splitting_shards_preserves_connected_components(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    fingerprints = generate_chained_fingerprints(1500)
    node_ids = {
        value: i for i, value in enumerate(fingerprints.view(np.int64).tolist())
    }
    df = spark.createDataFrame([(value,) for value in node_ids], "fingerprint long")
    edges = [
        (node_ids[a], node_ids[b])
        for a, b in find_fingerprint_edges(df, 3, tree_size=40).collect()
    ]
    assert connected_components(len(fingerprints), edges) == connected_components(
        len(fingerprints), find_pairs_within_radius(fingerprints, fingerprints)
    )


def test_clusters_and_deduplicates_edge_case_rows(spark, many_partitions):
    long_text = generate_text(9, 2000)
    rows = [
        *make_edge_case_rows(),
        (20, long_text),
        (21, long_text + " more"),
        (22, " ONE\r\n"),
        (23, "two words"),
        (None, long_text),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    actual = [
        (doc_id, signed_fp % 2**64, min_doc_id)
        for doc_id, signed_fp, min_doc_id in cluster_by_simhash(docs).collect()
    ]
    assert Counter(actual) == Counter(reference_duplicate_groups(rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, None, 4, 4, -5, 6, 7, 8, 20, 23]
    )


def test_query_matches_brute_force(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{value:016x}", min_doc_id)
        for doc_id, value, min_doc_id in reference_duplicate_groups(rows)
    ]
    assert sorted(
        queries.near_duplicate_documents(spark, sample_dir).collect()
    ) == sorted(expected)


@pytest.mark.parametrize("size", [1, 7, 100])
def test_fingerprint_is_independent_of_chunk_size(size):
    whitespace = " \t\n\v\f\r" * 30
    texts = [
        generate_text(1, 200),
        whitespace,
        f"One{whitespace}two{whitespace}",
        f"a b{whitespace}C{whitespace}",
        "x" * 300,
        "a\x1cb c d e",
    ]
    for text in texts:
        (actual,) = simhash._compute_fingerprints(
            TextArray.from_arrow(pa.array([text])), 3, size
        ).to_pylist()
        assert actual % 2**64 == reference_fingerprint(text)
