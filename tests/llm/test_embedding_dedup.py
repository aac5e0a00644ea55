"""Test near-duplicate edges and connected components against an all-pairs comparison."""

from collections import Counter

import numpy as np
import pytest

from addrecon.llm import embedding_dedup, queries
from addrecon.llm.embedding_dedup import cluster_embeddings, compute_principal_axes
from tests.llm.brute_force import connected_components
from tests.llm.corpora import make_embeddings_df, make_invalid_vectors


def reference_duplicate_groups(vectors, labels, threshold):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        labels[:, None] == labels
    )
    component_ids = connected_components(len(unit_vectors), zip(*np.nonzero(adjacency)))
    return [
        (i, adjacency[i].sum() - 1, component_ids[i], i == component_ids[i])
        for i in range(len(unit_vectors))
    ]


@pytest.mark.parametrize("dimension, block_size", [(3, 25), (64, 70)])
def test_chains_dense_clusters_and_exact_duplicates(
    spark, many_partitions, dimension, block_size
):
    rng = np.random.default_rng(dimension)
    vectors = list(rng.normal(size=(30, dimension)))
    while len(vectors) < 600:
        base_vector = vectors[rng.integers(len(vectors)) * (rng.random() < 0.7)]
        vectors.append(
            base_vector + rng.choice([0, 0.2, 0.4, 0.5]) * rng.normal(size=dimension)
        )
    vectors = np.array(vectors)
    labels = rng.choice([1, 1, 2], 600)
    df = make_embeddings_df(spark, zip(range(600), vectors, labels.tolist()))
    actual = cluster_embeddings(df, 0.93, block_size).collect()
    assert sorted(actual) == reference_duplicate_groups(vectors, labels, 0.93)


def test_edge_case_rows_mixed_dimensions_and_similarity_at_threshold(spark):
    rows = [
        (100 + n, vector, 1) for n, vector in enumerate(make_invalid_vectors(2) * 2)
    ]
    rows += [(1, [1.0, 1.0], None), (2, [1.0, 1.0], None)]
    expected_invalid = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [(5, [3.0, 4.0], 2), (4, [1.0, 0.0], 2), (3, [3.0, -4.000000001], 2)]
    rows += [(7, [1e-200, 0.0], 3), (7, [1e-200, 0.0], 3), (None, [1e200, -0.0], 3)]
    expected_valid = [(5, 1, 4, False), (4, 1, 4, True), (3, 0, 3, True)]
    expected_valid += [(7, 2, 7, True), (7, 2, 7, True), (None, 2, 7, False)]
    rows += [
        (8, [1.0, 0.0, 0.0], 2),
        (9, [1.0, 0.0, 0.1], 2),
        (10, [2.0], 2),
        (11, [3.0], 2),
    ]
    expected_valid += [
        (8, 1, 8, True),
        (9, 1, 8, False),
        (10, 1, 10, True),
        (11, 1, 10, False),
    ]
    actual = cluster_embeddings(make_embeddings_df(spark, rows), 0.6).collect()
    assert Counter(actual) == Counter(expected_invalid + expected_valid)


def test_principal_axes_are_sorted_by_descending_energy(spark):
    vectors = np.random.default_rng(0).normal(size=(500, 3)) * [1, 9, 3]
    df = spark.createDataFrame(
        [(vector,) for vector in vectors.tolist()], "vector array<double>"
    )
    assert np.abs(compute_principal_axes(df, 3)).argmax(axis=0).tolist() == [1, 2, 0]


@pytest.mark.parametrize(
    "corner", ["array(id / 5, 0D)", "array(0D, id / 10, id / 10, id / 7)"]
)
def test_prunes_block_pairs_with_distant_bounding_boxes(spark, corner):
    blocks_df = spark.range(10).selectExpr(
        "1 AS label",
        "id AS block",
        f"array(struct({corner} AS low, {corner} AS high)) AS boxes",
    )
    assert embedding_dedup._build_candidate_tiles(blocks_df, 0.93).count() == 10 + 9


@pytest.fixture
def traffic(monkeypatch):
    """Record per-search counts: blocks, tiles, shuffled blocks and max blocks per tile group."""
    original_deliveries = embedding_dedup._deliveries
    counts = []

    def recording_deliveries(blocks_df, tiles_df):
        assignments_df = original_deliveries(blocks_df, tiles_df)
        group_sizes = Counter(assignments_df.select("meeting").collect())
        counts.append(
            (
                blocks_df.count(),
                tiles_df.count(),
                group_sizes.total(),
                max(group_sizes.values()),
            )
        )
        return assignments_df

    monkeypatch.setattr(embedding_dedup, "_deliveries", recording_deliveries)
    return counts


def assert_single_label_groups_match(spark, vectors, block_size):
    df = make_embeddings_df(spark, [(n, vector, 1) for n, vector in enumerate(vectors)])
    actual = cluster_embeddings(df, 0.93, block_size).collect()
    assert sorted(actual) == reference_duplicate_groups(
        vectors, np.ones(len(vectors)), 0.93
    )


def test_tiles_share_shuffled_blocks_when_pruning_is_ineffective(spark, traffic):
    vectors = np.random.default_rng(0).normal(size=(800, 80))
    vectors[400:] = vectors[:400] + 0.4 * vectors[400:]
    assert_single_label_groups_match(spark, vectors, block_size=40)
    ((num_blocks, num_tiles, num_shuffled, max_group_size),) = traffic
    assert num_tiles > 200 and (num_blocks, num_shuffled, max_group_size) == (
        20,
        embedding_dedup.PANELS * 20,
        10,
    )


def test_block_replication_is_bounded_for_clustered_label(spark, traffic, monkeypatch):
    # With narrow panels, shuffle savings depend on bounding-box pruning, as for a very large label.
    monkeypatch.setattr(embedding_dedup, "PANEL_BLOCKS", 4)
    rng = np.random.default_rng(1)
    for num_clusters in (10, 40):
        centroids = np.repeat(
            rng.normal(size=(num_clusters, 32)),
            rng.integers(50, 90, num_clusters),
            axis=0,
        )
        assert_single_label_groups_match(
            spark, centroids + 0.05 * rng.normal(size=centroids.shape), block_size=20
        )
    for num_blocks, num_tiles, num_shuffled, max_group_size in traffic:
        assert (
            num_shuffled < 3 * num_blocks
            and num_tiles < 4 * num_blocks
            and max_group_size <= 8
        )


def test_query_matches_brute_force(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    vectors = np.array([row.embedding for row in rows])
    labels = np.array([row.label for row in rows])
    actual = queries.near_duplicate_embeddings(spark, sample_dir).collect()
    assert sorted(actual) == reference_duplicate_groups(vectors, labels, 0.93)
