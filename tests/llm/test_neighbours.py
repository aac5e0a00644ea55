"""Tests for graph-based nearest neighbour search against brute-force results."""

import re
from dataclasses import replace

import numpy as np
import pytest

from addrecon.llm import neighbour_graph, neighbour_search, queries
from addrecon.llm.neighbour_graph import DEGREE, build_graph
from addrecon.llm.neighbour_search import (
    BEAM_WIDTH,
    measure_recall,
    find_nearest_neighbours,
    search_with_target_recall,
)
from tests.llm.corpora import make_embeddings_df, make_invalid_vectors


def recall(vectors, neighbours, k):
    """Assert that scores are exact and ranked, then return recall@k against brute force."""
    hits = []
    for query_id in {row.query_id for row in neighbours}:
        query_rows = sorted(row for row in neighbours if row.query_id == query_id)
        scores = vectors @ vectors[query_id]
        assert [row.rank for row in query_rows] == list(range(1, k + 1))
        assert query_rows == sorted(
            query_rows, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in query_rows] == pytest.approx(
            [scores[row.vec_id] for row in query_rows], rel=1e-12
        )
        scores[query_id] = -np.inf
        hits += [
            row.vec_id in np.argsort(-scores, kind="stable")[:k] for row in query_rows
        ]
    return np.mean(hits)


def test_recall_with_varying_norms_dense_cluster_and_duplicates(spark, monkeypatch):
    # Small seed groups make graph quality depend almost entirely on NN-descent.
    monkeypatch.setattr(neighbour_graph, "SEED_GROUP", 20)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[:300] = vectors[0] + 0.05 * rng.normal(size=(300, 24))
    vectors[2000:] = vectors[1999]
    df = make_embeddings_df(spark, [(n, vector, 1) for n, vector in enumerate(vectors)])
    graph = build_graph(df)
    queries_df = df.filter("vec_id % 20 = 0")
    neighbours_df = find_nearest_neighbours(graph, queries_df, 10)
    rows = neighbours_df.collect()
    assert len(rows) == 1500
    assert recall(vectors, rows, 10) > 0.95
    assert measure_recall(
        graph, queries_df, neighbours_df.filter("rank <= 5"), 10
    ) == pytest.approx(0.5, abs=0.03)
    # Only the entry point's neighbourhood exceeds the size limit.
    assert graph.neighbourhoods.filter(f"size(members) > {2 * DEGREE}").count() == 1


def test_recall_with_near_duplicates_indistinguishable_at_half_precision(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 32))
    vectors[:900] = vectors[0] + 1e-4 * rng.normal(size=(900, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = make_embeddings_df(spark, [(n, vector, 1) for n, vector in enumerate(vectors)])
    result = search_with_target_recall(
        build_graph(df, passes=1), df.filter("vec_id % 20 = 0"), 20
    )
    assert recall(vectors, result.neighbours.collect(), 20) > 0.95


def test_widens_beam_until_target_recall_is_reached(spark):
    vectors = np.random.default_rng(1).normal(size=(3000, 32))
    df = make_embeddings_df(spark, [(n, vector, 1) for n, vector in enumerate(vectors)])
    graph = build_graph(df, degree=6, passes=1)
    queries_df = df.filter("vec_id % 30 = 0")
    result = search_with_target_recall(graph, queries_df, 5, recall=0.9, beam=40)
    assert result.beam > 40 and result.recall >= 0.9
    assert result.recall == pytest.approx(
        recall(vectors, result.neighbours.collect(), 5)
    )


def test_falls_back_when_graph_cannot_reach_target_recall(spark):
    df = make_embeddings_df(spark, [(n, [1.0, float(n)], 1) for n in range(5)])
    graph = build_graph(df, passes=0)
    edgeless_graph = replace(graph, neighbourhoods=graph.neighbourhoods.limit(0))
    result = search_with_target_recall(edgeless_graph, df, 2)
    assert result.recall == 1
    assert sorted(result.neighbours.collect())[:3] == [
        (0, 1, 1, 1),
        (0, 2, 2, 1),
        (1, 1, 4, 5),
    ]


@pytest.fixture(scope="module")
def small_index(spark):
    vectors = np.random.default_rng(4).normal(size=(400, 8))
    df = make_embeddings_df(spark, [(n, vector, 1) for n, vector in enumerate(vectors)])
    return vectors, build_graph(df, passes=0), df.filter("vec_id % 4 = 0")


def test_search_step_does_not_shuffle_or_sort_graph(small_index, plans):
    _, graph, queries_df = small_index
    find_nearest_neighbours(graph, queries_df, 5, beam=11)
    step_plans = [plan for plan in plans if "/neighbourhoods-" in plan]
    assert len(step_plans) > 1
    for plan in step_plans:
        plan_prefix, _ = plan.split("/neighbourhoods-")
        below_join = plan_prefix.rpartition("SortMergeJoin")[2]
        assert "Bucketed: true" in below_join and not re.search(
            r"Exchange|Sort \[", below_join
        )


def test_splitting_skewed_query_groups_preserves_results(small_index, monkeypatch):
    vectors, graph, queries_df = small_index
    baseline = sorted(find_nearest_neighbours(graph, queries_df, 5, beam=11).collect())
    group_queries = neighbour_search._meetings
    max_group_sizes = []

    def record_max_group_size(*args):
        groups_df = group_queries(*args)
        max_group_sizes.append(groups_df.selectExpr("max(size(visitors))").first()[0])
        return groups_df

    monkeypatch.setattr(neighbour_search, "PARTY_SIZE", 8)
    monkeypatch.setattr(neighbour_search, "_meetings", record_max_group_size)
    assert (
        sorted(find_nearest_neighbours(graph, queries_df, 5, beam=11).collect())
        == baseline
    )
    assert max(max_group_sizes) <= 16 and recall(vectors, baseline, 5) > 0.95


def test_recall_counts_any_tied_neighbour_as_a_hit(spark):
    df = make_embeddings_df(
        spark, [(n, [0.1, 0.7], 1) for n in range(50)] + [(50, [0.1, 0.6], 1)]
    )
    neighbours_df = spark.createDataFrame(
        [(1, 49, 0.5), (1, 50, 0.43)], ["query_id", "vec_id", "score"]
    )
    assert (
        measure_recall(
            build_graph(df, passes=0), df.filter("vec_id = 1"), neighbours_df, 2
        )
        == 0.5
    )


def test_handles_edge_case_rows_ties_and_fewer_than_k_neighbours(spark):
    rows = [(100 + n, vector, 1) for n, vector in enumerate(make_invalid_vectors(2))]
    rows += [(None, [9.0, 9.0], 1), (1, [1.0, 0.0], None), (1, [1.0, 0.0], 1)]
    rows += [
        (5, [2.0, 1.0], 1),
        (3, [2.0, -1.0], 1),
        (4, [1.0, 0.0], 1),
        (-2, [-1.0, 0.0], 1),
    ]
    df = make_embeddings_df(spark, rows)
    queries_df = df.filter("vec_id IS NULL OR vec_id = 1 OR vec_id >= 100")
    queries_df = queries_df.union(make_embeddings_df(spark, [(50, [0.0, 3.0], 1)]))
    neighbours = sorted(
        find_nearest_neighbours(build_graph(df), queries_df, 20).collect()
    )
    assert neighbours[:4] == [
        (1, 1, 3, 2.0),
        (1, 2, 5, 2.0),
        (1, 3, 4, 1.0),
        (1, 4, -2, -1.0),
    ]
    assert [(row.query_id, row.vec_id) for row in neighbours[4:]] == [
        (50, n) for n in (5, -2, 1, 4, 3)
    ]


def test_searches_each_dimensionality_separately_at_any_magnitude(spark):
    rng = np.random.default_rng(3)
    scales = {3: 1.0, 4: 1e120, 5: 1e-120}
    vectors_by_dim = {
        dim: scale * rng.normal(size=(100, dim)) for dim, scale in scales.items()
    }
    rows = [
        (100 * dim + n, vector, 1)
        for dim in vectors_by_dim
        for n, vector in enumerate(vectors_by_dim[dim])
    ]
    df = make_embeddings_df(spark, [*rows, (0, [1.0], 1)])
    result = search_with_target_recall(
        build_graph(df, passes=0), df.filter("vec_id % 100 = 0"), 3
    )
    assert (result.recall, result.beam) == (1, BEAM_WIDTH)
    assert [row.vec_id for row in sorted(result.neighbours.collect())] == [
        100 * dim + 1 + n
        for dim, vectors in vectors_by_dim.items()
        for n in np.argsort(-vectors[1:] @ vectors[0])[:3]
    ]


def test_handles_all_identical_vectors(spark):
    df = make_embeddings_df(spark, [(n, [1.0, 2.0], 1) for n in range(50)])
    neighbours = find_nearest_neighbours(
        build_graph(df), df.filter("vec_id = 1"), 2
    ).collect()
    assert sorted(neighbours) == [(1, 1, 0, 5.0), (1, 2, 2, 5.0)]


def test_query_achieves_and_reports_high_recall(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    neighbours = queries.nearest_embeddings(spark, sample_dir).collect()
    assert {row.query_id for row in neighbours} == set(range(0, len(rows), 20))
    true_recall = recall(np.array([row.embedding for row in rows]), neighbours, 20)
    assert true_recall > 0.95 and neighbours[0].recall == pytest.approx(true_recall)
