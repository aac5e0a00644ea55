"""Approximate nearest neighbour search using greedy beam search over a ``NeighbourGraph``.

Each query keeps a beam of the best nodes seen so far. At each step, the new nodes in all beams are
joined to their neighbourhoods, and any higher-scoring members are added to the beam. A query
converges when a step no longer improves its results. Its top candidates are then reranked using
the original vectors. The graph is bucketed and the queries are shuffled to it, so the shuffle size
per step scales with the number of queries rather than the size of the corpus.

Recall at a fixed beam width drops as the corpus grows, so ``search_with_target_recall`` measures
recall against brute force and expands the search if it is too low.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from addrecon.llm.arrays import from_lists
from addrecon.llm.neighbour_graph import (
    CANDIDATE_SCHEMA,
    QuantizedVectors,
    NeighbourGraph,
    top_k_above_threshold,
    encode_nodes,
    entry_hub,
    keep_top_neighbours,
    to_candidate_batch,
    with_node_ids,
)
from addrecon.llm.runtime import map_batches, configure_session, stage
from addrecon.llm.training import deterministic_rand
from addrecon.llm.vectors import group_by_dimension, inner_product
from addrecon.operators.skew import broadcast_if_small, having, join_summary, anti_join
from addrecon.sources.layout import BUCKET_LAYOUT

#: Number of candidate nodes kept per query. A wider beam improves recall at a higher cost.
BEAM_WIDTH = 160

#: Approximate maximum number of queries grouped with one neighbourhood in a single row.
PARTY_SIZE = 2048

#: Maximum number of queries that ``measure_recall`` checks by brute force.
RECALL_SAMPLE_SIZE = 500

#: Target recall on that sample. Leaves a margin of several standard errors over 0.9 overall recall.
TARGET_RECALL = 0.92

#: Scores with a smaller relative difference than this cannot be ranked in half precision.
QUANTIZATION_ERROR = 2.0**-11

#: Approximate number of queries and rows per block in a brute-force search.
_BLOCK_QUERIES, _BLOCK_ROWS = 2048, 1024


@dataclass(frozen=True)
class SearchResult:
    """The ``neighbours`` a search found, their measured ``recall`` and the ``beam`` width used."""

    neighbours: DataFrame
    recall: float
    beam: int


def search_with_target_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    recall: float = TARGET_RECALL,
    beam: int = BEAM_WIDTH,
) -> SearchResult:
    """Run ``find_nearest_neighbours``, refining until ``measure_recall`` reaches ``recall``.

    If recall is too low, queries whose results end in near-duplicates are rerun with
    ``find_exact_neighbours``. If it is still too low, the beam width is doubled. If a wider beam
    does not help, graph quality is the limiting factor and all queries fall back to exact search.
    """

    def evaluate(neighbours: DataFrame, beam_width: int) -> SearchResult:
        neighbours = stage(neighbours, "neighbours")
        return SearchResult(
            neighbours, measure_recall(graph, queries, neighbours, k), beam_width
        )

    def search(beam_width: int) -> SearchResult:
        initial = evaluate(
            find_nearest_neighbours(graph, queries, k, beam_width), beam_width
        )
        if (
            initial.recall >= recall
            or (
                ambiguous_ids := _find_ambiguous_queries(initial.neighbours, k)
            ).isEmpty()
        ):
            return initial
        exact = find_exact_neighbours(
            graph, having(queries, ambiguous_ids.toDF("vec_id"), "vec_id"), k
        )
        return evaluate(
            anti_join(initial.neighbours, ambiguous_ids, "query_id").union(exact),
            beam_width,
        )

    best_result = search(max(beam, _rerank_size(k, beam)))
    while best_result.recall < recall:
        wider_result = search(2 * best_result.beam)
        if wider_result.recall <= best_result.recall:
            return evaluate(find_exact_neighbours(graph, queries, k), wider_result.beam)
        best_result = wider_result
    return best_result


def find_nearest_neighbours(
    graph: NeighbourGraph, queries: DataFrame, k: int, beam: int = BEAM_WIDTH
) -> DataFrame:
    """Return the approximate top ``k`` rows by inner product for each query.

    The output columns are ``query_id``, ``rank`` (from 1), ``vec_id`` and the exact ``score``. Ties
    are broken by the smaller id, and a query never matches its own id. Queries with a null id or
    without a ``valid_vector`` produce no rows. Rows that share an id are deduplicated, keeping the
    highest score. Other columns are ignored. If the graph or ``queries`` is empty, so is the result.
    """
    query_rows = with_node_ids(queries)
    rerank_size = _rerank_size(k, beam)
    candidates = _walk(
        graph, encode_nodes(query_rows), rerank_size, max(beam, rerank_size)
    )
    return _rerank_exact(graph, query_rows, candidates, k)


def find_exact_neighbours(
    graph: NeighbourGraph, queries: DataFrame, k: int
) -> DataFrame:
    """Like ``find_nearest_neighbours``, but scan all vectors for each block of queries."""
    query_rows = with_node_ids(queries)
    query_vectors, corpus_vectors = (
        stage(rows.selectExpr("node AS vec_id", "vector").distinct(), "vectors")
        for rows in (query_rows, graph.rows)
    )
    num_blocks = math.ceil(query_vectors.count() / _BLOCK_QUERIES) or 1
    rerank_size = _rerank_size(k, 0)

    def search_block(block_id: int) -> DataFrame:
        scored = _scan_top_candidates(
            query_vectors.filter(F.pmod("vec_id", F.lit(num_blocks)) == block_id),
            corpus_vectors,
            rerank_size,
        )
        candidates = _top_k_per_query(scored, "query_id", rerank_size)
        return stage(
            candidates.selectExpr("query_id AS node", "vec_id AS neighbour"),
            "finalists",
        )

    return _rerank_exact(
        graph,
        query_rows,
        reduce(DataFrame.union, map(search_block, range(num_blocks))),
        k,
    )


def _rerank_exact(
    graph: NeighbourGraph, query_rows: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Rerank each query ``node``'s candidates by exact score and return the top ``k`` per query."""
    duplicate_rank = F.dense_rank().over(
        Window.partitionBy("node", "vector").orderBy("vec_id")
    )
    corpus_rows = (
        graph.rows.withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k + 1)
        .selectExpr("node AS neighbour", "vec_id", "vector AS other")
        .distinct()
    )
    scored = (
        join_summary(candidates, corpus_rows, ["neighbour"])
        .join(query_rows.select("node", "vector").distinct(), "node")
        .select("node", "vec_id", inner_product("vector", "other").alias("score"))
    )
    top_per_node = _top_k_per_query(scored, "node", k + 1).drop("rank")
    results = join_summary(
        query_rows.selectExpr("vec_id AS query_id", "node"), top_per_node, ["node"]
    )
    return _top_k_per_query(results.filter("vec_id <> query_id"), "query_id", k)


def measure_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    neighbours: DataFrame,
    k: int,
    sample_size: int = RECALL_SAMPLE_SIZE,
) -> float:
    """Estimate recall@k of ``neighbours`` on a sample of at most ``sample_size`` queries.

    Ground truth is computed by brute force, with each task emitting only its top rows per query.
    A row that ties with the last true neighbour counts as a hit. If there are no true neighbours,
    the recall is 1.
    """
    sampled_queries = (
        with_node_ids(queries).orderBy(deterministic_rand("vec_id")).limit(sample_size)
    )
    scored = _scan_top_candidates(sampled_queries, graph.rows, k + 1)
    ground_truth = (
        _top_k_per_query(scored.filter("vec_id <> query_id"), "query_id", k)
        .groupBy("query_id")
        .agg(
            F.expr("count(*) AS wanted"),
            F.expr("min(score) - 1e-12 * max(abs(score)) AS floor"),
        )
    )
    hits = (
        ground_truth.join(neighbours, "query_id", "left")
        .groupBy("query_id", "wanted")
        .agg(F.expr("count_if(score >= floor) AS hits"))
    )
    return hits.selectExpr("nvl(sum(least(hits, wanted)) / sum(wanted), 1.0D)").first()[
        0
    ]


def _find_ambiguous_queries(neighbours: DataFrame, k: int) -> DataFrame:
    """Return the queries whose last two neighbours' scores are within the quantization error."""
    last_two = neighbours.filter(F.col("rank") >= k - 1).groupBy("query_id")
    flagged = last_two.agg(
        F.expr(
            f"max(score) - min(score) <= {QUANTIZATION_ERROR} * max(abs(score)) AS is_blurred"
        )
    )
    return flagged.filter("is_blurred").select("query_id")


def _scan_top_candidates(queries: DataFrame, corpus: DataFrame, size: int) -> DataFrame:
    """Return each partition's top ``size`` rows per query. The queries must fit on the driver."""
    table = queries.select("vec_id", "vector").toArrow()
    ids = table["vec_id"].to_numpy().astype(np.int64)
    vectors = table["vector"].combine_chunks()
    queries_by_dim = {
        matrix.shape[1]: (ids[indices], matrix)
        for indices, matrix in group_by_dimension(vectors)
    }
    configure_session(corpus.sparkSession)
    return corpus.select("vec_id", "vector").mapInArrow(
        partial(_brute_force_top_k, askers=queries_by_dim, size=size),
        "query_id long, vec_id long, score double",
    )


def _brute_force_top_k(
    batches: Iterator[pa.RecordBatch],
    askers: dict[int, tuple[np.ndarray, np.ndarray]],
    size: int,
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's top ``size`` rows for each query.

    ``askers`` maps each vector dimension to its query ids and query matrix.
    """
    top_by_dim = {
        dim: (np.empty((len(query_ids), 0)), np.empty((len(query_ids), 0), np.int64))
        for dim, (query_ids, _) in askers.items()
    }
    tables = (pa.Table.from_batches([batch]) for batch in batches)
    for block in (block for table in tables for block in table.to_batches(_BLOCK_ROWS)):
        for indices, vectors in group_by_dimension(block["vector"]):
            if (dim := vectors.shape[1]) not in askers:
                continue
            (query_ids, query_matrix), (scores, vec_ids) = askers[dim], top_by_dim[dim]
            scores = np.hstack([scores, query_matrix @ vectors.T])
            vec_ids = np.hstack(
                [
                    vec_ids,
                    np.tile(block["vec_id"].to_numpy()[indices], (len(query_ids), 1)),
                ]
            )
            top_indices = np.argpartition(-scores, min(size, scores.shape[1] - 1))[
                :, :size
            ]
            top_by_dim[dim] = tuple(
                np.take_along_axis(values, top_indices, 1)
                for values in (scores, vec_ids)
            )
    for dim, (scores, vec_ids) in top_by_dim.items():
        query_ids = np.repeat(askers[dim][0], scores.shape[1])
        yield pa.record_batch(
            {"query_id": query_ids, "vec_id": vec_ids.ravel(), "score": scores.ravel()}
        )


def _rerank_size(k: int, beam: int) -> int:
    """Return the number of top beam candidates to rerank. A search ends once they stop changing.

    This is larger than ``k`` because beam scores are computed from quantized vectors.
    """
    return max(2 * k + 1, beam // 4)


def _walk(
    graph: NeighbourGraph, askers: DataFrame, num_candidates: int, beam: int
) -> DataFrame:
    """Run beam search and return the top ``num_candidates`` neighbours of each query ``node``."""
    may_have_skew = askers.count() > PARTY_SIZE
    # A query that is already in the graph also starts from its own neighbourhood.
    start_hub = F.explode(F.array("node", entry_hub())).alias("hub")
    frontier = askers.select("node", start_hub, F.expr("double('-inf') AS floor"))
    active, converged = None, []
    while active is None or not active.isEmpty():
        skewed_hubs = _find_skewed_hubs(frontier) if may_have_skew else None
        joined = _meetings(
            graph.neighbourhoods, frontier.join(askers, "node"), skewed_hubs
        )
        candidates = map_batches(
            joined, partial(_expand_hubs, beam=beam), CANDIDATE_SCHEMA
        )
        has_improved = F.max(F.col("is_new") & (F.col("rank") <= num_candidates)).over(
            Window.partitionBy("node")
        )
        beams = stage(
            keep_top_neighbours(candidates, beam, active).withColumn(
                "gained", has_improved
            ),
            "beams",
        )
        converged.append(
            beams.filter(~F.col("gained") & (F.col("rank") <= num_candidates))
        )
        active = beams.filter("gained")
        frontier = active.filter("is_new").selectExpr(
            "node", "neighbour AS hub", "floor"
        )
    return reduce(DataFrame.union, converged).select("node", "neighbour")


def _find_skewed_hubs(frontier: DataFrame) -> DataFrame | None:
    """Return each skewed ``hub`` with its salt count (``parties``), or None if there is no skew."""
    salt_counts = frontier.groupBy("hub").agg(
        F.ceil(F.count("*") / PARTY_SIZE).alias("parties")
    )
    skewed_hubs = stage(salt_counts.filter("parties > 1"), "crowds")
    return None if skewed_hubs.isEmpty() else broadcast_if_small(skewed_hubs)


def _meetings(
    neighbourhoods: DataFrame, visits: DataFrame, crowds: DataFrame | None
) -> DataFrame:
    """Join each group of queries (``visitors``) to the ``members`` of its hub's neighbourhood.

    Queries are shuffled to their hub's bucket. A skewed hub (listed in ``crowds``) would overload
    that one task, so its queries are salted and its neighbourhood is replicated for each salt.
    """
    num_buckets = neighbourhoods.schema["hub"].metadata[BUCKET_LAYOUT]
    query_list = F.collect_list(F.struct("code", "floor")).alias("visitors")
    unskewed = visits if crowds is None else visits.join(crowds, "hub", "left_anti")
    unskewed = unskewed.repartition(num_buckets, "hub").groupBy("hub").agg(query_list)
    colocated = neighbourhoods.join(unskewed.hint("merge"), "hub").select(
        "visitors", "members"
    )
    if crowds is None:
        return colocated
    salted = visits.join(crowds, "hub").withColumn("party", F.pmod("node", "parties"))
    salted = (
        salted.repartition(num_buckets, "hub", "party")
        .groupBy("hub", "party")
        .agg(query_list)
    )
    replicated = neighbourhoods.join(crowds, "hub").selectExpr(
        "hub", "explode(sequence(0L, parties - 1)) AS party", "members"
    )
    replicated = salted.join(replicated.hint("merge"), ["hub", "party"])
    return colocated.union(replicated.select(*colocated.columns))


def _expand_hubs(batch: pa.RecordBatch, beam: int) -> Iterator[pa.RecordBatch]:
    for same_dim_batch in QuantizedVectors.apart(
        batch, pc.list_element(batch["members"], 0)
    ):
        yield _expand_hubs_same_dimension(same_dim_batch, beam)


def _expand_hubs_same_dimension(batch: pa.RecordBatch, beam: int) -> pa.RecordBatch:
    query_entries, query_offsets = from_lists(batch["visitors"])
    members, member_offsets = from_lists(batch["members"])
    queries = QuantizedVectors.read(query_entries.field("code"))
    thresholds = query_entries.field("floor").to_numpy()
    members = QuantizedVectors.read(members)
    candidates = []
    for (query_start, query_end), (member_start, member_end) in zip(
        pairwise(query_offsets), pairwise(member_offsets)
    ):
        scores = queries.scores(
            slice(query_start, query_end), members, slice(member_start, member_end)
        )
        i, j = top_k_above_threshold(scores, thresholds[query_start:query_end], beam)
        candidates.append(
            (
                queries.nodes[query_start + i],
                members.nodes[member_start + j],
                scores[i, j],
            )
        )
    return to_candidate_batch(candidates)


def _top_k_per_query(scored: DataFrame, query_col: str, k: int) -> DataFrame:
    """Return each query's top ``k`` ids with their ``rank``, using the highest score per id."""
    max_scores = scored.groupBy(query_col, "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy(query_col).orderBy(F.desc("score"), "vec_id")
    )
    return max_scores.select(query_col, rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
