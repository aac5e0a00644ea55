"""Build a k-nearest-neighbour graph by inner product, using NN-descent.

A neighbour of a neighbour is likely to be a neighbour (Dong et al., WWW 2011). Each iteration joins
every node's neighbours and top reverse neighbours to their vectors. The members of this
*neighbourhood* are compared pairwise, and each keeps the best neighbours found so far.

A neighbourhood's size is capped at twice the degree regardless of its hub's in-degree, so the cost
per iteration is the same for every node. Identical vectors are deduplicated into one node. Vectors
of different dimensions are never compared, so each dimension has its own graph. The result of
every iteration is staged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from addrecon.llm.arrays import TextArray, from_lists
from addrecon.llm.runtime import (
    call_arrow_udf,
    map_batches,
    stage,
    stage_bucketed_aggregate,
)
from addrecon.llm.training import deterministic_rand
from addrecon.llm.vectors import group_by_dimension, l2_normalize, valid_vector
from addrecon.operators.skew import broadcast_if_small, join_summary

#: Number of neighbours kept per node.
DEGREE = 32

#: NN-descent stops after this many iterations, or once one updates at most this fraction of edges.
MAX_ITERATIONS = 4
CONVERGENCE_THRESHOLD = 0.05

#: A node's initial neighbours are the best matches from two random groups of about this size.
SEED_GROUP = 512

#: Maximum number of nodes in an ``entry_hub``.
NUM_ENTRY_POINTS = 256

CANDIDATE_SCHEMA = "node long, neighbour long, score double"


@dataclass(frozen=True)
class NeighbourGraph:
    """A graph-based vector index.

    Attributes:
        rows: The indexed ``vec_id`` and ``vector`` pairs, with the vector's hash as ``node``.
        neighbourhoods: The ``members`` of each ``hub``, stored as quantized vector codes. Bucketed
            and sorted by hub, so that searches can join against it without shuffling it.
    """

    rows: DataFrame
    neighbourhoods: DataFrame


@dataclass(frozen=True)
class QuantizedVectors:
    """Vectors encoded compactly for shuffling: node id, L2 norm and half-precision unit vector.

    Dot products of these unit vectors are exact in double precision, so a pair gets an identical
    score wherever it is computed.
    """

    nodes: np.ndarray
    lengths: np.ndarray
    directions: np.ndarray

    @staticmethod
    def layout(dimension: int) -> np.dtype:
        """Return the structured dtype that defines the binary layout of one code."""
        return np.dtype(
            [("node", "<i8"), ("length", "<f8"), ("direction", "<f2", (dimension,))]
        )

    @classmethod
    def read(cls, codes: pa.Array) -> QuantizedVectors:
        """Decode a non-empty array of codes."""
        data = TextArray.from_arrow(codes).data
        records = data.view(cls.layout((len(data) // len(codes) - 16) // 2))
        return cls(
            records["node"], records["length"], records["direction"].astype(np.float64)
        )

    @staticmethod
    def apart(batch: pa.RecordBatch, codes: pa.Array) -> Iterator[pa.RecordBatch]:
        """Split a batch by vector dimension, given one code from each row."""
        code_sizes = pc.binary_length(codes).to_numpy()
        return (batch.filter(code_sizes == size) for size in np.unique(code_sizes))

    def scores(
        self,
        rows: slice | np.ndarray,
        other: QuantizedVectors,
        columns: slice | np.ndarray,
    ) -> np.ndarray:
        """Compute inner products of the selected unit vectors with selected vectors of ``other``.

        A node's own norm does not affect how its neighbours rank. Omitting it avoids overflow or
        underflow from multiplying two very large or very small norms.
        """
        cosines = self.directions[rows] @ other.directions[columns].T
        return cosines * other.lengths[columns]


def build_graph(
    embeddings: DataFrame, degree: int = DEGREE, passes: int = MAX_ITERATIONS
) -> NeighbourGraph:
    """Index every row that has a ``vec_id`` and a ``valid_vector``. Other columns are ignored."""
    rows = with_node_ids(embeddings)
    nodes = encode_nodes(rows)
    num_nodes = nodes.count()
    dimension_counts = stage(
        nodes.groupBy(entry_hub()).agg(F.count("*").alias("peers")), "lengths"
    )
    nodes_with_counts = nodes.select("*", entry_hub()).join(
        broadcast_if_small(dimension_counts), "hub"
    )
    num_groups = F.ceil(F.col("peers") / SEED_GROUP)
    salts = (F.lit(0), F.lit(1))
    seed_hubs = [
        F.xxhash64("hub", salt, F.pmod(F.xxhash64("node", salt), num_groups))
        for salt in salts
    ]
    seed_members = nodes_with_counts.select(
        F.explode(F.array(*seed_hubs)).alias("hub"),
        "code",
        F.expr("double('-inf') AS floor"),
        F.expr("true AS is_new"),
    )
    edges = stage(
        keep_top_neighbours(_local_join(seed_members, degree), degree), "edges"
    )
    for _ in range(passes):
        thresholds = edges.groupBy("node").agg(F.min("floor").alias("floor"))
        members = join_summary(
            _build_neighbourhoods(edges, degree),
            nodes.join(thresholds, "node"),
            ["node"],
        )
        edges = stage(
            keep_top_neighbours(_local_join(members, degree), degree, edges), "edges"
        )
        if edges.filter("is_new").count() <= CONVERGENCE_THRESHOLD * degree * num_nodes:
            break
    sample_rank = F.row_number().over(
        Window.partitionBy("hub").orderBy(deterministic_rand("node"))
    )
    oversampled = nodes_with_counts.filter(
        deterministic_rand("node") * F.col("peers") < 2 * NUM_ENTRY_POINTS
    )
    entry_points = oversampled.withColumn("drawn", sample_rank).filter(
        F.col("drawn") <= NUM_ENTRY_POINTS
    )
    members = (
        _build_neighbourhoods(edges, degree).join(nodes, "node").select("hub", "code")
    )
    members = members.union(entry_points.select("hub", "code"))
    codes = F.collect_set("code").alias("members")
    return NeighbourGraph(
        rows, stage_bucketed_aggregate(members, "hub", codes, "neighbourhoods")
    )


def entry_hub() -> Column:
    """Return the ``hub`` where a ``code``'s search starts: a sample of its dimension's nodes."""
    return F.length("code").cast("long").alias("hub")


def with_node_ids(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``vector`` and ``node`` for rows with a non-null id and a valid vector."""
    rows = embeddings.select("vec_id", valid_vector().alias("vector")).dropna()
    return rows.withColumn("node", F.xxhash64("vector"))


def encode_nodes(rows: DataFrame) -> DataFrame:
    """Return the quantized ``code`` of each distinct ``node``."""
    code = call_arrow_udf(
        _quantize_batches, "binary", F.col("node"), F.col("vector")
    ).alias("code")
    return stage(rows.select("node", code).dropDuplicates(["node"]), "codes")


def keep_top_neighbours(
    candidates: DataFrame, size: int, existing_edges: DataFrame | None = None
) -> DataFrame:
    """Keep each node's top ``size`` neighbours from the candidates and the existing edges.

    Each edge gets a ``rank``, an ``is_new`` flag and a ``floor``: the score that a new candidate
    must exceed to become one of the node's neighbours.
    """
    edges = candidates.withColumn("is_new", F.lit(True))
    if existing_edges is not None:
        edges = edges.union(
            existing_edges.select("node", "neighbour", "score", F.lit(False))
        )
    node_window = Window.partitionBy("node")
    kth_score = F.max(F.when(F.col("rank") == size, F.col("score"))).over(node_window)
    return (
        edges.withColumn(
            "rank",
            F.dense_rank().over(node_window.orderBy(F.desc("score"), "neighbour")),
        )
        .filter(F.col("rank") <= size)
        .groupBy("node", "neighbour", "score", "rank")
        .agg(F.min("is_new").alias("is_new"))
        .withColumn("floor", F.coalesce(kth_score, F.expr("double('-inf')")))
    )


def top_k_above_threshold(
    scores: np.ndarray, thresholds: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the scores that exceed their row's threshold.

    With more than ``2 * size`` columns, only the top ``size`` scores in each row are considered.
    """
    mask = scores > thresholds[:, None]
    if scores.shape[1] > 2 * size:
        np.put_along_axis(mask, np.argpartition(-scores, size)[:, size:], False, axis=1)
    return np.nonzero(mask)


def to_candidate_batch(
    candidates: list[tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    """Concatenate arrays of nodes, neighbours and scores into one record batch."""
    return pa.record_batch(
        list(map(np.concatenate, zip(*candidates))), ["node", "neighbour", "score"]
    )


def _build_neighbourhoods(edges: DataFrame, degree: int) -> DataFrame:
    """Pair each ``hub`` with every ``node`` in its neighbourhood.

    Spark also applies the rank limit before the shuffle, so a high in-degree hub causes no skew.
    """
    reverse_rank = F.row_number().over(
        Window.partitionBy("neighbour").orderBy("rank", "node")
    )
    reverse_edges = edges.withColumn("place", reverse_rank).filter(
        F.col("place") <= degree
    )
    forward_edges = edges.selectExpr("node AS hub", "neighbour AS node", "is_new")
    return forward_edges.union(reverse_edges.select("neighbour", "node", "is_new"))


def _local_join(members: DataFrame, degree: int) -> DataFrame:
    """Generate candidate edges within each neighbourhood, skipping pairs already compared in it."""

    def score_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        first_codes = pc.list_element(batch["members"], 0).field("code")
        return map(score_same_dimension, QuantizedVectors.apart(batch, first_codes))

    def score_same_dimension(batch: pa.RecordBatch) -> pa.RecordBatch:
        entries, offsets = from_lists(batch["members"])
        vectors = QuantizedVectors.read(entries.field("code"))
        thresholds = entries.field("floor").to_numpy()
        is_old = ~np.asarray(entries.field("is_new"))
        candidates = []
        for start, end in pairwise(offsets):
            indices = start + np.unique(vectors.nodes[start:end], return_index=True)[1]
            scores = vectors.scores(indices, vectors, indices)
            scores[is_old[indices, None] & is_old[indices]] = -np.inf
            np.fill_diagonal(scores, -np.inf)
            i, j = top_k_above_threshold(scores, thresholds[indices], degree)
            candidates.append(
                (vectors.nodes[indices[i]], vectors.nodes[indices[j]], scores[i, j])
            )
        return to_candidate_batch(candidates)

    neighbourhoods = members.groupBy("hub").agg(
        F.expr("collect_list(struct(code, floor, is_new)) AS members")
    )
    return map_batches(neighbourhoods, score_batch, CANDIDATE_SCHEMA)


def _quantize_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for nodes, vectors in batches:
        codes, row_indices = [], []
        for indices, matrix in group_by_dimension(vectors):
            records = np.empty(len(indices), QuantizedVectors.layout(matrix.shape[1]))
            records["node"] = nodes.to_numpy()[indices]
            records["direction"], records["length"] = l2_normalize(matrix)
            offsets = np.arange(len(records) + 1) * records.itemsize
            codes.append(
                TextArray(records.view(np.uint8), offsets).to_arrow().cast(pa.binary())
            )
            row_indices.append(indices)
        yield pa.concat_arrays(codes).take(np.argsort(np.concatenate(row_indices)))
