"""Exact graph algorithms whose iteration count is logarithmic in the path length.

Each iteration is staged, which truncates its lineage and lets the job survive executor loss.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from addrecon.operators.skew import having, join_summary
from addrecon.sources.scratch import stage

#: Number of edges a task buffers in memory before merging them.
EDGES_IN_MEMORY = 2_000_000

#: Graphs with at most this many edges are merged in a single task, saving further iterations.
FEW_EDGES = 100_000

#: Longer than any acyclic path, yet small enough to double without overflowing 64 bits.
INFINITE_HOPS = 2**61


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with a ``component``, a member's id.

    Edges are range-partitioned evenly, regardless of node degree, and each task computes its
    local components. Nodes shared by several local components link them in a smaller, contracted
    graph, and this repeats until at most ``FEW_EDGES`` remain. Each local component has a random
    representative, which shrinks even a long chain by a constant factor per iteration (Boegeholz
    et al., "In-database connected component analysis", ICDE 2020). ``edges`` is read several
    times, so stage it if it is expensive to compute.
    """
    label_history = []
    while edges.count() > FEW_EDGES:
        symmetric_edges = edges.selectExpr(
            "stack(2, a, b, b, a) AS (a, b)"
        ).repartitionByRange("a", "b")
        merge_task = _make_local_components_task(seed=len(label_history))
        local_components = symmetric_edges.sortWithinPartitions("a").mapInArrow(
            merge_task, "node bigint, root bigint"
        )
        local_components = stage(local_components, "groups")
        labels = local_components.groupBy("node").agg(
            F.min("root").alias("component"), F.max("root").alias("last")
        )
        boundary_nodes = labels.filter("component < last")
        cross_edges = join_summary(local_components, boundary_nodes, ["node"]).filter(
            "component < root"
        )
        edges = stage(
            cross_edges.selectExpr("component AS a", "root AS b").distinct(), "edges"
        )
        label_history.append(labels.drop("last"))
    final_roots = edges.coalesce(1).mapInArrow(
        _make_local_components_task(len(label_history)), "node bigint, root bigint"
    )
    components = stage(final_roots.withColumnRenamed("root", "component"), "components")
    for labels in reversed(label_history):
        merged_labels = components.selectExpr(
            "node AS component", "component AS merged"
        )
        components = join_summary(
            labels, merged_labels, ["component"], "left"
        ).selectExpr("node", "coalesce(merged, component) AS component")
    return components


def find_nearest_roots(edges: DataFrame) -> DataFrame:
    """Find the nearest root (``origin``) and its distance (``hops``) for each reachable ``node``.

    Edges are ``(parent, node)`` pairs, and a root is a node without a parent. Ties go to the
    smallest root id. The search uses pointer jumping: each node tracks its best root so far and
    pointers (``lead``) to unresolved ancestors. In each iteration it inherits their roots and
    skips any ancestor that has a single pointer, doubling the distance covered. Nodes with no
    incoming or outgoing pointers are pruned. The search ends when no node's root improves.

    Only a node with several unresolved ancestors cannot be skipped. A graph made up entirely of
    such nodes takes one iteration per node.
    """
    children = (
        edges.selectExpr("node AS parent")
        .distinct()
        .withColumn("is_child", F.lit(True))
    )
    initial_state = join_summary(edges, children, ["parent"], "left").selectExpr(
        "node",
        "IF(is_child, parent, NULL) AS lead",
        "1L AS hops",
        "IF(is_child, NULL, parent) AS origin",
        "true AS is_new",
    )
    states = [stage(initial_state, "origins")]
    while not states[-1].filter("is_new AND origin IS NOT NULL").isEmpty():
        states.append(stage(_jump_pointers(states[-1]), "origins"))
    candidate_roots = reduce(DataFrame.union, states).filter(
        "is_new AND origin IS NOT NULL"
    )
    return (
        candidate_roots.groupBy("node")
        .agg(F.expr("min(struct(hops, origin)) AS best"))
        .select("node", "best.origin", "best.hops")
    )


def _jump_pointers(state: DataFrame) -> DataFrame:
    """Run one ``find_nearest_roots`` iteration. Each row has either a ``lead`` or an ``origin``."""
    pointers = state.filter("lead IS NOT NULL")
    ancestors = state.groupBy(F.col("node").alias("lead")).agg(
        F.expr("min(struct(hops, origin)) FILTER (WHERE origin IS NOT NULL) AS found"),
        F.expr("min(lead) AS first_lead"),
        F.expr("max(lead) AS last_lead"),
        F.expr("min(hops) FILTER (WHERE lead IS NOT NULL) AS lead_hops"),
    )
    inherit_root_sql = "bigint(NULL), hops + found.hops, found.origin"
    jump_pointer_sql = (
        "IF(first_lead = last_lead, first_lead, NULL), hops + lead_hops, NULL"
    )
    keep_pointer_sql = "IF(first_lead < last_lead, lead, NULL), hops, NULL"
    updates_sql = f"stack(3, {inherit_root_sql}, {jump_pointer_sql}, {keep_pointer_sql}) AS (lead, hops, origin)"
    updates = (
        join_summary(pointers, ancestors, ["lead"])
        .selectExpr("node", updates_sql, "true AS is_new")
        .filter(f"origin IS NOT NULL OR (lead <> node AND hops < {INFINITE_HOPS})")
    )
    known_roots = state.filter("origin IS NOT NULL").withColumn("is_new", F.lit(False))
    active_node_roots = having(
        known_roots, pointers.selectExpr("explode(array(node, lead)) AS node"), "node"
    )
    return (
        updates.unionByName(active_node_roots)
        .groupBy("node", "lead")
        .agg(F.expr("min(struct(hops, origin, is_new)) AS best"))
        .select("node", "lead", "best.*")
    )


def _make_local_components_task(
    seed: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that maps each node to the ``root`` of its local component.

    The functions are nested so that they are pickled by value and executors do not need this
    package installed.
    """
    odd_multiplier = np.uint64(Random(seed).getrandbits(64) | 1)
    max_buffered_edges = EDGES_IN_MEMORY

    def find_roots(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [batch[side].to_numpy() for side in ("a", "b") for batch in batches]
        )
        # An odd multiplier permutes the 64-bit ids without collisions, randomizing the node order.
        permuted_ids = endpoints.view(np.uint64) * odd_multiplier
        _, first_indices, dense_ids = np.unique(
            permuted_ids, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        parent = np.arange(len(first_indices))
        a, b = np.split(dense_ids, 2)
        # Vectorized union-find: attach each root to a smaller one, then compress the paths.
        while len(a):
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            unmerged = parent[a] != parent[b]
            a, b = parent[a[unmerged]], parent[b[unmerged]]
        return pa.record_batch({"node": nodes, "root": nodes[parent]})

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= max_buffered_edges:
                yield find_roots(buffer)
                buffer = []
        if buffer:
            yield find_roots(buffer)

    return process_partition
