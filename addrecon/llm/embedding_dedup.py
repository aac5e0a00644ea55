"""Near-duplicate detection for embeddings, using a tiled similarity join in the principal basis.

Unit vectors are rotated so that the leading dimensions hold the most energy. Cosine similarity is
then accumulated one subvector at a time. The remaining dimensions can add at most the product of
the two residual norms, so a pair is pruned as soon as it cannot reach the threshold.

The result is exact. Identical vectors are deduplicated before comparison. Each label is split into
*blocks* along a Z-order curve over its leading components, and two blocks form a *tile* only if
their bounding boxes are close enough to contain a match. This pruning happens before any vectors
are shuffled for comparison. A range of consecutive blocks is a *panel*. All tiles of a panel pair
(the ``meeting`` column) are processed together, so each block is sent once per panel pair. A panel
pair returns link counts and a spanning forest, never the matching pairs. If no direction separates
a label's vectors, its number of tiles still grows quadratically with its size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from addrecon.llm.arrays import to_list_array, to_struct_array, union_sets
from addrecon.llm.prefix_sums import with_prefix_sums
from addrecon.llm.runtime import (
    call_arrow_udf,
    configure_session,
    get_shuffle_partitions,
    stage,
)
from addrecon.llm.vectors import (
    group_by_dimension,
    most_common_dimension,
    to_matrix,
    l2_normalize,
    valid_vector,
)
from addrecon.operators.graphs import connected_components
from addrecon.operators.skew import broadcast_if_small, join_summary

#: Maximum number of vector elements per block (2 MB).
BLOCK_ELEMENTS = 256 * 1024

#: Target panels per label, and maximum blocks per panel. Larger labels get more panels.
PANELS, PANEL_BLOCKS = 4, 32

#: Number of leading components in the Z-order key, and bits per component.
CURVE_AXES, CURVE_BITS = 7, 9

#: Maximum bounding boxes per block, and leading components per box (plus the residual norm).
BOXES, BOX_AXES = 8, 64

#: Number of equal-sized subvectors. The similarity upper bound is checked after each one.
NUM_SUBVECTORS = 4

#: Well above the rounding error of a rotated cosine. Borderline pairs use the original vectors.
TOLERANCE = 1e-9

#: Approximate limit on the elements gathered at once for the remaining candidate pairs.
_MAX_GATHER_ELEMENTS = 4_000_000


def cluster_embeddings(
    df: DataFrame, threshold: float, block_size: int | None = None
) -> DataFrame:
    """Cluster near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if they have the same ``label``, and their ``embedding``s have the same
    dimension and a cosine similarity of at least ``threshold``. Each connected component is
    identified by its minimum id, and the row with that id is marked as kept.

    A row with a null label or without a ``valid_vector`` has no links. Duplicate rows are linked
    to each other and are all returned. A row with a null id is linked as usual, but never provides
    the component id and is never kept. Other columns are ignored, and empty input returns no rows.
    """
    vector = F.when(F.col("label").isNotNull(), valid_vector())
    label = F.struct("label", F.array_size("embedding").alias("length"))
    df = df.select("vec_id", label.alias("label"), vector.alias("vector"))
    valid_df = df.filter("vector IS NOT NULL")
    distinct_df = valid_df.groupBy("label", "vector").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("least")
    )
    distinct_df = stage(distinct_df, "distinct")
    axes = compute_principal_axes(distinct_df, most_common_dimension(distinct_df))
    keyed_df = distinct_df.withColumn("cell", _z_order_key(axes))
    points = stage(
        with_prefix_sums(keyed_df, ["label", "cell", "vector"], node=F.lit(1)), "points"
    )
    blocks = _blocks(points, axes, block_size)
    links_df = _deliveries(
        blocks, _build_candidate_tiles(blocks, threshold)
    ).mapInArrow(
        partial(_compare_panel_pairs, axes=axes, threshold=threshold),
        "node long, links long, root long",
    )
    links_df = stage(links_df, "links")

    components = connected_components(
        links_df.filter("node <> root").selectExpr("node AS a", "root AS b")
    )
    nodes_df = (
        points.join(
            links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    component_ids = nodes_df.groupBy("component").agg(
        F.min("least").alias("component_id")
    )
    clustered_df = join_summary(
        valid_df,
        join_summary(nodes_df, component_ids, ["component"]),
        ["label", "vector"],
    )
    return (
        clustered_df.selectExpr(
            "vec_id", "nvl(links, 0) + copies - 1 AS n_links", "component_id"
        )
        .union(df.filter("vector IS NULL").selectExpr("vec_id", "0L", "vec_id"))
        .withColumn("kept", F.expr("nvl(vec_id = component_id, false)"))
    )


def compute_principal_axes(df: DataFrame, dimension: int) -> np.ndarray:
    """Return the principal axes of the normalized ``vector``s of the given dimension.

    The axes are the columns of the result, in descending order of energy. The vectors are not
    centred, because only a pure rotation preserves cosine similarity.
    """

    def sum_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimension, dimension))
        for batch in filter(len, batches):
            normalized, _ = l2_normalize(to_matrix(batch["vector"]))
            total += normalized.T @ normalized
        flat_indices = np.flatnonzero(np.tril(total))
        yield pa.record_batch(
            {"cell": flat_indices, "moment": total.ravel()[flat_indices]}
        )

    configure_session(df.sparkSession)
    vectors = df.select("vector").filter(F.array_size("vector") == dimension)
    partial_sums = vectors.mapInArrow(sum_second_moments, "cell long, moment double")
    moments = (
        partial_sums.groupBy("cell").agg(F.sum("moment").alias("moment")).toArrow()
    )
    matrix = np.zeros((dimension, dimension))
    matrix.flat[moments["cell"].to_numpy()] = moments["moment"].to_numpy()
    return np.ascontiguousarray(np.linalg.eigh(matrix).eigenvectors[:, ::-1])


def _rotate_vectors(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Normalize the vectors and project them onto the axes.

    Vectors of another dimension stay in their original basis, which is equally exact.
    """
    normalized, _ = l2_normalize(vectors)
    return normalized @ axes if normalized.shape[1] == len(axes) else normalized


def _z_order_key(axes: np.ndarray) -> Column:
    """Compute the Z-order key of each ``vector`` from its leading components.

    Zero lies a third of the way into a cell at every resolution, so an axis is not split until the
    cells are as small as the spread along it.
    """

    def kernel(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in arrays:
            keys = np.zeros(len(vectors), np.int64)
            for positions, matrix in group_by_dimension(vectors):
                leading = _rotate_vectors(matrix, axes[:, :CURVE_AXES])[:, :CURVE_AXES]
                quantized = ((leading + 1) / 3 * 2**CURVE_BITS).astype(np.int64)
                weights = 1 << np.arange(quantized.shape[1])[::-1]
                for bit in range(CURVE_BITS):
                    keys[positions] |= ((quantized >> bit & 1) @ weights) << (
                        bit * CURVE_AXES
                    )
            yield pa.array(keys)

    return call_arrow_udf(kernel, "long", F.col("vector"))


def _blocks(points: DataFrame, axes: np.ndarray, block_size: int | None) -> DataFrame:
    """Group each ``label``'s points into blocks, and stage their ``members`` and ``boxes``."""
    size = block_size or f"greatest(1, {BLOCK_ELEMENTS} DIV greatest(size(vector), 64))"
    blocks = points.groupBy("label", F.expr(f"node DIV {size} AS block")).agg(
        F.collect_list(F.struct("node", "copies", "vector")).alias("members")
    )
    return stage(blocks.withColumn("boxes", _boxes(axes)), "blocks")


def _boxes(axes: np.ndarray) -> Column:
    """Compute bounding boxes over the leading components and residual norm of the ``members``.

    A single box around several clusters would also cover the empty space between them, so the
    members are first grouped by farthest-point clustering (Gonzalez, 1985).
    """

    def compute_bounding_boxes(points: np.ndarray) -> list[dict[str, np.ndarray]]:
        assignments = np.zeros(len(points), int)
        min_distances = np.full(len(points), np.inf)
        for cluster_id in range(BOXES):
            distances = np.linalg.norm(points - points[min_distances.argmax()], axis=1)
            assignments[distances < min_distances] = cluster_id
            min_distances = np.minimum(min_distances, distances)
        clusters = (
            points[assignments == cluster_id] for cluster_id in np.unique(assignments)
        )
        return [
            {"low": cluster.min(axis=0), "high": cluster.max(axis=0)}
            for cluster in clusters
        ]

    def kernel(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        box_type = pa.struct(dict.fromkeys(("low", "high"), pa.list_(pa.float64())))
        for vectors in (block.values for blocks in arrays for block in blocks):
            leading, residual = np.hsplit(
                _rotate_vectors(to_matrix(vectors), axes), [BOX_AXES]
            )
            points = np.column_stack([leading, np.linalg.norm(residual, axis=1)])
            yield pa.array([compute_bounding_boxes(points)], pa.list_(box_type))

    return_type = "array<struct<low: array<double>, high: array<double>>>"
    return call_arrow_udf(kernel, return_type, F.col("members.vector"))


def _build_candidate_tiles(blocks: DataFrame, threshold: float) -> DataFrame:
    """Pair each ``block`` with every ``partner`` <= ``block`` whose boxes could contain a match.

    Tiles of the same panel pair share a ``meeting`` key.
    """
    block_ranges = blocks.groupBy("label").agg(
        F.min("block").alias("first"),
        F.max("block").alias("last"),
        F.expr(f"least(ceil(count(*) / {PANELS}), {PANEL_BLOCKS}) AS width"),
    )
    panels = (
        join_summary(
            blocks.select("label", "block", F.inline("boxes")), block_ranges, ["label"]
        )
        .groupBy("label", F.expr("(block - first) DIV width AS panel"))
        .agg(
            F.expr("max((last - first) DIV width) AS last"),
            F.expr("collect_list(struct(block, low, high)) AS boxes"),
        )
    )
    panel_pairs = panels.selectExpr(
        "label",
        "panel AS earlier",
        "boxes AS others",
        "explode(sequence(panel, last)) AS panel",
    ).join(panels.hint("merge"), ["label", "panel"])
    return panel_pairs.withColumn(
        "tiles", _filter_tiles_by_bounds(threshold)
    ).selectExpr("label", "struct(earlier, panel) AS meeting", "inline(tiles)")


def _filter_tiles_by_bounds(threshold: float) -> Column:
    """Find candidate tiles from the later panel's ``boxes`` and the earlier panel's ``others``."""
    # For unit vectors, squared distance = 2 - 2 * cosine.
    max_sq_distance = 2 - 2 * threshold + TOLERANCE

    def unpack_boxes(boxes: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        block, low, high = boxes.values.flatten()
        return block.to_numpy(), to_matrix(low), to_matrix(high)

    def kernel(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for panel_pair in (pair for batch in batches for pair in zip(*batch)):
            (block, low, high), (partner, other_low, other_high) = map(
                unpack_boxes, panel_pair
            )
            gaps = np.maximum(
                low[:, None] - other_high, other_low - high[:, None]
            ).clip(0)
            i, j = np.nonzero(
                (np.vecdot(gaps, gaps) <= max_sq_distance) & (partner <= block[:, None])
            )
            block, partner = np.unique([block[i], partner[j]], axis=1)
            yield to_list_array(
                to_struct_array(block=block, partner=partner), [0, len(block)]
            )

    return_type = "array<struct<block: long, partner: long>>"
    return call_arrow_udf(kernel, return_type, F.col("boxes"), F.col("others"))


def _deliveries(blocks: DataFrame, tiles: DataFrame) -> DataFrame:
    """Partition and sort blocks by panel pair, adding their ``partners`` and ``is_partner`` flag.

    Each ``meeting`` key covers at most two panels, regardless of the size of its label.
    """
    endpoints_expr = "inline(array(struct(block, partner), struct(partner AS block, NULL AS partner)))"
    required_blocks = (
        tiles.selectExpr("label", "meeting", endpoints_expr)
        .groupBy("label", "meeting", "block")
        .agg(
            F.collect_list("partner").alias("partners"),
            F.bool_or(F.isnull("partner")).alias("is_partner"),
        )
    )
    return (
        blocks.join(
            broadcast_if_small(stage(required_blocks, "deliveries")), ["label", "block"]
        )
        .withColumn("meeting", F.expr("binary(string(struct(label, meeting)))"))
        .select("meeting", "block", "partners", "is_partner", "members")
        .repartition(get_shuffle_partitions(blocks.sparkSession), "meeting")
        .sortWithinPartitions("meeting", "block")
    )


@dataclass(frozen=True)
class _VectorBlock:
    """A block's vectors in node order, with their rotated subvectors and residual norms.

    ``parts`` holds the subvectors, and ``rests`` the norm of the dimensions after each one.
    """

    nodes: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    parts: list[np.ndarray]
    rests: list[np.ndarray]

    @classmethod
    def of(cls, members: pa.StructArray, axes: np.ndarray) -> _VectorBlock:
        members = members.take(np.argsort(members.field("node")))
        vectors = to_matrix(members.field("vector"))
        rotated = _rotate_vectors(vectors, axes)
        boundaries = np.linspace(0, vectors.shape[1], NUM_SUBVECTORS + 1).astype(int)
        return cls(
            members.field("node").to_numpy(),
            members.field("copies").to_numpy(),
            vectors,
            [
                np.ascontiguousarray(rotated[:, start:end])
                for start, end in pairwise(boundaries)
            ],
            [np.linalg.norm(rotated[:, end:], axis=1) for end in boundaries[1:]],
        )

    def links(
        self, other: _VectorBlock, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (self, other) indices of the linked pairs whose smaller node is in this block."""
        # Append the residual norm as an extra dimension, so one product gives the first upper bound.
        left, right = (
            np.column_stack([side.parts[0], side.rests[0]]) for side in (self, other)
        )
        chunk_size = max(1, _MAX_GATHER_ELEMENTS // right.size)
        for start in range(0, len(left), chunk_size):
            right_start = np.searchsorted(other.nodes, self.nodes[start], "right")
            upper_bounds = left[start : start + chunk_size] @ right[right_start:].T
            candidates = np.flatnonzero(upper_bounds >= threshold - TOLERANCE)
            i, j = np.unravel_index(candidates, upper_bounds.shape)
            i, j = i + start, j + right_start
            cosine = (
                upper_bounds.ravel()[candidates] - self.rests[0][i] * other.rests[0][j]
            )
            for part in range(1, NUM_SUBVECTORS):
                cosine += np.einsum(
                    "ij,ij->i", self.parts[part][i], other.parts[part][j]
                )
                candidates = (
                    cosine + self.rests[part][i] * other.rests[part][j]
                    >= threshold - TOLERANCE
                )
                i = i[candidates]
                j = j[candidates]
                cosine = cosine[candidates]
            borderline = np.flatnonzero(cosine < threshold + TOLERANCE)
            a = self.vectors[i[borderline]]
            b = other.vectors[j[borderline]]
            cosine[borderline] = np.vecdot(a, b) / np.sqrt(
                np.vecdot(a, a) * np.vecdot(b, b)
            )
            is_linked = (cosine >= threshold) & (self.nodes[i] < other.nodes[j])
            yield i[is_linked], j[is_linked]


def _compare_panel_pairs(
    batches: Iterator[pa.RecordBatch], axes: np.ndarray, threshold: float
) -> Iterator[pa.RecordBatch]:
    block_rows = (row for batch in batches for row in batch.to_struct_array())
    for _, group in groupby(block_rows, lambda row: row["meeting"].as_py()):
        yield _compare_panel_pair(group, axes, threshold)


def _compare_panel_pair(
    block_rows: Iterable[pa.StructScalar], axes: np.ndarray, threshold: float
) -> pa.RecordBatch:
    """Return the ``links`` count and union-find ``root`` of each linked node in one panel pair.

    Only partner blocks are retained in memory.
    """
    partner_cache, nodes = {}, []
    link_counts = np.empty(0, np.int64)
    parent = np.empty(0, np.int64)
    for row in block_rows:
        block = _VectorBlock.of(row["members"].values, axes)
        offset = len(link_counts)
        nodes.append(block.nodes)
        link_counts = np.pad(link_counts, (0, len(block.nodes)))
        parent = np.append(parent, np.arange(offset, len(link_counts)))
        if row["is_partner"].as_py():
            partner_cache[row["block"].as_py()] = block, offset
        for partner, partner_offset in map(partner_cache.get, row["partners"].as_py()):
            for i, j in partner.links(block, threshold):
                np.add.at(link_counts, partner_offset + i, block.copies[j])
                np.add.at(link_counts, offset + j, partner.copies[i])
                union_sets(parent, partner_offset + i, offset + j)
    nodes = np.concatenate(nodes)
    linked = np.flatnonzero(link_counts)
    return pa.record_batch(
        {
            "node": nodes[linked],
            "links": link_counts[linked],
            "root": nodes[parent[linked]],
        }
    )
