"""Merkle manifest of a dataset: a single root digest, and a short inclusion proof for every row.

Each group of rows forms a tree with a *subroot*, and the subroots are the leaves of a top-level
tree, which has the *root*. Each level is built for all trees at once with a self-join: every node
is re-keyed to its sibling's index and joined to that sibling. The first node in each set of
siblings then emits the parent.

The join gives each node its proof *step*: the ordered digests of the node and its siblings, with
``*`` in place of its own. A *proof* lists the steps from a leaf up to the root. To verify it,
substitute the running digest for the ``*`` and hash, once per step. Digests are SHA-256 in
lower-case hex.

The join key is (tree, index), which is unique per node, so large groups do not cause skew. Each
level is staged, and only the root and the size of the largest tree are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from addrecon.llm.prefix_sums import with_group_prefix_sums
from addrecon.llm.runtime import stage
from addrecon.operators.skew import broadcast_if_small, join_summary

#: Placeholder for the node's own digest in a proof step.
DIGEST_PLACEHOLDER = "*"

#: Maximum number of levels that proofs are propagated through in one query plan.
LEVELS_PER_PLAN = 3

_NODE_KEY = ["index", "tree"]


@dataclass(frozen=True)
class TreeSpec:
    """The columns covered by a manifest and the structure of its trees.

    Attributes:
        fields: The columns hashed into each leaf, in order.
        group: The grouping column. Each distinct value, including null, gets its own tree.
        key: The column that identifies a row. Leaves are sorted by it in ascending order.
        arity: The maximum number of children per node.
    """

    fields: Sequence[str]
    group: str
    key: str = "doc_id"
    arity: int = 2

    def __post_init__(self) -> None:
        if self.arity < 2:
            raise ValueError("a node needs room for at least two children")

    def leaf(self) -> Column:
        """Return the row digest, encoding each field as ``<bytes>:<text>``, or ``-`` if null."""
        string_cols = [F.col(name).cast("string") for name in self.fields]
        length_prefixed = (
            F.concat(F.octet_length(col), F.lit(":"), col) for col in string_cols
        )
        return _hash(
            F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed))
        )

    def name(self) -> Column:
        """Return the row key wrapped in a struct, for use as a null-safe join key."""
        return F.struct(F.col(self.key).alias("value")).alias("name")


@dataclass(frozen=True)
class MerkleForest:
    """The staged levels of a set of Merkle trees, leaves first, with each node's proof ``step``.

    A tree's root is the only node of that tree in its level, and has a null step.
    """

    levels: Sequence[DataFrame]
    arity: int

    @classmethod
    def grow(cls, leaves: DataFrame, arity: int) -> MerkleForest:
        """Build one tree per ``tree`` in the staged ``leaves``, sorted by ``name`` and ``digest``."""
        (max_width,) = (
            leaves.groupBy("tree").count().agg(F.zeroifnull(F.max("count"))).first()
        )
        # Break ties by row id, or all copies of a duplicate row would be sorted by a single task.
        sort_keys = ["name", "digest", "row"]
        nodes = with_group_prefix_sums(leaves, "tree", sort_keys, index=F.lit(1)).drop(
            "row"
        )
        levels = [stage(_with_proof_steps(nodes, arity), "merkle_level")]
        while max_width > 1:
            levels.append(
                stage(
                    _with_proof_steps(_build_parent_level(levels[-1], arity), arity),
                    "merkle_level",
                )
            )
            max_width = -(-max_width // arity)
        return cls(levels, arity)

    def tops(self) -> DataFrame:
        """Return each ``tree`` with its root ``digest``."""
        roots_by_level = (
            level.filter("step IS NULL").select("tree", "digest")
            for level in self.levels
        )
        return reduce(DataFrame.union, roots_by_level)

    def with_proofs(self, leaves: DataFrame) -> DataFrame:
        """Add the tree's root digest (``top``) and the inclusion ``proof`` to leaf-level rows.

        Proofs are propagated top-down, so steps shared by siblings are shuffled only once. They
        are staged every few levels: Spark re-plans a query after each shuffle, so the driver
        memory needed for a single plan over all levels would grow with the tree height.
        """
        parents = None
        for height, level in reversed(list(enumerate([leaves, *self.levels[1:]]))):
            proof = F.array_compact(F.array("step"))
            tree_root = F.col("digest")
            if parents is not None:
                parents = parents.selectExpr(
                    "index AS parent", "tree", "proof", "top"
                ).hint("merge")
                level = level.withColumn("parent", F.expr(f"index DIV {self.arity}"))
                level = level.join(parents, ["parent", "tree"], "left").drop("parent")
                proof = F.coalesce(F.concat(proof, "proof"), proof)
                tree_root = F.coalesce("top", tree_root)
            parents = level.withColumns({"proof": proof, "top": tree_root})
            if height and height % LEVELS_PER_PLAN == 0:
                parents = stage(
                    parents.select(*_NODE_KEY, "proof", "top"), "merkle_proofs"
                )
        return parents


@dataclass(frozen=True)
class Manifest:
    """The Merkle trees and root digest of a dataset.

    Attributes:
        shape: The specification the trees were built with.
        root: The digest of the whole dataset.
        forest: The per-group trees.
        groups: Each group's ``tree``, its ``subroot``, and the ``upper`` proof steps to the root.
    """

    shape: TreeSpec
    root: str
    forest: MerkleForest
    groups: DataFrame

    def subroots(self) -> DataFrame:
        """Return each group's ``subroot``. Two datasets differ only in groups where these differ."""
        return self.groups.select(
            F.col("tree.value").alias(self.shape.group), "subroot"
        )

    def entries(self) -> DataFrame:
        """Return each row's key, ``leaf``, ``subroot``, ``root`` and ``proof``, for publishing."""
        return self._proved(self.forest.levels[0])

    def verify(self, df: DataFrame) -> DataFrame:
        """Verify possibly modified rows against the manifest's proofs for their keys.

        The result has each row's manifest entry, the ``folded_root`` recomputed from the row's
        content and that entry's proof, and ``verified``, which is true if this equals the root.
        If several entries share the key, the first with a matching digest is used, falling back
        to the first overall. A row with an unknown key gets a null entry and is not verified.
        """
        leaves = self.forest.levels[0]
        first_leaf = F.min(F.struct("tree", "index", "digest", "step"))
        first_by_digest = leaves.groupBy("name", F.col("digest").alias("claimed")).agg(
            first_leaf.alias("equal")
        )
        first_by_key = leaves.groupBy("name").agg(first_leaf.alias("named"))
        hashed_df = df.select(self.shape.name(), self.shape.leaf().alias("claimed"))
        hashed_df = join_summary(
            hashed_df, first_by_digest.hint("merge"), ["name", "claimed"], "left"
        )
        hashed_df = join_summary(
            hashed_df, first_by_key.hint("merge"), ["name"], "left"
        )
        hashed_df = hashed_df.selectExpr(
            "name", "claimed", "inline(array(coalesce(equal, named)))"
        )
        return (
            self._proved(hashed_df, "claimed")
            .withColumn(
                "folded_root", compute_root_from_proof(F.col("claimed"), F.col("proof"))
            )
            .withColumn("verified", F.col("folded_root").eqNullSafe(F.col("root")))
            .drop("claimed")
        )

    def _proved(self, leaves: DataFrame, *extra_cols: str) -> DataFrame:
        upper_proofs = broadcast_if_small(self.groups.select("tree", "upper"))
        return (
            self.forest.with_proofs(leaves)
            .join(upper_proofs, "tree", "left")
            .select(
                F.col("name.value").alias(self.shape.key),
                F.col("digest").alias("leaf"),
                F.col("top").alias("subroot"),
                F.lit(self.root).alias("root"),
                F.concat("proof", "upper").alias("proof"),
                *extra_cols,
            )
        )


def build_manifest(df: DataFrame, spec: TreeSpec) -> Manifest:
    """Hash every row and build the Merkle trees over the digests.

    An incomplete final set of siblings, even a single node, is hashed like any other. A single-row
    group's subroot is its leaf, and a single-group dataset's root is that group's subroot. Groups
    and keys are sorted in ascending order, nulls first. Rows with equal keys are ordered by digest,
    and each duplicate row gets its own leaf. Null and empty fields hash differently. Other columns
    are ignored. The root of an empty table is the digest of the empty string.
    """
    tree_key = F.struct(F.col(spec.group).alias("value")).alias("tree")
    leaves = df.select(tree_key, spec.name(), spec.leaf().alias("digest"))
    forest = MerkleForest.grow(_stage_with_row_ids(leaves), spec.arity)
    subroots = forest.tops().selectExpr("0 AS tree", "tree AS name", "digest")
    top_level_tree = MerkleForest.grow(_stage_with_row_ids(subroots), spec.arity)
    (root,) = (
        top_level_tree.tops().agg(F.coalesce(F.max("digest"), _hash(F.lit("")))).first()
    )
    groups = top_level_tree.with_proofs(top_level_tree.levels[0])
    groups = groups.selectExpr("name AS tree", "digest AS subroot", "proof AS upper")
    return Manifest(spec, root, forest, stage(groups, "subroots"))


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof, without needing the rest of the manifest.

    The proof is not validated. For untrusted proofs, use ``manifest_audit.verify_proof``.
    """
    return F.aggregate(proof, leaf, _parent_digest)


def sibling_digests(proof: Column) -> Column:
    """Concatenate all sibling digests in a proof, level by level and from left to right."""
    return F.replace(F.array_join(proof, ""), F.lit(DIGEST_PLACEHOLDER), F.lit(""))


def _with_proof_steps(nodes: DataFrame, arity: int) -> DataFrame:
    """Join each node to its siblings and add its proof ``step``."""
    joined_df = nodes
    sibling_cols = [f"sibling_{offset}" for offset in range(1, arity)]
    for offset, sibling_col in enumerate(sibling_cols, 1):
        shifted_df = nodes.select(
            _sibling_index(offset, arity).alias("index"),
            "tree",
            F.struct("index", "digest").alias(sibling_col),
        )
        joined_df = joined_df.join(shifted_df.hint("merge"), _NODE_KEY, "left")
    sorted_nodes = F.sort_array(
        F.array(
            F.struct("index", F.lit(DIGEST_PLACEHOLDER).alias("digest")), *sibling_cols
        )
    )
    has_parent = (F.col("index") > 0) | F.coalesce(*sibling_cols).isNotNull()
    step = F.when(has_parent, F.array_join(sorted_nodes["digest"], ""))
    return joined_df.withColumn("step", step).drop(*sibling_cols)


def _sibling_index(offset: int, arity: int) -> Column:
    """Return the index ``offset`` positions after the node, wrapping around among its siblings."""
    index = F.col("index")
    return (
        index.bitwiseXOR(1)
        if arity == 2
        else index - index % arity + (index + offset) % arity
    )


def _build_parent_level(level: DataFrame, arity: int) -> DataFrame:
    return level.filter(f"index % {arity} = 0 AND step IS NOT NULL").select(
        F.expr(f"index DIV {arity} AS index"),
        "tree",
        _parent_digest(F.col("digest"), F.col("step")).alias("digest"),
    )


def _parent_digest(digest: Column, step: Column) -> Column:
    return _hash(F.replace(step, F.lit(DIGEST_PLACEHOLDER), digest))


def _stage_with_row_ids(leaves: DataFrame) -> DataFrame:
    return stage(leaves.withColumn("row", F.monotonically_increasing_id()), "leaves")


def _hash(text: Column) -> Column:
    return F.sha2(text, 256)
