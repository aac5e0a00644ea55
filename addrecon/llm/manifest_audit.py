"""Audit a copy of a dataset against its published manifest, trusting only the Merkle root.

``Manifest.verify`` needs the trees, which are only available to the job that built them. A consumer
has just the stored ``entries`` and the root, and the entries arrive through the same untrusted
channel as the rows. Each entry's proof is therefore verified first, and the rows are then
reconciled against the verified entries.

Proofs are verified map-side. Only keys and digests are shuffled, with partial counts, so heavily
duplicated rows do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from addrecon.llm.merkle import DIGEST_PLACEHOLDER, TreeSpec, compute_root_from_proof

_PROOF_STEP_PATTERN = (
    rf"\A(?:[0-9a-f]{{64}})*+\{DIGEST_PLACEHOLDER}(?:[0-9a-f]{{64}})*+\z"
)


def verify_proof(leaf: Column, proof: Column, root: str) -> Column:
    """Check that an untrusted proof leads from the leaf to the root. The result is never null.

    Every step must contain exactly one placeholder for the running digest. A step without one
    would produce the same parent for any leaf.
    """
    is_well_formed = F.forall(proof, lambda step: step.rlike(_PROOF_STEP_PATTERN))
    return F.coalesce(
        is_well_formed & (compute_root_from_proof(leaf, proof) == root), F.lit(False)
    )


def audit_against_manifest(
    df: DataFrame, entries: DataFrame, spec: TreeSpec, root: str
) -> DataFrame:
    """Return the audit ``status`` and supporting counts for each key in ``df`` or ``entries``.

    ``intact`` counts rows matched one-to-one with a verified entry, and ``unlisted`` counts the
    remaining rows. ``missing`` counts verified entries with no matching row, and ``forged`` counts
    entries that fail verification. The status is the first that applies: ``FORGED``, ``CHANGED``
    (both ``missing`` and ``unlisted`` are nonzero), ``MISSING``, ``ADDED``, or ``INTACT``.

    Null is treated as a regular key, each copy of a duplicate row needs its own entry, and other
    columns are ignored. Two empty inputs return no rows. A row that was dropped or duplicated
    together with its entry is not detected here, but ``build_manifest`` on the rows would then
    produce a different root.
    """
    is_proven = verify_proof(F.col("leaf"), F.col("proof"), root)
    expected_df = entries.select(spec.name(), "leaf", is_proven.alias("is_proven"))
    actual_df = df.select(spec.name(), spec.leaf(), F.lit(None))
    digest_counts = (
        expected_df.union(actual_df)
        .groupBy("name", "leaf")
        .agg(
            F.expr("count_if(is_proven) AS proven"),
            F.expr("count_if(NOT is_proven) AS forged"),
            F.expr("count_if(is_proven IS NULL) AS found"),
        )
    )
    key_counts = digest_counts.groupBy("name").agg(
        F.expr("sum(least(proven, found)) AS intact"),
        F.expr("sum(greatest(found - proven, 0)) AS unlisted"),
        F.expr("sum(greatest(proven - found, 0)) AS missing"),
        F.expr("sum(forged) AS forged"),
    )
    status = (
        F.when(F.col("forged") > 0, "FORGED")
        .when(F.least("missing", "unlisted") > 0, "CHANGED")
        .when(F.col("missing") > 0, "MISSING")
        .when(F.col("unlisted") > 0, "ADDED")
        .otherwise("INTACT")
    )
    key = F.col("name.value").alias(spec.key)
    return key_counts.select(
        key, status.alias("status"), "intact", "unlisted", "missing", "forged"
    )
