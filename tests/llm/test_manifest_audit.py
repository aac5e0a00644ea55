"""Tests for auditing rows against a stored manifest and root hash, using synthetic forgeries."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from addrecon.llm.manifest_audit import audit_against_manifest, verify_proof
from addrecon.llm.merkle import build_manifest
from addrecon.llm.runtime import stage
from addrecon.llm.settings import MANIFEST_SPEC
from tests.llm.brute_force import digest
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)

MANIFEST_CONFIG = replace(MANIFEST_SPEC, arity=4)


@pytest.fixture(scope="module")
def published(spark):
    manifest = build_manifest(
        make_documents_df(spark, make_edge_case_rows()), MANIFEST_CONFIG
    )
    return stage(manifest.entries(), "entries"), manifest.root


def run_audit(spark, rows, entries_df, root):
    docs_df = with_conflicting_columns(make_documents_df(spark, rows)).selectExpr(
        "*", "1 AS leaf", "2 AS name"
    )
    return {
        row.doc_id: row[1:]
        for row in audit_against_manifest(
            docs_df, entries_df, MANIFEST_CONFIG, root
        ).collect()
    }


def test_classifies_changed_missing_and_added_rows(spark, published):
    rows = [row for row in make_edge_case_rows() if row[0] not in (1, 6)] + [
        (1, ""),
        (9, "new"),
        (-5, "One"),
    ]
    assert run_audit(spark, rows, *published) == {
        **dict.fromkeys((2, 3, 7, 8, None), ("INTACT", 1, 0, 0, 0)),
        4: ("INTACT", 3, 0, 0, 0),
        1: ("CHANGED", 0, 1, 1, 0),
        6: ("MISSING", 0, 0, 1, 0),
        9: ("ADDED", 0, 1, 0, 0),
        -5: ("ADDED", 1, 1, 0, 0),
    }


def test_flags_entry_altered_to_match_its_row_as_forged(spark, published):
    entries_df, root = published
    leaf = F.lit(digest("1:2", "3:web", "2:en", "1:1", "1:x"))
    forged_df = entries_df.filter("doc_id = 2").withColumn("leaf", leaf)
    assert run_audit(spark, [(2, "x")], forged_df, root) == {2: ("FORGED", 0, 1, 0, 1)}
    assert run_audit(spark, [], entries_df.limit(0), root) == {}


def test_rejects_proof_step_that_omits_the_leaf(spark):
    left, right, other = map(digest, "abc")
    cases = [
        (left, [f"*{right}"], True),
        (right, [f"{left}*"], True),
        (other, [f"*{right}"], False),
        (other, [left + right], False),
        (left[32:] + right[:32], [f"{left[:32]}*{right[32:]}"], False),
        (left, [None], False),
        (left, None, False),
        (None, [], False),
    ]
    proofs_df = spark.createDataFrame(
        cases, "leaf string, proof array<string>, holds boolean"
    )
    result_df = proofs_df.withColumn(
        "holds", verify_proof(proofs_df.leaf, proofs_df.proof, digest(left, right))
    )
    assert result_df.coalesce(1).collect() == cases
