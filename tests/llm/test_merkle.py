"""Tests that the manifest matches a reference Merkle tree and its proofs detect modified rows."""

from collections import Counter
from dataclasses import replace

import pytest

from addrecon.llm.merkle import build_manifest
from addrecon.llm.settings import MANIFEST_SPEC
from tests.compare import get_physical_plan
from tests.llm.brute_force import digest, build_merkle_entries
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


@pytest.mark.parametrize("arity", [2, 3])
def test_entries_match_reference_tree(spark, many_partitions, arity):
    # The emoji sorts last in UTF-8 byte order, but not in UTF-16 code unit order.
    lang_counts = {"en": 26, None: 4, "": 1, "de": 2, "～": 3, "🙂": 9}
    langs = [lang for lang, count in lang_counts.items() for _ in range(count)]
    rows = [(100 - n, generate_text(n, 5), lang, None) for n, lang in enumerate(langs)]
    docs_df = make_documents_df(spark, rows + make_edge_case_rows())
    conflicting_df = with_conflicting_columns(docs_df).selectExpr(
        "*", "1 AS tree", "2 AS name", "3 AS index"
    )
    manifest = build_manifest(conflicting_df, replace(MANIFEST_SPEC, arity=arity))
    expected = build_merkle_entries(docs_df.collect(), arity)
    assert Counter(
        (*row[:4], *row.proof) for row in manifest.entries().collect()
    ) == Counter(
        (*entry, *(f"{left}*{right}" for left, right in path))
        for *entry, path in expected
    )
    assert {row.lang for row in manifest.subroots().collect()} == set(lang_counts)
    assert [row.verified for row in manifest.verify(conflicting_df).collect()] == [
        True
    ] * len(expected)


def test_only_modified_rows_fail_verification(spark):
    original_rows = [
        (1, "a"),
        (2, None),
        (3, "c", "en", "xweb"),
        (4, "d"),
        (5, "e", "fr"),
        (5, "f", "fr"),
    ]
    manifest = build_manifest(make_documents_df(spark, original_rows), MANIFEST_SPEC)
    cases = {
        (1, "a"): True,
        (5, "f", "fr"): True,
        (2, ""): False,
        (3, "c", "ben", "xwe"): False,
        (4, "d", "fr"): False,
        (9, "a"): False,
    }
    results_by_id = {
        row.doc_id: row
        for row in manifest.verify(make_documents_df(spark, cases)).collect()
    }
    assert {doc: results_by_id[doc[0]].verified for doc in cases} == cases
    assert results_by_id[9].folded_root is None
    assert results_by_id[2].folded_root not in (None, manifest.root)


def test_single_leaf_is_the_root(spark):
    (entry,) = (
        build_manifest(make_documents_df(spark, [(7, "né")]), MANIFEST_SPEC)
        .entries()
        .collect()
    )
    assert entry == (7, *[digest("1:7", "3:web", "2:en", "1:2", "3:né")] * 3, [])


def test_empty_manifest_has_a_root_and_rejects_rows(spark):
    manifest = build_manifest(make_documents_df(spark, []), MANIFEST_SPEC)
    assert (manifest.root, manifest.entries().count()) == (digest(), 0)
    assert not manifest.verify(make_documents_df(spark, [(1, "a")])).first().verified


def test_joins_per_plan_do_not_grow_with_tree_height(spark, plans):
    def get_max_join_count(num_leaves):
        plans.clear()
        docs_df = make_documents_df(
            spark, [(doc_id, "a") for doc_id in range(num_leaves)]
        )
        result_df = build_manifest(docs_df, MANIFEST_SPEC).verify(docs_df)
        plans.append(get_physical_plan(result_df))
        assert [row.verified for row in result_df.collect()] == [True] * num_leaves
        return max(plan.count("SortMergeJoin") for plan in plans)

    assert get_max_join_count(128) == get_max_join_count(8)
