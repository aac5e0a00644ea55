"""Tests that mixing meets per-source targets, interleaves fairly and uses no Python UDFs."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from addrecon.llm import queries, settings
from addrecon.llm.mixing import MixConfig, mix_sources, plan_mix
from addrecon.llm.prefix_sums import with_prefix_sums, with_stored_positions
from addrecon.llm.runtime import row_key
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def make_corpus(spark, source_counts, num_partitions=3):
    """Create a DataFrame with the given number of ten-word documents per source."""
    sources = [source for source, count in source_counts.items() for _ in range(count)]
    rows = [
        (doc_id, generate_text(doc_id, 10), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    return make_documents_df(spark, rows, num_partitions)


def sum_sampled_by_source(plan):
    totals = Counter()
    for row in plan:
        totals[row.source] += row.size * len(row.positions)
    return totals


@pytest.mark.parametrize("is_stored", [True, False])
def test_positions_follow_write_order(spark, tmp_path, is_stored):
    df = spark.range(0, 60, 1, 5).selectExpr(
        "id",
        "repeat(md5(string(id)), int(id)) AS file",
        "7 AS start",
        "'mine' AS position",
    )
    if is_stored:
        df.write.option("maxRecordsPerFile", 5).parquet(str(tmp_path / "rows"))
        df = spark.read.parquet(str(tmp_path / "rows"))
        assert [row.id for row in df.collect()] != list(range(60))
    numbered_df = with_stored_positions(df)
    assert numbered_df.columns == df.columns
    assert sorted(numbered_df.drop("file").collect()) == [(n, 7, n) for n in range(60)]


def test_prefix_sums_accumulate_across_partitions(spark, many_partitions):
    sums_df = with_prefix_sums(
        spark.range(500), [F.desc("id")], total="id", rank=F.lit(1)
    )
    assert sorted(sums_df.collect()) == [
        (n, sum(range(n + 1, 500)), 499 - n) for n in range(500)
    ]


def test_redistributes_excess_budget_from_capped_sources(spark, many_partitions):
    # In code point order the source weights are 1, 2, 3 and 1. "é" is capped first, then "a".
    plan = plan_mix(
        make_corpus(spark, {"Z": 150, "a": 30, "é": 2, None: 58}), settings.MIX_CONFIG
    ).collect()
    targets = {"Z": 720, "a": 900, "é": 60, None: 720}
    assert {row.source: row.target for row in plan} == targets
    assert sum_sampled_by_source(plan) == targets
    copy_counts = {
        source: {len(row.positions) for row in plan if row.source == source}
        for source in targets
    }
    assert copy_counts == {"Z": {0, 1}, "a": {3}, "é": {3}, None: {1, 2}}
    order = sorted(
        (position, row.source or "") for row in plan for position in row.positions
    )
    assert [position for position, _ in order] == list(range(0, 2400, 10))
    assert Counter(source for _, source in order[:120]) == {
        "Z": 36,
        "a": 45,
        "é": 3,
        "": 36,
    }


def test_row_order_matches_reference_weighted_fair_queue(spark, many_partitions):
    rows = [
        (n, generate_text(n, 1 + n * n % 23), "en", "aab"[n % 3]) for n in range(90)
    ]
    docs_df = make_documents_df(spark, rows)
    shuffled = docs_df.orderBy(
        F.xxhash64(row_key(), F.lit(settings.MIX_CONFIG.seed))
    ).collect()
    sizes = {row.doc_id: len(row.text.split()) for row in shuffled}
    entries = []
    remaining_budget = sum(sizes.values())
    for source, weight in (("a", 1), ("b", 2)):
        queue = [
            row.doc_id for row in shuffled if row.source == source
        ] * settings.MIX_CONFIG.epochs
        cumulative_words = accumulate(map(sizes.get, queue))
        entries += [
            (words / weight, source, doc_id)
            for words, doc_id in zip(cumulative_words, queue)
        ]
    expected = []
    for _, _, doc_id in sorted(entries):
        if sizes[doc_id] / 2 <= remaining_budget:
            expected.append(doc_id)
        remaining_budget -= sizes[doc_id]
    assert [
        row.doc_id for row in mix_sources(docs_df, settings.MIX_CONFIG).collect()
    ] == expected


def test_plan_is_deterministic_regardless_of_partitioning(spark, configure):
    source_counts = {"a": 50, "b": 20}
    baseline = plan_mix(
        make_corpus(spark, source_counts, 1), settings.MIX_CONFIG
    ).collect()
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert sorted(
        plan_mix(
            make_corpus(spark, source_counts).repartition(5), settings.MIX_CONFIG
        ).collect()
    ) == sorted(baseline)


def test_supports_weights_by_source_name_and_reduced_budget(spark):
    config = MixConfig(
        lambda name, _: F.when(name == "a", 3).when(name == "b", 1), share=0.4, epochs=1
    )
    docs_df = with_conflicting_columns(make_corpus(spark, {"a": 40, "b": 40, "c": 20}))
    mixed_df = mix_sources(docs_df, config)
    assert mixed_df.columns == docs_df.columns
    assert Counter((row.source, row.copies) for row in mixed_df.collect()) == {
        ("a", "mine"): 30,
        ("b", "mine"): 10,
    }


def test_single_source_samples_each_non_empty_edge_case_row_once(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    plan = plan_mix(docs_df, settings.MIX_CONFIG).collect()
    assert sorted(row.size for row in plan) == [
        0,
        0,
        0,
        1,
        1,
        4,
        90,
        90,
        90,
        90,
        60_000,
    ]
    assert all(len(row.positions) == (row.size > 0) for row in plan)
    mixed_rows = (
        mix_sources(docs_df, settings.MIX_CONFIG).select("doc_id", "text").collect()
    )
    assert Counter(mixed_rows) == Counter(make_edge_case_rows()[3:])


def test_query_approximates_targets_without_python_udfs(spark, sample_dir):
    result_df = queries.source_mix(spark, sample_dir)
    rows = result_df.collect()
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        assert all(row.taken <= 3 * row.size for row in source_rows)
