"""Shards are balanced, preserve the corpus's source distribution, and use no Python UDFs."""

import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from addrecon.llm import queries
from addrecon.llm.prefix_sums import with_group_prefix_sums
from addrecon.llm.sharding import ShardingConfig, plan_shards, write_shards
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def make_corpus(spark, source_counts):
    sources = [source for source, count in source_counts.items() for _ in range(count)]
    rows = [
        (n, generate_text(n, 1 + n * n % 40), "en", source)
        for n, source in enumerate(sources)
    ]
    return make_documents_df(spark, rows)


def collect_ordered_rows(plan_df):
    rows = sorted(plan_df.collect(), key=lambda row: (row.shard, row.slot))
    for shard, count in Counter(row.shard for row in rows).items():
        assert [row.slot for row in rows if row.shard == shard] == list(range(count))
    return rows


def test_prefix_sums_reset_per_group(spark, many_partitions):
    df = spark.range(600).selectExpr("id", "IF(id < 400, 0, id DIV 3) AS kind")
    sums_df = with_group_prefix_sums(df, "kind", ["id"], total="id").select(
        "id", "total"
    )
    group_starts = [0 if n < 400 else max(400, n - n % 3) for n in range(600)]
    assert sorted(sums_df.collect()) == [
        (n, sum(range(group_starts[n], n))) for n in range(600)
    ]


def test_order_matches_reference_sort_by_fractional_rank(spark, many_partitions):
    docs = make_corpus(spark, {"hot": 301, "b": 90, None: 7, "é": 2})
    shuffle_key = F.xxhash64(F.lit(3), "doc_id", F.crc32(F.col("text").cast("binary")))
    ids_by_source = defaultdict(list)
    for row in docs.orderBy(shuffle_key).collect():
        ids_by_source[row.source or ""].append(row.doc_id)
    expected = sorted(
        (Fraction(2 * rank + 1, 2 * len(doc_ids)), source, doc_id)
        for source, doc_ids in ids_by_source.items()
        for rank, doc_id in enumerate(doc_ids)
    )
    rows = collect_ordered_rows(
        plan_shards(docs.repartition(5), ShardingConfig(7, seed=3))
    )
    assert [row.doc_id for row in rows] == [doc_id for _, _, doc_id in expected]
    assert [row.shard for row in rows] == [
        position * 7 // 400 for position in range(400)
    ]


def test_small_sources_are_distributed_evenly_across_shards(spark, many_partitions):
    docs = make_corpus(spark, {"hot": 200, **{f"site {n}": 1 for n in range(400)}})
    rows = collect_ordered_rows(plan_shards(docs, ShardingConfig(8)))
    assert set(Counter((row.shard, row.source == "hot") for row in rows).values()) == {
        25,
        50,
    }


def test_shard_bytes_are_balanced_overall_and_per_source(spark, many_partitions):
    rows = collect_ordered_rows(
        plan_shards(
            make_corpus(spark, {"a": 500, "b": 150, "c": 60}),
            ShardingConfig(5, "bytes"),
        )
    )
    max_doc_size = max(row.size for row in rows)
    for sources, tolerance in (
        ("abc", max_doc_size),
        *((source, 3 * max_doc_size) for source in "abc"),
    ):
        source_rows = [row for row in rows if row.source in sources]
        sizes = [
            sum(row.size for row in source_rows if row.shard == shard)
            for shard in range(5)
        ]
        assert all(abs(size - sum(sizes) / 5) <= tolerance for size in sizes)


def test_write_preserves_edge_case_rows_and_columns_in_slot_order(
    spark, tmp_path, many_partitions
):
    docs = make_documents_df(
        spark, [*make_edge_case_rows(), (4, generate_text(2, 90), "fr")]
    )
    docs = with_conflicting_columns(docs).selectExpr(
        "*", "map(1, 2) AS stratum", "'old' AS shard"
    )
    write_shards(docs, str(tmp_path / "out"), ShardingConfig(5))
    written = []
    for shard in range(5):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["slot"] for row in rows] in ([0, 1], [0, 1, 2])
        written += [
            (row["doc_id"], row["text"], row["lang"], row["key"]) for row in rows
        ]
    assert Counter(written) == Counter(
        docs.select("doc_id", "text", "lang", "key").collect()
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([(1, None), (2, "")], [(0, 0, 1, 0), (4, 0, 1, 0)])],
)
def test_fewer_rows_than_shards(spark, rows, expected):
    plan_df = plan_shards(make_documents_df(spark, rows), ShardingConfig(8))
    assert (
        sorted(plan_df.select("shard", "slot", "size", "text_crc32").collect())
        == expected
    )


def test_query_preserves_source_distribution_without_python_udfs(
    spark, sample_dir, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    rows = collect_ordered_rows(queries.document_shards(spark, sample_dir))
    assert not any(
        operator in plan
        for plan in plans
        for operator in ("Python", "Arrow", "NestedLoop")
    )
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    assert sorted(row[:4] for row in rows) == sorted(
        (
            doc["doc_id"],
            len(doc["text"].encode()) + 1,
            zlib.crc32(doc["text"].encode()),
            "rows",
        )
        for doc in docs
    )
    shard_counts = Counter(row.shard for row in rows)
    assert (
        len(shard_counts) == 8
        and max(shard_counts.values()) - min(shard_counts.values()) <= 1
    )
    source_shard_counts = Counter((row.source, row.shard) for row in rows)
    for source, total in Counter(row.source for row in rows).items():
        assert all(
            abs(source_shard_counts[source, shard] - total / 8) < 2
            for shard in range(8)
        )
