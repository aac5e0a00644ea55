"""Tests for the output of each pipeline stage and for queries on empty tables."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from addrecon.llm import queries, settings
from addrecon.llm.mixing import plan_mix
from addrecon.llm.runtime import stage
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_toxicity import labels, generate_toxic_text

EXPECTED_SCHEMAS = {
    queries.bpe_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.nearest_embeddings: "query_id:bigint,rank:int,vec_id:bigint,score:double,recall:double",
    queries.token_file_index: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.source_mix: (
        "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint,source:string"
    ),
    queries.near_duplicate_documents: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.near_duplicate_embeddings: (
        "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean"
    ),
    queries.page_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.repeated_passages: (
        "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string,"
        "n_passages:bigint,n_passage_bytes:bigint,has_repeated_passage:boolean"
    ),
    queries.document_shards: (
        "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,"
        "grown_shard:int,source:string"
    ),
    corpus_pipeline.run: (
        "doc_id:bigint,lang:string,source:string,n_tokens:bigint,token_ids:array<int>,"
        "round_trips:boolean,position:bigint"
    ),
}


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_expected_schema_and_no_rows(
    spark, sample_dir, tmp_path, query
):
    for table_name in ("documents", "labels", "embeddings", "pages"):
        empty_table = pq.read_schema(f"{sample_dir}/{table_name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{table_name}.parquet")
    result_df = query(spark, str(tmp_path))
    assert result_df.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[query]}>"
    assert result_df.collect() == []


def test_removes_toxic_and_duplicate_content_and_keeps_clean_documents(spark, tmp_path):
    labelled_rows = [
        (n, generate_toxic_text(n) if n % 4 == 0 else generate_text(n, 80), "en", None)
        for n in range(100, 300)
    ]
    long_text = generate_text(50, 3000)
    passage = generate_text(51, 90)
    injected_rows = [
        (20, long_text),
        (21, long_text.replace("a", "A")),
        (22, f"{long_text} more"),
        (23, generate_toxic_text(23)),
    ]
    injected_rows += [
        (24, f"{generate_text(52, 200)}<{passage}>"),
        (25, f"[{passage}]{generate_text(53, 200)}"),
    ]
    injected_rows += [(26, generate_text(54, 80), "en", "a rare source")]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, labelled_rows + injected_rows + make_edge_case_rows())
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = labels(spark, [(row[0], int(row[0] % 4 == 0)) for row in labelled_rows])
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    stage_dfs = [docs_df]
    for name, transform in corpus_pipeline.STAGES:
        stage_dfs.append(stage(transform(spark, stage_dfs[-1], str(tmp_path)), name))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    stage_rows = [df.collect() for df in stage_dfs]
    original, non_toxic, deduplicated, trimmed, mixed, encoded = (
        Counter(row.doc_id for row in rows) for rows in stage_rows
    )

    assert original - non_toxic == Counter([23, *range(100, 300, 4)])
    assert non_toxic - deduplicated == Counter([21, 22, 2, 3, 4])
    assert deduplicated - trimmed == Counter([7])
    changed = {
        (row.doc_id, row.text, row.n_chars)
        for row in set(stage_rows[3]) - set(stage_rows[2])
    }
    expected_texts = [
        (24, f"{generate_text(52, 200)}<>"),
        (25, f"[]{generate_text(53, 200)}"),
    ]
    assert changed == {(doc_id, text, len(text)) for doc_id, text in expected_texts}
    assert set(stage_rows[4]) <= set(stage_rows[3]) and mixed[26] == 3 and mixed[1] == 0
    assert encoded == mixed and all(row.round_trips for row in stage_rows[5])
    plan = plan_mix(stage_dfs[3], settings.MIX_CONFIG).collect()
    planned_order = sorted(
        (start, row.doc_id) for row in plan for start in row.positions
    )
    actual_order = sorted((row.position, row.doc_id) for row in stage_rows[5])
    assert actual_order == list(enumerate(doc_id for _, doc_id in planned_order))


def test_removes_repeated_passages_of_at_least_51_words_or_400_bytes(spark):
    def make_short_words(start, count):
        return " ".join(map(str, range(start, start + count)))

    at_threshold = [
        make_short_words(100, 51),
        make_short_words(200, 100).replace(" ", "-") + "!",
    ]
    below_threshold = [
        make_short_words(400, 50),
        make_short_words(500, 100).replace(" ", "-"),
    ]
    rows, expected = [], {}
    for passage in at_threshold + below_threshold:
        for opening, closing in ("<>", "[]"):
            prefix = generate_text(len(rows), 60) + opening
            suffix = closing + generate_text(100 + len(rows), 60)
            expected[len(rows)] = (
                prefix + ("" if passage in at_threshold else passage) + suffix
            )
            rows.append((len(rows), prefix + passage + suffix))
    result_df = corpus_pipeline.without_repeated_passages(
        spark, make_documents_df(spark, rows), ""
    )
    assert {row.doc_id: row.text for row in result_df.collect()} == expected


def test_runs_end_to_end_on_sample_data(spark, sample_dir):
    result_df = corpus_pipeline.run(spark, sample_dir)
    document_count, all_round_trip = result_df.selectExpr(
        "count(DISTINCT doc_id)", "every(round_trips)"
    ).first()
    assert 500 < document_count < 900 and all_round_trip
