"""Tests for repeated span detection against a brute-force sliding window count."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from addrecon.llm import queries, repeats, suffix_sort
from addrecon.llm.anchors import AnchorSegmenter
from addrecon.llm.repeats import remove_repeats, find_repeated_spans
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def reference_repeated_spans(texts, window):
    """Yield each text's repeated spans and the bytes that remain after removing them."""
    texts = [(text or "").encode() for text in texts]
    hashes_by_text = [
        [hash(text[i : i + window]) for i in range(len(text) - window + 1)]
        for text in texts
    ]
    counts = Counter(window_hash for hashes in hashes_by_text for window_hash in hashes)
    for text, hashes in zip(texts, hashes_by_text):
        spans = []
        for start in (
            i for i, window_hash in enumerate(hashes) if counts[window_hash] > 1
        ):
            span_start = spans.pop()[0] if spans and start <= spans[-1][1] else start
            spans.append((span_start, start + window))
        boundaries = [0, *(offset for span in spans for offset in span), len(text)]
        yield tuple(spans), b"".join(
            text[a:b] for a, b in zip(boundaries[::2], boundaries[1::2])
        )


def assert_spans_match_reference(spark, rows, window, **options):
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    actual = find_repeated_spans(docs_df, window, **options).collect()
    expected = zip(rows, reference_repeated_spans([text for _, text in rows], window))
    assert Counter(
        (row.doc_id, tuple(row.spans), bytes(row.kept)) for row in actual
    ) == Counter((row[0], *result) for row, result in expected)


def generate_suffixes():
    rng = np.random.default_rng(0)
    data = rng.integers(0, 2, 600, dtype=np.uint8)
    starts = rng.integers(0, 500, 400)
    lengths = rng.integers(0, 100, 400)
    return suffix_sort.Suffixes(data, starts, lengths, np.sort(rng.geometric(0.3, 400)))


def assert_sorted(suffixes):
    texts = [
        suffixes.data[a : a + n].tobytes()
        for a, n in zip(suffixes.starts, suffixes.lengths)
    ]
    order, lcp_lengths = suffixes.sort()
    actual = [(suffixes.buckets[i], texts[i]) for i in order]
    assert actual == sorted(zip(suffixes.buckets, texts))
    for (bucket, a), (next_bucket, b), lcp_length in zip(
        actual, actual[1:], lcp_lengths[1:]
    ):
        assert lcp_length == (
            len(os.path.commonprefix([a, b])) if bucket == next_bucket else 0
        )


def test_suffix_arrays_and_common_prefixes():
    assert_sorted(generate_suffixes())


def test_retries_sort_on_hash_collision(monkeypatch):
    seeds = []

    class InitiallyCollidingHash(suffix_sort.PolynomialHash):
        def __init__(self, size, seed):
            super().__init__(size, seed)
            seeds.append(seed)

        def between(self, starts, ends):
            return super().between(starts, ends) >> np.uint64(
                61 if len(seeds) < 3 else 0
            )

    monkeypatch.setattr(suffix_sort, "PolynomialHash", InitiallyCollidingHash)
    assert_sorted(generate_suffixes())
    assert seeds == [0, 1, 2]


@pytest.mark.parametrize(
    "window, bucket_size", [(1, 1000), (13, 1000), (13, 2), (40, 3)]
)
def test_spans_match_reference_on_small_alphabet(spark, window, bucket_size):
    rng = random.Random(window)
    base_text = "".join(rng.choices("aé", k=300))
    texts = []
    for _ in range(60):
        starts = [rng.randrange(300) for _ in range(rng.randrange(4))]
        noise = "".join(rng.choices("aé", k=rng.randrange(30)))
        excerpts = noise.join(
            base_text[start : start + rng.randrange(50)] for start in starts
        )
        texts.append(excerpts + "ab" * rng.randrange(25))
    assert_spans_match_reference(
        spark, list(enumerate(texts)), window, bucket_size=bucket_size
    )


def test_handles_edge_case_rows_and_window_boundaries(spark, many_partitions):
    shared_text = generate_text(20, 300, "abcdefg")
    rows = [
        *make_edge_case_rows(),
        (10, f"<{shared_text[:400]}>"),
        (11, f"[{shared_text[:400]}]"),
        (12, f"<{shared_text[500:899]}>"),
        (13, f"[{shared_text[500:899]}]"),
        (14, "z" * 400),
        (15, "y" * 401),
        (16, generate_text(4, 60_000)[60_000:140_000]),
    ]
    assert_spans_match_reference(spark, rows, 400)


def test_passage_in_every_document_does_not_skew_buckets(spark):
    passage = generate_text(0, 100)
    rows = [
        (n, f"{generate_text(n, 70)}{n:03d}{passage}{n:03d}{generate_text(-n, 70)}")
        for n in range(1, 200)
    ]

    def get_max_bucket_size(limit):
        segments_df = repeats._find_candidate_segments(
            make_documents_df(spark, rows), AnchorSegmenter(400), limit
        )
        sizes_df = segments_df.groupBy("bucket").agg(
            F.count_distinct("name").alias("n")
        )
        return sizes_df.agg(F.max("n")).first()[0]

    assert get_max_bucket_size(1000) > 100
    assert get_max_bucket_size(10) <= 10
    assert_spans_match_reference(spark, rows, 400, bucket_size=10)


def test_removal_respects_character_boundaries_and_preserves_other_columns(spark):
    # In UTF-8, "é" and "è" share their first byte, and "é" and "ĩ" share their last.
    rows = [
        (1, "aé-shared-éb"),
        (2, "cĩ-shared-èd"),
        (3, "-shared-"),
        (4, None),
        (5, ""),
        (6, "clean text"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    result_df = remove_repeats(docs_df, window=8)
    assert result_df.columns == docs_df.columns
    assert sorted(result_df.select("doc_id", "text", "spans").collect()) == [
        (1, "ab", "mine"),
        (2, "cd", "mine"),
        (4, None, "mine"),
        (5, "", "mine"),
        (6, "clean text", "mine"),
    ]


def test_query_matches_brute_force_and_search_shuffles_texts_once(spark, sample_dir):
    docs = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .orderBy("doc_id")
        .collect()
    )
    texts, expected = [doc.text for doc in docs], []
    reference_results = (
        reference_repeated_spans(texts, window) for window in (400, 200)
    )
    for doc, (spans, remaining_bytes), (small_window_spans, _) in zip(
        docs, *reference_results
    ):
        text = doc.text.encode()
        removal_stats = (
            len(text),
            len(text) - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        passage_sizes = [
            b - a
            for a, b in small_window_spans
            if b - a >= 400 or len(text[a:b].split()) > 50
        ]
        expected.append(
            (
                doc.doc_id,
                *removal_stats,
                len(passage_sizes),
                sum(passage_sizes),
                bool(passage_sizes),
            )
        )
    assert any(row[-1] and not row[2] for row in expected)
    result_df = queries.repeated_passages(spark, sample_dir)
    assert sorted(result_df.collect()) == expected
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan parquet [doc_id") == 1
