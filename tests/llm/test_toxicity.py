"""The classifier detects toxic texts in held-out data. The insults used here are synthetic."""

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from addrecon.llm import queries, settings, toxicity
from addrecon.llm.arrays import TextArray
from addrecon.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ("grubnash", "zorkface", "blighx")


def generate_toxic_text(seed, num_words=80):
    words = generate_text(seed, num_words).split() + random.Random(seed).choices(
        INSULTS, k=3 + num_words // 50
    )
    random.Random(seed).shuffle(words)
    return " ".join(words)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_toxic_text(n) if n % 4 == 0 else generate_text(n, 80))
        for n in range(100, 400)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n, _ in rows]
    edge_case_labels = [(None, 1), (1, 0), (2, None), (100, 0), (101, 0), (9999, 1)]
    return fit_toxicity_model(
        make_documents_df(spark, rows + make_edge_case_rows()),
        labels(spark, label_rows + edge_case_labels),
    )


def test_drops_toxic_rows_and_keeps_edge_case_rows(spark, model):
    text_with_toxic_suffix = (
        f"{generate_text(30, 20_000)} {generate_toxic_text(31, 20_000)}"
    )
    rows = [
        *make_edge_case_rows(),
        (20, generate_toxic_text(20)),
        (21, generate_toxic_text(21).upper().replace(" ", "!! ")),
        (22, text_with_toxic_suffix),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    assert (
        drop_toxic(docs, model, settings.TOXICITY_THRESHOLD).collect()
        == docs.collect()[:-3]
    )


def test_score_is_independent_of_other_rows_in_batch(spark, model):
    texts = [
        None,
        "",
        generate_toxic_text(1),
        "zork",
        "face",
        generate_toxic_text(1),
        "ab",
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, list(enumerate(texts)), partitions=1)
    )
    scores = [row.score for row in score_toxicity(docs, model).collect()]
    repartitioned_rows = (
        score_toxicity(docs.repartition(7), model).orderBy("doc_id").collect()
    )
    assert scores == [row.score for row in repartitioned_rows]
    assert 0 <= scores[0] == scores[1] == min(scores) < scores[2] == scores[5] <= 1


def reference_ngram_frequencies(text):
    normalized = re.sub(r"[\W_]+", " ", f" {text.lower()} ")
    counts = Counter()
    for ngram in (
        normalized[i : i + n]
        for n in range(3, 7)
        for i in range(len(normalized) - n + 1)
    ):
        ngram_hash = 0
        for character in ngram:
            ngram_hash = (
                ((ngram_hash ^ ngram_hash >> 15) + ord(character)) * 0x9E3779B1 % 2**32
            )
        counts[ngram_hash >> 10] += 1
    return {
        bucket: math.tanh(500 * count / (len(normalized) + 800))
        for bucket, count in counts.items()
    }


def test_scores_match_reference_ngram_implementation(model):
    texts = [
        "",
        "a",
        generate_toxic_text(5).upper(),
        f"?{generate_toxic_text(6)} -- {generate_text(7, 300)}!",
        generate_toxic_text(8, 60_000),
    ]
    weights = dict(zip(model.grams, model.weights))
    weighted_sums = [
        sum(
            weights.get(bucket, 0) * value
            for bucket, value in reference_ngram_frequencies(text).items()
        )
        for text in texts
    ]
    scores = map(model.scores, TextArray.from_arrow(pa.array(texts)).groups())
    expected = 1 / (1 + np.exp(-model.bias - np.array(weighted_sums)))
    assert np.concatenate(list(scores)) == pytest.approx(expected)


@pytest.mark.parametrize("size", [1, 2, 5, 64])
def test_ngram_counts_are_independent_of_chunk_size(size):
    text = TextArray.from_arrow(pa.array([f"  É🙂 ,, 日本語 İ {generate_text(1, 12)}"]))
    chunked_counts = toxicity._count_ngrams_chunked(text, None, size)
    assert all(map(np.array_equal, chunked_counts, toxicity._count_ngrams(text, None)))


def test_ngram_counting_has_bounded_memory_overhead_for_long_text():
    text = TextArray.from_arrow(pa.array([generate_text(1, 10_000) * 300]))
    tracemalloc.start()
    toxicity._compute_ngram_frequencies(text)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(text.data) > 18e6 and peak < len(text.data) + 100e6


@pytest.mark.parametrize(
    "marks, score", [([], 0), ([(1, 0)], 0), ([(1, 1), (2, 1)], 1)]
)
def test_empty_or_single_class_labels_give_constant_score(spark, marks, score):
    docs = make_documents_df(
        spark, [(1, generate_toxic_text(1)), (2, generate_text(2, 50))]
    )
    scored_rows = score_toxicity(
        docs, fit_toxicity_model(docs, labels(spark, marks))
    ).collect()
    assert [row.score for row in scored_rows] == pytest.approx([score] * 2, abs=0.001)


def test_query_meets_precision_and_recall_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flipped_label = labels_df.toxic.bitwiseXOR(settings.is_held_out().cast("int"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    scores_df = queries.toxicity_scores(spark, sample_dir)
    assert (
        queries.toxicity_scores(spark, str(tmp_path)).collect() == scores_df.collect()
    )
    held_out = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    true_positives = sum(row.toxic and row.predicted for row in held_out)
    assert true_positives >= 0.75 * sum(row.toxic for row in held_out)
    assert true_positives >= 0.9 * sum(row.predicted for row in held_out)
