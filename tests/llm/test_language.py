"""Tests for BiGRU gradients and language identification on held-out texts."""

from itertools import batched

import numpy as np
import pyarrow as pa
import pytest

from addrecon.llm import language, queries
from addrecon.llm.arrays import TextArray
from addrecon.llm.characters import has_letter
from addrecon.llm.gru import PAD, BiGRU
from addrecon.llm.language import fit_language_model, identify_languages
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# Two synthetic languages that share an alphabet and differ only in letter order.
SYLLABLES = {"up": ("abc", "def", "ghi"), "down": ("cba", "fed", "ihg")}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, generate_text(n, 40, SYLLABLES["up"]), "up") for n in range(300)]
    rows += [(n, generate_text(n, 40, SYLLABLES["down"]), "down") for n in range(3)]
    rows += [(1, None, "none"), (2, "", "none"), (3, "unlabelled", None)]
    return fit_language_model(make_documents_df(spark, rows), examples=50, steps=60)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiGRU(3, 2, rng, np.float64)
    symbols = np.array([[1, 2], [2, 3], [1, PAD], [3, PAD]])
    labels = np.array([0, 1])

    def compute_loss():
        return -np.log(
            network.probabilities(symbols)[:, labels, [0, 1]][symbols != PAD]
        ).mean()

    for name, gradient in network.gradients(symbols, labels).items():
        weights = network.weights[name].reshape(-1)
        numerical_gradient = []
        for index, value in enumerate(weights.copy()):
            base_loss = compute_loss()
            weights[index] = value + 1e-7
            numerical_gradient.append((compute_loss() - base_loss) / 1e-7)
            weights[index] = value
        assert gradient.ravel() == pytest.approx(numerical_gradient, abs=1e-5), name


def test_output_uses_bidirectional_context_and_ignores_padding():
    network = BiGRU(4, 2, np.random.default_rng(0), np.float64)

    def score_second_symbol(*symbols):
        return network.probabilities(np.array(symbols)[:, None])[1, 0, 0]

    assert score_second_symbol(1, 2, 3) == pytest.approx(
        score_second_symbol(1, 2, 3, PAD, PAD), abs=1e-12
    )
    assert (
        len(
            {
                score_second_symbol(1, 2, 3),
                score_second_symbol(9, 2, 3),
                score_second_symbol(1, 2, 9),
            }
        )
        == 3
    )


def test_learns_rare_language_and_pools_scores_over_full_text(spark, model):
    up_text, down_text = (
        generate_text(999, 20_000, syllables) for syllables in SYLLABLES.values()
    )
    docs_df = make_documents_df(
        spark,
        list(
            enumerate(
                [
                    up_text[:40],
                    down_text[:40].upper(),
                    up_text[:30_000] + down_text[:90_000],
                ]
            )
        ),
    )
    predictions = identify_languages(docs_df, model).collect()
    assert model.languages == ["down", "up"]
    assert [row.lang_pred for row in predictions] == ["up", "down", "down"]
    assert predictions[2].score == pytest.approx(0.75, abs=0.03)


def test_scores_match_reference_forward_pass(spark, model):
    weights = model.network.weights
    text = generate_text(7, 60, SYLLABLES["up"] + SYLLABLES["down"]) + " É"

    def compute_logits(window, direction):
        state = np.zeros(language.HIDDEN_UNITS)
        for byte in window:
            input_proj = weights["inputs"][:, direction * (PAD + 1) + byte]
            hidden_proj = state @ weights["recurrent"][:, direction]
            update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield weights["output"][direction] @ state

    probabilities = []
    for window in batched(text.lower().encode(), language.STRETCH):
        for forward, backward in zip(
            compute_logits(window, 0), list(compute_logits(window[::-1], 1))[::-1]
        ):
            exp_logits = np.exp(forward + backward + weights["bias"][:, 0])
            probabilities.append(exp_logits / exp_logits.sum())
    pooled = np.mean(probabilities, axis=0)
    prediction = identify_languages(
        make_documents_df(spark, [(1, text)]), model
    ).first()
    assert prediction.lang_pred == model.languages[pooled.argmax()]
    assert prediction.score == pytest.approx(pooled.max(), abs=1e-4)


def test_samples_training_windows_throughout_long_text(spark):
    text = "".join(letter * 100_000 for letter in "abcd")
    samples = language._sample_training_windows(
        make_documents_df(spark, [(1, text), (2, text)]), 10
    )
    assert {window[0] for window in samples["text"].to_pylist()} == set("abcd")


@pytest.mark.parametrize("size", [1, 5, 1000])
def test_has_letter_is_independent_of_window_size(size):
    texts = ["", "1 2 ½ 🙂" * 9, "🙂" * 30 + "漢", "é", "", "x" + "." * 50, "?"]
    actual = has_letter(TextArray.from_arrow(pa.array(texts)), size)
    assert actual.tolist() == [any(map(str.isalpha, text)) for text in texts]


def test_handles_edge_case_rows(spark, model):
    rows = [(9, "12 ?! ½ 🙂"), *make_edge_case_rows()]
    predictions = identify_languages(
        with_conflicting_columns(make_documents_df(spark, rows)), model
    ).collect()
    assert [(row.doc_id, row.text, row.result) for row in predictions] == [
        (*row, "mine") for row in rows
    ]
    assert [(row.lang_pred, row.score) for row in predictions[:4]] == [("und", 0)] * 4
    assert all(
        row.lang_pred in SYLLABLES and 0.5 <= row.score <= 1 for row in predictions[4:]
    )


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = make_documents_df(spark, [(1, "some text", None)])
    assert identify_languages(docs_df, fit_language_model(docs_df)).first()[-2:] == (
        "und",
        0,
    )


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    predictions_df = (
        queries.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    assert predictions_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
