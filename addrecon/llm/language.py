"""Language identification with a byte-level recurrent network.

The network (``gru``) predicts language probabilities for every byte, and these are mean-pooled over
the document. Each text is split into consecutive windows, each starting from a fresh hidden state,
so one very long text fills a batch as efficiently as many short ones.

The network is trained on the driver, on a bounded sample. Inference is map-only, with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from addrecon.llm.arrays import TextArray, owners, ranges, to_struct_array
from addrecon.llm.characters import has_letter, to_lowercase
from addrecon.llm.gru import PAD, BiGRU
from addrecon.llm.runtime import map_texts, to_valid_utf8, with_struct_fields
from addrecon.llm.training import Adam, deterministic_rand

#: Label for a text whose language cannot be determined.
UNDETERMINED = "und"

#: Maximum number of training documents, and the number of windows sampled from each.
MAX_TRAINING_EXAMPLES = 4000
SAMPLES_PER_TEXT = 16

#: Maximum distinct labels. A column with more is unlikely to hold languages and is rejected.
MAX_LANGUAGES = 1000

HIDDEN_UNITS = 16

#: Window size in bytes and batch size in windows, for inference and for training.
STRETCH, BATCH = 256, 576
TRAINING_STRETCH, TRAINING_BATCH = 64, 48


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: the network and the language name for each of its labels."""

    network: BiGRU
    languages: list[str]

    def identify(self, texts: TextArray) -> pa.Array:
        """Return the most likely language of each text and its mean-pooled probability."""
        texts = to_lowercase(texts)
        window_counts = -(-texts.lengths // STRETCH)
        text_indices = owners(window_counts)
        starts = texts.offsets[text_indices] + STRETCH * ranges(
            np.zeros_like(window_counts), window_counts
        )
        pooled = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_indices), BATCH):
            batch = slice(batch_start, batch_start + BATCH)
            symbols = _to_padded_sequences(
                texts, text_indices[batch], starts[batch], STRETCH
            )
            byte_probs = self.network.probabilities(symbols) * (symbols != PAD)[:, None]
            np.add.at(pooled, text_indices[batch], byte_probs.sum(axis=0).T)

        top_languages = np.array(self.languages)[pooled.argmax(axis=1)]
        predictions = np.where(has_letter(texts), top_languages, UNDETERMINED)
        scores = pooled.max(axis=1) / np.maximum(pooled.sum(axis=1), 1)
        return to_struct_array(
            lang_pred=predictions,
            score=np.where(predictions == UNDETERMINED, 0, scores),
        )


def fit_language_model(
    docs: DataFrame,
    examples: int = MAX_TRAINING_EXAMPLES,
    steps: int = 400,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on at most ``examples`` class-balanced rows.

    Training windows are sampled on the executors, from anywhere in the full text of those rows.
    Rows with a null language or a null or empty text are ignored. If no rows remain, the model
    always predicts ``UNDETERMINED``.
    """
    windows = _sample_training_windows(docs, examples)
    rng = np.random.default_rng(seed)
    if not len(windows):
        return LanguageModel(BiGRU(HIDDEN_UNITS, 1, rng), [UNDETERMINED])
    texts = to_lowercase(TextArray.from_arrow(windows["text"].combine_chunks()))
    languages, labels, counts = np.unique(
        windows["lang"], return_inverse=True, return_counts=True
    )
    network = BiGRU(HIDDEN_UNITS, len(languages), rng)
    optimiser = Adam(network.weights, rate=0.04, steps=steps)
    for _ in range(steps):
        text_indices = rng.choice(
            len(texts), TRAINING_BATCH, p=1 / (counts[labels] * len(languages))
        )
        crop_offsets = rng.integers(
            np.maximum(texts.lengths[text_indices] - TRAINING_STRETCH, 0) + 1
        )
        symbols = _to_padded_sequences(
            texts,
            text_indices,
            texts.offsets[text_indices] + crop_offsets,
            TRAINING_STRETCH,
        )
        optimiser.step(network.gradients(symbols, labels[text_indices]))
    return LanguageModel(network, languages.tolist())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` in [0, 1], computed only from the full ``text``.

    A text that is null or has no letters is ``UNDETERMINED`` with score 0. Ties are broken
    alphabetically by language. All rows and columns are preserved, except that existing
    ``lang_pred`` and ``score`` columns are overwritten.
    """
    return with_struct_fields(
        docs,
        map_texts(model.identify, "lang_pred string, score double", to_valid_utf8()),
    )


def _sample_training_windows(docs: DataFrame, limit: int) -> pa.Table:
    labelled_df = docs.filter("lang IS NOT NULL").select("doc_id", "lang", "text")
    counts = dict(labelled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
    if not counts:
        return pa.table({})
    # A uniform random value times the language's row count approximates the rank within it.
    lang_count = F.map_from_arrays(F.lit(list(counts)), F.lit(list(counts.values())))[
        F.col("lang")
    ]
    start_expr = f"pmod(xxhash64(rank, n), greatest(length(text) - {TRAINING_STRETCH} + 1, 1)) + 1"
    window_expr = (
        f"make_valid_utf8(substring(text, int({start_expr}), {TRAINING_STRETCH}))"
    )
    return (
        labelled_df.filter("text <> ''")
        .withColumn("rank", deterministic_rand("doc_id", "text") * lang_count)
        .filter(F.col("rank") < max(limit / len(counts), 20))
        .selectExpr(
            "rank",
            "lang",
            f"transform(sequence(1, {SAMPLES_PER_TEXT}), n -> {window_expr}) AS stretches",
        )
        .orderBy("rank", "lang")
        .limit(limit)
        .selectExpr("lang", "explode(stretches) AS text")
        .toArrow()
    )


def _to_padded_sequences(
    texts: TextArray, text_indices: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return ``length`` bytes from each start as (position, sequence), padded past the text's end."""
    positions = starts + np.arange(length)[:, None]
    byte_values = texts.data.take(positions, mode="clip").astype(np.int64)
    return np.where(positions < texts.offsets[text_indices + 1], byte_values, PAD)
