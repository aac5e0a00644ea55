"""Toxicity scores from a linear classifier over character n-grams with naive Bayes scaling.

Each n-gram's frequency is multiplied by its log-count ratio between toxic and clean texts, and a
logistic regression is fitted on the products (Wang and Manning, "Baselines and bigrams", ACL 2012).
Weights are non-negative, so only evidence *for* toxicity is used. Scores are document-level:
frequencies are normalized by length, so a few insults in a long, clean text score low.

N-grams in the training examples are counted on the executors. The regression is fitted on the
driver using only the selected features. Scoring is map-only and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from addrecon.llm.arrays import (
    GROUP_BYTES,
    SPACE,
    TextArray,
    from_lists,
    lengths_to_offsets,
    owners,
    to_list_array,
    to_struct_array,
)
from addrecon.llm.characters import letters_and_numbers, to_lowercase
from addrecon.llm.runtime import (
    unique_column_name,
    map_texts,
    configure_session,
    stage,
    to_valid_utf8,
)
from addrecon.llm.training import Adam, deterministic_rand, sample, sigmoid

#: N-gram lengths, in characters.
NGRAM_ORDERS = range(3, 7)

#: Width of an n-gram hash, in bits.
HASH_BITS = 22

#: Maximum number of labelled documents per class used for training.
EXAMPLES_PER_CLASS = 6000

#: Feature selection limits: the maximum number of n-grams, and the log-count ratio each must exceed.
MAX_FEATURES = 8192
MIN_LOG_COUNT_RATIO = 1.0

#: Frequencies are counts per ``FREQUENCY_SCALE_CHARS`` characters of the smoothed text length. They
#: are then saturated, so very short texts and heavily repeated words do not give extreme values.
FREQUENCY_SCALE_CHARS = 500
LENGTH_SMOOTHING_CHARS = 800

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TRAINING_STEPS = 300


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: n-gram hashes, weights pre-multiplied by log-count ratios, and a bias."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: TextArray) -> pa.Array:
        """Return the probability that each text is toxic, assuming equal class priors."""
        text_idx, feature_idx, values = _features(texts, self.grams)
        weighted_sums = np.bincount(
            text_idx, values * self.weights[feature_idx], len(texts)
        )
        return pa.array(sigmoid(weighted_sums + self.bias))


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, examples_per_class: int = EXAMPLES_PER_CLASS
) -> ToxicityModel:
    """Fit a classifier on the full text of the ``docs`` that ``labels`` marks as ``toxic`` 0 or 1.

    Labels with a null id or value are ignored. An id with both labels is treated as toxic, and an
    id with several texts uses the lexicographically smallest. With no toxic examples every score
    is near 0; with only toxic examples every score is near 1.
    """
    examples = _sample_training_examples(docs, labels, examples_per_class)
    grams, ratios = _compute_log_count_ratios(examples)
    features_col = map_texts(
        partial(_build_sparse_features, grams=grams),
        "array<struct<i: short, x: float>>",
        to_valid_utf8(),
    )
    table = (
        examples.select("doc_id", "toxic", features_col.alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    is_toxic = table["toxic"].to_numpy()
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(
            grams, np.zeros(len(grams)), 10.0 if is_toxic.any() else -10.0
        )
    entries, offsets = from_lists(table["features"].combine_chunks())
    text_idx = owners(np.diff(offsets))
    feature_idx = entries.field("i").to_numpy().astype(np.int64)
    values = entries.field("x").to_numpy() * ratios[feature_idx]

    weights, bias = np.zeros(len(grams)), np.zeros(1)
    optimizer = Adam(
        {"weights": weights, "bias": bias}, rate=0.1, steps=_TRAINING_STEPS
    )
    sample_weights = np.where(
        is_toxic, 0.5 / is_toxic.mean(), 0.5 / (1 - is_toxic.mean())
    )
    # L1 regularization keeps the model from overfitting to mislabelled examples.
    l1_penalty = len(is_toxic) / 3000
    for _ in range(_TRAINING_STEPS):
        weighted_sums = np.bincount(
            text_idx, values * weights[feature_idx], len(is_toxic)
        )
        error = (sigmoid(weighted_sums + bias) - is_toxic) * sample_weights
        gradient = (
            np.bincount(feature_idx, values * error[text_idx], len(grams))
            + weights / 4
            + l1_penalty
        )
        optimizer.step({"weights": gradient, "bias": error.sum()})
        np.maximum(weights, 0, out=weights)
    return ToxicityModel(
        grams[weights > 0], (weights * ratios)[weights > 0], float(bias[0])
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add a toxicity score from 0 to 1, computed only from the full ``text`` column.

    Null or empty text gets the model's minimum score. All rows and columns are preserved, except
    that an existing ``output_col`` column is overwritten.
    """
    return docs.withColumn(
        output_col, map_texts(model.scores, "double", to_valid_utf8())
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    score_col = unique_column_name(docs, "score")
    return (
        score_toxicity(docs, model, score_col)
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, examples_per_class: int
) -> DataFrame:
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    valid_labels = valid_labels.groupBy("doc_id").agg(F.expr("max(toxic) = 1 AS toxic"))
    class_counts = valid_labels.selectExpr(
        "count_if(toxic)", "count_if(NOT toxic)"
    ).first()
    toxic_df, clean_df = (
        sample(
            valid_labels.filter(F.col("toxic") == label),
            deterministic_rand("doc_id"),
            examples_per_class,
            count,
        )
        for label, count in zip((True, False), class_counts)
    )
    texts = docs.select("doc_id", "text").join(
        F.broadcast(toxic_df.union(clean_df)), "doc_id"
    )
    return stage(
        texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")), "examples"
    )


def _compute_log_count_ratios(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and log-count ratios of the n-grams most indicative of toxicity."""
    configure_session(examples.sparkSession)
    counts = examples.select("toxic", to_valid_utf8().alias("text")).mapInArrow(
        _aggregate_ngram_frequencies,
        "gram long, clean float, toxic float, toxic_texts float",
    )
    sum_exprs = [F.sum(name).alias(name) for name in counts.columns[1:]]
    counts = stage(counts.groupBy("gram").agg(*sum_exprs), "grams")
    toxic_share = counts.selectExpr(
        "try_divide(sum(toxic), sum(toxic + clean))"
    ).first()[0]
    if not toxic_share or toxic_share == 1:
        return np.empty(0, np.int64), np.empty(0)
    # Additive smoothing splits two pseudocounts by class share, so an unseen n-gram has a ratio of 0.
    ratio = F.log(
        (F.col("toxic") / toxic_share + 2) / (F.col("clean") / (1 - toxic_share) + 2)
    )
    top_ngrams = (
        counts.filter((F.col("toxic_texts") >= 2) & (ratio > MIN_LOG_COUNT_RATIO))
        .orderBy(F.desc(ratio * F.col("toxic")), "gram")
        .limit(MAX_FEATURES)
        .select("gram", ratio.alias("ratio"))
        .toArrow()
        .sort_by("gram")
    )
    return top_ngrams["gram"].to_numpy(), top_ngrams["ratio"].to_numpy()


def _aggregate_ngram_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each n-gram in a partition, sum its frequency by class and count toxic texts with it."""
    clean, toxic, toxic_texts = np.zeros((3, 1 << HASH_BITS), np.float32)
    for batch in batches:
        for is_toxic, sums in ((False, clean), (True, toxic)):
            class_texts = batch["text"].filter(np.asarray(batch["toxic"]) == is_toxic)
            for texts in TextArray.from_arrow(class_texts).groups():
                _, hashes, frequencies = _compute_ngram_frequencies(texts)
                # Multiples of 1/1024 sum exactly, so the model does not depend on partitioning.
                np.add.at(
                    sums,
                    hashes,
                    (np.round(frequencies * 1024) / 1024).astype(np.float32),
                )
                np.add.at(toxic_texts, hashes, np.float32(is_toxic))
    seen = np.flatnonzero(clean + toxic_texts)
    yield pa.record_batch(
        {
            "gram": seen,
            "clean": clean[seen],
            "toxic": toxic[seen],
            "toxic_texts": toxic_texts[seen],
        }
    )


def _compute_ngram_frequencies(
    texts: TextArray, wanted: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return parallel arrays of text index, n-gram hash and frequency.

    ``wanted`` is an optional boolean mask of the hashes to include. Text is lowercased, and each
    run of non-alphanumeric characters is collapsed to a single space.
    """
    is_long = len(texts) == 1 and len(texts.data) > GROUP_BYTES
    keys, counts, lengths = (_count_ngrams_chunked if is_long else _count_ngrams)(
        texts, wanted
    )
    text_idx = keys >> HASH_BITS
    frequencies = np.tanh(
        counts * FREQUENCY_SCALE_CHARS / (lengths[text_idx] + LENGTH_SMOOTHING_CHARS)
    )
    return text_idx, keys & ((1 << HASH_BITS) - 1), frequencies


def _count_ngrams(
    texts: TextArray, wanted: np.ndarray | None
) -> tuple[np.ndarray, ...]:
    """Return packed (text index, n-gram hash) keys, their counts, and normalized text lengths."""
    code_points, offsets = _normalize_characters(texts)
    code_points = np.insert(
        code_points, np.concatenate([offsets[:-1], offsets[1:]]), SPACE
    )
    text_idx = owners(np.diff(offsets) + 2)
    keep_mask = _collapse_spaces_mask(code_points)
    keep_mask[1:] |= text_idx[1:] != text_idx[:-1]
    code_points = code_points[keep_mask]
    text_idx = text_idx[keep_mask]
    keys = []
    for order, hashes in _iter_ngram_hashes(code_points):
        starts = (
            np.arange(len(hashes))
            if wanted is None
            else np.flatnonzero(wanted.take(hashes))
        )
        starts = starts[text_idx[starts] == text_idx[starts + order - 1]]
        keys.append(text_idx[starts] << HASH_BITS | hashes[starts])
    lengths = np.diff(np.searchsorted(text_idx, np.arange(len(texts) + 1)))
    return *np.unique(np.concatenate(keys), return_counts=True), lengths


def _count_ngrams_chunked(
    text: TextArray, wanted: np.ndarray | None, size: int = GROUP_BYTES
) -> tuple[np.ndarray, ...]:
    """Like ``_count_ngrams``, but process a single text of any length in overlapping chunks."""
    data = np.append(text.data, np.uint8(SPACE))
    # Advance each chunk boundary to the first byte of a UTF-8 character.
    chunk_starts = {
        pos + np.argmax(data[pos : pos + 4] & 0xC0 != 0x80)
        for pos in range(0, len(data), size)
    }
    counts = np.zeros(1 << HASH_BITS, np.int64)
    overlap = np.array([SPACE], np.uint32)
    length = 1
    for start, end in pairwise([*sorted(chunk_starts), len(data)]):
        code_points = np.append(
            overlap,
            _normalize_characters(
                TextArray(data[start:end], np.array([0, end - start]))
            )[0],
        )
        code_points = code_points[_collapse_spaces_mask(code_points)]
        for order, hashes in _iter_ngram_hashes(code_points):
            np.add.at(counts, hashes[max(0, len(overlap) - order + 1) :], 1)
        overlap, length = code_points[1 - max(NGRAM_ORDERS) :], length + len(
            code_points
        ) - len(overlap)
    seen = np.flatnonzero(counts if wanted is None else counts * wanted)
    return seen, counts[seen], np.array([length])


def _normalize_characters(texts: TextArray) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points, with non-alphanumerics replaced by spaces, and text offsets."""
    texts = to_lowercase(texts)
    code_points, positions = texts.code_points()
    is_letter, is_number = letters_and_numbers()
    code_points[~(is_letter.take(code_points) | is_number.take(code_points))] = SPACE
    return code_points, np.searchsorted(positions, texts.offsets)


def _collapse_spaces_mask(code_points: np.ndarray) -> np.ndarray:
    """Return a mask of the characters to keep when collapsing each run of spaces to one."""
    return np.append(True, (code_points[1:] != SPACE) | (code_points[:-1] != SPACE))


def _iter_ngram_hashes(code_points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram order with the hash of the n-gram starting at every position."""
    hashes = code_points * _HASH_MULTIPLIER
    for order in range(2, NGRAM_ORDERS.stop):
        hashes = (
            (hashes[:-1] ^ hashes[:-1] >> 15) + code_points[order - 1 :]
        ) * _HASH_MULTIPLIER
        if order in NGRAM_ORDERS:
            yield order, hashes >> (32 - HASH_BITS)


def _features(texts: TextArray, grams: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return parallel arrays of text index, index into the sorted ``grams``, and frequency."""
    feature_mask = np.zeros(1 << HASH_BITS, bool)
    feature_mask[grams] = True
    text_idx, hashes, frequencies = _compute_ngram_frequencies(texts, feature_mask)
    return text_idx, np.searchsorted(grams, hashes), frequencies


def _build_sparse_features(texts: TextArray, grams: np.ndarray) -> pa.Array:
    text_idx, feature_idx, values = _features(texts, grams)
    entries = to_struct_array(
        i=feature_idx.astype(np.int16), x=values.astype(np.float32)
    )
    return to_list_array(
        entries, lengths_to_offsets(np.bincount(text_idx, minlength=len(texts)))
    )
