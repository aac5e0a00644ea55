"""Exact substring deduplication using a distributed sparse suffix array.

A byte is removed if it lies in a fixed-length window that also occurs at any other position, in any
document (Lee et al., "Deduplicating training data makes language models better", ACL 2022).
The result is exact:

1. One scan splits the texts into segments around anchors (``anchors``) and emits only hashes and
   positions. A segment that is alone in its bucket cannot contain a repeat.
2. The bytes of the remaining segments are fetched and deduplicated within each bucket.
3. The suffixes at each bucket's anchors are sorted (``suffix_sort``) to find the repeated
   windows. Buckets with too many distinct segments are split beforehand. A segment that occurs
   more than once is repeated in full.
4. The windows are joined back to every occurrence of their segment and merged into spans.

The texts are shuffled once, and steps 2 and 4 share that shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from addrecon.llm.anchors import SEGMENT_SCHEMA, MAX_SPLITS, AnchorSegmenter
from addrecon.llm.arrays import (
    GROUP_BYTES,
    TextArray,
    from_lists,
    lengths_to_offsets,
    owners,
    ranges,
    find_run_starts,
    iter_chunk_ranges,
    to_list_array,
    to_struct_array,
)
from addrecon.llm.runtime import (
    call_arrow_udf,
    unique_column_name,
    map_batches,
    row_key,
    stage,
    to_utf8,
    with_struct_fields,
)
from addrecon.llm.suffix_sort import find_repeated_windows
from addrecon.operators.skew import join_summary

#: Buckets with more distinct segments than this are split. A bucket this size takes about 12 MB.
BUCKET_SIZE = 20_000

#: The list of skewed buckets is sent to every task. The bucket size is raised to stay within this.
MAX_SKEWED_BUCKETS = 4_000_000

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class PassageThreshold:
    """Minimum length for a span to count as a passage: ``words`` words or ``size`` bytes."""

    words: int = 0
    size: int = 0

    def fits_in(self, span: bytes) -> bool:
        """Return whether the span meets the threshold. Words are split on ASCII whitespace."""
        return len(span) >= self.size or len(span.split()) >= self.words


def find_repeated_spans(
    docs_df: DataFrame, window: int = 400, bucket_size: int = BUCKET_SIZE, seed: int = 0
) -> DataFrame:
    """Add the repeated ``spans`` of each row's ``text``, and the remaining bytes as ``kept``.

    Spans are maximal, sorted, half-open ranges of zero-based UTF-8 byte offsets. Every occurrence
    is marked, including the first, and occurrences may overlap. Null text is treated as empty, and
    text shorter than ``window`` has no spans. Duplicate rows count as repeats of each other. Ids
    may be null or non-unique. Existing ``spans`` and ``kept`` columns are replaced, and all other
    columns are preserved.

    Neither ``bucket_size`` nor ``seed`` affects the result.
    """
    repeats_col = unique_column_name(docs_df, "found")
    annotated_df = _with_repeats(
        docs_df, repeats_col, AnchorSegmenter(window, seed), bucket_size
    )
    split_result = call_arrow_udf(
        _split_on_spans,
        f"spans {_SPANS_SCHEMA}, kept binary",
        to_utf8(),
        F.col(repeats_col),
    )
    return with_struct_fields(annotated_df, split_result).drop(repeats_col)


def find_repeated_passages(
    docs_df: DataFrame, window: int, threshold: PassageThreshold
) -> DataFrame:
    """Add a ``passages`` column with the spans from ``find_repeated_spans`` that meet ``threshold``."""

    def kernel(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        spans_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
        for texts, raw_spans in batches:
            passages_by_row = dict(_iter_passages(texts, raw_spans, threshold))
            yield pa.array(
                [passages_by_row.get(row, []) for row in range(len(texts))], spans_type
            )

    repeats_col = unique_column_name(docs_df, "found")
    annotated_df = _with_repeats(
        docs_df, repeats_col, AnchorSegmenter(window), BUCKET_SIZE
    )
    passages = call_arrow_udf(
        kernel,
        _SPANS_SCHEMA,
        F.when(F.col(repeats_col).isNotNull(), to_utf8()),
        F.col(repeats_col),
    )
    return annotated_df.withColumn("passages", passages).drop(repeats_col)


def remove_repeats(
    docs_df: DataFrame,
    window: int = 400,
    threshold: PassageThreshold = PassageThreshold(),
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from each row's ``text``.

    Spans below ``threshold`` are retained, so a small window can detect passages of short words
    without removing common phrases. A character that a span partly covers is removed entirely.
    Rows whose text is fully removed are dropped. Rows with no qualifying spans are unchanged, even
    if their text is null or empty.
    """

    def kernel(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        return (
            _remove_passages(texts, raw_spans, threshold)
            for texts, raw_spans in batches
        )

    repeats_col = unique_column_name(docs_df, "found")
    remainder_col = unique_column_name(docs_df, "rest")
    annotated_df = _with_repeats(
        docs_df, repeats_col, AnchorSegmenter(window), BUCKET_SIZE
    )
    affected_text = F.when(F.col(repeats_col).isNotNull(), to_utf8())
    return (
        annotated_df.withColumn(
            remainder_col,
            call_arrow_udf(kernel, "string", affected_text, F.col(repeats_col)),
        )
        .filter(~F.col(remainder_col).eqNullSafe(""))
        .withColumn("text", F.coalesce(remainder_col, "text"))
        .drop(repeats_col, remainder_col)
    )


def _with_repeats(
    docs_df: DataFrame, repeats_col: str, segmenter: AnchorSegmenter, bucket_size: int
) -> DataFrame:
    """Add ``repeats_col`` with each text's unsorted, overlapping repeated spans, or null if none."""
    window = segmenter.window
    if window < 1:
        raise ValueError("the window must be at least one byte")
    key_col = unique_column_name(docs_df, "key")
    keyed_df = docs_df.withColumn(key_col, row_key())

    def collect_and_join(df: DataFrame, *fields: str) -> DataFrame:
        # Each array holds distinct positions in one text, so the text length bounds its size.
        collected_df = df.groupBy(F.col("key").alias(key_col))
        collected_df = collected_df.agg(
            F.collect_set(F.struct(*fields)).alias(repeats_col)
        )
        return keyed_df.join(collected_df.hint("merge"), key_col, "left")

    candidates_df = _find_candidate_segments(docs_df, segmenter, bucket_size)
    # Both joins read all columns of all rows, which lets them reuse the same shuffle.
    joined_df = collect_and_join(
        candidates_df, "bucket", "name", "start", "length", "lead"
    )
    segments_df = map_batches(
        joined_df.withColumn(
            "text", F.when(F.col(repeats_col).isNotNull(), F.col("text"))
        ),
        partial(_fetch_segments, column=repeats_col),
        "bucket long, name long, lead int, segment binary",
    )
    distinct_segments = F.collect_set(F.struct("name", "lead", "segment")).alias(
        "segments"
    )
    partial_repeats_df = map_batches(
        segments_df.groupBy("bucket")
        .agg(distinct_segments)
        .filter("size(segments) > 1"),
        partial(_find_repeats_in_buckets, window=window),
        "bucket long, name long, low int, high int",
    )
    full_repeats_df = (
        candidates_df.groupBy("bucket", "name", "length").count().filter("count > 1")
    )
    repeats_df = partial_repeats_df.union(
        full_repeats_df.selectExpr("bucket", "name", "0", "length")
    ).hint("merge")
    spans_df = candidates_df.join(repeats_df, ["bucket", "name"]).selectExpr(
        "key", "start + low AS start", "start + high AS end"
    )
    periodic_spans_df = candidates_df.filter("extent > length").selectExpr(
        "key", "start", "start + extent AS end"
    )
    return collect_and_join(spans_df.union(periodic_spans_df), "start", "end").drop(
        key_col
    )


def _find_candidate_segments(
    docs_df: DataFrame, segmenter: AnchorSegmenter, bucket_size: int
) -> DataFrame:
    """Return the positions of segments that may contain a repeat, in buckets of bounded size."""
    texts_df = docs_df.select(row_key().alias("key"), to_utf8().alias("text"))
    texts_df = texts_df.filter(F.length("text") >= segmenter.window)
    schema = f"key {texts_df.schema['key'].dataType.simpleString()}, {SEGMENT_SCHEMA}"
    while True:
        segments_df = stage(
            map_batches(texts_df, segmenter.segments, schema), "segments"
        )
        shared_buckets_df = segments_df.groupBy("bucket").agg(
            F.expr("sum(IF(extent > length, 2, 1)) AS copies")
        )
        shared_buckets_df = shared_buckets_df.filter("copies > 1").select("bucket")
        candidates_df = stage(
            join_summary(segments_df, shared_buckets_df, ["bucket"], "left_semi"),
            "places",
        )
        if len(segmenter.crowded) == MAX_SPLITS:
            return candidates_df
        max_bucket_size = max(bucket_size, candidates_df.count() // MAX_SKEWED_BUCKETS)
        bucket_sizes_df = candidates_df.groupBy("bucket").agg(
            F.count_distinct("name").alias("size")
        )
        skewed_buckets = (
            bucket_sizes_df.filter(F.col("size") > max_bucket_size)
            .select("bucket")
            .toArrow()["bucket"]
        )
        if not len(skewed_buckets):
            return candidates_df
        segmenter = replace(
            segmenter, crowded=(*segmenter.crowded, np.sort(skewed_buckets.to_numpy()))
        )


def _fetch_segments(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    texts = TextArray.from_arrow(batch["text"])
    candidates, offsets = from_lists(batch[column])
    starts = (
        texts.offsets[owners(np.diff(offsets))] + candidates.field("start").to_numpy()
    )
    lengths = candidates.field("length").to_numpy()
    for chunk_start, chunk_end in iter_chunk_ranges(
        lengths_to_offsets(lengths), GROUP_BYTES
    ):
        chunk = slice(chunk_start, chunk_end)
        segments = TextArray(
            texts.data[ranges(starts[chunk], lengths[chunk])],
            lengths_to_offsets(lengths[chunk]),
        )
        columns = {
            name: candidates.field(name)[chunk] for name in ("bucket", "name", "lead")
        }
        yield pa.record_batch(
            {**columns, "segment": segments.to_arrow().cast(pa.binary())}
        )


def _find_repeats_in_buckets(
    batch: pa.RecordBatch, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield each segment's byte ranges ``low..high`` covered by windows shared with other segments."""
    segments, offsets = from_lists(batch["segments"])
    buckets = np.repeat(batch["bucket"].to_numpy(), np.diff(offsets))
    segment_hashes = segments.field("name").to_numpy()
    leads = segments.field("lead").to_numpy()
    order = np.lexsort((segment_hashes, buckets))
    if len(find_run_starts(buckets[order], segment_hashes[order])) < len(segments):
        raise ArithmeticError(
            "two different segments have the same hashes; use another seed"
        )
    is_repeated = find_repeated_windows(
        TextArray.from_arrow(segments.field("segment")), leads, buckets, window
    )
    segment_indices, boundaries = np.nonzero(
        np.diff(is_repeated, prepend=False, append=False)
    )
    segment_indices = segment_indices[::2]
    boundaries = boundaries.astype(np.int32)
    yield pa.record_batch(
        {
            "bucket": buckets[segment_indices],
            "name": segment_hashes[segment_indices],
            "low": boundaries[::2],
            "high": boundaries[1::2] - 1 + window,
        }
    )


def _merged(raw_spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each row's overlapping or adjacent spans, returning starts, ends and per-row offsets."""
    spans, offsets = from_lists(raw_spans)
    row_indices = owners(np.diff(offsets))
    # Starts and ends can be sorted independently: a gap occurs wherever all started spans have ended.
    starts = np.sort(row_indices << 32 | spans.field("start").to_numpy())
    ends = np.sort(row_indices << 32 | spans.field("end").to_numpy())
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    offsets = lengths_to_offsets(
        np.bincount(row_indices[is_span_start], minlength=len(raw_spans))
    )
    return (
        starts[is_span_start].astype(np.int32),
        ends[np.roll(is_span_start, -1)].astype(np.int32),
        offsets,
    )


def _split_on_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for array, raw_spans in batches:
        texts, (starts, ends, offsets) = TextArray.from_arrow(array), _merged(raw_spans)
        row_indices = owners(np.diff(offsets))
        boundaries = (
            np.stack([starts, ends], axis=1) + texts.offsets[row_indices, None]
        ).ravel()
        lengths = np.diff(boundaries, prepend=0, append=len(texts.data))
        keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
        remainders = TextArray(
            texts.data[keep_mask],
            texts.offsets - lengths_to_offsets(ends - starts)[offsets],
        )
        yield to_struct_array(
            spans=to_list_array(to_struct_array(start=starts, end=ends), offsets),
            kept=remainders.to_arrow().cast(pa.binary()),
        )


def _iter_passages(
    texts: pa.Array, raw_spans: pa.Array, threshold: PassageThreshold
) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Yield ``(row_index, passages)`` for each text with merged spans that meet ``threshold``."""
    starts, ends, offsets = _merged(raw_spans)
    spans = list(zip(starts.tolist(), ends.tolist()))
    for row in np.flatnonzero(np.diff(offsets)).tolist():
        text, row_spans = texts[row].as_py(), spans[offsets[row] : offsets[row + 1]]
        if passages := [
            (start, end)
            for start, end in row_spans
            if threshold.fits_in(text[start:end])
        ]:
            yield row, passages


def _remove_passages(
    texts: pa.Array, raw_spans: pa.Array, threshold: PassageThreshold
) -> pa.Array:
    """Return each text with its passages removed, or null if it has none."""
    remainders = [None] * len(texts)
    for row, passages in _iter_passages(texts, raw_spans, threshold):
        text = texts[row].as_py()
        # Decode each range separately so that partial UTF-8 sequences are never joined together.
        retained_ranges = batched(
            [0, *(boundary for passage in passages for boundary in passage), len(text)],
            2,
        )
        remainders[row] = "".join(
            text[start:end].decode(errors="ignore") for start, end in retained_ranges
        )
    return pa.array(remainders, pa.string())
