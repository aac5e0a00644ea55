"""Anchor selection, which limits the suffixes that must be sorted to find duplicate windows.

The *anchor* of a text window is the position of its minimum-hash n-gram, where an n-gram is a
quarter of the window (Schleimer et al., "Winnowing", SIGMOD 2003). The anchor depends only on the
window's bytes, so identical windows select the same relative offset and no duplicate is missed.
Adjacent windows usually share an anchor. Together they form a *segment*, and the n-gram's hash
is the segment's *bucket*.

Buckets flagged as skewed are split without losing matches. Their segments are subdivided by the
offset from the window start to the anchor. Windows in a narrow range of offsets share more bytes
than the n-gram, and the hash of those bytes becomes their new bucket. After the final split, each
bucket holds a single distinct window value.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from addrecon.llm.arrays import TextArray, owners, ranges, find_run_starts
from addrecon.llm.suffix_sort import PolynomialHash

#: Number of windows scanned per block, regardless of text length.
BLOCK_SIZE = 64 * 1024

#: Maximum number of times a skewed bucket is split.
MAX_SPLITS = 2

#: ``start`` and ``length`` locate a segment in its text, and ``lead`` is the anchor's byte offset
#: in the segment. ``name`` is the segment's hash. In periodic text, consecutive identical segments
#: are collapsed into one row, and ``extent`` is the length of the whole run.
SEGMENT_SCHEMA = "bucket long, name long, start int, length int, lead int, extent int"


@dataclass(frozen=True)
class AnchorSegmenter:
    """Split texts into segments. ``crowded`` holds the skewed buckets to split at each level."""

    window: int
    seed: int = 0
    crowded: tuple[np.ndarray, ...] = ()

    @property
    def gram(self) -> int:
        """The n-gram length: the bytes starting at an anchor that all of its windows contain."""
        return max(1, self.window // 4)

    @property
    def choices(self) -> int:
        """The number of candidate anchor positions in a window."""
        return self.window - self.gram + 1

    def segments(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Segment a ``key``/``text`` batch, yielding ``key`` and the ``SEGMENT_SCHEMA`` columns."""
        texts = TextArray.from_arrow(batch["text"])
        hasher = PolynomialHash(BLOCK_SIZE + self.window, self.seed)
        num_windows = len(texts.data) - self.window + 1
        blocks = [
            self._scan(texts, start, hasher)
            for start in range(0, num_windows, BLOCK_SIZE)
        ]
        if blocks:
            columns = {
                name: np.concatenate([block[name] for block in blocks])
                for name in blocks[0]
            }
            yield pa.record_batch(
                {"key": batch["key"].take(columns.pop("text")), **columns}
            )

    def _scan(
        self, texts: TextArray, block_start: int, hasher: PolynomialHash
    ) -> dict[str, np.ndarray]:
        data = texts.data[block_start : block_start + BLOCK_SIZE + self.window - 1]
        window_anchors = self._choose_anchors(hasher.load(data), len(data))
        boundaries = np.clip(texts.offsets - block_start, 0, len(window_anchors))
        first = np.union1d(
            find_run_starts(window_anchors),
            boundaries[boundaries < len(window_anchors)],
        )
        text_idx = np.searchsorted(texts.offsets, block_start + first, "right") - 1
        last = np.append(first[1:], len(window_anchors)) - 1
        last = np.minimum(last, texts.offsets[text_idx + 1] - block_start - self.window)
        first, last = first[first <= last], last[first <= last]
        anchor, first, last, bucket = self._split_crowded(
            hasher, window_anchors[first], first, last
        )

        text_idx = np.searchsorted(texts.offsets, block_start + first, "right") - 1
        end = last + self.window
        anchor_offset = anchor - first
        block_bytes = data.tobytes()
        segment_hashes = []
        run_starts = []
        prev_segment = None
        for i, row in enumerate(
            np.stack([text_idx, anchor_offset, first, end], axis=1).tolist()
        ):
            segment = (row[0], row[1], block_bytes[row[2] : row[3]])
            if segment != prev_segment:
                segment_hashes.append(xxh3_64_intdigest(segment[2], self.seed + row[1]))
                run_starts.append(i)
                prev_segment = segment
        run_starts = np.array(run_starts, np.int64)
        return {
            "text": text_idx[run_starts],
            "bucket": bucket[run_starts],
            "name": np.array(segment_hashes, np.uint64).view(np.int64),
            "start": (block_start + first - texts.offsets[text_idx])[run_starts].astype(
                np.int32
            ),
            "length": (end - first)[run_starts].astype(np.int32),
            "lead": anchor_offset[run_starts].astype(np.int32),
            "extent": (np.maximum.reduceat(end, run_starts) - first[run_starts]).astype(
                np.int32
            ),
        }

    def _choose_anchors(self, hasher: PolynomialHash, size: int) -> np.ndarray:
        """Return the leftmost minimum-hash n-gram position for each window of the loaded data."""
        gram_hashes = hasher.between(
            slice(0, size - self.gram + 1), slice(self.gram, size + 1)
        )
        position_mask = np.uint64((1 << (BLOCK_SIZE + self.window).bit_length()) - 1)
        rolling_min = gram_hashes & ~position_mask | np.arange(
            len(gram_hashes), dtype=np.uint64
        )
        span = 1
        while span < self.choices:
            step = min(span, self.choices - span)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            span = span + step
        return (rolling_min & position_mask).view(np.int64)

    def _split_crowded(
        self,
        hasher: PolynomialHash,
        anchor: np.ndarray,
        first: np.ndarray,
        last: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Assign buckets to each anchor's windows ``first..last``, splitting skewed buckets."""
        bucket = hasher.between(anchor, anchor + self.gram).view(np.int64)
        for level, skewed_buckets in enumerate(self.crowded, 1):
            bin_width = math.ceil(self.choices ** (1 - level / MAX_SPLITS))
            is_skewed = (
                skewed_buckets.take(
                    np.searchsorted(skewed_buckets, bucket), mode="clip"
                )
                == bucket
            )
            max_bin = (anchor - first) // bin_width
            min_bin = (anchor - last) // bin_width
            num_parts = np.where(is_skewed, max_bin - min_bin + 1, 1)
            parent_idx = owners(num_parts)
            anchor = anchor[parent_idx]
            first = first[parent_idx]
            last = last[parent_idx]
            bucket = bucket[parent_idx]
            split_idx = np.flatnonzero(is_skewed[parent_idx])
            min_offset = -ranges(-max_bin, num_parts)[split_idx] * bin_width
            max_start = anchor[split_idx] - min_offset
            min_start = (
                anchor[split_idx] - np.minimum(min_offset + bin_width, self.choices) + 1
            )
            first[split_idx], last[split_idx] = np.maximum(
                first[split_idx], min_start
            ), np.minimum(last[split_idx], max_start)
            bucket[split_idx] = hasher.between(max_start, min_start + self.window).view(
                np.int64
            )
        return anchor, first, last, bucket
