"""Ragged arrays: variable-length texts or lists stored as a flat array plus offsets."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Approximate bytes of text that kernels process at a time, so their arrays fit in the CPU cache.
GROUP_BYTES = 256 * 1024

#: Maps A-Z to a-z, and tab, line feed, vertical tab, form feed and carriage return to a space.
ASCII_NORMALIZATION_TABLE = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz     "
)

SPACE = ord(" ")


@dataclass(frozen=True)
class TextArray:
    """Concatenated byte strings. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, array: pa.Array) -> TextArray:
        """Wrap an Arrow string or binary array without copying its data buffer."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Convert the texts to an Arrow array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def groups(self, size: int = GROUP_BYTES) -> Iterator[TextArray]:
        """Yield chunks of whole texts, up to ``size`` bytes. A longer text gets its own chunk."""
        for start, end in iter_chunk_ranges(self.offsets, size):
            offsets = self.offsets[start : end + 1]
            yield TextArray(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def window(self, start: int, size: int) -> TextArray:
        """Return the part of each text that falls within ``data[start:start + size]``.

        The end of the window is extended to avoid splitting a multi-byte UTF-8 character.
        """
        end = min(start + size, len(self.data))
        while end < len(self.data) and self.data[end] & 0xC0 == 0x80:
            end += 1
        return TextArray(
            self.data[start:end], np.clip(self.offsets, start, end) - start
        )

    def translated(self, table: bytes) -> TextArray:
        """Return the texts with each byte mapped through the translation ``table``."""
        return TextArray(
            np.frombuffer(self.data.tobytes().translate(table), np.uint8), self.offsets
        )

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Decode valid UTF-8, returning the code points and their starting byte offsets."""
        starts = np.flatnonzero((self.data & 0xC0) != 0x80)
        code_points = self.data[starts].astype(np.uint32)
        multibyte_idx = np.flatnonzero(code_points >= 0xC0)
        lead_bytes = code_points[multibyte_idx]
        continuation_counts = (
            1 + (lead_bytes >= 0xE0).astype(np.uint32) + (lead_bytes >= 0xF0)
        )
        code_points[multibyte_idx] = lead_bytes & (0x3F >> continuation_counts)
        for byte_offset in (1, 2, 3):
            pending_idx = multibyte_idx[continuation_counts >= byte_offset]
            code_points[pending_idx] = (
                code_points[pending_idx] << 6
                | self.data[starts[pending_idx] + byte_offset] & 0x3F
            )
        return code_points, starts


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return index 0 and every index at which any key differs from its previous value."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def iter_chunk_ranges(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Yield ``[start, end)`` list ranges spanning at most ``size`` elements, or one longer list."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield start, end
        start = end


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, treating null lists as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def union_sets(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the union-find sets of each pair from ``a`` and ``b`` in place.

    ``parent`` always maps each element to the smallest member of its set.
    """
    while (is_disjoint := parent[a] != parent[b]).any():
        a = parent[a[is_disjoint]]
        b = parent[b[is_disjoint]]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent[:] = grandparent
