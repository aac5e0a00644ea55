"""A bounded cache of token ids for text pieces, with vectorised lookups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from addrecon.llm.arrays import TextArray, lengths_to_offsets, ranges

#: Per-cache limits on the number of pieces and their total bytes. A cache of words uses about 50 MB.
CACHE_CAPACITY = 1_000_000
CAPACITY_BYTES = 16 * 1024 * 1024

#: Bytes of text per lookup. Each lookup deduplicates its pieces, so large batches are cheaper.
LOOKUP_BYTES = 2 * 1024 * 1024

#: Takes distinct pieces and returns their concatenated token ids and the token count per piece.
TokenizeFunction = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_HASH_MULTIPLIERS = np.random.default_rng(0).integers(1 << 63, size=256) | 1


class PieceCache:
    """Caches token ids so that each distinct piece is tokenised once.

    Pieces are looked up by hash and verified by their bytes, so a collision only causes a cache
    miss. When full, the cache evicts the newer half, since frequent pieces tend to be seen first.
    """

    def __init__(
        self, tokenize: TokenizeFunction, capacity: int = CACHE_CAPACITY
    ) -> None:
        self._tokenize = tokenize
        self._capacity = capacity
        self._pieces = pa.array([], pa.large_binary())
        self._ids = np.empty(0, np.int32)
        self._offsets = np.zeros(1, np.int64)
        self._hashes = np.empty(0, np.int64)
        self._by_hash = np.empty(0, np.int32)

    def lookup(self, pieces: TextArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all pieces and the per-piece offsets."""
        self._make_room()
        encoded = pieces.to_arrow().dictionary_encode()
        entries = self._entries(encoded.dictionary)
        dictionary_indices = encoded.indices
        tokens = (
            pa.LargeListArray.from_arrays(self._offsets, self._ids)
            .take(entries)
            .take(dictionary_indices)
        )
        return tokens.values.to_numpy(), tokens.offsets.to_numpy()

    def _make_room(self) -> None:
        byte_offsets = TextArray.from_arrow(self._pieces).offsets
        if len(self._pieces) > self._capacity or byte_offsets[-1] > CAPACITY_BYTES:
            num_retained = min(
                self._capacity // 2,
                np.searchsorted(byte_offsets[1:], CAPACITY_BYTES // 2),
            )
            self._pieces, self._offsets = (
                self._pieces[:num_retained],
                self._offsets[: num_retained + 1],
            )
            self._ids, is_retained = (
                self._ids[: self._offsets[-1]],
                self._by_hash < num_retained,
            )
            self._hashes, self._by_hash = (
                self._hashes[is_retained],
                self._by_hash[is_retained],
            )

    def _entries(self, distinct_pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct piece, tokenising and inserting any misses."""
        hashes = _hashes(TextArray.from_arrow(distinct_pieces))
        order = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[order])
        entries = np.full(len(distinct_pieces), -1)
        if len(self._pieces):
            entries[order] = self._by_hash.take(slots, mode="clip")
            entries[
                np.asarray(pc.not_equal(self._pieces.take(entries), distinct_pieces))
            ] = -1
        is_miss = entries[order] < 0
        if len(miss_indices := order[is_miss]):
            new_pieces = distinct_pieces.take(miss_indices)
            token_ids, token_counts = self._tokenize(new_pieces)
            entries[miss_indices] = len(self._pieces) + np.arange(len(miss_indices))
            self._pieces = pa.concat_arrays([self._pieces, new_pieces])
            self._offsets = np.append(
                self._offsets, len(self._ids) + np.cumsum(token_counts)
            )
            self._ids = np.concatenate([self._ids, token_ids], dtype=np.int32)
            self._hashes = np.insert(self._hashes, slots[is_miss], hashes[miss_indices])
            self._by_hash = np.insert(
                self._by_hash, slots[is_miss], entries[miss_indices]
            )
        return entries


def _hashes(pieces: TextArray) -> np.ndarray:
    """Hash each piece as the sum of its bytes, weighted by a random multiplier per position."""
    positions = ranges(np.zeros(len(pieces), np.int64), pieces.lengths).astype(np.uint8)
    return np.diff(
        lengths_to_offsets(_HASH_MULTIPLIERS.take(positions) * pieces.data)[
            pieces.offsets
        ]
    )
