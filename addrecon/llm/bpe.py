"""Byte-level BPE: encode texts to token ids with their byte offsets, and decode them.

Both directions are map-only and need no shuffle. The vocabulary is read on the driver and
serialized with the tasks, so executors need no copy of the file.
"""

from __future__ import annotations

import heapq
from base64 import b64decode
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from addrecon.llm.arrays import (
    TextArray,
    from_lists,
    owners,
    find_run_starts,
    to_list_array,
    to_struct_array,
)
from addrecon.llm.piece_cache import LOOKUP_BYTES, PieceCache
from addrecon.llm.pretokenize import Pretokenizer
from addrecon.llm.runtime import call_arrow_udf, to_valid_utf8, with_struct_fields

#: Pieces up to this many bytes are merged in vectorized passes, one merge per piece per pass.
SHORT_PIECE_BYTES = 48

#: Number of tokens decoded to bytes per chunk.
SPELLED_TOKENS = 1024 * 1024

_NO_MERGE = np.iinfo(np.int32).max


class Vocabulary:
    """BPE tokens indexed by rank. Adjacent tokens can merge if their concatenation is a token."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )
        self.token_lengths = (
            pc.binary_length(self.tokens).fill_null(0).cast(pa.int32()).to_numpy()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int64
        )
        self._merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(self._merges), dtype=np.int64)
        self._merged = np.array([*self._merges.values(), _NO_MERGE], np.int64)

    def merge(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-empty pieces, and the token count per piece."""
        exact_ids = pc.index_in(pieces, self.tokens).fill_null(-1).to_numpy()
        is_long = pc.binary_length(pieces).to_numpy() > SHORT_PIECE_BYTES
        results = [(np.flatnonzero(exact_ids >= 0), exact_ids[exact_ids >= 0])]
        short_indices = np.flatnonzero((exact_ids < 0) & ~is_long)
        texts = TextArray.from_arrow(pieces.take(short_indices))
        results.extend(
            self._merge_together(
                short_indices[owners(texts.lengths)], self._byte_ids[texts.data]
            )
        )
        for piece_index in np.flatnonzero((exact_ids < 0) & is_long):
            ids = self._merge_alone(pieces[piece_index].as_py())
            results.append((np.full(len(ids), piece_index), ids))
        piece_indices, ids = map(np.concatenate, zip(*results))
        return ids[np.argsort(piece_indices, kind="stable")], np.bincount(
            piece_indices, minlength=len(pieces)
        )

    def spell(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids, offsets = from_lists(id_lists)
        data = bytearray()
        byte_offsets = np.zeros_like(offsets)
        for start in range(0, len(ids), SPELLED_TOKENS):
            token_bytes = self.tokens.take(ids[start : start + SPELLED_TOKENS])
            if token_bytes.null_count:
                raise ValueError("a token id is null or not in the vocabulary")
            chunk = TextArray.from_arrow(token_bytes)
            data.extend(chunk.data)
            byte_offsets += chunk.offsets.take(offsets - start, mode="clip")
        return (
            TextArray(np.frombuffer(data, np.uint8), byte_offsets)
            .to_arrow()
            .cast(pa.binary())
        )

    def _merge_together(
        self, piece: np.ndarray, ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply each piece's lowest-rank merge per pass, yielding pieces once fully merged."""
        ranks = np.full(len(ids), _NO_MERGE, np.int64)
        changed = np.arange(len(ids))
        while len(ids):
            ranks[changed] = _NO_MERGE
            changed = changed[(changed >= 0) & (changed < len(ids) - 1)]
            changed = changed[piece[changed] == piece[changed + 1]]
            pairs = ids[changed] << 32 | ids[changed + 1]
            ranks[changed] = self._merged[self._pairs.get_indexer(pairs)]
            starts = find_run_starts(piece)
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), starts)
            can_merge = best >> 32 != _NO_MERGE
            is_active = np.repeat(can_merge, np.diff(starts, append=len(ids)))
            yield piece[~is_active], ids[~is_active]
            left = best[can_merge] & 0xFFFFFFFF
            ids[left] = ranks[left]
            is_active[left + 1] = False
            active_indices = np.flatnonzero(is_active)
            piece = piece[active_indices]
            ids = ids[active_indices]
            ranks = ranks[active_indices]
            left = np.searchsorted(active_indices, left)
            changed = np.concatenate([left - 1, left])

    def _merge_alone(self, piece: bytes) -> np.ndarray:
        """Merge one long piece in O(n log n), using a heap over a doubly linked list."""
        ids = [*self._byte_ids[np.frombuffer(piece, np.uint8)].tolist(), -1]
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids)))

        def rank_at(left: int) -> int | None:
            return (
                self._merges.get(ids[left] << 32 | ids[next_pos[left]])
                if ids[left] >= 0
                else None
            )

        heap = [
            (rank, left)
            for left in range(len(piece))
            if (rank := rank_at(left)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, left = heapq.heappop(heap)
            if rank_at(left) != rank:
                continue
            right = next_pos[left]
            ids[left], ids[right] = rank, -1
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for changed in (prev_pos[left], left):
                if (rank := rank_at(changed)) is not None:
                    heapq.heappush(heap, (rank, changed))
        return np.array([token for token in ids if token >= 0])


def read_vocabulary(path: str) -> Vocabulary:
    """Read a rank file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return Vocabulary({b64decode(token): int(rank) for token, rank in lines})


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    verify: bool = False,
    window: int = LOOKUP_BYTES,
) -> DataFrame:
    """Tokenize ``text``, adding ``token_ids`` and their exclusive end byte offsets, ``token_ends``.

    A null or empty text has no tokens. Special token names are treated as ordinary text, and
    invalid UTF-8 is replaced with U+FFFD. All rows, including duplicates, are preserved with their
    other columns; existing columns with the same names as the new ones are overwritten.

    Texts are pretokenized and merged ``window`` bytes at a time, which does not affect the result.
    Besides a text and its tokens, a worker holds only one window, or the longest piece if larger.

    With ``verify``, the ids are also decoded, and ``round_trips`` says if they reproduce the text.
    """
    pretokenizer = Pretokenizer()

    def encode_batch(texts: TextArray, cache: PieceCache) -> pa.Array:
        id_chunks = (
            cache.lookup(pieces)[0] for pieces in pretokenizer.pieces(texts, window)
        )
        ids = np.concatenate([np.empty(0, np.int32), *id_chunks])
        starts = texts.offsets.astype(np.int32)
        ends = vocabulary.token_lengths[ids]
        offsets = np.searchsorted(
            np.cumsum(ends, dtype=np.int32, out=ends), starts, "right"
        )
        # Skip the first text: it starts at zero, and a long text is always first in its group.
        ends[offsets[1] :] -= np.repeat(starts[1:-1], np.diff(offsets[1:]))
        fields = {
            "token_ids": to_list_array(ids, offsets),
            "token_ends": to_list_array(ends, offsets),
        }
        if verify:
            decoded = vocabulary.spell(fields["token_ids"])
            fields["round_trips"] = pc.equal(decoded, texts.to_arrow())
        return to_struct_array(**fields)

    def kernel(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = PieceCache(vocabulary.merge)
        for array in arrays:
            for texts in TextArray.from_arrow(array).groups(window):
                yield encode_batch(texts, cache)

    result_schema = "token_ids array<int>, token_ends array<int>"
    if verify:
        result_schema += ", round_trips boolean"
    return with_struct_fields(
        docs, call_arrow_udf(kernel, result_schema, to_valid_utf8())
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids`` into a binary ``decoded`` column.

    The column is binary because a slice of tokens may end inside a character. A null list decodes
    to empty bytes. A null or out-of-vocabulary id fails the job.
    """

    def kernel(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(vocabulary.spell, arrays)

    return df.withColumn(
        "decoded", call_arrow_udf(kernel, "binary", F.col("token_ids"))
    )
