"""Tests that cache lookups match the tokenizer despite evictions and hash collisions."""

import random

import pyarrow as pa
import pytest

from addrecon.llm import piece_cache
from addrecon.llm.arrays import TextArray


class RecordingByteTokenizer:
    """Tokenizer stub that emits one token per byte and records the requested pieces."""

    def __init__(self):
        self.asked = []

    def __call__(self, pieces):
        self.asked += pieces.to_pylist()
        texts = TextArray.from_arrow(pieces)
        return texts.data, texts.lengths


def assert_cache_lookup_matches(cache, words):
    pieces = TextArray.from_arrow(pa.array(words, pa.string()))
    ids, offsets = cache.lookup(pieces)
    assert (ids.tolist(), offsets.tolist()) == (
        pieces.data.tolist(),
        pieces.offsets.tolist(),
    )


@pytest.mark.parametrize("capacity", [1, 50, 10_000])
@pytest.mark.parametrize("colliding", [False, True])
def test_lookups_are_correct_under_eviction_and_collisions(
    monkeypatch, capacity, colliding
):
    if colliding:
        monkeypatch.setattr(piece_cache, "_hashes", lambda pieces: pieces.lengths)
    rng = random.Random(0)
    tokenizer = RecordingByteTokenizer()
    cache = piece_cache.PieceCache(tokenizer, capacity)
    for batch_size in (0, 200, 200, 0, 1, 200):
        assert_cache_lookup_matches(
            cache, [str(rng.randrange(300)) for _ in range(batch_size)]
        )
    assert (len(tokenizer.asked) == len(set(tokenizer.asked))) == (
        capacity > 300 and not colliding
    )


def test_evicts_pieces_exceeding_byte_capacity(monkeypatch):
    monkeypatch.setattr(piece_cache, "CAPACITY_BYTES", 1000)
    tokenizer = RecordingByteTokenizer()
    cache = piece_cache.PieceCache(tokenizer)
    for word in ["short", "long" * 300] * 2:
        assert_cache_lookup_matches(cache, [word])
    assert tokenizer.asked == [b"short", b"long" * 300, b"long" * 300]
