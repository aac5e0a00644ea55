"""A wrapper for the ``tokenizers`` library that caches token ids per word where that is safe."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path
from uuid import UUID, uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from addrecon.llm.arrays import (
    ASCII_NORMALIZATION_TABLE,
    SPACE,
    TextArray,
    lengths_to_offsets,
)
from addrecon.llm.piece_cache import PieceCache

#: Config of a tokenizer pipeline that lowercases, drops whitespace and splits words at punctuation.
#: With this config, a text's token ids are the concatenation of its words' token ids.
WORD_PIPELINE_CONFIG = {
    "truncation": None,
    "padding": None,
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

#: Lowercase letters that ``WORD_PIPELINE_CONFIG`` neither changes nor splits on.
PLAIN_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"


class WordTokenizer:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)`` for a tokenizer file.

    If the file matches ``WORD_PIPELINE_CONFIG``, texts are split into words and each distinct word
    is encoded once. Other tokenizers fall back to encoding full texts, which is several times slower.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._identity = uuid4()
        config = json.loads(self._definition)
        added_tokens = config["added_tokens"]
        self._added = [token["content"] for token in added_tokens]
        self.by_word = not any(token["normalized"] for token in added_tokens) and all(
            config[name] == expected for name, expected in WORD_PIPELINE_CONFIG.items()
        )
        self.largest_id = max(Tokenizer.from_str(self._definition).get_vocab().values())

    def encode(self, texts: TextArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        tokenizer, cache = _get_cached_tokenizer(self._definition, self._identity)
        if not self.by_word:
            ids, counts = _tokenize(tokenizer, texts.to_arrow())
            return ids, lengths_to_offsets(counts)
        words, first_word_idx = self._words(texts)
        ids, offsets = cache.lookup(words)
        return ids, offsets[first_word_idx]

    def _words(self, texts: TextArray) -> tuple[TextArray, np.ndarray]:
        """Return the words and each text's first word index. Texts with added tokens stay unsplit."""
        data = texts.translated(ASCII_NORMALIZATION_TABLE).data.copy()
        is_letter = (data >= ord("a")) & (data <= ord("z"))
        # Preserve case before a combining accent: upper and lower case may compose differently.
        before_accent = np.flatnonzero(data[1:] >= 0xCC)
        data[before_accent] = texts.data[before_accent]
        in_word = data != SPACE
        is_word_start = np.zeros(len(data), bool)
        is_word_start[1:] = ~in_word[:-1] | is_letter[:-1] & ~is_letter[1:] & (
            data[1:] < 0x80
        )
        for token in self._added:
            for text_idx in np.flatnonzero(pc.match_substring(texts.to_arrow(), token)):
                span = slice(*texts.offsets[text_idx : text_idx + 2])
                data[span], in_word[span], is_word_start[span] = (
                    texts.data[span],
                    True,
                    False,
                )
        is_word_start[texts.offsets[:-1][texts.lengths > 0]] = True
        first_word_idx = np.searchsorted(
            np.flatnonzero(is_word_start & in_word), texts.offsets
        )
        data = data[in_word]
        return (
            TextArray(
                data, np.append(np.flatnonzero(is_word_start[in_word]), len(data))
            ),
            first_word_idx,
        )


@lru_cache(maxsize=1)
def _get_cached_tokenizer(
    definition: str, identity: UUID
) -> tuple[Tokenizer, PieceCache]:
    """Return the tokenizer and cache a worker's tasks share while using one ``WordTokenizer``."""
    # Disable parallelism by default, since Spark allocates one core to this process.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    return tokenizer, PieceCache(partial(_tokenize_words, tokenizer))


def _tokenize_words(
    tokenizer: Tokenizer, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``_tokenize``, but ``PLAIN_LETTERS`` words skip normalization and pre-tokenization."""
    words = words.cast(pa.large_string())
    is_plain = np.asarray(pc.match_substring_regex(words, rf"\A[{PLAIN_LETTERS}]+\z"))
    counts = np.empty(len(words), np.int64)
    plain_ids, counts[is_plain] = _tokenize_plain_words(
        tokenizer, words.filter(is_plain)
    )
    other_ids, counts[~is_plain] = _tokenize(tokenizer, words.filter(~is_plain))
    ids = np.empty(counts.sum(), np.int32)
    is_plain_token = np.repeat(is_plain, counts)
    ids[is_plain_token], ids[~is_plain_token] = plain_ids, other_ids
    return ids, counts


def _tokenize_plain_words(
    tokenizer: Tokenizer, words: pa.Array
) -> tuple[list[int], list[int]]:
    """Map each word to the byte-level alphabet and tokenize it directly with the model."""
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    tokenize = tokenizer.model.tokenize
    byte_level_map = {
        ord(letter): pre_tokenize(letter)[0][0] for letter in PLAIN_LETTERS
    }
    ids, counts = [], []
    for word in words.to_numpy(zero_copy_only=False):
        tokens = tokenize(word if word.isascii() else word.translate(byte_level_map))
        ids += [token.id for token in tokens]
        counts.append(len(tokens))
    return ids, counts


def _tokenize(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the token count of each text."""
    ids_per_text = [
        encoding.ids
        for batch in _iter_text_batches(texts)
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]
    ids = np.fromiter(chain.from_iterable(ids_per_text), np.int32)
    return ids, np.fromiter(map(len, ids_per_text), np.int64)


def _iter_text_batches(texts: pa.Array) -> Iterator[list[str]]:
    # The library's Encoding objects are large, so use small batches to limit memory usage.
    for batch in TextArray.from_arrow(texts).groups(16 * 1024):
        yield batch.to_arrow().cast(pa.large_string()).to_numpy(
            zero_copy_only=False
        ).tolist()
