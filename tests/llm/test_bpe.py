"""Test that byte-level BPE matches tiktoken's token IDs and decodes back to the original bytes."""

import base64
import hashlib
import random
import sys
from itertools import accumulate, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken

from addrecon.llm import bpe, queries, settings
from addrecon.llm.arrays import TextArray
from addrecon.llm.piece_cache import PieceCache
from addrecon.llm.pretokenize import CharClass, Pretokenizer
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary(settings.get_tokenizer_path(settings.BYTE_RANKS_FILE))


@pytest.fixture(scope="module")
def library():
    lines = (
        Path(settings.get_tokenizer_path(settings.BYTE_RANKS_FILE))
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_pretokenizer_matches_reference_regex():
    rng = random.Random(0)
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("'srel1 \n.", repeat=length)
    ]
    alphabet = "''stmdrevlS  \n\t  \x1c\x85é漢٣½🙂́_-"
    texts += ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(5000)]
    text_array = TextArray.from_arrow(pa.array(texts))
    offsets = np.append(Pretokenizer().piece_starts(text_array), len(text_array.data))
    pieces = (
        TextArray(text_array.data, offsets).to_arrow().cast(pa.string()).to_pylist()
    )
    assert pieces == [
        piece for text in texts for piece in regex.findall(PRETOKENIZER_PATTERN, text)
    ]


@pytest.mark.parametrize("size", [1, 13, 16, 50])
def test_pretokenization_is_independent_of_window_size(size):
    rng = random.Random(size)
    parts = [*"'srel1 \n.é漢🙂\u3000", "'re", "'ll", "   ", "x" * 70, " " * 70]
    texts = ["".join(rng.choices(parts, k=rng.choice([0, 3, 400]))) for _ in range(40)]
    windows = list(Pretokenizer().pieces(TextArray.from_arrow(pa.array(texts)), size))
    pieces = [
        piece.decode() for window in windows for piece in window.to_arrow().to_pylist()
    ]
    assert pieces == [
        piece for text in texts for piece in regex.findall(PRETOKENIZER_PATTERN, text)
    ]
    assert all(
        len(window.data) <= size + 2 * (window.lengths[0] + 16) for window in windows
    )


def test_decoded_bytes_are_independent_of_batch_size(vocabulary, monkeypatch):
    token_ids = pa.array([[], [300, 5, 7000], None, list(range(500, 520)), [9], []])
    expected = vocabulary.spell(token_ids)
    monkeypatch.setattr(bpe, "SPELLED_TOKENS", 2)
    assert vocabulary.spell(token_ids) == expected


@pytest.mark.parametrize(
    "kind, pattern",
    [
        (CharClass.LETTER, r"\p{L}"),
        (CharClass.NUMBER, r"\p{N}"),
        (CharClass.WHITE, r"\s"),
    ],
)
def test_char_class_matches_tiktoken_for_every_code_point(kind, pattern):
    single_byte_ranks = {bytes([byte]): byte for byte in range(256)}
    filter_encoding = tiktoken.Encoding(
        "sieve", pat_str=pattern, mergeable_ranks=single_byte_ranks, special_tokens={}
    )
    all_chars = "".join(
        chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000
    )
    expected = set(map(ord, bytes(filter_encoding.encode_ordinary(all_chars)).decode()))
    assert (
        len(expected.symmetric_difference(np.flatnonzero(Pretokenizer().kinds == kind)))
        == 0
    )


def test_token_ids_match_tiktoken_when_cache_is_full(vocabulary, library):
    cache = PieceCache(vocabulary.merge, capacity=20)
    for seed in range(5):
        words = [*generate_text(seed, 200).split(), "ab" * 40, "=" * 47, "x" * 1000]
        ids, offsets = cache.lookup(TextArray.from_arrow(pa.array(words)))
        assert [
            ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == library.encode_ordinary_batch(words)


@pytest.mark.parametrize("window", [1000, bpe.LOOKUP_BYTES])
def test_edge_case_rows_round_trip_with_correct_offsets(
    spark, vocabulary, library, window
):
    rows = [*make_edge_case_rows(), (9, "it's <|endoftext|> we'll  \n 'd")]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows)).selectExpr(
        "*", "1 AS token_ids"
    )
    result = bpe.decode(
        bpe.encode(docs_df, vocabulary, window=window), vocabulary
    ).collect()
    assert [(row.doc_id, row.text) for row in result] == rows
    for row in result:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert row.token_ends == list(
            accumulate(map(len, library.decode_tokens_bytes(row.token_ids)))
        )
        assert row.decoded == (row.text or "").encode()
        assert row.result == "mine"


def test_invalid_utf8_bytes_are_replaced(spark, vocabulary):
    # The malformed text is synthetic.
    docs_df = spark.sql("SELECT CAST(X'61E2' AS string) AS text")
    assert (
        bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary).first().decoded
        == "a�".encode()
    )


def test_decode_raises_on_unknown_token_id(spark, vocabulary):
    with pytest.raises(Exception, match="out of bounds"):
        bpe.decode(spark.sql("SELECT array(60000) AS token_ids"), vocabulary).collect()


def test_query_digests_match_tiktoken(spark, sample_dir, library):
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = set()
    for doc_id, text in texts.items():
        ids = library.encode_ordinary(text)
        digests = (
            hashlib.sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), text)
        )
        expected.add((doc_id, len(ids), *digests))
    assert set(queries.bpe_round_trip(spark, sample_dir).collect()) == expected
