"""Token files store token IDs in document ID order and can be read with or without Spark."""

import random
import zlib
from collections import Counter
from itertools import accumulate, pairwise, product
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from addrecon.llm import queries, settings, token_files
from addrecon.llm.arrays import TextArray
from addrecon.llm.token_files import read_token_files, write_token_files
from addrecon.llm.word_tokenizer import PLAIN_LETTERS, WordTokenizer
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def encode_with_reference_tokenizer(texts, name=settings.WORD_TOKENIZER_FILE):
    reference_tokenizer = Tokenizer.from_file(settings.get_tokenizer_path(name))
    return [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


@pytest.fixture(scope="module")
def tokenizer():
    return WordTokenizer(settings.get_tokenizer_path(settings.WORD_TOKENIZER_FILE))


@pytest.mark.parametrize(
    "name, by_word",
    [(settings.WORD_TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)],
)
def test_token_ids_match_full_text_encoding(name, by_word):
    rng = random.Random(0)
    parts = [*"''stSJWIae  \n\x1c\x85 .,<=19éÉßÿ÷ΣςйЙİ漢🙂̸́̌̇̊\x00", "'LL", "re"]
    parts += ["<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(16))) for _ in range(20_000)]
    tokenizer = WordTokenizer(settings.get_tokenizer_path(name))
    ids, offsets = tokenizer.encode(TextArray.from_arrow(pa.array(texts)))
    assert tokenizer.by_word == by_word
    assert [
        ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == encode_with_reference_tokenizer(texts, name)


def test_plain_word_fast_path_matches_reference(tokenizer):
    texts = [
        f"{a}{b} {a}x{b} {a.upper()}{b}," for a, b in product(PLAIN_LETTERS, repeat=2)
    ]
    ids, offsets = tokenizer.encode(TextArray.from_arrow(pa.array(texts)))
    assert [
        ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == encode_with_reference_tokenizer(texts)


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, tmp_path, tokenizer, many_partitions
):
    rows = make_edge_case_rows() + [
        (100 - seed, generate_text(seed, 30)) for seed in range(40)
    ]
    output_dir = str(tmp_path / "a folder")
    write_token_files(
        with_conflicting_columns(make_documents_df(spark, rows)),
        output_dir,
        tokenizer,
        end_id=2,
    )
    result = read_token_files(spark, output_dir).orderBy("start").collect()
    doc_ids = [doc_id for doc_id, _ in rows]
    assert [row.doc_id for row in result] == [
        *sorted(i for i in doc_ids if i is not None),
        None,
    ]
    assert [row.start for row in result] == [
        0,
        *accumulate(len(row.token_ids) for row in result[:-1]),
    ]
    expected = zip(doc_ids, encode_with_reference_tokenizer(text for _, text in rows))
    assert Counter((row.doc_id, *row.token_ids) for row in result) == Counter(
        (doc_id, *tokens, 2) for doc_id, tokens in expected
    )


@pytest.mark.parametrize("end_id, token_type", [(2, "<u2"), (70_000, "<u4")])
def test_files_are_flat_arrays(
    spark, tmp_path, tokenizer, many_partitions, end_id, token_type
):
    texts = [generate_text(seed, 20) for seed in range(30)]
    write_token_files(
        make_documents_df(spark, list(enumerate(texts))),
        str(tmp_path),
        tokenizer,
        end_id,
    )
    shards = (
        spark.read.parquet(str(tmp_path / "manifest")).orderBy("position").collect()
    )
    sequences = []
    for shard in shards:
        assert (shard.token_type, shard.base) == (token_type, sum(map(len, sequences)))
        tokens = np.memmap(tmp_path / f"{shard.shard}.tokens", token_type, "r")
        offsets = np.memmap(tmp_path / f"{shard.shard}.offsets", "<u8", "r")
        sequences += [tokens[start:end].tolist() for start, end in pairwise(offsets)]
    assert len(shards) > 1
    assert sequences == [
        [*ids, end_id] for ids in encode_with_reference_tokenizer(texts)
    ]


def test_ignores_orphan_files_and_rejects_overwrite(spark, tmp_path, tokenizer):
    (tmp_path / "shard-000000-lost.tokens").write_bytes(b"\x01")
    docs = make_documents_df(spark, [(1, None)])
    write_token_files(docs, str(tmp_path), tokenizer, 2)
    assert read_token_files(spark, str(tmp_path)).collect() == [(1, 0, [2])]
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), tokenizer, 2)


@pytest.mark.parametrize(
    "scheme, in_arrow", [("s3a", "s3"), ("s3", "s3"), ("hdfs", "hdfs")]
)
def test_uri_schemes_are_normalized_for_arrow(monkeypatch, scheme, in_arrow):
    monkeypatch.setattr(token_files.fs, "FileSystem", SimpleNamespace(from_uri=str))
    assert (
        token_files._locate(f"{scheme}://corpus/tokens")
        == f"{in_arrow}://corpus/tokens"
    )


def test_query_returns_expected_offsets_and_checksums(spark, sample_dir):
    docs = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .orderBy("doc_id")
        .collect()
    )
    expected, start = [], 0
    for doc, ids in zip(
        docs, encode_with_reference_tokenizer(doc.text for doc in docs)
    ):
        expected.append(
            (doc.doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        start += len(ids) + 1
    assert sorted(queries.token_file_index(spark, sample_dir).collect()) == expected
