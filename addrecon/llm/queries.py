"""Queries that run each corpus operator with production settings, given ``(spark, data_dir)``.

``data_dir`` contains the tables ``documents``, ``labels``, ``embeddings`` and ``pages``. Where an
operator's output is large, the query returns digests that can be compared across runs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from addrecon.llm import bpe, repeats, settings
from addrecon.llm.arrays import from_lists
from addrecon.llm.embedding_dedup import cluster_embeddings
from addrecon.llm.html_text import (
    extract_text,
    fit_extractor,
    label_by_markup,
    sample_training_pages,
)
from addrecon.llm.language import fit_language_model, identify_languages
from addrecon.llm.mixing import plan_mix
from addrecon.llm.neighbour_graph import build_graph
from addrecon.llm.neighbour_search import search_with_target_recall
from addrecon.llm.runtime import call_arrow_udf, stage
from addrecon.llm.sharding import plan_shards
from addrecon.llm.simhash import cluster_by_simhash
from addrecon.llm.tables import read_corpus_table
from addrecon.llm.token_files import read_token_files, write_token_files
from addrecon.llm.toxicity import fit_toxicity_model, score_toxicity
from addrecon.llm.word_tokenizer import WordTokenizer
from addrecon.sources.scratch import new_scratch_path


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded bytes."""
    vocabulary = bpe.read_vocabulary(
        settings.get_tokenizer_path(settings.BYTE_RANKS_FILE, tokenizer_dir)
    )
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum."""
    tokenizer = WordTokenizer(
        settings.get_tokenizer_path(settings.WORD_TOKENIZER_FILE, tokenizer_dir)
    )
    output_dir = new_scratch_path(spark, "token_files")
    docs_df = read_corpus_table(spark, data_dir, "documents")
    write_token_files(docs_df, output_dir, tokenizer, settings.EOS_TOKEN_ID)
    return read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        F.size("token_ids").cast("long").alias("n_tokens"),
        call_arrow_udf(_compute_checksums, "long", F.col("token_ids")).alias(
            "ids_crc32"
        ),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's total and target, and the words sampled."""
    plan_df = plan_mix(
        read_corpus_table(spark, data_dir, "documents"), settings.MIX_CONFIG
    )
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(positions) AS taken",
        "source",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with the shard balancing criterion as ``law``.

    ``grown_shard`` is null, because adding a shard would move rows between all existing shards.
    """
    plan_df = plan_shards(
        read_corpus_table(spark, data_dir, "documents"), settings.SHARDING_CONFIG
    )
    return plan_df.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit(settings.SHARDING_CONFIG.balance).alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate cluster."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    clusters_df = cluster_by_simhash(
        docs_df, settings.SHINGLE_WORDS, settings.SIMHASH_RADIUS
    )
    return clusters_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is duplicated elsewhere, and a digest of the remainder.

    Repeats made of many short words can fall below ``MIN_REPEAT_BYTES``, so the output also has the
    passage count and bytes under the broader rule that the pipeline uses for removal. Passages are
    found first. Every long repeat lies within one, so only texts with a long passage are rescanned.
    """
    docs_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    has_long_passage = f"exists(passages, span -> span.end - span.start >= {settings.MIN_REPEAT_BYTES})"
    passages_df = repeats.find_repeated_passages(
        docs_df, settings.PASSAGE_WINDOW, settings.PASSAGE_THRESHOLD
    ).selectExpr(
        "doc_id",
        "passages",
        "bigint(nvl(octet_length(text), 0)) AS n_bytes",
        f"IF({has_long_passage}, NULL, sha2(nvl(text, ''), 256)) AS untouched_sha256",
        f"IF({has_long_passage}, text, NULL) AS text",
    )
    span_bytes_sql = (
        "aggregate({}, 0L, (total, span) -> total + span.end - span.start)".format
    )
    return repeats.find_repeated_spans(
        stage(passages_df, "passages"), settings.MIN_REPEAT_BYTES
    ).selectExpr(
        "doc_id",
        "n_bytes",
        f"{span_bytes_sql('spans')} AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "nvl(untouched_sha256, sha2(kept, 256)) AS kept_sha256",
        "bigint(size(passages)) AS n_passages",
        f"{span_bytes_sql('passages')} AS n_passage_bytes",
        "size(passages) > 0 AS has_repeated_passage",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier fitted on the training split."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    train_labels_df = read_corpus_table(spark, data_dir, "labels").filter(
        ~settings.is_held_out()
    )
    return score_toxicity(docs_df, fit_toxicity_model(docs_df, train_labels_df)).select(
        "doc_id",
        settings.is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= settings.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network fitted on the training split."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(docs_df.filter(~settings.is_held_out()))
    held_out = settings.is_held_out().alias("held_out")
    return identify_languages(docs_df, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model fitted on labels derived from page markup."""
    pages_df = read_corpus_table(spark, data_dir, "pages")
    model = fit_extractor(label_by_markup(sample_training_pages(pages_df)))
    return extract_text(pages_df, model).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours, by inner product, of every 20th embedding.

    Every row also includes the overall ``recall``, measured against a brute-force search.
    """
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    queries_df = embeddings_df.filter(F.col("vec_id") % settings.QUERY_STRIDE == 0)
    result = search_with_target_recall(
        build_graph(embeddings_df), queries_df, settings.NUM_NEIGHBOURS
    )
    return result.neighbours.withColumn("recall", F.lit(result.recall))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count within its label, and its cluster representative."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    return cluster_embeddings(embeddings_df, settings.DUPLICATE_COSINE_THRESHOLD)


def _compute_checksums(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Compute the CRC-32 of each list of token ids, encoded as little-endian 32-bit integers."""
    for ids, offsets in map(from_lists, arrays):
        ids = ids.to_numpy().astype("<u4")
        yield pa.array(
            [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)], pa.int64()
        )
