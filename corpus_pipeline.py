"""Build a tokenised training mix from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus
tables. Every stage except the last preserves the ``documents`` schema.

    spark-submit corpus_pipeline.py INPUT_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from addrecon.llm import bpe, settings
from addrecon.llm.mixing import mix_sources
from addrecon.llm.prefix_sums import with_stored_positions
from addrecon.llm.repeats import remove_repeats
from addrecon.llm.runtime import stage
from addrecon.llm.simhash import drop_near_duplicates
from addrecon.llm.tables import read_corpus_table
from addrecon.llm.toxicity import drop_toxic, fit_toxicity_model
from addrecon.session import build_session


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on ``labels``. Keep empty texts."""
    train_labels = read_corpus_table(spark, sf_dir, "labels").filter(
        ~settings.is_held_out()
    )
    model = fit_toxicity_model(
        read_corpus_table(spark, sf_dir, "documents"), train_labels
    )
    return drop_toxic(docs, model, settings.TOXICITY_THRESHOLD)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster. Texts without words form a single cluster."""
    return drop_near_duplicates(docs, settings.SHINGLE_WORDS, settings.SIMHASH_RADIUS)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, drop documents emptied as a result, and recompute ``n_chars``."""
    deduped = remove_repeats(docs, settings.PASSAGE_WINDOW, settings.PASSAGE_THRESHOLD)
    return deduped.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def mixed_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share of words. Upsampled documents get a row per copy."""
    return mix_sources(docs, settings.MIX_CONFIG)


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids and flag whether they round-trip. Null text is treated as empty.

    ``position`` numbers the rows in mix order, where every prefix matches the target proportions.
    """
    vocabulary = bpe.read_vocabulary(
        settings.get_tokenizer_path(settings.BYTE_RANKS_FILE)
    )
    return bpe.encode(with_stored_positions(docs), vocabulary, verify=True).selectExpr(
        "doc_id",
        "lang",
        "source",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "round_trips",
        "position",
    )


STAGES = [
    ("toxicity", without_toxic_documents),
    ("simhash_near_dedup", without_near_duplicates),
    ("suffix_array_dedup", without_repeated_passages),
    ("source_mixing", mixed_to_targets),
    ("byte_level_bpe", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenised mix."
    )
    parser.add_argument(
        "input", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
