"""Reader for corpus tables, each stored as a Parquet file or directory ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from addrecon.session import JOB_SETTINGS, set_defaults
from addrecon.sources.extract import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Apply defaults for unset session configs and read a table with its inferred schema."""
    set_defaults(spark, JOB_SETTINGS)
    return spark.read.parquet(table_path(data_dir, table))
