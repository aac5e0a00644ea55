"""Intermediate tables in the cluster's shared checkpoint directory.

A staged table is read from storage instead of being recomputed or cached on executors, so it is
computed once for all consumers and survives executor loss.
"""

from __future__ import annotations

import re
import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """A new path, unused so far, in the shared folder that ``spark.checkpoint.dir`` names."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = _get_local_scratch_root()
    return f"{root.rstrip('/')}/addrecon-{sc.applicationId}/{name}-{uuid4().hex}"


def stage(rows: DataFrame, name: str) -> DataFrame:
    """Eagerly materialize ``rows`` as Parquet and return a DataFrame that reads them back."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@cache
def _get_local_scratch_root() -> str:
    """Return a temporary directory for local-mode sessions without a checkpoint directory."""
    return tempfile.mkdtemp(prefix="addrecon-")
