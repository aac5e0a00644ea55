"""Shared helpers for the built-in queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from addrecon.operators.candidates import candidate_lots
from addrecon.operators.lookup import AuthoritySnapshot, Lookup, look_up
from addrecon.plans.outputs import RunOutputs
from addrecon.schemas import ADDRESS_ATTRIBUTES
from addrecon.settings import RunSettings
from addrecon.sources.extract import Register, read_register
from addrecon.sources.scratch import new_scratch_path

#: Default query settings. The timestamp is fixed so that results are reproducible.
DEFAULT_SETTINGS = RunSettings(as_of=datetime(2024, 2, 1))


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a new scratch path if none is given."""
    return output_dir or new_scratch_path(spark, "output")


def get_run_outputs(spark: SparkSession, output_dir: str | None) -> RunOutputs:
    """Return the output tables in ``output_dir``, or in a new scratch folder if none is given."""
    return RunOutputs(spark, resolve_output_dir(spark, output_dir))


def load_register_and_lookup(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings,
    attributes: Sequence[str] = ADDRESS_ATTRIBUTES,
    candidate_selector: Callable[[Register, RunSettings], DataFrame] = candidate_lots,
) -> tuple[Register, Lookup]:
    """Read an extract's register and look up its candidates, fetching only ``attributes``."""
    register = read_register(spark, data_dir)
    return register, look_up(
        candidate_selector(register, settings),
        AuthoritySnapshot.read(spark, data_dir),
        attributes,
    )
