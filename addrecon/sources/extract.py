"""Read an extract: a directory with one ``<table>.parquet`` file or directory per table."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from addrecon.schemas import SCHEMAS
from addrecon.session import (
    EXTRACT_SETTINGS,
    JOB_SETTINGS,
    run_concurrently,
    set_defaults,
)
from addrecon.sources.layout import read_with_layout

#: Maps each ``Register`` attribute to its table name.
REGISTER_TABLES = {
    "properties": "reg_property",
    "addresses": "reg_address",
    "suburbs": "reg_suburb",
    "codes": "reg_code",
    "lots": "reg_lot",
    "property_lots": "reg_property_lot",
    "responsibilities": "reg_responsibility",
    "changes": "reg_change",
    "events": "reg_change_event",
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a stored table or has the wrong type."""


@dataclass(frozen=True)
class Register:
    """The nine tables of the property register."""

    properties: DataFrame
    addresses: DataFrame
    suburbs: DataFrame
    codes: DataFrame
    lots: DataFrame
    property_lots: DataFrame
    responsibilities: DataFrame
    changes: DataFrame
    events: DataFrame

    @classmethod
    def from_reader(cls, reader: Callable[[str], DataFrame]) -> Register:
        """Build a register by calling ``reader`` with each table name."""
        return cls(
            **{attribute: reader(table) for attribute, table in REGISTER_TABLES.items()}
        )


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table within an extract."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one table with its declared schema.

    Every job starts here, so this also applies any ``JOB_SETTINGS`` and ``EXTRACT_SETTINGS``
    that are not already set on a caller-provided session.
    """
    set_defaults(spark, JOB_SETTINGS | EXTRACT_SETTINGS)
    return read_with_layout(spark, table, table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_register(spark: SparkSession, data_dir: str) -> Register:
    """Read the register's tables."""
    return Register.from_reader(partial(read_table, spark, data_dir))


def check_schemas(spark: SparkSession, data_dir: str, tables: Iterable[str]) -> None:
    """Validate the stored schemas, raising a ``SchemaMismatch`` that lists every mismatch.

    Missing Parquet columns are read as null. A missing road name column would make every address
    look incomplete, so jobs that write validate their input first.
    """

    def find_mismatches(table: str) -> list[str]:
        actual = dict(spark.read.parquet(table_path(data_dir, table)).dtypes)
        # Session config determines whether timestamps are inferred with or without a time zone.
        actual |= {
            name: "timestamp_ntz"
            for name, dtype in actual.items()
            if dtype == "timestamp"
        }
        expected = {
            field.name: field.dataType.simpleString() for field in SCHEMAS[table]
        }
        return [
            f"{table}.{name} should be {dtype} but is {actual.get(name, 'missing')}"
            for name, dtype in expected.items()
            if actual.get(name) != dtype
        ]

    results = run_concurrently(
        spark, [partial(find_mismatches, table) for table in tables]
    )
    mismatches = [
        mismatch for table_mismatches in results for mismatch in table_mismatches
    ]
    if mismatches:
        raise SchemaMismatch("; ".join(mismatches))
