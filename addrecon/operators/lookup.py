"""Two-step authority lookup: lot keys to property ids, then property ids to principal addresses."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from addrecon.functions.keys import has_propid, is_principal, unique_id
from addrecon.functions.text import empty_to_null
from addrecon.operators.bloom import rows_with_keys
from addrecon.schemas import AUTHORITY_COLUMNS, SCHEMAS, XREF_COLUMNS
from addrecon.sources.extract import read_tables
from addrecon.sources.scratch import stage

AUTHORITY_TABLES = ("lot_xref", "authority_address")


@dataclass(frozen=True)
class IncompleteLookups:
    """The ``ptlotsecpn`` and ``objectid`` values whose responses could only be partially read."""

    lot_keys: DataFrame
    records: DataFrame


class Authority(Protocol):
    """A lookup source, either snapshot tables or a live service. Results may contain duplicates."""

    doubts: IncompleteLookups | None

    def lot_xref(self, lot_keys: DataFrame) -> DataFrame:
        """Return the cross-reference rows for the ``ptlotsecpn`` values in ``lot_keys``."""

    def principal_addresses(self, propids: DataFrame) -> DataFrame:
        """Return the principal records for the ``propid`` values in ``propids``."""


@dataclass(frozen=True)
class AuthoritySnapshot:
    """Both authority layers as tables, so that each lookup is a filtered semi join."""

    xref: DataFrame
    addresses: DataFrame
    doubts: IncompleteLookups | None = None

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> AuthoritySnapshot:
        """Read the snapshot from the extract in ``data_dir``."""
        return cls(*read_tables(spark, data_dir, *AUTHORITY_TABLES))

    @classmethod
    def empty(cls, spark: SparkSession) -> AuthoritySnapshot:
        """Create a snapshot with empty tables."""
        return cls(*(spark.range(0).to(SCHEMAS[table]) for table in AUTHORITY_TABLES))

    def lot_xref(self, lot_keys: DataFrame) -> DataFrame:
        """Return the cross-reference rows for the ``ptlotsecpn`` values in ``lot_keys``."""
        return rows_with_keys(self.xref, lot_keys, "ptlotsecpn")

    def principal_addresses(self, propids: DataFrame) -> DataFrame:
        """Return the principal records for the ``propid`` values in ``propids``."""
        return rows_with_keys(self.addresses.filter(is_principal()), propids, "propid")


@dataclass(frozen=True)
class Lookup:
    """Candidates and the authority's lookup results for their lots.

    Attributes:
        candidates: Rows with at least a property, a party, an address id and a lot key.
        xref: The result of ``find_propids``.
        records: The result of ``find_records``.
    """

    candidates: DataFrame
    xref: DataFrame
    records: DataFrame


def find_propids(candidates: DataFrame, authority: Authority) -> DataFrame:
    """Return the distinct cross-reference rows with a ``propid`` for the candidates' lots."""
    xref = authority.lot_xref(candidates.select("ptlotsecpn")).filter(has_propid())
    return xref.select(*XREF_COLUMNS).distinct().withColumn("unique_id", unique_id())


def find_records(
    xref: DataFrame, authority: Authority, attributes: Sequence[str] = AUTHORITY_COLUMNS
) -> DataFrame:
    """Return the deduplicated principal records for the properties in ``xref``.

    The lookup is by ``propid`` only, so one unit of a strata estate returns the whole estate.
    The output columns are ``objectid``, the requested ``attributes`` and ``unique_id``.
    """
    principal_records = authority.principal_addresses(xref.select("propid"))
    columns = dict.fromkeys(("objectid", *attributes))
    # A struct is copied and compared as one value, which is much faster than column by column.
    record = F.struct(*columns, unique_id().alias("unique_id")).alias("record")
    return empty_to_null(principal_records.select(record).distinct().select("record.*"))


def look_up(
    candidates: DataFrame,
    authority: Authority,
    attributes: Sequence[str] = AUTHORITY_COLUMNS,
) -> Lookup:
    """Run both lookups. Each step is staged, so the large tables or the service are read once."""
    candidates = stage(candidates, "candidates")
    xref = stage(find_propids(candidates, authority), "xref")
    return Lookup(
        candidates, xref, stage(find_records(xref, authority, attributes), "records")
    )
