"""Tables that scale with the register must not be broadcast, even when they are small on disk."""

import re
from itertools import takewhile

import pytest
from pyspark.sql.types import LongType

from addrecon.operators import candidates, splitting, type_lists, updates
from addrecon.operators.lookup import AuthoritySnapshot
from addrecon.queries.common import DEFAULT_SETTINGS
from addrecon.schemas import SCHEMAS
from addrecon.sources.extract import read_register
from tests.compare import get_physical_plan
from tests.extracts import ExtractBuilder

LOOKUP_TABLES = {"reg_code", "reg_suburb"}


@pytest.fixture(scope="module")
def compact_dir(tmp_path_factory):
    """Write ID-only tables that take megabytes in memory but a fraction of that on disk."""
    extract = ExtractBuilder().with_lists()
    for table in SCHEMAS.keys() - LOOKUP_TABLES - {"service_response"}:
        id_columns = [
            field.name for field in SCHEMAS[table] if field.dataType == LongType()
        ]
        extract.rows[table] = [
            dict.fromkeys(id_columns, row_id) for row_id in range(20_000)
        ]
    return extract.write(tmp_path_factory.mktemp("compact"))


@pytest.fixture
def register(spark, compact_dir, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "400k",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    return read_register(spark, compact_dir)


def find_broadcast_tables(df):
    """Return the tables scanned under any BroadcastExchange in the physical plan."""
    lines = get_physical_plan(df).splitlines()
    tables = set()
    for index, line in enumerate(lines):
        if (depth := line.find("BroadcastExchange")) >= 0:
            subtree = takewhile(
                lambda next_line: not next_line[:depth].strip(" :"), lines[index + 1 :]
            )
            tables.update(re.findall(r"/(\w+)\.parquet", "".join(subtree)))
    return tables


def test_candidate_selection_broadcasts_only_lookup_tables(register):
    assert (
        find_broadcast_tables(candidates.candidate_lots(register, DEFAULT_SETTINGS))
        == LOOKUP_TABLES
    )


def test_change_log_does_not_broadcast_addresses(register):
    assert not find_broadcast_tables(
        updates.change_log(register.addresses, register.addresses)
    )


def test_alias_mining_broadcasts_only_code_table(spark, compact_dir, register):
    aliases_df = type_lists.mine_aliases(
        register, AuthoritySnapshot.read(spark, compact_dir)
    )
    assert find_broadcast_tables(aliases_df) == {"reg_code"}


def test_split_does_not_broadcast_addresses_or_properties(register):
    moves_df = register.addresses.selectExpr(
        "*", "address_id AS property_id", "'MOVED' AS action"
    )
    for df in splitting.apply_moves(register, moves_df, DEFAULT_SETTINGS).values():
        assert not find_broadcast_tables(df)


def test_rollback_does_not_broadcast_addresses(register):
    change_log_df = updates.change_log(register.addresses, register.addresses)
    assert not find_broadcast_tables(
        updates.build_restored_rows(register.addresses, change_log_df)
    )


def test_property_history_does_not_broadcast_addresses_or_properties(register):
    assert not find_broadcast_tables(
        updates.with_addresses(register.properties, register.addresses)
    )
