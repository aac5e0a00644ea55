"""Helpers for comparing query results and inspecting physical plans."""

from collections import Counter

import duckdb

from addrecon.queries.definitions import load_sql_definition
from addrecon.schemas import SCHEMAS
from addrecon.sources.extract import table_path


def to_multiset(rows):
    """Return the rows as a multiset for order-independent comparison, with floats rounded."""
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def index_by_key(df, key):
    """Collect a DataFrame into a dict keyed by a column, which must be unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def run_duckdb_query(data_dir, sql):
    """Run a DuckDB query against an extract and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def get_reference_rows(data_dir, query_name, columns="*"):
    """Run a query's reference SQL definition in DuckDB and return the rows."""
    return run_duckdb_query(
        data_dir, f"SELECT {columns} FROM ({load_sql_definition(query_name)})"
    )[1]


def get_physical_plan(df):
    """Return the physical plan of a DataFrame as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_with_plan_leaves(df):
    """Return the rows as a multiset, and the leaf nodes (stages or scans) of the final stage."""
    rows = df.collect()
    plan = df._jdf.queryExecution().executedPlan().executedPlan().plan()
    leaves = plan.collectLeaves()
    return to_multiset(rows), [leaves.apply(index) for index in range(leaves.size())]


def find_table_scans(plans, table):
    """Return the FileScan lines in the plans that read the given extract table."""
    lines = (line for plan in plans for line in plan.splitlines())
    return [
        line for line in lines if "FileScan" in line and f"/{table}.parquet" in line
    ]
