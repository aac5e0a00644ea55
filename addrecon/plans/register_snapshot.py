"""Load the register into a schema-validated snapshot, converting empty strings to null.

A snapshot is an extract stored in a read-optimised ``layout``, and can be used as the input to
any job.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from addrecon.functions.text import empty_to_null
from addrecon.schemas import SCHEMAS, get_string_columns
from addrecon.session import run_concurrently
from addrecon.sources.extract import (
    REGISTER_TABLES,
    Register,
    check_schemas,
    read_register,
    read_table,
    table_path,
)
from addrecon.sources.layout import write_with_layout
from addrecon.sources.published import PublishedTable


def get_snapshot_table(spark: SparkSession, snapshot_dir: str) -> PublishedTable:
    """Return the table of completed snapshots in a folder. Partial loads are excluded."""
    return PublishedTable(spark, f"{snapshot_dir}/snapshots")


def load_register(
    spark: SparkSession, input_dir: str, snapshot_dir: str, run_id: str
) -> DataFrame:
    """Publish the register's nine tables as the current snapshot and profile their columns.

    A missing column or wrong data type fails the load before anything is written. The result has
    one row per table and column, with the row count, the stored null count, and the number of
    those nulls that were converted from empty strings.
    """

    def read_schema_columns(data_dir: str, table: str) -> DataFrame:
        return read_table(spark, data_dir, table).select(*SCHEMAS[table].names)

    def load_table(folder: str, table: str) -> DataFrame:
        source_df = read_schema_columns(input_dir, table)
        write_with_layout(empty_to_null(source_df), table, table_path(folder, table))
        return _profile_columns(table, source_df, read_schema_columns(folder, table))

    tables = REGISTER_TABLES.values()
    check_schemas(spark, input_dir, tables)
    with get_snapshot_table(spark, snapshot_dir).publishing(run_id) as folder:
        profiles = run_concurrently(
            spark, [partial(load_table, folder, table) for table in tables]
        )
    return reduce(DataFrame.union, profiles)


def read_snapshot(spark: SparkSession, snapshot_dir: str) -> Register:
    """Read the latest snapshot."""
    return read_register(spark, get_snapshot_table(spark, snapshot_dir).folder())


def _profile_columns(
    table: str, source_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Count rows and nulls in the stored table, and empty strings in the source table."""
    string_columns = get_string_columns(source_df.schema)
    combined_df = stored_df.withColumn("is_stored", F.lit(True)).unionByName(
        source_df.select(*string_columns), allowMissingColumns=True
    )
    count_exprs = []
    for name in stored_df.columns:
        empty_count_expr = f"count_if({name} = '')" if name in string_columns else "0L"
        count_exprs.append(
            f"'{name}', count_if(is_stored AND {name} IS NULL), {empty_count_expr}"
        )
    return combined_df.selectExpr(
        "count(is_stored) AS row_count",
        f"stack({len(count_exprs)}, {', '.join(count_exprs)}) AS (column_name, null_count, emptied_count)",
    ).selectExpr(
        f"'{table}' AS table_name",
        "column_name",
        "row_count",
        "null_count",
        "emptied_count",
    )
