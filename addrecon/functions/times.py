"""Timestamp helpers. The register stores no time zone, so the session time zone is never used."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Partition column used to prune older rows, in yyyyMM format, e.g. 202402 for February 2024.
MONTH_COLUMN = "create_month"

_EPOCH_SQL = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.expr(
        f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'"
        if timestamp
        else "NULL::timestamp_ntz"
    )


def is_current() -> Column:
    """Check whether a register row is active. Any end date, even a future one, deactivates it."""
    return F.expr("end_date IS NULL")


def created_after(start: datetime | None) -> Column:
    """Check whether ``create_date`` is strictly after ``start``. True if ``start`` is None."""
    return (
        F.lit(True)
        if start is None
        else F.col("create_date") > timestamp_literal(start)
    )


def creation_month() -> Column:
    """Derive the ``MONTH_COLUMN`` value from ``create_date``."""
    return F.expr("100 * year(create_date) + month(create_date)")


def prune_month_partitions(df: DataFrame, start: datetime | None) -> DataFrame:
    """Prune partitions before the month of ``start``, if ``df`` has ``MONTH_COLUMN``."""
    if start is None or MONTH_COLUMN not in df.columns:
        return df
    return df.filter(F.col(MONTH_COLUMN) >= 100 * start.year + start.month)


def time_bucket_start(column: str, width: timedelta) -> Column:
    """Floor a timestamp to the start of its fixed-width time bucket, e.g. the hour."""
    interval_sql = f"INTERVAL {int(width.total_seconds())} SECONDS"
    return F.expr(
        f"{_EPOCH_SQL} + {interval_sql} * (({column} - {_EPOCH_SQL}) DIV {interval_sql})"
    )


def format_timestamp(column: str) -> Column:
    """Format a timestamp with microsecond precision: ``2024-02-01 00:00:00.000000``."""
    cast_sql = f"CAST({column} AS STRING)"
    return F.expr(
        f"concat(left({cast_sql}, 19), '.', rpad(substr({cast_sql}, 21), 6, '0'))"
    )
