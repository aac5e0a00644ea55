"""Row-level diffs between two snapshots of a table, for keeping downstream copies in sync."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from addrecon.functions.text import empty_to_null


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows that differ between two snapshots whose first column is the primary key.

    ``change`` is ``ADDED``, ``REMOVED`` or ``CHANGED``. ``fields`` lists the changed columns in
    alphabetical order. ``before`` and ``after`` are structs of the non-key columns, and are null
    where the row is absent. Empty strings are compared and returned as null.
    """
    key, *value_columns = before.columns
    old_df, new_df = (
        empty_to_null(df).select(key, F.struct(*value_columns).alias(side))
        for side, df in (("before", before), ("after", after))
    )
    old_row, new_row = F.col("before"), F.col("after")
    change_type = (
        F.when(old_row.isNull(), "ADDED")
        .when(new_row.isNull(), "REMOVED")
        .otherwise("CHANGED")
    )
    fields = F.array(
        *(
            F.when(~old_row[name].eqNullSafe(new_row[name]), name)
            for name in sorted(value_columns)
        )
    )
    return (
        old_df.join(new_df, key, "full")
        .filter(~old_row.eqNullSafe(new_row))
        .select(
            key,
            change_type.alias("change"),
            F.array_compact(fields).alias("fields"),
            old_row,
            new_row,
        )
    )
