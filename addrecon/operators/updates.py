"""Apply valid updates to the address table and track the resulting changes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from addrecon.functions.addresses import address_label
from addrecon.functions.text import empty_to_null, hash_columns
from addrecon.functions.times import timestamp_literal, format_timestamp
from addrecon.operators.matching import VALID
from addrecon.operators.skew import join_stored_table
from addrecon.schemas import ADDRESS_VALUES
from addrecon.settings import RunSettings

#: The columns that an update may change: all but ``address_id`` and ``lot_no``.
UPDATED_COLUMNS = (*ADDRESS_VALUES, "version_no", "update_user", "update_date")


def get_valid_updates(decisions: DataFrame) -> DataFrame:
    """Return one row per valid property, with the new address values from its record."""
    valid_decisions = decisions.filter(f"outcome = '{VALID}'")
    return valid_decisions.select(
        "property_id", "address_id", "objectid", "new_address.*"
    )


def revised_rows(
    addresses: DataFrame, updates: DataFrame, settings: RunSettings
) -> DataFrame:
    """Build the new row for each address that has an update. ``updates`` may be a stream.

    When several properties share an address, the highest ``property_id`` supplies all the values,
    and its nulls overwrite stored values. The version is still incremented once per update.
    """
    winning_updates = updates.groupBy("address_id").agg(
        F.expr(f"max_by(struct({', '.join(ADDRESS_VALUES)}), property_id) AS winner"),
        F.count("*").alias("updates"),
    )
    stored_rows = addresses.select("address_id", "lot_no", "version_no")
    return join_stored_table(winning_updates, stored_rows, "address_id").select(
        "address_id",
        "lot_no",
        "winner.*",
        F.expr("coalesce(version_no, 0) + updates AS version_no"),
        F.lit(settings.audit_user).alias("update_user"),
        timestamp_literal(settings.as_of).alias("update_date"),
    )


def replace_rows(addresses: DataFrame, revised: DataFrame) -> DataFrame:
    """Upsert the ``revised`` rows into the address table by ``address_id``.

    Only the revised ids are joined to the wide table; all other rows pass through unchanged.
    """
    return addresses.join(revised, "address_id", "left_anti").unionByName(revised)


def build_corrected_rows(
    addresses: DataFrame, updates: DataFrame, settings: RunSettings
) -> DataFrame:
    """Build the new row for each address whose winning update differs from its stored values.

    Empty strings are treated as null. A correction increments the version by one, regardless of
    how many updates the address has.
    """
    address_struct = F.struct(*ADDRESS_VALUES)
    winning_updates = updates.groupBy("address_id").agg(
        F.max("property_id").alias("property_id"),
        F.max_by(address_struct, "property_id").alias("wanted"),
    )
    stored_rows = empty_to_null(addresses).select(
        "address_id", address_struct.alias("stored")
    )
    outdated = join_stored_table(winning_updates, stored_rows, "address_id").filter(
        "wanted IS DISTINCT FROM stored"
    )
    return revised_rows(addresses, outdated.select("*", "wanted.*"), settings)


def change_log(addresses: DataFrame, revised: DataFrame) -> DataFrame:
    """Return one row per filled, replaced or erased value, with old and new values as strings."""
    # Spark estimates any array's size as one element, so build the old-value array after the join.
    old_rows = addresses.select("address_id", *UPDATED_COLUMNS)
    new_rows = revised.select("address_id", _values_as_text().alias("new_value"))
    return (
        join_stored_table(new_rows, old_rows, "address_id")
        .withColumn("old_value", _values_as_text())
        .withColumn("column_name", F.lit(list(UPDATED_COLUMNS)))
        .select(
            "address_id",
            F.inline(F.arrays_zip("column_name", "old_value", "new_value")),
        )
        .filter("old_value IS DISTINCT FROM new_value")
        .selectExpr(
            "*",
            """CASE WHEN old_value IS NULL THEN 'FILLED'
                    WHEN new_value IS NULL THEN 'ERASED'
                    ELSE 'REPLACED' END AS change""",
        )
    )


def build_restored_rows(addresses: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the addresses in one run's change log, rolled back to their old values.

    An address is skipped unless every value the run wrote is unchanged, including its timestamp and
    version. Checking the version alone is not enough, as another run may reach the same number.
    """
    changes_by_address = changes.groupBy("address_id").agg(
        F.expr("map_from_entries(collect_list(struct(column_name, old_value))) AS old"),
        F.expr("collect_list(struct(column_name, new_value)) AS written"),
    )
    current_values = F.map_from_arrays(F.lit(list(UPDATED_COLUMNS)), _values_as_text())
    is_unchanged = F.forall(
        "written",
        lambda change: current_values[change.column_name].eqNullSafe(change.new_value),
    )
    restorable = join_stored_table(changes_by_address, addresses, "address_id").filter(
        is_unchanged
    )
    return restorable.selectExpr(
        *(
            f"IF(map_contains_key(old, '{name}'), old['{name}']::{data_type}, {name}) AS {name}"
            for name, data_type in addresses.dtypes
        )
    )


def with_addresses(
    properties: DataFrame, addresses: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each ``property_id`` and ``address_id`` to the address's version, suburb and label."""
    output_columns = ("property_id", "address_id", "version_no", "suburb_id", "address")
    labelled = addresses.withColumn("address", address_label())
    return (
        properties.select(*output_columns[:2])
        .join(labelled, "address_id", how)
        .select(*output_columns)
    )


def build_address_history(
    tables: Sequence[tuple[str, str | None, DataFrame]],
) -> DataFrame:
    """Build the history of every address from an initial table and the later writes to it.

    ``tables`` holds ``(run_id, base_run_id, rows)`` tuples in write order. A row is kept if it is
    the first for its address, or changes the version, suburb or label.
    """
    state = F.struct("version_no", "suburb_id", "address")
    versions = (
        addresses.select(
            "address_id",
            F.lit(run_id).alias("run_id"),
            F.lit(base_run_id).cast("string").alias("base_run_id"),
            F.lit(position).alias("position"),
            "version_no",
            "suburb_id",
            address_label().alias("address"),
        )
        for position, (run_id, base_run_id, addresses) in enumerate(tables)
    )
    address_window = Window.partitionBy("address_id").orderBy("position")
    return (
        reduce(DataFrame.union, versions)
        .withColumn("before", F.lag(state).over(address_window))
        .filter(~state.eqNullSafe(F.col("before")))
        .withColumn("position", F.lead("run_id").over(address_window))
        .withColumnRenamed("position", "superseded_by")
        .drop("before")
    )


def shared_address_conflicts(updates: DataFrame, properties: DataFrame) -> DataFrame:
    """Report the winning property, variant count and overridden count of multi-update addresses."""
    conflicts = (
        updates.groupBy("address_id", hash_columns(*ADDRESS_VALUES))
        .agg(F.count("*").alias("alike"), F.max("property_id").alias("property_id"))
        .groupBy("address_id")
        .agg(
            F.sum("alike").alias("updates"),
            F.max("property_id").alias("winner_property_id"),
            F.count("*").alias("variants"),
            F.expr("sum(alike) - max_by(alike, property_id) AS overridden"),
        )
        .filter("updates > 1")
    )
    property_counts = properties.groupBy("address_id").agg(
        F.count("*").alias("properties_at_address")
    )
    return conflicts.join(property_counts, "address_id")


def _values_as_text() -> Column:
    return F.array(
        *(
            (
                format_timestamp(name)
                if name == "update_date"
                else F.expr(f"nullif(string({name}), '')")
            )
            for name in UPDATED_COLUMNS
        )
    )
