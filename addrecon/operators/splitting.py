"""Split shared addresses so that updating one property does not affect the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from addrecon.functions.text import hash_columns
from addrecon.operators.skew import equal_by_hash, with_rank
from addrecon.operators.updates import revised_rows
from addrecon.schemas import ADDRESS_VALUES
from addrecon.settings import RunSettings
from addrecon.sources.extract import Register
from addrecon.sources.scratch import stage

#: New ids are allocated consecutively within a block of ``2 ** ID_BLOCK_BITS`` ids.
ID_BLOCK_BITS = 40


def plan_moves(updates: DataFrame, register: Register) -> DataFrame:
    """Add ``action``, ``old_address_id`` and the new ``address_id`` to the staged ``updates``.

    Updates are grouped by address and new values. If a group covers every property at the address,
    the address is updated ``IN_PLACE``. Otherwise each group is ``MOVED`` to a new address.
    """
    keys = ["old_address_id", "variant"]
    updates = updates.withColumnRenamed("address_id", "old_address_id")
    updates = updates.withColumn("variant", hash_columns(*ADDRESS_VALUES))
    property_counts = register.properties.groupBy(
        F.col("address_id").alias("old_address_id")
    ).count()
    moved_groups = (
        updates.groupBy(*keys)
        .count()
        .join(property_counts, ["old_address_id", "count"], "left_anti")
    )
    moved_groups = moved_groups.select(*keys, F.lit("MOVED").alias("action"))
    moved_groups = stage(
        with_rank(moved_groups, ["action"], [F.col(key) for key in keys], "number"),
        "moving",
    )
    last_used_id = _find_free_id_range(register, moved_groups.count())
    group_keys = {key: f"group_{key}" for key in keys}
    renamed_groups = moved_groups.withColumnsRenamed(group_keys)
    return updates.join(renamed_groups, equal_by_hash(group_keys), "left").selectExpr(
        "property_id",
        "coalesce(action, 'IN_PLACE') AS action",
        "old_address_id",
        f"coalesce(bigint('{last_used_id}') + number, old_address_id) AS address_id",
        *ADDRESS_VALUES,
    )


def apply_moves(
    register: Register, moves: DataFrame, settings: RunSettings
) -> dict[str, DataFrame]:
    """Return the ``addresses`` and ``properties`` rows to upsert. No rows are deleted."""
    moved = moves.filter("action = 'MOVED'")
    # Create each new address as a placeholder row with one update, even if many properties share it.
    new_addresses = moved.dropDuplicates(["address_id"])
    placeholders = new_addresses.select("address_id")
    addresses = revised_rows(
        register.addresses.unionByName(placeholders, allowMissingColumns=True),
        moves.filter("action = 'IN_PLACE'").union(new_addresses),
        settings,
    )
    new_assignments = moved.select("property_id", "address_id")
    properties = register.properties.drop("address_id").join(
        new_assignments, "property_id"
    )
    return {"addresses": addresses, "properties": properties}


def reverse_moves(properties: DataFrame, moves: DataFrame) -> DataFrame:
    """Return the moved properties with their original ``address_id`` restored."""
    moved = moves.filter("action = 'MOVED'")
    old_assignments = moved.selectExpr("property_id", "old_address_id AS address_id")
    return properties.drop("address_id").join(old_assignments, "property_id")


def _find_free_id_range(register: Register, num_ids: int) -> int:
    """Return an id followed by ``num_ids`` ids unused in both tables, even if the max id is taken."""
    used_ids = register.addresses.select("address_id").union(
        register.properties.select("address_id")
    )
    block_size = 1 << ID_BLOCK_BITS
    (last_used_id,) = (
        used_ids.groupBy(F.shiftright("address_id", ID_BLOCK_BITS))
        .agg(F.max("address_id").alias("last"))
        .filter(f"pmod(last, {block_size}) + {num_ids} < {block_size}")
        .agg(F.max("last"))
        .first()
    )
    if last_used_id is None and num_ids:
        raise OverflowError(
            f"the register has no {num_ids} consecutive address ids to spare"
        )
    return last_used_id or 0
