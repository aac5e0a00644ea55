"""Three-way merge of a newer extract into the published register.

Each function takes up to three versions of a table: ``base`` from the last ingested extract
(aliased ``known`` in SQL), ``incoming`` from the newer one (aliased ``given``), and ``published``.
Differences between base and incoming are upstream edits in the register. Differences between base
and published are local repairs. On conflict, the upstream edit always takes precedence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from addrecon.functions.text import hash_columns
from addrecon.operators.bloom import bloom_prefilter
from addrecon.operators.skew import join_summary
from addrecon.schemas import SCHEMAS
from addrecon.sources.ranged import REMOVED, build_changeset
from addrecon.sources.scratch import stage

#: Matches the actions for which the incoming extract takes precedence.
_IS_APPLIED_ACTION_SQL = "action IN ('NEW', 'CONFLICT', 'EDITED', 'REMOVED')"


def compare_addresses(
    base: DataFrame, incoming: DataFrame, published: DataFrame
) -> DataFrame:
    """Return each address's ``action`` and ``is_repaired`` flag. Only row hashes are shuffled.

    An address in the incoming extract is ``NEW``, ``EDITED``, ``REPAIRED``, a ``CONFLICT`` if both
    edited and repaired, or ``UNCHANGED``. An address missing from it was either ``REMOVED`` or
    ``CREATED`` locally by a split. Empty strings are treated as null.
    """
    key, *value_columns = SCHEMAS["reg_address"].names
    row_hash = hash_columns(
        *(F.expr(f"nullif(string({name}), '') AS {name}") for name in value_columns)
    )
    return (
        base.select(key, row_hash.alias("known"))
        .unionByName(
            incoming.select(key, row_hash.alias("given")), allowMissingColumns=True
        )
        .unionByName(
            published.select(key, row_hash.alias("published")), allowMissingColumns=True
        )
        .groupBy(key)
        .agg(
            *(
                F.max(version).alias(version)
                for version in ("known", "given", "published")
            )
        )
        .withColumn("is_repaired", F.expr("published IS DISTINCT FROM known"))
        .selectExpr(
            key,
            """CASE WHEN given IS NULL THEN IF(known IS NULL, 'CREATED', 'REMOVED')
                    WHEN known IS NULL THEN 'NEW'
                    WHEN given <> known THEN IF(is_repaired, 'CONFLICT', 'EDITED')
                    ELSE IF(is_repaired, 'REPAIRED', 'UNCHANGED') END AS action""",
            "is_repaired",
        )
    )


def get_address_changes(address_diff: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming changeset, which applies to both the base and the published addresses."""
    return build_changeset(incoming, address_diff.filter(_IS_APPLIED_ACTION_SQL))


def conflicts(
    address_diff: DataFrame, incoming: DataFrame, published: DataFrame
) -> DataFrame:
    """Return each repair that the merge discards, with the row that replaces it, if any."""
    conflict_keys = address_diff.filter(
        f"is_repaired AND {_IS_APPLIED_ACTION_SQL}"
    ).select("address_id", "action")
    conflict_keys = stage(conflict_keys, "lost_repairs")

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        values = F.struct(*df.drop("address_id").columns).alias(name)
        return bloom_prefilter(df, conflict_keys, "address_id").select(
            "address_id", values
        )

    dropped = pack_values(published, "dropped_repair")
    replacements = pack_values(incoming, "register_values")
    return conflict_keys.join(dropped, "address_id").join(
        replacements, "address_id", "left"
    )


def get_property_changes(
    base: DataFrame, incoming: DataFrame, published: DataFrame, address_diff: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the changesets for the base properties and the published properties, in that order.

    A property moved by a split keeps its new address. It takes the incoming extract's address only
    if the register has also moved it, or has assigned the new address's id to an upstream address.
    """
    key, *value_columns = SCHEMAS["reg_property"].names
    row_struct = F.struct(*value_columns)
    is_edited = "known IS DISTINCT FROM given"
    changed = (
        base.select(key, row_struct.alias("known"))
        .join(published.select(key, "address_id"), key)
        .join(incoming.select(key, row_struct.alias("given")), key, "full")
        .withColumn("is_moved", F.expr("address_id IS DISTINCT FROM known.address_id"))
        .filter(f"is_moved OR {is_edited}")
    )
    created = address_diff.filter("action = 'CREATED'").selectExpr(
        "address_id", "true AS is_ours"
    )
    keeps_split_address = (
        "is_moved AND is_ours AND given.address_id <=> known.address_id"
    )
    resolved = join_summary(changed, created, ["address_id"], "left").selectExpr(
        "*",
        f"IF({keeps_split_address}, address_id, given.address_id) AS home",
        f"given IS NULL AS {REMOVED}",
    )
    resolved = stage(resolved, "merged_properties")
    merged = resolved.filter(f"{is_edited} OR home IS DISTINCT FROM address_id")
    merged = merged.withColumn(
        "given", F.col("given").withField("address_id", F.col("home"))
    )
    columns = (key, "given.*", REMOVED)
    return resolved.filter(is_edited).select(*columns), merged.select(*columns)
