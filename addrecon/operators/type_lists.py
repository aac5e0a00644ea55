"""Reconcile the register's road, unit and level type code lists with the authority."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from addrecon.functions.keys import is_principal
from addrecon.operators.crosswalk import get_single_record_matches
from addrecon.operators.lookup import AuthoritySnapshot
from addrecon.operators.skew import broadcast_if_small, equal_by_hash, with_rank
from addrecon.operators.validation import TYPE_RULES, get_type_spellings
from addrecon.sources.extract import Register


def find_unknown_types(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Find unlisted, non-alias types in principal records, ranked by record count per kind."""
    type_structs = [
        F.struct(
            F.lit(rule.kind).alias("kind"),
            F.when(
                ~F.col(rule.attribute).isin("", *rule.aliases), F.upper(rule.attribute)
            ).alias("type_value"),
        )
        for rule in TYPE_RULES
    ]
    counts = (
        records.filter(is_principal())
        .select("objectid", "propid", F.inline(F.array(*type_structs)))
        .filter("type_value IS NOT NULL")
        .join(
            broadcast_if_small(get_type_spellings(codes)),
            ["kind", "type_value"],
            "left_anti",
        )
        .distinct()
        .groupBy("kind", "type_value")
        .agg(F.count("*").alias("records"), F.count_distinct("propid").alias("propids"))
    )
    return with_rank(
        counts, ["kind"], [F.desc("records"), F.asc("type_value")], "kind_rank"
    )


def mine_aliases(register: Register, authority: AuthoritySnapshot) -> DataFrame:
    """Infer the listed type that each unlisted type maps to, using manually entered addresses.

    Each property with exactly one record counts as a vote for mapping the record's unlisted type
    to the property's stored, listed type. Second roads are excluded because the two sources may
    refer to different roads.
    """
    rules = [rule for rule in TYPE_RULES if rule.name != "road_2"]
    stack_args = ", ".join(
        f"'{rule.kind}', upper({rule.attribute}), upper({rule.name}_type)"
        for rule in rules
    )
    listed_types = get_type_spellings(register.codes).selectExpr(
        "kind AS list", "type_value AS entry"
    )
    listed_types = broadcast_if_small(listed_types)
    return (
        get_single_record_matches(
            register, authority, [rule.attribute for rule in rules]
        )
        .join(register.addresses, "address_id")
        .selectExpr(f"stack({len(rules)}, {stack_args}) AS (kind, alias, type_value)")
        .filter("alias <> ''")
        .join(
            listed_types,
            equal_by_hash({"kind": "list", "type_value": "entry"}),
            "left_semi",
        )
        .join(
            listed_types, equal_by_hash({"kind": "list", "alias": "entry"}), "left_anti"
        )
        .groupBy("kind", "alias", "type_value")
        .count()
        .groupBy("kind", "alias")
        .agg(
            F.expr("min(struct(-count, type_value)).type_value AS proposed_type"),
            F.expr("max(count) AS votes"),
            F.expr("sum(count) AS total_votes"),
            F.expr("max(count) / sum(count) AS confidence"),
        )
    )


def spellings_with_aliases(
    codes: DataFrame,
    aliases: DataFrame,
    min_votes: int = 2,
    min_confidence: float = 0.7,
) -> DataFrame:
    """Return ``get_type_spellings`` extended with the mined aliases that meet both thresholds."""
    listed_types = get_type_spellings(codes)
    accepted_aliases = (
        aliases.filter(
            (F.col("votes") >= min_votes) & (F.col("confidence") >= min_confidence)
        )
        .join(
            listed_types.withColumnRenamed("type_value", "proposed_type"),
            ["kind", "proposed_type"],
        )
        .selectExpr("kind", "alias AS type_value", "spelling")
    )
    return listed_types.unionByName(accepted_aliases)
