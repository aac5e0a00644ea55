"""Compute the union of each owner's groups without expanding large groups once per owner."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from addrecon.operators.skew import (
    FEW_PARTNERS,
    having,
    join_many,
    join_summary,
    anti_join,
)
from addrecon.sources.scratch import stage


@dataclass(frozen=True)
class UnionParts:
    """The union of each owner's groups, split into three disjoint sets of members.

    Attributes:
        owners: One row per ``owner``, with its largest ``group`` (the first set), that group's
            ``size``, and a ``coalition`` key shared by all owners with the same large groups.
        shared: The additional members from the other large groups, per ``coalition``.
        own: The additional members from the small groups, per ``owner``.
    """

    owners: DataFrame
    shared: DataFrame
    own: DataFrame


def split_unions(owner_groups: DataFrame, members: DataFrame) -> UnionParts:
    """Split the union of each owner's groups into disjoint parts.

    ``owner_groups`` must hold distinct ``(owner, group)`` rows, and ``members`` must be staged and
    hold distinct ``(group, member)`` rows. Any other columns of ``members`` are treated as member
    attributes and preserved.

    The largest group is never expanded, other large groups are expanded once per coalition, and
    each small group adds at most ``FEW_PARTNERS`` rows per owner. Both expanded parts also include
    the largest ``group`` as a column.
    """
    group_sizes = members.groupBy("group").agg(F.count("*").alias("size"))
    sized_groups = stage(join_summary(owner_groups, group_sizes, ["group"]), "holdings")
    is_large = F.col("size") > FEW_PARTNERS
    # Fixed-size (128-bit), order-independent hash of the set of large groups.
    digest = [
        F.bit_xor(F.when(is_large, F.xxhash64(F.lit(seed), "group"))) for seed in (0, 1)
    ]
    largest_group = F.max(F.struct("size", "group"))
    owners = sized_groups.groupBy("owner").agg(
        largest_group["group"].alias("group"),
        largest_group["size"].alias("size"),
        F.struct(largest_group["group"], *digest).alias("coalition"),
    )
    owners = stage(owners, "owners")

    def get_additional_members(
        selected_owners: DataFrame, groups: DataFrame
    ) -> DataFrame:
        other_groups = join_summary(
            groups.selectExpr("owner", "group AS other"), selected_owners, ["owner"]
        )
        other_members = members.withColumnRenamed("group", "other")
        other_members = having(
            other_members, groups.selectExpr("group AS other"), "other"
        )
        expanded = join_many(
            other_groups.filter("other <> group"), other_members, ["other"]
        ).drop("other", "size")
        return anti_join(expanded, members, "group", "member").distinct()

    representatives = owners.groupBy("coalition", "group").agg(
        F.min("owner").alias("owner")
    )
    shared_members = stage(
        get_additional_members(representatives, sized_groups.filter(is_large)).drop(
            "owner"
        ),
        "shared_members",
    )
    own_members = anti_join(
        get_additional_members(owners, sized_groups.filter(~is_large)),
        shared_members,
        "coalition",
        "member",
    )
    return UnionParts(owners, shared_members, own_members)
