"""Property lineage: clusters sharing lots or addresses, responsibility chains and successors."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from addrecon.operators.graphs import (
    INFINITE_HOPS,
    connected_components,
    find_nearest_roots,
)
from addrecon.operators.lots import get_current_links, get_current_lots
from addrecon.operators.skew import FEW_PARTNERS, join_many, join_summary, anti_join
from addrecon.session import run_concurrently
from addrecon.sources.scratch import stage

# Sentinel end date for open-ended links. It is later than any date that a register can store.
_MAX_TIMESTAMP_SQL = "TIMESTAMP_NTZ '+200000-01-01 00:00:00'"

_SUCCESSOR_KEY_COLUMNS = ("property_id", "successor_id")


def cluster_properties(
    properties: DataFrame, property_lots: DataFrame, lots: DataFrame
) -> DataFrame:
    """Assign each property to a cluster: its connected component over shared lots and addresses.

    Properties that share a lot or address are connected to the one with the smallest id rather
    than pairwise, so the number of edges never exceeds the number of links.
    """
    properties = properties.select("property_id", "address_id")
    lot_links = (
        get_current_links(property_lots)
        .join(get_current_lots(lots), "lot_id", "left_semi")
        .join(properties, "property_id", "left_semi")
        .selectExpr("property_id", "true AS is_lot", "lot_id AS shared_id")
    )
    address_links = properties.dropna().selectExpr(
        "property_id", "false AS is_lot", "address_id AS shared_id"
    )
    links = stage(lot_links.union(address_links), "shares")
    hubs = (
        links.groupBy("is_lot", "shared_id")
        .agg(F.min("property_id").alias("hub"), F.max("property_id").alias("last"))
        .filter("hub < last")
    )
    edges = join_summary(links, hubs, ["is_lot", "shared_id"]).filter(
        "hub < property_id"
    )
    components = connected_components(
        stage(edges.selectExpr("hub AS a", "property_id AS b"), "ties")
    )
    members = components.withColumnRenamed("node", "property_id")
    clustered = stage(members.join(properties, "property_id"), "tied")
    cluster_stats = clustered.groupBy("component").agg(
        F.min("property_id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.count_distinct("address_id").alias("cluster_addresses"),
    )
    singletons = properties.join(clustered, "property_id", "left_anti").selectExpr(
        "property_id",
        "property_id AS cluster_id",
        "1L AS cluster_size",
        "nvl2(address_id, 1L, 0L) AS cluster_addresses",
    )
    return singletons.union(
        join_summary(clustered, cluster_stats, ["component"]).select(
            *singletons.columns
        )
    )


def trace_responsibilities(
    responsibilities: DataFrame, changes: DataFrame
) -> DataFrame:
    """Trace each responsibility to its nearest original holder and count the transfers since.

    The origin columns and ``transfers`` are null if it is reachable only from a transfer cycle.
    """
    transfers = changes.selectExpr(
        "from_responsibility_id AS parent", "to_responsibility_id AS node"
    )
    for endpoint in ("parent", "node"):
        existing_ids = responsibilities.selectExpr(f"responsibility_id AS {endpoint}")
        transfers = transfers.join(existing_ids, endpoint, "left_semi")
    transfers = stage(transfers.filter("parent <> node").distinct(), "transfers")
    agencies = responsibilities.selectExpr(
        "responsibility_id AS origin", "agency_id AS origin_agency_id"
    )
    origins = find_nearest_roots(transfers).join(agencies, "origin")
    transferees = transfers.select("node").distinct().join(origins, "node", "left")
    return responsibilities.join(
        transferees, F.expr("responsibility_id = node"), "left"
    ).selectExpr(
        "responsibility_id",
        "nvl2(node, origin, responsibility_id) AS origin_responsibility_id",
        "nvl2(node, origin_agency_id, agency_id) AS origin_agency_id",
        "int(nvl2(node, hops, 0)) AS transfers",
    )


def find_successors(properties: DataFrame, property_lots: DataFrame) -> DataFrame:
    """Find each expired property's current successors and the number of handovers to each.

    A handover goes from a property to any other that held one of its lots until a later date.
    Successors are propagated backwards through lots, which avoids a self-join of each lot's
    former holders. Each property also keeps one shortcut along its handover chain, whose length
    doubles in every iteration (pointer jumping), so long chains converge in few iterations.
    """
    tenures = stage(_get_lot_tenures(properties, property_lots), "tenures")
    predecessors = (
        tenures.filter("expired")
        .select("property_id", "lot_id", "crowded", "left_at")
        .dropna()
    )
    shortcuts = _init_shortcuts(predecessors, tenures)
    predecessors = stage(
        _explode_time_prefixes(predecessors, "left_at", bit=0), "givers"
    )
    current_tenures = tenures.filter("NOT expired").selectExpr(
        "lot_id",
        "crowded",
        "property_id AS successor_id",
        "0L AS handovers",
        "held_until",
    )
    paths = _keep_shortest_paths(
        _propagate_to_predecessors(current_tenures, predecessors)
    )
    while True:
        writes = [
            partial(stage, paths, "successors"),
            partial(stage, shortcuts, "shortcuts"),
        ]
        paths, shortcuts = run_concurrently(properties.sparkSession, writes)
        if paths.filter("is_new").isEmpty():
            break
        frontier = (
            paths.filter("is_new")
            .join(tenures, "property_id")
            .groupBy("lot_id", "crowded", "successor_id", "handovers")
            .agg(F.max("held_until").alias("held_until"))
        )
        known_paths = paths.withColumn("is_new", F.lit(False))
        candidate_paths = _propagate_to_predecessors(
            frontier, predecessors
        ).unionByName(_propagate_via_shortcuts(shortcuts, paths))
        paths = _keep_shortest_paths(known_paths.unionByName(candidate_paths))
        shortcuts = _double_shortcuts(shortcuts)
    expired_ids = properties.filter("end_date IS NOT NULL").select("property_id")
    successors = paths.selectExpr(
        "property_id", "successor_id", "int(handovers) AS handovers"
    )
    return successors.unionByName(
        anti_join(expired_ids, successors, "property_id"), allowMissingColumns=True
    )


def _get_lot_tenures(properties: DataFrame, property_lots: DataFrame) -> DataFrame:
    """Return the first and last link end date per property and lot, for lots with an ended link."""
    lots_with_ended_links = (
        property_lots.filter("end_date IS NOT NULL")
        .groupBy("lot_id")
        .agg((F.count("*") > FEW_PARTNERS).alias("crowded"))
    )
    property_status = properties.selectExpr(
        "property_id", "end_date IS NOT NULL AS expired"
    )
    return (
        join_summary(property_lots, lots_with_ended_links, ["lot_id"])
        .groupBy("property_id", "lot_id", "crowded")
        .agg(
            F.min("end_date").alias("left_at"),
            F.expr(f"max(coalesce(end_date, {_MAX_TIMESTAMP_SQL})) AS held_until"),
        )
        .join(property_status, "property_id")
    )


def _propagate_to_predecessors(
    frontier: DataFrame, predecessors: DataFrame
) -> DataFrame:
    """Propagate each lot's successors to the expired properties whose link to it ended earlier."""
    frontier = _explode_time_prefixes(frontier, "held_until", bit=1)
    ordered_pairs = join_many(frontier, predecessors, ["lot_id", "fork"]).filter(
        "left_at < held_until"
    )
    return ordered_pairs.selectExpr(
        *_SUCCESSOR_KEY_COLUMNS, "handovers + 1 AS handovers", "true AS is_new"
    )


def _explode_time_prefixes(df: DataFrame, time_column: str, bit: int) -> DataFrame:
    """Emit one row per binary prefix (``fork``) of the timestamp that is followed by ``bit``.

    One timestamp precedes another if and only if, after a common prefix, it has a 0 where the
    other has a 1. An equi-join on these prefixes therefore yields each ordered pair exactly once.
    For a lot that is not skewed (``crowded``), comparing every pair is cheaper, so all of its rows
    get the same key.
    """
    micros_sql = (
        f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {time_column})"
    )
    high_bits_sql = "shiftrightunsigned(digits, place)"
    prefixes_sql = f"""transform(filter(sequence(0, 63), place -> {high_bits_sql} & 1 = {bit}),
                          place -> shiftleft({high_bits_sql} | 1, place))"""
    return (
        df.withColumn("digits", F.expr(f"{micros_sql} ^ shiftleft(1L, 63)"))
        .withColumn(
            "fork", F.explode(F.expr(f"IF(crowded, {prefixes_sql}, array(0L))"))
        )
        .drop("digits", "crowded")
    )


def _propagate_via_shortcuts(shortcuts: DataFrame, paths: DataFrame) -> DataFrame:
    """Propagate to each property the successors of its shortcut's target."""
    target_paths = shortcuts.join(
        paths.withColumnRenamed("property_id", "ahead"), "ahead"
    )
    return target_paths.selectExpr(
        *_SUCCESSOR_KEY_COLUMNS, "steps + handovers AS handovers", "true AS is_new"
    )


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    """Keep the shortest path per pair. It is new only if strictly shorter than all known paths."""
    shortest = paths.groupBy(*_SUCCESSOR_KEY_COLUMNS).agg(
        F.expr("min(struct(handovers, is_new)) AS best")
    )
    return shortest.select(*_SUCCESSOR_KEY_COLUMNS, "best.*")


def _init_shortcuts(predecessors: DataFrame, tenures: DataFrame) -> DataFrame:
    """Point each expired property at one expired property that it hands over to, if any."""
    last_expired_holders = (
        tenures.filter("expired")
        .groupBy("lot_id")
        .agg(F.expr("max(struct(held_until, property_id)) AS last"))
    )
    return (
        join_summary(predecessors, last_expired_holders, ["lot_id"])
        .filter("left_at < last.held_until AND property_id <> last.property_id")
        .groupBy("property_id")
        .agg(F.expr("max(last).property_id AS ahead"), F.expr("1L AS steps"))
    )


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    """Extend each shortcut with its target's shortcut, doubling its length."""
    next_shortcuts = shortcuts.selectExpr(
        "property_id AS ahead", "ahead AS further", "steps AS more_steps"
    )
    return (
        shortcuts.join(next_shortcuts, "ahead")
        .filter(f"further <> property_id AND steps < {INFINITE_HOPS}")
        .selectExpr("property_id", "further AS ahead", "steps + more_steps AS steps")
    )
