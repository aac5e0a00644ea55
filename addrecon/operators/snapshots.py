"""Incrementally update the authority snapshots from lookup service responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from addrecon.functions.keys import has_propid
from addrecon.functions.text import empty_to_null
from addrecon.operators.bloom import split_by_bloom_filter
from addrecon.operators.requests import LOT_LAYER
from addrecon.operators.responses import (
    ANSWER_ORDER,
    explode_requested_keys,
    get_records_with_id,
    xref_rows,
)
from addrecon.schemas import AUTHORITY_COLUMNS, XREF_COLUMNS
from addrecon.sources.scratch import stage


def upsert_records(snapshot: DataFrame, unpacked: DataFrame) -> DataFrame:
    """Upsert the unpacked address layer into the snapshot, and tag each record's ``action``.

    The latest version of a record overwrites every stored column, even with nulls. Nothing is
    deleted. A single aggregation deduplicates, selects the latest version and pairs it with the
    stored record. Because it has to sort wide rows, a Bloom filter limits its snapshot input to
    records with updates or duplicates, plus false positives. All others bypass the shuffle.
    """
    updates = get_records_with_id(unpacked)
    ids = snapshot.select("objectid").union(updates.select("objectid"))
    duplicate_ids = ids.groupBy("objectid").count().filter("count > 1").drop("count")
    merge_candidates, unaffected = split_by_bloom_filter(
        snapshot, stage(duplicate_ids, "repeated_records"), "objectid"
    )
    retained = empty_to_null(unaffected).selectExpr(
        *AUTHORITY_COLUMNS, "'KEPT' AS action"
    )
    record_sql = f"struct({', '.join(AUTHORITY_COLUMNS)})"
    existing = empty_to_null(merge_candidates).selectExpr(
        "objectid", f"{record_sql} AS old"
    )
    incoming = updates.selectExpr(
        "objectid",
        f"{record_sql} AS new",
        f"struct({', '.join(ANSWER_ORDER)}) AS answered",
    )
    return (
        existing.unionByName(incoming, allowMissingColumns=True)
        .groupBy("objectid")
        .agg(
            F.first("old", ignorenulls=True).alias("old"),
            F.max_by("new", "answered").alias("new"),
        )
        .selectExpr(
            "coalesce(new, old) AS record",
            """CASE WHEN new IS NULL THEN 'KEPT'
                    WHEN old IS NULL THEN 'INSERTED'
                    WHEN old = new THEN 'UNCHANGED'
                    ELSE 'UPDATED' END AS action""",
        )
        .select("record.*", "action")
        .union(retained)
    )


def refresh_xref(
    snapshot: DataFrame, responses: DataFrame, unpacked: DataFrame
) -> DataFrame:
    """Replace each requested lot key's rows with those of its latest complete response, if any.

    A complete response is usable, not truncated and has no malformed features. Only such a
    response can show that a lot was removed, in which case its rows are deleted. Keys without a
    complete response keep their stored rows.

    Args:
        snapshot: The cross-reference snapshot.
        responses: The raw response log.
        unpacked: The log's lot layer, as returned by ``responses.unpack``.
    """
    completed_lookups = explode_requested_keys(responses, unpacked, LOT_LAYER).filter(
        "complete"
    )
    latest_responses = completed_lookups.groupBy("ptlotsecpn").agg(
        F.expr("max_by(response_id, struct(sent_at, response_id)) AS response_id")
    )
    latest_responses = stage(latest_responses, "xref_sources")
    refreshed = xref_rows(unpacked).join(
        latest_responses, ["ptlotsecpn", "response_id"], "left_semi"
    )
    retained = snapshot.filter(has_propid()).join(
        latest_responses, "ptlotsecpn", "left_anti"
    )
    return (
        refreshed.selectExpr(*XREF_COLUMNS, "response_id AS source_response_id")
        .unionByName(retained, allowMissingColumns=True)
        .filter("ptlotsecpn <> ''")
        .distinct()
    )
