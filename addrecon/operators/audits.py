"""Register and authority audits: referential integrity, backlogs, workload and duplicates."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from addrecon.functions.addresses import is_incomplete
from addrecon.functions.keys import has_propid, is_principal
from addrecon.functions.text import hash_columns, normalize_text
from addrecon.functions.times import created_after, is_current
from addrecon.operators.candidates import EVENT_ID, is_automatic
from addrecon.operators.skew import (
    NUM_BANDS,
    broadcast_if_small,
    join_summary,
    with_running_totals,
)
from addrecon.schemas import ADDRESS_ATTRIBUTES, get_string_columns
from addrecon.settings import RunSettings
from addrecon.sources.extract import REGISTER_TABLES, Register
from addrecon.sources.scratch import stage


class ForeignKey(NamedTuple):
    """A foreign key between ``Register`` tables. ``target_rows`` filters the referenced table."""

    table: str
    column: str
    target_table: str
    target_column: str
    target_rows: str = "true"


FOREIGN_KEYS = (
    ForeignKey("properties", "address_id", "addresses", "address_id"),
    ForeignKey("addresses", "suburb_id", "suburbs", "suburb_id"),
    ForeignKey("property_lots", "property_id", "properties", "property_id"),
    ForeignKey("property_lots", "lot_id", "lots", "lot_id"),
    ForeignKey("responsibilities", "property_id", "properties", "property_id"),
    ForeignKey("responsibilities", "agency_id", "codes", "code_id", "kind = 'agency'"),
    ForeignKey("changes", EVENT_ID, "events", EVENT_ID),
    ForeignKey(
        "changes", "from_responsibility_id", "responsibilities", "responsibility_id"
    ),
    ForeignKey(
        "changes", "to_responsibility_id", "responsibilities", "responsibility_id"
    ),
    ForeignKey(
        "events",
        "responsibility_change_type_id",
        "codes",
        "code_id",
        "kind = 'change_type'",
    ),
)


def audit_referential_integrity(register: Register) -> DataFrame:
    """Count null and dangling references per foreign key. The job's joins drop these rows.

    Referencing and referenced values are unioned and aggregated instead of joined, so all ten
    foreign keys share one shuffle and hot keys are reduced map-side.
    """
    # Add a placeholder row per foreign key so that an empty table still reports zero counts.
    key_indices = register.properties.sparkSession.range(
        len(FOREIGN_KEYS), numPartitions=1
    )
    dfs = [key_indices.selectExpr("int(id) AS key", "NULL AS value", "0 AS uses")]
    for index, foreign_key in enumerate(FOREIGN_KEYS):
        source_df = getattr(register, foreign_key.table)
        target_df = getattr(register, foreign_key.target_table).filter(
            foreign_key.target_rows
        )
        dfs.append(
            source_df.selectExpr(f"{index} AS key", foreign_key.column, "1 AS uses")
        )
        dfs.append(
            target_df.selectExpr(
                f"{index} AS key", foreign_key.target_column, "0 AS uses"
            )
        )
    key_labels = {
        "table_name": [
            REGISTER_TABLES[foreign_key.table] for foreign_key in FOREIGN_KEYS
        ],
        "column_name": [foreign_key.column for foreign_key in FOREIGN_KEYS],
    }
    return (
        reduce(DataFrame.union, dfs)
        .groupBy("key", "value")
        .agg(
            F.expr("sum(uses) AS rows"),
            F.expr("value IS NOT NULL AND min(uses) > 0 AS dangling"),
        )
        .groupBy("key")
        .agg(
            F.expr("sum(rows) AS row_count"),
            F.expr("sum(IF(value IS NULL, rows, 0)) AS null_rows"),
            F.expr("sum(IF(dangling, rows, 0)) AS dangling_rows"),
            F.expr("count_if(dangling) AS dangling_values"),
        )
        .select(
            *(
                F.get(F.lit(values), "key").alias(name)
                for name, values in key_labels.items()
            ),
            "*",
        )
        .drop("key")
    )


def incomplete_backlog(register: Register, settings: RunSettings) -> DataFrame:
    """Rank suburbs by current properties with an incomplete address, including aged-out counts."""
    addresses = register.addresses.select(
        "address_id", "suburb_id", is_incomplete().alias("is_incomplete")
    )
    is_aged_out = F.col("is_incomplete") & ~created_after(settings.window_start)
    backlog = (
        register.properties.filter(is_current())
        .join(addresses, "address_id")
        .groupBy("suburb_id")
        .agg(
            F.expr("count(*) AS properties"),
            F.expr("count_if(is_incomplete) AS incomplete"),
            F.expr("count_if(is_incomplete) / count(*) AS incomplete_share"),
            F.count_if(is_aged_out).alias("aged_out"),
            F.expr("min(IF(is_incomplete, create_date, NULL)) AS oldest_incomplete"),
        )
        .join(broadcast_if_small(register.suburbs), "suburb_id", "left_semi")
    )
    backlog = stage(backlog, "backlog")
    magnitude_band = F.expr(f"{NUM_BANDS - 1} - length(bin(incomplete))")
    ranks = with_running_totals(
        backlog.groupBy("incomplete").count(),
        F.desc("incomplete"),
        magnitude_band,
        at_least="count",
    )
    ranks = ranks.selectExpr("incomplete", "int(at_least - count + 1) AS backlog_rank")
    return backlog.join(ranks, "incomplete").select(*backlog.columns, "backlog_rank")


def daily_window_load(
    properties: DataFrame, addresses: DataFrame, settings: RunSettings
) -> DataFrame:
    """Count auto-created properties with an incomplete address over a trailing window.

    Returns one row per day on which such a property was created. The counts are running sums of
    daily deltas. A property is added on its creation day and subtracted one window later. An
    address is added on each day it gains a property and subtracted one window later, or on its
    next such day if sooner, so it is never double counted. Input is pre-aggregated to at most one
    row per address and day.
    """
    if settings.window_days is None:
        raise ValueError("the window load needs a window")
    address_window = Window.partitionBy("address_id").orderBy("created")
    per_address_day = (
        properties.filter(
            is_current() & is_automatic(settings) & F.isnotnull("create_date")
        )
        .join(addresses.filter(is_incomplete()), "address_id", "left_semi")
        .groupBy("address_id", F.expr("CAST(create_date AS DATE) AS created"))
        .count()
        .withColumn("expires", F.date_add("created", settings.window_days))
        .withColumn("next", F.lead("created").over(address_window))
    )
    deltas = per_address_day.selectExpr(
        """stack(3, created,              count, count,  1,
                    expires,              0L,    -count, 0,
                    least(expires, next), 0L,    0L,     -1)
           AS (day, new_properties, properties, addresses)"""
    )
    daily_deltas = deltas.groupBy("day").agg(
        *(F.sum(name).alias(name) for name in deltas.columns[1:])
    )
    first_year = settings.as_of.year - NUM_BANDS + 1
    year_band = F.expr(f"least(greatest(year(day) - {first_year}, 0), {NUM_BANDS - 1})")
    return (
        with_running_totals(
            daily_deltas,
            F.col("day"),
            year_band,
            window_properties="properties",
            window_addresses="addresses",
        )
        .filter("new_properties > 0")
        .select("day", "new_properties", "window_properties", "window_addresses")
    )


def summarize_agency_transactions(
    changes: DataFrame, events: DataFrame, responsibilities: DataFrame
) -> DataFrame:
    """Return monthly acquisition and disposal counts per agency, with a running net total."""
    dealings = events.filter("create_date IS NOT NULL AND dealing_no <> ''")
    transfers = changes.distinct().join(
        dealings.selectExpr(EVENT_ID, "trunc(date(create_date), 'MM') AS month"),
        EVENT_ID,
    )
    for side in ("from", "to"):
        holders = responsibilities.selectExpr(
            f"responsibility_id AS {side}_responsibility_id",
            f"agency_id AS {side}_agency",
        )
        transfers = transfers.join(holders, f"{side}_responsibility_id")
    cumulative_window = Window.partitionBy("agency_id").orderBy("month")
    return (
        transfers.filter("from_agency IS DISTINCT FROM to_agency")
        .selectExpr(
            "month",
            "stack(2, to_agency, true, from_agency, false) AS (agency_id, acquired)",
        )
        .filter("agency_id IS NOT NULL")
        .groupBy("agency_id", "month")
        .agg(
            F.expr("count_if(acquired) AS acquisitions"),
            F.expr("count_if(NOT acquired) AS disposals"),
        )
        .withColumn(
            "running_net",
            F.expr("sum(acquisitions - disposals)").over(cumulative_window),
        )
    )


def find_duplicate_records(addresses: DataFrame) -> DataFrame:
    """Find principal records with the same ids and address. The lowest objectid is the survivor."""
    string_cols = get_string_columns(addresses.schema)
    attributes = (
        normalize_text(name).alias(name) if name in string_cols else name
        for name in ADDRESS_ATTRIBUTES
    )
    fingerprints = addresses.filter(is_principal() & has_propid()).select(
        "objectid", hash_columns("propid", "sppropid", *attributes).alias("address")
    )
    fingerprints = stage(fingerprints.distinct(), "record_fingerprints")
    duplicate_groups = (
        fingerprints.groupBy("address")
        .agg(
            F.min("objectid").alias("survivor_objectid"),
            F.count("*").alias("group_size"),
        )
        .filter("group_size > 1")
    )
    return join_summary(fingerprints, duplicate_groups, ["address"]).drop("address")
