"""Candidate selection: recent properties with an incomplete address, one row per holder and lot.

A property is recent if a dealing recently transferred it to a new holder, or if it was recently
auto-created. Each of the two rules produces *holdings*, (property, responsible party) pairs, which
``candidate_rows`` then joins to their address and lots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from addrecon.functions.addresses import address_label, is_incomplete, suburb_label
from addrecon.functions.times import (
    created_after,
    prune_month_partitions,
    is_current,
    timestamp_literal,
)
from addrecon.operators.lots import with_lot_keys
from addrecon.operators.skew import (
    broadcast_if_small,
    join_stored_table,
    repeat_rows,
    enable_skew_split,
)
from addrecon.schemas import CANDIDATE_COLUMNS
from addrecon.settings import RunSettings
from addrecon.sources.extract import Register

EVENT_ID = "responsibility_change_event_id"
PARTY = "current_responsible_party"
PRIVATE_PARTY = "Private Party"


def is_automatic(settings: RunSettings) -> Column:
    """Return whether a property was created by an automated user rather than a person."""
    return F.col("create_user").isin(*settings.automatic_users)


def is_new_automatic(settings: RunSettings) -> Column:
    """Return whether a property is current and was auto-created within the window."""
    return is_current() & is_automatic(settings) & created_after(settings.window_start)


def filter_recent_dealings(
    events: DataFrame, codes: DataFrame, settings: RunSettings
) -> DataFrame:
    """Return in-window events with a dealing number, known type and null or in-range settlement."""
    history_start = timestamp_literal(settings.history_start)
    settlement = F.col("settlement_date")
    is_valid_settlement = settlement.isNull() | (
        (settlement > history_start) & (settlement < timestamp_literal(settings.as_of))
    )
    is_recent = created_after(settings.history_start) & created_after(
        settings.window_start
    )
    change_types = codes.filter("kind = 'change_type'").selectExpr(
        "code_id AS responsibility_change_type_id"
    )
    return (
        prune_month_partitions(events, settings.window_start)
        .filter("dealing_no <> ''")
        .filter(is_recent & is_valid_settlement)
        .join(
            broadcast_if_small(change_types),
            "responsibility_change_type_id",
            "left_semi",
        )
        .select(EVENT_ID, "create_date")
    )


def get_acquisitions(changes: DataFrame, register: Register) -> DataFrame:
    """Return the event, property and new party of each change whose responsibilities both exist."""
    sources = register.responsibilities.selectExpr(
        "responsibility_id AS from_responsibility_id"
    )
    targets = register.responsibilities.withColumnRenamed(
        "responsibility_id", "to_responsibility_id"
    )
    transfers = changes.join(sources, "from_responsibility_id", "left_semi").join(
        targets, "to_responsibility_id"
    )
    return _with_party(transfers, register.codes).select(
        EVENT_ID, "property_id", F.coalesce(PARTY, F.lit(PRIVATE_PARTY)).alias(PARTY)
    )


def current_holders(register: Register) -> DataFrame:
    """Return each current responsibility's property and party (null for private holders)."""
    current_df = register.responsibilities.filter(is_current())
    return _with_party(current_df, register.codes).select("property_id", PARTY)


def get_transacted_holdings(register: Register, settings: RunSettings) -> DataFrame:
    """Return one row per property and recent acquiring party, including expired properties."""
    return _get_acquired_holdings(register, settings).distinct()


def get_auto_created_holdings(register: Register, settings: RunSettings) -> DataFrame:
    """Return one row per current responsibility of each recently auto-created property."""
    recent_properties = prune_month_partitions(
        register.properties, settings.window_start
    )
    property_details = _select_property_details(
        recent_properties.filter(is_new_automatic(settings))
    )
    return current_holders(register).join(property_details, "property_id")


def holdings(properties: DataFrame, holders: DataFrame) -> DataFrame:
    """Enrich each row of ``holders`` with its property's number, status and address id."""
    return join_stored_table(
        holders, _select_property_details(properties), "property_id"
    )


def get_incomplete_addresses(addresses: DataFrame, suburbs: DataFrame) -> DataFrame:
    """Return incomplete addresses whose suburb exists, with address and suburb labels."""
    suburb_labels = suburbs.select(
        "suburb_id", suburb_label().alias("suburb_and_postcode")
    )
    labelled_addresses = addresses.filter(is_incomplete()).withColumn(
        "address", address_label()
    )
    return labelled_addresses.join(broadcast_if_small(suburb_labels), "suburb_id")


def candidate_rows(holdings_df: DataFrame, register: Register) -> DataFrame:
    """Filter to holdings with an incomplete address and expand each to one row per current lot."""
    addresses = get_incomplete_addresses(register.addresses, register.suburbs)
    incomplete_df = join_stored_table(
        holdings_df,
        addresses.select("address_id", "address", "suburb_and_postcode"),
        "address_id",
    )
    return with_lot_keys(incomplete_df, register.property_lots, register.lots)


def select_transacted_candidates(
    register: Register,
    settings: RunSettings,
    columns: Sequence[str] = CANDIDATE_COLUMNS,
) -> DataFrame:
    """Return the distinct candidate rows for recently transacted properties."""
    return (
        candidate_rows(get_transacted_holdings(register, settings), register)
        .select(*columns)
        .distinct()
    )


def auto_created_candidates(
    register: Register,
    settings: RunSettings,
    columns: Sequence[str] = CANDIDATE_COLUMNS,
) -> DataFrame:
    """Return candidates for recently auto-created properties. Duplicate links duplicate rows."""
    holdings_df = get_auto_created_holdings(register, settings).withColumn(
        "is_transacted", F.lit(False)
    )
    return _repeated_rows(holdings_df, register, columns)


def select_candidates(register: Register, settings: RunSettings) -> DataFrame:
    """Return the union of both rules' candidates. A row matching both appears once per rule."""
    transacted = _get_acquired_holdings(register, settings).withColumn(
        "is_transacted", F.lit(True)
    )
    auto_created = get_auto_created_holdings(register, settings).withColumn(
        "is_transacted", F.lit(False)
    )
    return _repeated_rows(
        _union_holdings(transacted, auto_created), register, CANDIDATE_COLUMNS
    )


def candidate_lots(register: Register, settings: RunSettings) -> DataFrame:
    """Return each candidate's property, party, address id and lot key, for matching only.

    The combinations are the same as in ``select_candidates``, but duplicate counts may differ.
    """
    transacted = get_transacted_holdings(register, settings)
    holdings_df = _union_holdings(
        transacted, get_auto_created_holdings(register, settings).distinct()
    )
    return candidate_rows(holdings_df, register).select(
        "property_id", PARTY, "address_id", "ptlotsecpn"
    )


def _get_acquired_holdings(register: Register, settings: RunSettings) -> DataFrame:
    """Return the property and acquiring party of every recent change, without deduplicating."""
    dealings = filter_recent_dealings(register.events, register.codes, settings)
    changes = register.changes.join(dealings, EVENT_ID, "left_semi")
    return holdings(
        register.properties, get_acquisitions(changes, register).drop(EVENT_ID)
    )


def _union_holdings(transacted: DataFrame, auto_created: DataFrame) -> DataFrame:
    """Union the holdings of both rules, computing each input in separate tasks.

    Both inputs end in a join on ``property_id``. Spark would preserve that partitioning through a
    plain union, so a single task would sort and aggregate for both rules.
    """
    return enable_skew_split(transacted, "property_id").unionByName(
        enable_skew_split(auto_created, "property_id")
    )


def _repeated_rows(
    holdings_df: DataFrame, register: Register, columns: Sequence[str]
) -> DataFrame:
    """Build candidate rows: deduplicated if transacted, otherwise one per holding and lot link.

    Duplicates are carried as counts and expanded at the end. A property is therefore joined to its
    lot links once per distinct party, however many holders it has, and both rules share one pass
    over the address and lot tables.
    """
    holding_counts = holdings_df.groupBy(
        *holdings_df.drop("is_transacted").columns
    ).agg(
        F.expr("max(int(is_transacted)) AS dealt"),
        F.expr("count_if(NOT is_transacted) AS holders"),
    )
    grouped = candidate_rows(holding_counts, register).groupBy(*columns)
    return repeat_rows(
        grouped.agg(F.expr("max(dealt) + sum(holders) AS copies")), "copies"
    )


def _select_property_details(properties: DataFrame) -> DataFrame:
    return properties.selectExpr(
        "property_id",
        "nullif(property_no, '') AS property_no",
        "IF(end_date IS NULL, 'CURRENT', 'EXPIRED') AS property_status",
        "address_id",
    )


def _with_party(responsibilities: DataFrame, codes: DataFrame) -> DataFrame:
    agencies = codes.filter("kind = 'agency'").selectExpr(
        "code_id AS agency_id", f"nullif(name, '') AS {PARTY}"
    )
    return responsibilities.join(broadcast_if_small(agencies), "agency_id", "left")
