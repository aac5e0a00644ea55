"""Jobs that process the lookup service's raw response log and quarantine invalid data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from addrecon.operators import responses, snapshots
from addrecon.operators.lookup import AuthoritySnapshot, IncompleteLookups
from addrecon.operators.requests import ADDRESS_LAYER, LOT_LAYER, Layer
from addrecon.operators.skew import having
from addrecon.schemas import XREF_COLUMNS
from addrecon.session import run_concurrently
from addrecon.sources.published import PublishedTable
from addrecon.sources.scratch import stage


class ResponseLog:
    """A response log and the output folder where its jobs publish under one run id."""

    def __init__(self, log: DataFrame, output_dir: str, run_id: str) -> None:
        self._log = log
        self._output_dir = output_dir
        self._run_id = run_id

    def table(self, name: str) -> PublishedTable:
        """One of the output tables, such as ``quarantine/responses``."""
        return PublishedTable(self._log.sparkSession, f"{self._output_dir}/{name}")

    def screen(self) -> DataFrame:
        """Give each response a verdict, and write the unusable to ``quarantine/responses``."""
        classified = responses.screen(self._log).select(
            "response_id", "layer", "verdict", "feature_count", "body"
        )
        classified = stage(classified.distinct(), "screened")
        self._publish(
            "quarantine/responses", responses.get_unusable_responses(classified)
        )
        return classified.drop("body")

    def settle_requests(self) -> DataFrame:
        """Determine each request's outcome and write unanswered ones to ``unanswered_requests``."""
        outcomes = stage(responses.settle_requests(self._log), "requests")
        unanswered = outcomes.filter("outcome <> 'ANSWERED'")
        self._publish(
            "unanswered_requests",
            unanswered.select(
                "request_id", "layer", "attempts", "outcome", "where_clause"
            ),
        )
        return outcomes.drop("where_clause")

    def ingest(self, layer: Layer) -> DataFrame:
        """Parse one layer and write its malformed features to ``quarantine/<layer>_features``."""
        deduplicated = responses.deduplicate_responses(
            self._log.filter(f"layer = '{layer.name}'")
        )
        parsed = stage(responses.unpack(deduplicated, layer), f"{layer.name}_features")
        self._publish(
            f"quarantine/{layer.name}_features",
            responses.get_malformed_features(parsed),
        )
        return parsed

    def as_authority(self) -> AuthoritySnapshot:
        """Build an authority from all logged responses, to use instead of the stored snapshots."""
        lots, addresses = self._ingest_both()
        unusable = responses.get_unusable_responses(lots).union(
            responses.get_unusable_responses(addresses)
        )
        self._publish("quarantine/responses", unusable)
        records = stage(responses.get_latest_records(addresses), "answered_records")
        incomplete_lookups = IncompleteLookups(
            lots.filter("bad_feature IS NOT NULL").select("ptlotsecpn"),
            records.filter("is_bad").select("objectid"),
        )
        xref = responses.xref_rows(lots).select(*XREF_COLUMNS)
        return AuthoritySnapshot(xref, records.drop("is_bad"), incomplete_lookups)

    def gaps(self, lot_keys: DataFrame) -> DataFrame:
        """Return the lookups that ``as_authority`` would miss for these lots and their propids.

        A missing response leaves a property unmatched, and a partial one can make an ambiguous
        match look unique. Retry these keys before relying on the log.
        """
        lot_keys = stage(lot_keys.select(LOT_LAYER.key), "lot_keys")
        lots, addresses = self._ingest_both()
        propids = having(responses.xref_rows(lots), lot_keys, LOT_LAYER.key)
        lot_gaps, address_gaps = (
            responses.find_lookup_gaps(
                keys, responses.explode_requested_keys(self._log, parsed, layer), layer
            )
            for layer, keys, parsed in (
                (LOT_LAYER, lot_keys, lots),
                (ADDRESS_LAYER, propids, addresses),
            )
        )
        return lot_gaps.union(address_gaps)

    def upsert_addresses(self, snapshot: DataFrame) -> DataFrame:
        """Upsert the latest records into the snapshot and publish it as ``authority_address``."""
        merged = snapshots.upsert_records(snapshot, self.ingest(ADDRESS_LAYER))
        return self._publish("authority_address", merged)

    def refresh_xref(self, snapshot: DataFrame) -> DataFrame:
        """Replace the snapshot's rows for each answered lot and publish it as ``lot_xref``."""
        return self._publish(
            "lot_xref",
            snapshots.refresh_xref(snapshot, self._log, self.ingest(LOT_LAYER)),
        )

    def refresh(self, snapshot: AuthoritySnapshot) -> AuthoritySnapshot:
        """Apply the logged responses to both snapshot tables and publish them."""
        steps = [
            partial(self.refresh_xref, snapshot.xref),
            partial(self.upsert_addresses, snapshot.addresses),
        ]
        return AuthoritySnapshot(*run_concurrently(self._log.sparkSession, steps))

    def _ingest_both(self) -> list[DataFrame]:
        steps = [partial(self.ingest, layer) for layer in (LOT_LAYER, ADDRESS_LAYER)]
        return run_concurrently(self._log.sparkSession, steps)

    def _publish(self, name: str, df: DataFrame) -> DataFrame:
        return self.table(name).publish(df, self._run_id)
