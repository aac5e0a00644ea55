"""The address update job: select candidates, look up, decide outcomes, report, then publish.

Each step checkpoints its result under the run id before the next begins, and existing checkpoints
are read instead of recomputed. To resume an interrupted run, restart it with the same input,
``as_of`` and output directory. Rerunning a completed run is a no-op.

Runs that share an output directory use optimistic concurrency: each starts from the register's
latest commit and is rejected if another writer commits first. ``rebasing`` then restarts it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, Row, SparkSession

from addrecon.operators import reports, updates
from addrecon.operators.candidates import candidate_lots, select_candidates
from addrecon.operators.lookup import (
    AUTHORITY_TABLES,
    Authority,
    AuthoritySnapshot,
    Lookup,
    find_propids,
    find_records,
    look_up,
)
from addrecon.operators.matching import decide_outcomes
from addrecon.plans.extract_merge import merge_extract
from addrecon.plans.outputs import RunOutputs
from addrecon.schemas import ADDRESS_ATTRIBUTES
from addrecon.session import run_concurrently
from addrecon.settings import RunSettings
from addrecon.sources.commits import INITIAL_COMMIT_NAME, Commit
from addrecon.sources.extract import (
    REGISTER_TABLES,
    Register,
    check_schemas,
    read_register,
)
from addrecon.sources.lookup_log import Service
from addrecon.sources.published import PublishedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AddressUpdate:
    """A single run over a register, against authority snapshots or a live service.

    Publishing requires ``input_dir``, the extract that the register was read from.
    """

    register: Register
    authority: Authority
    outputs: RunOutputs
    settings: RunSettings
    input_dir: str | None = None

    def run(self, *, publish: bool = True, log_changes: bool = False) -> Row:
        """Run the remaining steps and return the run log entry.

        Args:
            publish: If false, stop after writing the reports so they can be reviewed before
                a second call publishes the addresses.
            log_changes: Whether to write the change log, which ``undo_run`` requires.
        """
        run_id = self.settings.run_id
        log.info("run %s started by %s", run_id, self.settings.operator)
        self.outputs.claim(run_id, self.settings.digest)
        if self.candidates.isEmpty():
            # Still write empty reports, so an earlier run's are not mistaken for the latest.
            empty_run = replace(
                self, authority=AuthoritySnapshot.empty(self.outputs.spark)
            )
            summary = empty_run.write_reports(log_changes)
            log.info(
                "run %s finished early: no candidates, so nothing to look up or publish",
                run_id,
            )
            return summary
        summary = self.write_reports(
            log_changes, meanwhile=[self.store_base] if publish else []
        )
        log.info(
            "run %s: %d addresses examined, %d updates, %d exceptions, %d without a match",
            run_id,
            summary.total_addresses,
            summary.updated,
            summary.exception_addresses,
            summary.unmatched_addresses,
        )
        if publish:
            self.publish()
            log.info("run %s finished", run_id)
        else:
            log.info(
                "run %s has its reports; the addresses are not published yet", run_id
            )
        return summary

    @cached_property
    def candidates(self) -> DataFrame:
        """The staged candidates, which replace those of earlier runs."""
        return self._once(
            self.outputs.candidates,
            lambda: select_candidates(self.register, self.settings),
        )

    @cached_property
    def lookup(self) -> Lookup:
        """The checkpointed authority lookup results, which a resumed run reuses."""
        xref = self._once(
            self.outputs.xref, lambda: find_propids(self.candidates, self.authority)
        )
        records = self._once(
            self.outputs.records, lambda: find_records(xref, self.authority)
        )
        return Lookup(self.candidates, xref, records)

    @cached_property
    def decisions(self) -> DataFrame:
        """The checkpointed outcome of each matched property, used by the reports and updates."""
        return self._once(
            self.outputs.decisions,
            lambda: decide_outcomes(self.lookup, self.register, self.authority.doubts),
        )

    @property
    def updates(self) -> DataFrame:
        """The new address values for each valid property."""
        return updates.get_valid_updates(self.decisions)

    @cached_property
    def revised_rows(self) -> DataFrame:
        """The new row for each address that the run updates."""
        return updates.revised_rows(
            self.register.addresses, self.updates, self.settings
        )

    def current_addresses(self) -> DataFrame:
        """Return the latest published address table, or the register's if none is published."""
        commits = self.outputs.register
        return commits.get().addresses if commits.names() else self.register.addresses

    def write_reports(
        self, log_changes: bool = False, meanwhile: Iterable[Callable[[], None]] = ()
    ) -> Row:
        """Write both reports, the run log entry and the optional change log; return the entry.

        The actions in ``meanwhile`` run concurrently with these writes, after the lookups succeed.
        """
        lookup = self.lookup
        decisions = self.decisions
        outputs = self.outputs
        operator = self.settings.operator
        builders = {
            outputs.run_log: partial(
                reports.run_summary, lookup.candidates, decisions, operator
            ),
            outputs.exceptions: partial(reports.exception_report, lookup, decisions),
            outputs.unmatched: partial(
                reports.unmatched_report, lookup.candidates, decisions
            ),
        }
        if log_changes:
            stored_addresses = self.register.addresses
            builders[outputs.change_log] = partial(
                updates.change_log, stored_addresses, self.revised_rows
            )
        write_tasks = [
            partial(self._once, table, build) for table, build in builders.items()
        ]
        run_log_entry, *_ = run_concurrently(outputs.spark, [*write_tasks, *meanwhile])
        return run_log_entry.first()

    def store_base(self) -> None:
        """Store the extract as the initial commit, if that is this run's base."""
        self.outputs.store_base(self.settings.run_id, self.input_dir)

    def publish(self) -> Commit:
        """Commit the updated addresses atomically, failing if another writer committed first."""
        self.store_base()
        return self.outputs.commit(
            self.settings.run_id, "run", {"addresses": self.revised_rows}
        )

    def _once(self, table: PublishedTable, build: Callable[[], DataFrame]) -> DataFrame:
        return table.publish_once(build, self.settings.run_id)


def run_address_update(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: RunSettings,
    *,
    authority: Authority | Service | None = None,
    base: str | None = None,
    publish: bool = True,
    log_changes: bool = False,
) -> AddressUpdate:
    """Run or resume the full job on an extract.

    Args:
        spark: The Spark session.
        input_dir: The extract to read. Its schemas are validated before anything is written.
        output_dir: The directory for staging tables, reports, the run log and published addresses.
        settings: The run time, the operator's name and the selection rules.
        authority: The lookup source; defaults to the extract's two snapshot tables.
            Requests to a live service are logged under the run id and never sent twice.
        base: The commit to start from; see ``checkout_register``.
        publish: Whether to publish after writing the reports.
        log_changes: Whether to write the change log, which ``undo_run`` requires.
    """
    check_schemas(
        spark,
        input_dir,
        [*REGISTER_TABLES.values(), *(() if authority else AUTHORITY_TABLES)],
    )
    outputs = RunOutputs(spark, output_dir)
    register = checkout_register(outputs, input_dir, settings, base)
    if isinstance(authority, Service):
        authority = outputs.lookups(settings.run_id, authority)
    authority = authority or AuthoritySnapshot.read(spark, input_dir)
    job = AddressUpdate(register, authority, outputs, settings, input_dir)
    job.run(publish=publish, log_changes=log_changes)
    return job


def publish_updates(
    outputs: RunOutputs, input_dir: str, settings: RunSettings
) -> Commit:
    """Commit a run's updates without its reports, which a later full run can still write."""
    spark, run_id = outputs.spark, settings.run_id
    check_schemas(spark, input_dir, [*REGISTER_TABLES.values(), *AUTHORITY_TABLES])
    register = checkout_register(outputs, input_dir, settings)
    if run_id in outputs.register:
        return outputs.register.get(run_id)

    def build_revised_rows() -> DataFrame:
        authority = AuthoritySnapshot.read(spark, input_dir)
        lookup = look_up(
            candidate_lots(register, settings), authority, ADDRESS_ATTRIBUTES
        )
        valid_updates = updates.get_valid_updates(decide_outcomes(lookup, register))
        return updates.revised_rows(register.addresses, valid_updates, settings)

    revised, _ = run_concurrently(
        spark, [build_revised_rows, partial(outputs.store_base, run_id, input_dir)]
    )
    return outputs.commit(run_id, "publish", {"addresses": revised})


def checkout_register(
    outputs: RunOutputs, input_dir: str, settings: RunSettings, base: str | None = None
) -> Register:
    """Start or resume a run and return the register with its base commit's addresses and properties.

    A new run first merges its extract into the output directory, if that was built from a different
    extract. It then starts from the latest commit, or from ``base`` if given, in which case
    publishing reverts all later commits. ``INITIAL_COMMIT_NAME`` selects the extract's own tables.
    """
    commits = outputs.register
    is_new_run = settings.run_id not in outputs.claims()
    if is_new_run and commits.names() and not commits.has_taken_in(input_dir):
        merge_extract(outputs, input_dir, refuse_older=True)
    register = read_register(outputs.spark, input_dir)
    base = outputs.claim(settings.run_id, settings.digest, base).base
    if base == INITIAL_COMMIT_NAME:
        return register
    commit = commits.get(base)
    properties = commit.tables["properties"].read_with_months()
    return replace(register, addresses=commit.addresses, properties=properties)
