"""Output folder layout: the published register and each run's staging tables and reports."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from addrecon.operators import reports, updates
from addrecon.sources.commits import INITIAL_COMMIT_NAME, Commit, CommitLog, RunConflict
from addrecon.sources.filesystem import FileSystem
from addrecon.sources.lookup_log import LoggedLookups, Service
from addrecon.sources.published import PublishedTable
from addrecon.sources.ranged import REMOVED
from addrecon.sources.scratch import stage


class RunClaim(NamedTuple):
    """The state recorded when a run starts.

    Attributes:
        digest: The digest of the run's settings.
        base: The commit that the run is based on.
        head: The latest commit when the run started.
        rebases: The number of times the run has been rebased after a concurrent commit.
    """

    digest: str
    base: str
    head: str
    rebases: int = 0


class RunOutputs:
    """The tables in an output folder. All except ``register`` are stored by run id."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.register = CommitLog(spark, f"{output_dir}/register")
        self.candidates = PublishedTable(spark, f"{output_dir}/staging/candidates")
        self.xref = PublishedTable(spark, f"{output_dir}/staging/lot_xref")
        self.records = PublishedTable(
            spark, f"{output_dir}/staging/principal_addresses"
        )
        self.decisions = PublishedTable(spark, f"{output_dir}/staging/decisions")
        self.resolutions = PublishedTable(spark, f"{output_dir}/staging/resolutions")
        self.moves = PublishedTable(spark, f"{output_dir}/staging/moves")
        self.exceptions = PublishedTable(spark, f"{output_dir}/reports/exceptions")
        self.unmatched = PublishedTable(spark, f"{output_dir}/reports/unmatched")
        self.unresolved = PublishedTable(spark, f"{output_dir}/reports/unresolved")
        self.merges = PublishedTable(spark, f"{output_dir}/reports/merges")
        self.conflicts = PublishedTable(spark, f"{output_dir}/reports/conflicts")
        self.rechecks = PublishedTable(spark, f"{output_dir}/reports/rechecks")
        self.lapsed = PublishedTable(spark, f"{output_dir}/reports/lapsed")
        self.run_log = PublishedTable(spark, f"{output_dir}/run_log")
        self.change_log = PublishedTable(spark, f"{output_dir}/change_log")
        self._started = f"{output_dir}/staging/started"
        self._lookups = f"{output_dir}/lookups"
        self._held: dict[str, RunClaim] = {}

    def claims(self) -> dict[str, RunClaim]:
        """Return the latest claim for each started run."""
        paths = FileSystem(self.spark, self._started).glob(f"{self._started}/*.*.*.*")
        name_parts = (path.rpartition("/")[2].split(".") for path in paths)
        claims = (
            (parts[0], RunClaim(*parts[1:4], *map(int, parts[4:])))
            for parts in name_parts
        )
        return dict(sorted(claims, key=lambda item: item[1].rebases))

    def claim(self, run_id: str, digest: str, base: str | None = None) -> RunClaim:
        """Pin a run id to its settings and base commit so that a restart cannot change either.

        If ``base`` is omitted, a new run uses the latest commit and a resumed run keeps its base.
        """
        claim = self._own_claim(run_id)
        if claim is None:
            commit_names = self.register.names() or [INITIAL_COMMIT_NAME]
            if base not in (None, *commit_names):
                raise RunConflict(f"no addresses were published as {base}")
            claim = RunClaim(digest, base or commit_names[-1], commit_names[-1])
            self._record(run_id, claim)
        if claim.digest != digest:
            raise RunConflict(f"run {run_id} was started with other settings")
        if base not in (None, claim.base):
            raise RunConflict(
                f"run {run_id} was started from {claim.base}, not from {base}"
            )
        return self._held.setdefault(run_id, claim)

    def is_overtaken(self, run_id: str) -> bool:
        """Return whether a started run cannot commit because another writer committed first."""
        claim = self.claims().get(run_id)
        commit_names = self.register.names() or [INITIAL_COMMIT_NAME]
        return (
            claim is not None
            and run_id not in commit_names
            and claim.head != commit_names[-1]
        )

    def reclaim(self, run_id: str) -> RunClaim:
        """Unpublish a run's staging tables and reports, and pin the run to the latest commit.

        The new claim is written last. A run interrupted before then still has its stale claim, so
        results computed from the old base cannot be published on the new one.
        """
        staging_tables = (
            self.candidates,
            self.xref,
            self.records,
            self.decisions,
            self.moves,
        )
        for table in (
            self.run_log,
            self.exceptions,
            self.unmatched,
            self.change_log,
            *staging_tables,
        ):
            table.withdraw(run_id)
        previous_claim = self.claims()[run_id]
        head = self.register.get().name
        self._record(
            run_id,
            RunClaim(previous_claim.digest, head, head, previous_claim.rebases + 1),
        )
        return self._held[run_id]

    def store_base(self, run_id: str, input_dir: str) -> None:
        """Initialise the register from the extract if a pending run uses the initial commit."""
        if (
            self._own_claim(run_id).base == INITIAL_COMMIT_NAME
            and run_id not in self.register
        ):
            self.register.start(input_dir)

    def commit(
        self, run_id: str, writer: str, changes: Mapping[str, DataFrame]
    ) -> Commit:
        """Commit a run's changes idempotently. Fail if another commit was made since it started."""
        claim = self._own_claim(run_id)
        return self.register.commit(
            run_id, writer, changes, after=claim.head, base=claim.base
        )

    def lookups(self, run_id: str, service: Service) -> LoggedLookups:
        """Return an authority that queries ``service`` and logs every attempt under the run id.

        A rebased run may look up different keys, so it gets a new log.
        """
        claim = self._own_claim(run_id)
        folder = f"{self._lookups}/run_id={run_id}"
        if claim and claim.rebases:
            folder += f"/rebase={claim.rebases}"
        return LoggedLookups(self.spark, service, folder)

    def history(self, initial_addresses: DataFrame) -> DataFrame:
        """Return all versions of each address, using ``initial_addresses`` if no commits exist."""
        commits = self.register.since()
        tables = [
            (
                INITIAL_COMMIT_NAME,
                None,
                commits[0].addresses if commits else initial_addresses,
            )
        ]
        for commit in commits[1:]:
            tables.append(
                (commit.name, commit.base, self.register.changes("addresses", [commit]))
            )
        return updates.build_address_history(tables)

    def property_history(self) -> DataFrame:
        """Return each property's state at commit 0 and at each commit that wrote it or its address.

        Later commits are staged separately so that no single query plan contains all of their
        broadcasts and sorts.
        """
        first_commit, *later_commits = commits = self.register.since()
        states = [
            updates.with_addresses(first_commit.properties, first_commit.addresses)
        ]
        for commit in later_commits:
            changed_addresses = self.register.changes("addresses", [commit])
            changed_properties = self.register.changes("properties", [commit]).filter(
                ~F.col(REMOVED)
            )
            changed_properties = changed_properties.join(
                changed_addresses, "address_id", "left_anti"
            )
            linked_properties = updates.with_addresses(
                commit.properties, changed_addresses, "inner"
            )
            affected = linked_properties.union(
                updates.with_addresses(changed_properties, commit.addresses)
            )
            states.append(stage(affected, "property_states"))
        labelled_states = (
            df.select(F.lit(commit.name).alias("commit"), "*")
            for commit, df in zip(commits, states, strict=True)
        )
        return reduce(DataFrame.union, labelled_states)

    def exception_changes(self) -> DataFrame:
        """Compare the last two exception reports by run id. With only one, all its rows are new."""
        run_ids = sorted(self.exceptions.labels())
        latest = self.exceptions.read(run_ids.pop() if run_ids else None)
        previous = (
            self.exceptions.read(run_ids[-1]) if run_ids else latest.filter("false")
        )
        return reports.compare_exception_reports(previous, latest)

    def _own_claim(self, run_id: str) -> RunClaim | None:
        """Return this instance's cached claim, falling back to the latest stored claim.

        An instance must not commit under a newer claim made by another instance.
        """
        return self._held.get(run_id) or self.claims().get(run_id)

    def _record(self, run_id: str, claim: RunClaim) -> None:
        marker_name = ".".join([run_id, *map(str, claim)])
        FileSystem(self.spark, self._started).create(f"{self._started}/{marker_name}")
        self._held[run_id] = claim
