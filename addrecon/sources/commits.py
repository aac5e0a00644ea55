"""The published register, stored as a sequential commit log shared by all writers.

Each commit has a manifest listing the files of the address and property tables. A writer first
writes its data files to an unreferenced directory, then claims the next commit number by renaming
the directory containing its manifest into ``commits/``. Only one rename can succeed, so both tables
are published atomically, and if two writers start from the same commit, one is rejected. Files are
immutable, so every commit remains readable.

Alongside each published table, a commit stores a source copy from the latest extract. This
distinguishes a clerk's edit in a newer extract from a repair.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StructType

from addrecon.operators.differences import diff_rows
from addrecon.operators.skew import anti_join
from addrecon.schemas import SCHEMAS
from addrecon.session import run_concurrently
from addrecon.sources.extract import REGISTER_TABLES, read_table, table_path
from addrecon.sources.filesystem import FileSystem
from addrecon.sources.ranged import (
    REMOVED,
    IdRange,
    RangePartitionedTable,
    to_changeset,
    build_changeset,
    read_files,
)

#: Name of commit 0, which contains the tables from the first extract.
INITIAL_COMMIT_NAME = "initial"

#: Maps each published table to its source copy from the latest extract.
SOURCE_TABLE_NAMES = {"addresses": "given_addresses", "properties": "given_properties"}

_SCHEMAS = {
    name: SCHEMAS[REGISTER_TABLES[pair[0]]]
    for pair in SOURCE_TABLE_NAMES.items()
    for name in pair
}


class RunConflict(RuntimeError):
    """Raised when a write conflicts with the existing contents of the output directory."""


@dataclass(frozen=True)
class Commit:
    """A single version of the published register.

    Attributes:
        number: Zero-based position in the commit log.
        name: Unique commit name: a run ID or a name derived from one.
        writer: Type of job that created the commit.
        base: Name of the commit that the changes were based on.
        extracts: Signatures of the extracts ingested so far.
        folder: Directory containing the files added by this commit.
        changed: Names of the tables for which this commit stored a changeset.
        tables: Version of each table as of this commit.
    """

    number: int
    name: str
    writer: str
    base: str | None
    extracts: list[str]
    folder: str
    changed: list[str]
    tables: Mapping[str, RangePartitionedTable]

    @property
    def addresses(self) -> DataFrame:
        """The full address table as of this commit."""
        return self.tables["addresses"].read()

    @property
    def properties(self) -> DataFrame:
        """The full property table as of this commit."""
        return self.tables["properties"].read()


class CommitLog:
    """An append-only log of commits stored under a root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        self._files = FileSystem(spark, root)

    def __contains__(self, name: str) -> bool:
        return name in self._paths()

    def names(self) -> list[str]:
        """Return all commit names, oldest first."""
        return list(self._paths())

    def get(self, name: str | None = None) -> Commit:
        """Return the named commit, or the latest by default."""
        paths = self._paths()
        name = name or next(reversed(paths), INITIAL_COMMIT_NAME)
        if name not in paths:
            raise FileNotFoundError(f"{self._root} has no commit {name}")
        return self._load(paths[name])

    def since(self, name: str | None = None) -> list[Commit]:
        """Return the commits after ``name`` (all commits by default), oldest first."""
        paths = self._paths()
        start_index = list(paths).index(name) + 1 if name else 0
        return [self._load(path) for path in list(paths.values())[start_index:]]

    def changes(self, table: str, commits: Iterable[Commit]) -> DataFrame:
        """Return the upserts and deletes that ``commits`` applied to a table."""
        folders = (commit.folder for commit in commits if table in commit.changed)
        return self._read_changes(table, folders)

    def difference(
        self, table: str, from_commit: str, to_commit: str | None = None
    ) -> DataFrame:
        """Compare a table at two commits with ``diff_rows``. ``to_commit`` defaults to the latest.

        Changes made and then reverted between the two do not appear. Files shared by both commits
        are skipped, so the cost scales with neither table size nor the number of commits between.
        """
        before, after = (
            self.get(name).tables[table] for name in (from_commit, to_commit)
        )
        return diff_rows(before.read_unshared(after), after.read_unshared(before))

    def has_taken_in(self, input_dir: str) -> bool:
        """Return whether the latest commit or one of its ancestors ingested this extract."""
        return compute_extract_signature(self._spark, input_dir) in self.get().extracts

    def start(self, input_dir: str) -> None:
        """Create commit 0 from an extract, or verify that the existing log has ingested it."""
        signature = compute_extract_signature(self._spark, input_dir)
        folder = _new_data_path()

        def load_table(table: str) -> RangePartitionedTable:
            df = read_table(self._spark, input_dir, REGISTER_TABLES[table])
            return self._table(table, []).fill(df, f"{folder}/extract/{table}")

        if not self.names():
            loaded = run_concurrently(
                self._spark,
                [partial(load_table, table) for table in SOURCE_TABLE_NAMES],
            )
            tables = dict(zip(SOURCE_TABLE_NAMES, loaded)) | dict(
                zip(SOURCE_TABLE_NAMES.values(), loaded)
            )
            self._claim(
                Commit(
                    0,
                    INITIAL_COMMIT_NAME,
                    "extract",
                    None,
                    [signature],
                    folder,
                    [],
                    tables,
                )
            )
        if signature not in self.get().extracts:
            raise RunConflict(
                f"{self._root} was started from another extract than {input_dir}"
            )

    def commit(
        self,
        name: str,
        writer: str,
        changes: Mapping[str, DataFrame],
        *,
        after: str,
        base: str | None = None,
        extract: str | None = None,
    ) -> Commit:
        """Atomically commit changes to any of the tables. Idempotent for a given name.

        Args:
            name: Name of the commit.
            writer: Type of job creating the commit.
            changes: Upserts and optional deletes by table name, with at most one row per ID.
            after: Name of the head commit when the writer started. If the head has since moved,
                ``RunConflict`` is raised and the published tables are left unchanged.
            base: Earlier commit that the changes are based on. All later commits are rolled
                back. ``INITIAL_COMMIT_NAME`` refers to the source tables from the latest extract.
            extract: Signature of the extract ingested by these changes, if any.
        """
        head = self.get()
        if name in self:
            return self.get(name)
        if head.name != after:
            raise RunConflict(f"{name} would hide the work of {head.name}")
        changes = {table: to_changeset(df) for table, df in changes.items()}
        base, folder = base or after, _new_data_path()
        if base != after:
            changes = self._with_rollback(changes, head, base)
        extracts = (
            head if base in (after, INITIAL_COMMIT_NAME) else self.get(base)
        ).extracts

        def apply_changes(table: str) -> RangePartitionedTable:
            changes_df = changes[table].select(*_SCHEMAS[table].names, REMOVED)
            changes_df.write.parquet(f"{self._root}/{folder}/changes/{table}")
            stored_df = self._read_changes(table, [folder])
            return head.tables[table].revise(stored_df, f"{folder}/ranges/{table}")

        updated_tables = run_concurrently(
            self._spark, [partial(apply_changes, table) for table in changes]
        )
        new_commit = Commit(
            number=head.number + 1,
            name=name,
            writer=writer,
            base=base,
            extracts=[*extracts, extract] if extract else extracts,
            folder=folder,
            changed=list(changes),
            tables={**head.tables, **dict(zip(changes, updated_tables))},
        )
        if (winning_commit := self._claim(new_commit)).folder != folder:
            raise RunConflict(f"{name} would hide the work of {winning_commit.name}")
        return new_commit

    def _with_rollback(
        self, changes: Mapping[str, DataFrame], head: Commit, base: str
    ) -> dict[str, DataFrame]:
        """Merge changes based on ``base`` with the changes that roll ``head`` back to it."""
        source_tables = {
            table: head.tables[source] for table, source in SOURCE_TABLE_NAMES.items()
        }
        later_commits, merged = self.since(base), {}
        for table, version in (
            source_tables if base == INITIAL_COMMIT_NAME else self.get(base).tables
        ).items():
            committed_df = self.changes(table, later_commits)
            rollback_df = build_changeset(version.read_near(committed_df), committed_df)
            new_df = changes.get(table, rollback_df.limit(0))
            merged[table] = anti_join(rollback_df, new_df, version.key).union(
                new_df.select(*rollback_df.columns)
            )
        return merged

    def _claim(self, commit: Commit) -> Commit:
        """Try to claim the commit's sequence number, and return whichever commit won it."""
        ranges = {name: table.ranges for name, table in commit.tables.items()}
        manifest = json.dumps({**vars(commit), "tables": ranges})
        staging_dir = f"{self._root}/{commit.folder}/{uuid4().hex}"
        commits_dir = f"{self._root}/commits"
        self._files.create(f"{staging_dir}/{commit.name}.json", manifest.encode())
        self._files.make_folder(commits_dir)
        # If the number is taken, the staging directory moves inside the winner's and is never read.
        self._files.move(staging_dir, f"{commits_dir}/{commit.number:010}")
        (path,) = self._files.glob(f"{commits_dir}/{commit.number:010}/*.json")
        return self._load(path)

    def _paths(self) -> dict[str, str]:
        paths = sorted(self._files.glob(f"{self._root}/commits/*/*.json"))
        return {path.rpartition("/")[2].removesuffix(".json"): path for path in paths}

    def _load(self, path: str) -> Commit:
        manifest = json.loads(self._files.read(path))
        tables = {
            name: self._table(name, ranges)
            for name, ranges in manifest["tables"].items()
        }
        return Commit(**manifest | {"tables": tables})

    def _table(self, name: str, ranges: list[list]) -> RangePartitionedTable:
        id_ranges = tuple(IdRange(*fields) for fields in ranges)
        return RangePartitionedTable(self._spark, self._root, _SCHEMAS[name], id_ranges)

    def _read_changes(self, table: str, folders: Iterable[str]) -> DataFrame:
        schema = StructType(list(_SCHEMAS[table])).add(REMOVED, BooleanType())
        paths = (f"{self._root}/{folder}/changes/{table}" for folder in folders)
        return read_files(self._spark, schema, paths)


def compute_extract_signature(spark: SparkSession, input_dir: str) -> str:
    """Return a short fingerprint of an extract's address and property files."""
    paths = [
        table_path(input_dir, REGISTER_TABLES[table]) for table in SOURCE_TABLE_NAMES
    ]
    return FileSystem(spark, input_dir).signature(paths)


def _new_data_path() -> str:
    return f"data/{uuid4().hex}"
