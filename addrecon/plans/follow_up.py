"""Follow-up writers for a run: resolutions, splits, rechecks and rollbacks.

Each is idempotent. It writes its reports, then adds one commit to the output folder's register.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame

from addrecon.operators import reports, splitting, updates
from addrecon.operators.lookup import Authority, look_up
from addrecon.operators.matching import decide_outcomes
from addrecon.operators.resolution import METHODS, accept_resolutions
from addrecon.operators.skew import anti_join
from addrecon.plans.address_update import AddressUpdate
from addrecon.plans.outputs import RunOutputs
from addrecon.schemas import ADDRESS_ATTRIBUTES
from addrecon.session import run_concurrently
from addrecon.settings import RunSettings
from addrecon.sources.commits import Commit, CommitLog, RunConflict
from addrecon.sources.extract import Register
from addrecon.sources.published import PublishedTable
from addrecon.sources.scratch import stage

SPLIT, RECHECK = "split", "recheck"


def publish_resolutions(
    job: AddressUpdate, methods: Collection[str] = METHODS
) -> DataFrame:
    """Write the accepted resolutions of a completed run to the register and return them.

    The resolutions, their change log, the remaining exceptions and finally the commit are stored
    under ``<run id>_resolved``, a name that ``undo_run`` also accepts. Addresses modified since the
    run are skipped. Rerunning with different methods raises ``RunConflict``.
    """
    if unknown := set(methods) - set(METHODS):
        raise ValueError(f"unknown methods {sorted(unknown)}; choose from {METHODS}")
    outputs = job.outputs
    commits = job.outputs.register
    run_id = job.settings.run_id
    commit_name = f"{run_id}_resolved"
    accept = partial(
        accept_resolutions, job.lookup, job.decisions, job.register, methods
    )
    if job.candidates.isEmpty():
        return accept()
    outputs.claim(commit_name, "+".join(sorted(set(methods))), run_id)
    if commit_name in commits:
        return outputs.resolutions.read(commit_name)

    head = commits.get()
    accepted = outputs.resolutions.publish(
        _filter_unchanged_since_run(accept(), commits, run_id), commit_name
    )
    addresses = head.tables["addresses"].read_near(accepted)
    revised = updates.revised_rows(addresses, accepted, job.settings)
    exceptions = outputs.exceptions.read(run_id)
    unresolved = anti_join(exceptions, accepted, "property_id").select(
        *exceptions.columns
    )
    change_log = updates.change_log(addresses, revised)
    _publish_tables(
        outputs,
        commit_name,
        {outputs.change_log: change_log, outputs.unresolved: unresolved},
    )
    commits.commit(commit_name, "resolve", {"addresses": revised}, after=head.name)
    return accepted


def publish_split_register(job: AddressUpdate) -> DataFrame:
    """Publish a reported run, moving properties off shared addresses that other properties keep.

    Use this instead of ``job.publish``. Returns the stored moves.
    """
    outputs, run_id = job.outputs, job.settings.run_id
    if run_id in outputs.register:
        if outputs.register.get(run_id).writer != SPLIT:
            raise RunConflict(
                f"run {run_id} was published without splitting shared addresses"
            )
        return outputs.moves.read(run_id)
    plan_moves = partial(splitting.plan_moves, job.updates, job.register)
    moves = outputs.moves.publish_once(plan_moves, run_id)
    changes = splitting.apply_moves(job.register, moves, job.settings)
    change_log = updates.change_log(job.register.addresses, changes["addresses"])
    write_log = partial(outputs.change_log.publish, change_log, f"{run_id}_{SPLIT}")
    run_concurrently(outputs.spark, [write_log, job.store_base])
    outputs.commit(run_id, SPLIT, changes)
    return moves


def recheck_run(
    outputs: RunOutputs,
    run_id: str,
    register: Register,
    authority: Authority,
    settings: RunSettings,
) -> DataFrame:
    """Re-evaluate a completed run's candidates and correct addresses whose result has changed.

    Returns each property's previous and current outcome. That comparison, the change log and the
    repairs that are no longer valid (``outputs.lapsed``) are stored under
    ``<run id>_rechecked_<time>``. Lapsed repairs stay published pending manual review. Addresses
    modified since the run are skipped, unless only rechecks modified them. No commit is made if
    there are no corrections.

    Args:
        outputs: The run's output tables.
        run_id: The run to recheck.
        register: Supplies the suburbs and the code lists.
        authority: The current authority data.
        settings: Supplies the timestamp and user recorded on the corrections.
    """
    commits = outputs.register
    commit_name = f"{run_id}_rechecked_{settings.run_id}"
    if commit_name in commits:
        return outputs.rechecks.read(commit_name)
    candidates = outputs.candidates.read(run_id)
    previous = outputs.decisions.read(run_id)
    if candidates.isEmpty():
        return reports.compare_outcomes(candidates, previous, previous, candidates)
    if run_id not in commits:
        raise RunConflict(f"run {run_id} is not published")

    head = commits.get()
    lookup = look_up(candidates, authority, ADDRESS_ATTRIBUTES)
    decisions = stage(decide_outcomes(lookup, register, authority.doubts), "decisions")
    valid_updates = _filter_unchanged_since_run(
        updates.get_valid_updates(decisions), commits, run_id, but=RECHECK
    )
    addresses = head.tables["addresses"].read_near(decisions)
    corrected = stage(
        updates.build_corrected_rows(addresses, valid_updates, settings), "corrections"
    )
    comparison = reports.compare_outcomes(candidates, previous, decisions, corrected)
    comparison = outputs.rechecks.publish(comparison, commit_name)
    report_tables = {
        outputs.change_log: updates.change_log(addresses, corrected),
        outputs.lapsed: reports.find_lapsed_repairs(comparison, previous),
    }
    _publish_tables(outputs, commit_name, report_tables)
    if not corrected.isEmpty():
        commits.commit(commit_name, RECHECK, {"addresses": corrected}, after=head.name)
    return comparison


def undo_run(outputs: RunOutputs, run_id: str) -> Commit:
    """Roll back a run, its resolutions or a recheck using the stored change log.

    Addresses modified since then are skipped. Properties moved by a split are moved back, unless
    they or their new address have since been modified. Addresses created by the split are retained.
    """
    commits = outputs.register
    is_split = commits.get(run_id).writer == SPLIT
    head = commits.get()
    change_log = outputs.change_log.read(f"{run_id}_{SPLIT}" if is_split else run_id)
    addresses = head.tables["addresses"].read_near(change_log)
    changes = {"addresses": updates.build_restored_rows(addresses, change_log)}
    if is_split:
        moves = outputs.moves.read(run_id)
        properties = head.tables["properties"].read_near(moves)
        reversible_moves = _filter_unchanged_since_run(moves, commits, run_id)
        changes["properties"] = splitting.reverse_moves(properties, reversible_moves)
    return commits.commit(f"{run_id}_undone", "undo", changes, after=head.name)


def _filter_unchanged_since_run(
    df: DataFrame, commits: CommitLog, run_id: str, but: str | None = None
) -> DataFrame:
    """Keep rows whose address is unmodified since the run and still linked to their property.

    Commits made by the writer named in ``but`` are ignored.
    """
    later_commits = [commit for commit in commits.since(run_id) if commit.writer != but]
    unchanged = anti_join(df, commits.changes("addresses", later_commits), "address_id")
    if any(
        "properties" in commit.changed
        for commit in (commits.get(run_id), *later_commits)
    ):
        unchanged = unchanged.join(
            commits.get().properties, ["property_id", "address_id"], "left_semi"
        )
    return unchanged.select(*df.columns)


def _publish_tables(
    outputs: RunOutputs, label: str, tables: Mapping[PublishedTable, DataFrame]
) -> None:
    writes = [partial(table.publish, df, label) for table, df in tables.items()]
    run_concurrently(outputs.spark, writes)
