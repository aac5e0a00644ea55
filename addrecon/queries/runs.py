"""End-to-end address update runs, including rerun, resume and rollback scenarios."""

from __future__ import annotations

from collections.abc import Collection
from contextlib import suppress
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from addrecon.functions.addresses import address_label, is_incomplete
from addrecon.operators.differences import diff_rows
from addrecon.operators.lookup import AuthoritySnapshot
from addrecon.operators.matching import classified_matches
from addrecon.operators.reports import count_rows
from addrecon.operators.resolution import METHODS
from addrecon.operators.skew import join_summary
from addrecon.plans.address_update import AddressUpdate, run_address_update
from addrecon.plans.follow_up import (
    publish_resolutions,
    publish_split_register,
    recheck_run,
    undo_run,
)
from addrecon.plans.outputs import RunOutputs
from addrecon.plans.rebasing import retry_with_rebase
from addrecon.plans.response_log import ResponseLog
from addrecon.queries import steps
from addrecon.queries.common import DEFAULT_SETTINGS, resolve_output_dir
from addrecon.settings import RunSettings
from addrecon.sources.commits import INITIAL_COMMIT_NAME, RunConflict
from addrecon.sources.extract import read_table


def address_update_run(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full job and return each candidate address's outcome from the stored outputs."""
    job = run_address_update(
        spark, data_dir, resolve_output_dir(spark, output_dir), settings
    )
    counts = count_rows(
        "address_id",
        candidate_rows=job.candidates,
        updates=job.updates,
        exception_rows=job.outputs.exceptions.read(settings.run_id),
        unmatched_rows=job.outputs.unmatched.read(settings.run_id),
    )
    published = counts.join(job.current_addresses(), "address_id")
    return published.select(
        *counts.columns, "version_no", "suburb_id", address_label().alias("address")
    )


def resume_stopped_run(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Stop a run before it publishes, resume it, rerun it, and return every address."""
    output_path = resolve_output_dir(spark, output_dir)
    run_address_update(spark, data_dir, output_path, settings, publish=False)
    run_address_update(spark, data_dir, output_path, settings)
    job = run_address_update(spark, data_dir, output_path, settings)
    report_counts = count_rows(
        "address_id",
        exception_rows=job.outputs.exceptions.read_all(),
        unmatched_rows=job.outputs.unmatched.read_all(),
    )
    return (
        job.current_addresses()
        .select("address_id", "version_no", "update_user", "update_date")
        .join(report_counts, "address_id", "left")
        .fillna(0, ["exception_rows", "unmatched_rows"])
    )


def repeat_run(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the job, rerun it on its output a week later, and return addresses either run updated."""
    output_path = resolve_output_dir(spark, output_dir)
    first = run_address_update(spark, data_dir, output_path, settings)
    next_week_settings = replace(settings, as_of=settings.as_of + timedelta(weeks=1))
    return _get_addresses_updated_by_either(
        first, run_address_update(spark, data_dir, output_path, next_week_settings)
    )


def rebase_overtaken_run(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebase next week's run after another commits first, and return addresses either updated.

    The result matches ``repeat_run``, which executes the two runs sequentially.
    """
    output_path = resolve_output_dir(spark, output_dir)
    next_week_settings = replace(settings, as_of=settings.as_of + timedelta(weeks=1))
    start_second = partial(
        run_address_update, spark, data_dir, output_path, next_week_settings
    )
    start_second(publish=False)
    first = run_address_update(spark, data_dir, output_path, settings)
    second = retry_with_rebase(
        start_second, first.outputs, data_dir, next_week_settings
    )
    return _get_addresses_updated_by_either(first, second)


def register_net_changes(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the job, publish its resolutions, and diff the latest commit against the initial one."""
    job = run_address_update(
        spark, data_dir, resolve_output_dir(spark, output_dir), settings
    )
    publish_resolutions(job)
    if job.outputs.register.names():
        differences = job.outputs.register.difference("addresses", INITIAL_COMMIT_NAME)
    else:
        empty_df = job.register.addresses.limit(0)
        differences = diff_rows(empty_df, empty_df)
    return differences.selectExpr(
        "address_id",
        "change",
        "array_join(fields, ',') AS fields",
        "before.version_no AS previous_version_no",
        "after.version_no",
        "before.suburb_id AS previous_suburb_id",
        "after.suburb_id",
    )


def chained_runs_history(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the job three times, two weeks apart, and return each address's version history."""
    output_path = resolve_output_dir(spark, output_dir)
    for weeks in (0, 2, 4):
        as_of = settings.as_of + timedelta(weeks=weeks)
        run_address_update(spark, data_dir, output_path, replace(settings, as_of=as_of))
    return RunOutputs(spark, output_path).history(
        read_table(spark, data_dir, "reg_address")
    )


def publish_resolved_exceptions(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    methods: Collection[str] = METHODS,
) -> DataFrame:
    """Run the job, publish resolutions for ambiguous matches, and return the resolved addresses.

    Each resolution is a merge, a range or a note.
    """
    job = run_address_update(
        spark, data_dir, resolve_output_dir(spark, output_dir), settings
    )
    resolution_per_address = (
        publish_resolutions(job, methods)
        .groupBy("address_id")
        .agg(F.max(F.struct("property_id", "method")).alias("winner"))
        .select("address_id", "winner.*")
    )
    return resolution_per_address.join(job.current_addresses(), "address_id")


def split_shared_addresses(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the job, splitting shared addresses, and return the resulting address assignments.

    Repaired properties are reassigned when other properties still use their original address.
    """
    output_path = resolve_output_dir(spark, output_dir)
    job = run_address_update(spark, data_dir, output_path, settings, publish=False)
    split_actions = publish_split_register(job).select(
        "property_id", "action", "old_address_id"
    )
    commit = job.outputs.register.get(settings.run_id)
    addresses = commit.addresses
    properties = commit.properties
    property_counts = properties.groupBy("address_id").agg(
        F.count("*").alias("properties_at_address")
    )
    address_summary = addresses.select(
        "address_id", "version_no", "suburb_id", address_label().alias("address")
    )
    address_summary = address_summary.join(property_counts, "address_id")
    assignments = split_actions.join(properties, "property_id")
    return join_summary(assignments, address_summary, ["address_id"]).select(
        *split_actions.columns, *address_summary.columns
    )


def backfill_all_history(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run a full backfill with no lookback window and return every match's outcome."""
    job = run_address_update(
        spark,
        data_dir,
        resolve_output_dir(spark, output_dir),
        replace(settings, window_days=None),
    )
    return classified_matches(job.lookup, job.decisions)


def run_from_responses(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full job against logged service responses and return every match's outcome."""
    output_path = resolve_output_dir(spark, output_dir)
    responses = read_table(spark, data_dir, "service_response")
    authority = ResponseLog(responses, output_path, settings.run_id).as_authority()
    job = run_address_update(
        spark, data_dir, output_path, settings, authority=authority
    )
    return classified_matches(job.lookup, job.decisions)


def undo_address_update(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full job, roll it back from its change log, and return the restored address table."""
    job = run_address_update(
        spark,
        data_dir,
        resolve_output_dir(spark, output_dir),
        settings,
        log_changes=True,
    )
    if settings.run_id in job.outputs.register:
        undo_run(job.outputs, settings.run_id)
    return job.current_addresses()


def register_commit_sequence(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each property at each commit of a split, update, resolve, publish and undo sequence.

    All steps share one output directory. The split, the update run and the publish step are two
    weeks apart, and the undo rolls back the update run. A concurrent run, staged alongside the
    update run, tries to publish after it and fails with a conflict.
    """
    output_path = resolve_output_dir(spark, output_dir)
    outputs = RunOutputs(spark, output_path)
    run_settings, concurrent_settings, publish_settings = (
        replace(settings, as_of=settings.as_of + timedelta(weeks=weeks))
        for weeks in (2, 3, 4)
    )
    split_shared_addresses(spark, data_dir, settings, output_path)
    run_address_update(spark, data_dir, output_path, concurrent_settings, publish=False)
    job = run_address_update(
        spark, data_dir, output_path, run_settings, log_changes=True
    )
    # A run without candidates does not commit, so there is nothing to conflict with or roll back.
    if has_committed := run_settings.run_id in outputs.register:
        with suppress(RunConflict):
            run_address_update(spark, data_dir, output_path, concurrent_settings)
    publish_resolutions(job)
    steps.publish_addresses(spark, data_dir, publish_settings, output_path)
    if has_committed:
        undo_run(outputs, run_settings.run_id)
    resolution_commit = f"{run_settings.run_id}_resolved"
    undo_commit = f"{run_settings.run_id}_undone"
    commit_names = F.lit(
        [
            INITIAL_COMMIT_NAME,
            settings.run_id,
            run_settings.run_id,
            resolution_commit,
            publish_settings.run_id,
            undo_commit,
        ]
    )
    commit_no = (
        (F.array_position(commit_names, F.col("commit")) - 1)
        .cast("int")
        .alias("commit_no")
    )
    return outputs.property_history().select(commit_no, "*").drop("commit")


def recheck_published_repairs(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the job, then correct it a day later using snapshots refreshed from the response log."""
    output_path = resolve_output_dir(spark, output_dir)
    job = run_address_update(spark, data_dir, output_path, settings)
    next_day_settings = replace(settings, as_of=settings.as_of + timedelta(days=1))
    response_log = ResponseLog(
        read_table(spark, data_dir, "service_response"),
        output_path,
        next_day_settings.run_id,
    )
    refreshed_snapshot = response_log.refresh(AuthoritySnapshot.read(spark, data_dir))
    comparison = recheck_run(
        job.outputs,
        settings.run_id,
        job.register,
        refreshed_snapshot,
        next_day_settings,
    )
    return comparison.join(job.current_addresses(), "address_id").select(
        *comparison.columns, "version_no", "suburb_id", address_label().alias("address")
    )


def exception_report_changes(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write exception reports for the run time and two weeks earlier, and return their diff."""
    output_path = resolve_output_dir(spark, output_dir)
    for as_of in (settings.as_of, settings.as_of - timedelta(weeks=2)):
        steps.exception_report(
            spark, data_dir, replace(settings, as_of=as_of), output_path
        )
    return RunOutputs(spark, output_path).exception_changes()


def _get_addresses_updated_by_either(
    first: AddressUpdate, second: AddressUpdate
) -> DataFrame:
    counts = count_rows(
        "address_id", first_updates=first.updates, second_updates=second.updates
    )
    published = counts.join(second.current_addresses(), "address_id")
    return published.select(
        *counts.columns,
        "version_no",
        "update_date",
        is_incomplete().alias("still_incomplete"),
    )
