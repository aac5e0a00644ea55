"""Tests for interrupting, resuming, rerunning and undoing runs, and the outputs they write."""

import csv
import logging
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from addrecon import cli
from addrecon.functions.text import empty_to_null
from addrecon.plans.address_update import run_address_update
from addrecon.plans.follow_up import undo_run
from addrecon.plans.outputs import RunOutputs
from addrecon.queries import runs
from addrecon.queries.common import DEFAULT_SETTINGS
from addrecon.sources.commits import RunConflict
from addrecon.sources.extract import SchemaMismatch, read_table, table_path
from tests.compare import to_multiset, index_by_key
from tests.extracts import AS_OF, ExtractBuilder, days_ago

NEXT_WEEK_CONFIG = replace(DEFAULT_SETTINGS, as_of=AS_OF + timedelta(weeks=1))
SPECIAL_CHARS_TEXT = ' "OLD",\nMILL\\'


class UnreachableAuthority:
    def lot_xref(self, lot_keys):
        raise ConnectionError("the authority was asked")

    principal_addresses = lot_xref


@pytest.fixture
def input_dir(tmp_path):
    """Properties 1 and 2 are repairable, 3 is an exception and 4 is unmatched."""
    extract = ExtractBuilder().with_lists()
    *_, rejected, unmatched = [
        extract.add_property(property_id) for property_id in (1, 2, 3, 4)
    ]
    rejected.record.update(roadtype="XX", buildingname=SPECIAL_CHARS_TEXT)
    unmatched.xref.update(propid=None)
    return extract.write(tmp_path)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "out")


def collect_versions(addresses):
    return [row.version_no for row in addresses.orderBy("address_id").collect()]


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


def test_unpublished_run_is_not_visible_and_resumes_idempotently_without_new_lookups(
    spark, input_dir, output_dir
):
    job = run_address_update(
        spark, input_dir, output_dir, DEFAULT_SETTINGS, publish=False
    )
    assert collect_versions(job.current_addresses()) == [1, 1, 1, 1]
    assert (
        job.outputs.exceptions.labels()
        == job.outputs.unmatched.labels()
        == ["20240201_000000"]
    )

    with pytest.raises(RunConflict, match="other settings"):
        run_address_update(
            spark, input_dir, output_dir, replace(DEFAULT_SETTINGS, window_days=None)
        )

    resume_settings = replace(DEFAULT_SETTINGS, operator="colleague")
    run_address_update(
        spark, input_dir, output_dir, resume_settings, authority=UnreachableAuthority()
    )
    assert collect_versions(job.current_addresses()) == [2, 2, 1, 1]

    mtimes_before_rerun = get_file_mtimes(output_dir)
    run_address_update(spark, input_dir, output_dir, DEFAULT_SETTINGS)
    assert get_file_mtimes(output_dir) == mtimes_before_rerun


def test_failed_lookup_writes_only_staging_data(spark, input_dir, output_dir):
    with pytest.raises(ConnectionError):
        run_address_update(
            spark,
            input_dir,
            output_dir,
            DEFAULT_SETTINGS,
            authority=UnreachableAuthority(),
        )
    assert [path.name for path in Path(output_dir).iterdir()] == ["staging"]


def test_later_run_preserves_earlier_reports_and_blocks_stale_run(
    spark, input_dir, output_dir
):
    run_address_update(spark, input_dir, output_dir, DEFAULT_SETTINGS, publish=False)
    outputs = run_address_update(spark, input_dir, output_dir, NEXT_WEEK_CONFIG).outputs
    assert to_multiset(
        outputs.exceptions.read_all().select("run_id", "property_id").collect()
    ) == to_multiset([(DEFAULT_SETTINGS.run_id, 3), (NEXT_WEEK_CONFIG.run_id, 3)])
    assert outputs.run_log.read_all().count() == 2
    assert outputs.exception_changes().first().status == "OPEN"
    with pytest.raises(RunConflict, match="would hide"):
        run_address_update(spark, input_dir, output_dir, DEFAULT_SETTINGS)


def test_repairs_persist_beyond_lookback_window_and_newer_extract_is_merged(
    spark, tmp_path, output_dir
):
    extract = ExtractBuilder().with_lists()
    near_cutoff = extract.add_property(1)
    edited = extract.add_property(2)
    near_cutoff.property.update(create_date=days_ago(86))
    run_address_update(spark, extract.write(tmp_path), output_dir, DEFAULT_SETTINGS)

    edited.address.update(road_1_name="Mill", version_no=2, update_date=days_ago(-1))
    extract.add_property(3)
    (newer_dir := tmp_path / "newer").mkdir()
    job = run_address_update(
        spark, extract.write(newer_dir), output_dir, NEXT_WEEK_CONFIG
    )
    published_df = job.current_addresses().select(
        "address_id", "road_1_name", "version_no"
    )
    assert sorted(published_df.collect()) == [
        (1, "Gorse", 2),
        (2, "Mill", 2),
        (3, "Gorse", 2),
    ]


def test_resume_keeps_base_and_undo_preserves_same_version_from_another_run(
    spark, input_dir, output_dir
):
    def run_cli(as_of, *options):
        cli.main(
            [
                "run",
                "--input",
                input_dir,
                "--output",
                output_dir,
                "--as-of",
                as_of,
                *options,
            ]
        )

    outputs = RunOutputs(spark, output_dir)
    run_cli("2024-02-01")
    with pytest.raises(SystemExit, match="no addresses were published as yesterday"):
        run_cli("2024-02-08", "--continue-from", "yesterday")
    run_cli("2024-02-08", "--continue-from", "initial", "--no-publish")
    with pytest.raises(SystemExit, match="was started from initial"):
        run_cli("2024-02-08", "--continue-from", DEFAULT_SETTINGS.run_id)
    run_cli("2024-02-08")
    reverted_df = undo_run(outputs, DEFAULT_SETTINGS.run_id).addresses
    assert collect_versions(reverted_df) == [2, 2, 1, 1]
    assert (
        index_by_key(reverted_df, "address_id")[1].update_date == NEXT_WEEK_CONFIG.as_of
    )


def test_history_has_a_row_for_each_run_that_updated_an_address(spark, tmp_path):
    extract = ExtractBuilder().with_lists()
    completed = extract.add_property(1)
    incomplete = extract.add_property(2)
    completed.address.update(version_no=None)
    incomplete.record.update(housenumberfirst=None, roadname=None, roadtype=None)
    incomplete.property.update(create_date=days_ago(70))
    first_run_id = "20240201_000000"
    second_run_id = "20240215_000000"
    assert to_multiset(
        runs.chained_runs_history(spark, extract.write(tmp_path)).collect()
    ) == to_multiset(
        [
            (1, "initial", None, first_run_id, None, 2, None),
            (1, first_run_id, "initial", None, 1, 1, "10 Gorse Street"),
            (2, "initial", None, first_run_id, 1, 2, None),
            (2, first_run_id, "initial", second_run_id, 2, 1, None),
            (2, second_run_id, first_run_id, None, 3, 1, None),
        ]
    )


def test_run_without_candidates_skips_lookups_and_register_commit(
    spark, input_dir, output_dir
):
    next_year_settings = replace(DEFAULT_SETTINGS, as_of=AS_OF + timedelta(days=365))
    outputs = run_address_update(
        spark,
        input_dir,
        output_dir,
        next_year_settings,
        authority=UnreachableAuthority(),
    ).outputs
    assert outputs.register.names() == []
    assert outputs.exceptions.read().isEmpty()
    assert tuple(outputs.run_log.read().first()) == (0, 0, 0, 0, 0, "unattended")


def test_missing_column_fails_before_anything_is_written(spark, input_dir, output_dir):
    path = table_path(input_dir, "reg_address")
    pq.write_table(pq.read_table(path).drop_columns("road_1_name"), path)
    with pytest.raises(
        SchemaMismatch, match="reg_address.road_1_name should be string but is missing"
    ):
        run_address_update(spark, input_dir, output_dir, DEFAULT_SETTINGS)
    assert not Path(output_dir).exists()


def test_undo_restores_original_table(spark, messy_dir):
    reverted_df = runs.undo_address_update(spark, messy_dir)
    original_df = read_table(spark, messy_dir, "reg_address")
    assert reverted_df.dtypes == original_df.dtypes
    assert to_multiset(empty_to_null(reverted_df).collect()) == to_multiset(
        empty_to_null(original_df).collect()
    )


def test_undo_skips_address_modified_after_run(spark, input_dir, output_dir):
    outputs = run_address_update(
        spark, input_dir, output_dir, DEFAULT_SETTINGS, log_changes=True
    ).outputs
    edited_df = outputs.register.get().addresses.filter("address_id = 2")
    changes = {"addresses": edited_df.withColumn("version_no", F.col("version_no") + 1)}
    outputs.register.commit("edit", "clerk", changes, after=DEFAULT_SETTINGS.run_id)
    addresses_by_id = index_by_key(
        undo_run(outputs, DEFAULT_SETTINGS.run_id).addresses, "address_id"
    )
    assert (addresses_by_id[1].road_1_name, addresses_by_id[2].road_1_name) == (
        None,
        "Gorse",
    )


def test_cli_runs_logs_exports_and_undoes(
    spark, input_dir, output_dir, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "addrecon"):
        cli.main(
            [
                "run",
                "--input",
                input_dir,
                "--output",
                output_dir,
                "--as-of",
                "2024-02-01",
                "--operator",
                "kim",
            ]
        )
    assert caplog.messages == [
        "run 20240201_000000 started by kim",
        "run 20240201_000000: 4 addresses examined, 2 updates, 1 exceptions, 1 without a match",
        "run 20240201_000000 finished",
    ]

    cli.main(["export", "--output", output_dir, "--to", str(tmp_path / "csv")])
    part_files = (tmp_path / "csv" / "exceptions_20240201_000000").glob("*.csv")
    rows = [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines(keepends=True))
    ]
    assert [row["buildingname"] for row in rows] == [SPECIAL_CHARS_TEXT]

    cli.main(["undo", "--output", output_dir, "--run-id", "20240201_000000"])
    assert collect_versions(RunOutputs(spark, output_dir).register.get().addresses) == [
        1,
        1,
        1,
        1,
    ]


def test_cli_reports_expected_failure_in_one_line(spark, output_dir):
    with pytest.raises(SystemExit, match="addrecon: nothing is published in"):
        cli.main(["export", "--output", output_dir, "--to", output_dir])


def test_cli_lists_and_runs_queries(spark, input_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "auto_created_candidates" in capsys.readouterr().out
    result_path = str(tmp_path / "saved")
    cli.main(
        [
            "query",
            "auto_created_candidates",
            "--input",
            input_dir,
            "--all-history",
            "--to",
            result_path,
        ]
    )
    assert spark.read.parquet(result_path).count() == 4
