"""Resolving ambiguous matches, splitting shared addresses, and rechecking repairs."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter

from addrecon import cli
from addrecon.functions.addresses import address_label
from addrecon.plans.address_update import run_address_update
from addrecon.plans.follow_up import undo_run
from addrecon.plans.outputs import RunOutputs
from addrecon.queries import runs, steps
from addrecon.queries.common import DEFAULT_SETTINGS
from addrecon.sources.commits import INITIAL_COMMIT_NAME, RunConflict
from tests.compare import to_multiset, index_by_key
from tests.extracts import AS_OF, ExtractBuilder
from tests.test_cases import properties, share_address
from tests.test_runs import NEXT_WEEK_CONFIG, get_file_mtimes, collect_versions

RESOLVED_COMMIT = f"{DEFAULT_SETTINGS.run_id}_resolved"


@pytest.fixture
def ambiguous_dir(tmp_path):
    extract = ExtractBuilder().with_lists()
    (
        merge_case,
        range_case,
        note_case,
        invalid,
        valid,
        shares_valid_address,
        shares_note_address,
    ) = properties(extract, 7)
    merge_case.add_record(buildingname="DEPOT")
    range_case.add_record(housenumberfirst=14, unitnumber=1)
    note_case.address.update(building_name="Old")
    invalid.add_record(unittype="POD")
    for prop in (note_case, shares_valid_address, shares_note_address):
        prop.add_record(roadname="MILL")
    share_address(valid, shares_valid_address)
    share_address(note_case, shares_note_address)
    return extract.write(tmp_path)


def test_publishing_resolutions_is_idempotent_logged_and_reversible(
    spark, ambiguous_dir, tmp_path
):
    output_dir = str(tmp_path / "out")
    result_df = runs.publish_resolved_exceptions(
        spark, ambiguous_dir, output_dir=output_dir
    )
    actual_df = result_df.select(
        "address_id", "property_id", "method", address_label(), "suburb_id"
    )
    assert sorted(actual_df.collect()) == [
        (1, 1, "MERGED", "Depot,10 Gorse Street", 1),
        (2, 2, "RANGE", "10-14 Gorse Street", 1),
        (3, 7, "NOTE", "Old,(Multiple Addresses)", 2),
    ]
    outputs = RunOutputs(spark, output_dir)
    assert collect_versions(outputs.register.get().addresses) == [2, 2, 3, 1, 2, 1, 1]
    assert to_multiset(outputs.unresolved.read().select("property_id").collect()) == {
        (4,): 2,
        (6,): 2,
    }

    mtimes_before = get_file_mtimes(output_dir)
    runs.publish_resolved_exceptions(spark, ambiguous_dir, output_dir=output_dir)
    assert get_file_mtimes(output_dir) == mtimes_before
    with pytest.raises(RunConflict, match="other settings"):
        runs.publish_resolved_exceptions(
            spark, ambiguous_dir, output_dir=output_dir, methods=["NOTE"]
        )
    assert collect_versions(undo_run(outputs, RESOLVED_COMMIT).addresses) == [
        1,
        1,
        1,
        1,
        2,
        1,
        1,
    ]


def test_disabled_resolution_method_has_no_fallback(spark, ambiguous_dir):
    result_df = runs.publish_resolved_exceptions(
        spark, ambiguous_dir, methods=["RANGE", "NOTE"]
    )
    assert sorted(result_df.select("address_id", "method").collect()) == [
        (2, "RANGE"),
        (3, "NOTE"),
    ]


def test_splitting_shared_addresses_is_atomic_and_idempotent(
    spark, tmp_path, monkeypatch
):
    extract = ExtractBuilder().with_lists()
    (
        first,
        matches_first,
        second,
        matches_second,
        differs_from_second,
        repaired,
        expired,
    ) = properties(extract, 7)
    share_address(first, matches_first)
    share_address(second, matches_second, differs_from_second)
    share_address(repaired, expired)
    differs_from_second.record.update(housenumberfirst=12)
    expired.property.update(end_date=AS_OF)
    extract.add("reg_property", property_id=8, address_id=8)
    extract.add("reg_address", address_id=2**63 - 1)
    data_dir = extract.write(tmp_path)
    output_dir = str(tmp_path / "out")
    register = RunOutputs(spark, output_dir).register
    original_write = DataFrameWriter.parquet

    def failing_write(writer, path):
        if path.endswith("/ranges/properties"):
            raise OSError("disk full")
        original_write(writer, path)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(DataFrameWriter, "parquet", failing_write)
        runs.split_shared_addresses(spark, data_dir, output_dir=output_dir)
    assert register.names() == [INITIAL_COMMIT_NAME]

    rows = index_by_key(
        runs.split_shared_addresses(spark, data_dir, output_dir=output_dir),
        "property_id",
    )
    assert rows[1][1:] == rows[2][1:] == ("IN_PLACE", 1, 1, 3, 1, "10 Gorse Street", 2)
    assert [rows[n][1:3] + rows[n][4:] for n in (3, 4, 5, 6)] == [
        *[("MOVED", 3, 1, 1, "10 Gorse Street", 2)] * 2,
        ("MOVED", 3, 1, 1, "12 Gorse Street", 1),
        ("MOVED", 6, 1, 1, "10 Gorse Street", 1),
    ]
    assert {rows[n].address_id for n in (3, 4, 5, 6)} == {9, 10, 11}
    assert collect_versions(register.get().addresses) == [3, *[1] * 9, None]
    assert index_by_key(register.get().properties, "property_id")[7].address_id == 6

    mtimes_before = get_file_mtimes(output_dir)
    runs.split_shared_addresses(spark, data_dir, output_dir=output_dir)
    assert get_file_mtimes(output_dir) == mtimes_before

    undo_commit = undo_run(RunOutputs(spark, output_dir), DEFAULT_SETTINGS.run_id)
    assert to_multiset(undo_commit.properties.collect()) == to_multiset(
        register.get(INITIAL_COMMIT_NAME).properties.collect()
    )
    assert collect_versions(undo_commit.addresses) == [*[1] * 10, None]


def test_publish_step_builds_on_split_and_conflicting_run_is_rejected(spark, tmp_path):
    extract = ExtractBuilder().with_lists()
    repaired, expired, settling = properties(extract, 3)
    share_address(repaired, expired)
    expired.property.update(end_date=AS_OF)
    settling.property.update(create_user="clerk")
    settling.add_dealing(settlement_date=AS_OF)
    data_dir = extract.write(tmp_path)
    output_dir = str(tmp_path / "out")
    concurrent_settings = replace(DEFAULT_SETTINGS, as_of=AS_OF + timedelta(days=1))
    pending_run = run_address_update(
        spark, data_dir, output_dir, concurrent_settings, publish=False
    )

    cli.main(
        [
            "run",
            "--input",
            data_dir,
            "--output",
            output_dir,
            "--as-of",
            "2024-02-01",
            "--split",
        ]
    )
    with pytest.raises(RunConflict, match="would hide the work of 20240201_000000"):
        pending_run.publish()
    published_df = steps.publish_addresses(
        spark, data_dir, NEXT_WEEK_CONFIG, output_dir
    )
    roads = sorted(published_df.select("address_id", "road_1_name").collect())
    assert roads == [(1, None), (2, None), (3, "Gorse"), (4, "Gorse")]
    commits = pending_run.outputs.register.since()
    assert index_by_key(commits[-1].properties, "property_id")[1].address_id == 4
    assert [(commit.number, commit.writer, commit.base) for commit in commits] == [
        (0, "extract", None),
        (1, "split", INITIAL_COMMIT_NAME),
        (2, "publish", DEFAULT_SETTINGS.run_id),
    ]


def test_recheck_updates_or_flags_repairs_preserves_edits_and_is_idempotent(
    spark, tmp_path
):
    extract = ExtractBuilder().with_lists()
    _, renumbered, newly_ambiguous, newly_unmatched, newly_matched, edited = properties(
        extract, 6
    )
    newly_matched.xref.update(propid=None)
    output_dir = str(tmp_path / "out")
    newer_dir = tmp_path / "newer"
    outputs = run_address_update(
        spark, extract.write(tmp_path), output_dir, DEFAULT_SETTINGS
    ).outputs
    manual_edit_df = (
        outputs.register.get()
        .addresses.filter("address_id = 6")
        .replace("Gorse", "Mill")
    )
    outputs.register.commit(
        "edit", "clerk", {"addresses": manual_edit_df}, after=DEFAULT_SETTINGS.run_id
    )

    for prop in (renumbered, edited):
        prop.record.update(housenumberfirst=12)
    newly_ambiguous.add_record()
    newly_unmatched.xref.update(propid=None)
    newly_matched.xref.update(propid=5)
    newer_dir.mkdir()
    options = [
        "--input",
        extract.write(newer_dir),
        "--output",
        output_dir,
        "--run-id",
        DEFAULT_SETTINGS.run_id,
    ]
    cli.main(["recheck", *options, "--as-of", "2024-02-02"])
    head = outputs.register.get()
    assert sorted(
        head.addresses.select("address_id", "version_no", address_label()).collect()
    ) == [
        (1, 2, "10 Gorse Street"),
        (2, 3, "12 Gorse Street"),
        (3, 2, "10 Gorse Street"),
        (4, 2, "10 Gorse Street"),
        (5, 2, "10 Gorse Street"),
        (6, 2, "10 Mill Street"),
    ]
    stale_repairs_df = outputs.lapsed.read().select(
        "property_id", "outcome", "repair.house_no_1"
    )
    assert sorted(stale_repairs_df.collect()) == [
        (3, "AMBIGUOUS_MATCH", 10),
        (4, "UNMATCHED", 10),
    ]
    house_number_changes_df = outputs.change_log.read(head.name).filter(
        "column_name = 'house_no_1'"
    )
    assert sorted(
        house_number_changes_df.select("address_id", "old_value", "new_value").collect()
    ) == [
        (2, "10", "12"),
        (5, None, "10"),
    ]

    cli.main(["recheck", *options, "--as-of", "2024-02-03"])
    assert outputs.register.names()[-1] == head.name
