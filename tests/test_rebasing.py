"""A run restarts after a concurrent commit, and its stale output is never published."""

import pytest

from addrecon import cli
from addrecon.plans.address_update import run_address_update
from addrecon.plans.outputs import RunClaim, RunOutputs
from addrecon.plans.rebasing import rebase_run, retry_with_rebase
from addrecon.queries.common import DEFAULT_SETTINGS
from addrecon.sources.commits import INITIAL_COMMIT_NAME, RunConflict
from tests.extracts import ExtractBuilder
from tests.test_runs import NEXT_WEEK_CONFIG, get_file_mtimes, collect_versions

RUN_ID = DEFAULT_SETTINGS.run_id


@pytest.fixture
def input_dir(tmp_path):
    """Write an extract where a run updates both addresses but leaves address 2 incomplete."""
    extract = ExtractBuilder().with_lists()
    _ = extract.add_property(1)
    incomplete_property = extract.add_property(2)
    incomplete_property.record.update(
        housenumberfirst=None, roadname=None, roadtype=None
    )
    return extract.write(tmp_path)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def outputs(spark, input_dir, folder):
    outputs = RunOutputs(spark, folder)
    outputs.register.start(input_dir)
    return outputs


def make_concurrent_commit(outputs):
    head = outputs.register.get()
    return outputs.register.commit(
        f"rival{head.number + 1}", "test", {}, after=head.name
    ).name


def test_rebased_run_matches_serial_execution(spark, input_dir, folder):
    stale_run = run_address_update(
        spark, input_dir, folder, NEXT_WEEK_CONFIG, publish=False, log_changes=True
    )
    outputs = run_address_update(spark, input_dir, folder, DEFAULT_SETTINGS).outputs
    existing_files = get_file_mtimes(folder).keys()
    command = ["run", "--input", input_dir, "--output", folder, "--as-of", "2024-02-08"]
    with pytest.raises(SystemExit, match="would hide"):
        cli.main(command)

    cli.main([*command, "--rebase"])
    head = outputs.register.get()
    assert (head.name, head.base) == (NEXT_WEEK_CONFIG.run_id, RUN_ID)
    assert collect_versions(head.addresses) == [2, 3]
    assert outputs.run_log.read(head.name).first().total_addresses == 1
    assert {row.address_id for row in outputs.change_log.read(head.name).collect()} == {
        2
    }

    mtimes_after_rebase = get_file_mtimes(folder)
    cli.main([*command, "--rebase"])
    stale_run.publish()
    assert (
        get_file_mtimes(folder) == mtimes_after_rebase
        and existing_files <= mtimes_after_rebase.keys()
    )


def test_stale_writer_cannot_commit_under_new_claim(spark, outputs, input_dir, folder):
    stale_writer = RunOutputs(spark, folder)
    stale_writer.claim(RUN_ID, DEFAULT_SETTINGS.digest)
    stale_writer.exceptions.publish(spark.range(1), RUN_ID)
    assert not rebase_run(outputs, input_dir, DEFAULT_SETTINGS)
    assert outputs.exceptions.labels() == [RUN_ID]

    concurrent_commit = make_concurrent_commit(outputs)
    assert rebase_run(outputs, input_dir, DEFAULT_SETTINGS)
    assert outputs.claims() == {
        RUN_ID: RunClaim(
            DEFAULT_SETTINGS.digest, concurrent_commit, concurrent_commit, rebases=1
        )
    }
    assert outputs.exceptions.labels() == []
    assert (
        outputs.lookups(RUN_ID, None).folder
        != stale_writer.lookups(RUN_ID, None).folder
    )
    with pytest.raises(RunConflict, match="would hide"):
        stale_writer.commit(RUN_ID, "run", {})


@pytest.mark.parametrize("rivals", [2, 3])
def test_retry_with_rebase_stops_after_max_attempts(
    spark, outputs, input_dir, folder, rivals
):
    base_commits = []

    def attempt_run():
        writer = RunOutputs(spark, folder)
        base_commits.append(writer.claim(RUN_ID, DEFAULT_SETTINGS.digest).base)
        if len(base_commits) <= rivals:
            make_concurrent_commit(outputs)
        return writer.commit(RUN_ID, "run", {})

    if rivals == 3:
        with pytest.raises(RunConflict, match="rival3"):
            retry_with_rebase(
                attempt_run, outputs, input_dir, DEFAULT_SETTINGS, tries=3
            )
    else:
        assert (
            retry_with_rebase(
                attempt_run, outputs, input_dir, DEFAULT_SETTINGS, tries=3
            ).base
            == "rival2"
        )
    assert base_commits == [INITIAL_COMMIT_NAME, "rival1", "rival2"]


def test_rebase_rejects_different_settings_or_pinned_base_without_changing_files(
    outputs, input_dir, folder
):
    outputs.claim(NEXT_WEEK_CONFIG.run_id, "other")
    make_concurrent_commit(outputs)
    outputs.claim(RUN_ID, DEFAULT_SETTINGS.digest, INITIAL_COMMIT_NAME)
    make_concurrent_commit(outputs)
    mtimes_before = get_file_mtimes(folder)
    for settings, error_pattern in (
        (NEXT_WEEK_CONFIG, "other settings"),
        (DEFAULT_SETTINGS, "chose to start"),
    ):
        with pytest.raises(RunConflict, match=error_pattern):
            rebase_run(outputs, input_dir, settings)
    assert get_file_mtimes(folder) == mtimes_before
