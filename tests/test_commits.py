"""Range-partitioned table updates, the commit log, and merging a newer extract."""

import random
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from addrecon import cli
from addrecon.plans.extract_merge import merge_extract
from addrecon.plans.outputs import RunOutputs
from addrecon.sources.commits import INITIAL_COMMIT_NAME, CommitLog, RunConflict
from addrecon.sources.filesystem import FileSystem
from addrecon.sources.ranged import (
    RANGE_ROWS_SETTING,
    RangePartitionedTable,
    to_changeset,
)
from tests.compare import to_multiset
from tests.extracts import ExtractBuilder, days_ago, make_df
from tests.test_runs import get_file_mtimes


@pytest.fixture
def table(spark, tmp_path, configure):
    """Return a table with ids 0, 10, ... 990, split into ten range partitions."""
    configure({RANGE_ROWS_SETTING: "10"})
    empty_table = RangePartitionedTable(
        spark, str(tmp_path), StructType.fromDDL("id long, value string")
    )
    return empty_table.fill(
        spark.range(0, 1000, 10).selectExpr("id", "'old' AS value"), "first"
    )


def changes(spark, values):
    rows = [(key, value, value is None) for key, value in values.items()]
    return spark.createDataFrame(
        rows, "id long, value string, is_removed boolean"
    ).coalesce(2)


def register(extract_dir, addresses, address_id_by_property):
    """Write an extract from column values by address id and address ids by property id."""
    extract = ExtractBuilder()
    for address_id, columns in addresses.items():
        extract.add("reg_address", address_id=address_id, **columns)
    for property_id, address_id in address_id_by_property.items():
        extract.add("reg_property", property_id=property_id, address_id=address_id)
    extract_dir.mkdir()
    return extract.write(extract_dir)


def make_road_values(name, **extra_columns):
    return {"road_1_name": name, **extra_columns}


def collect_road_names(commit):
    return dict(commit.addresses.select("address_id", "road_1_name").collect())


def test_single_update_rewrites_only_one_range(spark, table):
    updated = table.revise(changes(spark, {500: "new"}), "second")
    assert len(table.ranges) == len(updated.ranges) == 10
    assert len(set(updated.ranges) - set(table.ranges)) == 1
    assert dict(updated.read().collect()) == dict(table.read().collect()) | {500: "new"}
    assert table.revise(changes(spark, {}), "third") is table


def test_upserts_and_deletes_keep_ranges_bounded_and_disjoint(spark, table, tmp_path):
    rng, expected = random.Random(0), dict.fromkeys(range(0, 1000, 10), "old")
    changesets = [
        {rng.randrange(0, 1000, 5): rng.choice(["a", None]) for _ in range(9)},
        {
            -(2**63): "least",
            2**63 - 1: "greatest",
            **dict.fromkeys(range(401, 470), "crowd"),
        },
        dict.fromkeys(range(0, 600)),
        dict.fromkeys([-(2**63), *range(600, 1000), 2**63 - 1]),
        {7: "again"},
    ]
    for index, changeset in enumerate(changesets):
        table = table.revise(changes(spark, changeset), f"step{index}")
        expected = {
            key: value for key, value in (expected | changeset).items() if value
        }
        rows_by_range = [
            pq.ParquetFile(tmp_path / part.file).read().to_pylist()
            for part in table.ranges
        ]
        assert [
            tuple(row.values()) for rows in rows_by_range for row in rows
        ] == sorted(expected.items())
        assert [(rows[0]["id"], len(rows)) for rows in rows_by_range] == [
            r[:2] for r in table.ranges
        ]
        assert all(len(rows) <= 20 for rows in rows_by_range)


def test_exactly_one_concurrent_writer_commits(spark, tmp_path, monkeypatch):
    commits = CommitLog(spark, str(tmp_path / "register"))
    commits.start(register(tmp_path / "extract", {1: {}, 2: {}, 3: {}}, {}))
    barrier = Barrier(3)
    original_move = FileSystem.move

    def synchronized_move(*args):
        barrier.wait(timeout=120)
        original_move(*args)

    def write(writer_id):
        updates_df = make_df(
            spark, "reg_address", make_road_values("Mine", address_id=writer_id)
        )
        return commits.commit(
            f"writer{writer_id}",
            "test",
            {"addresses": updates_df},
            after=INITIAL_COMMIT_NAME,
        )

    monkeypatch.setattr(FileSystem, "move", synchronized_move)
    with ThreadPoolExecutor(3) as pool:
        futures = {writer_id: pool.submit(write, writer_id) for writer_id in (1, 2, 3)}
    (winner,) = (
        n
        for n, future in futures.items()
        if not isinstance(future.exception(), RunConflict)
    )
    assert commits.names() == [INITIAL_COMMIT_NAME, futures[winner].result().name]
    assert collect_road_names(commits.get()) == {
        1: None,
        2: None,
        3: None,
        winner: "Mine",
    }
    assert collect_road_names(commits.get(INITIAL_COMMIT_NAME)) == {
        1: None,
        2: None,
        3: None,
    }
    with pytest.raises(RunConflict, match="another extract"):
        commits.start(register(tmp_path / "other", {}, {}))


def test_diff_returns_net_changes_and_skips_shared_files(spark, tmp_path, configure):
    configure({RANGE_ROWS_SETTING: "10"})
    output_dir = str(tmp_path / "out")
    diff_dir = str(tmp_path / "saved")
    commits = RunOutputs(spark, output_dir).register
    commits.start(
        register(
            tmp_path / "extract", dict.fromkeys(range(50), make_road_values("")), {}
        )
    )
    rows = (
        make_road_values("Mill", address_id=key, house_no_1=4) for key in (1, 2, 99)
    )
    deletes_df = make_df(spark, "reg_address", {"address_id": 3}).selectExpr(
        "*", "true AS is_removed"
    )
    changeset_df = to_changeset(make_df(spark, "reg_address", *rows)).union(deletes_df)
    commits.commit(
        "edit", "test", {"addresses": changeset_df}, after=INITIAL_COMMIT_NAME
    )
    restored_df = make_df(spark, "reg_address", {"address_id": 2})
    commits.commit("back", "test", {"addresses": restored_df}, after="edit")

    diff_df = commits.difference("addresses", INITIAL_COMMIT_NAME)
    actual_df = diff_df.select("address_id", "change", "fields", "after.road_1_name")
    changed_fields = ["house_no_1", "road_1_name"]
    assert sorted(actual_df.collect()) == [
        (1, "CHANGED", changed_fields, "Mill"),
        (3, "REMOVED", [], None),
        (99, "ADDED", changed_fields, "Mill"),
    ]
    assert len(diff_df.inputFiles()) == 4
    assert commits.difference("properties", INITIAL_COMMIT_NAME, "edit").isEmpty()
    cli.main(
        [
            "diff",
            "--output",
            output_dir,
            "--since",
            "back",
            "--until",
            "edit",
            "--to",
            diff_dir,
        ]
    )
    (reverse_change,) = pq.read_table(diff_dir).to_pylist()
    assert (reverse_change["address_id"], reverse_change["after"]["road_1_name"]) == (
        2,
        "Mill",
    )


def test_merge_preserves_repairs_and_moves_unless_the_extract_conflicts(
    spark, tmp_path, capsys
):
    old_addresses = {
        1: make_road_values(""),
        2: {},
        3: {},
        4: {},
        5: {},
        6: make_road_values(None, update_date=days_ago(9)),
    }
    address_id_by_property = {1: 1, 2: 1, 3: 1, 4: 1, 5: 5}
    older_dir = register(tmp_path / "older", old_addresses, address_id_by_property)
    output_dir = str(tmp_path / "out")
    outputs = RunOutputs(spark, output_dir)
    merge_extract(outputs, older_dir)
    repairs = (make_road_values("Gorse", address_id=key) for key in (2, 4, 5, 7, 8, 9))
    moves = ({"property_id": key, "address_id": key + 6} for key in (1, 2, 3))
    updates = {
        "addresses": make_df(spark, "reg_address", *repairs),
        "properties": make_df(spark, "reg_property", *moves),
    }
    outputs.register.commit("repairs", "test", updates, after=INITIAL_COMMIT_NAME)

    timestamp_only_edit = make_road_values(
        None, update_date=days_ago(9).replace(microsecond=1)
    )
    new_addresses = {
        1: {},
        2: {},
        3: make_road_values("Mill"),
        4: make_road_values("Mill"),
        6: timestamp_only_edit,
        8: make_road_values("New"),
    }
    newer_dir = register(
        tmp_path / "newer", new_addresses, {1: 1, 2: 1, 3: 3, 4: 1, 6: 8}
    )
    cli.main(["merge", "--input", newer_dir, "--output", output_dir])
    merged = outputs.register.get()
    expected_actions = (
        "UNCHANGED REPAIRED EDITED CONFLICT REMOVED EDITED CREATED NEW CREATED".split()
    )
    actions_df = outputs.merges.read(merged.name).select("address_id", "action")
    assert sorted(actions_df.collect()) == list(enumerate(expected_actions, start=1))
    preserved_repairs = dict.fromkeys((2, 7, 9), "Gorse")
    assert collect_road_names(merged) == {
        1: "",
        3: "Mill",
        4: "Mill",
        6: None,
        8: "New",
        **preserved_repairs,
    }
    property_addresses_df = merged.properties.select("property_id", "address_id")
    assert sorted(property_addresses_df.collect()) == [
        (1, 7),
        (2, 1),
        (3, 3),
        (4, 1),
        (6, 8),
    ]
    for name, source_table in (
        ("given_addresses", "reg_address"),
        ("given_properties", "reg_property"),
    ):
        ids = merged.tables[name].read().select("address_id").collect()
        source_data = pq.read_table(f"{newer_dir}/{source_table}.parquet")
        assert to_multiset(ids) == to_multiset(
            zip(source_data["address_id"].to_pylist())
        )
    conflicts_df = outputs.conflicts.read().select(
        "address_id", "dropped_repair.road_1_name", "register_values.road_1_name"
    )
    assert sorted(conflicts_df.collect()) == [
        (4, "Gorse", "Mill"),
        (5, "Gorse", None),
        (8, "Gorse", "New"),
    ]

    mtimes_before = get_file_mtimes(output_dir)
    assert [
        merge_extract(outputs, extract_dir).number
        for extract_dir in (older_dir, newer_dir)
    ] == [0, 2]
    with pytest.raises(RunConflict, match="is older"):
        merge_extract(
            outputs,
            register(tmp_path / "copy", old_addresses, address_id_by_property),
            refuse_older=True,
        )
    assert get_file_mtimes(output_dir) == mtimes_before
    cli.main(["commits", "--output", output_dir])
    assert (
        capsys.readouterr().out.splitlines()[-1] == f"2\tmerge\t{merged.name}\trepairs"
    )
