"""Tests for published tables, staging and the register snapshot."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from addrecon.functions.text import empty_to_null
from addrecon.plans.register_snapshot import (
    load_register,
    read_snapshot,
    get_snapshot_table,
)
from addrecon.sources.extract import (
    REGISTER_TABLES,
    SchemaMismatch,
    check_schemas,
    read_table,
    table_path,
)
from addrecon.sources.published import PublishedTable
from addrecon.sources.scratch import new_scratch_path, stage
from tests.compare import to_multiset
from tests.extracts import ExtractBuilder


def make_stub_session(master, conf):
    context = SimpleNamespace(
        master=master, applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_republishing_overwrites_only_target_label(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path))
    original_df = table.publish(spark.range(1), "002")
    table.publish(spark.range(2), "001")
    table.publish(spark.range(3), "002")
    reader = PublishedTable(spark, str(tmp_path))
    assert reader.labels() == ["001", "002"]
    assert to_multiset(
        reader.read_all().groupBy("run_id").count().collect()
    ) == to_multiset([("001", 2), ("002", 3)])
    assert (reader.read().count(), original_df.count()) == (3, 1)


def test_withdrawn_label_has_no_data_until_republished(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path))
    table.publish(spark.range(1), "a")
    published_df = table.publish(spark.range(2), "a")
    table.withdraw("a")
    assert (table.labels(), published_df.count()) == ([], 2)
    table.publish_once(lambda: spark.range(3), "a")
    assert table.read_all().count() == 3


def test_partial_write_is_not_visible_to_readers(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.publish(spark.range(1), "a")
    with pytest.raises(Exception, match="disk full"):
        table.publish(
            spark.range(9, numPartitions=3).selectExpr(
                "IF(id < 8, id, raise_error('disk full')) AS id"
            ),
            "a",
        )
    assert table.read().count() == 1
    assert table.publish(spark.range(9), "a").count() == table.read().count() == 9


def test_staged_rows_are_read_from_files(spark):
    staged_df = stage(spark.range(5), "numbers")
    assert staged_df.inputFiles() and staged_df.count() == 5


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    first_path = new_scratch_path(session, "x")
    second_path = new_scratch_path(session, "x")
    assert first_path.startswith("hdfs:///shared/") and first_path != second_path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_stub_session(master, {}), "x")


def test_snapshot_is_latest_complete_load_with_empty_strings_as_null(
    spark, messy_dir, empty_dir, tmp_path
):
    load_register(spark, empty_dir, str(tmp_path), "1")
    check_schemas(
        spark,
        get_snapshot_table(spark, str(tmp_path)).folder(),
        REGISTER_TABLES.values(),
    )
    load_register(spark, messy_dir, str(tmp_path), "2")
    with pytest.raises(OSError), get_snapshot_table(spark, str(tmp_path)).publishing(
        "3"
    ) as snapshot_dir:
        spark.range(1).write.parquet(table_path(snapshot_dir, "reg_address"))
        raise OSError("disk full")
    expected_df = empty_to_null(read_table(spark, messy_dir, "reg_address"))
    assert to_multiset(
        read_snapshot(spark, str(tmp_path)).addresses.collect()
    ) == to_multiset(expected_df.collect())


def test_column_type_mismatch_fails_load_before_writing(spark, tmp_path):
    input_dir = ExtractBuilder().write(tmp_path)
    pq.write_table(
        pa.table({"suburb_id": [1], "name": ["Velnith"], "postcode": ["8000"]}),
        table_path(input_dir, "reg_suburb"),
    )
    with pytest.raises(SchemaMismatch, match="postcode should be int but is string"):
        load_register(spark, input_dir, f"{input_dir}/snapshot", "1")
    assert not Path(input_dir, "snapshot").exists()
