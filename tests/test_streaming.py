"""Tests for streaming jobs with late-arriving data, cross-batch duplicates and batch replay."""

import random
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from addrecon.operators.lookup import AuthoritySnapshot
from addrecon.operators.skew import having
from addrecon.queries.common import DEFAULT_SETTINGS
from addrecon.sources.extract import read_register, table_path
from addrecon.streaming import service
from addrecon.streaming.feed import read_parquet_stream
from addrecon.streaming.job import TieredAppendTable, UpsertTable, StreamJob
from addrecon.streaming.register import queue_transacted, repair_new_properties
from tests.compare import to_multiset, get_reference_rows
from tests.extracts import (
    AS_OF,
    make_response_body,
    make_arrow_table,
    make_response_row,
)


def transacted(spark, data_dir):
    return partial(
        queue_transacted,
        register=read_register(spark, data_dir),
        settings=DEFAULT_SETTINGS,
    )


def new_properties(spark, data_dir):
    return partial(
        repair_new_properties,
        register=read_register(spark, data_dir),
        authority=AuthoritySnapshot.read(spark, data_dir),
        settings=DEFAULT_SETTINGS,
    )


# Maps each job's reference SQL query name to its source table and job builder.
JOBS = {
    "stream_transacted_candidates": ("reg_change_event", transacted),
    "stream_new_property_repair": ("reg_property", new_properties),
    "stream_service_health": ("service_response", lambda *_: service.monitor_health),
    "stream_service_outages": ("service_response", lambda *_: service.track_outages),
    "stream_authority_changes": (
        "service_response",
        lambda *_: service.track_record_changes,
    ),
    "stream_lookup_followups": ("service_response", lambda *_: service.pair_followups),
}


class FileSource:
    """A streaming source directory where tests write Parquet files for a single table."""

    def __init__(self, spark, folder, table):
        self.folder, self.table = folder / "feed", table
        self.folder.mkdir()
        self.stream = read_parquet_stream(spark, str(self.folder), table)
        self.output_dir = str(folder / "out")

    def deliver(self, *rows):
        pq.write_table(
            make_arrow_table(self.table, rows),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )


def with_crash_before_checkpoint(job):
    """Wrap a job so it fails after writing a batch but before Spark commits the checkpoint."""

    def handle_batch(batch_df, batch_id):
        job.handle_batch(batch_df, batch_id)
        raise RuntimeError("power cut")

    return StreamJob(job.rows, handle_batch, job.result, job.output_dir)


@pytest.mark.parametrize("name", JOBS)
def test_crash_and_redelivery_do_not_drop_or_duplicate_rows(
    spark, messy_dir, tmp_path, name
):
    table, builder = JOBS[name]
    rows = pq.read_table(table_path(messy_dir, table)).to_pylist()
    random.Random(0).shuffle(rows)
    source = FileSource(spark, tmp_path, table)
    job = builder(spark, messy_dir)(source.stream, source.output_dir)

    source.deliver(*rows[:150])
    job.catch_up()
    source.deliver(*rows[100:])
    with pytest.raises(StreamingQueryException, match="power cut"):
        with_crash_before_checkpoint(job).catch_up()
    restarted_job = builder(spark, messy_dir)(source.stream, source.output_dir)
    restarted_job.catch_up()
    assert to_multiset(restarted_job.result().collect()) == to_multiset(
        get_reference_rows(messy_dir, name)
    )


def test_late_failure_merges_only_adjacent_outages(spark, tmp_path):
    source = FileSource(spark, tmp_path, "service_response")
    job = service.track_outages(source.stream, source.output_dir)

    def ingest_and_count_failures(**minutes_by_layer):
        source.deliver(
            *(
                make_response_row(
                    minute, "", layer=layer, sent_at=AS_OF + timedelta(minutes=minute)
                )
                for layer in minutes_by_layer
                for minute in minutes_by_layer[layer]
            )
        )
        job.catch_up()
        return [
            row.failures
            for row in job.result().orderBy("layer", "started_at").collect()
        ]

    assert ingest_and_count_failures(
        address=[95, 101], lot=[0, 100, 110, 120, 140, 151]
    ) == [2, 1, 3, 1, 1]
    assert ingest_and_count_failures() == [2, 1, 3, 1, 1]
    assert ingest_and_count_failures(lot=[130]) == [2, 1, 5, 1]


def test_followup_pairing_handles_early_late_and_out_of_window_rows(spark, tmp_path):
    source = FileSource(spark, tmp_path, "service_response")
    job = service.pair_followups(source.stream, source.output_dir)

    def make_lookup(response_id, propids, **time_offset):
        return make_response_row(
            response_id,
            make_response_body(),
            layer="address",
            where_clause=f"propid in ({propids}) and x = 3",
            sent_at=AS_OF + timedelta(**time_offset),
        )

    def ingest_and_get_followups(*rows):
        source.deliver(*rows)
        job.catch_up()
        return [
            row.followup_response_id for row in job.result().orderBy("propid").collect()
        ]

    lot_response = make_response_row(
        1,
        make_response_body({"propid": 1}, {"propid": 2}, {"propid": 3}),
        sent_at=AS_OF,
    )
    assert (
        ingest_and_get_followups(
            make_lookup(10, "1", days=1), make_lookup(11, "3", seconds=-1)
        )
        == []
    )
    assert ingest_and_get_followups(lot_response) == [10, None, None]
    assert ingest_and_get_followups(
        make_lookup(12, "1, 2", days=7), make_lookup(13, "3", days=7, seconds=1)
    ) == [
        10,
        12,
        None,
    ]
    assert ingest_and_get_followups(make_lookup(14, "1", days=0)) == [14, 12, None]


def test_upsert_table_is_consistent_after_compaction_and_replay(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"], compact_after=2)
    for batch_id in (0, 1, 2, 2, 3, 3, 4):
        table.merge(
            spark.range(batch_id, batch_id + 2).selectExpr(
                "id", f"{batch_id} AS written"
            ),
            batch_id,
        )
    assert sorted(table.read().collect()) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 4),
    ]
    assert all("000000000004" in path for path in table.read().inputFiles())


def test_append_table_compacts_in_tiers_and_replay_is_idempotent(spark, tmp_path):
    history = TieredAppendTable(spark, str(tmp_path), "id", fan_in=2)
    for batch_id in (0, 1, 1, 2, 3, 3, 4, 5, 6):
        history.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert sorted(row.id for row in history.read().collect()) == list(range(7))
    assert len({path.rpartition("/")[0] for path in history.read().inputFiles()}) == 3


def test_batch_scans_history_only_for_records_with_late_data(
    spark, tmp_path, monkeypatch
):
    source = FileSource(spark, tmp_path, "service_response")
    job = service.track_record_changes(source.stream, source.output_dir)
    history_scans = []

    def having_spy(df, keys_df, key):
        if "response_id" in df.columns:
            plan = df._jdf.queryExecution().executedPlan().toString()
            history_scans.append((df.count(), "EqualTo(bucket" in plan))
        return having(df, keys_df, key)

    def ingest_records(day, objectids, roadname):
        body = make_response_body(
            *({"objectid": objectid, "roadname": roadname} for objectid in objectids)
        )
        source.deliver(
            make_response_row(
                day, body, layer="address", sent_at=AS_OF + timedelta(days=day)
            )
        )
        job.catch_up()

    monkeypatch.setattr(service, "having", having_spy)
    ingest_records(1, range(200), "GORSE")
    ingest_records(3, [7, 8], "MILL")
    ingest_records(2, [7], "POND")
    assert history_scans == [(0, False), (3, True)]
    changed_df = (
        job.result()
        .filter("changes > 0")
        .select("objectid", "sightings", "roadname", "changes")
    )
    assert sorted(changed_df.collect()) == [(7, 3, "MILL", 2), (8, 2, "MILL", 1)]
