"""Tests for live service lookups using a fake fetch function. No network requests are made."""

import io
import re
from collections import Counter
from dataclasses import dataclass, field
from email.utils import formatdate
from pathlib import Path
from time import time
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from addrecon.operators.lookup import AuthoritySnapshot
from addrecon.operators.requests import (
    ADDRESS_LAYER,
    LOT_LAYER,
    build_request_batches,
    parse_requested_keys,
)
from addrecon.operators.responses import settle_requests
from addrecon.plans.harvest import harvest_snapshots, get_harvest_table
from addrecon.plans.outputs import RunOutputs
from addrecon.queries import service as service_queries
from addrecon.queries import steps
from addrecon.sources import service
from addrecon.sources.extract import read_table, table_path
from addrecon.sources.lookup_log import ServiceError
from addrecon.sources.pacing import InstantClock
from addrecon.sources.service import HttpFetch, LookupService
from tests.compare import to_multiset, get_reference_rows, run_duckdb_query
from tests.extracts import ExtractBuilder, make_response_body, make_df

# Synthetic failure responses. None simulates a connection failure.
FAILURE_RESPONSES = (
    None,
    (503, ""),
    (200, "<html>Down</html>"),
    (200, '{"error": {"code": 400}}'),
)


@dataclass
class FakeService:
    """Serves paginated responses from an extract's snapshots after a set number of failures."""

    data_dir: str
    journal: Path
    failures: int = 0
    page_size: int = 1000
    pages: bool = True
    tries: Counter = field(default_factory=Counter)

    def __call__(self, layer, params):
        keys = re.findall(r"[^',]+", re.search(r"\((.*)\)", params["where"])[1])
        offset = int(params.get("resultOffset", 0)) * self.pages
        with self.journal.open("a") as log_file:
            print(len(keys), file=log_file)
        self.tries[params["where"], offset] += 1
        if (attempt := self.tries[params["where"], offset]) <= self.failures:
            if failure := FAILURE_RESPONSES[attempt % len(FAILURE_RESPONSES)]:
                return failure
            raise TimeoutError
        table, key_col = (
            ("lot_xref", "ptlotsecpn")
            if layer == "lot"
            else ("authority_address", "propid")
        )
        rows = pq.read_table(table_path(self.data_dir, table)).to_pylist()
        for bound in re.findall(r"objectid >= (\S+)", params["where"]):
            rows = [row for row in rows if row["objectid"] >= int(bound)]
        for bound in re.findall(r"objectid <= (\S+)", params["where"]):
            rows = [row for row in rows if row["objectid"] <= int(bound)]
        rows = [
            row
            for row in rows
            if str(row[key_col]) in keys and row.get("principaladdresstype", 1) == 1
        ][offset:]
        return 200, make_response_body(
            *rows[: self.page_size], exceededTransferLimit=len(rows) > self.page_size
        )

    def request_sizes(self):
        return [int(line) for line in self.journal.read_text().split()]


def make_no_wait_service(fetch, **options):
    """Create a LookupService with a fake clock that never sleeps."""
    return LookupService(fetch, clock=InstantClock(), **options)


def lot_keys(spark, *keys):
    return make_df(spark, "lot_xref", *({"ptlotsecpn": key} for key in keys))


def test_flaky_paginated_service_matches_snapshot(spark, messy_dir, tmp_path):
    fake_service = FakeService(messy_dir, tmp_path / "journal", failures=4, page_size=7)
    authority = make_no_wait_service(
        fake_service, batch_size=9, connections=2, requests_per_task=4
    )
    records_df = steps.lookup_principal_addresses(spark, messy_dir, authority=authority)
    request_sizes = fake_service.request_sizes()
    assert to_multiset(records_df.collect()) == to_multiset(
        get_reference_rows(messy_dir, "lookup_principal_addresses")
    )
    assert max(request_sizes) == 9
    assert fake_service.request_sizes() == request_sizes


def test_tenth_failure_aborts_job_and_stops_requests(spark, messy_dir, tmp_path):
    keys_df = lot_keys(spark, *map(str, range(450)))
    flaky_service = FakeService(messy_dir, tmp_path / "patient", failures=9)
    assert make_no_wait_service(flaky_service).lot_xref(keys_df).isEmpty()
    assert Counter(flaky_service.request_sizes()) == {200: 20, 50: 10}

    failing_service = FakeService(messy_dir, tmp_path / "broken", failures=10)
    with pytest.raises(ServiceError, match="failed 10 times"):
        make_no_wait_service(failing_service, connections=1).lot_xref(keys_df)
    assert len(failing_service.request_sizes()) == 10


def test_no_request_is_sent_without_keys(spark, messy_dir, tmp_path):
    fake_service = FakeService(messy_dir, tmp_path / "journal")
    assert LookupService(fake_service).lot_xref(lot_keys(spark, None)).isEmpty()
    assert not fake_service.journal.exists()


@pytest.mark.parametrize(
    ("body", "complaint"),
    [
        (make_response_body({"propid": "n/a"}), "unreadable"),
        (
            make_response_body({"propid": 1}, exceededTransferLimit=True),
            "does not page",
        ),
    ],
)
def test_incomplete_response_fails_job(spark, body, complaint):
    with pytest.raises(ServiceError, match=complaint):
        make_no_wait_service(lambda layer, params: (200, body)).lot_xref(
            lot_keys(spark, "DP/1//75")
        )


def test_rate_limit_applies_across_connections_and_task_waves(spark, tmp_path):
    calls = []

    def flaky_fetch(layer, params):
        calls.append(params)
        return (200, make_response_body()) if len(calls) % 5 else (503, "")

    client = make_no_wait_service(
        flaky_fetch, batch_size=1, connections=3, requests_per_task=14
    )
    lookups = RunOutputs(spark, str(tmp_path)).lookups("run", client)
    lookups.lot_xref(lot_keys(spark, *map(str, range(80))))
    timestamps = sorted(row.sent_at for row in lookups.log().collect())
    assert len(timestamps) > 80
    assert (
        min(
            (end - start).total_seconds()
            for start, end in zip(timestamps, timestamps[30:])
        )
        >= 60
    )


def test_harvest_bisects_truncated_propid_request_and_publishes_only_when_complete(
    spark, tmp_path
):
    extract = ExtractBuilder().with_lists()
    _, multi_unit_property, _ = (
        extract.add_property(property_id) for property_id in (1, 640, 3)
    )
    for unit in range(40):
        multi_unit_property.add_record(unitnumber=unit, sppropid=1000 + unit)
    data_dir = extract.write(tmp_path)
    output_dir = str(tmp_path / "out")
    fake_service = FakeService(
        data_dir, tmp_path / "journal", page_size=15, pages=False
    )
    lots_df = read_table(spark, data_dir, "reg_lot")

    def fail_range_requests(layer, params):
        return (
            (500, "") if "objectid" in params["where"] else fake_service(layer, params)
        )

    with pytest.raises(ServiceError, match="failed 10 times"):
        harvest_snapshots(
            lots_df, make_no_wait_service(fail_range_requests), output_dir, "run"
        )
    assert get_harvest_table(spark, output_dir).labels() == []

    harvest_dir = harvest_snapshots(
        lots_df, make_no_wait_service(fake_service, pages=False), output_dir, "run"
    )
    actual, expected = (
        AuthoritySnapshot.read(spark, path) for path in (harvest_dir, data_dir)
    )
    assert to_multiset(actual.addresses.collect()) == to_multiset(
        expected.addresses.collect()
    )
    assert to_multiset(actual.xref.collect()) == to_multiset(expected.xref.collect())
    requests_df = spark.read.parquet(table_path(harvest_dir, "requests"))
    addresses_df = spark.read.parquet(
        table_path(harvest_dir, "authority_address")
    ).filter("propid = 640")
    source_requests_df = (
        addresses_df.join(requests_df, "request_id")
        .select("request_id", "keys", "is_cut")
        .distinct()
    )
    assert [row[1:] for row in source_requests_df.take(4)] == [(["640"], False)] * 4
    assert requests_df.filter("is_cut AND parent_id IS NULL").first()["keys"] == [
        "1",
        "3",
        "640",
    ]


def test_http_fetch_encodes_query_and_returns_error_statuses(monkeypatch):
    def fake_urlopen(url, timeout):
        query = parse_qs(urlsplit(url).query)
        if "refuse" in url:
            raise HTTPError(
                url, 429, "", {"Retry-After": query.get("wait", [""])[0]}, None
            )
        response = io.BytesIO(query["where"][0].encode())
        response.status = 200
        return response

    monkeypatch.setattr(service, "urlopen", fake_urlopen)
    fetch = HttpFetch({"lot": "https://example.invalid/lots"})
    assert fetch("lot", {"where": "key in ('É/1&2')"}) == (
        200,
        "key in ('É/1&2')",
        None,
    )
    assert fetch("lot", {"where": "refuse"}) == (429, "", None)
    for header_value in ("25", formatdate(time() + 25, usegmt=True)):
        retry_after = fetch(
            "lot", {"where": "refuse", "wait": header_value}
        ).retry_after
        assert retry_after == pytest.approx(25, abs=3)


@pytest.mark.parametrize(("keys", "sizes"), [(0, []), (200, [200]), (201, [200, 1])])
def test_all_batches_but_the_last_are_full(spark, keys, sizes):
    propids_df = spark.range(2 * keys).selectExpr("id DIV 2 AS propid")
    batches_df = build_request_batches(propids_df, ADDRESS_LAYER).select(
        "batch_no", "key_count"
    )
    assert sorted(batches_df.collect()) == list(enumerate(sizes, start=1))


def test_keys_with_special_characters_round_trip(spark):
    keys = ["O'Dara", "''", "a,b", "(c)", "%s", " ", ""]
    batches_df = build_request_batches(lot_keys(spark, *keys), LOT_LAYER, batch_size=3)
    assert sorted(
        row[0]
        for row in batches_df.select(
            F.explode(parse_requested_keys(LOT_LAYER))
        ).collect()
    ) == sorted(keys)


def test_every_current_key_is_requested_exactly_once(spark, data_dir, many_partitions):
    lots_sql = """SELECT DISTINCT concat(plan_type, '/', lot_no, '/', section_no, '/', plan_no)
              FROM reg_lot WHERE end_date IS NULL"""
    propids_sql = f"""SELECT DISTINCT propid::VARCHAR
                  FROM lot_xref WHERE propid <> 0 AND ptlotsecpn IN ({lots_sql})"""
    layers = {
        "lot": (lots_sql, r"ptlotsecpn in \('(.*)'\)", "','"),
        "address": (
            propids_sql,
            r"propid in \((.*)\) and principaladdresstype = 1",
            ",",
        ),
    }
    rows = sorted(service_queries.lookup_request_batches(spark, data_dir).collect())
    for layer, (sql, pattern, separator) in layers.items():
        batches = [row for row in rows if row.layer == layer]
        batch_keys = [
            re.fullmatch(pattern, row.where_clause)[1].split(separator)
            for row in batches
        ]
        assert [row.batch_no for row in batches] == list(range(1, len(batches) + 1))
        assert [row.key_count for row in batches] == [len(keys) for keys in batch_keys]
        assert (
            all(row.key_count == 200 for row in batches[:-1])
            and batches[-1].key_count <= 200
        )
        assert to_multiset(
            (key,) for keys in batch_keys for key in keys
        ) == to_multiset(run_duckdb_query(data_dir, sql)[1])
