"""Rate limiting, backoff, pagination and request splitting for a single connection or request."""

import json
import random
from bisect import bisect_left, bisect_right
from datetime import timedelta
from itertools import count, pairwise

import pytest

from addrecon.operators.halving import RequestSpec, split_request
from addrecon.operators.requests import LOT_LAYER
from addrecon.sources.pacing import EPOCH, InstantClock, RateLimit
from addrecon.sources.service import LookupService, ServiceResponse
from tests.extracts import make_response_body


class OversleepingClock(InstantClock):
    """A clock that adds jitter to each wait, sometimes enough to miss the rate limit slot."""

    def wait_until(self, time):
        super().wait_until(
            time + timedelta(milliseconds=random.Random(str(time)).randrange(400))
        )


def converse(service, requests=1, connection_index=0):
    """Send requests on one connection and return its log rows, with send times in ``seconds``."""
    request = {
        "where_clause": "ptlotsecpn in ('a')",
        "attempts": 0,
        "after": None,
        "turn": connection_index,
    }
    batches = service.converse(
        LOT_LAYER, [request | {"request_id": n} for n in range(requests)]
    )
    rows = [row for batch in batches for row in batch.to_pylist()]
    return [row | {"seconds": (row["sent_at"] - EPOCH).total_seconds()} for row in rows]


def make_scripted_service(responses, **options):
    responses = iter(responses)
    return LookupService(
        lambda *_: next(responses), connections=1, clock=InstantClock(), **options
    )


@pytest.mark.parametrize("clock_type", [InstantClock, OversleepingClock])
@pytest.mark.parametrize(
    "refusal", [ServiceResponse(503, ""), ServiceResponse(429, "", retry_after=25)]
)
def test_outage_retries_back_off_within_shared_rate_limit(clock_type, refusal):
    send_times = []
    for connection_index in range(3):
        clock = clock_type()

        def fetch(*_, clock=clock):
            return (
                refusal
                if clock.now() < EPOCH + timedelta(minutes=1)
                else (200, make_response_body())
            )

        rows = converse(
            LookupService(fetch, connections=3, clock=clock), 60, connection_index
        )
        attempt_times = [row["seconds"] for row in rows if row["request_id"] == 0]
        assert (
            attempt_times[-2] < 60 <= attempt_times[-1]
            and len(rows) == len(attempt_times) + 59
        )
        for failures, (failed_at, retried_at) in enumerate(
            pairwise(attempt_times), start=1
        ):
            assert retried_at - failed_at >= max(2**failures, refusal.retry_after or 0)
        send_times += [row["seconds"] for row in rows]
    send_times.sort()
    assert (
        60 <= min(end - start for start, end in zip(send_times, send_times[30:])) < 80
    )


def test_rate_limit_is_respected_with_real_clock():
    rate = RateLimit(
        5, timedelta(milliseconds=100), lateness=timedelta(milliseconds=50)
    )
    service = LookupService(
        lambda *_: (200, make_response_body()), connections=1, rate=rate
    )
    send_times = [row["seconds"] for row in converse(service, 12)]
    assert min(end - start for start, end in zip(send_times, send_times[5:])) >= 0.1


def test_invalid_json_aborts_connection_after_ten_attempts():
    rows = converse(
        make_scripted_service([(200, '{"features": [NaN]}')] * 20), requests=2
    )
    assert [(row["request_id"], row["attempt"]) for row in rows] == [
        (0, n) for n in range(1, 11)
    ]


def test_excessive_retry_after_aborts_without_retrying():
    assert (
        len(converse(make_scripted_service([ServiceResponse(429, "", 1e30)] * 2))) == 1
    )


def test_pagination_stops_when_page_has_no_new_records():
    def repeat_page():
        for n in count():
            yield 200, make_response_body(
                {"propid": 1, "served": n}, exceededTransferLimit=True, took=n
            )

    assert [
        json.loads(row["body"])["took"]
        for row in converse(make_scripted_service(repeat_page()))
    ] == [0, 1]
    assert len(converse(make_scripted_service(repeat_page(), pages=False))) == 1


PAGE_SELECTORS = {
    "lowest": lambda matches, limit: matches[:limit],
    "highest": lambda matches, limit: matches[-limit:],
    "both ends": lambda matches, limit: matches[: limit - 1] + matches[-1:],
    "random": random.Random(0).sample,
}
ID_DISTRIBUTIONS = {
    "dense": range(10**7, 10**7 + 6000),
    "clusters": [start + n for start in (-(10**15), 0, 10**9) for n in range(2000)],
    "extremes": [*range(-(2**63), 3000 - 2**63), *range(2**63 - 3000, 2**63)],
}


@pytest.mark.parametrize("limit", [1, 50])
@pytest.mark.parametrize("ids", ID_DISTRIBUTIONS)
@pytest.mark.parametrize("choice", PAGE_SELECTORS)
def test_request_splitting_fetches_each_record_once_in_bounded_rounds(
    choice, ids, limit
):
    ids_by_key = {
        "640": ID_DISTRIBUTIONS[ids],
        "none": [],
        **{str(n): [n, n + 500] for n in range(198)},
    }
    pending = [RequestSpec(list(ids_by_key))]
    fetched = []
    round_count = 0
    request_count = 0
    while pending:
        batch, pending, round_count, request_count = (
            pending,
            [],
            round_count + 1,
            request_count + len(pending),
        )
        for request in batch:
            matches = []
            for key, record_ids in ((key, ids_by_key[key]) for key in request.keys):
                start = (
                    None
                    if request.low is None
                    else bisect_left(record_ids, request.low)
                )
                end = (
                    None
                    if request.high is None
                    else bisect_right(record_ids, request.high)
                )
                matches += [(record_id, key) for record_id in record_ids[start:end]]
            if len(matches) > limit:
                pending += split_request(
                    request,
                    [
                        pair[::-1]
                        for pair in PAGE_SELECTORS[choice](sorted(matches), limit)
                    ],
                )
            else:
                fetched += matches
    assert sorted(fetched) == sorted(
        (n, key) for key, record_ids in ids_by_key.items() for n in record_ids
    )
    assert (
        round_count <= (40 if ids == "dense" else 140)
        and request_count <= 5 * len(fetched) / limit + 200
    )


def test_split_request_returns_empty_when_request_cannot_be_narrowed():
    assert split_request(RequestSpec(["DP/1//75"]), [("DP/1//75", None)]) == []
    assert split_request(RequestSpec(["640"], 5, 5), [("640", 5)]) == []
    assert split_request(RequestSpec(["640"], 5, 90), [("640", 4), ("640", 9)]) == []
    assert split_request(RequestSpec(["1", "2"]), []) == [
        RequestSpec(["1"]),
        RequestSpec(["2"]),
    ]
