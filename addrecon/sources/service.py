"""Executor-side client for the authority's live service.

A fixed number of tasks act as connections. Each sends its share of a wave of requests in its own
rate-limited time slots (see ``pacing``), retries failures with backoff, and logs every attempt.
``lookup_log`` determines which requests to send.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from email.utils import mktime_tz, parsedate_tz
from http.client import HTTPException
from itertools import chain, count, pairwise
from time import time
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from addrecon.functions.answers import ParsedResponse, parse_response
from addrecon.operators.requests import BATCH_SIZE, LAYERS, Layer
from addrecon.sources.lookup_log import CLOSING, OPENING, CHUNK_SCHEMA, LoggedLookups
from addrecon.sources.pacing import Backoff, Clock, RateLimit, SystemClock
from addrecon.sources.scratch import new_scratch_path
from addrecon.sources.shipping import ship_package

# response_id = request_id * _IDS_PER_REQUEST + attempt
_IDS_PER_REQUEST = 1_000_000

_ROW_SCHEMA = to_arrow_schema(CHUNK_SCHEMA)

_END_SENTINEL = object()


class ServiceResponse(NamedTuple):
    """A response's status, body and optional ``Retry-After`` delay in seconds.

    To avoid buffering a large body, it may be an iterator of chunks. Every chunk after the first
    must start with the comma that separates two features.
    """

    status: int | None
    body: str | Iterator[str]
    retry_after: float | None = None


class _Page(NamedTuple):
    """Summary of a valid body. Feature ``hashes`` are computed only if more pages may be needed."""

    feature_count: int
    truncated: bool
    hashes: set[int]


#: Sends one request, given the layer name and query parameters. Returns a ``ServiceResponse`` or a
#: ``(status, body)`` tuple, and raises ``OSError`` if no response is received.
Fetch = Callable[[str, Mapping[str, str]], ServiceResponse | tuple[int, str]]


@dataclass(frozen=True)
class HttpFetch:
    """A ``Fetch`` that makes GET requests to the URL of each layer, ``lot`` and ``address``."""

    urls: Mapping[str, str]
    timeout_seconds: float = 60.0

    def __call__(self, layer: str, params: Mapping[str, str]) -> ServiceResponse:
        try:
            with urlopen(
                f"{self.urls[layer]}?{urlencode(params)}", timeout=self.timeout_seconds
            ) as response:
                return ServiceResponse(
                    response.status, response.read().decode("utf-8", errors="replace")
                )
        except HTTPError as error:
            return ServiceResponse(
                error.code,
                "",
                _parse_retry_after((error.headers or {}).get("Retry-After", "")),
            )
        except HTTPException as error:
            raise OSError(f"broken reply: {error!r}") from error


@dataclass(frozen=True)
class LookupService:
    """A ``Service`` with rate limiting, retries and pagination.

    When used as an ``Authority``, it writes its log to a scratch directory.

    Attributes:
        fetch: Sends one request.
        batch_size: Maximum number of keys per request.
        connections: Number of tasks that send requests concurrently.
        rate: Combined rate limit for all connections.
        backoff: Retry policy for failed requests. The job fails once retries are exhausted.
        pages: Whether to paginate truncated responses by offset. If disabled, or once a page has
            no new features, the request is left to be split into narrower ones.
        requests_per_task: Number of requests each connection sends between log writes, which
            bounds the work lost when an executor fails.
        clock: Provides the current time and sleeps.
    """

    fetch: Fetch
    batch_size: int = BATCH_SIZE
    connections: int = 4
    rate: RateLimit = RateLimit()
    backoff: Backoff = Backoff()
    pages: bool = True
    requests_per_task: int = 500
    clock: Clock = field(default_factory=SystemClock)

    doubts = None

    @property
    def wave_size(self) -> int:
        """The number of requests sent between log writes."""
        return self.connections * self.requests_per_task

    def lot_xref(self, lot_keys: DataFrame) -> DataFrame:
        """Fetch the cross-reference rows for the ``ptlotsecpn`` values in ``lot_keys``."""
        return self._in_scratch(lot_keys.sparkSession).lot_xref(lot_keys)

    def principal_addresses(self, propids: DataFrame) -> DataFrame:
        """Fetch the principal address records for the ``propid`` values in ``propids``."""
        return self._in_scratch(propids.sparkSession).principal_addresses(propids)

    def send(self, requests: DataFrame, layer: Layer) -> DataFrame:
        """Return the log rows for a wave of requests. Evaluating the result sends the requests."""

        def send_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return self.converse(
                layer, (row for batch in batches for row in batch.to_pylist())
            )

        return self.deal(requests).mapInArrow(send_partition, CHUNK_SCHEMA)

    def deal(self, requests: DataFrame) -> DataFrame:
        """Distribute requests round-robin to one partition per connection, indexed by ``turn``."""
        ship_package(requests.sparkSession)
        connection_id = F.expr(
            f"int((request_id DIV {len(LAYERS)} - 1) % {self.connections})"
        )
        partitioned = requests.withColumn("turn", connection_id).repartitionById(
            self.connections, "turn"
        )
        return partitioned.sortWithinPartitions("request_id")

    def converse(
        self, layer: Layer, requests: Iterable[Mapping]
    ) -> Iterator[pa.RecordBatch]:
        """Send one connection's requests and yield log rows, stopping if one exhausts its retries.

        The failure is only logged. Raising would make Spark retry the task and resend every request
        that had already succeeded.
        """
        last_sent_at = datetime.min
        for request in requests:
            if last_sent_at is not None:
                after = max(last_sent_at, request["after"] or last_sent_at)
                last_sent_at = yield from self._exchange(layer, request, after)

    def _exchange(
        self, layer: Layer, request: Mapping, after: datetime
    ) -> Generator[pa.RecordBatch, None, datetime | None]:
        """Send a request with retries and pagination, yielding log rows for every attempt.

        Return the send time of the last attempt, or None if retries are exhausted.
        """
        failures, offset, seen_hashes = 0, 0, set()
        for attempt in count(request["attempts"] + 1):
            after = self.rate.wait_for_turn(
                self.clock, request["turn"], self.connections, after
            )
            response = self._ask(layer, request["where_clause"], offset)
            received_at = self.clock.now()
            row = _build_log_row(
                layer, request, attempt, after, received_at - after, response
            )
            page = yield from self._receive(layer, response, row)
            if page is None:
                failures += 1
                if (delay := self.backoff.wait(failures, response.retry_after)) is None:
                    return None
                after = received_at + delay
            elif page.truncated and (new_hashes := page.hashes - seen_hashes):
                failures, offset = 0, offset + page.feature_count
                seen_hashes |= new_hashes
            else:
                return after

    def _receive(
        self, layer: Layer, response: ServiceResponse, row: Mapping
    ) -> Generator[pa.RecordBatch, None, _Page | None]:
        """Log and validate a response body chunk by chunk. Return None on the first invalid one."""
        feature_count, truncated, hashes = 0, False, set()
        for index, (chunk, next_chunk) in enumerate(
            pairwise(chain(_pieces(response), [_END_SENTINEL]))
        ):
            has_more = next_chunk is not _END_SENTINEL
            chunk_row = {**row, "body": chunk, "piece": index, "goes_on": has_more}
            yield pa.RecordBatch.from_pylist([chunk_row], _ROW_SCHEMA)
            text = (OPENING + chunk[1:] if index else chunk or "") + (
                CLOSING if has_more else ""
            )
            parsed = parse_response(text.encode()) if response.status == 200 else None
            if parsed is None or parsed.feature_count is None:
                return None
            feature_count = feature_count + parsed.feature_count
            truncated = truncated or parsed.truncated
            if self.pages and (truncated or has_more):
                hashes |= _hashes(parsed, layer)
        return _Page(feature_count, truncated, hashes)

    def _ask(self, layer: Layer, where_clause: str, offset: int) -> ServiceResponse:
        params = {
            "f": "json",
            "returnGeometry": "false",
            "outFields": layer.out_fields,
            "where": where_clause,
        }
        if offset:
            params["resultOffset"] = str(offset)
        try:
            return ServiceResponse(*self.fetch(layer.name, params))
        except OSError as error:
            return ServiceResponse(None, repr(error))

    def _in_scratch(self, spark: SparkSession) -> LoggedLookups:
        return LoggedLookups(spark, self, new_scratch_path(spark, "lookups"))


def _pieces(response: ServiceResponse) -> Iterator[str]:
    """Yield the body's chunks. A read error becomes the last chunk, making the body malformed."""
    try:
        yield (
            next(response.body, "")
            if isinstance(response.body, Iterator)
            else response.body
        )
        if isinstance(response.body, Iterator):
            yield from response.body
    except OSError as error:
        yield repr(error)


def _build_log_row(
    layer: Layer,
    request: Mapping,
    attempt: int,
    sent_at: datetime,
    took: timedelta,
    response: ServiceResponse,
) -> dict:
    return {
        **request,
        "response_id": request["request_id"] * _IDS_PER_REQUEST + attempt,
        "layer": layer.name,
        "attempt": attempt,
        "sent_at": sent_at,
        "status_code": response.status,
        "elapsed_ms": (
            None if response.status is None else took // timedelta(milliseconds=1)
        ),
    }


def _hashes(parsed: ParsedResponse, layer: Layer) -> set[int]:
    """Hash each feature on the layer's schema fields, ignoring any extra fields in the response."""
    field_names = layer.schema.names
    features = (feature for batch in parsed.batches for feature in batch)
    return {
        hash(repr([feature.get(name) for name in field_names])) for feature in features
    }


def _parse_retry_after(retry_after: str) -> float | None:
    """Parse a ``Retry-After`` header, given as seconds or as a date, into a delay in seconds."""
    if retry_after.strip().isdecimal():
        return float(retry_after)
    date = parsedate_tz(retry_after)
    return max(0.0, mktime_tz(date) - time()) if date else None
