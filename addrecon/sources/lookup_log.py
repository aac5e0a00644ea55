"""Live lookups backed by a persistent request queue, processed in waves (groups of requests).

Spark batches the keys into requests. Each wave's attempts are logged before anything reads them,
and are parsed once. A request with a truncated response is split into narrower requests (see
``halving``), which are enqueued. Results are returned only once every request has been answered or
split, and a restart sends only the requests that are still pending.

A large response body may be logged in *chunks*, one per row, so that row size does not grow with
the number of records for a key. The body is split just before commas between features, and
concatenating the chunks in order reproduces it exactly.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Protocol, runtime_checkable

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructType

from addrecon.functions.times import timestamp_literal
from addrecon.operators import responses
from addrecon.operators.halving import split_truncated_requests
from addrecon.operators.requests import (
    ADDRESS_LAYER,
    LAYERS,
    LOT_LAYER,
    Layer,
    build_request_batches,
    parse_requested_keys,
)
from addrecon.operators.skew import having, anti_join
from addrecon.schemas import SCHEMAS
from addrecon.sources.published import PublishedTable
from addrecon.sources.scratch import stage

LOG_SCHEMA = SCHEMAS["service_response"]

#: The log schema plus a zero-based chunk index (``piece``) and whether more follow (``goes_on``).
CHUNK_SCHEMA = (
    StructType(list(LOG_SCHEMA))
    .add("piece", IntegerType())
    .add("goes_on", BooleanType())
)

#: Make a chunk standalone JSON: one replaces its leading comma, the other closes a non-final chunk.
OPENING, CLOSING = '{"features":[', "]}"

# Parquet is read in batches of thousands of rows, one task per file, regardless of body size.
_ROWS_PER_FILE = 128

_REQUEST_COLUMNS = ("request_id", "parent_id", "where_clause", "low", "high", "depth")


class ServiceError(RuntimeError):
    """Raised if no complete, valid response arrives. Continuing would treat known lots as unknown."""


class QuotaReached(ServiceError):
    """Raised when a job invocation exhausts its request quota. Restart the job to resume."""


@runtime_checkable
class Service(Protocol):
    """A client that sends ``wave_size`` requests per wave, each with up to ``batch_size`` keys."""

    batch_size: int
    wave_size: int

    def send(self, requests: DataFrame, layer: Layer) -> DataFrame:
        """Send a wave of requests and return their log rows.

        Each request has a ``request_id``, a ``where_clause`` with its ``low`` and ``high`` bounds,
        a count of previous ``attempts``, and a time to send ``after`` (the layer's last attempt).
        The result follows ``LOG_SCHEMA``, or ``CHUNK_SCHEMA`` if any body is chunked.
        """


@dataclass(frozen=True)
class LoggedLookups:
    """An ``Authority`` that reads from a log in ``folder`` and calls a service for missing results.

    The first call fixes a layer's keys, so each directory serves a single run. Every row includes
    the ``request_id`` of the complete response it came from. ``quota`` limits the requests per
    call for each layer; reaching it raises ``QuotaReached``.
    """

    spark: SparkSession
    service: Service
    folder: str
    quota: Mapping[str, int] = field(default_factory=dict)

    doubts = None

    def lot_xref(self, lot_keys: DataFrame) -> DataFrame:
        """Return the cross-reference rows for the ``ptlotsecpn`` values in ``lot_keys``."""
        return self._look_up(lot_keys, LOT_LAYER)

    def principal_addresses(self, propids: DataFrame) -> DataFrame:
        """Return the principal address records for the ``propid`` values in ``propids``."""
        return self._look_up(propids, ADDRESS_LAYER)

    def log(self) -> DataFrame:
        """Return all attempts so far, including failures, in the ``service_response`` schema."""
        chunks_df = self._pieces()
        is_chunked = F.expr("(piece > 0 OR goes_on) IS TRUE")
        body = F.expr(
            "array_join(sort_array(collect_list(struct(piece, body))).body, '') AS body"
        )
        group_cols = [name for name in LOG_SCHEMA.names if name != "body"]
        reassembled_df = chunks_df.filter(is_chunked).groupBy(*group_cols).agg(body)
        return (
            chunks_df.filter(~is_chunked)
            .select(*LOG_SCHEMA.names)
            .unionByName(reassembled_df)
        )

    def log_in_pieces(self) -> DataFrame:
        """Return the ``log`` with one independently parseable row per chunk of a large body."""
        return _to_parseable_chunks(self._pieces())

    def requests(self) -> DataFrame:
        """Return each request's keys, bounds and ``is_cut`` flag, once both layers are looked up."""
        lots_df, addresses_df = (self._queue(layer).describe() for layer in LAYERS)
        return lots_df.union(addresses_df)

    def _look_up(self, keys: DataFrame, layer: Layer) -> DataFrame:
        queue = self._queue(layer)
        remaining_quota = self.quota.get(layer.name, math.inf)
        queue.open(keys, self.service.batch_size)
        while remaining_quota:
            wave_df = queue.next_wave(min(self.service.wave_size, remaining_quota))
            if not (num_requests := wave_df.count()):
                return queue.rows()
            if failure := queue.settle(wave_df, self.service.send(wave_df, layer)):
                raise ServiceError(
                    f"{layer.name} request {failure.request_id}: {_describe_failure(failure)}"
                )
            remaining_quota -= num_requests
        raise QuotaReached(
            f"stopped after {self.quota[layer.name]} {layer.name} requests"
        )

    def _pieces(self) -> DataFrame:
        lots_df, addresses_df = (self._queue(layer).attempts() for layer in LAYERS)
        return lots_df.union(addresses_df)

    def _queue(self, layer: Layer) -> _RequestQueue:
        return _RequestQueue(self.spark, f"{self.folder}/{layer.name}", layer)


class _RequestQueue:
    """The request queue for one layer, with attempts, features and outcomes stored per wave."""

    def __init__(self, spark: SparkSession, folder: str, layer: Layer) -> None:
        self._spark, self._layer = spark, layer
        self._requests, self._attempts, self._features, self._outcomes = (
            PublishedTable(spark, f"{folder}/{name}", "wave")
            for name in ("requests", "attempts", "features", "outcomes")
        )

    def open(self, keys: DataFrame, batch_size: int) -> None:
        """Enqueue the initial requests, or finish processing the last wave after a restart."""

        def build_initial_requests() -> DataFrame:
            return build_request_batches(keys, self._layer, batch_size).selectExpr(
                f"batch_no * {len(LAYERS)} + {LAYERS.index(self._layer)} AS request_id",
                "bigint(NULL) AS parent_id",
                "where_clause",
                "bigint(NULL) AS low",
                "bigint(NULL) AS high",
                "0 AS depth",
            )

        self._requests.publish_once(build_initial_requests, "first")
        for label in self._attempts.labels()[-1:]:
            self._read_wave(label)

    def next_wave(self, size: int) -> DataFrame:
        """Stage and return the first ``size`` pending requests."""
        wave_df = self._unsettled(self._requests.read_all().drop("wave"))
        wave_df = wave_df.orderBy("request_id").limit(size)
        if not self._outcomes.labels():
            return stage(
                wave_df.withColumns(
                    {"attempts": F.lit(0), "after": timestamp_literal(None)}
                ),
                "wave",
            )
        outcomes_df = self._outcomes.read_all()
        (last_sent_at,) = outcomes_df.agg(F.max("sent_at")).first()
        unanswered = outcomes_df.filter("NOT answered").groupBy("request_id")
        wave_df = wave_df.join(
            unanswered.agg(F.max("attempts").alias("attempts")), "request_id", "left"
        )
        return stage(
            wave_df.fillna(0, "attempts").withColumn(
                "after", timestamp_literal(last_sent_at)
            ),
            "wave",
        )

    def settle(self, wave: DataFrame, attempts: DataFrame) -> Row | None:
        """Log and parse a wave's attempts. Return the outcome of one pending request, if any."""
        label = str(len(self._attempts.labels()))
        with self._attempts.publishing(label) as folder:
            _with_chunk_columns(attempts).write.option(
                "maxRecordsPerFile", _ROWS_PER_FILE
            ).parquet(folder)
        outcomes_df = self._read_wave(label)
        pending_df = self._unsettled(wave.select("request_id")).join(
            outcomes_df, "request_id", "left"
        )
        return pending_df.orderBy(F.isnull("last"), "request_id").first()

    def attempts(self) -> DataFrame:
        """Return the attempt log with one row per chunk."""
        if self._attempts.labels():
            return _with_chunk_columns(self._attempts.read_all())
        return _with_chunk_columns(self._spark.range(0))

    def rows(self) -> DataFrame:
        """Return the features from complete responses."""
        if not self._features.labels():
            empty_df = self._spark.range(0).to(self._layer.schema)
            return empty_df.selectExpr("*", "bigint(NULL) AS request_id")
        features_df = self._features.read_all()
        answered_df = self._outcomes.read_all().filter("answered")
        # Discard every chunk of an interrupted response, including those received intact.
        failed_df = features_df.filter(~responses.is_usable()).select(
            "response_id", "wave"
        )
        usable_df = anti_join(
            features_df, stage(failed_df, "failed_responses"), "response_id", "wave"
        )
        complete_df = having(usable_df, answered_df, "request_id", "wave")
        return responses.get_valid_features(complete_df).select(
            *self._layer.schema.names, "request_id"
        )

    def describe(self) -> DataFrame:
        """Return every request with its parsed keys, its bounds and whether it was split."""
        requests_df = self._requests.read_all()
        parents_df = requests_df.selectExpr(
            "parent_id AS request_id", "true AS is_cut"
        ).dropna()
        return requests_df.join(parents_df.distinct(), "request_id", "left").select(
            F.lit(self._layer.name).alias("layer"),
            "request_id",
            "parent_id",
            parse_requested_keys(self._layer).cast("array<string>").alias("keys"),
            "low",
            "high",
            F.isnotnull("is_cut").alias("is_cut"),
        )

    def _unsettled(self, requests: DataFrame) -> DataFrame:
        if not self._outcomes.labels():
            return requests
        answered_df = self._outcomes.read_all().filter("answered").select("request_id")
        parents_df = self._requests.read_all().select("parent_id")
        return anti_join(requests, answered_df.union(parents_df), "request_id")

    def _read_wave(self, label: str) -> DataFrame:
        """Idempotently store a wave's features, outcomes and child requests. Return the outcomes."""
        attempts_df = _to_parseable_chunks(self._attempts.read(label))
        passthrough_cols = ("request_id", "attempt")
        parse_features = partial(
            responses.unpack, attempts_df, self._layer, passthrough_cols
        )
        features_df = self._features.publish_once(parse_features, label)
        outcomes_df = self._outcomes.publish_once(
            partial(_outcomes, features_df), label
        )
        if not (truncated_df := outcomes_df.filter("last = 'TRUNCATED'")).isEmpty():
            self._requests.publish_once(
                partial(self._narrow, truncated_df, features_df), label
            )
        return outcomes_df

    def _narrow(self, truncated: DataFrame, features: DataFrame) -> DataFrame:
        """Split a wave's truncated requests. Waves are small, so one task assigns the child IDs."""
        requests_df = self._requests.read_all()
        (max_id,) = requests_df.agg(F.max("request_id")).first()
        children_df = split_truncated_requests(
            having(requests_df, truncated, "request_id"), features, self._layer
        )
        row_number = (
            F.row_number()
            .over(Window.orderBy("parent_id", "where_clause"))
            .cast("long")
        )
        numbered_df = children_df.withColumn(
            "request_id", max_id + row_number * len(LAYERS)
        )
        return numbered_df.select(*_REQUEST_COLUMNS)


def _with_chunk_columns(attempts: DataFrame) -> DataFrame:
    """Conform log rows to ``CHUNK_SCHEMA``. Null chunk columns indicate an unchunked body."""
    return attempts.to(CHUNK_SCHEMA)


def _to_parseable_chunks(attempts: DataFrame) -> DataFrame:
    """Wrap each body chunk in the log so that it can be parsed independently."""
    prefixed_body = f"IF(piece > 0, concat('{OPENING}', substring(body, 2)), body)"
    body = F.expr(f"concat({prefixed_body}, IF(goes_on, '{CLOSING}', ''))")
    return (
        _with_chunk_columns(attempts).withColumn("body", body).select(*LOG_SCHEMA.names)
    )


def _outcomes(features: DataFrame) -> DataFrame:
    """Aggregate a wave's features into one outcome per request.

    A request is ``answered`` if its last page arrived and all features are valid, as dropping one
    record could make an ambiguous match look unique. A body takes the worst verdict of its chunks.
    """
    verdict_order = F.struct(
        "response_id", ~responses.is_usable(), F.col("verdict") == "TRUNCATED"
    )
    return (
        features.groupBy("request_id")
        .agg(
            F.max("attempt").alias("attempts"),
            F.max("sent_at").alias("sent_at"),
            F.max_by("verdict", verdict_order).alias("last"),
            F.count_if(~responses.is_usable()).alias("failures"),
            F.min("bad_feature").alias("bad_feature"),
        )
        .withColumn(
            "answered", F.expr("last IN ('OK', 'EMPTY') AND bad_feature IS NULL")
        )
    )


def _describe_failure(outcome: Row) -> str:
    if outcome.last is None:
        return "it was not sent"
    if outcome.bad_feature:
        return f"unreadable {outcome.bad_feature}"
    if outcome.last == "TRUNCATED":
        return "the answer is truncated, the service does not page, and no request is narrower"
    return f"failed {outcome.failures} times, last with {outcome.last}"
