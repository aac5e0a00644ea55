"""Split requests with truncated responses into subrequests that cover exactly the same records.

A truncated response may contain any subset of the records, so they are only used as split hints:

* The key list is bisected. A key that accounts for most of the response is requested separately.
* A single key's object id range is split at the median returned id. If that is far off centre,
  as when a service always returns the lowest ids, the range is also split at its midpoint.
* An unbounded range is split beyond the returned ids, at a distance that grows exponentially.

The subrequests for a hot key can therefore run in parallel, in a logarithmic number of rounds.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from addrecon.operators.requests import Layer, build_where_clause, parse_requested_keys
from addrecon.operators.skew import having
from addrecon.sources.shipping import ship_package

_LEAST_ID, _GREATEST_ID = -(2**63), 2**63 - 1

_SUBREQUEST_SCHEMA = pa.schema(
    {
        "parent_id": pa.int64(),
        "keys": pa.list_(pa.string()),
        "low": pa.int64(),
        "high": pa.int64(),
        "depth": pa.int32(),
    }
)


class RequestSpec(NamedTuple):
    """A request's keys, optional inclusive id bounds, and the split depth of its id range."""

    keys: Sequence[str]
    low: int | None = None
    high: int | None = None
    depth: int = 0


def split_truncated_requests(
    truncated: DataFrame, features: DataFrame, layer: Layer
) -> DataFrame:
    """Split each ``truncated`` request into subrequests, using the features it returned as hints.

    Each subrequest has a ``parent_id``, ``where_clause``, ``low``, ``high`` and ``depth``. A
    request that cannot be split yields no rows. The service's record limit bounds the number of
    features collected per request.
    """
    hint = F.struct(
        F.col(layer.key).cast("string").alias("key"),
        F.expr(f"bigint({layer.record_id or 'NULL'}) AS id"),
    )
    hints = (
        having(features.where("feature_no IS NOT NULL"), truncated, "request_id")
        .groupBy("request_id")
        .agg(F.collect_list(hint).alias("seen"))
    )
    keys = parse_requested_keys(layer).cast("array<string>").alias("keys")
    request_specs = truncated.select(
        "request_id", F.struct(keys, "low", "high", "depth").alias("ask")
    )

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            specs = split_request(
                RequestSpec(**row["ask"]),
                [(f["key"], f["id"]) for f in row["seen"] or ()],
            )
            output_rows = [
                {"parent_id": row["request_id"], **spec._asdict()} for spec in specs
            ]
            yield pa.RecordBatch.from_pylist(output_rows, _SUBREQUEST_SCHEMA)

    ship_package(truncated.sparkSession)
    subrequests = request_specs.join(hints, "request_id", "left").mapInArrow(
        split_partition, from_arrow_schema(_SUBREQUEST_SCHEMA)
    )
    return subrequests.withColumn("where_clause", build_where_clause(layer)).drop(
        "keys"
    )


def split_request(
    spec: RequestSpec, records: Collection[tuple[str, int | None]]
) -> list[RequestSpec]:
    """Split ``spec`` given the returned ``(key, id)`` pairs. Return ``[]`` if it cannot be split."""
    ids_by_key = defaultdict(list)
    for key, record_id in records:
        ids_by_key[key].append(record_id)
    hot_keys = [
        key
        for key in spec.keys
        if len(spec.keys) == 1 or 2 * len(ids_by_key[key]) > len(records)
    ]
    other_keys = [key for key in spec.keys if key not in hot_keys]
    subrequests = [
        RequestSpec(half)
        for half in (
            other_keys[: len(other_keys) // 2],
            other_keys[len(other_keys) // 2 :],
        )
        if half
    ]
    for key in hot_keys:
        split_points = _find_split_points(sorted(set(ids_by_key[key]) - {None}), spec)
        bounds = zip(
            [spec.low, *split_points],
            [*(point - 1 for point in split_points), spec.high],
        )
        subrequests += [
            RequestSpec([key], low, high, spec.depth + 1) for low, high in bounds
        ]
    return subrequests if len(subrequests) > 1 else []


def _find_split_points(ids: list[int], spec: RequestSpec) -> list[int]:
    """Return the ids at which new ranges start, or ``[]`` if the service ignored the bounds."""
    low = _LEAST_ID if spec.low is None else spec.low
    high = _GREATEST_ID if spec.high is None else spec.high
    if not ids or ids[0] < low or ids[-1] > high:
        return []
    median = ids[len(ids) // 2]
    midpoint = (low + high + 1) // 2
    margin = (ids[-1] - ids[0] + 1) * (2**spec.depth - 1)
    split_points = {median} if len(ids) > 1 else {median, median + 1}
    if spec.low is None:
        split_points.add(max(ids[0] - margin, low + 1))
    if spec.high is None:
        split_points.add(min(ids[-1] + 1 + margin, high))
    if None not in (spec.low, spec.high) and 4 * abs(median - midpoint) > high - low:
        split_points.add(midpoint)
    return sorted(point for point in split_points if low < point <= high)
