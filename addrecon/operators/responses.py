"""Validate raw lookup service responses and parse their JSON into typed rows.

An error page returned with status 200, or an incomplete body, can be mistaken for "lot not found".
Every response is therefore classified with a verdict before its features are used.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from addrecon.functions.answers import (
    ParsedResponse,
    iter_response_batches,
    response_struct_type,
    parse_response,
)
from addrecon.functions.keys import has_propid, unique_id
from addrecon.functions.times import timestamp_literal
from addrecon.operators.requests import Layer, parse_requested_keys
from addrecon.operators.skew import is_broadcastable
from addrecon.schemas import AUTHORITY_COLUMNS, XREF_COLUMNS, get_string_columns
from addrecon.sources.scratch import stage
from addrecon.sources.shipping import ship_package

#: Verdicts of responses that contain a ``features`` array.
USABLE_VERDICTS = ("OK", "EMPTY", "TRUNCATED")

#: Maximum number of attempts per request.
MAX_ATTEMPTS = 10

#: Sort columns that order features from earliest to latest.
ANSWER_ORDER = ("sent_at", "response_id", "feature_no")

_VERDICT_SQL = """CASE WHEN status_code IS NULL THEN 'NO_RESPONSE'
                   WHEN status_code <> 200 THEN 'HTTP_ERROR'
                   WHEN answer IS NULL THEN 'MALFORMED'
                   WHEN answer.feature_count IS NULL THEN 'NO_FEATURES'
                   WHEN answer.truncated THEN 'TRUNCATED'
                   WHEN answer.feature_count = 0 THEN 'EMPTY'
                   ELSE 'OK' END AS verdict"""


def is_usable() -> Column:
    """Return a predicate that is true for rows with a usable verdict."""
    return F.col("verdict").isin(*USABLE_VERDICTS)


def screen(responses: DataFrame) -> DataFrame:
    """Add ``verdict`` and ``feature_count`` to each log row. ``responses`` may be a stream.

    The body is retained only for unusable responses, so the result is cheap to shuffle.
    """
    verdict_type = response_struct_type()

    @F.arrow_udf(from_arrow_type(verdict_type))
    def parse_bodies(bodies: pa.Array) -> pa.Array:
        chunks = (
            chunk
            for body in bodies
            for chunk in iter_response_batches(_read(body), verdict_type)
        )
        return pa.concat_arrays(list(chunks))

    ship_package(responses.sparkSession)
    # Mark the UDF nondeterministic so the optimiser does not re-evaluate it in downstream filters.
    parsed = parse_bodies.asNondeterministic()(
        F.when(F.col("status_code") == 200, F.col("body"))
    )
    return (
        _with_verdict(responses.withColumn("answer", parsed))
        .withColumn("feature_count", F.col("answer.feature_count"))
        .drop("answer")
    )


def settle_requests(
    responses: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return one row per request with its attempt counts, first usable response and outcome."""
    attempts = (
        screen(responses)
        .select(
            "request_id",
            "layer",
            "response_id",
            "attempt",
            "sent_at",
            is_usable().alias("usable"),
            F.when(~is_usable(), F.col("where_clause")).alias("where_clause"),
        )
        .distinct()
    )
    attempt_order = F.struct("attempt", "response_id")
    outcome_sql = f"""CASE WHEN bool_or(usable) THEN 'ANSWERED'
                       WHEN count(*) >= {max_attempts} THEN 'EXHAUSTED'
                       ELSE 'PENDING' END"""
    return attempts.groupBy("request_id", "layer").agg(
        F.count("*").alias("attempts"),
        F.count_if(~F.col("usable")).alias("failures"),
        F.min_by("response_id", F.when(F.col("usable"), attempt_order)).alias(
            "accepted_response_id"
        ),
        F.expr(outcome_sql).alias("outcome"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
        F.max_by("where_clause", attempt_order).alias("where_clause"),
    )


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate the log by ``response_id``. Rows with the same id are assumed identical.

    If the set of duplicated ids is small enough to broadcast, only their bodies are shuffled.
    """
    counts = responses.groupBy("response_id").count()
    duplicate_ids = stage(counts.where("count > 1").drop("count"), "repeated_responses")
    if not is_broadcastable(duplicate_ids):
        return responses.dropDuplicates(["response_id"])
    unique_rows, duplicate_rows = (
        responses.join(F.broadcast(duplicate_ids), "response_id", how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.union(duplicate_rows.dropDuplicates(["response_id"]))


def unpack(responses: DataFrame, layer: Layer, kept: Sequence[str] = ()) -> DataFrame:
    """Parse one layer's responses in a single pass into one typed row per feature.

    Nothing is dropped. A response without features yields one row with a null ``feature_no``
    and, if it is unusable, its ``body``. A feature with an unparseable number has its raw
    attributes stored as JSON in ``bad_feature``. Log columns listed in ``kept`` are passed through.
    ``responses`` may be a stream.
    """
    string_cols = get_string_columns(layer.schema)
    numeric_fields = [field for field in layer.schema if field.name not in string_cols]
    raw_attributes = F.inline(F.array("feature")).alias(
        *(f"sent_{name}" for name in layer.schema.names)
    )
    parse_failed_sql = " OR ".join(
        f"(sent_{field.name} <> '' AND {field.name} IS NULL)"
        for field in numeric_fields
    )
    log_cols = ("response_id", "layer", "sent_at", *kept)
    response_cols = (*log_cols, "verdict")
    layer_responses = responses.where(f"layer = '{layer.name}'").select(
        *log_cols, "status_code", "body"
    )
    explode_sql = "posexplode_outer(features) AS (position, feature)"
    return (
        _with_verdict(_explode_feature_batches(layer_responses, layer.schema.names))
        .selectExpr(*response_cols, "body", "answer.skipped", "answer.features")
        .selectExpr(*response_cols, "body", "skipped", explode_sql)
        .select("*", raw_attributes)
        .selectExpr(
            "*",
            *(f"nullif(sent_{name}, '') AS {name}" for name in string_cols),
            *(_parse_integer_sql(field) for field in numeric_fields),
        )
        .selectExpr(
            *response_cols,
            "body",
            "skipped + position + 1 AS feature_no",
            *layer.schema.names,
            f"IF({parse_failed_sql}, to_json(struct(feature AS attributes)), NULL) AS bad_feature",
        )
    )


def get_valid_features(unpacked: DataFrame) -> DataFrame:
    """Return the feature rows from ``unpack`` whose numeric fields all parsed successfully."""
    return unpacked.where("feature_no IS NOT NULL AND bad_feature IS NULL")


def get_malformed_features(unpacked: DataFrame) -> DataFrame:
    """Return the features that contain an unparseable number, as JSON."""
    malformed = unpacked.where("bad_feature IS NOT NULL")
    return malformed.select("response_id", "layer", "feature_no", "bad_feature")


def get_unusable_responses(classified: DataFrame) -> DataFrame:
    """Return the verdict and raw body of each unusable response from ``screen`` or ``unpack``."""
    return classified.where(~is_usable()).select(
        "response_id", "layer", "verdict", "body"
    )


def assess_response_quality(unpacked: DataFrame) -> DataFrame:
    """Return ``usable`` and ``complete`` flags for each response.

    A complete response is usable, not truncated and has no malformed features. Only a complete
    response is guaranteed to contain all of the service's data for the requested keys.
    """
    is_complete = is_usable() & F.expr("verdict <> 'TRUNCATED' AND bad_feature IS NULL")
    return unpacked.groupBy("response_id").agg(
        F.bool_and(is_usable()).alias("usable"),
        F.bool_and(is_complete).alias("complete"),
    )


def explode_requested_keys(
    responses: DataFrame, unpacked: DataFrame, layer: Layer
) -> DataFrame:
    """Return a row per layer response and requested key, with ``sent_at`` and quality flags."""
    return (
        responses.where(f"layer = '{layer.name}'")
        .select("response_id", "sent_at", "where_clause")
        .distinct()
        .join(assess_response_quality(unpacked), "response_id")
        .withColumn(layer.key, F.explode(parse_requested_keys(layer)))
        .drop("where_clause")
    )


def find_lookup_gaps(
    expected_keys: DataFrame, requested_keys: DataFrame, layer: Layer
) -> DataFrame:
    """Return the ``expected_keys`` with no complete response in ``requested_keys``, and the reason.

    The ``gap`` is ``NEVER_ASKED``, ``UNANSWERED`` if every attempt failed, or else ``PARTIAL``.
    """
    attempts = requested_keys.groupBy(layer.key).agg(
        F.count("*").alias("responses"),
        F.max("sent_at").alias("last_sent_at"),
        F.bool_or("usable").alias("usable"),
        F.bool_or("complete").alias("complete"),
    )
    return (
        expected_keys.select(layer.key)
        .distinct()
        .join(attempts, layer.key, "left")
        .where("complete IS NOT TRUE")
        .selectExpr(
            f"'{layer.name}' AS layer",
            f"string({layer.key}) AS lookup_key",
            """CASE WHEN responses IS NULL THEN 'NEVER_ASKED'
                    WHEN usable THEN 'PARTIAL'
                    ELSE 'UNANSWERED' END AS gap""",
            "coalesce(responses, 0) AS responses",
            "last_sent_at",
        )
    )


def count_attempts_per_key(
    responses: DataFrame, results: DataFrame, layer: Layer
) -> DataFrame:
    """Return each requested key's successful request, response counts and ``results`` row count.

    A response whose body is split across several rows is usable only if all of those rows are.
    """
    key_stats = (
        screen(responses.where(f"layer = '{layer.name}'"))
        .groupBy("response_id", "request_id", "where_clause")
        .agg(F.bool_and(is_usable()).alias("usable"))
        .withColumn(layer.key, F.explode(parse_requested_keys(layer)))
        .groupBy(layer.key)
        .agg(
            F.expr("min(request_id) FILTER (WHERE usable) AS request_id"),
            F.expr("count_if(usable) AS answers"),
            F.expr("count_if(NOT usable) AS failures"),
        )
    )
    return key_stats.join(
        results.groupBy(layer.key).count(), layer.key, "left"
    ).selectExpr(
        f"'{layer.name}' AS layer",
        f"string({layer.key}) AS lookup_key",
        "request_id",
        "answers",
        "failures",
        "coalesce(count, 0) AS rows_found",
    )


def collect_attempt_times(
    responses: DataFrame, results: DataFrame, layer: Layer
) -> DataFrame:
    """Return each requested key's last request, its attempt times and the ``results`` row count.

    ``sent_ms`` holds millisecond offsets from the first attempt in the layer.
    """
    attempts = responses.where(f"layer = '{layer.name}'")
    (first_sent_at,) = attempts.agg(F.min("sent_at")).first()
    last_requests = (
        attempts.withColumn(
            "since", F.col("sent_at") - timestamp_literal(first_sent_at)
        )
        .selectExpr("*", "since DIV INTERVAL '0.001' SECOND AS ms")
        .groupBy("request_id", "where_clause")
        .agg(F.expr("sort_array(collect_set(struct(ms, response_id))).ms AS sent_ms"))
        .withColumn(layer.key, F.explode(parse_requested_keys(layer)))
        .groupBy(layer.key)
        .agg(F.max(F.struct("request_id", "sent_ms")).alias("request"))
    )
    return last_requests.join(
        results.groupBy(layer.key).count(), layer.key, "left"
    ).selectExpr(
        f"'{layer.name}' AS layer",
        f"string({layer.key}) AS lookup_key",
        "request.*",
        "coalesce(count, 0) AS rows_found",
    )


def xref_rows(unpacked: DataFrame) -> DataFrame:
    """Return the valid lot layer features that have a property id."""
    with_propid = get_valid_features(unpacked).where(has_propid())
    return with_propid.select(
        *ANSWER_ORDER, *XREF_COLUMNS, unique_id().alias("unique_id")
    )


def get_address_features(unpacked: DataFrame) -> DataFrame:
    """Return the valid address layer features."""
    return get_valid_features(unpacked).select(
        *ANSWER_ORDER, *AUTHORITY_COLUMNS, unique_id().alias("unique_id")
    )


def get_records_with_id(unpacked: DataFrame) -> DataFrame:
    """Return the valid address layer features that have a non-null ``objectid``."""
    return get_valid_features(unpacked).where("objectid IS NOT NULL")


def get_latest_records(unpacked: DataFrame) -> DataFrame:
    """Return the latest version of each authority record, with ``is_bad`` set if malformed."""
    record = F.struct(*AUTHORITY_COLUMNS, F.isnotnull("bad_feature").alias("is_bad"))
    latest = F.max_by(record, F.struct(*ANSWER_ORDER)).alias("record")
    return (
        unpacked.where("objectid IS NOT NULL")
        .groupBy("objectid")
        .agg(latest)
        .select("record.*")
    )


def _explode_feature_batches(
    responses: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Explode each response into one row per batch of features, stored in ``answer``.

    This keeps a large response from ending up in a single row. ``body`` must be the last input
    column, and is set to null for usable responses.
    """
    chunk_type = response_struct_type(attributes)

    def build_output_batch(
        batch: pa.RecordBatch, indices: list[int], chunks: list[pa.Array]
    ) -> pa.RecordBatch:
        parsed_array = pa.concat_arrays(chunks)
        usable_mask = (
            parsed_array.flatten()[0].is_valid().to_numpy(zero_copy_only=False)
        )
        bodies = batch["body"].take(pa.array(indices, pa.int64(), mask=usable_mask))
        passthrough = batch.drop_columns("body").take(indices)
        return passthrough.append_column("body", bodies).append_column(
            "answer", parsed_array
        )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            indices, chunks = [], []
            for row_index, status in enumerate(batch["status_code"].to_pylist()):
                parsed = _read(batch["body"][row_index]) if status == 200 else None
                for chunk_index, chunk in enumerate(
                    iter_response_batches(parsed, chunk_type)
                ):
                    if chunk_index:
                        yield build_output_batch(batch, indices, chunks)
                        indices, chunks = [], []
                    indices.append(row_index)
                    chunks.append(chunk)
            yield build_output_batch(batch, indices, chunks)

    ship_package(responses.sparkSession)
    schema = StructType(
        [*responses.schema, StructField("answer", from_arrow_type(chunk_type))]
    )
    return responses.mapInArrow(parse_batches, schema.toNullable())


def _read(body: pa.StringScalar) -> ParsedResponse | None:
    return parse_response(body.as_buffer()) if body.is_valid else None


def _with_verdict(parsed: DataFrame) -> DataFrame:
    """Derive ``verdict`` from the parsed ``answer`` and null out the body of usable responses."""
    unusable_body = F.when(~is_usable(), F.col("body"))
    return parsed.selectExpr("*", _VERDICT_SQL).withColumn("body", unusable_body)


def _parse_integer_sql(field: StructField) -> str:
    """Return SQL that truncates a plain decimal toward zero; null if invalid or out of range."""
    raw_col = f"sent_{field.name}"
    data_type = field.dataType.simpleString()
    return rf"""CASE WHEN {raw_col} RLIKE r'\A[+-]?[0-9]+(\.[0-9]+)?\z'
                     THEN try_cast(substring_index({raw_col}, '.', 1) AS {data_type})
                END AS {field.name}"""
