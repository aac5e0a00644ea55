"""Batch keys into lookup service requests, and parse the keys back out of those requests."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from addrecon.operators.skew import NUM_BANDS, with_running_totals
from addrecon.schemas import SCHEMAS

#: The maximum number of keys that the service accepts per request.
BATCH_SIZE = 200

#: The number of hash buckets used to number keys. It bounds the size of the bucket offset table.
NUMBERING_BUCKETS = 256 * NUM_BANDS


@dataclass(frozen=True)
class Layer:
    """One of the two queryable layers of the lookup service.

    Attributes:
        name: The layer's name in the response log.
        schema: The schema of its feature attributes.
        key: The attribute that requests filter on.
        where_format: The request filter template, with ``%s`` for the list of keys.
        out_fields: The attributes that a request selects.
        record_id: The unique integer id attribute, which a request may filter by range.
    """

    name: str
    schema: StructType
    key: str
    where_format: str
    out_fields: str
    record_id: str | None = None

    @property
    def has_text_keys(self) -> bool:
        """Whether keys are strings and must be single-quoted."""
        return isinstance(self.schema[self.key].dataType, StringType)


LOT_LAYER = Layer(
    "lot",
    SCHEMAS["lot_xref"],
    "ptlotsecpn",
    "ptlotsecpn in (%s)",
    "ptlotsecpn,propid,sppropid",
)
ADDRESS_LAYER = Layer(
    "address",
    SCHEMAS["authority_address"],
    "propid",
    "propid in (%s) and principaladdresstype = 1",
    "*",
    "objectid",
)
LAYERS = (LOT_LAYER, ADDRESS_LAYER)


def build_request_batches(
    keys: DataFrame, layer: Layer, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Batch the distinct keys into requests numbered from 1, all full except the last.

    Full batches need consecutive row numbers. Keys are numbered within hash buckets and offset by
    the total size of the preceding buckets, which avoids a single-partition window over all keys.
    """
    bucketed = (
        keys.select(layer.key)
        .dropna()
        .distinct()
        .selectExpr(
            f"{layer.key} AS lookup_key",
            f"pmod(xxhash64({layer.key}), {NUMBERING_BUCKETS}) AS bucket",
        )
    )
    position_in_bucket = F.row_number().over(
        Window.partitionBy("bucket").orderBy("lookup_key")
    )
    key_literal = _format_key_literal(F.col("lookup_key"), layer)
    return (
        bucketed.withColumn("position", position_in_bucket)
        .join(F.broadcast(_compute_bucket_offsets(bucketed)), "bucket")
        .groupBy(
            F.expr(f"(keys_before + position - 1) DIV {batch_size} + 1 AS batch_no")
        )
        .agg(F.sort_array(F.collect_list(key_literal)).alias("keys"))
        .select(
            F.lit(layer.name).alias("layer"),
            "batch_no",
            F.size("keys").alias("key_count"),
            F.format_string(layer.where_format, F.array_join("keys", ",")).alias(
                "where_clause"
            ),
        )
    )


def build_where_clause(layer: Layer) -> Column:
    """Build the ``where_clause`` from a row's ``keys`` and inclusive bounds ``low`` and ``high``."""
    key_list = F.array_join(
        F.transform("keys", lambda key: _format_key_literal(key, layer)), ","
    )
    range_predicates = (
        F.concat(F.lit(f"{layer.record_id} {op} "), F.col(bound).cast("string"))
        for op, bound in ((">=", "low"), ("<=", "high"))
    )
    return F.concat_ws(
        " and ", F.format_string(layer.where_format, key_list), *range_predicates
    )


def parse_requested_keys(layer: Layer) -> Column:
    """Parse a row's ``where_clause`` into an array of distinct keys."""
    if layer.has_text_keys:
        escaped_keys = F.regexp_extract_all(
            "where_clause", F.lit("'((?:[^']++|'')*+)'")
        )
        keys = F.transform(
            escaped_keys, lambda key: F.replace(key, F.lit("''"), F.lit("'"))
        )
    else:
        raw_keys = F.split(F.regexp_extract("where_clause", r"\(([^)]*)\)", 1), ",")
        keys = F.array_compact(raw_keys.try_cast("array<bigint>"))
    return F.array_distinct(keys)


def _format_key_literal(key: Column, layer: Layer) -> Column:
    quote = F.lit("'")
    quoted = F.concat(quote, F.replace(key, quote, F.lit("''")), quote)
    return quoted if layer.has_text_keys else key.cast("string")


def _compute_bucket_offsets(bucketed: DataFrame) -> DataFrame:
    """Count the keys preceding each bucket. Returns at most ``NUMBERING_BUCKETS`` rows."""
    bucket_sizes = bucketed.groupBy("bucket").count()
    band = F.expr(f"bucket * {NUM_BANDS} DIV {NUMBERING_BUCKETS}")
    running_totals = with_running_totals(
        bucket_sizes, F.col("bucket"), band, keys_so_far="count"
    )
    return running_totals.selectExpr("bucket", "keys_so_far - count AS keys_before")
