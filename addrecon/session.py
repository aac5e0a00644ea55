"""SparkSession setup, job configuration and concurrent execution of Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from fractions import Fraction
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

#: SQL settings that the jobs rely on. They are applied only where the application left them unset.
JOB_SETTINGS = {
    # By default, AQE skips skew join optimisation if it adds a shuffle. One hot key can account for
    # a third of a table here, so the extra shuffle is always cheaper than the skew.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Narrow rows sharing a key compress so well that even a small partition can be a straggler.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    # Limit Arrow batches by bytes as well as row count, because a single row can be very large.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

_COMPRESSION_FACTOR = "spark.sql.sources.fileCompressionFactor"

#: Additional defaults for jobs on an extract, whose rows are far larger in memory than on disk.
EXTRACT_SETTINGS = {
    # Spark estimates table size from file size and would otherwise broadcast millions of addresses
    # or lots. AQE still broadcasts a join side that turns out to be small after the shuffle.
    _COMPRESSION_FACTOR: "32",
    # The driver builds each broadcast as a hash table, which is five times the data size for
    # id-only rows, and a run executes several broadcasts concurrently.
    "spark.sql.autoBroadcastJoinThreshold": "2m",
    # Also measured in compressed bytes, and a task may buffer its rows in several sorts at once.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Use a shuffled hash join when every partition on one side is within this size. A sort-merge
    # join would buffer and sort both sides.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
}

#: Settings that reduce planning time and can only be set at session creation.
STARTUP_SETTINGS = {
    # One run compiles several hundred classes, many of them more than once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CONF_OVERRIDE_LOCK = RLock()


def build_session(
    app_name: str = "addrecon",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    settings = {**STARTUP_SETTINGS, **(conf or {})}
    builder = SparkSession.builder.appName(app_name).config(map=settings)
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    set_defaults(spark, JOB_SETTINGS)
    return spark


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting unless the application has already set it."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark settings, restoring the previous values on exit."""
    with _CONF_OVERRIDE_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the on-disk size of ``df`` from its plan statistics and the compression factor."""
    return _get_plan_size_bytes(df) // Fraction(
        df.sparkSession.conf.get(_COMPRESSION_FACTOR)
    )


def would_broadcast(df: DataFrame) -> bool:
    """Return whether Spark would broadcast ``df`` in a join based on its plan estimate alone."""
    return _get_plan_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently to use otherwise idle cores.

    Results are returned in the order of ``actions``. Exceptions are raised only after all
    actions have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _get_plan_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
