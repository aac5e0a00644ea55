"""Query lifecycle and sink tables shared by the streaming jobs.

Dealings can arrive weeks late and must still be processed, so no job sets a watermark. State is
kept in RocksDB or in stored tables instead of on the heap. Writes are idempotent: each is labelled
with its batch id, so a batch replayed after a failure overwrites its own rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from addrecon.session import overridden
from addrecon.sources.published import PublishedTable

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that can be stopped and resumed from its checkpoint.

    Attributes:
        rows: The streaming DataFrame.
        handle_batch: The ``foreachBatch`` callback, which writes a micro-batch given its batch id.
        result: Reads the output of the batches processed so far.
        output_dir: The directory for the job's tables and checkpoint.
        state_partitions: The number of state store partitions, defaulting to the session's shuffle
            partitions. It is fixed on first start for the lifetime of the checkpoint.
    """

    rows: DataFrame
    handle_batch: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    output_dir: str
    state_partitions: int | None = None

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query with a trigger such as ``processingTime="1 hour"``."""
        spark = self.rows.sparkSession
        settings = {
            key: spark.conf.get(key, value) for key, value in STATE_SETTINGS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A streaming query copies the session config on start, so a temporary override is enough.
        with overridden(spark, settings):
            return (
                self.rows.writeStream.outputMode("update")
                .option("checkpointLocation", f"{self.output_dir}/checkpoint")
                .foreachBatch(self.handle_batch)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()


class TieredAppendTable:
    """An append-only table of micro-batches with tiered compaction.

    Every ``fan_in`` batches are compacted into one segment, every ``fan_in`` of those into a larger
    one, and so on. Readers therefore open few segments, and each row is rewritten O(log n) times.
    Segments are sorted by ``sort_column``, so a filter on that column can skip most files.
    """

    def __init__(
        self, spark: SparkSession, path: str, sort_column: str, fan_in: int = 8
    ) -> None:
        self._table = PublishedTable(spark, path, "batch")
        self._order = sort_column
        self._fan_in = fan_in

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a micro-batch, compact if due, and return the batch read back from storage."""
        end_label = format_batch_id(batch_id)
        stored_df = self._table.publish(
            df.sortWithinPartitions(self._order), f"{end_label}-{end_label}"
        )
        span = 1
        while (batch_id + 1) % (span * self._fan_in) == 0:
            span *= self._fan_in
        if span > 1:
            start_label = format_batch_id(batch_id + 1 - span)
            compacted_label = f"{start_label}-{end_label}"
            input_labels = [
                label
                for label in self._table.labels()
                if start_label <= label != compacted_label
            ]
            self._table.publish(
                self._read(input_labels).orderBy(self._order), compacted_label
            )
        return stored_df

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return self._read(self._table.labels())

    def _read(self, labels: Sequence[str]) -> DataFrame:
        """Read the ``<first batch>-<last batch>`` segments not superseded by a compacted one."""
        max_end_by_start = dict(sorted(label.split("-") for label in labels))
        active_labels, covered_through = [], ""
        for start_label, end_label in max_end_by_start.items():
            if start_label > covered_through:
                active_labels.append(f"{start_label}-{end_label}")
                covered_through = end_label
        return self._table.read_all(active_labels).drop("batch")


class UpsertTable:
    """A merge-on-read table with one row per key, upserted by each micro-batch.

    A batch writes only its own rows, and readers select the latest row per key. After
    ``compact_after`` batches the table is compacted into a snapshot sorted by key, which keeps
    reads cheap and lets a filter on the first key skip most files.
    """

    _WHOLE = "_whole"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = 50,
    ) -> None:
        self._table = PublishedTable(spark, path, "batch")
        self._keys = keys
        self._compact_after = compact_after

    def merge(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch, which must contain at most one row per key."""
        label = format_batch_id(batch_id)
        prior_labels = self._before(batch_id)
        if len(prior_labels) >= self._compact_after:
            df = self._latest(
                df.withColumn("batch", F.lit(label)).unionByName(
                    self._table.read_all(prior_labels)
                )
            ).orderBy(*self._keys)
            label += self._WHOLE
        self._table.publish(df, label)

    def read(self) -> DataFrame:
        """Read the table as of the last completed batch."""
        return self._latest(self._table.read_all(self._live(self._table.labels())))

    def read_before(
        self, batch_id: int, key_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame | None:
        """Read the table as it was before ``batch_id``, even if that batch is being replayed.

        ``key_filter`` selects rows by key before the shuffle that deduplicates them. Returns
        ``None`` if there are no earlier batches.
        """
        prior_labels = self._before(batch_id)
        return (
            self._latest(key_filter(self._table.read_all(prior_labels)))
            if prior_labels
            else None
        )

    def _before(self, batch_id: int) -> list[str]:
        return self._live(
            [
                label
                for label in self._table.labels()
                if label < format_batch_id(batch_id)
            ]
        )

    def _live(self, labels: list[str]) -> list[str]:
        snapshot_label = max(
            (label for label in labels if label.endswith(self._WHOLE)), default=""
        )
        return [label for label in labels if label >= snapshot_label]

    def _latest(self, df: DataFrame) -> DataFrame:
        row = F.struct(*(name for name in df.columns if name != "batch"))
        return (
            df.groupBy(*self._keys)
            .agg(F.max_by(row, "batch").alias("latest"))
            .select("latest.*")
        )


def format_batch_id(batch_id: int) -> str:
    """Zero-pad a batch id so that labels sort in numeric order."""
    return f"{batch_id:012d}"
