"""A copy-on-write table that is range-partitioned by id, with one file per range.

A table version is a manifest of files. An update rewrites only the affected ranges and shares all
other files with the previous version, so its cost scales with the changeset, not the table.
The driver holds only the manifest, which has about one entry per million rows. Readers also use it
for file pruning.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from addrecon.functions.times import MONTH_COLUMN, creation_month
from addrecon.operators.bloom import rows_with_keys
from addrecon.operators.skew import anti_join
from addrecon.sources.layout import RANGE_LAYOUT

#: Config key and default for the target rows per range. Ranges over twice the target are split.
RANGE_ROWS_SETTING = "spark.addrecon.rangeRows"
DEFAULT_RANGE_ROWS = 1_000_000

#: Each range is written by one task, so a new table uses ranges this small to keep all cores busy.
MIN_RANGE_ROWS = 200_000

#: A changeset row is a full row plus this delete flag. If it is set, only the row's id is used.
REMOVED = "is_removed"


class IdRange(NamedTuple):
    """A data file covering the ids from ``low`` up to the next range's lower bound."""

    low: int
    rows: int
    file: str


@dataclass(frozen=True)
class RangePartitionedTable:
    """One version of a table stored under ``root``. The first column must be a unique id."""

    spark: SparkSession
    root: str
    schema: StructType
    ranges: tuple[IdRange, ...] = ()

    @property
    def key(self) -> str:
        """The name of the id column."""
        return self.schema.names[0]

    def read(self) -> DataFrame:
        """Read all rows of this version."""
        df = read_files(
            self.spark, self.schema, (f"{self.root}/{r.file}" for r in self.ranges)
        )
        return (
            df.withMetadata(self.key, {RANGE_LAYOUT: True})
            if len(self.ranges) > 1
            else df
        )

    def read_near(self, ids: DataFrame) -> DataFrame:
        """Read only the ranges that cover any of ``ids``, pruning all other files.

        Duplicate and unknown ids are allowed. ``ids`` is evaluated eagerly, so materialize it first.
        """
        if len(self.ranges) <= 1:
            return self.read()
        (indices,) = (
            ids.dropna(subset=self.key).agg(F.collect_set(self._range_number())).first()
        )
        return replace(
            self, ranges=tuple(self.ranges[i] for i in sorted(indices))
        ).read()

    def read_unshared(self, other: RangePartitionedTable) -> DataFrame:
        """Read the files not shared with ``other``. All remaining rows are in both versions."""
        return replace(
            self, ranges=tuple(sorted(set(self.ranges) - set(other.ranges)))
        ).read()

    def read_with_months(self) -> DataFrame:
        """Read a table that has a ``create_date``, including its stored ``MONTH_COLUMN``.

        Spark does not push TIMESTAMP_NTZ predicates down to Parquet. Filtering on the month lets
        the scan skip every file, row group and page that contains only older rows.
        """
        return replace(
            self, schema=StructType(list(self.schema)).add(MONTH_COLUMN, IntegerType())
        ).read()

    def fill(self, df: DataFrame, folder: str) -> RangePartitionedTable:
        """Write ``df`` to a new folder under the root and return a version with only those rows."""
        row_count = df.count()
        cores = self.spark.sparkContext.defaultParallelism
        num_partitions = max(
            1,
            math.ceil(row_count / self._range_rows()),
            min(cores, row_count // MIN_RANGE_ROWS),
        )
        df = df.select(*self.schema.names, F.lit(0).alias("range"))
        return replace(
            self,
            ranges=self._store(df.repartitionByRange(num_partitions, self.key), folder),
        )

    def revise(self, changes: DataFrame, folder: str) -> RangePartitionedTable:
        """Merge materialized ``changes`` (at most one per id) and return the resulting version."""
        change_counts = (
            changes.withColumn("range", self._range_number()).groupBy("range").count()
        )
        range_sizes = {
            index: count + (self.ranges[index].rows if self.ranges else 0)
            for index, count in change_counts.collect()
        }
        if not range_sizes:
            return self
        affected_ranges = tuple(
            r for index, r in enumerate(self.ranges) if index in range_sizes
        )
        shared_ranges = tuple(
            r for index, r in enumerate(self.ranges) if index not in range_sizes
        )
        affected_table = replace(self, ranges=affected_ranges)
        combined = changes.unionByName(affected_table.read(), allowMissingColumns=True)
        combined = combined.withColumn("range", affected_table._range_number())
        target_rows = self._range_rows()
        if max(range_sizes.values()) > 2 * target_rows:
            combined = combined.repartitionByRange(
                math.ceil(sum(range_sizes.values()) / target_rows), self.key
            )
        else:
            # Hash partitioning so few keys would give some tasks several ranges and others none.
            combined = combined.repartitionById(len(range_sizes), "range")
        dedup_window = Window.partitionBy("range", self.key).orderBy(
            F.asc_nulls_last(REMOVED)
        )
        merged = (
            combined.withColumn("age", F.row_number().over(dedup_window))
            .filter(f"age = 1 AND {REMOVED} IS NOT TRUE")
            .select(*self.schema.names, "range")
        )
        return replace(
            self, ranges=tuple(sorted(shared_ranges + self._store(merged, folder)))
        )

    def _store(self, df: DataFrame, folder: str) -> tuple[IdRange, ...]:
        """Write rows partitioned by their previous ``range``, so no file overlaps a shared range."""
        path = f"{self.root}/{folder}"
        if "create_date" in df.columns:
            df = df.withColumn(MONTH_COLUMN, creation_month())
        writer = df.sortWithinPartitions("range", self.key).write.partitionBy("range")
        writer.option("maxRecordsPerFile", 2 * self._range_rows()).parquet(path)
        ids = self.spark.read.schema(f"{self.key} long, range int").parquet(path)
        file_stats = ids.groupBy("range", "_metadata.file_name").agg(
            F.min(self.key), F.count("*")
        )
        new_ranges = (
            IdRange(min_id, row_count, f"{folder}/range={index}/{file_name}")
            for index, file_name, min_id, row_count in file_stats.collect()
        )
        return tuple(sorted(new_ranges))

    def _range_number(self) -> Column:
        """Find a row's range index by binary search. Ids below the first range map to index 0."""
        bounds_csv = F.lit(",".join(str(r.low) for r in self.ranges))
        lower_bounds = F.split(bounds_csv, ",").try_cast("array<bigint>")
        strides = [
            1 << bit for bit in reversed(range(max(1, len(self.ranges).bit_length())))
        ]

        def advance(index: Column, stride: Column) -> Column:
            return F.when(
                F.get(lower_bounds, index + stride) <= F.col(self.key), index + stride
            ).otherwise(index)

        return F.aggregate(F.lit(strides), F.lit(0), advance)

    def _range_rows(self) -> int:
        return int(self.spark.conf.get(RANGE_ROWS_SETTING, str(DEFAULT_RANGE_ROWS)))


def read_files(
    spark: SparkSession, schema: StructType, paths: Iterable[str]
) -> DataFrame:
    """Read Parquet files or directories, returning an empty DataFrame if there are no paths."""
    if paths := list(paths):
        return spark.read.schema(schema).parquet(*paths)
    return spark.range(0).to(schema).limit(0)


def to_changeset(df: DataFrame) -> DataFrame:
    """Convert rows to a changeset, treating them as upserts if there is no tombstone column."""
    return df if REMOVED in df.columns else df.withColumn(REMOVED, F.lit(False))


def build_changeset(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Build a changeset that upserts the ``ids`` found in ``df`` and deletes the other ``ids``."""
    key = df.columns[0]
    tombstones = anti_join(ids.select(key).distinct(), df, key).withColumn(
        REMOVED, F.lit(True)
    )
    return to_changeset(rows_with_keys(df, ids, key)).unionByName(
        tombstones, allowMissingColumns=True
    )
