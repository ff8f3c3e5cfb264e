"""Streaming state persisted between micro-batches in tables that batch operators can read."""

import hashlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.decode import rename_to_table_columns
from tillflow.session import cached
from tillflow.sources.folders import Folder
from tillflow.sources.tables import BatchId, Table, VersionedTable, empty_dataframe
from tillflow.streaming.run import StreamRun

_NUM_CUSTOMER_BUCKETS = 16

Source = Table | VersionedTable | DataFrame


class _HistorySegment(NamedTuple):
    """A time bucket's subfolder with rows from `count` batches, numbered `first` to `last`."""

    last: int
    first: int
    count: int

    def __str__(self) -> str:
        return "_".join(map(str, self))


@dataclass(frozen=True)
class BatchHistory:
    """Rows from all micro-batches, tagged with `batch` and partitioned by time bucket (`stretch`).

    A batch reads only the buckets near its own rows. Writing to a bucket also compacts its newest
    segments, like carries in a binary counter, so n batches leave about log n segments to read.
    `columns` is the row schema.
    """

    table: Table
    columns: str

    def _parts(
        self, spark: SparkSession, bucket: int, before: float
    ) -> list[_HistorySegment]:
        """List non-overlapping segments covering a bucket prior to batch `before`, newest first."""
        names = Folder(spark, f"{self.table.path}/stretch={bucket}").names("part=*")
        stored = [
            _HistorySegment(*map(int, name.removeprefix("part=").split("_")))
            for name in names
        ]
        segments = []
        for segment in sorted(stored, reverse=True):
            if segment.last < before:
                segments.append(segment)
                before = segment.first
        return segments

    def _rows(
        self, spark: SparkSession, segments: Iterable[tuple[int, _HistorySegment]]
    ) -> DataFrame:
        schema = f"{self.columns}, batch bigint, stretch bigint"
        root = self.table.path
        paths = [
            f"{root}/stretch={bucket}/part={segment}" for bucket, segment in segments
        ]
        if not paths:
            return empty_dataframe(spark, schema)
        return spark.read.load(paths, self.table.format, schema, basePath=root).drop(
            "part"
        )

    def stretches(self, spark: SparkSession) -> set[int]:
        """Return the time buckets that contain data."""
        names = Folder(spark, self.table.path).names("stretch=*")
        return {int(name.partition("=")[2]) for name in names}

    def add(self, df: DataFrame, bucket_expr: Column, batch_id: BatchId) -> set[int]:
        """Write a batch, overwriting any earlier attempt, and return the affected time buckets."""
        spark = df.sparkSession
        batch_segment = _HistorySegment(batch_id.number, batch_id.number, 1)
        batch_df = df.withColumn("batch", F.lit(batch_id.number).cast("bigint"))
        with cached(batch_df.withColumn("stretch", bucket_expr)) as new_df:
            affected_buckets = set(new_df.agg(F.collect_set("stretch")).first()[0])
            to_merge, part_col = [], F.lit(str(batch_segment))
            for bucket in affected_buckets & self.stretches(spark):
                merged = batch_segment
                for segment in self._parts(spark, bucket, batch_id.number):
                    if segment.count > merged.count:
                        break
                    merged = _HistorySegment(
                        merged.last, segment.first, merged.count + segment.count
                    )
                    to_merge.append((bucket, segment))
                part_col = F.when(F.col("stretch") == bucket, str(merged)).otherwise(
                    part_col
                )
            merged_df = new_df.unionByName(self._rows(spark, to_merge)).withColumn(
                "part", part_col
            )
            # Rebalance to write a small bucket as one file and split a large one across tasks.
            self.table.replace_partitions(
                merged_df.hint("rebalance", "stretch"), "stretch", "part"
            )
        return affected_buckets

    def read(self, spark: SparkSession, buckets: set[int] | None = None) -> DataFrame:
        """Read the given time buckets (default: all), with the `batch` and `stretch` columns."""
        stored = self.stretches(spark)
        selected = stored if buckets is None else stored & buckets
        segments = [
            (b, seg) for b in selected for seg in self._parts(spark, b, float("inf"))
        ]
        return self._rows(spark, segments)


@dataclass(frozen=True)
class StaticSideCache:
    """Cached per-customer totals of a static table, recomputed by `reduce` when the table changes.

    The cache is partitioned by customer hash, so a small batch reads only its customers' buckets.
    """

    source: Source
    reduce: Callable[[DataFrame], DataFrame]
    copy: Table

    def current(self, spark: SparkSession) -> tuple[str, DataFrame]:
        """Return the source's current fingerprint, and its totals for `prune_customer_buckets`."""
        df = (
            self.source
            if isinstance(self.source, DataFrame)
            else self.source.read(spark)
        )
        totals_df = self.reduce(rename_to_table_columns(df)).withColumn(
            "bucket", _compute_customer_bucket()
        )
        # Hash the plan too: a restart may use a different period or a source with no input files.
        hash_inputs = [str(totals_df.semanticHash()), *sorted(df.inputFiles())]
        fingerprint = hashlib.sha256("\n".join(hash_inputs).encode()).hexdigest()
        folder = Folder(spark, self.copy.path)
        if folder.read_note("_state") != fingerprint:
            totals_df.hint("rebalance", "bucket").write.parquet(
                folder.path, "overwrite", "bucket"
            )
            folder.write_note("_state", fingerprint)
        return fingerprint, self.copy.read_or_empty(spark, totals_df.schema)


def _compute_customer_bucket() -> Column:
    return F.pmod(F.hash("customer_id"), F.lit(_NUM_CUSTOMER_BUCKETS))


def prune_customer_buckets(totals_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Filter the static-side totals to the buckets that can contain the batch's customers."""
    buckets = batch_df.agg(F.collect_set(_compute_customer_bucket())).first()[0]
    return totals_df.filter(F.col("bucket").isin(buckets)).drop("bucket")


@dataclass(frozen=True)
class RunningTotals:
    """Running sums per key across micro-batches, stored with a fingerprint of their inputs.

    Two tables alternate: each batch reads one and overwrites the other. A replay therefore starts
    from the same totals as the failed attempt, and storage does not grow with the batch count.
    """

    run: StreamRun
    keys: list[str]

    def _table_after(self, batch_number: int) -> Table:
        return self.run.state_table(f"totals_{batch_number % 2}")

    def rest_on(self, spark: SparkSession, fingerprint: str, batch_id: BatchId) -> bool:
        """Return whether the previous batch's totals have the given fingerprint."""
        prev_folder = Folder(spark, self._table_after(batch_id.number - 1).path)
        return prev_folder.read_note("_basis") == fingerprint

    def add(self, df: DataFrame, fingerprint: str, batch_id: BatchId) -> DataFrame:
        """Update and return the sums of all non-key columns. A new fingerprint resets them."""
        spark = df.sparkSession
        table = self._table_after(batch_id.number)
        sums = [
            F.sum(column).alias(column)
            for column in df.columns
            if column not in self.keys
        ]
        if self.rest_on(spark, fingerprint, batch_id):
            df = df.unionByName(self._table_after(batch_id.number - 1).read(spark))
        totals_df = table.replace(df.groupBy(*self.keys).agg(*sums))
        Folder(spark, table.path).write_note("_basis", fingerprint)
        return totals_df
