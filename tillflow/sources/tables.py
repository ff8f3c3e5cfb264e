"""Data lake tables stored as directories of Parquet, ORC or Delta files."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.functions.dates import month_label
from tillflow.session import estimated_bytes
from tillflow.settings import Period
from tillflow.sources.folders import Folder
from tillflow.sources.scratch import scratch_folder

_COMPLETE_MARKER = "_COMPLETE"
# Pseudo stream name under which batch jobs stage their appends.
_APPENDS = "appends"
_SEGMENT_COLUMN = "lake_segment"
_MONTH_COLUMN = "invoice_month"
_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# Partition name that Spark and Hive use for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. `limit(0)` tells the optimizer it is empty, so no tasks run."""
    return spark.createDataFrame([], schema).limit(0)


class BatchId(NamedTuple):
    """Identifier for a stream's micro-batch, stable across replays."""

    stream: str
    number: int


@dataclass(frozen=True)
class Table:
    """A path-based table in any format that Spark can read and write.

    Each append to a non-Delta table becomes one partition directory, so a single rename commits it
    and makes it visible to all readers. With `by_month`, rebuilds and appends also partition sales
    by invoice month. A table that is already partitioned by month keeps that layout.
    """

    path: str
    format: str = "parquet"
    by_month: bool = False

    def exists(self, spark: SparkSession) -> bool:
        """Return whether any data has been written to the table."""
        return not Folder(spark, self.path).is_empty()

    def read(
        self, spark: SparkSession, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the table. Pass a schema to skip schema inference."""
        read_schema = None if self.format == "delta" else schema
        return spark.read.load(self.path, self.format, read_schema).drop(
            _SEGMENT_COLUMN, _MONTH_COLUMN
        )

    def read_period(self, spark: SparkSession, period: Period) -> DataFrame:
        """Read a superset of the period's rows, pruning month partitions if the table has them."""
        df = spark.read.load(self.path, self.format)
        if _MONTH_COLUMN in df.columns:
            month_range = f"{period.start:%Y-%m}", f"{period.end:%Y-%m}"
            df = df.filter(F.col(_MONTH_COLUMN).cast("string").between(*month_range))
        return df.drop(_SEGMENT_COLUMN, _MONTH_COLUMN)

    def read_or_empty(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame if nothing has been written yet."""
        return (
            self.read(spark, schema)
            if self.exists(spark)
            else empty_dataframe(spark, schema)
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table and read it back."""
        df.write.save(self.path, self.format, "overwrite", overwriteSchema=True)
        return self.read(df.sparkSession, df.schema)

    def rebuild(self, df: DataFrame) -> DataFrame:
        """Overwrite the table like `replace`, using a partition layout suited to later appends.

        Spark sorts all rows by the partition column, even if it is constant. To avoid that sort,
        this truncates the table and writes directly to the first partition directory.
        """
        if self.format == "delta":
            return self.replace(df)
        empty_df = df.limit(0).withColumn(_SEGMENT_COLUMN, F.lit("base"))
        empty_df.write.option(_SUCCESS_MARKER_OPTION, False).save(
            self.path, self.format, "overwrite", _SEGMENT_COLUMN
        )
        output_df, partition_columns = _prepare_partitions(df, self.by_month)
        table_dir = Folder(df.sparkSession, self.path)
        base_dir = table_dir / f"{_SEGMENT_COLUMN}=base"
        output_df.write.save(base_dir.path, self.format, "overwrite", partition_columns)
        self._keep_schema(df, base_dir, partition_columns)
        table_dir.mark("_SUCCESS")
        return self.read(df.sparkSession, df.schema)

    def _keep_schema(
        self, df: DataFrame, segment_dir: Folder, partition_columns: list[str]
    ) -> None:
        """Write a schema-only file if needed, since an empty partitioned write creates no files."""
        if segment_dir.is_empty():
            target_dir = (
                segment_dir / f"{_MONTH_COLUMN}={NULL_PARTITION}"
                if partition_columns
                else segment_dir
            )
            empty_dataframe(df.sparkSession, df.schema).write.save(
                target_dir.path, self.format, "append"
            )

    def replace_partitions(self, df: DataFrame, *partition_columns: str) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        writer = df.write.partitionBy(*partition_columns).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.save(self.path, self.format, "overwrite")

    def append(self, df: DataFrame) -> None:
        """Append rows without rewriting existing data."""
        if self.format == "delta":
            df.write.save(self.path, self.format, "append")
        else:
            self.append_once(
                df, BatchId(_APPENDS, self.finish_appends(df.sparkSession))
            )

    def finish_appends(self, spark: SparkSession) -> int:
        """Recover an interrupted `append` or `compact` and return the number of such operations.

        Jobs that use the table's contents to decide what to append must call this first.
        """
        table_dir = Folder(spark, self.path)
        batch_count = len((table_dir / f"_batches/{_APPENDS}").names())
        _commit_staged_files(
            _staging_folder(table_dir, BatchId(_APPENDS, batch_count - 1)), table_dir
        )
        return batch_count

    def append_once(self, df: DataFrame, batch_id: BatchId) -> None:
        """Append a micro-batch idempotently, so a replay after a failure adds no duplicates.

        Delta supports this natively. For other formats, the batch is staged, marked complete and
        then moved into the table. A replay only moves the remaining staged files.
        """
        if self.format == "delta":
            txn_options = {"txnAppId": batch_id.stream, "txnVersion": batch_id.number}
            df.write.save(self.path, self.format, "append", **txn_options)
            return
        self.finish_appends(df.sparkSession)
        self._commit(df, batch_id, replaced=[])

    def compact(self, spark: SparkSession, target_file_bytes: int = 128 << 20) -> None:
        """Compact a non-Delta table into files of about `target_file_bytes`, preserving all rows.

        Old files are archived under `_batches` alongside the streaming commit markers, so streams
        resume normally. The table must not be used during the swap. Rerun to finish an interrupted
        swap.
        """
        if self.format == "delta":
            raise ValueError("a Delta table is compacted with OPTIMIZE")
        batch_id = BatchId(_APPENDS, self.finish_appends(spark))
        if replaced := Folder(spark, self.path).names():
            df = self.read(spark)
            self._commit(
                df.coalesce(estimated_bytes(df) // target_file_bytes + 1),
                batch_id,
                replaced,
            )

    def _commit(self, df: DataFrame, batch_id: BatchId, replaced: list[str]) -> None:
        table_dir = Folder(df.sparkSession, self.path)
        if table_dir.has("_spark_metadata"):
            raise ValueError(
                f"{self.path} belongs to a streaming file sink, whose readers would miss the rows"
            )
        staging_dir = _staging_folder(table_dir, batch_id)
        if not staging_dir.has(_COMPLETE_MARKER):
            segments = table_dir.names(f"{_SEGMENT_COLUMN}=*")
            by_month = (
                (table_dir / segments[0]).names(f"{_MONTH_COLUMN}=*")
                if segments
                else self.by_month
            )
            output_df, partition_columns = _prepare_partitions(
                df, bool(by_month and (replaced or not _is_flat(table_dir)))
            )
            output_df.write.save(
                (staging_dir / "rows").path, self.format, "overwrite", partition_columns
            )
            self._keep_schema(df, staging_dir / "rows", partition_columns)
            staging_dir.write_note(_COMPLETE_MARKER, replaced)
        _commit_staged_files(staging_dir, table_dir)


def _prepare_partitions(df: DataFrame, by_month: bool) -> tuple[DataFrame, list[str]]:
    """Return the DataFrame to write and its partition columns.

    Rebalancing avoids small files and splits skewed months.
    """
    if not by_month:
        return df, []
    return df.withColumn(_MONTH_COLUMN, month_label("invoice_date")).hint(
        "rebalance", _MONTH_COLUMN
    ), [_MONTH_COLUMN]


def _staging_folder(table_dir: Folder, batch_id: BatchId) -> Folder:
    return table_dir / f"_batches/{batch_id.stream}/{batch_id.number}"


def _is_flat(table_dir: Folder) -> bool:
    return not table_dir.is_empty() and table_dir.is_empty(f"{_SEGMENT_COLUMN}=*")


def _commit_staged_files(staging_dir: Folder, table_dir: Folder) -> None:
    """Move a fully staged batch into the table.

    Spark cannot read a mix of top-level files and partition directories, so files are moved
    individually if the table is unpartitioned.
    """
    data_dir = staging_dir / "rows"
    if not staging_dir.has(_COMPLETE_MARKER) or data_dir.is_empty():
        return
    for name in filter(table_dir.has, staging_dir.read_note(_COMPLETE_MARKER)):
        table_dir.move(name, staging_dir / "replaced")
    if _is_flat(table_dir):
        for name in data_dir.names():
            data_dir.move(name, table_dir)
    else:
        staging_dir.move(
            "rows",
            table_dir,
            f"{_SEGMENT_COLUMN}=" + "_".join(staging_dir.path.split("/")[-2:]),
        )


@dataclass(frozen=True)
class VersionedTable:
    """A table with one subdirectory per version, so each version can be derived from the last.

    A job cannot read and overwrite the same directory of plain files, and an interrupted overwrite
    would lose data. A version is visible only once complete, and earlier versions are unchanged.
    """

    path: str
    format: str = "parquet"

    def _newest_first(self, spark: SparkSession) -> Iterator[str]:
        table_dir = Folder(spark, self.path)
        names = reversed(table_dir.names("v??????-*"))
        return (name for name in names if table_dir.has(f"{name}/{_COMPLETE_MARKER}"))

    def _versions(self, spark: SparkSession) -> list[str]:
        return sorted(self._newest_first(spark))

    def _newest(self, spark: SparkSession) -> str | None:
        return next(self._newest_first(spark), None)

    def labels(self, spark: SparkSession) -> list[str]:
        """Return the labels of committed versions, oldest first."""
        return [name.partition("-")[2] for name in self._versions(spark)]

    def read(
        self, spark: SparkSession, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the latest committed version."""
        latest_version = self._newest(spark)
        if not latest_version:
            raise FileNotFoundError(f"{self.path} has no complete version")
        return Table(f"{self.path}/{latest_version}", self.format).read(spark, schema)

    def note(self, spark: SparkSession) -> object:
        """Return the latest version's metadata, if any."""
        latest_version = self._newest(spark)
        return (
            Folder(spark, self.path).read_note(f"{latest_version}/_note")
            if latest_version
            else None
        )

    def noted_folders(self, spark: SparkSession) -> list[tuple[Folder, object]]:
        """Return the directory and metadata of each committed version, oldest first."""
        version_dirs = [
            Folder(spark, self.path) / name for name in self._versions(spark)
        ]
        return [
            (version_dir, version_dir.read_note("_note"))
            for version_dir in version_dirs
        ]

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents atomically, so readers never see a partial write."""
        return self.commit(df, "replaced")

    def commit(self, df: DataFrame, label: str, metadata: object = None) -> DataFrame:
        """Commit `df` and its JSON metadata as the next version, then read it back."""
        version_dir = self.next_folder(df.sparkSession, label)
        written_df = Table(version_dir.path, self.format).replace(df)
        version_dir.write_note("_note", metadata)
        version_dir.mark(_COMPLETE_MARKER)
        return written_df

    def next_folder(self, spark: SparkSession, label: str) -> Folder:
        """Return the directory for the next version with the given label."""
        if not re.fullmatch(r"[\w.-]+", label):
            raise ValueError(
                f"a label takes only letters, digits, '_', '.' and '-', not {label!r}"
            )
        latest_version = self._newest(spark)
        return (
            Folder(spark, self.path)
            / f"v{int(latest_version[1:7]) + 1 if latest_version else 1:06d}-{label}"
        )


def open_table(
    spark: SparkSession, path: str, table_format: str
) -> Table | VersionedTable:
    """Return a `VersionedTable` if `path` has committed versions, otherwise a `Table`."""
    versioned_table = VersionedTable(path, table_format)
    return (
        versioned_table if versioned_table.labels(spark) else Table(path, table_format)
    )


@dataclass(frozen=True)
class Lake:
    """A directory of tables that share a storage format."""

    root: str
    format: str = "parquet"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty temporary lake that is deleted when the application exits."""
        return cls(scratch_folder(spark))

    def path(self, name: str) -> str:
        """Return the path of `name` under the lake root."""
        return f"{self.root}/{name}"

    def table(self, name: str, by_month: bool = False) -> Table:
        """Return the table with the given name."""
        return Table(self.path(name), self.format, by_month)

    def versioned_table(self, name: str) -> VersionedTable:
        """Return the versioned table with the given name."""
        return VersionedTable(self.path(name), self.format)
