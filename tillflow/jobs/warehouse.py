"""Reporting and compaction jobs for the warehouse sales table."""

import uuid
from functools import reduce
from itertools import batched
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.measures import LINE_AMOUNT_SQL, zero_if_null
from tillflow.session import default_setting, forced_settings
from tillflow.sources.folders import Folder
from tillflow.sources.warehouse import WarehouseTable

# Each month adds a separate scan, so this limits the query plan size per write.
_MONTHS_PER_WRITE = 120

_MONTHLY_TOTALS_SQL = f"""
    SELECT month,
           count(*) AS line_count,
           count(DISTINCT invoice_no) AS invoice_count,
           coalesce(sum(quantity), 0) AS total_quantity,
           CAST(sum({LINE_AMOUNT_SQL}) AS DOUBLE) AS total_sales
    FROM IDENTIFIER(:name)
    GROUP BY month
"""


def monthly_totals(spark: SparkSession, table: WarehouseTable) -> DataFrame:
    """Return the line count, invoice count, total quantity and total sales per month."""
    return spark.sql(_MONTHLY_TOTALS_SQL, {"name": table.name})


def monthly_partition_stats(spark: SparkSession, table: WarehouseTable) -> DataFrame:
    """Return the line count, total quantity, file count and size in bytes per month partition."""
    file_stats_df = (
        table.read(spark)
        .groupBy("month", "_metadata.file_path", "_metadata.file_size")
        .agg(F.count("*").alias("lines"), F.sum("quantity").alias("units"))
    )
    return file_stats_df.groupBy("month").agg(
        F.sum("lines").alias("line_count"),
        zero_if_null(F.sum("units")).alias("total_quantity"),
        F.count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
    )


def compact(
    spark: SparkSession, table: WarehouseTable, folder: str, file_bytes: int = 128 << 20
) -> DataFrame:
    """Compact fragmented partitions into files of about `file_bytes`; return stats for all months.

    Compacted files are written to a new subfolder of `folder`, then partition locations are updated
    in the catalog one at a time. If the job is interrupted, every partition still points to a
    complete set of old or new files. Old files are retained for in-flight queries. Concurrent
    writes to the table are not safe.
    """
    stats = (
        monthly_partition_stats(spark, table)
        .select("month", "files", "bytes")
        .collect()
    )
    targets = {row.month: ceil(row.bytes / file_bytes) for row in stats}
    to_compact = {
        row.month: targets[row.month] for row in stats if targets[row.month] < row.files
    }
    for file_counts in map(dict, batched(to_compact.items(), _MONTHS_PER_WRITE)):
        output_path = (Folder(spark, folder) / uuid.uuid4().hex).path
        compacted_df = _one_task_per_file(table.read(spark), file_counts)
        # Each task writes a single month. Allowing a second writer lets Spark skip the sort.
        with (
            default_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "2"),
            forced_settings(spark, _build_file_split_conf(file_bytes)),
        ):
            compacted_df.write.save(output_path, table.format, partitionBy="month")
        for month in file_counts:
            table.relocate_month(spark, month, output_path)
    return monthly_partition_stats(spark, table).select(
        "month",
        "line_count",
        "total_quantity",
        _lookup_by_month({row.month: row.files for row in stats}).alias("files_before"),
        F.col("files").alias("files_after"),
    )


def _lookup_by_month(counts: dict[str | None, int]) -> Column:
    """Look up each row's month in `counts`, returning null if it is missing."""
    months = F.lit([month or "" for month in counts]).cast("array<string>")
    lookup = F.map_from_arrays(
        months, F.lit(list(counts.values())).cast("array<bigint>")
    )
    return lookup[F.coalesce("month", F.lit(""))]


def _build_file_split_conf(file_bytes: int) -> dict[str, str]:
    """Return the Spark config that packs each month's files into input splits of `file_bytes`."""
    return {
        "spark.sql.files.maxPartitionBytes": str(file_bytes),
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.openCostInBytes": "0",
        # Otherwise a union of single-partition DataFrames would run as a single task.
        "spark.sql.unionOutputPartitioning": "false",
    }


def _one_task_per_file(rows: DataFrame, files: dict[str | None, int]) -> DataFrame:
    """Select the given months and coalesce each to its target file count, avoiding a shuffle."""
    month_dfs = [
        rows.filter(_is_in_month(month)).coalesce(count)
        for month, count in files.items()
    ]
    return reduce(DataFrame.union, month_dfs)


def _is_in_month(month: str | None) -> Column:
    return F.col("month").isNull() if month is None else F.col("month") == month
