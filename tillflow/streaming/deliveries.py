"""Sessionize streaming invoice lines into deliveries and compute their totals.

A delivery is a session of one invoice's messages, closed by an inactivity gap, so late messages
form separate deliveries. Spark's session windows would withhold open sessions and drop out-of-order
messages. Instead, each batch appends the affected deliveries to a changelog and retracts their
previous rows.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.dates import to_microseconds
from tillflow.functions.measures import line_amount
from tillflow.functions.numbers import floor_div
from tillflow.functions.text import all_non_empty
from tillflow.operators.decode import decode_sales
from tillflow.session import cached
from tillflow.sources.tables import BatchId, Table
from tillflow.streaming.run import StreamRun
from tillflow.streaming.state import BatchHistory

_DELIVERY_LOG_SCHEMA = """
    invoice_no string, first_arrival bigint, last_arrival bigint,
    line_count bigint, total_quantity bigint, total_sales decimal(38, 4), retracted boolean
"""
_TIME_BUCKET_MICROS = to_microseconds(timedelta(days=7))


def track_deliveries(
    messages: DataFrame,
    path: str,
    run: StreamRun,
    session_gap: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Maintain a changelog at `path` for `read_deliveries`.

    Inactivity longer than `session_gap` ends a delivery. Entries are versioned by micro-batch
    number, so a new checkpoint requires a new changelog.
    """
    gap_micros = to_microseconds(session_gap)
    changelog = BatchHistory(Table(path), _DELIVERY_LOG_SCHEMA)

    def process_batch(lines: DataFrame, batch_id: BatchId) -> None:
        with cached(_aggregate_by_time_slot(lines, gap_micros)) as partial_deliveries:
            adjacent_deliveries = _find_adjacent_deliveries(
                changelog, partial_deliveries, batch_id, gap_micros
            )
            merged = _merge_partial_deliveries(
                partial_deliveries.unionByName(adjacent_deliveries), gap_micros
            )
            retractions = adjacent_deliveries.withColumn("retracted", F.lit(True))
            changelog.add(
                merged.unionByName(retractions),
                _explode_time_buckets(reach=0),
                batch_id,
            )

    lines = decode_sales(messages, keep=["received_at"]).filter(
        all_non_empty("invoice_no")
    )
    arrival = F.unix_micros("received_at").alias("arrival")
    return run.for_each_batch(
        lines.select("invoice_no", arrival, "quantity", "unit_price"), process_batch
    )


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Return all open and closed deliveries with their timestamps, line counts and totals."""
    changelog = BatchHistory(Table(path), _DELIVERY_LOG_SCHEMA).read(spark)
    is_last_bucket = F.col("stretch") == floor_div(
        F.col("last_arrival"), _TIME_BUCKET_MICROS
    )
    return _get_current_deliveries(changelog.filter(is_last_bucket)).select(
        "invoice_no",
        F.timestamp_micros("first_arrival").alias("first_received"),
        F.timestamp_micros("last_arrival").alias("last_received"),
        "line_count",
        "total_quantity",
        F.col("total_sales").cast("double"),
    )


def _explode_time_buckets(reach: int) -> Column:
    """Emit one row per time bucket within `reach` microseconds of a delivery.

    A delivery is stored in every bucket it spans.
    """
    bounds = F.col("first_arrival") - reach, F.col("last_arrival") + reach
    return F.explode(
        F.sequence(*[floor_div(bound, _TIME_BUCKET_MICROS) for bound in bounds])
    )


def _get_current_deliveries(changelog: DataFrame) -> DataFrame:
    """Return deliveries that have not been retracted by a later batch."""
    join_keys = ["invoice_no", "first_arrival", "last_arrival"]
    retractions = (
        changelog.filter("retracted")
        .groupBy(*join_keys)
        .agg(F.max("batch").alias("retracted_in"))
    )
    deliveries = changelog.filter(~F.col("retracted")).join(
        retractions, join_keys, "left"
    )
    is_current = F.col("retracted_in").isNull() | (
        F.col("retracted_in") <= F.col("batch")
    )
    return deliveries.filter(is_current).drop(
        "retracted", "retracted_in", "stretch", "batch"
    )


def _find_adjacent_deliveries(
    changelog: BatchHistory,
    partial_deliveries: DataFrame,
    batch_id: BatchId,
    gap_micros: int,
) -> DataFrame:
    """Return deliveries from earlier batches that may merge with the partial deliveries."""
    buckets = {
        bucket
        for (bucket,) in partial_deliveries.select(_explode_time_buckets(gap_micros))
        .distinct()
        .collect()
    }
    previous_entries = changelog.read(partial_deliveries.sparkSession, buckets).filter(
        F.col("batch") < batch_id.number
    )
    return _get_current_deliveries(
        previous_entries.join(partial_deliveries, "invoice_no", "left_semi")
    ).distinct()


def _aggregate_by_time_slot(lines: DataFrame, gap_micros: int) -> DataFrame:
    """Pre-aggregate each invoice's lines into time slots of length `gap_micros`.

    Lines in the same slot always share a delivery, so they can be aggregated before sorting.
    """
    return (
        lines.groupBy(
            "invoice_no", floor_div(F.col("arrival"), gap_micros).alias("slot")
        )
        .agg(
            F.min("arrival").alias("first_arrival"),
            F.max("arrival").alias("last_arrival"),
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("total_quantity"),
            F.sum(line_amount()).alias("total_sales"),
        )
        .drop("slot")
    )


def _merge_partial_deliveries(
    partial_deliveries: DataFrame, gap_micros: int
) -> DataFrame:
    """Merge partial deliveries at most `gap_micros` apart and return them as changelog rows."""
    invoice_window = Window.partitionBy("invoice_no").orderBy("first_arrival")
    previous_end = F.max("last_arrival").over(
        invoice_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_deliveries.withColumn(
            "after_pause", F.col("first_arrival") - previous_end > gap_micros
        )
        .withColumn("delivery", F.count_if("after_pause").over(invoice_window))
        .groupBy("invoice_no", "delivery")
        .agg(
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
            *[
                F.sum(name).alias(name)
                for name in ("line_count", "total_quantity", "total_sales")
            ],
            F.lit(False).alias("retracted"),
        )
        .drop("delivery")
    )
