"""Incremental updates to stored tables from batches of messages."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import increments
from tillflow.operators.decode import decode_reviews, decode_sales
from tillflow.operators.pairs import CountedPairs
from tillflow.operators.summaries import quantity_by_date
from tillflow.schemas import REVIEWS
from tillflow.settings import Period
from tillflow.sources.folders import Folder
from tillflow.sources.scratch import materialize
from tillflow.sources.tables import Table, VersionedTable, empty_dataframe
from tillflow.sources.topics import Topic, read_new_messages

_REBUILT = "rebuilt"
_UPSERTED = "upserted"


@contextmanager
def unread_messages(
    spark: SparkSession, topic: Topic, checkpoint: str
) -> Iterator[DataFrame]:
    """Yield messages after the last checkpoint, and commit their offsets if the block succeeds.

    If the block fails, the messages are redelivered (at-least-once), so use with idempotent jobs.
    """
    checkpoint_dir = Folder(spark, checkpoint)
    run_count = len(checkpoint_dir.names("offsets-*"))
    messages, end_offsets = read_new_messages(
        spark, topic, checkpoint_dir.read_note(f"offsets-{run_count - 1}", [])
    )
    yield messages
    checkpoint_dir.write_note(f"offsets-{run_count}", end_offsets)


def append_missing_invoices(lines: DataFrame, sales_table: Table) -> None:
    """Append lines from a stored table, skipping invoices already in the sales table."""
    sales_table.finish_appends(lines.sparkSession)
    existing_df = sales_table.read_or_empty(lines.sparkSession, lines.schema)
    sales_table.append(increments.new_invoice_lines(lines, existing_df))


def append_new_invoices(messages: DataFrame, sales_table: Table) -> None:
    """Decode and append sales messages, skipping invoices already in the sales table."""
    append_missing_invoices(materialize(decode_sales(messages)), sales_table)


def upsert_reviews(
    messages: DataFrame,
    reviews_table: VersionedTable,
    initial_df: DataFrame | None = None,
) -> DataFrame:
    """Upsert messages into the review table and return all reviews with an `outcome` column.

    A table with no versions is seeded from `initial_df`. The first upsert deduplicates the table,
    so later upserts copy reviews with no matching message without a shuffle.
    """
    spark = messages.sparkSession
    merge_keys = increments.REVIEW_KEY
    labels = reviews_table.labels(spark)
    existing_df = (
        reviews_table.read(spark) if labels or initial_df is None else initial_df
    )
    incoming_df = decode_reviews(messages, keep=["msg_offset"])
    unchanged_df = empty_dataframe(spark, REVIEWS)
    if labels[-1:] == [_UPSERTED]:
        incoming_df = materialize(incoming_df)
        incoming_keys_df = incoming_df.select(*merge_keys).distinct()
        unchanged_df = existing_df.join(incoming_keys_df, merge_keys, "left_anti")
        existing_df = existing_df.join(incoming_keys_df, merge_keys, "left_semi")
    merged_df = materialize(increments.latest_reviews(existing_df, incoming_df))
    merged_df = merged_df.unionByName(unchanged_df.withColumn("outcome", F.lit("kept")))
    reviews_table.commit(merged_df.drop("outcome"), _UPSERTED)
    return merged_df


def backfill_late_reviews(
    messages: DataFrame, sales: DataFrame, reviews: DataFrame, joined_table: Table
) -> None:
    """Backfill the joined table with reviews that were not in `reviews` when the sales were joined.

    Only missing sale-review pairs are appended, so a rerun adds nothing except for sales joined
    in the meantime. Run this before upserting the same messages into `reviews`, after which they
    can no longer be identified as late.
    """
    spark = messages.sparkSession
    joined_table.finish_appends(spark)
    incoming_df = decode_reviews(messages, keep=["msg_offset"])
    late_reviews = materialize(increments.new_reviews(incoming_df, reviews))
    existing_pairs = joined_table.read_or_empty(
        spark, f"{sales.schema.toDDL()}, {REVIEWS.toDDL()}"
    )
    joined_table.append(increments.missing_pairs(sales, late_reviews, existing_pairs))


def _compute_daily_totals(
    sales: DataFrame, reviews: DataFrame, period: Period
) -> DataFrame:
    weighted_df = CountedPairs(sales.filter(period.contains()), reviews).weighted(
        "invoice_date"
    )
    return quantity_by_date(weighted_df)


def rebuild_daily_summary(
    sales: DataFrame,
    reviews: DataFrame,
    summary_table: VersionedTable,
    period: Period = Period(),
    keep_offsets: bool = False,
) -> DataFrame:
    """Rebuild the daily summary from the full history as a baseline for incremental merges.

    Earlier merges are discarded. If `sales` already includes the messages merged from the topic,
    set `keep_offsets` so that `merge_new_sales` resumes after them.
    """
    offsets = summary_table.note(sales.sparkSession) if keep_offsets else None
    return summary_table.commit(
        _compute_daily_totals(sales, reviews, period), _REBUILT, offsets
    )


def _add_batch_totals(
    messages: DataFrame,
    reviews: DataFrame,
    summary_table: VersionedTable,
    period: Period,
) -> DataFrame:
    batch_totals = _compute_daily_totals(
        decode_sales(messages, lenient_dates=True), reviews, period
    )
    return increments.merge_daily_totals(
        summary_table.read(messages.sparkSession), batch_totals
    )


def merge_daily_summary(
    messages: DataFrame,
    reviews: DataFrame,
    summary_table: VersionedTable,
    batch_id: str,
    period: Period = Period(),
) -> DataFrame:
    """Merge a batch of sales into the stored daily summary and return the summary.

    The batch ID is committed atomically with the new totals, so a replayed batch counts only once.
    """
    spark = messages.sparkSession
    label = f"batch-{batch_id}"
    if label in takewhile(_REBUILT.__ne__, reversed(summary_table.labels(spark))):
        return summary_table.read(spark)
    merged_df = _add_batch_totals(messages, reviews, summary_table, period)
    return summary_table.commit(merged_df, label, summary_table.note(spark))


def merge_new_sales(
    topic: Topic,
    reviews: DataFrame,
    summary_table: VersionedTable,
    period: Period = Period(),
) -> DataFrame:
    """Merge the topic's unprocessed sales into the stored daily summary and return the summary.

    Offsets are committed atomically with the new totals, so no message is counted twice.
    """
    spark = reviews.sparkSession
    committed_offsets = summary_table.note(spark) or []
    messages, end_offsets = read_new_messages(spark, topic, committed_offsets)
    if end_offsets == committed_offsets:
        return summary_table.read(spark)
    return summary_table.commit(
        _add_batch_totals(messages, reviews, summary_table, period),
        "merged",
        end_offsets,
    )
