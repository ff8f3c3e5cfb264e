"""Scheduled incremental batch loads for the sales, review and joined tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.dates import month_label
from tillflow.operators.decode import decode_reviews, decode_sales
from tillflow.operators.pairs import join_reviews
from tillflow.schemas import REVIEWS, SALES
from tillflow.sources.folders import Folder
from tillflow.sources.scratch import Workspace
from tillflow.sources.tables import BatchId, Lake
from tillflow.sources.topics import Topic, is_within_offsets, get_end_offsets


class Topics(NamedTuple):
    """The two source topics for a lake."""

    sales: Topic
    reviews: Topic


def catch_up(spark: SparkSession, topics: Topics, lake: Lake) -> None:
    """Ingest new messages from both topics into the lake's `sales`, `reviews` and `joined` tables.

    A sale-review pair is appended by the run that ingests the later of the two. Each run
    checkpoints its end offsets first, so after an interruption the next run completes exactly that
    offset range before reading further. This is a no-op if there are no new messages.
    """
    checkpoint_dir = Folder(spark, lake.path("checkpoints/catch-up"))
    run_count = len(checkpoint_dir.names("offsets-*"))
    if run_count and not checkpoint_dir.has(f"done-{run_count - 1}"):
        _ingest_batch(spark, topics, lake, checkpoint_dir, run_count - 1)
    start_offsets = _read_offsets(checkpoint_dir, run_count - 1)
    end_offsets = [
        get_end_offsets(topic.read(spark, start), start)
        for topic, start in zip(topics, start_offsets)
    ]
    if end_offsets != start_offsets:
        checkpoint_dir.write_note(f"offsets-{run_count}", end_offsets)
        _ingest_batch(spark, topics, lake, checkpoint_dir, run_count)


def _read_offsets(checkpoint_dir: Folder, run_id: int) -> list[list[int]]:
    return checkpoint_dir.read_note(f"offsets-{run_id}", [[], []])


def _ingest_batch(
    spark: SparkSession, topics: Topics, lake: Lake, checkpoint_dir: Folder, run_id: int
) -> None:
    """Ingest one batch, writing `joined` first while the other tables hold only earlier runs."""
    batch_id = BatchId("catch-up", run_id)
    offset_ranges = zip(
        _read_offsets(checkpoint_dir, run_id - 1), _read_offsets(checkpoint_dir, run_id)
    )
    sales_messages, review_messages = (
        topic.read(spark, start).filter(is_within_offsets(end))
        for topic, (start, end) in zip(topics, offset_ranges)
    )
    sales_table = lake.table("sales")
    reviews_table = lake.table("reviews")
    with Workspace() as workspace:
        new_sales = workspace.store(decode_sales(sales_messages, lenient_dates=True))
        new_reviews = workspace.store(decode_reviews(review_messages))
        pairs = join_reviews(
            new_sales, reviews_table.read_or_empty(spark, REVIEWS).union(new_reviews)
        )
        late_pairs = join_reviews(sales_table.read_or_empty(spark, SALES), new_reviews)
        lake.table("joined").append_once(pairs.union(late_pairs), batch_id)
        sales_table.append_once(new_sales, batch_id)
        reviews_table.append_once(new_reviews, batch_id)
    checkpoint_dir.mark(f"done-{run_id}")


def monthly_progress(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the sales line count, joined row count and total joined quantity per invoice month."""
    month = month_label("invoice_date").alias("month")
    sales = (
        lake.table("sales")
        .read_or_empty(spark, SALES)
        .select(month, F.lit(1).alias("sale"))
    )
    pairs = lake.table("joined").read_or_empty(spark, SALES).select(month, "quantity")
    return (
        sales.unionByName(pairs, allowMissingColumns=True)
        .groupBy("month")
        .agg(
            F.count("sale").alias("total_sales"),
            F.count_if(F.isnull("sale")).alias("total_pairs"),
            F.coalesce(F.sum("quantity"), F.lit(0)).alias("total_quantity"),
        )
    )
