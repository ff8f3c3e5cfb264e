"""Streaming jobs that join sales to reviews.

Both jobs join within each micro-batch, where skewed customer keys can be detected and split.
Spark's native streaming joins would process each customer in a single task.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.dates import to_microseconds
from tillflow.functions.numbers import floor_div
from tillflow.operators.decode import (
    decode_reviews,
    decode_sales,
    rename_to_table_columns,
)
from tillflow.operators.pairs import join_reviews, key_by_customer
from tillflow.operators.skew import fan_out_join
from tillflow.session import fits_broadcast, sized_for_join
from tillflow.sources.scratch import Workspace
from tillflow.sources.tables import BatchId, Table, VersionedTable
from tillflow.streaming.run import StreamRun
from tillflow.streaming.state import BatchHistory

_EVENTS_SCHEMA = """
    msg_offset bigint, arrival bigint, customer_id string, is_sale boolean,
    description string, quantity int, rating float
"""


def enrich_sales(
    messages: DataFrame,
    reviews: Table | VersionedTable,
    output_table: Table,
    run: StreamRun,
    how: str = "inner",
    with_offsets: bool = False,
) -> StreamingQuery:
    """Join each sale to its customer's reviews and append the result, optionally with `msg_offset`.

    Each batch joins against the current review snapshot; `jobs.maintain.backfill_late_reviews`
    adds matches for reviews that arrive later. Invoice timestamps may include seconds.
    """

    def join_batch(sales: DataFrame, batch_id: BatchId) -> None:
        current_reviews = rename_to_table_columns(reviews.read(sales.sparkSession))
        with sized_for_join(
            sales, current_reviews
        ) as sized_sales, Workspace() as workspace:
            output_table.append_once(
                join_reviews(
                    sized_sales,
                    _prefilter_reviews(current_reviews, sized_sales, workspace),
                    how,
                ),
                batch_id,
            )

    metadata_columns = ["msg_offset"] if with_offsets else []
    return run.for_each_batch(
        decode_sales(messages, lenient_dates=True, keep=metadata_columns), join_batch
    )


def _prefilter_reviews(
    reviews: DataFrame, sales: DataFrame, workspace: Workspace
) -> DataFrame:
    """Filter reviews to the batch's customers, unless the table is small enough to broadcast.

    The join reads the reviews up to three times, so a large table is filtered in one scan and
    materialized. No shuffle is needed if the batch's customer keys alone can be broadcast.
    """
    if fits_broadcast(reviews):
        return reviews
    customer_ids = workspace.store(sales.select("customer_id").distinct())
    join_condition = reviews["user_id"].cast("string") == customer_ids["customer_id"]
    return workspace.store(reviews.join(customer_ids, join_condition, "left_semi"))


def join_topics(
    sales_messages: DataFrame,
    review_messages: DataFrame,
    output_table: Table,
    run: StreamRun,
    join_window: timedelta = timedelta(days=30),
) -> StreamingQuery:
    """Append each sale joined to its customer's reviews that arrive within `join_window` after it.

    A match is emitted by the batch that receives its second side, so either topic may lag by any
    amount. Earlier messages are buffered in a state table. Each batch reads only its own and
    adjacent time buckets, and joins only its own customers.
    """
    window_micros = to_microseconds(join_window)
    history = BatchHistory(run.state_table("messages"), _EVENTS_SCHEMA)

    def join_batch(events: DataFrame, batch_id: BatchId) -> None:
        affected_buckets = history.add(
            events, floor_div(F.col("arrival"), window_micros), batch_id
        )
        candidate_buckets = {
            bucket + step for bucket in affected_buckets for step in (-1, 0, 1)
        }
        candidates = history.read(events.sparkSession, candidate_buckets)
        is_new = F.col("batch") == batch_id.number
        is_sale = F.col("is_sale")
        with Workspace() as workspace:
            if batch_id.number > 0:
                customer_ids = workspace.store(
                    candidates.filter(is_new).select("customer_id").distinct()
                )
                candidates = workspace.store(
                    candidates.join(customer_ids, "customer_id", "left_semi")
                )
            matches = _join_reviews_after_sales(
                candidates.filter(is_sale & is_new),
                candidates.filter(~is_sale),
                window_micros,
            )
            if batch_id.number > 0:
                buffered_sales = candidates.filter(is_sale & ~is_new)
                new_reviews = candidates.filter(~is_sale & is_new)
                matches = matches.unionByName(
                    _join_reviews_after_sales(
                        buffered_sales, new_reviews, window_micros
                    )
                )
            output_table.append_once(matches, batch_id)

    return run.for_each_batch(
        _union_customer_events(sales_messages, review_messages), join_batch
    )


def _union_customer_events(
    sales_messages: DataFrame, review_messages: DataFrame
) -> DataFrame:
    """Union both topics into one event stream, with `arrival` in epoch microseconds."""
    metadata_columns = ["msg_offset", "received_at"]
    common_columns = [
        "msg_offset",
        F.unix_micros("received_at").alias("arrival"),
        "customer_id",
    ]
    sales = decode_sales(sales_messages, keep=metadata_columns).select(
        *common_columns, F.lit(True).alias("is_sale"), "description", "quantity"
    )
    reviews = key_by_customer(
        decode_reviews(review_messages, keep=metadata_columns)
    ).select(*common_columns, F.lit(False).alias("is_sale"), "rating")
    return sales.unionByName(reviews, allowMissingColumns=True).dropna(
        subset="customer_id"
    )


def _join_reviews_after_sales(
    sales: DataFrame, reviews: DataFrame, reach: int
) -> DataFrame:
    """Range-join each sale to its customer's reviews that arrive up to `reach` microseconds later.

    Time buckets are `reach` wide, so a review can only match sales in the same or previous bucket.
    """
    time_bucket = F.col("stretch")
    sale_events = sales.select(
        F.col("msg_offset").alias("sale_offset"),
        "customer_id",
        "description",
        "quantity",
        F.col("arrival").alias("sold_at"),
        time_bucket,
    )
    review_events = reviews.select(
        F.col("msg_offset").alias("review_offset"),
        "customer_id",
        "rating",
        F.col("arrival").alias("reviewed_at"),
        F.explode(F.array(time_bucket, time_bucket - 1)).alias("stretch"),
    )
    return (
        fan_out_join(sale_events, review_events, ["customer_id", "stretch"])
        .filter((F.col("reviewed_at") - F.col("sold_at")).between(0, reach))
        .select(
            "sale_offset",
            "review_offset",
            "customer_id",
            "description",
            "quantity",
            "rating",
        )
    )
