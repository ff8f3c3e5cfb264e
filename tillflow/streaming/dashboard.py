"""Streaming jobs that keep dashboard tables up to date.

Versioned tables are updated atomically, so readers never see an empty table between batches.
"""

from collections import deque
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.dates import (
    to_microseconds,
    month_number,
    month_start,
    parse_invoice_time,
)
from tillflow.functions.records import evaluate_once
from tillflow.functions.text import all_non_empty
from tillflow.operators import summaries
from tillflow.operators.decode import decode_reviews, decode_sales, parse_sales_messages
from tillflow.operators.pairs import author_totals, customer_totals, weigh
from tillflow.operators.skew import top_per_group
from tillflow.session import cached, sized_for_join
from tillflow.settings import Period, RatingRules
from tillflow.sources.folders import FolderTracker
from tillflow.sources.scratch import Workspace
from tillflow.sources.tables import BatchId, Table, VersionedTable
from tillflow.streaming.run import StreamRun
from tillflow.streaming.state import (
    BatchHistory,
    RunningTotals,
    Source,
    StaticSideCache,
    prune_customer_buckets,
)

TRENDING_SCHEMA = "window_start date, trend_rank int, description string, total_quantity bigint, month date"
_DAILY_TOTALS_SCHEMA = "invoice_date date, description string, units bigint"
_KEPT_STATES = 10


def _make_table_writer(table: Table | VersionedTable) -> Callable[[DataFrame], object]:
    """Return a function that replaces the table's contents.

    A versioned table retains its last few versions for in-flight readers. Older versions written
    by this run are deleted, so storage does not grow with the number of batches.
    """
    if isinstance(table, Table):
        return table.replace
    tracker, version_dirs = FolderTracker(), deque()

    def publish(df: DataFrame) -> None:
        version_dirs.append(table.next_folder(df.sparkSession, "live"))
        with tracker.making(version_dirs[-1]):
            table.commit(df, "live")
        if len(version_dirs) > _KEPT_STATES:
            tracker.remove_among([version_dirs.popleft()])

    return publish


def _make_pair_aggregator(
    run: StreamRun,
    static_cache: StaticSideCache,
    join_totals: Callable[[DataFrame, DataFrame], DataFrame],
    key: str,
) -> Callable[[DataFrame, BatchId], DataFrame]:
    """Return a function that merges a batch's customer totals into running pair totals by `key`.

    Updates are normally incremental. If the static table has changed, the totals from all batches
    are joined again, so the result always reflects its current contents.
    """
    running_totals = RunningTotals(run, [key])

    def update_totals(batch_totals: DataFrame, batch_id: BatchId) -> DataFrame:
        spark = batch_totals.sparkSession
        history = run.state_table("streamed")
        static_version, static_totals = static_cache.current(spark)
        with sized_for_join(batch_totals, static_totals) as stream_totals:
            history.append_once(stream_totals, batch_id)
            if batch_id.number and not running_totals.rest_on(
                spark, static_version, batch_id
            ):
                group_keys = [
                    name for name, dtype in stream_totals.dtypes if dtype == "string"
                ]
                sums = [
                    F.sum(name).alias(name)
                    for name in stream_totals.drop(*group_keys).columns
                ]
                stream_totals = (
                    history.read(spark, stream_totals.schema)
                    .groupBy(*group_keys)
                    .agg(*sums)
                )
            return running_totals.add(
                join_totals(
                    stream_totals, prune_customer_buckets(static_totals, stream_totals)
                ),
                static_version,
                batch_id,
            )

    return update_totals


def track_quantity_by_country(
    messages: DataFrame,
    reviews: Source,
    summary_table: Table | VersionedTable,
    run: StreamRun,
    period: Period = Period(),
) -> StreamingQuery:
    """Maintain a per-country summary of streaming sales joined to the current reviews."""
    author_cache = StaticSideCache(reviews, author_totals, run.state_table("authors"))
    update_totals = _make_pair_aggregator(run, author_cache, weigh, "country")
    publish = _make_table_writer(summary_table)

    def process_batch(sales: DataFrame, batch_id: BatchId) -> None:
        running_totals = update_totals(customer_totals(sales, "country"), batch_id)
        publish(summaries.quantity_by_country(running_totals))

    sales = decode_sales(messages, lenient_dates=True).filter(period.contains())
    return run.for_each_batch(
        sales.select("customer_id", "country", "quantity"), process_batch
    )


def track_rating_alerts(
    messages: DataFrame,
    sales: Source,
    alerts: Table | VersionedTable,
    run: StreamRun,
    period: Period = Period(),
    rules: RatingRules = RatingRules(),
) -> StreamingQuery:
    """Maintain low-rating product alerts from a review stream. Alerts clear as ratings recover."""

    def aggregate_purchases(df: DataFrame) -> DataFrame:
        return customer_totals(df.filter(period.contains()), "description")

    purchase_cache = StaticSideCache(
        sales, aggregate_purchases, run.state_table("purchases")
    )
    update_totals = _make_pair_aggregator(
        run,
        purchase_cache,
        lambda authors, purchases: weigh(purchases, authors),
        "description",
    )
    publish = _make_table_writer(alerts)

    def process_batch(reviews: DataFrame, batch_id: BatchId) -> None:
        publish(
            summaries.low_rating_alerts(
                update_totals(author_totals(reviews), batch_id), rules
            )
        )

    return run.for_each_batch(
        decode_reviews(messages).select("user_id", "rating"), process_batch
    )


def track_topic_health(
    messages: DataFrame,
    health_table: Table | VersionedTable,
    run: StreamRun,
    late_threshold: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Count total, malformed, undated and late sales messages per arrival hour.

    State is one row per hour, regardless of message volume.
    """
    parsed_messages = parse_sales_messages(messages).withColumn(
        "sold_at", evaluate_once(parse_invoice_time(F.col("record.InvoiceDate")))
    )
    is_parsed = F.col("record").isNotNull()
    delay_micros = F.unix_micros("received_at") - F.unix_micros("sold_at")
    metrics = {
        "message_count": F.count("*"),
        "unreadable_count": F.count_if(~is_parsed),
        "undated_count": F.count_if(is_parsed & F.col("sold_at").isNull()),
        "late_count": F.count_if(delay_micros > to_microseconds(late_threshold)),
    }
    hourly_counts = (
        parsed_messages.groupBy(F.window("received_at", "1 hour"))
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .select(F.col("window.start").alias("hour_start"), *metrics)
    )
    publish = _make_table_writer(health_table)
    return run.for_each_batch(hourly_counts, lambda df, _: publish(df), mode="complete")


def track_trending_products(
    messages: DataFrame,
    trending_table: Table,
    run: StreamRun,
    days: int = 7,
    limit: int = 10,
) -> StreamingQuery:
    """Maintain the best-selling products for each sliding window over invoice dates.

    The table is partitioned by the `month` of the window start. Each batch stores its daily
    totals and re-ranks only the affected windows, regardless of their age.
    """
    invoice_date = F.col("invoice_date")
    history = BatchHistory(run.state_table("daily_totals"), _DAILY_TOTALS_SCHEMA)
    window_starts = F.sequence(F.date_sub(invoice_date, days - 1), invoice_date)

    def process_batch(sales: DataFrame, batch_id: BatchId) -> None:
        spark = sales.sparkSession
        window_start = F.explode(window_starts).alias("window_start")
        daily_totals = sales.groupBy(invoice_date, "description").agg(
            F.sum("quantity").alias("units")
        )
        # Write each day to every month partition in which one of its windows starts.
        months = F.explode(F.array_distinct(F.transform(window_starts, month_number)))
        with cached(daily_totals), Workspace() as workspace:
            affected_months = history.add(daily_totals, months, batch_id)
            # Safe to broadcast: at most one row per calendar day.
            affected_windows = F.broadcast(daily_totals.select(window_start).distinct())
            window_dates = F.sequence(
                "window_start", F.date_add("window_start", days - 1)
            )
            required_dates = affected_windows.select(
                F.explode(window_dates).alias("invoice_date")
            )
            windowed_sales = (
                history.read(spark, affected_months)
                .join(F.broadcast(required_dates), "invoice_date", "semi")
                .groupBy("stretch", invoice_date, "description")
                .agg(F.sum("units").alias("units"))
                .select("*", window_start)
                .filter(month_number("window_start") == F.col("stretch"))
                .join(affected_windows, "window_start", "semi")
            )
            rankings = _rank_top_products(windowed_sales, limit)
            if trending_table.exists(spark):
                existing_rankings = trending_table.read(spark, TRENDING_SCHEMA).filter(
                    month_number("month").isin(affected_months)
                )
                rankings = workspace.store(
                    rankings.union(
                        existing_rankings.join(affected_windows, "window_start", "anti")
                    )
                )
            trending_table.replace_partitions(rankings.repartition("month"), "month")

    sales = decode_sales(messages).filter(
        invoice_date.isNotNull() & all_non_empty("description")
    )
    return run.for_each_batch(
        sales.select(invoice_date, "description", "quantity"), process_batch
    )


def _rank_top_products(windowed_sales: DataFrame, limit: int) -> DataFrame:
    total_quantity = F.sum("units").alias("total_quantity")
    totals = windowed_sales.groupBy("window_start", "description").agg(total_quantity)
    sort_order = [F.desc("total_quantity"), "description"]
    top_products = top_per_group(
        totals, ["window_start"], sort_order, limit, "trend_rank"
    )
    month = month_start("window_start").alias("month")
    return top_products.select(
        "window_start", "trend_rank", "description", "total_quantity", month
    )
