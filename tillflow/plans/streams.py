"""Streaming jobs that run until all available messages in the dataset's topics are consumed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.jobs import load
from tillflow.models.sentiment import train_sentiment
from tillflow.operators.decode import decode_sales
from tillflow.schemas import REVIEWS, SALES
from tillflow.sources.dataset import Dataset
from tillflow.sources.scratch import scratch_folder
from tillflow.sources.tables import Lake, Table, VersionedTable
from tillflow.streaming import dashboard, deliveries, ingest, joins, retention
from tillflow.streaming.run import StreamRun


def _create_output_and_run(spark: SparkSession) -> tuple[Table, StreamRun]:
    lake = Lake.scratch(spark)
    return lake.table("output"), StreamRun(lake.path("checkpoint"))


def _create_dashboard_and_run(spark: SparkSession) -> tuple[VersionedTable, StreamRun]:
    table, run = _create_output_and_run(spark)
    return VersionedTable(table.path), run


def _read_sales_stream(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).sales_messages(streaming=True)


def _read_review_stream(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).review_messages(streaming=True)


def stream_ingest_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the sales topic into a typed table."""
    table, run = _create_output_and_run(spark)
    ingest.ingest_sales(
        _read_sales_stream(spark, folder), table, run
    ).awaitTermination()
    return table.read(spark, SALES)


def stream_ingest_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the review topic into a typed table."""
    table, run = _create_output_and_run(spark)
    ingest.ingest_reviews(
        _read_review_stream(spark, folder), table, run
    ).awaitTermination()
    return table.read(spark, REVIEWS)


def stream_score_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a sentiment model on reviews through 2011, then score the review topic."""
    (table, run), model_path = _create_output_and_run(spark), scratch_folder(spark)
    train_sentiment(Dataset(spark, folder).reviews(), date(2012, 1, 1), model_path)
    ingest.score_reviews(
        _read_review_stream(spark, folder), model_path, table, run
    ).awaitTermination()
    return table.read(spark).select(
        "msg_offset", "parent_asin", "is_positive", "positive_score"
    )


def stream_dedupe_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the sales topic into a typed table, dropping duplicate messages."""
    table, run = _create_output_and_run(spark)
    ingest.ingest_distinct_sales(
        _read_sales_stream(spark, folder), table, run
    ).awaitTermination()
    return table.read(spark, SALES)


def stream_land_raw_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Stream both topics undecoded into a raw table and return the payloads as text."""
    table, run = _create_output_and_run(spark)
    topics = {
        "sales": _read_sales_stream(spark, folder),
        "reviews": _read_review_stream(spark, folder),
    }
    ingest.land_raw_messages(topics, table, run).awaitTermination()
    payload_text = F.make_valid_utf8(F.col("payload").cast("string")).alias(
        "payload_text"
    )
    raw_df = ingest.read_raw_messages(spark, table)
    return raw_df.select("topic", "msg_offset", "received_date", payload_text)


def curate_raw_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the sales topic into a raw table, then decode and curate it in batch."""
    (table, run), lake = _create_output_and_run(spark), Lake.scratch(spark)
    ingest.land_raw_messages(
        {"sales": _read_sales_stream(spark, folder)}, table, run
    ).awaitTermination()
    sales_df = decode_sales(ingest.read_raw_messages(spark, table), lenient_dates=True)
    return load.curate_sales(
        sales_df, lake.table("curated"), lake.table("quarantine")
    ).accepted


def stream_enrich_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each sale with its customer's reviews using a stream-static join."""
    table, run = _create_output_and_run(spark)
    review_table = Dataset(spark, folder).review_table
    joins.enrich_sales(
        _read_sales_stream(spark, folder), review_table, table, run
    ).awaitTermination()
    return table.read(spark)


def stream_join_sales_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Join the two streams, matching each sale to its customer's reviews in the next 30 days."""
    table, run = _create_output_and_run(spark)
    sales_stream = _read_sales_stream(spark, folder)
    review_stream = _read_review_stream(spark, folder)
    joins.join_topics(sales_stream, review_stream, table, run).awaitTermination()
    return table.read(spark)


def stream_quantity_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the total quantity per country from the sales topic."""
    table, run = _create_dashboard_and_run(spark)
    sales_stream = _read_sales_stream(spark, folder)
    review_table = Dataset(spark, folder).review_table
    dashboard.track_quantity_by_country(
        sales_stream, review_table, table, run
    ).awaitTermination()
    return table.read(spark)


def stream_rating_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Raise and clear product rating alerts from the review topic."""
    table, run = _create_dashboard_and_run(spark)
    review_stream = _read_review_stream(spark, folder)
    sales_table = Dataset(spark, folder).sales_table
    dashboard.track_rating_alerts(
        review_stream, sales_table, table, run
    ).awaitTermination()
    return table.read(spark)


def stream_topic_health(spark: SparkSession, folder: str) -> DataFrame:
    """Track hourly message volume and data quality metrics for the sales topic."""
    table, run = _create_dashboard_and_run(spark)
    dashboard.track_topic_health(
        _read_sales_stream(spark, folder), table, run
    ).awaitTermination()
    return table.read(spark)


def stream_trending_products(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the top ten products per seven-day sliding window from the sales topic."""
    table, run = _create_output_and_run(spark)
    dashboard.track_trending_products(
        _read_sales_stream(spark, folder), table, run
    ).awaitTermination()
    return table.read_or_empty(spark, dashboard.TRENDING_SCHEMA).drop("month")


def stream_invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the sales topic into invoice totals, totaling late-arriving lines separately."""
    table, run = _create_output_and_run(spark)
    deliveries.track_deliveries(
        _read_sales_stream(spark, folder), table.path, run
    ).awaitTermination()
    return deliveries.read_deliveries(spark, table.path)


def expire_stream_history(spark: SparkSession, folder: str) -> DataFrame:
    """Retain three days of sales, roll up older days and store late messages separately."""
    (late_table, run), lake = _create_output_and_run(spark), Lake.scratch(spark)
    history = retention.SalesHistory(
        lake.path("recent"), lake.versioned_table("totals"), late_table
    )
    retention.retain_recent_sales(
        _read_sales_stream(spark, folder), history, run
    ).awaitTermination()
    return history.summary(spark)
