"""End-to-end pipeline from exported files to the dashboard tables."""

from pyspark.sql import DataFrame

from tillflow.jobs.publish import publish_reviews, publish_sales
from tillflow.jobs.summarize import join_and_refresh
from tillflow.schemas import REVIEWS, SALES
from tillflow.session import run_concurrently
from tillflow.settings import Period, RatingRules
from tillflow.sources.tables import Lake
from tillflow.sources.topics import FolderTopic
from tillflow.streaming.ingest import ingest_reviews, ingest_sales
from tillflow.streaming.run import StreamRun


def files_to_dashboard(
    sales_lines: DataFrame,
    review_lines: DataFrame,
    lake: Lake,
    period: Period = Period(),
    rules: RatingRules = RatingRules(),
) -> dict[str, DataFrame]:
    """Publish the files, ingest both topics, join the tables and return the five summaries.

    Previously published files are skipped, streams resume from their checkpoints, and downstream
    tables are overwritten. A rerun therefore completes an interrupted run or ingests new files.
    """
    sales, reviews = run_concurrently(
        sales_lines.sparkSession,
        lambda: _ingest_sales(sales_lines, lake),
        lambda: _ingest_reviews(review_lines, lake),
    )
    return join_and_refresh(sales, reviews, lake, period, rules)


def _ingest_sales(lines: DataFrame, lake: Lake) -> DataFrame:
    topic = FolderTopic(lake.path("topics/sales"))
    table = lake.table("sales")
    publish_sales(topic.without_sent_files(lines), topic)
    run = StreamRun(lake.path("checkpoints/sales"))
    messages = topic.stream(lines.sparkSession)
    ingest_sales(messages, table, run, lenient_dates=True).awaitTermination()
    return table.read(lines.sparkSession, SALES)


def _ingest_reviews(lines: DataFrame, lake: Lake) -> DataFrame:
    topic = FolderTopic(lake.path("topics/reviews"))
    table = lake.table("reviews")
    publish_reviews(topic.without_sent_files(lines), topic)
    run = StreamRun(lake.path("checkpoints/reviews"))
    ingest_reviews(topic.stream(lines.sparkSession), table, run).awaitTermination()
    return table.read(lines.sparkSession, REVIEWS)
