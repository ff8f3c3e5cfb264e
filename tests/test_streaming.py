"""Streaming results are consistent across micro-batch boundaries, restarts and replays."""

import os
import time
from datetime import datetime, timedelta
from pathlib import Path
from random import Random
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import building as build
from tests.comparing import assert_matches_sql, assert_rows_equal
from tillflow.operators.audits import pairs_per_message
from tillflow.operators.pairs import join_reviews
from tillflow.plans import streams_sql
from tillflow.schemas import MESSAGES, SALES
from tillflow.sources.dataset import Dataset
from tillflow.sources.tables import BatchId, VersionedTable
from tillflow.sources.topics import FolderTopic
from tillflow.streaming import dashboard, deliveries, ingest, joins, retention
from tillflow.streaming.run import StreamRun
from tillflow.streaming.state import BatchHistory


class FileTopicProducer:
    """Writes test messages to a file-based topic, one file at a time."""

    def __init__(self, spark, folder: Path):
        folder.mkdir()
        self.spark, self.folder = spark, folder

    def add(self, *messages: dict) -> None:
        name = f"{len(list(self.folder.iterdir()))}.parquet"
        # Write to a hidden file, then rename it, so a running query never reads a partial file.
        pq.write_table(
            build.make_arrow_table(messages, MESSAGES), self.folder / f"_{name}"
        )
        (self.folder / f"_{name}").rename(self.folder / name)

    def stream(self):
        return FolderTopic(str(self.folder)).stream(self.spark, batch_size=1)


class FailBeforeCommit(StreamRun):
    """Fails after a micro-batch is processed but before Spark commits it to the checkpoint."""

    def for_each_batch(self, stream_df, process_batch, mode="append"):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("power cut")

        return super().for_each_batch(stream_df, process_then_fail, mode)


@pytest.fixture
def sales_topic(spark, tmp_path):
    return FileTopicProducer(spark, tmp_path / "sales")


@pytest.fixture
def review_topic(spark, tmp_path):
    return FileTopicProducer(spark, tmp_path / "reviews")


@pytest.fixture
def output(lake):
    return lake.table("output")


@pytest.fixture
def run(lake):
    return StreamRun(lake.path("checkpoint"))


@pytest.fixture
def run_in_pieces(odd_shop, sales_topic, review_topic, run):
    """Publish the `odd_shop` messages in three shuffled chunks, running the job after each."""

    def publish_and_run(start_query, fail=False):
        sources = {sales_topic: "invoice_messages", review_topic: "review_messages"}
        for chunk_index in range(3):
            for topic, name in sources.items():
                messages = pq.read_table(f"{odd_shop}/{name}.parquet").to_pylist()
                Random(0).shuffle(messages)
                topic.add(*messages[chunk_index::3])
            if fail and chunk_index == 1:
                with pytest.raises(StreamingQueryException, match="power cut"):
                    start_query(FailBeforeCommit(run.checkpoint)).awaitTermination()
            else:
                start_query(run).awaitTermination()
        start_query(run).awaitTermination()

    return publish_and_run


@pytest.mark.parametrize(
    "job, expected",
    [
        (ingest.ingest_sales, streams_sql.INGESTED_SALES),
        (ingest.ingest_distinct_sales, streams_sql.DISTINCT_SALES),
    ],
    ids=["all", "distinct"],
)
def test_ingest_sales(
    spark, odd_shop, run_in_pieces, sales_topic, output, job, expected
):
    run_in_pieces(lambda run: job(sales_topic.stream(), output, run))
    assert_matches_sql(output.read(spark), expected, odd_shop)


def test_ingest_reviews(spark, odd_shop, run_in_pieces, review_topic, output):
    run_in_pieces(lambda run: ingest.ingest_reviews(review_topic.stream(), output, run))
    assert_matches_sql(output.read(spark), streams_sql.INGESTED_REVIEWS, odd_shop)


def test_enrich_sales(spark, odd_shop, run_in_pieces, sales_topic, output):
    reviews = Dataset(spark, odd_shop).review_table
    run_in_pieces(
        lambda run: joins.enrich_sales(sales_topic.stream(), reviews, output, run),
        fail=True,
    )
    assert_matches_sql(output.read(spark), streams_sql.ENRICHED_SALES, odd_shop)


def test_large_review_table_is_filtered_to_batch_customers_before_join(
    spark, lake, without_broadcasts, sales_topic, output, run
):
    reviews = lake.table("reviews")
    reviews.replace(
        build.reviews(spark, *[build.review(user_id=str(n // 2)) for n in range(100)])
    )
    payloads = [
        build.make_sale_payload(CustomerID=customer)
        for customer in ("7", "unknown", None)
    ]
    sales_topic.add(
        *[
            build.make_message(offset, payload)
            for offset, payload in enumerate(payloads)
        ]
    )
    review_counts = []

    def join_spy(sales_df, reviews_df, how):
        review_counts.append(reviews_df.count())
        return join_reviews(sales_df, reviews_df, how)

    with patch.object(joins, "join_reviews", join_spy):
        joins.enrich_sales(
            sales_topic.stream(), reviews, output, run, "left"
        ).awaitTermination()
    assert review_counts == [2]
    joined_df = output.read(spark).select("customer_id", "user_id")
    assert_rows_equal(
        joined_df, [("7", "7"), ("7", "7"), ("unknown", None), (None, None)]
    )


def test_join_topics(spark, odd_shop, run_in_pieces, sales_topic, review_topic, output):
    def start_query(run):
        return joins.join_topics(
            sales_topic.stream(), review_topic.stream(), output, run
        )

    run_in_pieces(start_query, fail=True)
    assert_matches_sql(output.read(spark), streams_sql.JOINED_TOPICS, odd_shop)


def test_track_quantity_by_country(spark, odd_shop, run_in_pieces, sales_topic, output):
    def start_query(run):
        reviews_df = Dataset(spark, odd_shop).reviews()
        return dashboard.track_quantity_by_country(
            sales_topic.stream(), reviews_df, output, run
        )

    run_in_pieces(start_query, fail=True)
    assert_matches_sql(output.read(spark), streams_sql.QUANTITY_BY_COUNTRY, odd_shop)


def test_track_rating_alerts(spark, odd_shop, run_in_pieces, review_topic, output):
    def start_query(run):
        sales_df = Dataset(spark, odd_shop).sales()
        return dashboard.track_rating_alerts(
            review_topic.stream(), sales_df, output, run
        )

    run_in_pieces(start_query, fail=True)
    assert_matches_sql(output.read(spark), streams_sql.OPEN_ALERTS, odd_shop)


def test_track_topic_health(spark, odd_shop, run_in_pieces, sales_topic, output):
    def start_query(run):
        return dashboard.track_topic_health(sales_topic.stream(), output, run)

    run_in_pieces(start_query, fail=True)
    assert_matches_sql(output.read(spark), streams_sql.TOPIC_HEALTH, odd_shop)


def test_versioned_sink_retains_latest_and_previous_run_snapshots(
    spark, sales_topic, tmp_path
):
    health = VersionedTable(str(tmp_path / "health"))
    run = StreamRun(str(tmp_path / "progress"))
    for batch_count in (1, 4):
        for _ in range(batch_count):
            sales_topic.add(
                {"msg_offset": 0, "received_at": datetime(2011, 3, 7), "payload": b""}
            )
        with patch.object(dashboard, "_KEPT_STATES", 2):
            dashboard.track_topic_health(
                sales_topic.stream(), health, run
            ).awaitTermination()
    snapshots = [
        spark.read.parquet(folder.path) for folder, _ in health.noted_folders(spark)
    ]
    assert [snapshot.first().message_count for snapshot in snapshots] == [1, 4, 5]
    assert health.read(spark).first().message_count == 5


def test_track_trending_products(spark, odd_shop, run_in_pieces, sales_topic, output):
    def start_query(run):
        return dashboard.track_trending_products(sales_topic.stream(), output, run)

    run_in_pieces(start_query, fail=True)
    assert_matches_sql(
        output.read(spark).drop("month"), streams_sql.TRENDING_PRODUCTS, odd_shop
    )


def test_track_deliveries(spark, odd_shop, run_in_pieces, sales_topic, output):
    def start_query(run):
        return deliveries.track_deliveries(sales_topic.stream(), output.path, run)

    run_in_pieces(start_query, fail=True)
    actual_df = deliveries.read_deliveries(spark, output.path)
    assert_matches_sql(actual_df, streams_sql.INVOICE_DELIVERIES, odd_shop)


def test_late_invoice_line_merges_two_delivery_sessions(
    spark, sales_topic, output, run
):
    def ingest_and_get_line_counts(*minutes):
        arrivals = [build.NOON + timedelta(minutes=minute) for minute in minutes]
        sales_topic.add(
            *[
                build.make_message(0, build.make_sale_payload(), arrival)
                for arrival in arrivals
            ]
        )
        deliveries.track_deliveries(
            sales_topic.stream(), output.path, run
        ).awaitTermination()
        rows = deliveries.read_deliveries(spark, output.path).collect()
        return sorted(row.line_count for row in rows)

    assert ingest_and_get_line_counts(0, 60, 91) == [1, 1, 1]
    assert ingest_and_get_line_counts() == [1, 1, 1]
    assert ingest_and_get_line_counts(30) == [1, 3]
    assert ingest_and_get_line_counts(45) == [1, 4]


def test_late_sale_reranks_only_affected_month_partitions(
    spark, sales_topic, output, run
):
    def ingest_sale(description, invoice_date):
        payload = build.make_sale_payload(
            Description=description, InvoiceDate=invoice_date
        )
        sales_topic.add(build.make_message(0, payload))
        dashboard.track_trending_products(
            sales_topic.stream(), output, run
        ).awaitTermination()

    ingest_sale("MUG", "2/3/2011 9:00")
    ingest_sale("MUG", "6/15/2011 9:00")
    june_files = set(Path(output.path, "month=2011-06-01").iterdir())
    ingest_sale("BOWL", "1/30/2011 9:00")

    assert set(Path(output.path, "month=2011-06-01").iterdir()) == june_files
    window_df = output.read(spark).filter("window_start = '2011-01-28'")
    assert_rows_equal(
        window_df.select("trend_rank", "description"), [(1, "BOWL"), (2, "MUG")]
    )


def test_alert_is_cleared_when_rating_recovers(spark, review_topic, output, run):
    def ingest_and_get_alerts(rating, count):
        review_topic.add(
            *[build.make_message(0, build.make_review_payload(rating=rating))] * count
        )
        sales_df = build.sales(spark, build.make_sale())
        dashboard.track_rating_alerts(
            review_topic.stream(), sales_df, output, run
        ).awaitTermination()
        return output.read(spark)

    assert_rows_equal(ingest_and_get_alerts(rating=2, count=4), [])
    assert_rows_equal(ingest_and_get_alerts(rating=2, count=1), [("BLUE MUG", 2.0, 5)])
    assert_rows_equal(ingest_and_get_alerts(rating=5, count=5), [])


def test_streaming_summary_reflects_review_table_updates(spark, sales_topic, run, lake):
    reviews = lake.table("reviews")
    summary = lake.versioned_table("summary")
    state_files = set()
    for review_count, expected_total in [(1, 6), (2, 24), (None, 36)]:
        if review_count:
            reviews.replace(build.reviews(spark, *[build.review()] * review_count))
        sales_topic.add(build.make_message(0, build.make_sale_payload()))
        query = dashboard.track_quantity_by_country(
            sales_topic.stream(), reviews, summary, run
        )
        query.awaitTermination()
        assert_rows_equal(summary.read(spark), [("France", expected_total)])
        state_files.update(run.state_table("authors").read(spark).inputFiles())
    assert len(state_files) == 2


def test_deduplication_keeps_one_state_row_per_payload(spark, sales_topic, output, run):
    sales_topic.add(
        *[
            build.make_message(n, build.make_sale_payload(Quantity=n % 3))
            for n in range(900)
        ]
    )
    query = ingest.ingest_distinct_sales(sales_topic.stream(), output, run)
    query.awaitTermination()
    assert [
        state["numRowsTotal"] for state in query.lastProgress["stateOperators"]
    ] == [3]


def test_batch_history_file_count_stays_bounded(spark, output):
    history = BatchHistory(output, "id bigint")
    for batch_id in [*range(24), 23]:
        history.add(
            spark.range(batch_id, batch_id + 1, 1, 1),
            F.lit(0),
            BatchId("stream", batch_id),
        )
        assert len(history.read(spark).inputFiles()) <= 4
    assert_rows_equal(
        history.read(spark), [(batch_id, batch_id, 0) for batch_id in range(24)]
    )


def test_processed_sales_are_not_joined_with_later_reviews(
    spark, sales_topic, output, run, lake
):
    reviews = lake.table("reviews")
    for offset, review_count in [(0, 1), (1, 3)]:
        reviews.replace(build.reviews(spark, *[build.review()] * review_count))
        sales_topic.add(build.make_message(offset, build.make_sale_payload()))
        query = joins.enrich_sales(
            sales_topic.stream(), reviews, output, run, with_offsets=True
        )
        query.awaitTermination()
    assert_rows_equal(pairs_per_message(output.read(spark)), [(0, "7", 1), (1, "7", 3)])


def test_raw_ingestion_preserves_payload_bytes(
    spark, sales_topic, review_topic, output, run
):
    # The corrupted payloads are synthetic test data.
    for offset, payload in enumerate([b"\xff\x00", None]):
        sales_topic.add(build.make_message(offset, payload))
        review_topic.add(build.make_message(offset, b""))
        topics = {"sales": sales_topic.stream(), "reviews": review_topic.stream()}
        ingest.land_raw_messages(topics, output, run).awaitTermination()
    assert_rows_equal(
        output.read(spark).select("topic", "msg_offset", "payload"),
        [
            ("sales", 0, b"\xff\x00"),
            ("sales", 1, None),
            ("reviews", 0, b""),
            ("reviews", 1, b""),
        ],
    )


def test_new_files_with_old_mtime_are_not_skipped(spark, sales_topic, output, run):
    for offset, age_days in enumerate([0, 0, 400]):
        sales_topic.add(build.make_message(offset, build.make_sale_payload()))
        mtime = time.time() - age_days * 86_400
        os.utime(sales_topic.folder / f"{offset}.parquet", (mtime, mtime))
        ingest.ingest_sales(sales_topic.stream(), output, run).awaitTermination()
    assert output.read(spark).count() == 3


def test_follow_mode_waits_for_new_messages(spark, sales_topic, output, run):
    follow_run = StreamRun(run.checkpoint, follow=True)
    query = ingest.ingest_sales(sales_topic.stream(), output, follow_run)
    try:
        for expected_count in (1, 2):
            payload_df = build.messages(spark, build.make_sale_payload()).select(
                "payload"
            )
            FolderTopic(str(sales_topic.folder)).send(payload_df)
            deadline = time.monotonic() + 60
            while output.read_or_empty(spark, SALES).count() < expected_count:
                assert time.monotonic() < deadline
                query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()


@pytest.fixture
def sales_history(lake, output):
    return retention.SalesHistory(
        lake.path("recent"), lake.versioned_table("totals"), output
    )


def make_december_message(invoice_day: int, arrival_day: int) -> dict:
    payload = build.make_sale_payload(InvoiceDate=f"12/{invoice_day}/2010 8:26")
    return build.make_message(
        100 * arrival_day + invoice_day, payload, build.NOON.replace(day=arrival_day)
    )


def list_partition_days(history: retention.SalesHistory) -> list[int]:
    return sorted(
        int(path.name[-2:]) for path in Path(history.recent).glob("*/history_date=*")
    )


def test_retention_across_restarts(
    spark, odd_shop, run_in_pieces, sales_topic, sales_history
):
    def start_query(run):
        return retention.retain_recent_sales(sales_topic.stream(), sales_history, run)

    run_in_pieces(start_query, fail=True)
    assert_matches_sql(
        sales_history.summary(spark), streams_sql.RETAINED_DAYS, odd_shop
    )


def test_active_query_deletes_expired_partitions_and_versions(
    spark, sales_topic, sales_history, run
):
    follow_run = StreamRun(run.checkpoint, follow=True)
    query = retention.retain_recent_sales(
        sales_topic.stream(), sales_history, follow_run
    )

    def process_batch(*messages: dict) -> tuple[list[int], int]:
        sales_topic.add(*messages)
        query.processAllAvailable()
        return list_partition_days(sales_history), len(
            sales_history.totals.labels(spark)
        )

    try:
        assert process_batch(
            make_december_message(1, 4), make_december_message(4, 4)
        ) == ([1, 4], 1)
        assert process_batch(
            make_december_message(1, 5), make_december_message(30, 5)
        ) == ([4, 30], 2)
        assert process_batch(make_december_message(8, 8)) == ([8, 30], 3)
        assert process_batch(
            make_december_message(9, 9), make_december_message(2, 2)
        ) == ([8, 9, 30], 3)
    finally:
        query.stop()
    assert sales_history.overdue(spark) == []
    assert (
        sales_history.late.read(spark).first().payload
        == make_december_message(1, 5)["payload"]
    )
    actual_df = sales_history.summary(spark).select(
        F.day("history_date"), "status", "message_count"
    )
    days = {"late": [1], "expired": [1, 2, 4], "kept": [8, 9, 30]}
    assert_rows_equal(
        actual_df, [(day, status, 1) for status in days for day in days[status]]
    )


def test_expired_partitions_from_previous_runs_are_listed_not_deleted(
    spark, sales_topic, sales_history, run
):
    def run_retention(days: int = 3) -> None:
        query = retention.retain_recent_sales(
            sales_topic.stream(), sales_history, run, days
        )
        query.awaitTermination()

    sales_topic.add(make_december_message(1, 1))
    with patch.object(VersionedTable, "commit", side_effect=RuntimeError("power cut")):
        with pytest.raises(StreamingQueryException, match="power cut"):
            run_retention()
    sales_topic.add(make_december_message(9, 9))
    run_retention()
    sales_topic.add(make_december_message(1, 10))
    run_retention(days=30)
    (expired_folder,) = sales_history.overdue(spark)
    assert (expired_folder.names(), list_partition_days(sales_history)) == (
        ["history_date=2010-12-01"],
        [1, 9],
    )
    expected = [(build.DAY, "expired", 2, 12), (build.DAY.replace(day=9), "kept", 1, 6)]
    assert_rows_equal(sales_history.summary(spark), expected)
