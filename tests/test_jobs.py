"""Test that batch jobs write the expected output and are idempotent.

The malformed input lines are synthetic test data.
"""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests import building as build
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    collect_sorted_rows,
    shuffled_rows,
)
from tests.failing import stopping_after, stopping_at
from tests.writing import require_incremental_write
from tillflow import Period
from tillflow.jobs import catch_up, chain, maintain, publish, summarize, warehouse
from tillflow.operators.summaries import stack_summaries
from tillflow.plans import ingestion_sql, tables_sql
from tillflow.sources.dataset import Dataset
from tillflow.sources.folders import Folder
from tillflow.sources.tables import Table
from tillflow.sources.topics import FolderTopic
from tillflow.sources.warehouse import WarehouseTable


@pytest.fixture
def data(spark, odd_shop):
    return Dataset(spark, odd_shop)


def test_publish_sales_distinguishes_empty_and_missing_fields(spark, lake):
    topic = FolderTopic(lake.path("topic"))
    assert publish.publish_sales(build.lines(spark, '1,,"A, ""B"" é"', ""), topic) == (
        1,
        0,
    )
    payload = json.loads(topic.read(spark).first().payload)
    assert list(payload.values()) == ["1", "", 'A, "B" é', None, None, None, None, None]


def test_publish_reviews_counts_published_and_rejected_lines(spark, lake):
    topic = FolderTopic(lake.path("topic"))
    lines = build.lines(spark, ' {"new": {"field": 1.50}}\t', "", '{"rating": 5', "[1]")
    assert publish.publish_reviews(lines, topic) == (1, 3)
    assert_rows_equal(
        topic.read(spark).select("payload"), [(b'{"new": {"field": 1.50}}',)]
    )


def test_append_new_invoices_is_idempotent_and_preserves_existing_files(
    spark, data, lake
):
    table = lake.table("sales")
    initial_files = set(table.replace(data.sales()).inputFiles())
    for _ in range(2):
        maintain.append_new_invoices(data.sales_messages(), table)
    assert initial_files < set(table.read(spark).inputFiles())
    assert_matches_sql(
        table.read(spark), tables_sql.SALES_WITH_NEW_INVOICES, data.folder
    )


def test_interrupted_append_recovers_all_rows_on_retry(spark, lake, configure):
    configure({"spark.sql.files.maxRecordsPerFile": 1})
    table = lake.table("sales")
    messages = build.messages(spark, *[build.make_sale_payload()] * 3)
    table.replace(build.sales(spark))
    with stopping_after(Folder, "move"):
        maintain.append_new_invoices(messages, table)
    assert table.read(spark).count() < 3
    maintain.append_new_invoices(messages, table)
    assert table.read(spark).count() == 3


def test_upsert_reviews_keeps_latest_record_and_is_idempotent(spark, lake):
    table = lake.versioned_table("reviews")
    later_ms = build.review()["timestamp_ms"] + 1
    existing = build.reviews(
        spark, build.review(), build.review(asin="A2", timestamp_ms=later_ms)
    )
    payloads = [
        build.make_review_payload(asin=asin, text="Edited.")
        for asin in ("A1", "A2", "A3")
    ]
    merged = maintain.upsert_reviews(build.messages(spark, *payloads), table, existing)
    assert_rows_equal(
        merged.select("asin", "outcome"),
        [("A1", "updated"), ("A2", "kept"), ("A3", "inserted")],
    )

    maintain.upsert_reviews(build.messages(spark, *payloads), table)
    maintain.upsert_reviews(build.messages(spark, payloads[0]), table)
    expected = [build.review(asin=asin, text="Edited.") for asin in ("A1", "A3")]
    expected.append(build.review(asin="A2", timestamp_ms=later_ms))
    assert_rows_equal(table.read(spark), [review.values() for review in expected])


def test_backfill_adds_late_reviews_idempotently(spark, lake):
    sales = build.sales(
        spark, build.make_sale(), build.make_sale(), build.make_sale(customer_id="8")
    )
    existing = build.review()
    late = build.review(asin=None, timestamp_ms=None)
    joined = lake.table("joined")
    summarize.rebuild_joined(sales, build.reviews(spark, existing), joined)
    messages = build.messages(
        spark,
        build.make_review_payload(),
        build.make_review_payload(asin=None, timestamp=None, rating=1),
        build.make_review_payload(asin=None, timestamp=None),
    )
    for _ in range(2):
        maintain.backfill_late_reviews(
            messages, sales, build.reviews(spark, existing), joined
        )
    expected = [
        (build.make_sale() | review).values() for review in (existing, late)
    ] * 2
    assert_rows_equal(joined.read(spark), expected)


def test_merge_daily_summary_skips_replayed_batch(spark, lake):
    summary = lake.versioned_table("daily")
    reviews = build.reviews(spark, build.review())
    maintain.rebuild_daily_summary(
        build.sales(spark, build.make_sale()), reviews, summary
    )
    same_day = build.messages(spark, build.make_sale_payload(Quantity="1"))
    new_day = build.messages(
        spark, build.make_sale_payload(InvoiceDate="12/2/2010 9:00:30")
    )
    for label, messages in [
        ("monday", same_day),
        ("tuesday", new_day),
        ("monday", same_day),
    ]:
        merged = maintain.merge_daily_summary(messages, reviews, summary, label)
    assert_rows_equal(merged, [("2010-12-01", 7, 0, 7), ("2010-12-02", None, 6, 6)])


def test_backfill_joins_sales_added_since_previous_run(spark, lake):
    joined = lake.table("joined")
    late_messages = build.messages(spark, build.make_review_payload())
    for count in (1, 3, 3):
        sales = build.sales(spark, *[build.make_sale()] * count)
        maintain.backfill_late_reviews(
            late_messages, sales, build.reviews(spark), joined
        )
        assert_rows_equal(
            joined.read(spark), [(build.make_sale() | build.review()).values()] * count
        )


def test_rebuild_resets_merged_batch_history(spark, lake):
    summary = lake.versioned_table("daily")
    reviews = build.reviews(spark, build.review())
    messages = build.messages(spark, build.make_sale_payload(Quantity="1"))
    for _ in range(2):
        maintain.rebuild_daily_summary(
            build.sales(spark, build.make_sale()), reviews, summary
        )
        merged = maintain.merge_daily_summary(messages, reviews, summary, "monday")
    assert_rows_equal(merged, [("2010-12-01", 6, 1, 7)])


def send(spark, topic, *payloads):
    topic.send(build.messages(spark, *payloads).select("payload"))


def test_merge_new_sales_counts_each_message_once(spark, lake):
    summary = lake.versioned_table("daily")
    reviews = build.reviews(spark, build.review())
    topic = FolderTopic(lake.path("topic"))
    maintain.rebuild_daily_summary(
        build.sales(spark, build.make_sale()), reviews, summary
    )
    for quantity in ("100", "1"):
        send(spark, topic, build.make_sale_payload(Quantity=quantity))
        maintain.merge_new_sales(topic, reviews, summary)
    assert (
        maintain.merge_new_sales(topic, reviews, summary).first().total_quantity == 107
    )


def test_batch_job_resumes_from_checkpoint(spark, lake):
    topic = FolderTopic(lake.path("topic"))
    for payload in (b"first", b"second"):
        send(spark, topic, payload)
        with maintain.unread_messages(spark, topic, lake.path("offsets")) as messages:
            assert_rows_equal(messages.select("payload"), [(payload,)])


def test_catch_up_joins_rows_exactly_once_after_failure(spark, lake):
    topics = catch_up.Topics(
        FolderTopic(lake.path("sold")), FolderTopic(lake.path("reviewed"))
    )
    send(spark, topics.sales, build.make_sale_payload())
    send(spark, topics.reviews, build.make_review_payload())
    with stopping_at(Folder, "mark"):
        catch_up.catch_up(spark, topics, lake)
    send(spark, topics.sales, build.make_sale_payload())
    send(
        spark, topics.reviews, build.make_review_payload(), build.make_review_payload()
    )
    for _ in range(2):
        catch_up.catch_up(spark, topics, lake)
    assert_rows_equal(catch_up.monthly_progress(spark, lake), [("2010-12", 2, 6, 36)])


def test_joined_table_period_read_prunes_partitions(spark, data, lake):
    period = Period(date(2011, 3, 9), date(2011, 5, 2))
    joined = summarize.rebuild_joined(
        data.sales(), data.reviews(), lake.table("joined", True)
    )
    expected = collect_sorted_rows(joined.filter(period.contains())) * 2
    lake.table("joined").append(joined)
    df = lake.table("joined").read_period(spark, period).filter(period.contains())
    assert_rows_equal(df, expected)
    assert "PartitionFilters: [isnotnull(invoice_month" in get_executed_plan(df)


@pytest.mark.parametrize("step", ["ingest_reviews", "join_and_refresh"])
def test_interrupted_pipeline_completes_on_rerun(data, lake, step):
    inputs = data.sales_csv_lines(), data.review_jsonl_lines(), lake
    with stopping_at(chain, step):
        chain.files_to_dashboard(*inputs)
    summaries = stack_summaries(chain.files_to_dashboard(*inputs))
    assert_matches_sql(summaries, ingestion_sql.FILE_SUMMARIES, data.folder)


def test_warehouse_reload_overwrites_existing_rows_and_partitions(spark, data):
    table = WarehouseTable.scratch(spark, "sales")
    table.replace(build.sales(spark, build.make_sale(invoice_date=date(1999, 1, 1))))
    table.replace(data.sales())
    totals = warehouse.monthly_totals(spark, table)
    assert_matches_sql(totals, tables_sql.WAREHOUSE_MONTHS, data.folder)
    assert spark.sql(f"SHOW PARTITIONS {table.name}").count() == totals.count()


def test_warehouse_period_read_prunes_partitions(spark, data):
    table = WarehouseTable.scratch(spark, "sales")
    period = Period(date(2011, 3, 9), date(2011, 5, 2))
    table.replace(data.sales())
    df = table.read(spark, period)
    assert_rows_equal(df.drop("month"), collect_sorted_rows(data.sales(period)))
    assert "PartitionFilters: [isnotnull(month" in get_executed_plan(df)


@pytest.fixture
def fragmented(spark):
    """Return a table with one single-file month partition and two three-file ones (one null)."""
    table = WarehouseTable.scratch(spark, "sales")
    table.replace(build.sales(spark, build.make_sale(invoice_date=date(2011, 5, 5))))
    for _ in range(3):
        table.append(
            build.sales(spark, build.make_sale(), build.make_sale(invoice_date=None))
        )
    return table


def count_files_by_month(spark, table):
    return dict(
        warehouse.monthly_partition_stats(spark, table)
        .select("month", "files")
        .collect()
    )


def test_compaction_rewrites_only_fragmented_partitions(spark, fragmented, lake):
    original_rows = collect_sorted_rows(fragmented.read(spark))
    report = warehouse.compact(spark, fragmented, lake.root)
    assert_rows_equal(
        report, [("2011-05", 1, 6, 1, 1), ("2010-12", 3, 18, 3, 1), (None, 3, 18, 3, 1)]
    )
    assert_rows_equal(fragmented.read(spark), original_rows)
    assert sum(lake.root in path for path in fragmented.read(spark).inputFiles()) == 2

    fragmented.append(build.sales(spark, build.make_sale()))
    assert fragmented.read(spark).count() == len(original_rows) + 1


def test_compaction_uses_target_file_size(spark, lake, configure):
    table = WarehouseTable.scratch(spark, "sales")
    configure({"spark.sql.files.maxRecordsPerFile": 1})
    table.replace(build.sales(spark, *[build.make_sale()] * 60))
    configure({"spark.sql.files.maxRecordsPerFile": 0})
    target_bytes = (
        warehouse.monthly_partition_stats(spark, table).first().bytes // 3 + 1
    )
    assert_rows_equal(
        warehouse.compact(spark, table, lake.root, target_bytes),
        [("2010-12", 60, 360, 60, 3)],
    )


def test_compaction_does_not_buffer_partition_in_memory(spark, lake, monkeypatch):
    table = WarehouseTable.scratch(spark, "sales")
    original_fn = warehouse._one_task_per_file
    table.replace(build.sales(spark, *[build.make_sale()] * 40_000))
    table.append(build.sales(spark, build.make_sale()))
    monkeypatch.setattr(
        warehouse,
        "_one_task_per_file",
        lambda *args: require_incremental_write(original_fn(*args), lake.root),
    )
    assert_rows_equal(
        warehouse.compact(spark, table, lake.root), [("2010-12", 40_001, 240_006, 2, 1)]
    )


def test_compaction_avoids_shuffle(spark, fragmented):
    compacted = warehouse._one_task_per_file(
        fragmented.read(spark), {"2010-12": 2, None: 1}
    )
    assert_rows_equal(compacted.select("month"), [("2010-12",), (None,)] * 3)
    assert shuffled_rows(compacted) == 0


def test_compaction_uses_separate_task_per_month(spark, fragmented, lake):
    warehouse.compact(spark, fragmented, lake.root)
    output_files = [
        path for path in fragmented.read(spark).inputFiles() if lake.root in path
    ]
    assert {path.rpartition("/part-")[2][:5] for path in output_files} == {
        "00000",
        "00001",
    }


def test_compaction_writes_partitions_in_batches(spark, fragmented, lake, monkeypatch):
    monkeypatch.setattr(warehouse, "_MONTHS_PER_WRITE", 1)
    original_rows = collect_sorted_rows(fragmented.read(spark))
    warehouse.compact(spark, fragmented, lake.root)
    assert count_files_by_month(spark, fragmented) == {
        "2011-05": 1,
        "2010-12": 1,
        None: 1,
    }
    assert_rows_equal(fragmented.read(spark), original_rows)


def test_compaction_balances_file_sizes_regardless_of_session_read_config(
    spark, lake, configure
):
    table = WarehouseTable.scratch(spark, "sales")
    sales = build.sales(spark, build.make_sale()).crossJoin(spark.range(20_000))
    sales = sales.withColumn("description", F.md5(F.col("id").cast("string"))).drop(
        "id"
    )
    for df, records_per_file in [(sales, 1000), (sales.limit(40), 1)]:
        configure({"spark.sql.files.maxRecordsPerFile": records_per_file})
        table.append(df)
    read_conf = {
        "spark.sql.files.maxPartitionBytes": "1g",
        "spark.sql.files.minPartitionNum": "1",
    }
    configure(read_conf | {"spark.sql.files.maxRecordsPerFile": 0})
    target_bytes = (
        warehouse.monthly_partition_stats(spark, table).first().bytes // 10 + 1
    )
    report = warehouse.compact(spark, table, lake.root, target_bytes)
    assert_rows_equal(report, [("2010-12", 20_040, 120_240, 60, 10)])
    assert (
        table.read(spark).agg(F.max("_metadata.file_size")).first()[0]
        < 2 * target_bytes
    )
    assert {key: spark.conf.get(key) for key in read_conf} == read_conf
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_interrupted_compaction_preserves_all_rows(spark, fragmented, lake):
    original_rows = collect_sorted_rows(fragmented.read(spark))
    with stopping_after(WarehouseTable, "relocate_month"):
        warehouse.compact(spark, fragmented, lake.root)
    assert sorted(count_files_by_month(spark, fragmented).values()) == [1, 1, 3]
    assert_rows_equal(fragmented.read(spark), original_rows)
