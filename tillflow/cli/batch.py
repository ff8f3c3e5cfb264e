"""CLI subcommands for batch jobs."""

import os

from pyspark.sql import DataFrame

from tillflow.cli.arguments import (
    BY_MONTH_ARG,
    JOIN_TYPE_ARG,
    PERIOD_ARGS,
    CHECKPOINT_ARG,
    RATING_RULE_ARGS,
    Call,
    CommandRegistry,
    argument,
    key_value_option,
    topic,
)
from tillflow.jobs import chain, load, maintain, publish, warehouse
from tillflow.jobs.catch_up import Topics
from tillflow.jobs.catch_up import catch_up as take_in_new_messages
from tillflow.jobs.inspection import preview
from tillflow.jobs.summarize import rebuild_joined, refresh_summaries, summarize_joined
from tillflow.operators.listings import rating_by_linked_listing
from tillflow.operators.pairs import CountedPairs
from tillflow.operators.summaries import summary_definitions
from tillflow.sources.database import DatabaseTable
from tillflow.sources.files import read_csv_lines, read_jsonl_lines
from tillflow.sources.tables import Lake, Table
from tillflow.sources.warehouse import WarehouseDatabase, WarehouseTable

command = CommandRegistry()

CSV_ARGS = {
    **argument("csv", "invoice CSV files with a header"),
    **argument("--encoding", "the encoding of the CSV files", default="UTF-8"),
    **argument("--multi-line", "allow line breaks within quotes", action="store_true"),
}
JSONL_ARG = argument("jsonl", "review JSON Lines files")
SOURCE_ARG = argument("source", "the table to read")
SALES_ARG = argument("sales", "the sales table")
REVIEWS_ARG = argument("reviews", "the review table")
JOINED_ARG = argument("joined", "the joined table")
OUTPUT_ARG = argument("output", "the table to replace")
QUARANTINE_ARG = argument("quarantine", "the table to replace with the rejected rows")
VERSIONED_QUARANTINE_ARG = argument(
    "quarantine", "the versioned table of the rejected messages"
)
LAKE_ARG = argument("lake", "the folder of the tables to write")
DAILY_SUMMARY_ARG = argument("summary", "the versioned table of daily totals")
TABLE_NAME_ARG = argument("name", "the name of the table")


def _read_csv_input(call: Call) -> DataFrame:
    return read_csv_lines(
        call.spark, call.args.csv, call.args.encoding, call.args.multi_line
    )


def _read_jsonl_input(call: Call) -> DataFrame:
    return read_jsonl_lines(call.spark, call.args.jsonl)


def _get_output_tables(call: Call) -> tuple[Table, Table]:
    return call.table("output"), call.table("quarantine")


def _print_load_counts(result: load.Loaded) -> None:
    print(f"{result.accepted.count()} rows loaded, {result.rejected.count()} set aside")


@command(CSV_ARGS, topic())
def publish_sales(call: Call) -> None:
    """Publish each record in the invoice CSV files as a JSON message."""
    print(
        f"{publish.publish_sales(_read_csv_input(call), call.topic()).sent} records sent"
    )


@command(JSONL_ARG, topic())
def publish_reviews(call: Call) -> None:
    """Publish each JSON object in the review files as a message."""
    sent_count, rejected_count = publish.publish_reviews(
        _read_jsonl_input(call), call.topic()
    )
    print(f"{sent_count} lines sent, {rejected_count} rejected")


@command(CSV_ARGS, OUTPUT_ARG, QUARANTINE_ARG)
def load_sales(call: Call) -> None:
    """Load invoice CSV files directly into a typed table."""
    _print_load_counts(
        load.load_sales_lines(_read_csv_input(call), *_get_output_tables(call))
    )


@command(JSONL_ARG, OUTPUT_ARG, QUARANTINE_ARG)
def load_reviews(call: Call) -> None:
    """Load review JSON Lines files directly into a typed table."""
    _print_load_counts(
        load.load_review_lines(_read_jsonl_input(call), *_get_output_tables(call))
    )


@command(topic(), OUTPUT_ARG, VERSIONED_QUARANTINE_ARG)
def screen_sales(call: Call) -> None:
    """Load valid sales messages and quarantine the rest with a rejection reason."""
    tables = call.table("output"), call.versioned_table("quarantine")
    _print_load_counts(load.load_sales_messages(call.messages(), *tables))


@command(VERSIONED_QUARANTINE_ARG, SALES_ARG)
def replay_sales(call: Call) -> None:
    """Replay quarantined sales with alternative date or number formats into the sales table."""
    tables = call.table("sales"), call.versioned_table("quarantine")
    _print_load_counts(load.replay_quarantine(call.spark, *tables))


@command(topic(), OUTPUT_ARG, QUARANTINE_ARG)
def screen_reviews(call: Call) -> None:
    """Load valid review messages and quarantine the rest with a rejection reason."""
    _print_load_counts(
        load.load_review_messages(call.messages(), *_get_output_tables(call))
    )


@command(SALES_ARG, OUTPUT_ARG, QUARANTINE_ARG)
def curate(call: Call) -> None:
    """Clean and deduplicate the stored sales, quarantining invalid rows."""
    _print_load_counts(load.curate_sales(call.rows("sales"), *_get_output_tables(call)))


@command(
    SOURCE_ARG,
    OUTPUT_ARG,
    argument("--source-format", "the source's format", default="parquet"),
)
def convert(call: Call) -> None:
    """Copy a table to another location and format."""
    source = Table(call.args.source, call.args.source_format)
    load.convert_table(call.spark, source, call.table("output"))


@command(SALES_ARG, REVIEWS_ARG, JOINED_ARG, JOIN_TYPE_ARG, BY_MONTH_ARG)
def join(call: Call) -> None:
    """Rebuild the joined table by joining each sale to every review by the same customer."""
    rebuild_joined(
        call.rows("sales"), call.rows("reviews"), call.table("joined"), call.args.how
    )


@command(
    argument("summary", "which one", choices=list(summary_definitions())),
    JOINED_ARG,
    OUTPUT_ARG,
    PERIOD_ARGS,
    RATING_RULE_ARGS,
)
def summarize(call: Call) -> None:
    """Rebuild one dashboard summary from the joined table and show its first rows."""
    joined_df = call.rows_of_period("joined")
    output = call.table("output")
    preview(
        summarize_joined(call.args.summary, joined_df, output, call.period, call.rules)
    )


@command(SALES_ARG, REVIEWS_ARG, LAKE_ARG, PERIOD_ARGS, RATING_RULE_ARGS)
def refresh(call: Call) -> None:
    """Rebuild all five dashboard summaries without materializing the joined table."""
    pairs = CountedPairs(call.rows_of_period("sales"), call.rows("reviews"))
    refresh_summaries(pairs, Lake(call.args.lake, call.args.format), call.rules)


@command(
    SALES_ARG,
    REVIEWS_ARG,
    argument("database", "the catalog database"),
    PERIOD_ARGS,
    RATING_RULE_ARGS,
)
def serve(call: Call) -> None:
    """Publish the five dashboard summaries as catalog tables, to be queried by name with SQL."""
    pairs = CountedPairs(call.rows_of_period("sales"), call.rows("reviews"))
    database = WarehouseDatabase(call.args.database, call.args.format).created(
        call.spark
    )
    refresh_summaries(pairs, database, call.rules)


@command(
    REVIEWS_ARG,
    argument("links", "the hand-kept table of listings' products"),
    SALES_ARG,
    OUTPUT_ARG,
    RATING_RULE_ARGS,
    argument(
        "--min-buyers", "needed to infer a listing's product", type=int, default=3
    ),
    argument(
        "--days", "how long after a purchase a review counts", type=int, default=60
    ),
)
def rate_listings(call: Call) -> None:
    """Rebuild the product rating summary from the reviews of each product's linked listings."""
    input_dfs = map(call.rows, ["reviews", "links", "sales"])
    args = call.args
    ratings_df = rating_by_linked_listing(
        *input_dfs, call.rules, args.min_buyers, args.days
    )
    preview(call.table("output").replace(ratings_df))


@command(topic("sales_topic") | topic("review_topic"), LAKE_ARG)
def catch_up(call: Call) -> None:
    """Incrementally load new messages from both topics into the sales, review and joined tables."""
    topics = Topics(call.topic("sales_topic"), call.topic("review_topic"))
    take_in_new_messages(call.spark, topics, Lake(call.args.lake, call.args.format))


@command(CSV_ARGS, JSONL_ARG, LAKE_ARG, PERIOD_ARGS, RATING_RULE_ARGS)
def files_to_dashboard(call: Call) -> None:
    """Run the full pipeline on new files: publish, load, join and build the five summaries."""
    lake = Lake(call.args.lake, call.args.format)
    chain.files_to_dashboard(
        _read_csv_input(call), _read_jsonl_input(call), lake, call.period, call.rules
    )


@command(topic(), SALES_ARG, CHECKPOINT_ARG, BY_MONTH_ARG)
def append_invoices(call: Call) -> None:
    """Append invoices from the topic that are not already in the sales table."""
    with call.new_messages() as messages_df:
        maintain.append_new_invoices(messages_df, call.table("sales"))


@command(SOURCE_ARG, SALES_ARG)
def append_history(call: Call) -> None:
    """Backfill missing invoices from another table into a batch or streaming sales table."""
    maintain.append_missing_invoices(call.rows("source"), call.table("sales"))


@command(
    argument("output", "the table to compact"),
    argument("--file-mb", "the file size to aim for", type=int, default=128),
)
def compact_files(call: Call) -> None:
    """Compact a batch or streaming lake table into fewer, larger files."""
    call.table("output").compact(call.spark, call.args.file_mb << 20)


@command(
    topic(),
    argument("reviews", "the versioned review table"),
    argument("--initial", "the review table to start from, the first time"),
    CHECKPOINT_ARG,
)
def upsert_reviews(call: Call) -> None:
    """Upsert reviews from the topic, keeping the latest version of each."""
    initial_df = call.rows("initial") if call.args.initial else None
    with call.new_messages() as messages_df:
        merged_df = maintain.upsert_reviews(
            messages_df, call.versioned_table("reviews"), initial_df
        )
    preview(merged_df.groupBy("outcome").count())


@command(topic(), SALES_ARG, REVIEWS_ARG, JOINED_ARG, CHECKPOINT_ARG)
def backfill_reviews(call: Call) -> None:
    """Backfill joined rows for reviews that arrived after their customers' sales were joined."""
    sales_df = call.rows("sales")
    reviews_df = call.rows("reviews")
    with call.new_messages() as messages_df:
        maintain.backfill_late_reviews(
            messages_df, sales_df, reviews_df, call.table("joined")
        )


@command(
    SALES_ARG,
    REVIEWS_ARG,
    DAILY_SUMMARY_ARG,
    PERIOD_ARGS,
    argument(
        "--keep-offsets",
        "the sales hold the messages merged so far",
        action="store_true",
    ),
)
def rebuild_daily(call: Call) -> None:
    """Rebuild the daily summary from the full history."""
    tables = call.rows("sales"), call.rows("reviews"), call.versioned_table("summary")
    maintain.rebuild_daily_summary(*tables, call.period, call.args.keep_offsets)


@command(topic(), REVIEWS_ARG, DAILY_SUMMARY_ARG, PERIOD_ARGS)
def merge_daily(call: Call) -> None:
    """Merge new sales from the topic into the daily summary, counting each message exactly once."""
    reviews_df = call.rows("reviews")
    summary = call.versioned_table("summary")
    maintain.merge_new_sales(call.topic(), reviews_df, summary, call.period)


@command(
    SOURCE_ARG,
    argument("url", "the JDBC URL of the database"),
    TABLE_NAME_ARG,
    argument("--user", "the database user"),
    argument("--password-env", "the environment variable that holds the password"),
    argument(
        "--connections",
        "the most at one time",
        type=int,
        default=DatabaseTable.connections,
    ),
    key_value_option("--jdbc-option", "an option of Spark's JDBC connector"),
)
def export(call: Call) -> None:
    """Overwrite a database table with the rows of a lake table."""
    args = call.args
    properties = dict(args.jdbc_option)
    if args.user:
        properties["user"] = args.user
    if args.password_env:
        properties["password"] = os.environ[args.password_env]
    table = DatabaseTable(args.url, args.name, properties, args.connections)
    print(f"{table.replace(call.rows('source'))} rows exported")


@command(
    SALES_ARG,
    TABLE_NAME_ARG,
    argument("--path", "where to keep it, if not in the warehouse folder"),
)
def load_warehouse(call: Call) -> None:
    """Overwrite a catalog table, partitioned by month, and show its monthly totals."""
    table = WarehouseTable(call.args.name, call.args.path)
    table.replace(call.rows("sales"))
    preview(
        warehouse.monthly_totals(call.spark, table).orderBy("month", ascending=False)
    )


@command(
    TABLE_NAME_ARG,
    argument("folder", "where to put the new files"),
    argument("--file-mb", "the file size to aim for", type=int, default=128),
)
def compact(call: Call) -> None:
    """Compact the fragmented month partitions of a catalog table into fewer, larger files."""
    table = WarehouseTable(call.args.name)
    target_file_bytes = call.args.file_mb << 20
    report_df = warehouse.compact(
        call.spark, table, call.args.folder, target_file_bytes
    )
    preview(report_df.orderBy("month", ascending=False))
