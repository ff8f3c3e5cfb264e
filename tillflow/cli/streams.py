"""CLI subcommands for the streaming jobs."""

from datetime import timedelta

from tillflow.cli.arguments import (
    BY_MONTH_ARG,
    JOIN_TYPE_ARG,
    PERIOD_ARGS,
    RATING_RULE_ARGS,
    STREAM_ARGS,
    Call,
    CommandRegistry,
    argument,
    topic,
)
from tillflow.sources.tables import Table, VersionedTable
from tillflow.streaming import dashboard, deliveries, ingest, joins, retention

command = CommandRegistry()

OUTPUT_ARGS = argument("output", "the table to write") | STREAM_ARGS
TOPIC_ARGS = topic("sales_topic") | topic("review_topic")
DELIVERY_LOG_ARG = argument("log", "the folder of the delivery log")
HISTORY_ARGS = {
    **argument("recent", "the folder of the sales that are kept"),
    **argument("totals", "the versioned table of daily totals"),
    **argument("late", "the table of late messages"),
}
REVIEWS_ARG = argument("reviews", "the review table")
LENIENT_DATES_ARG = argument(
    "--lenient-dates", "accept seconds too", action="store_true"
)
LIVE_TABLE_ARGS = OUTPUT_ARGS | argument(
    "--versioned", "switch to each new state in one step", action="store_true"
)


def _get_live_table(call: Call) -> Table | VersionedTable:
    return (
        call.versioned_table("output") if call.args.versioned else call.table("output")
    )


def _get_sales_history(call: Call) -> retention.SalesHistory:
    totals = VersionedTable(call.table("totals").path, call.args.format)
    return retention.SalesHistory(call.table("recent").path, totals, call.table("late"))


@command(topic(), OUTPUT_ARGS, LENIENT_DATES_ARG, BY_MONTH_ARG)
def ingest_sales(call: Call) -> None:
    """Stream the sales topic into a typed table."""
    lenient = call.args.lenient_dates
    ingest.ingest_sales(
        call.stream(), call.table("output"), call.run, lenient
    ).awaitTermination()


@command(topic(), OUTPUT_ARGS)
def ingest_distinct_sales(call: Call) -> None:
    """Stream the sales topic into a typed table, dropping duplicate messages."""
    ingest.ingest_distinct_sales(
        call.stream(), call.table("output"), call.run
    ).awaitTermination()


@command(topic(), OUTPUT_ARGS)
def ingest_reviews(call: Call) -> None:
    """Stream the review topic into a typed table."""
    ingest.ingest_reviews(
        call.stream(), call.table("output"), call.run
    ).awaitTermination()


@command(
    argument("model", "the folder that train-sentiment wrote"), topic(), OUTPUT_ARGS
)
def score_reviews(call: Call) -> None:
    """Stream the review topic into a table, scoring each review with a saved sentiment model."""
    model_path = call.args.model
    table = call.table("output")
    ingest.score_reviews(call.stream(), model_path, table, call.run).awaitTermination()


@command(TOPIC_ARGS, OUTPUT_ARGS)
def land_raw(call: Call) -> None:
    """Stream both topics into a raw table without decoding them."""
    streams = {
        "sales": call.stream("sales_topic"),
        "reviews": call.stream("review_topic"),
    }
    ingest.land_raw_messages(streams, call.table("output"), call.run).awaitTermination()


@command(topic(), REVIEWS_ARG, OUTPUT_ARGS, JOIN_TYPE_ARG, BY_MONTH_ARG)
def enrich_sales(call: Call) -> None:
    """Join the sales stream to stored reviews by customer and write to the joined table."""
    reviews_table = call.stored_table("reviews")
    joined_table = call.table("output")
    joins.enrich_sales(
        call.stream(), reviews_table, joined_table, call.run, call.args.how
    ).awaitTermination()


@command(
    TOPIC_ARGS,
    OUTPUT_ARGS,
    argument("--days", "how long a sale waits", type=int, default=30),
)
def join_topics(call: Call) -> None:
    """Join the sales and review streams by customer within a time window after each sale."""
    sales = call.stream("sales_topic")
    reviews = call.stream("review_topic")
    join_window = timedelta(days=call.args.days)
    joins.join_topics(
        sales, reviews, call.table("output"), call.run, join_window
    ).awaitTermination()


@command(topic(), REVIEWS_ARG, LIVE_TABLE_ARGS, PERIOD_ARGS)
def track_countries(call: Call) -> None:
    """Update the country summary from the sales stream."""
    dashboard.track_quantity_by_country(
        call.stream(),
        call.stored_table("reviews"),
        _get_live_table(call),
        call.run,
        call.period,
    ).awaitTermination()


@command(
    topic(),
    argument("sales", "the sales table"),
    LIVE_TABLE_ARGS,
    PERIOD_ARGS,
    RATING_RULE_ARGS,
)
def track_alerts(call: Call) -> None:
    """Raise and clear low-rating alerts from the review stream."""
    sales_table = call.stored_table("sales")
    dashboard.track_rating_alerts(
        call.stream(),
        sales_table,
        _get_live_table(call),
        call.run,
        call.period,
        call.rules,
    ).awaitTermination()


@command(topic(), LIVE_TABLE_ARGS)
def track_health(call: Call) -> None:
    """Track hourly message and error counts for the sales topic."""
    dashboard.track_topic_health(
        call.stream(), _get_live_table(call), call.run
    ).awaitTermination()


@command(
    topic(),
    OUTPUT_ARGS,
    argument("--days", "the length of a window", type=int, default=7),
    argument("--limit", "the products per window", type=int, default=10),
)
def track_trending(call: Call) -> None:
    """Track the top-selling products per sliding window from the sales stream."""
    dashboard.track_trending_products(
        call.stream(), call.table("output"), call.run, call.args.days, call.args.limit
    ).awaitTermination()


@command(
    topic(),
    DELIVERY_LOG_ARG,
    STREAM_ARGS,
    argument("--minutes", "the pause that closes a delivery", type=int, default=30),
)
def track_invoices(call: Call) -> None:
    """Sessionize streamed sales lines into a log of invoice deliveries."""
    session_gap = timedelta(minutes=call.args.minutes)
    deliveries.track_deliveries(
        call.stream(), call.args.log, call.run, session_gap
    ).awaitTermination()


@command(DELIVERY_LOG_ARG, argument("output", "the table to replace"))
def invoice_totals(call: Call) -> None:
    """Write the totals of all deliveries that track-invoices has logged so far."""
    call.table("output").replace(deliveries.read_deliveries(call.spark, call.args.log))


@command(
    topic(),
    HISTORY_ARGS,
    STREAM_ARGS,
    argument("--days", "the retention period", type=int, default=3),
)
def keep_recent(call: Call) -> None:
    """Retain recent sales, roll up older ones into daily totals, and store late messages separately."""
    history = _get_sales_history(call)
    retention.retain_recent_sales(
        call.stream(), history, call.run, call.args.days
    ).awaitTermination()


@command(HISTORY_ARGS)
def list_overdue(call: Call) -> None:
    """List the expired, unused folders left by earlier runs of keep-recent."""
    for folder in _get_sales_history(call).overdue(call.spark):
        print(folder.path)
