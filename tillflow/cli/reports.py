"""CLI subcommands that analyse stored tables."""

import inspect
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame

from tillflow.cli.arguments import (
    PERIOD_ARGS,
    RATING_RULE_ARGS,
    Call,
    CommandRegistry,
    argument,
    topic,
)
from tillflow.jobs.inspection import inspect_table
from tillflow.models import (
    churn,
    forecast,
    linking,
    recommend,
    segments,
    sentiment,
    topics,
)
from tillflow.operators import (
    audits,
    baskets,
    catalog,
    customers,
    drift,
    products,
    trends,
)
from tillflow.plans.index import named_queries
from tillflow.schemas import REVIEW_PAYLOAD, SALES_PAYLOAD
from tillflow.settings import Period

command = CommandRegistry()

OUTPUT_ARG = argument(
    "--output", "the table to replace with the result, instead of showing it"
)

# Each report takes `sales`, plus any of `reviews`, `period` and `rules`, passed by parameter name.
REPORTS = {
    "top-products": products.top_products,
    "top-products-by-country": products.top_products_by_country,
    "sales-shares": products.sales_shares,
    "review-sales-correlation": products.review_sales_correlation,
    "sentiment-vs-sales": products.sentiment_vs_sales,
    "churn-risk": products.churn_risk_products,
    "product-scorecard": products.product_scorecard,
    "rating-once-per-buyer": products.rating_once_per_buyer,
    "rating-by-month": products.rating_by_month,
    "catalog": catalog.product_catalog,
    "bought-together": baskets.bought_together,
    "sales-cube": trends.sales_cube,
    "monthly-growth": trends.monthly_sales_growth,
    "daily-trend": trends.daily_quantity_trend,
    "customer-scorecard": customers.customer_scorecard,
    "cohort-retention": customers.cohort_retention,
    "repeated-lines": audits.repeated_lines,
    "join-inflation": audits.join_inflation,
}


def _score_churn(sales: DataFrame, reviews: DataFrame, learn_before: date) -> DataFrame:
    return churn.score_product_churn(sales, reviews, as_of=learn_before)


def _forecast_quantity(
    sales: DataFrame, period: Period, learn_before: date
) -> DataFrame:
    training_period = Period(period.start, learn_before - timedelta(days=1))
    return forecast.forecast_daily_quantity(sales, training_period)


# Each model takes any of `sales`, `reviews`, `learn_before`, `period` and `rules`, passed by name.
MODELS = {
    "sentiment": sentiment.score_later_reviews,
    "churn": _score_churn,
    "forecast": _forecast_quantity,
    "segments": segments.segment_customers,
    "recommendations": recommend.recommend_products,
    "complaint-topics": topics.complaint_topics,
    "listing-links": linking.link_listings,
}
PAYLOAD_SCHEMAS = {"sales": SALES_PAYLOAD, "reviews": REVIEW_PAYLOAD}


def _resolve_inputs(call: Call, func: Callable[..., DataFrame]) -> dict[str, object]:
    params = inspect.signature(func).parameters
    inputs = {
        name: getattr(call, name) for name in ("period", "rules") if name in params
    }
    for name in params.keys() & {"sales", "reviews"}:
        if not getattr(call.args, name):
            raise ValueError(f"{call.args.name} needs --{name}")
        inputs[name] = call.rows(name)
    return inputs


def _write_or_show(call: Call, result: DataFrame) -> None:
    if call.args.output:
        call.table("output").replace(result)
    else:
        result.show()


@command(
    argument("name", "one of %(choices)s", choices=list(REPORTS), metavar="name"),
    argument("sales", "the sales table"),
    argument("--reviews", "the review table, for reports that involve ratings"),
    OUTPUT_ARG,
    PERIOD_ARGS,
    RATING_RULE_ARGS,
)
def report(call: Call) -> None:
    """Run a sales report for a period on the given sales and review tables."""
    report_fn = REPORTS[call.args.name]
    _write_or_show(
        call,
        report_fn(
            **_resolve_inputs(call, report_fn) | {"sales": call.rows_of_period("sales")}
        ),
    )


@command(
    argument("name", "one of %(choices)s", choices=list(MODELS), metavar="name"),
    argument("--sales", "the sales table"),
    argument("--reviews", "the review table"),
    argument(
        "--learn-before",
        "the cut-off day of a model that predicts",
        type=date.fromisoformat,
    ),
    OUTPUT_ARG,
    PERIOD_ARGS,
    RATING_RULE_ARGS,
)
def model(call: Call) -> None:
    """Fit a model to the given sales and review tables, and apply it."""
    model_fn = MODELS[call.args.name]
    inputs = _resolve_inputs(call, model_fn)
    if "learn_before" in inspect.signature(model_fn).parameters:
        if not call.args.learn_before:
            raise ValueError(f"{call.args.name} needs --learn-before")
        inputs["learn_before"] = call.args.learn_before
    _write_or_show(call, model_fn(**inputs))


@command(
    argument("reviews", "the review table"),
    argument("learn_before", "the cut-off day", type=date.fromisoformat),
    argument("model", "a new folder for the model"),
)
def train_sentiment(call: Call) -> None:
    """Train a sentiment model on reviews before a cutoff date and save it for score-reviews."""
    sentiment.train_sentiment(
        call.rows("reviews"), call.args.learn_before, call.args.model
    )


@command(
    argument("kind", "what the topic carries", choices=list(PAYLOAD_SCHEMAS)),
    topic(),
    OUTPUT_ARG,
)
def schema_drift(call: Call) -> None:
    """Report a topic's new fields, missing fields and type changes, and when they occurred."""
    _write_or_show(
        call,
        drift.detect_schema_drift(call.messages(), PAYLOAD_SCHEMAS[call.args.kind]),
    )


@command(argument("source", "the table to read"))
def profile(call: Call) -> None:
    """Show a table's first rows, and each column's type, null count and distinct count."""
    df = call.stored_table("source").read(call.spark)
    inspect_table(df).show(len(df.columns), truncate=False)


@command()
def queries(call: Call) -> None:
    """List the predefined queries."""
    for name, query_fn in sorted(named_queries().items()):
        print(f"{name:32}{query_fn.__doc__}")


@command(
    argument(
        "name",
        "one that `queries` lists",
        choices=sorted(named_queries()),
        metavar="name",
    ),
    argument("dataset", "the folder of the shop's Parquet tables"),
    OUTPUT_ARG,
)
def query(call: Call) -> None:
    """Run a predefined query on a dataset."""
    _write_or_show(call, named_queries()[call.args.name](call.spark, call.args.dataset))
