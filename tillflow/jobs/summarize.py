"""Rebuilding the joined table and the dashboard summary tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.pairs import Pairs, StoredPairs, join_reviews
from tillflow.operators.summaries import pre_aggregate, summary_definitions
from tillflow.session import run_concurrently
from tillflow.settings import Period, RatingRules
from tillflow.sources.scratch import materialize
from tillflow.sources.tables import Lake, Table
from tillflow.sources.warehouse import WarehouseDatabase

DASHBOARD_SUMMARIES = ("country", "date", "weekday", "month", "rating")


def rebuild_joined(
    sales: DataFrame, reviews: DataFrame, joined_table: Table, how: str = "inner"
) -> DataFrame:
    """Rebuild the joined table by joining each sale to all reviews by the same customer."""
    return joined_table.rebuild(join_reviews(sales, reviews, how))


def write_summary(
    name: str, pairs: Pairs, output_table: Table, rules: RatingRules = RatingRules()
) -> DataFrame:
    """Overwrite one summary table and return it as read back from storage."""
    summary = summary_definitions(rules)[name]
    return output_table.replace(summary.build(pairs.weighted(*summary.columns)))


def summarize_joined(
    name: str,
    joined_df: DataFrame,
    output_table: Table,
    period: Period = Period(),
    rules: RatingRules = RatingRules(),
) -> DataFrame:
    """Overwrite one summary table using the joined rows within the period."""
    return write_summary(
        name, StoredPairs(joined_df.filter(period.contains())), output_table, rules
    )


def refresh_summaries(
    pairs: Pairs, lake: Lake | WarehouseDatabase, rules: RatingRules = RatingRules()
) -> dict[str, DataFrame]:
    """Overwrite the five `summary_<name>` tables, read them back and return them keyed by name.

    A single scan pre-aggregates the pairs by country and day, and by product. All five tables
    derive from that result, so they stay consistent even if the inputs change during the refresh.
    """
    group_keys = ["by_product", "country", "invoice_date", "description"]
    totals = materialize(
        pre_aggregate(
            pairs.with_sales(_expand_grouping_sets).weighted(*group_keys), *group_keys
        )
    )

    def write_table(name: str) -> DataFrame:
        summary = summary_definitions(rules)[name]
        weighted_df = totals.filter(
            F.col("by_product") == ("description" in summary.columns)
        )
        return lake.table(f"summary_{name}").replace(summary.build(weighted_df))

    write_tasks = [partial(write_table, name) for name in DASHBOARD_SUMMARIES]
    summary_dfs = run_concurrently(totals.sparkSession, *write_tasks)
    return dict(zip(DASHBOARD_SUMMARIES, summary_dfs))


def _expand_grouping_sets(sales: DataFrame) -> DataFrame:
    """Emit each sale once per grouping set: description if `by_product`, else country and date."""
    by_product = F.col("by_product")
    return sales.withColumn("by_product", F.explode(F.lit([False, True]))).withColumns(
        {
            "country": F.when(~by_product, F.col("country")),
            "invoice_date": F.when(~by_product, F.col("invoice_date")),
            "description": F.when(by_product, F.col("description")),
        }
    )


def join_and_refresh(
    sales: DataFrame,
    reviews: DataFrame,
    lake: Lake,
    period: Period = Period(),
    rules: RatingRules = RatingRules(),
) -> dict[str, DataFrame]:
    """Rebuild the lake's `joined` table, then refresh the five summaries for the period."""
    joined_table = lake.table("joined", by_month=True)
    rebuild_joined(sales, reviews, joined_table)
    joined_df = joined_table.read_period(sales.sparkSession, period).filter(
        period.contains()
    )
    return refresh_summaries(StoredPairs(joined_df), lake, rules)
