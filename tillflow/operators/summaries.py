"""Dashboard aggregations over joined sales and reviews.

Each takes the `weighted` rows of `StoredPairs` or `CountedPairs`. A sales line is counted once per
review by its customer and dropped if there is none; `audits.join_inflation` measures how far the
result deviates from actual sales.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.dates import day_label, month_label, month_start, weekday_name
from tillflow.functions.measures import mean_rating, rating_category
from tillflow.settings import RatingRules


def _total_quantity() -> Column:
    return F.sum("pair_quantity").alias("total_quantity")


def _quantity_by_calendar(
    weighted: DataFrame, group_key: Column, label: Column
) -> DataFrame:
    """Sum quantity by a cheap date expression, then format the label from one `day` per group."""
    totals = weighted.groupBy(group_key).agg(
        F.min("invoice_date").alias("day"), _total_quantity()
    )
    return totals.select(label, "total_quantity")


def quantity_by_country(weighted: DataFrame) -> DataFrame:
    """Return net quantity per country, largest first."""
    totals = weighted.groupBy("country").agg(_total_quantity())
    return totals.orderBy(F.desc("total_quantity"), "country")


def quantity_by_country_item(weighted: DataFrame) -> DataFrame:
    """Return net quantity per country and product."""
    return weighted.groupBy("country", "description").agg(_total_quantity())


def quantity_by_date(weighted: DataFrame) -> DataFrame:
    """Return net quantity per day, oldest first. Days with no joined rows are omitted."""
    label = day_label("day").alias("date")
    return _quantity_by_calendar(weighted, F.col("invoice_date"), label).orderBy("date")


def quantity_by_weekday(weighted: DataFrame) -> DataFrame:
    """Return net quantity per weekday, largest first."""
    label = weekday_name("day").alias("day_of_week")
    totals = _quantity_by_calendar(weighted, F.weekday("invoice_date"), label)
    return totals.orderBy(F.desc("total_quantity"), "day_of_week")


def quantity_by_month(weighted: DataFrame) -> DataFrame:
    """Return net quantity per calendar month, oldest first."""
    label = month_label("day").alias("month")
    return _quantity_by_calendar(weighted, month_start("invoice_date"), label).orderBy(
        "month"
    )


def pre_aggregate(weighted: DataFrame, *keys: str | Column) -> DataFrame:
    """Sum the additive measures by `keys`, reducing rows without changing summaries on them."""
    measure_cols = ("pair_quantity", "review_count", "rating_sum")
    return weighted.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in measure_cols]
    )


def with_rating(totals: DataFrame, rules: RatingRules) -> DataFrame:
    """Keep rows that meet the minimum review count and add `avg_rating` and `rating_category`."""
    avg_rating = mean_rating("rating_sum", "review_count")
    return totals.filter(F.col("review_count") >= rules.min_reviews).withColumns(
        {
            "avg_rating": avg_rating,
            "rating_category": rating_category(avg_rating, rules),
        }
    )


def rating_summary(
    weighted: DataFrame, rules: RatingRules = RatingRules()
) -> DataFrame:
    """Return each product's average rating over all reviews by its buyers, highest first."""
    ratings = with_rating(pre_aggregate(weighted, "description"), rules)
    summary = ratings.select(
        "description", "avg_rating", "review_count", "rating_category"
    )
    return summary.orderBy(F.desc("avg_rating"), "description")


def low_rating_alerts(
    weighted: DataFrame, rules: RatingRules = RatingRules()
) -> DataFrame:
    """Return the products in the rating summary that are rated below the alert threshold."""
    ratings = with_rating(pre_aggregate(weighted, "description"), rules)
    alerts = ratings.filter(F.col("avg_rating") < rules.alert_below)
    return alerts.select("description", "avg_rating", "review_count")


@dataclass(frozen=True)
class Summary:
    """A summary's required sales columns and the function that builds it from weighted rows."""

    columns: tuple[str, ...]
    build: Callable[[DataFrame], DataFrame]


def summary_definitions(rules: RatingRules = RatingRules()) -> dict[str, Summary]:
    """Return all summary definitions, keyed by name."""
    return {
        "country": Summary(("country",), quantity_by_country),
        "date": Summary(("invoice_date",), quantity_by_date),
        "weekday": Summary(("invoice_date",), quantity_by_weekday),
        "month": Summary(("invoice_date",), quantity_by_month),
        "rating": Summary(("description",), partial(rating_summary, rules=rules)),
        "country_item": Summary(("country", "description"), quantity_by_country_item),
        "alerts": Summary(("description",), partial(low_rating_alerts, rules=rules)),
    }


def stack_summaries(summaries: Mapping[str, DataFrame]) -> DataFrame:
    """Union summaries into one table with the name as `summary`, key as `label` and all measures."""
    labelled_dfs = [
        df.select(F.lit(name).alias("summary"), df[0].alias("label"), *df.columns[1:])
        for name, df in summaries.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )
