"""Product metrics based on sales and buyer ratings.

Products are identified by exact description. Sales are summed as decimals and returned as doubles,
so ranks and comparisons do not depend on row order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.dates import month_label, month_number, month_start
from tillflow.functions.measures import (
    is_purchase,
    line_amount,
    mean_rating,
    zero_if_null,
)
from tillflow.functions.text import all_non_empty
from tillflow.operators.pairs import CountedPairs, author_totals
from tillflow.operators.skew import skew_aware_join, running_sums, top_per_group
from tillflow.operators.summaries import pre_aggregate, with_rating
from tillflow.settings import Period, RatingRules


def sales_by(sales: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute the exact `total_sales` of each group, including returns."""
    return sales.groupBy(*keys).agg(F.sum(line_amount()).alias("total_sales"))


def _sales_rank_order() -> list[Column]:
    return [F.desc("total_sales"), F.asc_nulls_last("description")]


def top_products(sales: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top products by total sales, ranked from 1."""
    top_n = sales_by(sales, "description").orderBy(*_sales_rank_order()).limit(limit)
    # The unpartitioned window is safe because it processes at most `limit` rows.
    rank = F.row_number().over(Window.orderBy(*_sales_rank_order()))
    return top_n.select(
        rank.alias("sales_rank"), "description", F.col("total_sales").cast("double")
    )


def top_products_by_country(sales: DataFrame, limit: int = 10) -> DataFrame:
    """Return each country's top products by total sales, ranked from 1."""
    totals = sales_by(sales, "country", "description")
    top_n = top_per_group(totals, ["country"], _sales_rank_order(), limit, "sales_rank")
    return top_n.select(
        "country", "sales_rank", "description", F.col("total_sales").cast("double")
    )


def sales_shares(sales: DataFrame) -> DataFrame:
    """Rank all products with positive sales and compute their individual and cumulative shares."""
    totals = sales_by(sales, "description").filter(F.col("total_sales") > 0)
    cumulative = running_sums(
        totals.withColumn("products", F.lit(1)),
        [],
        _sales_rank_order(),
        ["products", "total_sales"],
    )
    product_sales = F.col("total_sales").cast("double")
    overall_sales = F.col("overall_total_sales").cast("double")
    return cumulative.select(
        F.col("running_products").alias("sales_rank"),
        "description",
        product_sales.alias("total_sales"),
        (product_sales / overall_sales).alias("share"),
        (F.col("running_total_sales").cast("double") / overall_sales).alias(
            "cumulative_share"
        ),
    )


def product_totals(
    sales: DataFrame, reviews: DataFrame, **measures: Column
) -> DataFrame:
    """Return each product's `review_count` and `rating_sum` over its pairs, plus sales `measures`.

    Each measure is aggregated per customer and product, then summed across customers. Sales are
    read once, and the join to reviews does not fan them out.
    """
    customer_sales = sales.groupBy("customer_id", "description").agg(
        F.count("*").alias("lines"),
        *[expr.alias(name) for name, expr in measures.items()],
    )
    return (
        skew_aware_join(customer_sales, author_totals(reviews), ["customer_id"], "left")
        .groupBy("description")
        .agg(
            zero_if_null(F.sum(F.col("lines") * F.col("rated"))).alias("review_count"),
            F.sum(F.col("lines") * F.col("stars")).alias("rating_sum"),
            *[F.sum(name).alias(name) for name in measures],
        )
    )


def rated_product_sales(
    sales: DataFrame, reviews: DataFrame, rules: RatingRules
) -> DataFrame:
    """Return each product in the rating summary with the `total_sales` of all its lines."""
    return with_rating(
        product_totals(sales, reviews, total_sales=F.sum(line_amount())), rules
    )


def review_sales_correlation(
    sales: DataFrame, reviews: DataFrame, rules: RatingRules = RatingRules()
) -> DataFrame:
    """Compute Pearson's r of product review counts and sales; null if either is constant."""
    x, y = F.col("review_count"), F.col("total_sales")
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return rated_product_sales(sales, reviews, rules).agg(
        F.count("*").alias("product_count"),
        F.when(both_vary, coefficient).alias("correlation"),
    )


def sentiment_vs_sales(
    sales: DataFrame, reviews: DataFrame, rules: RatingRules = RatingRules()
) -> DataFrame:
    """Return the product count, total sales and average sales per rating category."""
    total = F.sum("total_sales").cast("double")
    return (
        rated_product_sales(sales, reviews, rules)
        .groupBy("rating_category")
        .agg(
            F.count("*").alias("product_count"),
            total.alias("total_sales"),
            (total / F.count("*")).alias("avg_sales"),
        )
    )


def churn_risk_products(
    sales: DataFrame,
    reviews: DataFrame,
    period: Period = Period(),
    rules: RatingRules = RatingRules(),
) -> DataFrame:
    """Return products with a rating alert and a month-over-month sales drop at the period's end."""
    months_ago = month_number(F.lit(period.end)) - month_number("invoice_date")
    totals = product_totals(
        sales.filter(period.contains()),
        reviews,
        previous_sales=zero_if_null(F.sum(F.when(months_ago == 1, line_amount()))),
        last_sales=zero_if_null(F.sum(F.when(months_ago == 0, line_amount()))),
    )
    previous_sales = F.col("previous_sales")
    last_sales = F.col("last_sales")
    return (
        with_rating(totals, rules)
        .filter(
            (F.col("avg_rating") < rules.alert_below) & (last_sales < previous_sales)
        )
        .select(
            "description",
            "avg_rating",
            "review_count",
            previous_sales.cast("double"),
            last_sales.cast("double"),
        )
    )


def product_scorecard(
    sales: DataFrame, reviews: DataFrame, rules: RatingRules = RatingRules()
) -> DataFrame:
    """Summarize each product's sales, returns, buyers and rating (null with too few reviews)."""
    quantity = F.col("quantity").cast("bigint")
    totals = product_totals(
        sales,
        reviews,
        total_sales=F.sum(line_amount()),
        sold_quantity=F.sum(F.greatest(quantity, F.lit(0))),
        returned_quantity=F.sum(F.greatest(-quantity, F.lit(0))),
        buyer_count=F.max(
            F.when(is_purchase() & all_non_empty("customer_id"), 1).otherwise(0)
        ),
    )
    has_min_reviews = F.col("review_count") >= rules.min_reviews
    return totals.select(
        "description",
        F.col("total_sales").cast("double"),
        "sold_quantity",
        "returned_quantity",
        "buyer_count",
        "review_count",
        F.when(has_min_reviews, mean_rating("rating_sum", "review_count")).alias(
            "avg_rating"
        ),
    )


def rating_once_per_buyer(
    sales: DataFrame, reviews: DataFrame, rules: RatingRules = RatingRules()
) -> DataFrame:
    """Compute product ratings, counting each buyer's reviews once despite repeat purchases."""
    buyers = (
        sales.filter(all_non_empty("customer_id"))
        .select("customer_id", "description")
        .distinct()
    )
    authors = author_totals(reviews).filter(F.col("rated") > 0)
    totals = (
        skew_aware_join(buyers, authors, ["customer_id"])
        .groupBy("description")
        .agg(
            F.sum("rated").alias("review_count"),
            F.sum("stars").alias("rating_sum"),
            F.count("*").alias("reviewer_count"),
        )
    )
    return with_rating(totals, rules).select(
        "description", "avg_rating", "review_count", "reviewer_count", "rating_category"
    )


def rating_by_month(
    sales: DataFrame, reviews: DataFrame, rules: RatingRules = RatingRules()
) -> DataFrame:
    """Compute product ratings per month of sale, flagging new drops below the alert threshold."""
    monthly = sales.withColumn("month", month_start("invoice_date"))
    weighted = CountedPairs(monthly, reviews).weighted("description", "month")
    previous_rating = F.lag("avg_rating").over(
        Window.partitionBy("description").orderBy("month")
    )
    rated = with_rating(pre_aggregate(weighted, "description", "month"), rules)
    had_no_alert = F.coalesce(
        F.col("previous_rating") >= rules.alert_below, F.lit(True)
    )
    return rated.withColumn("previous_rating", previous_rating).select(
        "description",
        month_label("month").alias("month"),
        "review_count",
        "avg_rating",
        "previous_rating",
        (had_no_alert & (F.col("avg_rating") < rules.alert_below)).alias("new_alert"),
    )
