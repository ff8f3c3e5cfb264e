"""Customer analytics: purchases, returns and ratings over time.

Time-based matching never joins a customer's lines directly to their reviews or purchases. Both
sides are aggregated by day into one timeline, so even the largest customer's row count is bounded
by the number of days.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillflow.functions.dates import epoch_day, month_label, month_number, month_start
from tillflow.functions.measures import (
    finite_rating,
    has_valid_rating,
    is_purchase,
    line_amount,
    mean_rating,
    zero_if_null,
    rating_category,
    rounded_rating,
)
from tillflow.functions.text import all_non_empty
from tillflow.operators.pairs import author_totals, key_by_customer
from tillflow.operators.skew import many_to_one_join
from tillflow.settings import Period, RatingRules
from tillflow.sources.scratch import materialize


def customer_scorecard(
    sales: DataFrame, reviews: DataFrame, period: Period = Period()
) -> DataFrame:
    """Return each customer's spend, invoices and recency in the period, with all-time ratings."""
    purchase_invoice = F.when(
        is_purchase() & all_non_empty("invoice_no"), F.col("invoice_no")
    )
    last_purchase = F.max(F.when(is_purchase(), F.col("invoice_date")))
    customers = (
        sales.filter(period.contains() & all_non_empty("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.sum(line_amount()).cast("double").alias("total_sales"),
            F.count_distinct(purchase_invoice).alias("invoice_count"),
            F.datediff(F.lit(period.end), last_purchase).alias("days_since_purchase"),
        )
    )
    return customers.join(author_totals(reviews), "customer_id", "left").select(
        *customers.columns,
        zero_if_null("rated").alias("review_count"),
        F.try_divide("stars", "rated").alias("avg_rating"),
    )


def cohort_retention(
    sales: DataFrame, reviews: DataFrame, rules: RatingRules = RatingRules()
) -> DataFrame:
    """Compute monthly customer retention by first-purchase month and review sentiment."""
    active_months = (
        sales.filter(
            is_purchase()
            & all_non_empty("customer_id")
            & F.col("invoice_date").isNotNull()
        )
        .select("customer_id", month_start("invoice_date").alias("month"))
        .distinct()
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    )
    category = rating_category(mean_rating("stars", "rated"), rules)
    counts = (
        active_months.join(author_totals(reviews), "customer_id", "left")
        .withColumn(
            "sentiment", F.when(F.col("rated") > 0, category).otherwise("Unrated")
        )
        .groupBy("cohort", "sentiment", "month")
        .agg(F.count("*").alias("active_customers"))
    )
    cohort_window = Window.partitionBy("cohort", "sentiment").orderBy("month")
    cohort_size = F.first("active_customers").over(cohort_window)
    return counts.withColumn("cohort_size", cohort_size).select(
        month_label("cohort").alias("cohort_month"),
        "sentiment",
        (month_number("month") - month_number("cohort")).alias("months_since"),
        "active_customers",
        "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def match_returns(sales: DataFrame) -> DataFrame:
    """Match each return to the customer's latest purchase of that article on or before that day.

    Same-day ties are broken by the highest invoice number. Unmatched returns have null purchase
    columns.
    """
    join_keys = ["customer_id", "stock_code", "invoice_date"]
    is_return = F.col("quantity") < 0
    daily_activity = (
        sales.filter(
            all_non_empty("customer_id", "stock_code")
            & F.col("invoice_date").isNotNull()
        )
        .groupBy(*join_keys)
        .agg(
            F.bool_or(is_return).alias("returned"),
            F.max(F.when(is_purchase(), F.struct("invoice_date", "invoice_no"))).alias(
                "purchase"
            ),
        )
    )
    history_window = Window.partitionBy("customer_id", "stock_code").orderBy(
        "invoice_date"
    )
    matches = daily_activity.withColumn(
        "purchase", F.max("purchase").over(history_window)
    ).filter("returned")
    return many_to_one_join(
        sales.filter(is_return), materialize(matches), join_keys, "left"
    ).select(
        "invoice_no",
        *join_keys,
        "quantity",
        F.col("purchase.invoice_no").alias("purchase_invoice_no"),
        F.col("purchase.invoice_date").alias("purchase_date"),
        F.datediff("invoice_date", "purchase.invoice_date").alias("days_kept"),
    )


def _daily_customer_totals(sales: DataFrame, agg_expr: Column) -> DataFrame:
    """Aggregate sales by known customer and `day` (days since the Unix epoch)."""
    valid_sales = sales.filter(
        all_non_empty("customer_id") & F.col("invoice_date").isNotNull()
    )
    return valid_sales.groupBy(
        "customer_id", F.unix_date("invoice_date").alias("day")
    ).agg(agg_expr)


def _dated_reviews(reviews: DataFrame) -> DataFrame:
    keyed = key_by_customer(reviews).filter(all_non_empty("customer_id"))
    return keyed.dropna(subset="timestamp_ms").withColumn(
        "day", epoch_day(F.col("timestamp_ms"))
    )


def _window_up_to_day(offset: int) -> WindowSpec:
    """Return a per-customer window over all rows up to the current `day` plus `offset`."""
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    return customer_window.rangeBetween(Window.unboundedPreceding, offset)


def latest_rating_at_sale(sales: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the customer's latest rating before each sales day. Ties go to the lowest rating."""
    daily_sales = _daily_customer_totals(
        sales, zero_if_null(F.sum("quantity")).alias("total_quantity")
    )
    latest = F.max(
        F.struct("timestamp_ms", (-F.col("rating")).alias("severity"), "rating")
    )
    daily_reviews = (
        _dated_reviews(reviews)
        .filter(finite_rating().isNotNull())
        .groupBy("customer_id", "day")
        .agg(F.count("*").alias("reviews"), latest.alias("latest"))
    )
    prior_days = _window_up_to_day(-1)
    timeline = daily_sales.unionByName(
        daily_reviews, allowMissingColumns=True
    ).withColumns(
        {
            "reviews": F.sum("reviews").over(prior_days),
            "latest": F.max("latest").over(prior_days),
        }
    )
    return timeline.filter(F.col("total_quantity").isNotNull()).select(
        "customer_id",
        F.date_from_unix_date("day").alias("invoice_date"),
        "total_quantity",
        zero_if_null("reviews").alias("earlier_reviews"),
        F.col("latest.timestamp_ms").alias("last_review_ms"),
        F.col("latest.rating").alias("last_rating"),
    )


def sales_around_reviews(
    sales: DataFrame, reviews: DataFrame, days: int = 90
) -> DataFrame:
    """Sum customer spend in the `days` before and after each review, grouped by star rating."""
    daily_sales = _daily_customer_totals(sales, F.sum(line_amount()).alias("amount"))
    daily_reviews = (
        _dated_reviews(reviews)
        .filter(has_valid_rating())
        .groupBy("customer_id", "day", rounded_rating().alias("stars"))
        .agg(F.count("*").alias("reviews"))
    )

    def cumulative_spend(offset: int) -> Column:
        return zero_if_null(F.sum("amount").over(_window_up_to_day(offset)))

    timeline = daily_sales.unionByName(
        daily_reviews, allowMissingColumns=True
    ).withColumns(
        {
            "sales_before": cumulative_spend(-1) - cumulative_spend(-1 - days),
            "sales_after": cumulative_spend(days) - cumulative_spend(0),
        }
    )
    totals = [
        F.sum(F.col(name) * F.col("reviews")).cast("double").alias(name)
        for name in ("sales_before", "sales_after")
    ]
    review_rows = timeline.filter(F.col("stars").isNotNull())
    return review_rows.groupBy("stars").agg(
        F.sum("reviews").alias("review_count"), *totals
    )
