"""Sales time series. Windows run over aggregates, so the date range bounds their partition size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.dates import (
    month_label,
    month_number,
    month_start,
    parse_invoice_time,
    utc_date,
    utc_hour,
    weekday_name,
)
from tillflow.functions.measures import line_amount, zero_if_null
from tillflow.functions.numbers import parse_quantity
from tillflow.functions.records import evaluate_once
from tillflow.functions.text import empty_as_null
from tillflow.operators.decode import parse_sales_messages
from tillflow.operators.products import sales_by
from tillflow.settings import Period


def sales_cube(sales: DataFrame) -> DataFrame:
    """Cube line count, invoice count, quantity and sales by country, month and weekday.

    `rolled_up` is the grouping ID bitmask: 4 if country is rolled up, 2 for month, 1 for weekday.
    Lines are pre-aggregated by invoice because the cube expands each input row into eight.
    """
    invoices = sales.groupBy("country", "invoice_date", "invoice_no").agg(
        F.count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(line_amount()).alias("amount"),
    )
    labels = {
        "month": month_label("invoice_date"),
        "day_of_week": weekday_name("invoice_date"),
    }
    cube = (
        invoices.withColumns(labels)
        .cube("country", *labels)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("lines").alias("line_count"),
            F.count_distinct(empty_as_null("invoice_no")).alias("invoice_count"),
            zero_if_null(F.sum("units")).alias("total_quantity"),
            F.sum("amount").cast("double").alias("total_sales"),
        )
    )
    return cube.select("rolled_up", *cube.drop("rolled_up").columns)


def monthly_sales_growth(sales: DataFrame, period: Period = Period()) -> DataFrame:
    """Return monthly product sales with prior-month and year-ago sales, growth and a running total.

    A comparison month is 0 if it has no sales, or null if it precedes the period.
    """
    first_day = month_start("invoice_date").alias("first_day")
    monthly = sales_by(sales.filter(period.contains()), "description", first_day)
    month_index = month_number("first_day") - month_number(F.lit(period.start))
    monthly = monthly.withColumn("age", month_index)
    window = Window.partitionBy("description").orderBy("age")

    def get_lagged_sales(months: int) -> Column:
        total = F.sum("total_sales").over(window.rangeBetween(-months, -months))
        return F.when(F.col("age") >= months, zero_if_null(total))

    with_lags = monthly.withColumns(
        {
            "previous_sales": get_lagged_sales(1),
            "year_ago_sales": get_lagged_sales(12),
            "running_sales": F.sum("total_sales").over(window),
        }
    )
    previous_sales = F.col("previous_sales")
    change = (F.col("total_sales") - previous_sales).cast("double")
    return with_lags.select(
        "description",
        month_label("first_day").alias("month"),
        F.col("total_sales").cast("double"),
        previous_sales.cast("double"),
        F.col("year_ago_sales").cast("double"),
        F.when(previous_sales > 0, change / previous_sales.cast("double")).alias(
            "growth"
        ),
        F.col("running_sales").cast("double"),
    )


def daily_quantities(sales: DataFrame, period: Period = Period()) -> DataFrame:
    """Return `total_quantity` per `country` and `sale_date` in the period, filling gaps with 0."""
    day = F.col("invoice_date")
    period_sales = sales.filter(period.contains())
    totals = period_sales.groupBy("country", day).agg(F.sum("quantity").alias("units"))
    window = Window.partitionBy("country").orderBy(day)
    # Each row's date range covers the gap after it; the first also extends to the period start.
    date_ranges = totals.withColumns(
        {
            "since": F.when(F.lag(day).over(window).isNull(), period.start).otherwise(
                day
            ),
            "until": F.coalesce(
                F.date_sub(F.lead(day).over(window), 1), F.lit(period.end)
            ),
        }
    )
    date_spine = date_ranges.withColumn(
        "sale_date", F.explode(F.sequence("since", "until"))
    )
    quantity = zero_if_null(F.when(F.col("sale_date") == day, F.col("units")))
    return date_spine.select("country", "sale_date", quantity.alias("total_quantity"))


def daily_quantity_trend(sales: DataFrame, period: Period = Period()) -> DataFrame:
    """Return gap-filled daily quantity per country with 7-day and 28-day moving averages."""
    window = Window.partitionBy("country").orderBy("sale_date")
    moving_averages = {
        f"avg_{days}_days": F.avg("total_quantity").over(
            window.rowsBetween(1 - days, 0)
        )
        for days in (7, 28)
    }
    return daily_quantities(sales, period).withColumns(moving_averages)


def quantity_by_weekday_hour(
    messages: DataFrame, period: Period = Period()
) -> DataFrame:
    """Return line count and quantity per weekday and hour. Only raw messages retain time of day."""
    parsed_sales = parse_sales_messages(messages).select(
        evaluate_once(parse_invoice_time(F.col("record.InvoiceDate"))).alias("sold_at"),
        parse_quantity(F.col("record.Quantity")).alias("quantity"),
    )
    return (
        parsed_sales.withColumn("invoice_date", utc_date(F.col("sold_at")))
        .filter(period.contains())
        .groupBy(
            weekday_name("invoice_date").alias("day_of_week"),
            utc_hour(F.col("sold_at")).alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("line_count"), F.sum("quantity").alias("total_quantity")
        )
    )
