"""Forecast daily sales quantity per country for the coming weeks."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.measures import zero_if_null
from tillflow.settings import Period
from tillflow.sources.scratch import materialize

# Use whole weeks so that every weekday has equal weight.
_QUARTER = timedelta(weeks=13)
_YEAR = timedelta(weeks=52)


def forecast_daily_quantity(
    sales: DataFrame,
    history: Period = Period(end=date(2011, 11, 30)),
    horizon_days: int = 31,
) -> DataFrame:
    """Return the forecast and actual quantity per country for the days after `history`.

    Most countries have too few sales to model individually. Total sales are therefore forecast
    from their level, seasonality and weekday pattern, then allocated by each country's share of
    the last year. If there were no sales on the same date a year earlier, the shop is assumed to
    be closed.
    """
    horizon = Period(
        history.end + timedelta(days=1), history.end + timedelta(days=horizon_days)
    )
    daily_sales = materialize(
        sales.filter(
            Period(history.start, horizon.end).contains() & F.col("country").isNotNull()
        )
        .groupBy("country", F.col("invoice_date").alias("sale_date"))
        .agg(zero_if_null(F.sum("quantity")).alias("units"))
    )
    historical_sales = daily_sales.filter(history.contains("sale_date"))
    overall_stats = historical_sales.agg(
        _overall_seasonality(history, horizon)
    ).scalar()
    country_totals = historical_sales.groupBy("country").agg(
        _total_units(_trailing_period(_YEAR, history)).alias("last_year")
    )
    country_share = F.try_divide("last_year", overall_stats["last_year"])
    expected_units = (
        country_share
        * overall_stats["level"]
        * overall_stats["weekday_factors"][F.weekday("sale_date")]
    )
    is_closed = F.array_contains(
        overall_stats["closing_days"], F.add_months("sale_date", -12)
    )
    forecasts = country_totals.withColumn(
        "sale_date", F.explode(horizon.days())
    ).withColumn(
        "forecast_quantity",
        F.when(is_closed, 0.0).otherwise(F.greatest(expected_units, F.lit(0.0))),
    )
    return forecasts.join(daily_sales, ["country", "sale_date"], "left").select(
        "country",
        "sale_date",
        zero_if_null("units").alias("actual_quantity"),
        "forecast_quantity",
    )


def _trailing_period(length: timedelta, period: Period) -> Period:
    return Period(
        max(period.start, period.end - length + timedelta(days=1)), period.end
    )


def _year_before(period: Period) -> Period:
    return Period(period.start - _YEAR, period.end - _YEAR)


def _total_units(period: Period) -> Column:
    return zero_if_null(F.sum(F.when(period.contains("sale_date"), F.col("units"))))


def _daily_mean(period: Period) -> Column:
    return _total_units(period) / ((period.end - period.start).days + 1)


def _baseline_level(history: Period, horizon: Period) -> Column:
    """Average the last quarter's daily mean with a seasonal estimate.

    The seasonal estimate is the same weeks a year earlier, scaled by year-over-year growth.
    """
    recent_mean = _daily_mean(_trailing_period(_QUARTER, history))
    last_half_year = _trailing_period(2 * _QUARTER, history)
    base_period = _year_before(last_half_year)
    seasonal_mean = (
        _daily_mean(_year_before(horizon))
        * _total_units(last_half_year)
        / _total_units(base_period)
    )
    has_last_year = (F.min("sale_date") <= base_period.start) & (
        _total_units(base_period) > 0
    )
    return F.when(has_last_year, (recent_mean + seasonal_mean) / 2).otherwise(
        recent_mean
    )


def _overall_seasonality(history: Period, horizon: Period) -> Column:
    """Aggregate the shop-wide level, weekday factors, trailing-year units and closing days.

    Days without sales only indicate closures when they are rare.
    """
    units_by_weekday = [
        F.sum(F.when(F.weekday("sale_date") == day, F.col("units"))) for day in range(7)
    ]
    weekday_factors = [
        F.try_divide(7 * units, F.sum("units")) for units in units_by_weekday
    ]
    no_sales_days = F.array_except(history.days(), F.collect_set("sale_date"))
    return F.struct(
        _baseline_level(history, horizon).alias("level"),
        F.array(*weekday_factors).alias("weekday_factors"),
        _total_units(_trailing_period(_YEAR, history)).alias("last_year"),
        F.when(
            F.size(no_sales_days) < 0.05 * F.size(history.days()), no_sales_days
        ).alias("closing_days"),
    )
