"""Summary table and time series queries for the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.jobs import summarize
from tillflow.jobs.inspection import preview
from tillflow.operators import listings, summaries, trends
from tillflow.operators.pairs import CountedPairs
from tillflow.settings import Period
from tillflow.sources.dataset import Dataset
from tillflow.sources.tables import Lake
from tillflow.sources.warehouse import WarehouseDatabase


def _load_pairs(spark: SparkSession, folder: str) -> CountedPairs:
    dataset = Dataset(spark, folder)
    return CountedPairs(dataset.sales(Period()), dataset.reviews())


def _write_summary(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return summarize.write_summary(
        name, _load_pairs(spark, folder), Lake.scratch(spark).table(name)
    )


def quantity_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Write the net quantity of joined sales and reviews per country."""
    return _write_summary(spark, folder, "country")


def quantity_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Write the net quantity of joined sales and reviews per day."""
    return _write_summary(spark, folder, "date")


def quantity_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Write and preview the net quantity of joined sales and reviews per weekday."""
    summary = _write_summary(spark, folder, "weekday")
    preview(summary)
    return summary


def quantity_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Write the net quantity of joined sales and reviews per month."""
    return _write_summary(spark, folder, "month")


def quantity_by_country_item(spark: SparkSession, folder: str) -> DataFrame:
    """Write the net quantity of joined sales and reviews per country and product."""
    return _write_summary(spark, folder, "country_item")


def rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write each product's rating and Good/Bad category, based on its buyers' reviews."""
    return _write_summary(spark, folder, "rating")


def refresh_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Write all five summaries from the same input snapshot and return their union."""
    tables = summarize.refresh_summaries(
        _load_pairs(spark, folder), Lake.scratch(spark)
    )
    return summaries.stack_summaries(tables)


def serve_summaries_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the five summaries as catalog tables, and read them back by name with SQL."""
    tables = summarize.refresh_summaries(
        _load_pairs(spark, folder), WarehouseDatabase.scratch(spark)
    )
    return summaries.stack_summaries(tables)


def rating_summary_by_linked_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Write each product's rating and Good/Bad category, based on its linked listings' reviews."""
    dataset = Dataset(spark, folder)
    table = Lake.scratch(spark).table("ratings")
    inputs = dataset.buyer_reviews(), dataset.listing_links(), dataset.sales()
    return table.replace(listings.rating_by_linked_listing(*inputs))


def summarize_joined_table(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the joined table, write its five summaries and return their union."""
    dataset = Dataset(spark, folder)
    lake = Lake.scratch(spark)
    return summaries.stack_summaries(
        summarize.join_and_refresh(dataset.sales(), dataset.reviews(), lake)
    )


def low_rating_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return products whose average rating is below the alert threshold."""
    return summaries.low_rating_alerts(
        _load_pairs(spark, folder).weighted("description")
    )


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales cube over the country, month and weekday dimensions."""
    return trends.sales_cube(Dataset(spark, folder).sales(Period()))


def monthly_sales_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each product's monthly sales month over month and year over year."""
    return trends.monthly_sales_growth(Dataset(spark, folder).sales())


def daily_quantity_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled daily quantity per country with moving averages."""
    return trends.daily_quantity_trend(Dataset(spark, folder).sales())


def quantity_by_weekday_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Return line count and quantity per weekday and hour from the sales topic."""
    return trends.quantity_by_weekday_hour(Dataset(spark, folder).sales_messages())
