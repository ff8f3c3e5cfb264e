"""Queries that each fit and apply a model in a single call."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.models import (
    churn,
    forecast,
    linking,
    recommend,
    regression,
    segments,
    sentiment,
    topics,
)
from tillflow.settings import Period
from tillflow.sources.dataset import Dataset


def review_sentiment_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a sentiment model on the text of earlier reviews and score later ones."""
    return sentiment.score_later_reviews(Dataset(spark, folder).reviews())


def sales_rating_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Regress sales on rating, controlling for review count."""
    dataset = Dataset(spark, folder)
    return regression.sales_rating_regression(
        dataset.sales(Period()), dataset.reviews()
    )


def product_churn_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each product's probability of having no sales in Q4 2011."""
    dataset = Dataset(spark, folder)
    return churn.score_product_churn(dataset.sales(), dataset.reviews())


def forecast_daily_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast and actual daily quantity per country for December 2011."""
    return forecast.forecast_daily_quantity(Dataset(spark, folder).sales())


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and quantity."""
    return segments.segment_customers(Dataset(spark, folder).sales())


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten products per customer, excluding previous purchases."""
    return recommend.recommend_products(Dataset(spark, folder).sales())


def complaint_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each low-rated review its dominant topic."""
    return topics.complaint_topics(Dataset(spark, folder).reviews())


def link_listings_to_products(spark: SparkSession, folder: str) -> DataFrame:
    """Link each reviewed listing to the best-matching product in the sales data."""
    dataset = Dataset(spark, folder)
    return linking.link_listings(dataset.sales(), dataset.reviews())
