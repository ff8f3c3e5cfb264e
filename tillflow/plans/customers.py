"""Customer and review analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import customers, reviews
from tillflow.settings import Period
from tillflow.sources.dataset import Dataset


def customer_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's total spend, invoice count, recency and average rating."""
    dataset = Dataset(spark, folder)
    return customers.customer_scorecard(dataset.sales(), dataset.reviews())


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly cohort retention by customer sentiment (Good, Bad or Unrated)."""
    dataset = Dataset(spark, folder)
    return customers.cohort_retention(dataset.sales(Period()), dataset.reviews())


def match_returns_to_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Match each return line to its most likely original purchase."""
    return customers.match_returns(Dataset(spark, folder).sales())


def latest_rating_at_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest prior rating for each customer and invoice date (an as-of join)."""
    dataset = Dataset(spark, folder)
    return customers.latest_rating_at_sale(dataset.sales(), dataset.reviews())


def sales_around_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer spend in the 90 days before and after a review, by star rating."""
    dataset = Dataset(spark, folder)
    return customers.sales_around_reviews(dataset.sales(), dataset.reviews())


def listing_review_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return average ratings, star distribution, image count and helpful votes per listing."""
    return reviews.listing_summary(Dataset(spark, folder).reviews())


def most_helpful_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listing's top three low-rated reviews by helpful votes."""
    return reviews.most_helpful_complaints(Dataset(spark, folder).reviews())


def complaint_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each term's document frequency in low-rated reviews with that in other reviews."""
    return reviews.complaint_terms(Dataset(spark, folder).reviews())
