"""Product queries: best sellers, ratings, the catalog and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import baskets, catalog, products
from tillflow.settings import Period
from tillflow.sources.dataset import Dataset
from tillflow.sources.tables import Lake


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with the highest total sales."""
    return products.top_products(Dataset(spark, folder).sales(Period()))


def top_products_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's ten products with the highest total sales."""
    return products.top_products_by_country(Dataset(spark, folder).sales(Period()))


def product_sales_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all products by sales and compute their cumulative share."""
    return products.sales_shares(Dataset(spark, folder).sales(Period()))


def review_sales_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation between review count and total sales across products."""
    dataset = Dataset(spark, folder)
    return products.review_sales_correlation(dataset.sales(Period()), dataset.reviews())


def sentiment_vs_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Compare sales of high-rated and low-rated products."""
    dataset = Dataset(spark, folder)
    return products.sentiment_vs_sales(dataset.sales(Period()), dataset.reviews())


def churn_risk_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return low-rated products whose sales fell in the last month of the period."""
    dataset = Dataset(spark, folder)
    return products.churn_risk_products(dataset.sales(), dataset.reviews())


def product_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Write sales, return, buyer and rating metrics for each product."""
    dataset = Dataset(spark, folder)
    table = Lake.scratch(spark).table("products")
    return table.replace(
        products.product_scorecard(dataset.sales(Period()), dataset.reviews())
    )


def rating_summary_once_per_buyer(spark: SparkSession, folder: str) -> DataFrame:
    """Return product ratings with buyers deduplicated so repeat buyers are not overweighted."""
    dataset = Dataset(spark, folder)
    return products.rating_once_per_buyer(dataset.sales(Period()), dataset.reviews())


def product_rating_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's monthly rating, with new alerts flagged."""
    dataset = Dataset(spark, folder)
    return products.rating_by_month(dataset.sales(Period()), dataset.reviews())


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stock code's most common name and median price."""
    return catalog.product_catalog(Dataset(spark, folder).sales())


def product_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group stock codes that identify the same product across name and code changes."""
    return catalog.identity_groups(Dataset(spark, folder).sales())


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Return product pairs that co-occur on invoices, with their lift."""
    return baskets.bought_together(Dataset(spark, folder).sales())


def product_copurchase_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return baskets.copurchase_rank(Dataset(spark, folder).sales())


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return frequent itemsets of any size for products bought together."""
    return baskets.frequent_itemsets(Dataset(spark, folder).sales())
