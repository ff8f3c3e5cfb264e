"""Data quality audits of the sales table and its join to reviews."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.jobs.inspection import inspect_table
from tillflow.operators import audits
from tillflow.operators.decode import decode_sales
from tillflow.settings import Period
from tillflow.sources.dataset import Dataset


def profile_sales_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data type, null count and distinct count of each sales table column."""
    return inspect_table(Dataset(spark, folder).sales_table.read(spark))


def repeated_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate lines in the sales table."""
    return audits.repeated_lines(Dataset(spark, folder).sales())


def reconcile_topic_with_table(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each invoice in the sales topic against the sales table."""
    dataset = Dataset(spark, folder)
    return audits.reconcile_invoices(
        decode_sales(dataset.sales_messages()), dataset.sales()
    )


def join_inflation_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how unmatched rows and fan-out in the customer join affect monthly quantity."""
    dataset = Dataset(spark, folder)
    return audits.join_inflation(dataset.sales(Period()), dataset.reviews())


def customer_join_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each customer appears in sales, reviews or both, and their join fan-out."""
    dataset = Dataset(spark, folder)
    return audits.join_coverage(dataset.sales(), dataset.reviews())


def split_customer_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find inconsistently formatted customer IDs and count the resulting missed join matches."""
    dataset = Dataset(spark, folder)
    return audits.find_customer_key_variants(dataset.sales(), dataset.reviews())
