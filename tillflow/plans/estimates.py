"""Approximate aggregation and sampling queries."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import estimates
from tillflow.settings import Period
from tillflow.sources.dataset import Dataset
from tillflow.sources.tables import Lake


def approx_buyers_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct buyer counts per product and month, per product and overall."""
    return estimates.buyers_rollup(Dataset(spark, folder).sales(Period()))


def approx_invoice_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate percentiles of invoice value per country."""
    return estimates.invoice_value_quantiles(Dataset(spark, folder).sales(Period()))


def approx_frequent_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return products that appear on at least 0.5% of sales lines, with approximate counts."""
    return estimates.frequent_products(Dataset(spark, folder).sales())


def sample_sales_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Write a deterministic 5% invoice sample, stratified by country, and return invoice totals."""
    sample = estimates.sample_invoices(Dataset(spark, folder).sales())
    return estimates.sampled_invoice_totals(
        Lake.scratch(spark).table("sample").replace(sample)
    )
