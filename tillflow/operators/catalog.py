"""Product catalog data derived from sales lines: names, prices, renames and stock code changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.measures import has_valid_price
from tillflow.functions.text import all_non_empty
from tillflow.operators.graph import connected_components
from tillflow.operators.skew import skew_aware_join, running_sums
from tillflow.sources.scratch import materialize


def product_catalog(sales: DataFrame) -> DataFrame:
    """Return each stock code's most common name, name count, sale date range and median price.

    Case and surrounding spaces are ignored, as are lines without a code, a name or a valid price.
    """
    normalized = {name: F.upper(F.trim(name)) for name in ("stock_code", "description")}
    valid_sales = (
        sales.filter(has_valid_price())
        .withColumns(normalized)
        .filter(all_non_empty(*normalized))
    )
    variants = materialize(
        valid_sales.groupBy("stock_code", "description", "unit_price").agg(
            F.count("*").alias("lines"),
            F.min("invoice_date").alias("first_sold"),
            F.max("invoice_date").alias("last_sold"),
        )
    )
    date_aggs = [
        F.min("first_sold").alias("first_sold"),
        F.max("last_sold").alias("last_sold"),
    ]
    names = variants.groupBy("stock_code", "description").agg(
        F.sum("lines").alias("lines"), *date_aggs
    )
    articles = names.groupBy("stock_code").agg(
        F.min_by("description", F.struct(-F.col("lines"), "description")).alias(
            "description"
        ),
        F.count("*").alias("name_count"),
        *date_aggs,
    )
    return articles.join(_median_prices(variants), "stock_code")


def _median_prices(variants: DataFrame) -> DataFrame:
    """Compute exact medians from counts per price, so no task holds all of an article's prices."""
    price_counts = variants.groupBy("stock_code", "unit_price").agg(
        F.sum("lines").alias("lines")
    )
    cumulative = running_sums(price_counts, ["stock_code"], ["unit_price"], ["lines"])
    upper_rank = F.col("running_lines")
    lower_rank = F.col("running_lines") - F.col("lines")
    median_rows = cumulative.filter(
        F.col("overall_lines").between(2 * lower_rank, 2 * upper_rank)
    )
    return median_rows.groupBy("stock_code").agg(
        F.avg("unit_price").alias("median_price")
    )


def identity_groups(sales: DataFrame) -> DataFrame:
    """Group stock codes that share a name, directly or transitively.

    Linking each code to the smallest code with the same name gives the same connected components
    as linking every pair, with only one edge per code and name.
    """
    valid_sales = sales.filter(
        has_valid_price() & all_non_empty("stock_code", "description")
    )
    code_names = materialize(valid_sales.select("stock_code", "description").distinct())
    min_codes = code_names.groupBy("description").agg(
        F.min("stock_code").alias("other")
    )
    linked = skew_aware_join(code_names, min_codes, ["description"])
    edges = linked.select(F.col("stock_code").alias("node"), "other")
    members = materialize(connected_components(edges))
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_code"), F.count("*").alias("group_size")
    )
    return skew_aware_join(members, groups, ["component"]).select(
        F.col("node").alias("stock_code"), "group_code", "group_size"
    )
