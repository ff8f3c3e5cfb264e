"""Sketches and sampling for dashboards that refresh too often for exact aggregation."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.dates import month_label, month_start
from tillflow.functions.measures import is_purchase, zero_if_null
from tillflow.functions.text import all_non_empty
from tillflow.operators.products import sales_by
from tillflow.operators.skew import many_to_one_join, running_sums
from tillflow.sources.scratch import materialize

# Per-partition sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def buyers_rollup(sales: DataFrame) -> DataFrame:
    """Estimate distinct buyers per product and month, per product, and overall.

    One HyperLogLog sketch is built per product and month, then merged for the higher rollup levels.
    The standard error is about 1.6%.
    """
    sketches = (
        sales.filter(is_purchase() & all_non_empty("customer_id", "description"))
        .dropna(subset="invoice_date")
        .groupBy("description", month_start("invoice_date").alias("month"))
        .agg(F.hll_sketch_agg("customer_id").alias("sketch"))
    )
    buyer_count = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers")
    rolled_up = sketches.rollup("description", "month").agg(buyer_count)
    return rolled_up.withColumn("month", month_label("month"))


def invoice_value_quantiles(sales: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of positive invoice values per country."""
    invoice_totals = sales_by(
        sales.filter(all_non_empty("invoice_no")), "country", "invoice_no"
    )
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        F.col("total_sales").cast("double"),
        [percentile / 100 for percentile in percentiles],
        ceil(1 / rank_error),
    )
    return (
        invoice_totals.filter(F.col("total_sales") > 0)
        .groupBy("country")
        .agg(
            F.count("*").alias("invoice_count"),
            *[
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ],
        )
    )


def frequent_products(
    sales: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find products on at least `share` of all lines, using a fixed-size frequent-items sketch.

    Each count is accurate to within `error` times the total line count. There are no false
    negatives, and false positives are at most twice `error` below `share`.
    """
    if not 0 < error < share / 2:
        raise ValueError("the error must be above 0 and below half the share")
    max_items_tracked = ceil(4 / error)
    min_share = share - error
    sketches = (
        sales.filter(all_non_empty("description"))
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("lines"),
            _call_sketch_function("accumulate", "description", max_items_tracked).alias(
                "sketch"
            ),
        )
    )
    # Spark fails when combining zero sketches. Grouping by a constant avoids that on empty input.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.sum("lines").alias("lines"),
        _call_sketch_function("combine", "sketch", max_items_tracked).alias("sketch"),
    )
    top_k = _call_sketch_function("estimate", "sketch", ceil(2 / min_share))
    candidates = merged.select(
        "lines", F.inline(top_k).alias("description", "line_count")
    )
    return candidates.filter(F.col("line_count") >= min_share * F.col("lines")).drop(
        "lines"
    )


def _call_sketch_function(operation: str, column: str, num_items: int) -> Column:
    """Call one of Spark's `approx_top_k_*` functions, which have no Python wrappers."""
    return F.call_function(f"approx_top_k_{operation}", F.col(column), F.lit(num_items))


def sample_invoices(sales: DataFrame, one_in: int = 20, seed: int = 0) -> DataFrame:
    """Sample invoices, stratified by country, and return all their lines with a sampling `weight`.

    Exactly one in `one_in` invoices is selected per country, rounded up. Invoices are ordered by a
    seeded hash, so the sample does not depend on row order. Only each country's cutoff invoice is
    joined back, which avoids shuffling the lines.
    """
    sort_key = F.struct(
        F.xxhash64(F.lit(seed), "country", "invoice_no").alias("hash"), "invoice_no"
    )
    valid_sales = sales.filter(all_non_empty("invoice_no"))
    lines = valid_sales.withColumns({"stratum": F.struct("country"), "draw": sort_key})
    invoices = (
        lines.select("stratum", "draw").distinct().withColumn("invoices", F.lit(1))
    )
    population = F.col("overall_invoices")
    sample_size = F.ceil(population / one_in)
    cutoffs = materialize(
        running_sums(invoices, ["stratum"], ["draw"], ["invoices"])
        .filter(F.col("running_invoices") == sample_size)
        .select(
            "stratum",
            F.col("draw").alias("cutoff"),
            (population / sample_size).alias("weight"),
        )
    )
    sample = many_to_one_join(lines, cutoffs, ["stratum"]).filter(
        F.col("draw") <= F.col("cutoff")
    )
    return sample.select(*sales.columns, "weight")


def sampled_invoice_totals(sample: DataFrame) -> DataFrame:
    """Return the line count, total quantity and weight of each sampled invoice."""
    return sample.groupBy("country", "invoice_no").agg(
        F.count("*").alias("line_count"),
        zero_if_null(F.sum("quantity")).alias("total_quantity"),
        F.max("weight").alias("weight"),
    )
