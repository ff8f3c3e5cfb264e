"""Data quality reports for the tables and the join between them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.dates import month_label, month_start
from tillflow.functions.measures import zero_if_null
from tillflow.functions.text import all_non_empty, normalize_customer_id
from tillflow.operators.pairs import author_totals
from tillflow.operators.skew import skew_aware_join


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type and exact row, null and distinct counts."""
    renamed = df.toDF(*[f"column_{position}" for position in range(len(df.columns))])
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(column).isNull()).alias("null_count"),
            F.count_distinct(column).alias("distinct_count"),
        )
        for column, (name, data_type) in zip(renamed.columns, df.dtypes)
    ]
    return renamed.agg(F.array(*column_stats).alias("facts")).select(F.inline("facts"))


def repeated_lines(sales: DataFrame) -> DataFrame:
    """Return duplicate sales lines with their number of `copies` and the excess quantity."""
    duplicates = (
        sales.groupBy(*sales.columns)
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return duplicates.withColumn(
        "excess_quantity", zero_if_null("quantity") * (F.col("copies") - 1)
    )


def _invoice_totals(sales: DataFrame, prefix: str) -> DataFrame:
    return (
        sales.filter(all_non_empty("invoice_no"))
        .groupBy("invoice_no")
        .agg(
            F.count("*").alias(f"{prefix}_count"),
            F.sum("quantity").alias(f"{prefix}_quantity"),
        )
    )


def reconcile_invoices(source: DataFrame, target: DataFrame) -> DataFrame:
    """Mark each source invoice as `missing`, `equal` or `different` in the target table."""
    target_totals = _invoice_totals(target, "stored")
    totals = _invoice_totals(source, "message").join(
        target_totals, "invoice_no", "left"
    )
    same_count = F.col("message_count") == F.col("stored_count")
    same_quantity = F.col("message_quantity") == F.col("stored_quantity")
    status = (
        F.when(F.col("stored_count") == 0, "missing")
        .when(same_count & same_quantity, "equal")
        .otherwise("different")
    )
    return totals.fillna(0).withColumn("status", status)


def join_inflation(sales: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compare the monthly quantity sold, matched by the join, and inflated by join fan-out."""
    monthly_sales = sales.groupBy(
        "customer_id", month_start("invoice_date").alias("month")
    ).agg(F.count("*").alias("lines"), zero_if_null(F.sum("quantity")).alias("units"))
    review_count = zero_if_null("written")
    return (
        skew_aware_join(monthly_sales, author_totals(reviews), ["customer_id"], "left")
        .groupBy("month")
        .agg(
            F.sum("units").alias("sold_quantity"),
            F.sum(F.when(review_count > 0, F.col("units")).otherwise(0)).alias(
                "reviewed_quantity"
            ),
            F.sum(F.col("units") * review_count).alias("joined_quantity"),
            F.sum(F.col("lines") * review_count).alias("joined_rows"),
        )
        .withColumn("month", month_label("month"))
    )


def join_coverage(sales: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the line, review and pair counts for each join key, and which tables contain it."""
    buyers = sales.dropna(subset="customer_id").groupBy("customer_id").count()
    line_count = zero_if_null("count")
    review_count = zero_if_null("written")
    found_in = (
        F.when(line_count == 0, "reviews_only")
        .when(review_count == 0, "sales_only")
        .otherwise("both")
    )
    return buyers.join(author_totals(reviews), "customer_id", "full").select(
        "customer_id",
        line_count.alias("line_count"),
        review_count.alias("review_count"),
        (line_count * review_count).alias("pair_count"),
        found_in.alias("found_in"),
    )


def pairs_per_message(joined: DataFrame) -> DataFrame:
    """Count the joined rows per sales message. The input must include `msg_offset`."""
    return joined.groupBy("msg_offset", "customer_id").agg(
        F.count("*").alias("pair_count")
    )


def find_customer_key_variants(sales: DataFrame, reviews: DataFrame) -> DataFrame:
    """Find customer IDs with multiple spellings and count the pairs an exact join misses."""
    line_count = F.sum("line_count")
    review_count = F.sum("review_count")
    pair_count = F.sum("pair_count")
    return (
        join_coverage(sales, reviews)
        .withColumn("customer_id", normalize_customer_id(F.col("customer_id")))
        .dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("spellings"),
            line_count.alias("line_count"),
            review_count.alias("review_count"),
            (line_count * review_count - pair_count).alias("missed_pairs"),
        )
        .filter(F.col("spellings") > 1)
    )
