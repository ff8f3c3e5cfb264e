"""Predict which products will stop selling in the next quarter."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.dates import is_written_before
from tillflow.functions.measures import has_valid_rating, is_purchase, zero_if_null
from tillflow.functions.text import all_non_empty
from tillflow.operators.pairs import key_by_customer
from tillflow.operators.skew import skew_aware_join
from tillflow.sources.scratch import materialize


def score_product_churn(
    sales: DataFrame,
    reviews: DataFrame,
    as_of: date = date(2011, 10, 1),
    past_quarters: int = 4,
) -> DataFrame:
    """Estimate the churn probability of each product purchased in the quarter before `as_of`.

    A product churns if it has no purchases in the next quarter. A logistic regression is trained
    on earlier quarterly cutoffs, so no data from `as_of` onwards leaks into `churn_score`.
    `churned` holds the actual outcome, for evaluation.
    """
    cutoffs = F.array(
        *[F.add_months(F.lit(as_of), -3 * lag) for lag in range(past_quarters + 1)]
    )
    purchases = sales.filter(is_purchase() & all_non_empty("description")).dropna(
        subset="invoice_date"
    )
    ratings = _average_buyer_ratings(purchases, reviews, cutoffs)
    history = _sales_history(purchases, cutoffs)
    examples = materialize(history.join(ratings, ["description", "cutoff"], "left"))
    features = _feature_columns()
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    label = F.col("churned").cast("double")
    examples = assembler.transform(examples.withColumns({**features, "label": label}))
    training_set = examples.filter(F.col("cutoff") < as_of)
    scoring_set = examples.filter(F.col("cutoff") == as_of)
    num_examples, num_churned = training_set.agg(
        F.count("*"), F.count_if("churned")
    ).first()
    if 0 < num_churned < num_examples:
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=0.01, predictionCol="churn_score"
        )
        scored = estimator.fit(training_set).transform(scoring_set)
    else:
        scored = scoring_set.withColumn(
            "churn_score", F.lit((num_churned + 1) / (num_examples + 2))
        )
    return scored.select("description", "churned", "churn_score")


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions by name.

    A long period without sales is a stronger signal for a product that used to sell frequently.
    """
    idle_days = F.datediff("cutoff", "last_sold")
    avg_gap_days = (F.datediff("last_sold", "first_sold") + 30) / F.col("selling_days")
    return {
        "log_idle_days": F.log(idle_days),
        "log_missed_days": F.log1p(idle_days / avg_gap_days),
        "log_usual_gap": F.log(avg_gap_days),
        "log_age": F.log(F.datediff("cutoff", "first_sold")),
        "log_last_month": F.log1p("last_month"),
        "log_last_quarter": F.log1p("last_quarter"),
        "log_quarter_before": F.log1p("quarter_before"),
        "is_rated": F.col("buyer_rating").isNotNull().cast("double"),
        "rating": zero_if_null("buyer_rating"),
    }


def _sold_in_months(start_offset: int, end_offset: int) -> Column:
    """Check whether the invoice date is in [`start_offset`, `end_offset`) months from the cutoff."""
    invoice_date = F.col("invoice_date")
    return (invoice_date >= F.add_months("cutoff", start_offset)) & (
        invoice_date < F.add_months("cutoff", end_offset)
    )


def _sales_history(purchases: DataFrame, cutoffs: Column) -> DataFrame:
    """Compute the sales history and churn label per cutoff and product sold in the prior quarter."""
    daily_counts = purchases.groupBy("description", "invoice_date").count()
    date_before_cutoff = F.when(
        F.col("invoice_date") < F.col("cutoff"), F.col("invoice_date")
    )

    def count_line_items(start_offset: int, end_offset: int) -> Column:
        return zero_if_null(
            F.sum(F.when(_sold_in_months(start_offset, end_offset), F.col("count")))
        )

    return (
        daily_counts.withColumn("cutoff", F.explode(cutoffs))
        .groupBy("description", "cutoff")
        .agg(
            F.min(date_before_cutoff).alias("first_sold"),
            F.max(date_before_cutoff).alias("last_sold"),
            F.count(date_before_cutoff).alias("selling_days"),
            count_line_items(-1, 0).alias("last_month"),
            count_line_items(-3, 0).alias("last_quarter"),
            count_line_items(-6, -3).alias("quarter_before"),
            (count_line_items(0, 3) == 0).alias("churned"),
        )
        .filter(F.col("last_quarter") > 0)
    )


def _average_buyer_ratings(
    purchases: DataFrame, reviews: DataFrame, cutoffs: Column
) -> DataFrame:
    """Average the pre-cutoff mean ratings of the prior quarter's buyers, per product and cutoff."""
    buyers = (
        purchases.withColumn("cutoff", F.explode(cutoffs))
        .filter(_sold_in_months(-3, 0))
        .select("customer_id", "cutoff", "description")
        .distinct()
    )
    customer_ratings = (
        key_by_customer(reviews.filter(has_valid_rating()))
        .withColumn("cutoff", F.explode(cutoffs))
        .filter(is_written_before(F.col("cutoff")))
        .groupBy("customer_id", "cutoff")
        .agg(F.avg("rating").alias("own_rating"))
    )
    buyer_ratings = skew_aware_join(buyers, customer_ratings, ["customer_id", "cutoff"])
    return buyer_ratings.groupBy("description", "cutoff").agg(
        F.avg("own_rating").alias("buyer_rating")
    )
