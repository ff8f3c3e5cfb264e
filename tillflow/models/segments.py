"""Customer segmentation by purchase recency, frequency and quantity."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.measures import is_purchase
from tillflow.functions.text import all_non_empty
from tillflow.models.layout import TRAINING_TASKS, repartition_deterministically
from tillflow.session import run_concurrently
from tillflow.settings import Period
from tillflow.sources.scratch import materialize


def segment_customers(
    sales: DataFrame,
    period: Period = Period(),
    segments: int = 5,
    starts: int = 3,
    tasks: int = TRAINING_TASKS,
) -> DataFrame:
    """Return each customer's recency, purchase days, total quantity and resulting `segment`.

    K-means can converge to a poor local optimum, so it runs `starts` times and the model with the
    lowest training cost is kept. The result depends on the number of training `tasks`, but not on
    the input partitioning.
    """
    customers = materialize(
        sales.filter(period.contains() & is_purchase() & all_non_empty("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(period.end), F.max("invoice_date")).alias(
                "days_since_purchase"
            ),
            F.count_distinct("invoice_date").alias("purchase_days"),
            F.sum("quantity").alias("total_quantity"),
        )
    )
    if customers.isEmpty():
        return customers.withColumn("segment", F.lit(0))
    feature_cols = [
        F.col("days_since_purchase"),
        F.log("purchase_days"),
        F.log("total_quantity"),
    ]
    features = _standardize_features(customers, feature_cols)
    customer_features = repartition_deterministically(
        customers, tasks, "customer_id"
    ).withColumn("features", features)
    estimators = [
        KMeans(k=segments, seed=seed, tol=0.01, predictionCol="segment")
        for seed in range(starts)
    ]
    fit_jobs = [partial(estimator.fit, customer_features) for estimator in estimators]
    models = run_concurrently(sales.sparkSession, *fit_jobs)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(customer_features).drop("features")


def _standardize_features(df: DataFrame, feature_cols: list[Column]) -> Column:
    """Return a vector of the features scaled to mean 0 and variance 1. Constant ones become 0."""
    moments = [
        F.struct(
            F.avg(feature),
            F.when(F.min(feature) < F.max(feature), F.stddev_pop(feature)),
        )
        for feature in feature_cols
    ]
    scaled = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(feature_cols, df.agg(*moments).first())
    ]
    return array_to_vector(F.array(*scaled))
