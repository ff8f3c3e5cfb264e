"""Recommend products a customer has not bought yet, based on similar customers' purchases."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.measures import is_purchase
from tillflow.functions.text import all_non_empty
from tillflow.models.layout import TRAINING_TASKS, repartition_deterministically
from tillflow.operators.skew import skew_aware_join, running_sums, top_per_group
from tillflow.sources.scratch import materialize

# Cluster id for the global ranking, which covers all customers.
_GLOBAL_CLUSTER = -1
# Ranks are generated in pages of this size, so row size does not grow with a customer's purchases.
_PAGE_SIZE = 10_000


def recommend_products(
    sales: DataFrame,
    learn_before: date = date(2011, 10, 1),
    limit: int = 10,
    groups: int = 32,
    dimensions: int = 1 << 14,
    half_life_days: int = 90,
    tasks: int = TRAINING_TASKS,
) -> DataFrame:
    """Return the top unpurchased products for each customer with a purchase before `learn_before`.

    Customers are clustered by purchase history, and each cluster ranks products by their
    recency-weighted buyer count. `score` is the product's share of that demand. Customers who have
    bought nearly everything in their cluster's ranking fall back to the global ranking, with
    scores below 0.

    The model has `groups` centroids over `dimensions` hashed features, regardless of data size.
    Increase `groups` for more customers and `dimensions` for a larger catalog; the resulting matrix
    must fit in a task's memory. Rankings use actual stock codes, so hash collisions never merge
    two recommendations.

    Customers are not scored against every product, and this loses no recommendations: for a
    customer who has bought n products, the best `limit` others are within the top n + `limit` ranks.
    """
    purchases = sales.filter(is_purchase() & all_non_empty("customer_id", "stock_code"))
    age_days = F.datediff(F.lit(learn_before), F.max("invoice_date"))
    # Integer sums do not depend on the order of addition, so ties in demand stay exact.
    weight = F.ceil(F.pow(0.5, age_days / half_life_days) * 1_000_000) + 1
    interactions = materialize(
        purchases.filter(F.col("invoice_date") < learn_before)
        .groupBy("customer_id", "stock_code")
        .agg(weight.alias("weight"))
    )
    customers = _cluster_customers(interactions, groups, dimensions, tasks)
    rankings = materialize(_rank_products_by_cluster(interactions, customers))
    candidates = (
        skew_aware_join(
            _candidate_ranks(customers, rankings, limit), rankings, ["taste", "place"]
        )
        .groupBy("customer_id", "stock_code")
        .agg(F.max("score").alias("score"))
        .join(interactions, ["customer_id", "stock_code"], "left_anti")
    )
    order_by = [F.desc("score"), "stock_code"]
    recommendations = top_per_group(
        candidates, ["customer_id"], order_by, limit, "pick_rank"
    )
    return recommendations.select("customer_id", "pick_rank", "stock_code", "score")


def _cluster_customers(
    interactions: DataFrame, groups: int, dimensions: int, tasks: int
) -> DataFrame:
    """Return each customer's product count (`articles`) and cosine k-means cluster (`taste`)."""
    hashes = F.collect_set(F.pmod(F.xxhash64("stock_code"), F.lit(4 * dimensions)))
    customers = materialize(
        interactions.groupBy("customer_id").agg(
            F.count("*").alias("articles"), hashes.alias("hashes")
        )
    )
    if customers.isEmpty():
        return customers.select("customer_id", "articles", F.lit(0).alias("taste"))
    hashing_tf = HashingTF(
        numFeatures=dimensions, binary=True, inputCol="hashes", outputCol="features"
    )
    customer_features = hashing_tf.transform(
        repartition_deterministically(customers, tasks, "customer_id")
    )
    estimator = KMeans(
        k=groups, distanceMeasure="cosine", initMode="random", maxIter=10, seed=0
    )
    clustered = (
        estimator.setPredictionCol("taste")
        .fit(customer_features)
        .transform(customer_features)
    )
    return materialize(clustered.select("customer_id", "articles", "taste"))


def _rank_products_by_cluster(
    interactions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute each product's rank (`place`) and `score` per cluster (`taste`) and globally."""
    demand = (
        skew_aware_join(interactions, customers, ["customer_id"])
        .withColumn("taste", F.explode(F.array("taste", F.lit(_GLOBAL_CLUSTER))))
        .groupBy("taste", "stock_code")
        .agg(F.sum("weight").alias("demand"), F.lit(1).alias("entries"))
    )
    order_by = [F.desc("demand"), "stock_code"]
    demand_share = F.col("demand") / F.col("overall_demand")
    return running_sums(demand, ["taste"], order_by, ["entries", "demand"]).select(
        "taste",
        F.col("running_entries").alias("place"),
        "stock_code",
        F.when(F.col("taste") == _GLOBAL_CLUSTER, demand_share - 1)
        .otherwise(demand_share)
        .alias("score"),
    )


def _candidate_ranks(
    customers: DataFrame, rankings: DataFrame, limit: int
) -> DataFrame:
    """List the cluster (`taste`) and rank (`place`) of each customer's possible recommendations."""
    ranking_lengths = rankings.groupBy("taste").agg(F.max("place").alias("length"))
    max_rank = F.col("articles") + limit
    page_start = F.col("page")
    clusters_with_fallback = F.when(
        max_rank > F.col("length"), F.array("taste", F.lit(_GLOBAL_CLUSTER))
    )
    # There is one row per cluster, so the broadcast size is bounded.
    return (
        customers.join(F.broadcast(ranking_lengths), "taste")
        .withColumn(
            "taste", F.explode(clusters_with_fallback.otherwise(F.array("taste")))
        )
        .withColumn(
            "page", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_PAGE_SIZE)))
        )
        .withColumn(
            "place",
            F.explode(
                F.sequence(page_start, F.least(page_start + _PAGE_SIZE - 1, max_rank))
            ),
        )
        .select("customer_id", "taste", "place")
    )
