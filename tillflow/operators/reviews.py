"""Per-listing review metrics and review text analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.measures import (
    is_complaint,
    has_valid_rating,
    zero_if_null,
    rounded_rating,
)
from tillflow.functions.records import json_array_size
from tillflow.functions.text import extract_words
from tillflow.operators.skew import top_per_group
from tillflow.settings import RatingRules


def listing_summary(reviews: DataFrame) -> DataFrame:
    """Summarize each listing's ratings, star distribution, images and helpful votes."""
    star_counts = [
        F.count_if(rounded_rating() == star).alias(f"stars_{star}")
        for star in range(1, 6)
    ]
    return (
        reviews.filter(has_valid_rating())
        .groupBy("parent_asin")
        .agg(
            F.count("*").alias("review_count"),
            F.avg("rating").alias("avg_rating"),
            *star_counts,
            F.avg(F.when(F.col("verified_purchase"), F.col("rating"))).alias(
                "verified_avg_rating"
            ),
            F.sum(zero_if_null(json_array_size(F.col("images")))).alias("image_count"),
            F.sum(F.greatest("helpful_vote", F.lit(0))).alias("helpful_votes"),
        )
    )


def most_helpful_complaints(
    reviews: DataFrame, limit: int = 3, rules: RatingRules = RatingRules()
) -> DataFrame:
    """Return each listing's deduplicated low-rated reviews with the most helpful votes."""
    desc_columns = ["helpful_vote", "timestamp_ms"]
    asc_columns = ["rating", "user_id", "title", "text"]
    complaints = reviews.filter(is_complaint(rules) & F.col("parent_asin").isNotNull())
    deduplicated = complaints.select(
        "parent_asin", *desc_columns, *asc_columns
    ).distinct()
    order_by = [
        *map(F.desc_nulls_last, desc_columns),
        *map(F.asc_nulls_last, asc_columns),
    ]
    top_n = top_per_group(
        deduplicated, ["parent_asin"], order_by, limit, "complaint_rank"
    )
    return top_n.select("parent_asin", "complaint_rank", *desc_columns, *asc_columns)


def complaint_terms(
    reviews: DataFrame, rules: RatingRules = RatingRules()
) -> DataFrame:
    """Compute each word's likelihood ratio of appearing in complaints versus other reviews.

    Words in fewer than `rules.min_reviews` reviews are dropped. Laplace smoothing (adding one to
    each count and two to each total) keeps the ratio defined for words found in only one group.
    """
    rated = reviews.filter(has_valid_rating()).withColumn(
        "complains", is_complaint(rules)
    )
    counts = [
        F.count_if("complains").alias("complaint_reviews"),
        F.count_if(~F.col("complains")).alias("other_reviews"),
    ]
    word = F.explode(F.array_distinct(extract_words(F.col("text"))))
    review_words = rated.select("complains", word.alias("word"))
    complaint_count = F.col("complaint_reviews")
    other_count = F.col("other_reviews")
    totals = rated.agg(F.struct(*counts)).scalar()
    complaint_share = (complaint_count + 1) / (totals["complaint_reviews"] + 2)
    other_share = (other_count + 1) / (totals["other_reviews"] + 2)
    return (
        review_words.groupBy("word")
        .agg(*counts)
        .filter(complaint_count + other_count >= rules.min_reviews)
        .withColumn("ratio", complaint_share / other_share)
    )
