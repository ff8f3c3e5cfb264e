"""Record linkage between reviewed listings and sold products, which share no join key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.dates import epoch_day
from tillflow.functions.measures import has_valid_price, is_purchase, zero_if_null
from tillflow.functions.numbers import floor_div
from tillflow.functions.text import (
    all_non_empty,
    full_review_text,
    normalize_spaces,
    extract_words,
)
from tillflow.operators.pairs import key_by_customer
from tillflow.operators.skew import fan_out_join, skew_aware_join, top_per_group
from tillflow.sources.scratch import materialize

# A purchase can match reviews in its own date bucket and in the following lookahead buckets.
_BUCKET_DAYS = 30
_LOOKAHEAD_BUCKETS = 2
# Pseudo-count added to each listing's total votes, so a single match key cannot decide a link.
_SMOOTHING_VOTES = 10
# Family-wise error rate: the accepted probability that any link is marked confident by chance.
_FALSE_LINK_RISK = 0.01


def link_listings(
    sales: DataFrame, reviews: DataFrame, min_score: float = 0.04
) -> DataFrame:
    """Return one row per listing, with its best-matching product if any reaches `min_score`.

    Each review yields match keys (`clue`): its author and date bucket, and each of its words that
    appears in a product name. A key casts one vote, split evenly among the products it matches:
    those the author bought in the months up to the review, or those whose name contains the word.
    `score` is the product's share of the listing's votes in excess of its share of other listings'
    votes. `is_confident` marks links that are statistically significant after correcting for the
    number of listing-product pairs.

    `best_guess` is the top-scoring product. `description` holds the same value only for confident
    links, so it is safe to use as a join key. Both are upper-cased and normalized as in the
    curated sales table.
    """
    product_keys = materialize(_product_match_keys(sales, reviews))
    products_per_key = product_keys.groupBy("clue").agg(F.count("*").alias("products"))
    matched_keys = skew_aware_join(
        _listing_match_keys(reviews), products_per_key, ["clue"]
    )
    listing_keys = materialize(
        matched_keys.withColumn("vote", F.col("times") / F.col("products"))
    )
    candidate_votes = _count_votes(
        _generate_candidates(listing_keys, product_keys, min_score),
        listing_keys,
        product_keys,
    )
    links = _score_candidates(candidate_votes, listing_keys, product_keys).filter(
        F.col("score") >= min_score
    )
    best_links = top_per_group(
        links, ["parent_asin"], [F.desc("score"), "description"], 1, "rank"
    )
    listings = (
        reviews.filter(all_non_empty("parent_asin")).groupBy("parent_asin").count()
    )
    return listings.join(best_links, "parent_asin", "left").select(
        "parent_asin",
        F.col("count").alias("review_count"),
        F.when(F.col("is_confident"), F.col("description")).alias("description"),
        F.col("description").alias("best_guess"),
        "score",
        zero_if_null("buyer_clues").alias("buyer_clues"),
        zero_if_null("word_clues").alias("word_clues"),
        F.coalesce("is_confident", F.lit(False)).alias("is_confident"),
    )


def _match_key(text_col: str, bucket: Column | None = None) -> Column:
    """Build a match key from a customer id and date bucket, or from a word with a null bucket."""
    bucket_id = F.lit(bucket).cast("bigint")
    return F.struct(F.col(text_col).alias("text"), bucket_id.alias("slot")).alias(
        "clue"
    )


def _bucket_reviews(reviews: DataFrame) -> DataFrame:
    """Keep reviews with an author and timestamp, adding `customer_id` and a date bucket (`slot`)."""
    bucket = floor_div(epoch_day(F.col("timestamp_ms")), _BUCKET_DAYS)
    dated_reviews = key_by_customer(reviews.dropna(subset="timestamp_ms"))
    return dated_reviews.filter(all_non_empty("customer_id")).withColumn("slot", bucket)


def _product_match_keys(sales: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each product `description` with every match key that a review could share with it."""
    purchases = sales.filter(
        is_purchase() & has_valid_price() & (F.trim("description") != "")
    )
    product_name = F.upper(normalize_spaces(F.col("description"))).alias("description")
    purchase_bucket = floor_div(F.unix_date("invoice_date"), _BUCKET_DAYS).alias(
        "bought_in"
    )
    customer_purchases = purchases.select(
        "customer_id", purchase_bucket, "description"
    ).distinct()
    bucket = F.col("slot")
    review_buckets = _bucket_reviews(reviews).select("customer_id", bucket).distinct()
    lookback_buckets = review_buckets.withColumn(
        "bought_in", F.explode(F.sequence(bucket - _LOOKAHEAD_BUCKETS, bucket))
    )
    by_buyer = skew_aware_join(
        customer_purchases, lookback_buckets, ["customer_id", "bought_in"]
    )
    descriptions = purchases.select("description").distinct()
    by_word = descriptions.withColumn(
        "word", F.explode(extract_words(F.col("description")))
    )
    return (
        by_buyer.select(product_name, _match_key("customer_id", bucket))
        .unionByName(by_word.select(product_name, _match_key("word")))
        .distinct()
    )


def _listing_match_keys(reviews: DataFrame) -> DataFrame:
    """Count the distinct authors (`times`) per listing and match key."""
    listing_reviews = reviews.filter(all_non_empty("parent_asin"))
    id_cols = ["parent_asin", F.col("user_id").cast("string")]
    review_words = listing_reviews.withColumn(
        "word", F.explode(F.array_distinct(extract_words(full_review_text())))
    )
    return (
        _bucket_reviews(listing_reviews)
        .select(*id_cols, _match_key("customer_id", F.col("slot")))
        .unionByName(review_words.select(*id_cols, _match_key("word")))
        .distinct()
        .groupBy("parent_asin", "clue")
        .agg(F.count("*").alias("times"))
    )


def _generate_candidates(
    listing_keys: DataFrame, product_keys: DataFrame, min_score: float
) -> DataFrame:
    """Return at most 2 / `min_score` products per listing, including all that can reach that score.

    Keys that each match more products than that together contribute less than half of `min_score`
    to any product. They are therefore never expanded, and a candidate must get the other half from
    more selective keys.
    """
    listing_totals = listing_keys.groupBy("parent_asin").agg(
        F.sum("times").alias("all_votes"), F.min("products").alias("narrowest")
    )
    selective_matches = fan_out_join(
        listing_keys.filter(F.col("products") <= 2 / min_score), product_keys, ["clue"]
    )
    votes = selective_matches.groupBy("parent_asin", "description").agg(
        F.sum("vote").alias("votes")
    )
    has_enough_votes = F.col("votes") >= min_score / 2 * F.col("all_votes")
    return (
        skew_aware_join(votes, listing_totals, ["parent_asin"])
        .filter(has_enough_votes)
        .drop("votes")
    )


def _count_votes(
    candidates: DataFrame, listing_keys: DataFrame, product_keys: DataFrame
) -> DataFrame:
    """Sum each candidate's `votes` over all match keys, regardless of selectivity."""
    is_word = F.col("clue.slot").isNull()
    return (
        fan_out_join(listing_keys, materialize(candidates), ["parent_asin"])
        .join(product_keys, ["clue", "description"], "left_semi")
        .groupBy(*candidates.columns)
        .agg(
            F.sum("vote").alias("votes"),
            F.sum(F.when(~is_word, F.col("times"))).alias("buyer_clues"),
            F.sum(F.when(is_word, F.col("times"))).alias("word_clues"),
        )
    )


def _score_candidates(
    candidate_votes: DataFrame, listing_keys: DataFrame, product_keys: DataFrame
) -> DataFrame:
    """Add `score` and `is_confident`, relative to the product's share of other listings' votes."""
    key_votes = skew_aware_join(
        product_keys,
        listing_keys.groupBy("clue").agg(F.sum("vote").alias("vote")),
        ["clue"],
    )
    product_votes = materialize(
        key_votes.groupBy("description").agg(F.sum("vote").alias("received"))
    )
    totals_expr = F.struct(
        F.sum("received").alias("votes"), F.count("*").alias("products")
    )
    totals = product_votes.agg(totals_expr).scalar()
    num_listings = listing_keys.agg(F.count_distinct("parent_asin")).scalar()
    votes = F.col("votes")
    all_votes = F.col("all_votes")
    baseline_share = (F.col("received") - votes + 1) / (
        totals["votes"] - all_votes + totals["products"]
    )
    expected_votes = all_votes * baseline_share
    # Chernoff bound on the probability of this many votes, each of which is at most 1 / narrowest.
    chernoff_exponent = (
        votes * F.log(votes / expected_votes) - votes + expected_votes
    ) * F.col("narrowest")
    return skew_aware_join(candidate_votes, product_votes, ["description"]).withColumns(
        {
            "score": (votes - expected_votes) / (all_votes + _SMOOTHING_VOTES),
            "is_confident": chernoff_exponent
            > F.log(totals["products"] / _FALSE_LINK_RISK * num_listings),
        }
    )
