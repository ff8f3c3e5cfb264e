"""Product ratings from reviews of linked listings, rather than all reviews by their buyers."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillflow.functions.dates import epoch_day
from tillflow.functions.measures import finite_rating, is_purchase
from tillflow.functions.numbers import floor_div
from tillflow.functions.text import all_non_empty
from tillflow.operators.pairs import key_by_customer
from tillflow.operators.skew import fan_out_join, skew_aware_join, top_per_group
from tillflow.operators.summaries import with_rating
from tillflow.session import fits_broadcast
from tillflow.settings import RatingRules
from tillflow.sources.scratch import materialize

# Join key between reviews and purchases: customer and day bucket.
_BUCKET_JOIN_KEY = ["customer_id", "slot"]
# Listings with more reviews than this are salted, so no single task counts all their authors.
_REVIEWS_PER_PART = 50_000


def rating_by_linked_listing(
    reviews: DataFrame,
    links: DataFrame,
    sales: DataFrame,
    rules: RatingRules = RatingRules(),
    min_buyers: int = 3,
    lookback_days: int = 60,
) -> DataFrame:
    """Return each product's rating across its listings, highest first.

    A listing maps to the product in its latest entry in `links`. An unlinked listing maps to the
    product bought by the most of its review authors up to `lookback_days` before their review,
    provided there are at least `min_buyers` of them and no other product ties.
    """
    rated = reviews.filter(
        F.col("parent_asin").isNotNull() & finite_rating().isNotNull()
    )
    explicit_links = links.filter(all_non_empty("description")).groupBy("parent_asin")
    explicit_links = explicit_links.agg(
        F.max_by("description", "link_id").alias("description")
    )
    listings = rated.groupBy("parent_asin").agg(
        F.count("*").alias("reviews"), F.sum("rating").alias("stars")
    )
    listings = materialize(listings)
    unlinked = listings.join(explicit_links, "parent_asin", "left_anti")
    review_ranges = _bucket_reviews(
        rated, unlinked.filter(F.col("reviews") >= min_buyers), lookback_days
    )
    buyer_counts = _count_distinct_buyers(
        _join_prior_purchases(materialize(review_ranges), sales, lookback_days),
        min_buyers,
    )
    totals = (
        listings.join(
            explicit_links.union(_select_unambiguous_matches(buyer_counts)),
            "parent_asin",
        )
        .groupBy("description")
        .agg(
            F.count("*").alias("listing_count"),
            F.sum("reviews").alias("review_count"),
            F.sum("stars").alias("rating_sum"),
        )
    )
    summary = with_rating(totals, rules).drop("rating_sum")
    return summary.orderBy(F.desc("avg_rating"), "description")


def _bucket_reviews(
    reviews: DataFrame, listings: DataFrame, lookback_days: int
) -> DataFrame:
    """Return the `earliest` and `latest` review day per listing, author and day bucket (`slot`).

    Buckets are as wide as the lookback window. A review's window covers the start of its own bucket
    and the end of the previous one, so each row is emitted for both, and only a bucket's first and
    last review and purchase are needed. `part` is the salt, or null if the listing is not salted.
    """
    keyed_reviews = key_by_customer(reviews).filter(all_non_empty("customer_id"))
    keyed_reviews = keyed_reviews.withColumn("day", epoch_day(F.col("timestamp_ms")))
    ranges = (
        keyed_reviews.dropna(subset="day")
        .groupBy("parent_asin", "customer_id", _day_bucket(lookback_days))
        .agg(F.min("day").alias("earliest"), F.max("day").alias("latest"))
    )
    num_salts = F.ceil(F.col("reviews") / _REVIEWS_PER_PART)
    salt = F.when(num_salts > 1, F.pmod(F.xxhash64("customer_id"), num_salts))
    ranges = skew_aware_join(ranges, listings, ["parent_asin"]).select(
        *ranges.columns, salt.alias("part")
    )
    return ranges.withColumn("slot", F.explode(F.array("slot", F.col("slot") - 1)))


def _day_bucket(lookback_days: int) -> Column:
    return floor_div(F.col("day"), lookback_days + 1).alias("slot")


def _join_prior_purchases(
    review_ranges: DataFrame, sales: DataFrame, lookback_days: int
) -> DataFrame:
    """Join each listing's review authors to the products they bought in the lookback window."""
    purchases = (
        sales.filter(is_purchase() & all_non_empty("customer_id", "description"))
        .withColumn("day", F.unix_date("invoice_date"))
        .select("customer_id", "description", "day", _day_bucket(lookback_days))
    )
    if fits_broadcast(review_ranges):
        purchases = purchases.join(review_ranges, _BUCKET_JOIN_KEY, "left_semi")
    return fan_out_join(
        review_ranges, purchases, _BUCKET_JOIN_KEY, condense=_purchase_date_ranges
    ).filter(
        (F.col("first") <= F.col("latest"))
        & (F.col("last") >= F.col("earliest") - lookback_days)
    )


def _purchase_date_ranges(bought: DataFrame) -> DataFrame:
    """Return the `first` and `last` purchase day per customer, product and day bucket.

    A window shares its sort with the join, whereas a groupBy would add hash tables to the same task.
    """
    by_day = Window.partitionBy(*_BUCKET_JOIN_KEY, "description").orderBy("day")
    ranges = bought.withColumn("first", F.min("day").over(by_day))
    return _last_row_per_group(ranges, by_day).withColumnRenamed("day", "last")


def _count_distinct_buyers(buyers: DataFrame, min_buyers: int) -> DataFrame:
    """Count distinct `buyers` per listing and product, keeping counts of at least `min_buyers`.

    `dense_rank` counts them in one shuffle. A distinct count needs two, and the second is barely
    smaller when most products have a single buyer.
    """
    by_author = Window.partitionBy("description", "parent_asin", "part").orderBy(
        "customer_id"
    )
    has_min_buyers = F.col("buyers") >= min_buyers
    return (
        _last_row_per_group(
            buyers.withColumn("buyers", F.dense_rank().over(by_author)), by_author
        )
        .filter(has_min_buyers | F.col("part").isNotNull())
        .groupBy("parent_asin", "description")
        .agg(F.sum("buyers").alias("buyers"))
        .filter(has_min_buyers)
    )


def _last_row_per_group(rows: DataFrame, window: WindowSpec) -> DataFrame:
    is_last = F.lead(F.lit(True)).over(window).isNull()
    return rows.withColumn("is_last", is_last).filter("is_last").drop("is_last")


def _select_unambiguous_matches(buyer_counts: DataFrame) -> DataFrame:
    top_two = top_per_group(
        buyer_counts, ["parent_asin"], [F.desc("buyers")], 2, "rank"
    )
    is_unambiguous = (F.count("*") == 1) | (F.min("buyers") < F.max("buyers"))
    matches = top_two.groupBy("parent_asin").agg(
        F.when(is_unambiguous, F.max_by("description", "buyers")).alias("description")
    )
    return matches.dropna(subset="description")
