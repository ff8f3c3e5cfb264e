"""Incremental loads: compute the inserts and updates that a batch makes to a stored table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.measures import zero_if_null
from tillflow.functions.text import all_non_empty
from tillflow.operators.pairs import join_reviews
from tillflow.operators.skew import many_to_one_join
from tillflow.schemas import REVIEWS
from tillflow.session import fits_broadcast
from tillflow.sources.scratch import materialize

# Upsert key shared by all versions of a review.
REVIEW_KEY = ["user_id", "asin"]


def new_invoice_lines(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return incoming lines whose invoice number is non-empty and not in the stored sales.

    Only invoice numbers are compared. For a small batch they are broadcast, so the stored table
    needs only a single-column scan and no shuffle. The lines are not shuffled either if the
    existing invoices or the new ones are few enough to broadcast.

    `incoming` is read twice, for its invoice numbers and its lines, so it should be materialized.
    """
    lines = incoming.filter(all_non_empty("invoice_no"))
    batch_keys = materialize(lines.select("invoice_no").distinct())
    existing_keys = (
        stored.select("invoice_no")
        .distinct()
        .join(batch_keys, "invoice_no", "left_semi")
    )
    existing_keys = materialize(existing_keys.withColumn("_known", F.lit(True)))
    if fits_broadcast(existing_keys):
        flagged = many_to_one_join(lines, existing_keys, ["invoice_no"], "left")
        return flagged.filter(F.col("_known").isNull()).drop("_known")
    new_keys = materialize(batch_keys.join(existing_keys, "invoice_no", "left_anti"))
    return many_to_one_join(lines, new_keys, ["invoice_no"])


def latest_reviews(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the latest review per user and item, with the upsert `outcome`.

    `incoming` must also have `msg_offset`. Timestamp ties are broken by the highest offset, then
    the highest rating. Rows with a null `user_id` or `asin` are dropped.
    """
    key = REVIEW_KEY
    order_columns = ["timestamp_ms", "msg_offset", "rating"]
    other_columns = [name for name in REVIEWS.names if name not in key + order_columns]
    version = F.struct(*order_columns, *other_columns)
    versions = (
        stored.to(REVIEWS)
        .unionByName(incoming, allowMissingColumns=True)
        .dropna(subset=key)
    )
    latest = versions.groupBy(*key).agg(
        F.max(version).alias("winner"),
        F.bool_or(F.col("msg_offset").isNull()).alias("was_stored"),
    )
    outcome = (
        F.when(F.col("winner.msg_offset").isNull(), "kept")
        .when(F.col("was_stored"), "updated")
        .otherwise("inserted")
    )
    merged = latest.select(*key, "winner.*", outcome.alias("outcome"))
    return merged.select(*REVIEWS.names, "outcome")


def _review_identity() -> Column:
    """Build a null-safe join key: nulls compare equal in a struct, but not as separate columns."""
    user_id = F.col("user_id").cast("string").alias("user_id")
    return F.struct(user_id, "asin", "timestamp_ms").alias("identity")


def new_reviews(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Deduplicate incoming reviews and return those not in `existing`.

    A review is identified by its user, item and timestamp. `incoming` must also have `msg_offset`;
    the message with the highest offset is kept.
    """
    latest = incoming.groupBy(_review_identity()).agg(
        F.max_by(F.struct(*REVIEWS.names), "msg_offset").alias("review")
    )
    unseen = latest.join(
        existing.select(_review_identity()).distinct(), "identity", "left_anti"
    )
    return unseen.select("review.*")


def missing_pairs(sales: DataFrame, reviews: DataFrame, joined: DataFrame) -> DataFrame:
    """Return sale-review pairs not in `joined`. `reviews` must be distinct and materialized."""
    keyed_reviews = reviews.select(_review_identity(), "*")
    existing = joined.select(*sales.columns, _review_identity())
    existing = materialize(
        existing.join(keyed_reviews, "identity", "left_semi").select(*existing.columns)
    )
    if existing.isEmpty():
        return join_reviews(sales, reviews)
    expected = join_reviews(sales, keyed_reviews.select("identity", "user_id")).drop(
        "user_id"
    )
    return expected.exceptAll(existing).join(keyed_reviews, "identity").drop("identity")


def merge_daily_totals(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Sum both tables' `total_quantity` by `date`, keeping the previous and added quantities."""
    previous = stored.select(
        "date", zero_if_null("total_quantity").alias("previous_quantity")
    )
    merged = previous.join(incoming, "date", "full").select(
        "date",
        "previous_quantity",
        zero_if_null("total_quantity").alias("added_quantity"),
    )
    total = zero_if_null("previous_quantity") + F.col("added_quantity")
    return merged.withColumn("total_quantity", total)
