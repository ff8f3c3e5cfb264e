"""Test that listings are linked to the product their reviewers bought, with limited shuffling."""

from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from tests import building as build
from tests.comparing import assert_matches_sql, assert_rows_equal, shuffled_rows
from tests.odd_shop import write_dataset
from tillflow.operators import listings
from tillflow.plans.dashboard import rating_summary_by_linked_listing
from tillflow.plans.dashboard_sql import RATING_BY_LINKED_LISTING
from tillflow.schemas import LISTING_LINKS
from tillflow.sources.tables import empty_dataframe


def test_purchases_and_matches_are_each_shuffled_once(
    spark, lake, without_broadcasts, stored_steps
):
    num_sales, row_id = 40_000, F.col("id")
    customer = (row_id % 400).cast("string")
    product = F.when(row_id < 400, "BLUE MUG").otherwise(row_id.cast("string"))
    sales = spark.range(num_sales).withColumns(
        {"customer_id": customer, "description": product}
        | {"quantity": F.lit(1), "invoice_date": F.lit(build.DAY)}
    )
    default_columns = {name: F.lit(value) for name, value in build.review().items()}
    reviews = spark.range(400).withColumns(default_columns | {"user_id": customer})
    sales = lake.table("sales").replace(sales)
    reviews = lake.table("reviews").replace(reviews)
    ratings = listings.rating_by_linked_listing(
        reviews, empty_dataframe(spark, LISTING_LINKS), sales
    )
    assert sum(map(shuffled_rows, [*stored_steps, ratings])) < 2.2 * num_sales
    assert_rows_equal(ratings, [("BLUE MUG", 1, 400, 5.0, "Good")])


@pytest.fixture(scope="module")
def close_votes(tmp_path_factory):
    """Write a dataset with near ties, a hot customer, duplicates, nulls and dates around 1970."""
    rng = Random(0)
    days = [
        date(1970, 1, 1) + timedelta(days=n)
        for n in (-62, -61, -1, 0, 59, 60, 61, 121, 182)
    ]
    customers = [*map(str, range(20)), *["busy"] * 6, "", None]
    sales = [
        build.make_sale(
            customer_id=rng.choice(customers),
            description=rng.choice([*"ABCDEFGHIJKL", "", None]),
            invoice_date=rng.choice([*days, None]),
            quantity=rng.choice([1, 1, 1, 1, 0, None]),
        )
        for _ in range(700)
    ]
    reviews = [
        build.review(
            user_id=rng.choice(customers),
            parent_asin=rng.choice([*map(str, range(120)), "", None]),
            timestamp_ms=rng.choice([*map(build.milliseconds, days), None]),
            rating=rng.choice([1.0, 4.0, 5.0, 5.0, None]),
        )
        for _ in range(1000)
    ]
    tables = {
        "invoice_lines": sales + sales[:200],
        "buyer_reviews": reviews + reviews[:200],
    }
    return write_dataset(tmp_path_factory.mktemp("close_votes"), tables)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_each_reviewer_is_counted_once(spark, close_votes, configure, broadcast_limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    ratings = rating_summary_by_linked_listing(spark, close_votes)
    assert ratings.count() > 5
    assert_matches_sql(ratings, RATING_BY_LINKED_LISTING, close_votes)


def test_chunked_counting_includes_all_reviewers(spark, close_votes, monkeypatch):
    monkeypatch.setattr(listings, "_REVIEWS_PER_PART", 3)
    ratings = rating_summary_by_linked_listing(spark, close_votes)
    assert_matches_sql(ratings, RATING_BY_LINKED_LISTING, close_votes)
