"""Tests for the sales-review join and the summaries built on it."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests import building as build
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tillflow import Period, RatingRules
from tillflow.jobs import summarize
from tillflow.operators import products, summaries
from tillflow.operators.pairs import CountedPairs, StoredPairs, join_reviews
from tillflow.sources.dataset import Dataset


def make_weighted_products(spark, ratings_by_product):
    """Build weighted rows from one sale per product, to a customer with the given ratings."""
    sales = [
        build.make_sale(description=name, customer_id=name)
        for name in ratings_by_product
    ]
    reviews = [
        build.review(user_id=name, rating=rating)
        for name, ratings in ratings_by_product.items()
        for rating in ratings
    ]
    pairs = CountedPairs(build.sales(spark, *sales), build.reviews(spark, *reviews))
    return pairs.weighted("description")


def test_join_keys_require_exact_string_match(spark):
    keys = ["7", "", None]
    sales_df = build.sales(
        spark, *[build.make_sale(customer_id=key) for key in [*keys, "7.0", " 7"]]
    )
    reviews_df = build.reviews(spark, *[build.review(user_id=key) for key in keys])
    matched = [("7", "7"), ("", "")]
    assert_rows_equal(
        join_reviews(sales_df, reviews_df).select("customer_id", "user_id"), matched
    )
    left_joined_df = join_reviews(sales_df, reviews_df, "left").select(
        "customer_id", "user_id"
    )
    assert_rows_equal(
        left_joined_df, [*matched, (None, None), ("7.0", None), (" 7", None)]
    )


def test_numeric_user_id_is_compared_as_string(spark):
    sales_df = build.sales(
        spark, *[build.make_sale(customer_id=key) for key in ["7", "07", "guest"]]
    )
    reviews_df = build.reviews(spark, build.review())
    reviews_df = reviews_df.withColumn("user_id", reviews_df.user_id.cast("bigint"))
    assert_rows_equal(
        join_reviews(sales_df, reviews_df).select("customer_id", "user_id"),
        [("7", "7")],
    )


def test_invoice_line_counts_once_per_customer_review(spark):
    sales_df = build.sales(
        spark,
        build.make_sale(),
        build.make_sale(quantity=-2),
        build.make_sale(customer_id="8"),
    )
    reviews_df = build.reviews(
        spark, build.review(), build.review(), build.review(rating=None)
    )
    weighted_df = CountedPairs(sales_df, reviews_df).weighted("country")
    assert_rows_equal(summaries.quantity_by_country(weighted_df), [("France", 12)])


def test_unjoined_sales_sum_to_actual_quantity_sold(spark):
    sales_df = build.sales(spark, build.make_sale(), build.make_sale(customer_id=None))
    weighted_df = StoredPairs(sales_df).weighted("country")
    assert_rows_equal(summaries.quantity_by_country(weighted_df), [("France", 12)])


def test_join_supports_custom_keys(spark):
    reviews_df = build.reviews(
        spark, build.review(), build.review(asin="M1", user_id="8")
    )
    sales_df = build.sales(spark, build.make_sale())
    joined_df = join_reviews(
        sales_df, reviews_df, sales_key="stock_code", review_key="asin"
    )
    assert_rows_equal(
        joined_df.select("stock_code", "asin", "user_id"), [("M1", "M1", "8")]
    )


def test_ratings_are_classified_after_rounding_half_up(spark):
    weighted_df = make_weighted_products(
        spark,
        {
            "too few": [5, 5, 5, 5, None, float("nan")],
            "just bad": [5, 5, 4, 4, 4],
            "just good": [5] * 99 + [4] * 101,
            "half up": [5] * 19 + [4] * 21,
        },
    )
    assert [tuple(row) for row in summaries.rating_summary(weighted_df).collect()] == [
        ("just good", 4.5, 200, "Good"),
        ("half up", 4.48, 40, "Bad"),
        ("just bad", 4.4, 5, "Bad"),
    ]


def test_alerts_trigger_strictly_below_threshold(spark):
    weighted_df = make_weighted_products(
        spark, {"fine": [4] * 99 + [3] * 101, "low": [4, 4, 3, 3, 3]}
    )
    assert_rows_equal(summaries.low_rating_alerts(weighted_df), [("low", 3.4, 5)])
    strict_rules = RatingRules(min_reviews=6, alert_below=4)
    assert_rows_equal(
        summaries.low_rating_alerts(weighted_df, strict_rules), [("fine", 3.5, 200)]
    )


def test_period_bounds_are_inclusive(spark, lake):
    days = [
        date(2011, 2, 28),
        date(2011, 3, 1),
        date(2011, 3, 31),
        date(2011, 4, 1),
        None,
    ]
    sales_df = build.sales(spark, *[build.make_sale(invoice_date=day) for day in days])
    joined_df = join_reviews(sales_df, build.reviews(spark, build.review()))
    march = Period(days[1], days[2])
    summary_df = summarize.summarize_joined(
        "date", joined_df, lake.table("days"), march
    )
    assert_rows_equal(summary_df, [("2011-03-01", 6), ("2011-03-31", 6)])


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before its start"):
        Period(date(2011, 1, 2), date(2011, 1, 1))


@pytest.mark.parametrize("name", summaries.summary_definitions())
def test_counted_and_stored_pairs_produce_same_summary(spark, odd_shop, name):
    dataset = Dataset(spark, odd_shop)
    summary = summaries.summary_definitions()[name]
    sales_df = dataset.sales(Period())
    reviews_df = dataset.reviews()
    expected_df = summary.build(
        StoredPairs(join_reviews(sales_df, reviews_df)).weighted(*summary.columns)
    )
    actual_df = summary.build(
        CountedPairs(sales_df, reviews_df).weighted(*summary.columns)
    )
    assert_rows_equal(actual_df, collect_sorted_rows(expected_df))


def test_refresh_overwrites_five_sorted_consistent_tables(spark, small_shop, lake):
    dataset = Dataset(spark, small_shop)
    pairs = CountedPairs(dataset.sales(Period()), dataset.reviews())

    def refresh_and_read():
        names = summarize.refresh_summaries(pairs, lake)
        return {
            name: pq.read_table(lake.path(f"summary_{name}")).to_pydict()
            for name in names
        }

    tables = refresh_and_read()
    assert refresh_and_read() == tables
    for name, column, descending in [
        ("country", "total_quantity", True),
        ("date", "date", False),
        ("weekday", "total_quantity", True),
        ("month", "month", False),
        ("rating", "avg_rating", True),
    ]:
        assert tables[name][column] == sorted(tables[name][column], reverse=descending)
    assert (
        len(
            {sum(tables[name]["total_quantity"]) for name in tables if name != "rating"}
        )
        == 1
    )


def test_churn_risk_compares_last_two_months_of_period(spark):
    january = date(2011, 1, 15)
    february = date(2011, 2, 15)
    rows = [("falls", january, 4), ("falls", february, 1), ("stops", january, 2)]
    rows += [("holds", january, 1), ("holds", february, 1)]
    sales_df = build.sales(
        spark,
        *[
            build.make_sale(description=name, invoice_date=day, quantity=n)
            for name, day, n in rows
        ],
    )
    reviews_df = build.reviews(spark, *[build.review(rating=2)] * 5)
    at_risk_df = products.churn_risk_products(
        sales_df, reviews_df, Period(end=date(2011, 2, 28))
    )
    assert_rows_equal(
        at_risk_df, [("falls", 2.0, 10, 10.0, 2.5), ("stops", 2.0, 5, 5.0, 0.0)]
    )


def test_correlation_is_null_for_constant_metric(spark):
    sales_df = build.sales(
        spark, *[build.make_sale(description=str(n), quantity=n) for n in range(3)]
    )
    reviews_df = build.reviews(spark, *[build.review()] * 5)
    assert_rows_equal(
        products.review_sales_correlation(sales_df, reviews_df), [(3, None)]
    )
