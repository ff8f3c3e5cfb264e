"""Test models against held-out data, synthetic patterns and naive baselines."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import product
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import building as build
from tests.comparing import assert_rows_equal, connect, collect_sorted_rows
from tillflow import Period
from tillflow.functions.dates import is_written_before
from tillflow.models.churn import score_product_churn
from tillflow.models.forecast import forecast_daily_quantity
from tillflow.models.linking import link_listings
from tillflow.models.recommend import recommend_products
from tillflow.models.regression import sales_rating_regression
from tillflow.models.segments import segment_customers
from tillflow.models.sentiment import score_later_reviews
from tillflow.models.topics import complaint_topics
from tillflow.plans.shared_sql import RATED_PRODUCT_SALES
from tillflow.sources.dataset import Dataset


@pytest.fixture
def medium(spark, medium_shop):
    return Dataset(spark, medium_shop)


@pytest.fixture
def odd(spark, odd_shop):
    return Dataset(spark, odd_shop)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_sentiment_generalizes_to_held_out_reviews(medium):
    scored = score_later_reviews(medium.reviews()).toPandas()
    assert area_under_roc(scored.is_positive, scored.positive_score) >= 0.8


def test_held_out_ratings_do_not_leak_into_sentiment_scores(odd):
    rating = F.col("rating")
    flipped = F.when(is_written_before(date(2011, 7, 1)), rating).otherwise(6 - rating)
    scores = [
        sorted(row.positive_score for row in score_later_reviews(reviews).collect())
        for reviews in (odd.reviews(), odd.reviews().withColumn("rating", flipped))
    ]
    assert scores[0] == pytest.approx(scores[1])
    assert 0 < scores[0][0] < scores[0][-1] < 1


def test_sentiment_without_negative_examples(spark):
    held_out = build.review(
        timestamp_ms=build.milliseconds(date(2011, 7, 1)), title=None, text=None
    )
    scored = score_later_reviews(
        build.reviews(spark, build.review(), build.review(), held_out)
    )
    assert_rows_equal(scored.select("positive_score"), [(0.75,)])


@pytest.mark.parametrize("shop", ["odd", "medium"])
def test_regression_matches_ordinary_least_squares(request, shop):
    data = request.getfixturevalue(shop)
    with connect(data.folder) as conn:
        products = conn.sql(f"FROM ({RATED_PRODUCT_SALES}) WHERE total_sales > 0").df()
    target = np.log(products.total_sales)
    design = np.c_[
        np.ones(len(products)), products.avg_rating, np.log(products.review_count)
    ]
    coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(design, target)
    r_squared = 1 - residual_sum_squares / ((target - target.mean()) ** 2).sum()
    fit = sales_rating_regression(data.sales(Period()), data.reviews()).first()
    assert list(fit) == pytest.approx([len(products), *coefficients, r_squared])


@pytest.mark.parametrize(
    "ratings", [[4, 4, 4], [2, 4]], ids=["constant rating", "two products"]
)
def test_rank_deficient_regression_returns_nulls(spark, ratings):
    names = "abc"[: len(ratings)]
    sales = [
        build.make_sale(description=name, customer_id=name, quantity=ord(name))
        for name in names
    ]
    reviews = [
        build.review(user_id=name, rating=rating)
        for index, (name, rating) in enumerate(zip(names, ratings))
        for _ in range(5 + index)
    ]
    fit = sales_rating_regression(
        build.sales(spark, *sales), build.reviews(spark, *reviews)
    )
    assert_rows_equal(fit, [(len(ratings), None, None, None, None)])


def test_churn_scores_predict_next_quarter_churn(medium):
    scored = score_product_churn(medium.sales(), medium.reviews()).toPandas()
    assert area_under_roc(scored.churned, scored.churn_score) >= 0.7


def test_future_data_does_not_leak_into_churn_scores(odd):
    as_of = date(2011, 10, 1)
    past_sales = odd.sales().where(F.col("invoice_date") < as_of)
    past_tables = past_sales, odd.reviews().where(is_written_before(as_of))
    past_only_scores, full_data_scores = [
        {
            row.description: row.churn_score
            for row in score_product_churn(*tables, as_of).collect()
        }
        for tables in (past_tables, (odd.sales(), odd.reviews()))
    ]
    assert past_only_scores == pytest.approx(full_data_scores)
    assert all(0 < score < 1 for score in past_only_scores.values())


def test_churn_model_scores_products_without_reviews(odd):
    scores = (
        score_product_churn(odd.sales(), odd.reviews().limit(0)).toPandas().churn_score
    )
    assert scores.between(0, 1).all() and scores.nunique() > 1


def test_forecast_beats_seasonal_naive_baseline(medium):
    forecast = forecast_daily_quantity(medium.sales()).collect()
    last_week = Counter()
    for sale in medium.sales(Period(date(2011, 11, 24), date(2011, 11, 30))).collect():
        last_week[sale.country, sale.invoice_date.weekday()] += sale.quantity or 0
    actual = np.array([row.actual_quantity for row in forecast])
    predicted = np.array([row.forecast_quantity for row in forecast])
    baseline = np.array(
        [last_week[row.country, row.sale_date.weekday()] for row in forecast]
    )
    assert 0.5 < predicted.sum() / actual.sum() < 2
    assert abs(predicted - actual).sum() < abs(baseline - actual).sum()


def test_future_data_does_not_leak_into_forecast(odd):
    full_data_forecast = forecast_daily_quantity(odd.sales()).drop("actual_quantity")
    past_only_forecast = forecast_daily_quantity(
        odd.sales(Period(end=date(2011, 11, 30)))
    )
    assert_rows_equal(
        past_only_forecast.drop("actual_quantity"),
        collect_sorted_rows(full_data_forecast),
    )
    assert {
        count
        for _, count in collect_sorted_rows(
            full_data_forecast.groupBy("country").count()
        )
    } == {31}
    assert np.isfinite(full_data_forecast.toPandas().forecast_quantity).all()


def test_segments_have_low_within_cluster_variance(medium):
    segments = segment_customers(medium.sales()).toPandas()
    features = np.log(segments[["purchase_days", "total_quantity"]])
    features["idle"] = segments.days_since_purchase
    features = (features - features.mean()) / features.std(ddof=0)
    squared_errors = (
        features - features.groupby(segments.segment).transform("mean")
    ) ** 2
    assert set(segments.segment) == set(range(5))
    assert squared_errors.to_numpy().sum() <= 0.32 * (features**2).to_numpy().sum()


def test_identical_customers_share_a_segment(spark):
    sales = [
        build.make_sale(customer_id=customer) for customer in ["1", "2", "3", "", None]
    ]
    segments = segment_customers(
        build.sales(spark, *sales, build.make_sale(quantity=None))
    )
    assert_rows_equal(segments, [(customer, 395, 1, 6, 0) for customer in "123"])


def split_purchases_by_date(data, cutoff):
    """Return the stock codes each customer bought before the cutoff, and on or after it."""
    before, after = defaultdict(set), defaultdict(set)
    for sale in (
        data.sales().where("quantity > 0").dropna(subset="invoice_date").collect()
    ):
        if sale.customer_id and sale.stock_code:
            (before if sale.invoice_date < cutoff else after)[sale.customer_id].add(
                sale.stock_code
            )
    return before, after


def test_recommendations_beat_popularity_baseline(medium):
    before, after = split_purchases_by_date(medium, date(2011, 10, 1))
    buyer_counts = Counter(code for codes in before.values() for code in codes)
    best_sellers = sorted(buyer_counts, key=lambda code: (-buyer_counts[code], code))
    baseline_hits = sum(
        len(
            after[customer].intersection(
                [code for code in best_sellers if code not in purchased][:10]
            )
        )
        for customer, purchased in before.items()
    )
    recs = recommend_products(medium.sales()).collect()
    assert (
        sum(rec.stock_code in after[rec.customer_id] for rec in recs)
        >= 1.5 * baseline_hits
    )


def test_recommendations_reach_limit_unless_candidates_are_exhausted(odd):
    before, _ = split_purchases_by_date(odd, date(2011, 10, 1))
    catalog = set().union(*before.values())
    recs = recommend_products(odd.sales(), limit=40).toPandas().sort_values("pick_rank")
    assert set(recs.customer_id) == {
        customer_id for customer_id, purchased in before.items() if catalog - purchased
    }
    for customer, customer_recs in recs.groupby("customer_id"):
        candidates = catalog - before[customer]
        assert list(customer_recs.pick_rank) == list(
            range(1, min(40, len(candidates)) + 1)
        )
        assert (
            customer_recs.stock_code.is_unique
            and set(customer_recs.stock_code) <= candidates
        )
        assert (
            customer_recs.score.is_monotonic_decreasing
            and np.isfinite(customer_recs.score).all()
        )


def test_recommendations_are_independent_of_future_data_and_row_order(odd):
    past_sales = (
        odd.sales().where(F.col("invoice_date") < date(2011, 10, 1)).repartition(5)
    )
    assert_rows_equal(
        recommend_products(past_sales),
        collect_sorted_rows(recommend_products(odd.sales())),
    )


def test_topic_model_separates_synthetic_topics(spark):
    # Synthetic reviews: each complaint samples its words from one topic's vocabulary.
    rng = Random(0)
    vocabularies = {
        name: [name + letter for letter in "abcdefghijkl"]
        for name in ("late", "torn", "rude")
    }
    complaints = [
        build.review(
            rating=1, asin=name, text=" ".join(rng.sample(words, 6)) + ". A gift."
        )
        for name, words in vocabularies.items()
        for _ in range(60)
    ]
    other_reviews = [build.review(text="A gift.")] * 200 + [
        build.review(rating=2, text=None)
    ]
    result = complaint_topics(
        build.reviews(spark, *complaints, *other_reviews), topics=3
    ).toPandas()
    assert len(result) == len(complaints) + 1
    for name, group in result.groupby("asin"):
        assert group.topic.nunique() == 1
        assert group.topic_words.str.startswith(
            name if name in vocabularies else "other"
        ).all()


def test_dominant_and_rare_topics_are_detected_regardless_of_partitioning(spark):
    # The reviews are synthetic.
    rng = Random(0)
    sizes = {"broken": 300, "late": 150, "rude": 140, "smelly": 10}
    complaints = [
        build.review(
            rating=1, asin=name, text=" ".join(name + c for c in rng.sample("abcd", 3))
        )
        for name, size in sizes.items()
        for _ in range(size)
    ]
    complaints.append(build.review(rating=1, asin="late", title="Latea", text=None))
    reviews = build.reviews(spark, *complaints, *[build.review()] * 900)
    result = complaint_topics(reviews)
    topics = result.select("asin", "topic_words").distinct().collect()
    assert len(topics) == len(sizes) and all(
        words.startswith(name) for name, words in topics
    )
    assert_rows_equal(
        complaint_topics(reviews.repartition(5)), collect_sorted_rows(result)
    )


def test_rare_topic_is_detected_in_large_vocabulary(spark):
    # Synthetic reviews: 1,536 words, each more frequent than those in the "smelly" topic.
    suffixes = ["".join(letters) for letters in product("abcdefgh", repeat=3)]
    complaints = [
        build.review(
            rating=1, asin=name, title=None, text=f"{name} {name}{first} {name}{second}"
        )
        for name in ("broken", "late", "rude")
        for first, second in zip(suffixes[::2], suffixes[1::2])
    ] * 12
    complaints += [
        build.review(rating=1, asin="smelly", title=None, text="smelly sour stale")
    ] * 10
    result = complaint_topics(
        build.reviews(spark, *complaints, *[build.review()] * 20_000)
    )
    topics = result.select("asin", "topic_words", "is_voiced").distinct().collect()
    assert len(topics) == 4 and all(words.startswith(name) for name, words, _ in topics)
    assert ("smelly", "smelly, sour, stale", True) in topics


def test_link_listings_finds_true_matches_and_rejects_spurious_ones(spark):
    rng = Random(0)
    names = [f"{first}{second} MUG" for first in "BCDFGH" for second in "AEIOU"]
    review_ms = build.milliseconds(build.DAY + timedelta(days=10))
    sales, reviews = [], []
    for customer in map(str, range(200)):
        purchased = ["FREIGHT", *rng.sample(names, 2)]
        sales += [
            build.make_sale(customer_id=customer, description=name.lower())
            for name in purchased
        ]
        listing = (
            "by buyers" if "BA MUG" in purchased else f"unrelated {rng.randrange(8)}"
        )
        reviews.append(
            build.review(user_id=customer, parent_asin=listing, timestamp_ms=review_ms)
        )
    reviews += [
        build.review(
            user_id=f"outsider {n}", parent_asin="by wording", text="My Ce mug!"
        )
        for n in range(12)
    ]
    reviews += [
        build.review(user_id=None, parent_asin="no clue", text=None, timestamp_ms=None)
    ]
    sales += [build.make_sale(description=None), build.make_sale(invoice_date=None)]

    links = link_listings(
        build.sales(spark, *sales), build.reviews(spark, *reviews)
    ).collect()

    matches = {link.parent_asin: link.description for link in links if link.description}
    assert matches == {"by buyers": "BA MUG", "by wording": "CE MUG"}
    assert len(links) == 11
