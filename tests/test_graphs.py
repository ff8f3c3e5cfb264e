"""Test connected components, PageRank and market basket analysis against brute force."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import building as build
from tests.comparing import assert_rows_equal, shuffled_rows
from tillflow.operators import baskets, catalog


def make_basket_sales(spark, transactions):
    lines = [
        build.make_sale(invoice_no=str(invoice_no), stock_code=code)
        for invoice_no, codes in enumerate(transactions)
        for code in codes
    ]
    ignored_lines = [
        build.make_sale(invoice_no=None),
        build.make_sale(stock_code=""),
        build.make_sale(quantity=-1),
    ]
    return build.sales(spark, *lines, *lines[:5], *ignored_lines)


def make_random_baskets(num_baskets, num_products):
    rng = Random(1)
    codes = [f"c{i:02d}" for i in range(num_products)]
    return [sorted(rng.sample(codes, rng.randint(1, 7))) for _ in range(num_baskets)]


def test_long_rename_chain_forms_one_connected_component(spark):
    chain = [(f"c{n + step:03d}", f"name {n}") for n in range(150) for step in (0, 1)]
    star = [(f"s{n:03d}", "one name") for n in range(100)]
    disconnected = [("name 3", "lone"), ("x", "c001"), ("x", ""), ("c001", "")]
    sales = build.sales(
        spark,
        *[
            build.make_sale(stock_code=code, description=name)
            for code, name in chain + star + disconnected
        ],
        build.make_sale(stock_code="x", description="one name", unit_price=0.0),
    )
    expected = [(f"c{n:03d}", "c000", 151) for n in range(151)]
    expected += [(code, "s000", 100) for code, _ in star] + [
        ("name 3", "name 3", 1),
        ("x", "x", 1),
    ]
    assert_rows_equal(catalog.identity_groups(sales), expected)


def test_page_rank_matches_exact_solution(spark):
    path = [[f"p{n}", f"p{n + 1}"] for n in range(6)]
    transactions = make_random_baskets(60, 40) + path + [["x", "y"]] * 30 + [["alone"]]
    codes = sorted(
        {code for basket in transactions if len(basket) > 1 for code in basket}
    )
    weights = np.zeros((len(codes), len(codes)))
    for basket in transactions:
        for code_a, code_b in combinations(basket, 2):
            weights[codes.index(code_a), codes.index(code_b)] += 1
    weights += weights.T
    coefficients = np.eye(len(codes)) - 0.85 * weights / weights.sum(axis=0)
    exact_scores = np.linalg.solve(coefficients, np.full(len(codes), 0.15 / len(codes)))

    ranked = (
        baskets.copurchase_rank(make_basket_sales(spark, transactions))
        .toPandas()
        .sort_values("stock_code")
    )

    assert list(ranked.stock_code) == codes
    assert list(ranked.neighbour_count) == list((weights > 0).sum(axis=0))
    assert list(ranked.score) == pytest.approx(exact_scores, rel=1e-3)
    assert ranked.score.sum() == pytest.approx(1)


def test_finds_frequent_itemsets_of_all_sizes(spark):
    transactions = (
        make_random_baskets(150, 9)
        + [["a", "b", "c", "d", "e"]] * 10
        + [["x", "y"]] * 9
    )
    counts = Counter(
        codes
        for basket in transactions
        for size in range(2, 8)
        for codes in combinations(basket, size)
    )
    expected = [
        ("|".join(codes), len(codes), count)
        for codes, count in counts.items()
        if count >= 10
    ]
    assert_rows_equal(
        baskets.frequent_itemsets(make_basket_sales(spark, transactions)), expected
    )


def test_large_baskets_are_fully_counted_without_pair_explosion(spark):
    all_codes = [f"c{i:05d}" for i in range(20_000)]
    sales = make_basket_sales(spark, [all_codes] * 4 + [all_codes[:2], all_codes[2:3]])
    assert_rows_equal(
        baskets.bought_together(sales), [("c00000", "c00001", 5, 5, 5, 5 * 6 / 25)]
    )
    ranked = baskets.copurchase_rank(sales)
    assert_rows_equal(ranked.groupBy("neighbour_count").count(), [(19_999, 20_000)])


def test_many_large_baskets_are_ranked_without_materializing_pairs(spark):
    basket_id = F.floor(F.col("id") / 20_000)
    position = F.col("id") % 20_000
    sales = spark.range(20 * 20_000).select(
        basket_id.cast("string").alias("invoice_no"),
        (position + 500 * basket_id).cast("string").alias("stock_code"),
        F.lit(1).alias("quantity"),
    )
    counts = dict(
        baskets.copurchase_rank(sales).select("stock_code", "neighbour_count").collect()
    )
    assert len(counts) == 29_500
    assert [counts[code] for code in ("0", "500", "15000")] == [19_999, 20_499, 29_499]


def make_large_baskets(num_baskets, basket_size, num_products):
    rng = Random(2)
    codes = [f"c{i:05d}" for i in range(num_products)]
    return [sorted(rng.sample(codes, basket_size)) for _ in range(num_baskets)]


def test_page_rank_iteration_does_not_shuffle_baskets(
    spark, without_broadcasts, monkeypatch
):
    shuffled_row_counts = []
    original_page_rank = baskets.page_rank

    def page_rank_spy(strengths, sum_neighbours, damping):
        shuffled_row_counts.append(
            shuffled_rows(sum_neighbours(strengths.toDF("node", "value")))
        )
        return original_page_rank(strengths, sum_neighbours, damping)

    monkeypatch.setattr(baskets, "page_rank", page_rank_spy)
    assert (
        baskets.copurchase_rank(
            make_basket_sales(spark, make_large_baskets(4000, 5, 20))
        ).count()
        == 20
    )
    assert shuffled_row_counts[0] < 4000


def test_neighbours_are_counted_without_shuffling_pairs(spark):
    transactions = [
        [*basket, "best seller"] for basket in make_large_baskets(100, 150, 8000)
    ]
    cooccurrences = {}
    for basket in transactions:
        for code in basket:
            cooccurrences.setdefault(code, set()).update(basket)
    counts = baskets.copurchase_rank(make_basket_sales(spark, transactions)).drop(
        "score"
    )
    assert shuffled_rows(counts) < 5 * sum(map(len, transactions))
    assert_rows_equal(
        counts, [(code, len(codes) - 1) for code, codes in cooccurrences.items()]
    )


def test_neighbour_in_large_and_small_baskets_is_counted_once(spark):
    large_basket = [f"c{i:04d}" for i in range(3000)]
    transactions = [large_basket, ["c0000", "c0001", "x"], ["c0000", "c2999"]]
    expected = dict.fromkeys(large_basket, 2999) | {
        "c0000": 3000,
        "c0001": 3000,
        "x": 2,
    }
    assert_rows_equal(
        baskets.copurchase_rank(make_basket_sales(spark, transactions)).drop("score"),
        expected.items(),
    )


def test_pairs_are_counted_within_partitions(spark, without_broadcasts):
    transactions = make_large_baskets(150, 100, 1000) + [["alone"]]
    item_counts = Counter(code for basket in transactions for code in basket)
    pair_counts = Counter(
        pair for basket in transactions for pair in combinations(basket, 2)
    )
    expected = [
        (
            a,
            b,
            count,
            item_counts[a],
            item_counts[b],
            count * 151 / (item_counts[a] * item_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= 5
    ]
    actual = baskets.bought_together(make_basket_sales(spark, transactions))
    assert shuffled_rows(actual) < len(pair_counts) / 5
    assert_rows_equal(actual, expected)


def test_partition_size_stays_bounded_with_many_pairs(spark, monkeypatch):
    monkeypatch.setattr(baskets, "_ROWS_PER_TASK", 5000)
    transactions = make_large_baskets(1, 500, 500) + [
        ["best seller", f"d{n}"] for n in range(20_000)
    ]
    pairs = baskets.Baskets.of(
        make_basket_sales(spark, transactions), set_aside=0
    ).shared()
    partition_sizes = [
        row["count"] for row in pairs.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 500 * 499 // 2 + 20_000
    assert max(partition_sizes) < 6000
