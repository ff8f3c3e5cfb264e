"""Test that sketches stay within error bounds and samples are exactly sized and deterministic."""

from math import ceil, floor

import pytest

from tests.comparing import assert_rows_equal, connect, collect_sorted_rows
from tillflow.operators.estimates import sample_invoices
from tillflow.plans import estimates
from tillflow.plans.shared_sql import PERIOD_SALES
from tillflow.sources.dataset import Dataset


@pytest.fixture(params=["odd_shop", "medium_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def run_reference_query(data_dir, sql):
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def test_approx_buyer_counts_are_within_tolerance(spark, shop):
    reference_sql = f"""
        SELECT description, month, count(DISTINCT customer_id) FROM ({PERIOD_SALES})
        WHERE quantity > 0 AND customer_id <> '' AND description <> ''
        GROUP BY ROLLUP (description, month)
    """
    exact_counts = {row[:2]: row[2] for row in run_reference_query(shop, reference_sql)}
    approx_counts = {
        row[:2]: row[2]
        for row in collect_sorted_rows(estimates.approx_buyers_rollup(spark, shop))
    }
    assert approx_counts.keys() == exact_counts.keys()
    assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_approx_quantiles_are_invoice_values_within_rank_error(spark, shop):
    reference_sql = f"""
        SELECT country, list(total::DOUBLE ORDER BY total)
        FROM (SELECT country, sum(amount) AS total FROM ({PERIOD_SALES})
              WHERE invoice_no <> '' GROUP BY country, invoice_no)
        WHERE total > 0 GROUP BY country
    """
    totals_by_country = dict(run_reference_query(shop, reference_sql))
    actual = collect_sorted_rows(estimates.approx_invoice_value_quantiles(spark, shop))
    assert {row[:2] for row in actual} == {
        (country, len(totals)) for country, totals in totals_by_country.items()
    }
    for country, count, *quantiles in actual:
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(1, floor((probability - 0.005) * count))
            max_rank = ceil((probability + 0.005) * count)
            assert quantile in totals_by_country[country][min_rank - 1 : max_rank]


@pytest.mark.parametrize("coalesce", [True, False])
def test_frequent_products_include_all_heavy_hitters_and_exclude_rare_items(
    spark, shop, configure, coalesce
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": coalesce})
    reference_sql = "SELECT description, count(*) FROM invoice_lines WHERE description <> '' GROUP BY 1"
    exact_counts = dict(run_reference_query(shop, reference_sql))
    total_lines = sum(exact_counts.values())
    approx_counts = dict(
        collect_sorted_rows(estimates.approx_frequent_products(spark, shop))
    )
    assert {
        name for name, count in exact_counts.items() if count >= 0.005 * total_lines
    } <= approx_counts.keys()
    for name, count in approx_counts.items():
        assert exact_counts[name] >= 0.0025 * total_lines
        assert abs(count - exact_counts[name]) <= max(1, 0.001 * total_lines)


def test_stratified_sample_selects_five_percent_of_complete_invoices_per_country(
    spark, shop
):
    reference_sql = """
        SELECT country, invoice_no, count(*), coalesce(sum(quantity), 0),
               count(*) OVER (PARTITION BY country)
        FROM invoice_lines WHERE invoice_no <> '' GROUP BY country, invoice_no
    """
    invoices = run_reference_query(shop, reference_sql)
    sample = collect_sorted_rows(estimates.sample_sales_by_country(spark, shop))
    assert {row[:4] for row in sample} <= {row[:4] for row in invoices}
    for country, count in {(row[0], row[4]) for row in invoices}:
        sample_size = ceil(count / 20)
        assert [row[4] for row in sample if row[0] == country] == [
            count / sample_size
        ] * sample_size


def test_sample_depends_on_seed_but_not_row_order(spark, odd_shop):
    sales = Dataset(spark, odd_shop).sales()
    sample = collect_sorted_rows(sample_invoices(sales))
    assert_rows_equal(
        sample_invoices(sales.orderBy("description").repartition(5)), sample
    )
    assert collect_sorted_rows(sample_invoices(sales, seed=1)) != sample
