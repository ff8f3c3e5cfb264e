"""Test every named query against its expected result."""

import pytest
from tillflow.plans.index import named_queries


@pytest.mark.parametrize("name", named_queries())
def test_empty_input_returns_empty_or_fixed_size_result(spark, empty_shop, name):
    fixed_row_counts = {
        "profile_sales_table": 8,
        "review_sales_correlation": 1,
        "sales_rating_regression": 1,
    }
    assert len(
        named_queries()[name](spark, empty_shop).collect()
    ) == fixed_row_counts.get(name, 0)
