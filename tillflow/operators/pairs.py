"""Join sales to reviews, or compute the join's aggregates without materializing it.

Sales and reviews share only the customer key, so a pair is a sales line joined to any review by its
customer. A customer with m lines and n reviews produces m * n pairs. Join keys are compared as exact
strings: empty matches empty, null matches nothing, and "7.0" does not match "7".
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.measures import finite_rating
from tillflow.operators.skew import fan_out_join, skew_aware_join


def key_by_customer(reviews: DataFrame) -> DataFrame:
    """Cast `user_id` to string and copy it to `customer_id`, dropping reviews where it is null."""
    return _with_join_key(reviews, "user_id", "customer_id")


def _with_join_key(reviews: DataFrame, review_key: str, sales_key: str) -> DataFrame:
    key = F.col(review_key).cast("string")
    return reviews.filter(key.isNotNull()).withColumns(
        {review_key: key, sales_key: key}
    )


def join_reviews(
    sales: DataFrame,
    reviews: DataFrame,
    how: str = "inner",
    sales_key: str = "customer_id",
    review_key: str = "user_id",
) -> DataFrame:
    """Join sales to reviews, with the sales columns first. A left join keeps unmatched sales.

    A shop whose reviews reference its own item IDs can join on those instead of on the customer.
    """
    return fan_out_join(
        sales, _with_join_key(reviews, review_key, sales_key), [sales_key], how
    )


def author_totals(reviews: DataFrame) -> DataFrame:
    """Count reviews (`written`) and ratings (`rated`), and sum ratings (`stars`), per customer."""
    return (
        key_by_customer(reviews)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("written"),
            F.count(finite_rating()).alias("rated"),
            F.sum(finite_rating()).alias("stars"),
        )
    )


def customer_totals(sales: DataFrame, *columns: str) -> DataFrame:
    """Count `lines` and sum net `units`, grouped by `customer_id` and the given columns."""
    return sales.groupBy("customer_id", *columns).agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("units")
    )


def weigh(bought: DataFrame, authors: DataFrame) -> DataFrame:
    """Compute pair totals by multiplying each `customer_totals` row by its `author_totals`."""
    return skew_aware_join(bought, authors, ["customer_id"]).select(
        *bought.drop("customer_id", "lines", "units").columns,
        (F.col("units") * F.col("written")).alias("pair_quantity"),
        (F.col("lines") * F.col("rated")).alias("review_count"),
        (F.col("lines") * F.col("stars")).alias("rating_sum"),
    )


@dataclass(frozen=True)
class StoredPairs:
    """Pairs backed by a joined table. A plain sales table counts as one unrated pair per line."""

    joined: DataFrame

    def with_sales(self, transform: Callable[[DataFrame], DataFrame]) -> "StoredPairs":
        """Return the pairs with a row-wise transformation applied to their sales."""
        return StoredPairs(transform(self.joined))

    def weighted(self, *columns: str) -> DataFrame:
        """Return sales `columns` with additive `pair_quantity`, `review_count` and `rating_sum`."""
        rating = finite_rating() if "rating" in self.joined.columns else F.lit(None)
        return self.joined.select(
            *columns,
            F.col("quantity").cast("bigint").alias("pair_quantity"),
            rating.isNotNull().cast("bigint").alias("review_count"),
            rating.cast("double").alias("rating_sum"),
        )


@dataclass(frozen=True)
class CountedPairs:
    """Pairs that are counted without materializing the join.

    Both sides are pre-aggregated per customer and their counts multiplied, so the cost scales with
    the input tables rather than the join output.
    """

    sales: DataFrame
    reviews: DataFrame

    def with_sales(self, transform: Callable[[DataFrame], DataFrame]) -> "CountedPairs":
        """Return the pairs with a row-wise transformation applied to their sales."""
        return CountedPairs(transform(self.sales), self.reviews)

    def weighted(self, *columns: str) -> DataFrame:
        """Return sales `columns` with additive `pair_quantity`, `review_count` and `rating_sum`."""
        return weigh(customer_totals(self.sales, *columns), author_totals(self.reviews))


Pairs = StoredPairs | CountedPairs
