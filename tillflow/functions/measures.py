"""Revenue and rating metric definitions over the sales and review columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions.numbers import is_finite
from tillflow.settings import RatingRules

# Price times quantity in Spark SQL. Decimals keep sums exact regardless of row order. The amount
# is 0 if the quantity is null or the price is NaN or infinite.
LINE_AMOUNT_SQL = "coalesce(try_cast(unit_price AS DECIMAL(18, 4)) * quantity, 0)"


def zero_if_null(number: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(number, F.lit(0))


def line_amount() -> Column:
    """Return a sales line's unit price times quantity, as a decimal."""
    return F.expr(LINE_AMOUNT_SQL)


def is_purchase() -> Column:
    """Check whether a sales line is a purchase (positive quantity) rather than a return."""
    return F.col("quantity") > 0


def has_valid_price() -> Column:
    """Check whether a sales line's unit price is finite and positive."""
    return is_finite(F.col("unit_price")) & (F.col("unit_price") > 0)


def finite_rating() -> Column:
    """Return a review's rating, or null if it is NaN or infinite."""
    return F.when(is_finite(F.col("rating")), F.col("rating"))


def has_valid_rating() -> Column:
    """Check whether a review's rating is between 1 and 5, inclusive."""
    return F.col("rating").between(1, 5)


def is_complaint(rules: RatingRules) -> Column:
    """Check whether a review's rating is valid and below the alert threshold."""
    return has_valid_rating() & (F.col("rating") < rules.alert_below)


def rounded_rating() -> Column:
    """Round a star rating half up to an integer."""
    return F.floor(F.col("rating") + 0.5).cast("int")


def mean_rating(rating_sum: Column | str, review_count: Column | str) -> Column:
    """Return the average rating, rounded half up to two decimals as shown on the dashboard."""
    return F.round(F.try_divide(rating_sum, review_count), 2)


def rating_category(avg_rating: Column, rules: RatingRules) -> Column:
    """Classify a rating as Good or Bad. Pass the rounded average to match the displayed value."""
    return F.when(avg_rating >= rules.good_from, "Good").otherwise("Bad")
