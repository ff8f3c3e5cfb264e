"""Regression of product sales on rating, controlling for review count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.products import rated_product_sales
from tillflow.settings import RatingRules

# Predictors count as collinear if less than this share of their variance is independent.
_COLLINEARITY_TOLERANCE = 1e-12


def sales_rating_regression(
    sales: DataFrame, reviews: DataFrame, rules: RatingRules = RatingRules()
) -> DataFrame:
    """Return one row with the least-squares fit of ln(sales) on average rating and ln(review count).

    With two predictors, the fit has a closed form in means and covariances, so it takes one pass.
    The estimates are null if the solution is not unique or if all products have the same sales.
    """
    products = rated_product_sales(sales, reviews, rules).filter(
        F.col("total_sales") > 0
    )
    rating = F.col("avg_rating")
    log_reviews = F.log("review_count")
    log_sales = F.log("total_sales")
    cov = F.covar_pop
    variance_product = cov(rating, rating) * cov(log_reviews, log_reviews)
    determinant = variance_product - cov(rating, log_reviews) ** 2
    is_solvable = determinant > _COLLINEARITY_TOLERANCE * variance_product
    for variable in (rating, log_reviews, log_sales):
        is_solvable &= F.min(variable) < F.max(variable)

    def compute_coefficient(predictor: Column, control: Column) -> Column:
        cross_term = cov(control, log_sales) * cov(rating, log_reviews)
        return (
            cov(predictor, log_sales) * cov(control, control) - cross_term
        ) / determinant

    rating_coef = compute_coefficient(rating, log_reviews)
    reviews_coef = compute_coefficient(log_reviews, rating)
    explained_variance = rating_coef * cov(rating, log_sales) + reviews_coef * cov(
        log_reviews, log_sales
    )
    estimates = {
        "intercept": F.avg(log_sales)
        - rating_coef * F.avg(rating)
        - reviews_coef * F.avg(log_reviews),
        "rating_effect": rating_coef,
        "reviews_effect": reviews_coef,
        "r_squared": explained_variance / cov(log_sales, log_sales),
    }
    return products.agg(
        F.count("*").alias("product_count"),
        *[F.when(is_solvable, value).alias(name) for name, value in estimates.items()],
    )
