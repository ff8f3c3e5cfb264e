"""Sales and review analytics for an online shop, on Apache Spark."""

from tillflow.settings import Period, RatingRules

__all__ = ["Period", "RatingRules"]
