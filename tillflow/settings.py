"""Reporting period and rating thresholds shared by most jobs."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    start: date = date(2010, 1, 1)
    end: date = date(2011, 12, 31)

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the period ends on {self.end}, before its start on {self.start}"
            )

    def contains(self, date_col: str = "invoice_date") -> Column:
        """Return a predicate for dates in the period that can be pushed down to the file scan."""
        return F.col(date_col).between(self.start, self.end)

    def days(self) -> Column:
        """Return an array column of every date in the period."""
        return F.sequence(F.lit(self.start), F.lit(self.end))


@dataclass(frozen=True)
class RatingRules:
    """Thresholds for reporting an average rating, classifying it as good and raising an alert."""

    min_reviews: int = 5
    good_from: float = 4.5
    alert_below: float = 3.5
