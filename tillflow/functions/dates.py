"""Invoice timestamp parsing and date formatting, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions.numbers import floor_div

# The point-of-sale timestamp format (e.g. 3/7/2011 9:05), as a Spark pattern and as a regex.
_TIME_FORMAT = "M/d/yyyy H:mm"
_TIME_PATTERN = r"\A\d{1,2}/\d{1,2}/(?!0000)\d{4} \d{1,2}:\d{2}"

_DAY_MS = 86_400_000


def parse_invoice_time(text: Column, lenient: bool = False) -> Column:
    """Parse an invoice timestamp as UTC, returning null if it is invalid.

    With `lenient`, anything after the minutes, such as seconds, is ignored.
    """
    timestamp_text = F.regexp_extract(
        text, _TIME_PATTERN if lenient else _TIME_PATTERN + r"\z", 0
    )
    return F.try_to_timestamp(
        F.concat(timestamp_text, F.lit("Z")), F.lit(_TIME_FORMAT + "X")
    )


def epoch_day(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to days since 1970-01-01 UTC."""
    return floor_div(epoch_ms, _DAY_MS)


def is_written_before(day: date | Column) -> Column:
    """Check whether a review's `timestamp_ms` is before the start of `day` in UTC."""
    return F.col("timestamp_ms") < F.unix_date(F.lit(day)).cast("bigint") * _DAY_MS


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86_400))


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (F.pmod(F.unix_seconds(timestamp), F.lit(86_400)) / 3_600).cast("int")


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def month_start(day: Column | str) -> Column:
    """Return the first day of the month, a cheaper grouping key than a formatted string."""
    return F.trunc(day, "month")


def month_number(day: Column | str) -> Column:
    """Return a month index that increases by one with each calendar month."""
    return F.year(day) * 12 + F.month(day)


def day_label(day: Column | str) -> Column:
    """Format a date as yyyy-MM-dd, e.g. 2010-12-01."""
    return F.date_format(day, "yyyy-MM-dd")


def month_label(day: Column | str) -> Column:
    """Format a date as yyyy-MM, e.g. 2010-12."""
    return F.date_format(day, "yyyy-MM")


def weekday_name(day: Column | str) -> Column:
    """Return the full weekday name, e.g. Wednesday."""
    return F.date_format(day, "EEEE")
