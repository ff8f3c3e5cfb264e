"""Numeric parsing and validation that tolerates malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a decimal number, NaN or infinity. A plain cast also accepts Java literals such as "1d".
_NUMBER_PATTERN = (
    r"(?i)\A\s*[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|nan|inf|infinity)\s*\z"
)


def parse_number(text: Column) -> Column:
    """Parse a string as a double, returning null if it is not numeric."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_quantity(text: Column) -> Column:
    """Parse a quantity, truncating toward zero. Return 0 if it is non-numeric or overflows int32."""
    return F.coalesce(parse_number(text).try_cast("int"), F.lit(0))


def parse_price(text: Column) -> Column:
    """Parse a price, returning 0.0 if it is not numeric. NaN and infinity are preserved."""
    return F.coalesce(parse_number(text), F.lit(0.0))


def is_finite(number: Column) -> Column:
    """Check that a number is not null, NaN or infinite. Spark orders NaN above infinity."""
    return number.isNotNull() & (F.abs(number) < float("inf"))


def is_int32(number: Column) -> Column:
    """Check whether a number is an integer in the int32 range. Return false for null."""
    return F.coalesce(number.try_cast("int") == number, F.lit(False))


def floor_div(number: Column, divisor: int) -> Column:
    """Divide and round toward negative infinity. The result is exact for every bigint."""
    return F.call_function("div", number, F.lit(divisor)) - (number % divisor < 0).cast(
        "int"
    )
