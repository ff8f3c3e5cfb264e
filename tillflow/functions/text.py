"""Text normalization and tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_non_empty(*columns: str) -> Column:
    """Check that none of the given string columns is null or empty."""
    first, *rest = columns
    is_non_empty = F.col(first).isNotNull() & (F.col(first) != "")
    return is_non_empty & all_non_empty(*rest) if rest else is_non_empty


def empty_as_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def normalize_spaces(text: Column) -> Column:
    """Trim and collapse repeated spaces, returning null if the result is empty."""
    collapsed = F.when(
        text.contains("  "), F.regexp_replace(text, " +", " ")
    ).otherwise(text)
    return empty_as_null(F.trim(collapsed))


def normalize_customer_id(text: Column) -> Column:
    """Normalize spaces in a customer ID and strip the ".0" suffix left by float conversion."""
    return F.regexp_replace(normalize_spaces(text), r"\A([0-9]+)\.0\z", "$1")


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(" \t\r\n"))


def extract_words(text: Column) -> Column:
    """Split text into lowercase alphabetic tokens, in order, ignoring HTML line breaks."""
    normalized = F.replace(
        F.lower(F.coalesce(text, F.lit(""))), F.lit("<br />"), F.lit(" ")
    )
    return F.regexp_extract_all(normalized, F.lit(r"\p{L}+"), 0)


def full_review_text() -> Column:
    """Concatenate a review's title and text."""
    return F.concat_ws(". ", "title", "text")
