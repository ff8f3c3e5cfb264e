"""Decode messages and file lines into typed sales and reviews, in batch or streaming mode."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.dates import parse_invoice_time, utc_date
from tillflow.functions.numbers import parse_price, parse_quantity
from tillflow.functions.records import evaluate_once, with_csv_record, with_json_record
from tillflow.schemas import REVIEW_PAYLOAD, SALES_PAYLOAD, FIELD_TO_COLUMN

# Payload fields stored as strings, whose original text must be preserved if they arrive as numbers.
_SALES_STRING_FIELDS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "CustomerID",
    "Country",
]
_REVIEW_STRING_FIELDS = ["title", "text", "images", "asin", "parent_asin", "user_id"]


def parse_sales_messages(messages: DataFrame) -> DataFrame:
    """Add `record`: a sale's eight string fields, or null if the payload is not a JSON object."""
    return with_json_record(
        messages, F.col("payload").cast("string"), SALES_PAYLOAD, _SALES_STRING_FIELDS
    )


def parse_review_messages(messages: DataFrame) -> DataFrame:
    """Add `record`: a review's ten fields, or null if the payload is not a JSON object."""
    return with_json_record(
        messages, F.col("payload").cast("string"), REVIEW_PAYLOAD, _REVIEW_STRING_FIELDS
    )


def parse_sales_lines(lines: DataFrame) -> DataFrame:
    """Drop empty CSV lines and add `record` and `field_count` to the rest."""
    return with_csv_record(
        lines.filter(F.col("line_text") != ""), F.col("line_text"), SALES_PAYLOAD
    )


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Add `record`: a review's ten fields, or null if the line is not a JSON object."""
    return with_json_record(
        lines, F.col("line_text"), REVIEW_PAYLOAD, _REVIEW_STRING_FIELDS
    )


def sale_columns(lenient_dates: bool = False) -> list[Column]:
    """Return a parsed sale's table columns. Invalid numbers become 0 and invalid dates null."""
    fields = {name: F.col("record")[name] for name in SALES_PAYLOAD.names}
    fields["Quantity"] = parse_quantity(fields["Quantity"])
    fields["InvoiceDate"] = utc_date(
        parse_invoice_time(fields["InvoiceDate"], lenient_dates)
    )
    fields["UnitPrice"] = parse_price(fields["UnitPrice"])
    return [value.alias(FIELD_TO_COLUMN[name]) for name, value in fields.items()]


def review_columns() -> list[Column]:
    """Return a parsed review's table columns, without cleaning or validation."""
    return [
        F.col("record")[name].alias(FIELD_TO_COLUMN[name])
        for name in REVIEW_PAYLOAD.names
    ]


def decode_sales(
    messages: DataFrame, lenient_dates: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Decode each message into a typed sale, preceded by the message columns in `keep`.

    Malformed messages are not dropped; they produce a row of nulls and zeros. With `lenient_dates`,
    text after the minutes of the invoice time is ignored.
    """
    sale = evaluate_once(F.struct(*sale_columns(lenient_dates))).alias("sale")
    return parse_sales_messages(messages).select(*keep, sale).select(*keep, "sale.*")


def decode_reviews(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode each message into a typed review, preceded by the message columns in `keep`.

    All review columns are null for malformed messages.
    """
    return parse_review_messages(messages).select(*keep, *review_columns())


def rename_to_table_columns(df: DataFrame) -> DataFrame:
    """Rename payload fields to their table column names, unless that column already exists."""
    renames = {
        field: column
        for field, column in FIELD_TO_COLUMN.items()
        if column not in df.columns
    }
    return df.withColumnsRenamed(renames)
