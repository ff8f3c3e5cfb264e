"""Schemas for source payloads and stored tables."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# One invoice line in a stored table.
SALES = _struct(
    invoice_no=StringType(),
    stock_code=StringType(),
    description=StringType(),
    quantity=IntegerType(),
    invoice_date=DateType(),
    unit_price=DoubleType(),
    customer_id=StringType(),
    country=StringType(),
)

# An invoice line in a CSV file or message: point-of-sale field names in SALES order, all strings.
SALES_PAYLOAD = _struct(
    InvoiceNo=StringType(),
    StockCode=StringType(),
    Description=StringType(),
    Quantity=StringType(),
    InvoiceDate=StringType(),
    UnitPrice=StringType(),
    CustomerID=StringType(),
    Country=StringType(),
)

# One review in a stored table.
REVIEWS = _struct(
    rating=FloatType(),
    title=StringType(),
    text=StringType(),
    images=StringType(),
    asin=StringType(),
    parent_asin=StringType(),
    user_id=StringType(),
    timestamp_ms=LongType(),
    helpful_vote=LongType(),
    verified_purchase=BooleanType(),
)

# A review in a JSON Lines file or message, where the timestamp field has no `_ms` suffix.
REVIEW_PAYLOAD = _struct(
    **{field.name.removesuffix("_ms"): field.dataType for field in REVIEWS}
)

# Maps payload field names to table column names.
FIELD_TO_COLUMN = dict(
    zip(SALES_PAYLOAD.names + REVIEW_PAYLOAD.names, SALES.names + REVIEWS.names)
)

# One message in a topic.
MESSAGES = _struct(
    msg_offset=LongType(), received_at=TimestampType(), payload=BinaryType()
)

# One line of a text file that was archived in a table.
FILE_LINES = _struct(file_name=StringType(), line_no=LongType(), line_text=StringType())

# One entry in the manually maintained listing-to-product mapping. A higher `link_id` is newer.
LISTING_LINKS = _struct(
    link_id=LongType(),
    parent_asin=StringType(),
    stock_code=StringType(),
    description=StringType(),
)
