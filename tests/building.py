"""Factories for small test inputs. All data is synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillflow.schemas import (
    FILE_LINES,
    MESSAGES,
    REVIEWS,
    SALES,
    REVIEW_PAYLOAD,
    SALES_PAYLOAD,
)

DAY = date(2010, 12, 1)
NOON = datetime(2010, 12, 1, 12, tzinfo=UTC)
CSV_HEADER = ",".join(SALES_PAYLOAD.names)


def milliseconds(day: date) -> int:
    return (day - date(1970, 1, 1)).days * 86_400_000


def make_sale(**overrides: object) -> dict:
    defaults = ["1001", "M1", "BLUE MUG", 6, DAY, 2.5, "7", "France"]
    return dict(zip(SALES.names, defaults)) | overrides


def review(**overrides: object) -> dict:
    defaults = [
        5.0,
        "Lovely",
        "Well made.",
        "[]",
        "A1",
        "P1",
        "7",
        milliseconds(DAY),
        2,
        True,
    ]
    return dict(zip(REVIEWS.names, defaults)) | overrides


def make_sale_payload(**overrides: object) -> str:
    defaults = ["1001", "M1", "BLUE MUG", "6", "12/1/2010 8:26", "2.50", "7", "France"]
    return json.dumps(dict(zip(SALES_PAYLOAD.names, defaults)) | overrides)


def make_review_payload(**overrides: object) -> str:
    return json.dumps(dict(zip(REVIEW_PAYLOAD.names, review().values())) | overrides)


def make_message(
    offset: int, payload: str | bytes | None, received_at: datetime = NOON
) -> dict:
    body = payload.encode() if isinstance(payload, str) else payload
    return {"msg_offset": offset, "received_at": received_at, "payload": body}


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def sales(spark: SparkSession, *rows: dict) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, SALES))


def reviews(spark: SparkSession, *rows: dict) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, REVIEWS))


def messages(spark: SparkSession, *payloads: str | bytes | None) -> DataFrame:
    rows = [make_message(offset, payload) for offset, payload in enumerate(payloads)]
    return spark.createDataFrame(make_arrow_table(rows, MESSAGES))


def make_file_lines(texts: Iterable[str], file_name: str = "export") -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(texts, 1)
    ]


def lines(spark: SparkSession, *texts: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(make_file_lines(texts), FILE_LINES))
