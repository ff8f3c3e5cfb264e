"""Schema drift detection for a topic's JSON messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.functions.records import evaluate_once, json_field_types, with_json_record


def detect_schema_drift(messages: DataFrame, schema: StructType) -> DataFrame:
    """Count messages per top-level field and JSON type, flagging whether the field is expected.

    Only payloads that are a single JSON object are counted. An expected field absent from a message
    gets the type `missing`, so added fields, dropped fields and type changes are all reported, with
    their first and last received times.
    """
    payload = F.col("payload").cast("string")
    expected = schema.names
    parsed = with_json_record(messages, payload, schema, expected[:1]).dropna(
        subset="record"
    )
    typed = parsed.select(
        "received_at", evaluate_once(json_field_types(payload)).alias("fields")
    )
    missing_fields = F.transform(
        F.array_except(F.lit(expected), "fields.field_name"),
        lambda name: F.struct(
            name.alias("field_name"), F.lit("missing").alias("json_type")
        ),
    )
    return (
        typed.select("received_at", F.inline(F.concat("fields", missing_fields)))
        .groupBy(
            "field_name",
            "json_type",
            F.col("field_name").isin(expected).alias("is_expected"),
        )
        .agg(
            F.count("*").alias("message_count"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )
