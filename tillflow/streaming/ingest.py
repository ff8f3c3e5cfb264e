"""Streaming ingestion from topics into append-only tables."""

from collections.abc import Iterator, Mapping
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.dates import month_label, utc_date
from tillflow.models.sentiment import is_positive, score_sentiment
from tillflow.operators import decode
from tillflow.schemas import MESSAGES
from tillflow.session import default_setting
from tillflow.sources.tables import Table
from tillflow.streaming.run import StreamRun

_ROCKSDB_STATE_STORE_CONF = (
    "spark.sql.streaming.stateStore.providerClass",
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
)


def ingest_sales(
    messages: DataFrame, table: Table, run: StreamRun, lenient_dates: bool = False
) -> StreamingQuery:
    """Decode each message into a typed sales record and append it to the table."""
    return run.append(decode.decode_sales(messages, lenient_dates), table)


def ingest_reviews(messages: DataFrame, table: Table, run: StreamRun) -> StreamingQuery:
    """Decode each message into a typed review record and append it to the table."""
    return run.append(decode.decode_reviews(messages), table)


def score_reviews(
    messages: DataFrame, model_path: str, table: Table, run: StreamRun
) -> StreamingQuery:
    """Score each parseable review, rated or not, with the saved sentiment model and append it."""
    parsed_messages = decode.parse_review_messages(messages).dropna(subset="record")
    reviews = parsed_messages.select("msg_offset", *decode.review_columns())
    scored_reviews = score_sentiment(
        reviews.withColumn("is_positive", is_positive()), model_path
    )
    return run.append(scored_reviews, table)


def land_raw_messages(
    topics: Mapping[str, DataFrame], table: Table, run: StreamRun
) -> StreamingQuery:
    """Append raw messages from the given topics to a landing table for later cleaning or replay."""
    tagged_streams = [
        messages.withColumn("topic", F.lit(name)) for name, messages in topics.items()
    ]
    raw_messages = reduce(DataFrame.unionByName, tagged_streams)
    received_date = utc_date(F.col("received_at"))
    output_df = raw_messages.withColumns(
        {"received_date": received_date, "received_month": month_label(received_date)}
    )
    return run.append_partitioned(output_df, table, "topic", "received_month")


def read_raw_messages(spark: SparkSession, table: Table) -> DataFrame:
    """Read the landing table. Batch jobs can filter it by `topic` and decode it like a topic."""
    partition_schema = "topic string, received_month string"
    return table.read(
        spark, f"{MESSAGES.toDDL()}, received_date date, {partition_schema}"
    )


def ingest_distinct_sales(
    messages: DataFrame, table: Table, run: StreamRun
) -> StreamingQuery:
    """Append parseable sales, deduplicated by payload across the stream's entire history.

    State never expires, so it stores one hash per payload in RocksDB rather than on the heap.
    Spark shuffles every duplicate before dropping it, so each task first deduplicates its own
    Arrow batches. This stateless step reduces shuffle volume during bursts of duplicates.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch["digest"].unique(), batch["digest"]))

    parsed_messages = decode.parse_sales_messages(messages).filter(
        F.col("record").isNotNull()
    )
    keyed_sales = parsed_messages.select(
        F.unhex(F.sha2("payload", 256)).alias("digest"), *decode.sale_columns()
    )
    distinct_sales = keyed_sales.mapInArrow(
        deduplicate_batches, keyed_sales.schema
    ).dropDuplicates(["digest"])
    with default_setting(messages.sparkSession, *_ROCKSDB_STATE_STORE_CONF):
        return run.append(distinct_sales.drop("digest"), table)
