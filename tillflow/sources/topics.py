"""Message topics backed by Kafka or a directory.

Both backends return `msg_offset`, `received_at` and `payload` columns on read and accept a string
`payload` column on write, so every job can run on either.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.schemas import MESSAGES
from tillflow.sources.folders import Folder
from tillflow.sources.scratch import materialize

_OFFSET_BITS = 48
_EARLIEST = -2
_MESSAGES_PER_TASK = 1_000_000
# Cap the micro-batch size when processing a backlog to limit the work lost on failure.
_MESSAGES_PER_BATCH = 1_000_000_000
_BYTES_PER_BATCH = 64 << 30

# The last consumed `msg_offset` in each topic partition.
Offsets = Sequence[int]


def is_within_offsets(offsets: Offsets) -> Column:
    """Return a predicate matching messages at or before `offsets`. Pushes down to file scans."""
    conditions = [
        F.col("msg_offset").between(offset >> _OFFSET_BITS << _OFFSET_BITS, offset)
        for offset in offsets
    ]
    return reduce(or_, conditions, F.lit(False))


def get_end_offsets(messages: DataFrame, previous_offsets: Offsets) -> list[int]:
    """Return each partition's last offset in `messages`, falling back to `previous_offsets`."""
    max_offsets = messages.groupBy(F.shiftright("msg_offset", _OFFSET_BITS)).agg(
        F.max("msg_offset")
    )
    return sorted(
        (
            {offset >> _OFFSET_BITS: offset for offset in previous_offsets}
            | dict(max_offsets.collect())
        ).values()
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict, repr=False)

    def _options(self, **defaults: object) -> dict[str, object]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    def _reading(self, **defaults: object) -> dict[str, object]:
        """Build reader options that keep parallelism high despite few or skewed partitions."""
        return self._options(
            subscribe=self.name,
            startingOffsets="earliest",
            maxRecordsPerPartition=_MESSAGES_PER_TASK,
            **defaults,
        )

    def read(self, spark: SparkSession, after_offsets: Offsets = ()) -> DataFrame:
        """Read the currently available messages after the given offsets.

        Spark requires a starting offset for every partition. If the highest-numbered partitions
        had no messages yet, set `startingOffsets` to earliest for one run. Consumed messages are
        still filtered out.
        """
        options = self._reading()
        last_offsets = dict(
            divmod(offset, 1 << _OFFSET_BITS) for offset in after_offsets
        )
        if last_offsets and "startingOffsets" not in self.options:
            starting_offsets = {
                p: last_offsets[p] + 1 if p in last_offsets else _EARLIEST
                for p in range(max(last_offsets) + 1)
            }
            options["startingOffsets"] = json.dumps({self.name: starting_offsets})
        records = spark.read.format("kafka").options(**options).load()
        return _kafka_records_to_messages(records).filter(
            ~is_within_offsets(after_offsets)
        )

    def stream(self, spark: SparkSession, batch_size: int | None = None) -> DataFrame:
        """Stream from the earliest offset, with at most `batch_size` messages per micro-batch."""
        options = self._reading(maxOffsetsPerTrigger=batch_size or _MESSAGES_PER_BATCH)
        return _kafka_records_to_messages(
            spark.readStream.format("kafka").options(**options).load()
        )

    def send(self, messages: DataFrame) -> None:
        """Send one unkeyed message per row. Task retries may produce duplicates."""
        values = messages.select(F.col("payload").alias("value"))
        values.write.format("kafka").options(**self._options(topic=self.name)).save()


def _kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema.

    The partition ID is packed into the high bits of `msg_offset` to make it unique.
    """
    partition_bits = F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS)
    return records.select(
        (partition_bits + F.col("offset")).alias("msg_offset"),
        F.col("timestamp").alias("received_at"),
        F.col("value").alias("payload"),
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files, for archives or for running without a broker."""

    path: str

    def read(self, spark: SparkSession, after_offsets: Offsets = ()) -> DataFrame:
        """Read the currently available messages after the given offsets."""
        messages = spark.read.schema(MESSAGES).parquet(
            self.path, recursiveFileLookup=True
        )
        return messages.filter(~is_within_offsets(after_offsets))

    def stream(self, spark: SparkSession, batch_size: int | None = None) -> DataFrame:
        """Stream from the earliest message, with at most `batch_size` files per micro-batch."""
        # By default, Spark skips files more than a week older than the latest file it has seen.
        reader = spark.readStream.schema(MESSAGES).option("maxFileAge", "36500d")
        if batch_size:
            reader = reader.option("maxFilesPerTrigger", batch_size)
        else:
            reader = reader.option("maxBytesPerTrigger", _BYTES_PER_BATCH)
        return reader.parquet(self.path, recursiveFileLookup=True)

    def send(self, messages: DataFrame) -> None:
        """Atomically append one message per row, preserving any extra columns."""
        spark = messages.sparkSession
        topic_dir = Folder(spark, self.path)
        last_offset = (
            None
            if topic_dir.is_empty()
            else self.read(spark).agg(F.max("msg_offset")).first()[0]
        )
        next_offset = 0 if last_offset is None else last_offset + 1
        segment = uuid.uuid4().hex
        messages.withColumns(
            {
                "msg_offset": F.monotonically_increasing_id() + next_offset,
                "received_at": F.current_timestamp(),
                "payload": F.col("payload").cast("binary"),
            }
        ).write.parquet(f"{topic_dir.path}/_{segment}")
        topic_dir.move(f"_{segment}", topic_dir, segment)

    def without_sent_files(self, lines: DataFrame) -> DataFrame:
        """Filter out lines whose `file_name` has already been published to the topic."""
        spark = lines.sparkSession
        if Folder(spark, self.path).is_empty():
            return lines
        sent_files = spark.read.schema("file_name string").parquet(
            self.path, recursiveFileLookup=True
        )
        return lines.join(materialize(sent_files.distinct()), "file_name", "left_anti")


Topic = KafkaTopic | FolderTopic


def read_new_messages(
    spark: SparkSession, topic: Topic, after_offsets: Offsets
) -> tuple[DataFrame, list[int]]:
    """Return messages after the given offsets, along with their end offsets.

    Messages that arrive after the end offsets are computed are left for the next read.
    """
    messages = topic.read(spark, after_offsets)
    end_offsets = get_end_offsets(messages, after_offsets)
    return messages.filter(is_within_offsets(end_offsets)), end_offsets


def open_topic(uri: str, kafka_options: dict[str, str] | None = None) -> Topic:
    """Return a `KafkaTopic` for `kafka://host:port/name`, or a `FolderTopic` for any other path."""
    if not uri.startswith("kafka://"):
        return FolderTopic(uri)
    servers, _, name = uri.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://host:port/name, not {uri}")
    return KafkaTopic(servers, name, kafka_options or {})
