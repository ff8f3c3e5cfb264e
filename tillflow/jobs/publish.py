"""Publishing records from exported files to a topic."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillflow.functions.records import evaluate_once
from tillflow.functions.text import strip_whitespace
from tillflow.operators.decode import parse_review_lines, parse_sales_lines
from tillflow.sources.topics import Topic

log = logging.getLogger(__name__)


class PublishResult(NamedTuple):
    """Counts of published and rejected lines."""

    sent: int
    rejected: int


def publish_sales(lines: DataFrame, topic: Topic) -> PublishResult:
    """Publish each non-empty CSV line as a JSON object with eight string fields."""
    payload = F.to_json("record", {"ignoreNullFields": "false"})
    return _publish_lines(parse_sales_lines(lines), payload, topic)


def publish_reviews(lines: DataFrame, topic: Topic) -> PublishResult:
    """Publish each line that is a single JSON object verbatim, to preserve unknown fields."""
    payload = F.when(F.col("record").isNotNull(), strip_whitespace(F.col("line_text")))
    return _publish_lines(parse_review_lines(lines), payload, topic)


def _publish_lines(lines: DataFrame, payload: Column, topic: Topic) -> PublishResult:
    """Publish non-null payloads, counting lines with an Observation so files are read only once."""
    observation = Observation()
    messages = lines.select(
        "file_name", evaluate_once(payload).alias("payload")
    ).observe(
        observation,
        F.count("payload").alias("sent"),
        F.count_if(F.isnull("payload")).alias("rejected"),
    )
    topic.send(messages.dropna(subset="payload"))
    result = PublishResult(**observation.get)
    log.info("%d lines sent, %d rejected", *result)
    return result
