"""Helpers for starting checkpointed streaming queries that can be stopped and resumed."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillflow.sources.tables import BatchId, Table


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a streaming query.

    By default the query stops once all available input is processed. With `follow` it runs until
    stopped, triggering at most one micro-batch per `interval`.
    """

    checkpoint: str
    follow: bool = False
    interval: str = "0 seconds"

    def _writer(self, df: DataFrame, mode: str) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval} if self.follow else {"availableNow": True}
        )
        writer = df.writeStream.outputMode(mode).trigger(**trigger)
        return writer.option("checkpointLocation", self.checkpoint)

    def append(self, df: DataFrame, table: Table) -> StreamingQuery:
        """Append the stream to a table with exactly-once semantics.

        The target remains a regular table that batch jobs can append to and compact.
        """
        return self.for_each_batch(df, table.append_once)

    def append_partitioned(
        self, df: DataFrame, table: Table, *columns: str
    ) -> StreamingQuery:
        """Append to a partitioned table exactly once. The stream must be its only writer."""
        return self._writer(df, "append").start(
            table.path, table.format, partitionBy=columns
        )

    def for_each_batch(
        self,
        df: DataFrame,
        handler: Callable[[DataFrame, BatchId], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call `handler` on each micro-batch. It must be idempotent for the latest batch."""

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch_df, BatchId(query_id, batch_number))

        return self._writer(df, mode).foreachBatch(process_batch).start()

    def state_table(self, name: str) -> Table:
        """Return a private state table, stored under the checkpoint to share its lifecycle."""
        return Table(f"{self.checkpoint}/tables/{name}")
