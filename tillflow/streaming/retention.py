"""Sales topic history with a rolling retention window and permanent daily totals.

Retention is measured from the latest UTC arrival date in the stream, so the retained data depends
on neither the wall clock nor micro-batch boundaries.
"""

import uuid
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.dates import utc_date
from tillflow.operators.decode import decode_sales
from tillflow.schemas import MESSAGES, SALES
from tillflow.session import cached
from tillflow.sources.folders import Folder, FolderTracker
from tillflow.sources.tables import BatchId, Table, VersionedTable, empty_dataframe
from tillflow.streaming.run import StreamRun

_TOTALS_SCHEMA = "history_date date, message_count bigint, total_quantity bigint"
_INITIAL_STATE = {"batch": None, "latest": str(date.min), "first_kept": str(date.min)}


def _build_sales_schema() -> str:
    return (
        f"msg_offset bigint, received_at timestamp, {SALES.toDDL()}, history_date date"
    )


def _aggregate_by_day(sales_df: DataFrame) -> DataFrame:
    return sales_df.groupBy("history_date").agg(
        F.count("*").alias("message_count"), F.sum("quantity").alias("total_quantity")
    )


@dataclass(frozen=True)
class SalesHistory:
    """Storage for `recent` sales (a Parquet folder), daily `totals` and `late` messages.

    A sale's `history_date` is its invoice date, falling back to its arrival date. Every on-time
    sale is added to the totals at ingestion, so a day can expire without being read again.
    """

    recent: str
    totals: VersionedTable
    late: Table

    def _progress(self, spark: SparkSession) -> dict:
        return self.totals.note(spark) or _INITIAL_STATE

    def _totals(self, spark: SparkSession) -> DataFrame:
        if self.totals.note(spark) is None:
            return empty_dataframe(spark, _TOTALS_SCHEMA)
        return self.totals.read(spark, _TOTALS_SCHEMA)

    def kept(self, spark: SparkSession) -> DataFrame:
        """Return the sales within the retention window."""
        stored_df = (
            Table(self.recent).read_or_empty(spark, _build_sales_schema()).drop("batch")
        )
        return stored_df.filter(
            F.col("history_date") >= self._progress(spark)["first_kept"]
        )

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return message count and total quantity by day and `status` (kept, expired or late)."""
        is_expired = F.col("history_date") < self._progress(spark)["first_kept"]
        dfs = {
            "kept": _aggregate_by_day(self.kept(spark)),
            "expired": self._totals(spark).filter(is_expired),
            "late": _aggregate_by_day(
                self.late.read_or_empty(spark, _build_sales_schema())
            ),
        }
        kept_df, expired_df, late_df = (
            dfs[name].withColumn("status", F.lit(name)) for name in dfs
        )
        summary_df = kept_df.union(expired_df).union(late_df)
        return summary_df.select(
            "history_date", "status", "message_count", "total_quantity"
        )

    def overdue(self, spark: SparkSession) -> list[Folder]:
        """List folders of expired partitions and totals versions superseded before the cutoff."""
        cutoff = self._progress(spark)["first_kept"]
        root = Folder(spark, self.recent)
        folders = []
        for batch_dir in (root / name for name in root.names("batch=*")):
            partitions = batch_dir.names("history_date=*")
            expired = [
                batch_dir / name
                for name in partitions
                if name < f"history_date={cutoff}"
            ]
            folders += [batch_dir] if len(expired) == len(partitions) else expired
        version_pairs = pairwise(self.totals.noted_folders(spark))
        return folders + [
            old for (old, _), (_, meta) in version_pairs if meta["latest"] < cutoff
        ]

    def add(
        self, df: DataFrame, batch_id: BatchId, days: int, tracker: FolderTracker
    ) -> None:
        """Idempotently write a `parse_dated_sales` batch and delete expired folders in `tracker`.

        The totals are committed last, with the batch ID, so a replay completes a partial write.
        """
        spark = df.sparkSession
        batch_key = f"{batch_id.stream}_{batch_id.number}"
        prev_state = self._progress(spark)
        max_arrival_date = df.agg(F.max(utc_date(F.col("received_at")))).first()[0]
        if max_arrival_date is None or prev_state["batch"] == batch_key:
            return
        latest_date = max(max_arrival_date, date.fromisoformat(prev_state["latest"]))
        # Never move the cutoff back: restarting with a longer retention cannot restore expired days.
        cutoff = max(str(latest_date - timedelta(days)), prev_state["first_kept"])
        on_time_df = df.filter(~F.col("is_late")).drop("is_late", "payload")
        self.late.append_once(df.filter("is_late").drop("is_late"), batch_id)
        self._file(
            on_time_df.filter(F.col("history_date") >= cutoff),
            f"batch={batch_key}",
            tracker,
        )
        grouped = (
            self._totals(spark)
            .union(_aggregate_by_day(on_time_df))
            .groupBy("history_date")
        )
        sums = [
            F.sum(column).alias(column)
            for column in ("message_count", "total_quantity")
        ]
        new_state = {
            "batch": batch_key,
            "latest": str(latest_date),
            "first_kept": cutoff,
        }
        with tracker.making(self.totals.next_folder(spark, batch_key)):
            self.totals.commit(grouped.agg(*sums), batch_key, new_state)
        if cutoff > prev_state["first_kept"]:
            tracker.remove_among(self.overdue(spark))

    def _file(self, df: DataFrame, folder_name: str, tracker: FolderTracker) -> None:
        """Stage the sales partitioned by date, then publish them with a single rename."""
        root = Folder(df.sparkSession, self.recent)
        staging_name = f"_draft-{uuid.uuid4().hex}"
        if not root.has(folder_name) and not df.isEmpty():
            writer = df.hint("rebalance", "history_date").write.partitionBy(
                "history_date"
            )
            writer.parquet((root / staging_name).path)
            with tracker.making(root / folder_name):
                root.move(staging_name, root, folder_name)


def parse_dated_sales(messages_df: DataFrame, days: int) -> DataFrame:
    """Decode sales and add `history_date` and `is_late`. Only late rows keep their `payload`."""
    arrival_date = utc_date(F.col("received_at"))
    day = F.coalesce("invoice_date", arrival_date)
    is_late = F.datediff(arrival_date, day) > days
    cols = {
        "history_date": day,
        "is_late": is_late,
        "payload": F.when(is_late, F.col("payload")),
    }
    return decode_sales(messages_df, keep=MESSAGES.names).withColumns(cols)


def retain_recent_sales(
    messages_df: DataFrame, history: SalesHistory, run: StreamRun, days: int = 3
) -> StreamingQuery:
    """Retain sales dated at most `days` before the latest arrival, and only totals for older ones.

    A message dated more than `days` before its own arrival goes to the late table with its payload.
    As the cutoff advances, the stream deletes expired partitions and superseded versions written
    by the current run. Those from earlier runs are no longer read; `history.overdue` lists them.
    """
    if days < 0:
        raise ValueError(f"the retention period cannot be {days} days")
    tracker = FolderTracker()

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df):
            history.add(batch_df, batch_id, days, tracker)

    return run.for_each_batch(parse_dated_sales(messages_df, days), process_batch)
