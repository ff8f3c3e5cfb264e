"""Readers for a shop's dataset, stored as Parquet tables in one folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.schemas import FILE_LINES, LISTING_LINKS, SALES
from tillflow.settings import Period
from tillflow.sources.tables import Table
from tillflow.sources.topics import FolderTopic


@dataclass(frozen=True)
class Dataset:
    """Provides access to the tables under `folder`. Each is a Parquet file or folder."""

    spark: SparkSession
    folder: str

    def _path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    @property
    def sales_table(self) -> Table:
        """The stored sales history."""
        return Table(self._path("invoice_lines"))

    @property
    def review_table(self) -> Table:
        """The prepared reviews that sales are joined to."""
        return Table(self._path("prepared_reviews"))

    def sales(self, period: Period | None = None) -> DataFrame:
        """Read the stored sales lines, optionally filtered to a period."""
        sales_df = self.sales_table.read(self.spark, SALES)
        return sales_df.filter(period.contains()) if period else sales_df

    def reviews(self) -> DataFrame:
        """Read the prepared reviews using their stored schema."""
        return self.review_table.read(self.spark)

    def sales_messages(self, streaming: bool = False) -> DataFrame:
        """Read the archived sales topic as a batch or streaming DataFrame."""
        return self._messages("invoice_messages", streaming)

    def review_messages(self, streaming: bool = False) -> DataFrame:
        """Read the archived review topic as a batch or streaming DataFrame."""
        return self._messages("review_messages", streaming)

    def sales_csv_lines(self) -> DataFrame:
        """Read the lines of the archived invoice CSV files, skipping each file's header."""
        return self._lines("invoice_csv_lines").filter(F.col("line_no") != 1)

    def review_jsonl_lines(self) -> DataFrame:
        """Read the lines of the archived review JSON Lines files."""
        return self._lines("review_jsonl_lines")

    def buyer_reviews(self) -> DataFrame:
        """Read the reviews from the shop's own site, whose listings correspond to its products."""
        return Table(self._path("buyer_reviews")).read(self.spark)

    def listing_links(self) -> DataFrame:
        """Read the manually maintained mapping from buyer review listings to products."""
        return Table(self._path("listing_links")).read(self.spark, LISTING_LINKS)

    def _messages(self, table_name: str, streaming: bool) -> DataFrame:
        topic = FolderTopic(self._path(table_name))
        return topic.stream(self.spark) if streaming else topic.read(self.spark)

    def _lines(self, table_name: str) -> DataFrame:
        return Table(self._path(table_name)).read(self.spark, FILE_LINES)
