"""Tables registered in the Spark catalog and queried by name."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillflow.functions.dates import month_label
from tillflow.settings import Period
from tillflow.sources.scratch import scratch_folder
from tillflow.sources.tables import NULL_PARTITION


@dataclass(frozen=True)
class WarehouseTable:
    """A catalog table partitioned by month, stored at `path` or in the warehouse directory."""

    name: str
    path: str | None = None
    format: str = "parquet"

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "WarehouseTable":
        """Return a uniquely named table whose files are deleted when the application exits."""
        return cls(f"{prefix}_{uuid.uuid4().hex}", f"{scratch_folder(spark)}/{prefix}")

    def read(self, spark: SparkSession, period: Period | None = None) -> DataFrame:
        """Read the table, including `month`. Pass a period to filter rows and prune partitions."""
        df = spark.table(self.name)
        if period is None:
            return df
        partition_filter = df["month"].between(
            f"{period.start:%Y-%m}", f"{period.end:%Y-%m}"
        )
        return df.filter(partition_filter & period.contains())

    def replace(self, sales: DataFrame) -> None:
        """Create or replace the table. Rows without an invoice date go to the null partition."""
        self._write(sales, "overwrite")

    def append(self, sales: DataFrame) -> None:
        """Append rows as new files in their month partitions."""
        self._write(sales, "append")

    def _write(self, sales: DataFrame, mode: str) -> None:
        # Rebalance to write each small month as one file and split large months across tasks.
        output_df = sales.withColumn("month", month_label("invoice_date")).hint(
            "rebalance", "month"
        )
        options = {"path": self.path} if self.path else {}
        output_df.write.saveAsTable(self.name, self.format, mode, "month", **options)

    def relocate_month(self, spark: SparkSession, month: str | None, root: str) -> None:
        """Set a month partition's location to its directory under `root` in one catalog update."""
        partition_value = month or NULL_PARTITION
        location = _quote_sql_string(f"{root}/month={partition_value}")
        partition_spec = f"PARTITION (month = {_quote_sql_string(partition_value)})"
        spark.sql(
            f"ALTER TABLE IDENTIFIER(?) {partition_spec} SET LOCATION {location}",
            [self.name],
        )


@dataclass(frozen=True)
class NamedTable:
    """A small, unpartitioned catalog table."""

    name: str
    format: str = "parquet"

    def replace(self, df: DataFrame) -> DataFrame:
        """Create or replace the table, then read it back by name with SQL."""
        df.write.saveAsTable(self.name, self.format, "overwrite")
        return df.sparkSession.sql("SELECT * FROM IDENTIFIER(?)", [self.name])


@dataclass(frozen=True)
class WarehouseDatabase:
    """A database in the session's catalog."""

    name: str
    format: str = "parquet"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "WarehouseDatabase":
        """Create a database whose files are deleted when the application exits."""
        return cls(f"scratch_{uuid.uuid4().hex}").created(spark, scratch_folder(spark))

    def created(
        self, spark: SparkSession, path: str | None = None
    ) -> "WarehouseDatabase":
        """Create the database if missing, at `path` or in the warehouse directory. Return self."""
        location_clause = f"LOCATION {_quote_sql_string(path)}" if path else ""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) {location_clause}",
            [self.name],
        )
        return self

    def table(self, name: str) -> NamedTable:
        """Return the table with the given name."""
        return NamedTable(f"{self.name}.{name}", self.format)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
