"""Readers that load exported text files as rows of `file_name` and `line_text`.

Parsing is deferred so that jobs can retain the raw text of rejected lines.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.schemas import SALES_PAYLOAD

# Unicode noncharacters do not occur in text, so this delimiter keeps each line in a single field.
_NO_SEPARATOR = "\ufdd0\ufdd1"
_CSV = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_lines(
    spark: SparkSession, path: str, encoding: str = "UTF-8", multi_line: bool = False
) -> DataFrame:
    """Read invoice CSV files as raw lines, skipping headers. Spark logs any unexpected header.

    With `multi_line`, quoted fields may contain line breaks and each record counts as one line.
    Files are then no longer splittable across tasks.
    """
    reader = spark.read.options(header=True, encoding=encoding)
    if not multi_line:
        line_schema = StructType().add(",".join(SALES_PAYLOAD.names), "string")
        lines_df = reader.csv(path, line_schema, sep=_NO_SEPARATOR, quote="")
        return _with_file_names(lines_df, lines_df[0])
    # Spark only retains the raw text of malformed records, so serialize the others back to CSV.
    schema = f"{SALES_PAYLOAD.toDDL()}, malformed string"
    reader = reader.options(
        multiLine=True, columnNameOfCorruptRecord="malformed", **_CSV
    )
    serialized = F.to_csv(F.struct(*SALES_PAYLOAD.names), _CSV)
    line_text = F.coalesce(F.btrim("malformed", F.lit("\r\n")), serialized)
    return _with_file_names(reader.csv(path, schema), line_text)


def read_jsonl_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files as raw lines."""
    return _with_file_names(spark.read.text(path), F.col("value"))


def _with_file_names(df: DataFrame, line_text: Column) -> DataFrame:
    return df.select(
        F.col("_metadata.file_path").alias("file_name"), line_text.alias("line_text")
    )
