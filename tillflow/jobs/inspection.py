"""Previewing and profiling stored tables."""

import sys
from contextlib import redirect_stdout

from pyspark.sql import DataFrame

from tillflow.operators.audits import profile


def preview(df: DataFrame, num_rows: int = 20) -> None:
    """Print the first rows to the job log (stderr)."""
    with redirect_stdout(sys.stderr):
        df.show(num_rows, truncate=40)


def inspect_table(df: DataFrame, sample_rows: int = 5) -> DataFrame:
    """Preview a table and return its column profile."""
    preview(df, sample_rows)
    return profile(df)
