"""Test helper for checking that a write consumes its input incrementally."""

import glob
import time
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def require_incremental_write(df: DataFrame, output_path: str) -> DataFrame:
    """Pass rows through unchanged, failing if a task buffers them all before opening a file.

    Each task needs several Arrow batches of input so that the first ones are flushed to the writer.
    """

    def yield_then_check_output(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batches
        deadline = time.monotonic() + 30
        while not glob.glob(f"{output_path}/**/part-*", recursive=True):
            if time.monotonic() > deadline:
                raise AssertionError("the task held all its rows back")
            time.sleep(0.05)

    return df.mapInArrow(yield_then_check_output, df.schema)
