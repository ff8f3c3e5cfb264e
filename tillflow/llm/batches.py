"""Helpers for running NumPy code in Spark tasks on size-limited slices of rows."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20
_CELLS_PER_BLOCK = 4096
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to `3 * SLICE_BYTES`, unless the session already sets a limit.

    Spark's default is tens of megabytes, and each task holds several copies of a batch off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, 3 * SLICE_BYTES)


def release_memory() -> None:
    """Release unused memory to the operating system.

    Executors keep idle Python workers for each type of function they have run. Without this, each
    worker would retain its peak memory allocation, which adds up over a job with many stages.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def sanitize_text(column: Column | str = "text") -> Column:
    """Convert a column to valid UTF-8, replacing nulls with empty strings."""
    text = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))


def byte_sizes(values: pa.Array) -> np.ndarray:
    """Return the size in bytes of each string or binary value."""
    return pc.binary_length(values).to_numpy().astype(np.int64)


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> list[slice]:
    """Split rows into contiguous slices, each exceeding `limit` by at most its last row's size."""
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str = "text",
    row_bytes: int = 0,
) -> Column:
    """Apply a vectorized function to a text column as an Arrow UDF, returning one value per row.

    `func` receives a few megabytes of non-null texts at a time, grouped by similar length.
    `row_bytes` is a per-row overhead added to each text's size, which also caps the rows per slice.
    """

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        sizes = byte_sizes(texts) + row_bytes
        order = np.argsort(sizes, kind="stable")
        results = [
            func(texts.take(order[row_slice]))
            for row_slice in slice_by_size(sizes[order])
        ]
        release_memory()
        return pa.concat_arrays(results).take(np.argsort(order))

    return F.arrow_udf(apply_in_slices, return_type)(sanitize_text(text))


def sum_over_partitions(
    df: DataFrame, add_batch: Callable[[np.ndarray, pa.RecordBatch], None], size: int
) -> np.ndarray:
    """Accumulate a vector of length `size` over all rows.

    Each task adds its batches to a local accumulator. The accumulators are split into blocks and
    summed in a shuffle, so the driver collects only one vector regardless of the number of tasks.
    """
    schema = "block int, cells binary"

    def to_record_batch(block: int, cells: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"block": pa.array([block], pa.int32()), "cells": [cells.tobytes()]}
        )

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(size)
        for batch in batches:
            add_batch(acc, batch)
        for start in range(0, size, _CELLS_PER_BLOCK):
            if (cells := acc[start : start + _CELLS_PER_BLOCK]).any():
                yield to_record_batch(start, cells.astype(np.float32))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, cells in zip(batch["block"].to_pylist(), batch["cells"]):
                partial_sum = np.frombuffer(cells.as_buffer(), np.float32)
                block_sums[block] = block_sums.get(block, 0) + partial_sum.astype(
                    np.float64
                )
        yield from map(to_record_batch, block_sums, block_sums.values())

    total = np.zeros(size)
    merged_df = (
        df.mapInArrow(accumulate, schema).repartition("block").mapInArrow(merge, schema)
    )
    for start, cells in merged_df.collect():
        total[start : start + _CELLS_PER_BLOCK] = np.frombuffer(cells)
    return total
