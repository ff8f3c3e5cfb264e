"""Helpers for comparing Spark results with expected rows and DuckDB queries."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = [
    "invoice_lines",
    "prepared_reviews",
    "invoice_messages",
    "review_messages",
    "invoice_csv_lines",
    "review_jsonl_lines",
    "buyer_reviews",
    "listing_links",
]

# Maps DuckDB type names to Spark type names where they differ.
_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the dataset."""
    conn = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return conn


def _plain(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _order(row: tuple) -> tuple:
    """Return a sort key that compares floats last, so rounding errors do not reorder rows."""
    return repr([value for value in row if not isinstance(value, float)]), [
        value for value in row if isinstance(value, float)
    ]


def _sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    return sorted((tuple(map(_plain, row)) for row in rows), key=_order)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-12)
    return actual == expected


def collect_sorted_rows(result: DataFrame) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps normalized to UTC."""
    return _sort_rows(zip(*[column.to_pylist() for column in result.toArrow().columns]))


def assert_rows_equal(result: DataFrame, expected: Iterable[Iterable]) -> None:
    """Assert that the result has exactly the expected rows, including duplicates, in any order."""
    actual = collect_sorted_rows(result)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        matches = (
            row == expected_row
            or len(row) == len(expected_row)
            and all(map(_values_match, row, expected_row))
        )
        assert matches, f"found {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result's columns, types and rows match a DuckDB query on the dataset."""
    with connect(data_dir) as conn:
        expected = conn.sql(sql)
        dtypes = [str(dtype).lower() for dtype in expected.types]
        columns = list(
            zip(expected.columns, [_SPARK_TYPES.get(dtype, dtype) for dtype in dtypes])
        )
        assert result.dtypes == columns, f"found {result.dtypes}, expected {columns}"
        assert_rows_equal(result, expected.fetchall())


def get_executed_plan(result: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    result.collect()
    with redirect_stdout(io.StringIO()) as stdout:
        result.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]


def shuffled_rows(result: DataFrame) -> int:
    """Execute the query and return the number of shuffle records written."""
    return _sum_plan_metric(result, "Exchange", "shuffleRecordsWritten")


def scanned_rows(result: DataFrame) -> int:
    """Execute the query and return the number of rows read by Parquet scans."""
    return _sum_plan_metric(result, "Scan parquet", "numOutputRows")


def _sum_plan_metric(result: DataFrame, node_prefix: str, metric: str) -> int:
    def sum_subtree(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value() if name.startswith(node_prefix) else 0
        )
        children = node.children()
        return node_value + sum(
            sum_subtree(children.apply(i)) for i in range(children.size())
        )

    result.collect()
    return sum_subtree(result._jdf.queryExecution().executedPlan())
