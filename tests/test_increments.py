"""Test that incremental loads return every line of each new invoice with few scans."""

import pytest
from pyspark.sql import functions as F

from tests import building as build
from tests.comparing import (
    assert_rows_equal,
    get_executed_plan,
    scanned_rows,
    shuffled_rows,
)
from tillflow.jobs import maintain
from tillflow.operators.increments import new_invoice_lines

LINE_COUNT = 100_000


@pytest.fixture
def history(spark, lake):
    """A stored table of invoices with 20 lines each."""
    invoice_no = (F.col("id") % (LINE_COUNT // 20)).cast("string").alias("invoice_no")
    return lake.table("history").replace(
        spark.range(LINE_COUNT).select("id", invoice_no)
    )


def test_history_is_scanned_twice_and_never_materialized(spark, history, stored_steps):
    new_lines = new_invoice_lines(history, build.sales(spark, build.make_sale()))
    assert new_lines.count() == LINE_COUNT - 20
    assert (
        2 * LINE_COUNT
        <= sum(map(scanned_rows, [*stored_steps, new_lines]))
        < 2.5 * LINE_COUNT
    )
    assert not any("id" in step.columns for step in stored_steps)


@pytest.mark.parametrize("known_invoices", [3, LINE_COUNT // 20 - 3])
def test_lines_are_not_shuffled_with_few_existing_or_few_new_invoices(
    history, configure, known_invoices
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    new_lines = new_invoice_lines(history, history.filter(F.col("id") < known_invoices))
    assert new_lines.columns == history.columns
    assert new_lines.count() == LINE_COUNT - 20 * known_invoices
    assert shuffled_rows(new_lines) == 0


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_keeps_duplicates_and_drops_lines_without_invoice_no(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    existing_lines = [
        build.make_sale(invoice_no=invoice_no) for invoice_no in ("1", "1", None, "")
    ]
    new_lines = [
        build.make_sale(invoice_no=invoice_no, description=None)
        for invoice_no in ("2", "2", "1 ", "01")
    ]
    incoming_df = build.sales(spark, *existing_lines, *new_lines)
    empty_df = build.sales(spark)
    assert_rows_equal(
        new_invoice_lines(incoming_df, build.sales(spark, *existing_lines)),
        map(dict.values, new_lines),
    )
    assert_rows_equal(
        new_invoice_lines(incoming_df, empty_df),
        map(dict.values, existing_lines[:2] + new_lines),
    )
    assert_rows_equal(new_invoice_lines(empty_df, incoming_df), [])


def test_appended_messages_are_parsed_once(spark, lake, stored_steps):
    table = lake.table("sales")
    maintain.append_new_invoices(
        build.messages(spark, build.make_sale_payload()), table
    )
    decoded, *downstream_steps = stored_steps
    assert_rows_equal(decoded, [build.make_sale().values()])
    assert not any("from_json" in get_executed_plan(step) for step in downstream_steps)
