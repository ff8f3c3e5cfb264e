"""End-to-end CLI tests, from input files on disk to the dashboard tables."""

import inspect

import pytest

from tests import building as build
from tests.comparing import assert_rows_equal
from tillflow.cli import main
from tillflow.cli.reports import REPORTS


@pytest.fixture
def tillflow(spark, tmp_path, capsys):
    """Provide a CLI runner that expands @ to `tmp_path` and returns the captured output."""
    # The input files contain synthetic data.
    records = [
        '1001,M1,"MUG, BLUE",6,12/1/2010 8:26,2.50,7,France',
        "1002,M2,BOWL,-1,1/3/2011 9:00,4,7,Spain",
        "1003,M2,BOWL,9,1/3/2011 9:00,4,8,Spain",
        "1004,short",
    ]
    (tmp_path / "sales.csv").write_text("\n".join([build.CSV_HEADER, *records]))
    reviews = [
        build.make_review_payload(rating=2),
        build.make_review_payload(rating=3, asin="A2"),
        "{cut",
    ]
    (tmp_path / "reviews.jsonl").write_text("\n".join(reviews))

    def run(command: str) -> str:
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return "".join(capsys.readouterr())

    return run


@pytest.fixture
def table(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


@pytest.fixture
def topics(tillflow):
    assert "4 records sent" in tillflow("publish-sales @sales.csv @sales_topic")
    assert "2 lines sent, 1 rejected" in tillflow(
        "publish-reviews @reviews.jsonl @review_topic"
    )


@pytest.fixture
def tables(tillflow):
    assert "3 rows loaded, 1 set aside" in tillflow(
        "load-sales @sales.csv @sales @bad_sales"
    )
    assert "2 rows loaded, 1 set aside" in tillflow(
        "load-reviews @reviews.jsonl @reviews @bad"
    )


def test_pipeline_from_topics_to_summaries(tillflow, table, topics):
    tillflow("ingest-sales @sales_topic @sales --checkpoint @progress/sales")
    tillflow("ingest-reviews @review_topic @ingested --checkpoint @progress/reviews")
    tillflow("convert @ingested @reviews")
    tillflow("enrich-sales @sales_topic @reviews @joined --checkpoint @progress/joined")
    assert table("sales").count() == 4
    assert "Wednesday" in tillflow("summarize weekday @joined @weekdays")
    tillflow("summarize country @joined @countries --start 2011-01-01")
    assert_rows_equal(table("countries"), [("Spain", -2)])
    tillflow(
        "summarize rating @joined @ratings --min-reviews 2 --good-from 2.5 --end 2010-12-31"
    )
    assert_rows_equal(table("ratings"), [("MUG, BLUE", 2.5, 2, "Good")])
    assert "distinct_count" in tillflow("profile @ratings")


def test_pipeline_ingests_only_new_files(tillflow, table, tmp_path):
    tillflow("files-to-dashboard @*.csv @reviews.jsonl @lake")
    record = "1005,M1,MUG,1,2/1/2011 8:00,1,7,France"
    (tmp_path / "more.csv").write_text(f"{build.CSV_HEADER}\n{record}")
    tillflow("files-to-dashboard @*.csv @reviews.jsonl @lake")
    assert_rows_equal(table("lake/summary_country"), [("France", 14), ("Spain", -2)])


def test_batch_jobs_on_stored_tables(tillflow, table, tables):
    assert "3 rows loaded, 0 set aside" in tillflow("curate @sales @curated @uncurated")
    tillflow("join @curated @reviews @joined --how left")
    assert table("joined").count() == 5
    tillflow("refresh @sales @reviews @lake")
    assert_rows_equal(table("lake/summary_month"), [("2010-12", 12), ("2011-01", -2)])
    assert "2011-01" in tillflow("load-warehouse @sales cli_sales --path @warehouse")
    assert "files_after" in tillflow("compact cli_sales @compacted")


def test_input_is_never_overwritten(tillflow, table, tables):
    with pytest.raises(ValueError, match="separate folders"):
        tillflow("curate @sales @sales @uncurated")
    assert table("sales").count() == 3


def test_incremental_updates_from_topics(tillflow, table, topics, tables):
    assert "3 rows loaded, 1 set aside" in tillflow(
        "screen-sales @sales_topic @sound @unsound"
    )
    assert "0 rows loaded, 1 set aside" in tillflow("replay-sales @unsound @sound")
    assert "2 rows loaded, 0 set aside" in tillflow(
        "screen-reviews @review_topic @sound @unsound"
    )
    tillflow("append-invoices @sales_topic @sales --checkpoint @offsets")
    assert table("sales").count() == 4
    assert "updated" in tillflow(
        "upsert-reviews @review_topic @latest --initial @reviews"
    )
    tillflow("backfill-reviews @review_topic @sales @latest @joined")
    assert table("joined").isEmpty()
    tillflow("rebuild-daily @sales @latest @daily")
    tillflow("merge-daily @sales_topic @latest @daily")
    assert "added_quantity" in tillflow("profile @daily")


@pytest.mark.parametrize(
    "command, rows",
    [
        ("ingest-distinct-sales @sales_topic", 4),
        ("land-raw @sales_topic @review_topic", 6),
        ("join-topics @sales_topic @review_topic", 4),
        ("track-health @sales_topic", 1),
        ("track-trending --days 2 @sales_topic", 4),
    ],
)
def test_streaming_commands_write_expected_row_counts(
    tillflow, table, topics, command, rows
):
    tillflow(f"{command} @output --checkpoint @progress")
    assert table("output").count() == rows


def test_streaming_sink_supports_backfill_and_compaction(
    tillflow, table, topics, spark, tmp_path
):
    build.sales(spark, build.make_sale(invoice_no="900")).write.parquet(
        str(tmp_path / "history")
    )
    ingest_command = (
        "ingest-sales @sales_topic @sales --checkpoint @progress --by-month"
    )
    for command in [
        ingest_command,
        "append-history @history @sales",
        "compact-files @sales",
        ingest_command,
    ]:
        tillflow(command)
    assert (table("sales").count(), len(table("sales").inputFiles())) == (5, 3)
    tillflow("publish-sales @sales.csv @sales_topic")
    tillflow(ingest_command)
    assert table("sales").count() == 9


def test_catch_up_and_serve_expose_summaries_in_catalog(tillflow, topics, spark):
    tillflow("catch-up @sales_topic @review_topic @lake")
    for period in ["", "--start 2011-01-01"]:
        tillflow(f"serve @lake/sales @lake/reviews dashboard {period}")
    assert_rows_equal(
        spark.sql("SELECT * FROM dashboard.summary_country"), [("Spain", -2)]
    )
    assert "UnitPrice" in tillflow("schema-drift sales @sales_topic")


def test_model_commands_accept_custom_tables(tillflow, table, small_shop):
    reviews_path = f"{small_shop}/prepared_reviews.parquet"
    tillflow(f"train-sentiment {reviews_path} 2012-01-01 @model")
    tillflow(
        f"score-reviews @model {small_shop}/review_messages.parquet @scored --checkpoint @at"
    )
    mean_scores = dict(
        table("scored").groupBy("is_positive").avg("positive_score").collect()
    )
    assert mean_scores[True] > mean_scores[False]
    sales_path = f"{small_shop}/invoice_lines.parquet"
    tillflow(
        f"model recommendations --sales {sales_path} --learn-before 2010-06-01 --output @picks"
    )
    assert table("picks").count() > 0


def test_invoice_totals(tillflow, table, topics):
    tillflow("track-invoices @sales_topic @log --checkpoint @progress")
    tillflow("invoice-totals @log @totals")
    totals = table("totals").select("invoice_no", "total_sales")
    assert_rows_equal(
        totals, [("1001", 15.0), ("1002", -4.0), ("1003", 36.0), ("1004", 0.0)]
    )


def test_streaming_commands_with_static_tables(tillflow, table, topics, tables):
    tillflow(
        "track-countries @sales_topic @reviews @countries --checkpoint @progress/countries"
    )
    assert_rows_equal(table("countries"), [("France", 12), ("Spain", -2)])
    tillflow(
        "track-alerts @review_topic @sales @alerts --checkpoint @alerted --min-reviews 2"
    )
    assert table("alerts").count() == 2


def test_reports_accept_custom_tables_and_date_range(tillflow, table, tables):
    tillflow("report top-products @sales --start 2011-01-01 --output @top")
    assert_rows_equal(table("top"), [(1, "BOWL", 32.0)])
    output = tillflow(
        "report churn-risk @sales --reviews @reviews --end 2011-01-31 --min-reviews 2"
    )
    assert "MUG, BLUE" in output and "BOWL" not in output
    with pytest.raises(ValueError, match="needs --reviews"):
        tillflow("report churn-risk @sales")


@pytest.mark.parametrize("name", REPORTS)
def test_report_requires_only_sales_and_reviews(name):
    parameters = inspect.signature(REPORTS[name]).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    assert required in (["sales"], ["sales", "reviews"])


def test_runs_predefined_query(tillflow, table, small_shop):
    tillflow(f"query top_products {small_shop} --output @top")
    assert table("top").count() == 10


def test_lists_predefined_queries_with_descriptions(tillflow):
    assert "The ten products with the highest total sales." in tillflow("queries")


def test_sales_retention(tillflow, table, topics):
    tillflow(
        "keep-recent @sales_topic @recent @totals @late --checkpoint @progress --days 7"
    )
    assert (table("late").count(), table("recent").count()) == (3, 1)
    assert "batch=" not in tillflow("list-overdue @recent @totals @late")
    with pytest.raises(ValueError, match="separate folders"):
        tillflow(
            "keep-recent @sales_topic @recent @recent/totals @late --checkpoint @progress"
        )
