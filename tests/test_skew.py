"""Test that skew handling distributes hot keys across tasks without changing results."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, get_executed_plan, collect_sorted_rows
from tillflow import Period
from tillflow.operators import products, skew, summaries
from tillflow.operators.decode import decode_sales
from tillflow.operators.pairs import CountedPairs
from tillflow.session import sized_for_join
from tillflow.sources.dataset import Dataset


def make_skewed_df(spark, num_rows, num_hot_rows, value_col, hot_key="hot"):
    """Build a DataFrame of numbered rows: hot-key rows, then three null keys, then unique keys."""
    row_id = F.col("id")
    key = F.when(row_id < num_hot_rows, hot_key).when(
        row_id > num_hot_rows + 2, row_id.cast("string")
    )
    return spark.range(0, num_rows, 1, 8).select(
        key.alias("key"), row_id.alias(value_col)
    )


def max_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def many_tasks(configure, without_broadcasts):
    configure(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "hot_left, hot_right", [(900, 2), (2, 900), (150, 150), (900, 0), (0, 900)]
)
def test_fan_out_join_matches_plain_join_and_balances_partitions(
    spark, many_tasks, how, hot_left, hot_right
):
    left = make_skewed_df(spark, 1500, hot_left, "a")
    right = make_skewed_df(spark, 1400, hot_right, "b")
    joined = skew.fan_out_join(left, right, ["key"], how)
    assert_rows_equal(joined, collect_sorted_rows(left.join(right, "key", how)))
    assert max_partition_share(joined) < 0.2


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_hot_key_is_split_under_default_settings(
    spark, configure, how, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    adjacent_duplicates = spark.range(0, 20_000, 1, 1).select(F.lit("hot").alias("key"))
    joined = skew.fan_out_join(
        adjacent_duplicates, make_skewed_df(spark, 1000, 1000, "b"), ["key"], how
    )
    assert joined.count() == 20_000_000
    assert max_partition_share(joined) <= 0.2


def test_left_join_distributes_null_keys(spark, many_tasks):
    left = make_skewed_df(spark, 1500, 900, "a", hot_key=None)
    right = make_skewed_df(spark, 1500, 0, "b")
    joined = skew.fan_out_join(left, right, ["key"], "left")
    assert joined.count() == 1500
    assert max_partition_share(joined) < 0.2


def test_fan_out_join_distributes_duplicate_rows(spark, many_tasks):
    duplicates = spark.range(0, 2000, 1, 50).select(
        F.lit("hot").alias("key"), F.lit(1).alias("a")
    )
    joined = skew.fan_out_join(duplicates, make_skewed_df(spark, 100, 1, "b"), ["key"])
    assert joined.count() == 2000
    assert max_partition_share(joined) < 0.25


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("hot_rows", [0, 150])
def test_right_side_is_reduced_before_join(spark, many_tasks, how, hot_rows):
    def keep_smallest_per_group(df):
        return skew.top_per_group(df, ["key", "b"], ["size"], 1, "rank")

    left = make_skewed_df(spark, 1500, hot_rows, "a")
    right = make_skewed_df(spark, 1400, hot_rows, "b")
    right = right.withColumn("size", F.explode(F.lit([2, 1, 1])))
    joined = skew.fan_out_join(
        left, right, ["key"], how, condense=keep_smallest_per_group
    )
    assert_rows_equal(
        joined,
        collect_sorted_rows(left.join(keep_smallest_per_group(right), "key", how)),
    )
    assert max_partition_share(joined) < 0.2


@pytest.mark.parametrize("rows, tasks", [(0, 0), (1000, 16), (4000, 40)])
def test_pre_join_reduction_parallelism_scales_with_row_count(
    spark, many_tasks, monkeypatch, rows, tasks
):
    monkeypatch.setattr(skew, "_CONDENSED_PER_TASK", 100)
    left = make_skewed_df(spark, rows, 0, "a")
    right = make_skewed_df(spark, rows, 0, "b")
    joined = skew.fan_out_join(left, right, ["key"], condense=lambda df: df.distinct())
    assert joined.select(F.spark_partition_id()).distinct().count() == tasks


def test_fan_out_join_rejects_unsupported_join_type(spark):
    with pytest.raises(ValueError, match="inner or left"):
        skew.fan_out_join(spark.range(1), spark.range(1), ["id"], "full")


def test_aqe_splits_skewed_join_with_aggregated_table(spark, configure, many_tasks):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        }
    )
    df = make_skewed_df(spark, 100_000, 90_000, "a")
    joined = skew.skew_aware_join(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_executed_plan(joined)


def test_small_batch_is_broadcast_to_avoid_shuffling_large_table(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    table = make_skewed_df(spark, 10_000, 0, "a")
    batch = make_skewed_df(spark, 10_000, 0, "b").filter("b < 20")
    with sized_for_join(batch, table) as sized_batch:
        plan = get_executed_plan(skew.fan_out_join(sized_batch, table, ["key"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_sums_match_window_aggregation(spark, many_tasks, keys):
    df = make_skewed_df(spark, 3000, 2000, "a")
    window = Window.partitionBy(*keys)
    expected = df.select(
        "*", F.sum("a").over(window.orderBy(F.desc("a"))), F.sum("a").over(window)
    )
    result = skew.running_sums(df, keys, [F.desc("a")], ["a"])
    assert_rows_equal(result, collect_sorted_rows(expected))
    assert max_partition_share(result.filter("running_a >= 0")) < 0.3


def test_summary_uses_predicate_pushdown_and_column_pruning(
    spark, small_shop, configure
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    data = Dataset(spark, small_shop)
    weighted = CountedPairs(data.sales(Period()), data.reviews()).weighted("country")
    plan = get_executed_plan(summaries.quantity_by_country(weighted))
    assert "GreaterThanOrEqual(invoice_date,2010-01-01)" in plan
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "quantity:int,invoice_date:date,customer_id:string,country:string",
        "user_id:string",
    }


def test_top_n_limit_is_applied_before_shuffle(spark, small_shop):
    plan = get_executed_plan(
        products.top_products_by_country(Dataset(spark, small_shop).sales())
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_filtering_decoded_sales_does_not_reparse_json(spark, small_shop):
    sales = decode_sales(Dataset(spark, small_shop).sales_messages())
    filtered_plan = get_executed_plan(
        sales.filter(Period().contains() & (F.col("quantity") > 0))
    )
    assert filtered_plan.count("from_json") == get_executed_plan(sales).count(
        "from_json"
    )
    assert "Python" not in filtered_plan
