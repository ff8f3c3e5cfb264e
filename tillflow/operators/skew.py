"""Joins and running sums that stay parallel on skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F

from tillflow.functions.measures import zero_if_null
from tillflow.session import fits_broadcast, shuffle_partitions
from tillflow.sources.scratch import materialize

_CELLS_PER_TASK = 4
# A task buffers its rows during pre-aggregation, so larger inputs get more tasks, not larger ones.
_CONDENSED_PER_TASK = 500_000


def skew_aware_join(
    rows: DataFrame, lookup: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with few rows per key, allowing Spark to split hot keys.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come
    directly from a shuffle, which a side just grouped by the key does not. Recomputing its join key
    forces Spark to reshuffle that smaller side, unless it is small enough to broadcast.
    """
    return rows.join(
        lookup.withColumns({key: F.greatest(key, key) for key in on}), on, how
    )


def many_to_one_join(
    rows: DataFrame, lookup: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join to a materialized lookup with unique keys: broadcast if it fits, else salt hot keys."""
    if fits_broadcast(lookup):
        return rows.join(lookup, on, how).select(*_joined_columns(rows, lookup, on))
    return fan_out_join(rows, lookup, on, how)


def _joined_columns(left: DataFrame, right: DataFrame, on: list[str]) -> list[str]:
    return [*left.columns, *[name for name in right.columns if name not in on]]


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    how: str = "inner",
    condense: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Run an inner or left many-to-many join, salting hot keys to balance output across tasks.

    Spark's skew handling considers only a join's input size, and a broadcast join produces a key's
    output in the task that scans it, so neither handles a key whose output explodes. Rows are
    therefore counted per key first, regardless of input size. Hot keys are salted over a grid of
    tasks, and the rest use a regular join. The left columns come first.

    `condense` pre-aggregates right rows with the same key before the join. Cold keys are aggregated
    within the join's own shuffle, and hot keys separately. It must pass through unknown columns,
    and duplicate rows must not affect its result.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"the join is inner or left, not {how}")
    columns = _joined_columns(left, condense(right) if condense else right, on)
    observation = Observation() if condense else None
    grids = plan_salt_grids(left, right, on, observation)
    collected_grids = grids.toArrow()

    def join_unsalted(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        if condense:
            right_df = condense(
                _repartition_by_size(right_df, on, observation.get.get("rights") or 0)
            )
        return left_df.join(right_df, on, how).select(*columns)

    if not collected_grids.num_rows:
        return join_unsalted(left, right)
    grids = F.broadcast(
        left.sparkSession.createDataFrame(collected_grids, grids.schema)
    )
    is_hot = F.struct(*on) == F.col("_key")
    cold_left, cold_right = (
        side.join(grids, is_hot, "left_anti") for side in (left, right)
    )
    hot_left, hot_right = (
        side.join(grids, is_hot) for side in (left, right.dropna(subset=on))
    )
    if condense:
        hot_right = condense(hot_right.distinct())
    hot_joined = _salted_join(hot_left, hot_right, on, how)
    return join_unsalted(cold_left, cold_right).union(hot_joined.select(*columns))


def _repartition_by_size(rows: DataFrame, on: list[str], row_count: float) -> DataFrame:
    num_partitions = int(row_count // _CONDENSED_PER_TASK) + 1
    if num_partitions > shuffle_partitions(rows.sparkSession):
        return rows.repartition(num_partitions, *on)
    return rows.repartition(*on)


def plan_salt_grids(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    observation: Observation | None = None,
) -> DataFrame:
    """Return the salt grid size, `_height` by `_width`, for each `_key` too large for one task.

    Each cell handles a quarter of one task's share of all input and output rows, so there are fewer
    than four hot keys per shuffle partition, regardless of data size. Computing the grids also
    records the right-side row count in `observation`, as `rights`.
    """

    def select_keys(rows: DataFrame, is_left: bool) -> DataFrame:
        return rows.select(F.struct(*on).alias("_key"), F.lit(is_left).alias("is_left"))

    tagged_keys = select_keys(left, True).unionByName(
        select_keys(right.dropna(subset=on), False)
    )
    counts = tagged_keys.groupBy("_key").agg(
        F.count_if("is_left").cast("double").alias("lefts"),
        F.count_if(~F.col("is_left")).cast("double").alias("rights"),
    )
    left_count = F.col("lefts")
    right_count = F.col("rights")
    cell_count = F.col("cells")
    cost = left_count * right_count + left_count + right_count
    total_cells = _CELLS_PER_TASK * shuffle_partitions(left.sparkSession)
    keys = (
        counts.observe(observation, F.sum(right_count).alias("rights"))
        if observation
        else counts
    )
    sized_keys = keys.withColumn(
        "cells", F.ceil(total_cells * cost / counts.agg(F.sum(cost)).scalar())
    )
    # Grid dimensions proportional to the two row counts minimize row replication.
    ideal_width = F.round(
        F.sqrt(cell_count * right_count / F.greatest(left_count, F.lit(1)))
    )
    width = F.greatest(F.least(ideal_width, cell_count, right_count), F.lit(1)).cast(
        "int"
    )
    height = F.ceil(cell_count / width).cast("int")
    return sized_keys.filter(cell_count > 1).select(
        "_key", height.alias("_height"), width.alias("_width")
    )


def _salted_join(
    left: DataFrame, right: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Salt the left side by grid row and the right by grid column, so a pair joins in one cell."""
    num_partitions = shuffle_partitions(left.sparkSession)

    def add_salt(
        rows: DataFrame,
        salt_col: str,
        salt_count_col: str,
        replica_col: str,
        replica_count_col: str,
    ) -> DataFrame:
        # Round-robin salting also spreads duplicates. Sorting keeps it deterministic on task retry.
        ordered = rows.sortWithinPartitions(
            F.xxhash64(*[rows[name] for name in rows.columns])
        )
        row_index = F.monotonically_increasing_id() % (1 << 33) + F.spark_partition_id()
        salted = ordered.withColumn(
            salt_col, F.pmod(row_index, salt_count_col).cast("int")
        )
        salted = salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_count_col) - 1))
        )
        cell_id = (
            F.hash(*on).cast("bigint")
            + F.col("_row") * F.col("_width")
            + F.col("_column")
        )
        salted = salted.withColumn(
            "_task", F.pmod(cell_id, F.lit(num_partitions)).cast("int")
        )
        # AQE does not coalesce a shuffle with an explicit partition count.
        return salted.drop("_key", "_height").repartitionById(num_partitions, "_task")

    salted_left = add_salt(left, "_row", "_height", "_column", "_width")
    salted_right = add_salt(right, "_column", "_width", "_row", "_height")
    salted_right = salted_right.drop("_width").withColumn("_matched", F.lit(True))
    joined = salted_left.join(salted_right, ["_task", *on, "_row", "_column"], how)
    # Only keys with right rows get multiple grid columns, so their unmatched rows are spurious.
    return joined.filter(F.col("_matched").isNotNull() | (F.col("_width") == 1))


def running_sums(
    rows: DataFrame,
    keys: list[str],
    order_by: Sequence[Column | str],
    measures: list[str],
) -> DataFrame:
    """Add `running_<measure>` and `overall_<measure>` per group, letting groups span tasks.

    Rows are range-partitioned and summed within each partition. Only groups that cross a partition
    boundary need sums from other partitions, so at most two rows per partition are broadcast.
    """

    def sum_measures(window: WindowSpec) -> Column:
        return F.struct(*[F.sum(name).over(window).alias(name) for name in measures])

    labels = {
        "_slice": F.spark_partition_id(),
        "_group": F.struct(*keys) if keys else F.lit(0),
    }
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order_by).withColumns(labels)
    )
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    boundary_sums = (
        partitioned.groupBy(*labels)
        .agg(*[F.sum(name).alias(name) for name in measures])
        .select(
            *labels,
            sum_measures(preceding_window).alias("_before"),
            sum_measures(group_window).alias("_all"),
            F.count("*").over(group_window).alias("_slices"),
        )
        .filter(F.col("_slices") > 1)
    )
    local_window = Window.partitionBy(*labels).orderBy(*order_by)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for name in measures:
        sums[f"running_{name}"] = F.sum(name).over(running_window) + zero_if_null(
            f"_before.{name}"
        )
        sums[f"overall_{name}"] = F.coalesce(
            f"_all.{name}", F.sum(name).over(full_window)
        )
    joined = partitioned.join(F.broadcast(boundary_sums), list(labels), "left")
    return joined.withColumns(sums).select(*rows.columns, *sums)


def top_per_group(
    rows: DataFrame,
    keys: list[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `limit` rows of each group, numbered from 1 in `rank_col`.

    Spark applies the window group limit in each task before the shuffle, so hot groups stay small.
    """
    ranked = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= limit)
