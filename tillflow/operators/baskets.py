"""Market basket analysis. A basket is the set of articles purchased on one invoice.

Baskets are never truncated, whatever their size. Each job documents how it avoids quadratic cost
on very large invoices.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.measures import is_purchase
from tillflow.functions.text import all_non_empty
from tillflow.operators.graph import page_rank
from tillflow.operators.skew import fan_out_join, skew_aware_join, running_sums
from tillflow.session import cached
from tillflow.sources.scratch import materialize

# Usable bits in a bigint bitmask, one per basket.
_MAX_BITS = 63
# Baskets with more articles than this are shuffled as bitmaps.
_MAX_LISTED = 2048
# Approximate limit on the rows that one task sorts or groups. Larger inputs use more tasks.
_ROWS_PER_TASK = 2_000_000
# Larger blocks share more articles across baskets, which reduces the shuffle per iteration.
_LINES_PER_BLOCK = 8_000_000


@dataclass(frozen=True)
class Baskets:
    """Distinct (`invoice_no`, `stock_code`) purchase `lines` with per-article statistics.

    `largest` lists the largest invoices. `articles` has one row per `stock_code`, with its basket
    count (`baskets`), a bitmask of the largest invoices containing it (`in_largest`), its 1-based
    rank by ascending frequency (`node`) and a fingerprint of its set of baskets (`alike`).
    """

    lines: DataFrame
    articles: DataFrame
    largest: list[str]

    @classmethod
    def of(cls, sales: DataFrame, set_aside: int) -> "Baskets":
        """Build baskets from sales, encoding up to `set_aside` of the largest in a bitmask."""
        lines = basket_lines(sales)
        by_size = (
            lines.groupBy("invoice_no").count().orderBy(F.desc("count"), "invoice_no")
        )
        largest = [row.invoice_no for row in by_size.take(min(set_aside, _MAX_BITS))]
        position = F.array_position(
            F.lit(largest).cast("array<string>"), F.col("invoice_no")
        )
        bit = F.get(
            F.lit([0] + [1 << index for index in range(len(largest))]), position
        )
        digests = [F.bit_xor(F.xxhash64(F.lit(seed), "invoice_no")) for seed in (1, 2)]
        articles = lines.groupBy("stock_code").agg(
            F.count("*").alias("baskets"),
            F.bit_or(bit).alias("in_largest"),
            F.array(*digests).alias("alike"),
        )
        sort_columns = ["baskets", "alike", "stock_code"]
        ranked = running_sums(
            articles.withColumn("one", F.lit(1)), [], sort_columns, ["one"]
        )
        articles = ranked.select(
            *articles.columns, F.col("running_one").cast("int").alias("node")
        )
        return cls(lines, materialize(articles), largest)

    def shared(self, min_baskets: int = 1) -> DataFrame:
        """Return article pairs (`node` < `other`) that co-occur outside the largest baskets.

        `ordinary` counts co-occurrences outside the largest baskets and `large` those within them.
        Articles in fewer than `min_baskets` baskets are excluded.

        Each pair is generated and counted in the partition of its less frequent article, so pairs
        are never shuffled and best sellers do not become hot keys. A basket is replicated once to
        each partition that owns one of its articles.
        """
        frequent_articles = self.articles.filter(F.col("baskets") >= min_baskets)
        regular_lines = self.lines.filter(~F.col("invoice_no").isin(self.largest))
        basket_arrays = self._listed(
            skew_aware_join(regular_lines, frequent_articles, ["stock_code"]),
            "in_largest",
        )
        estimated_pairs = basket_arrays.agg(F.sum(F.size("nodes") ** 2 / 2)).first()[0]
        num_tasks = _num_tasks(basket_arrays, estimated_pairs, _ROWS_PER_TASK)

        def slice_from(start: Column) -> list[Column]:
            array_columns = ("nodes", "in_largest")
            return [
                F.slice(name, start, F.size(name)).alias(name) for name in array_columns
            ]

        partitioned = (
            basket_arrays.withColumn(
                "tasks", F.transform("nodes", lambda node: node % num_tasks)
            )
            .withColumn("task", F.explode(F.array_distinct("tasks")))
            .select(
                "task",
                *slice_from(F.array_position("tasks", F.col("task")).cast("int")),
            )
            .repartitionById(num_tasks, "task")
        )
        position = F.col("place")
        pairs = (
            partitioned.select("*", F.posexplode("nodes").alias("place", "node"))
            .filter(F.col("node") % num_tasks == F.col("task"))
            .select(
                "task",
                "node",
                F.get("in_largest", position).alias("bits"),
                *slice_from(position + 2),
            )
            .select("*", F.posexplode("nodes").alias("place", "other"))
        )
        large_count = F.bit_count(
            F.col("bits").bitwiseAND(F.get("in_largest", position))
        )
        return (
            pairs.groupBy("task", "node", "other")
            .agg(F.count("*").alias("ordinary"), F.max(large_count).alias("large"))
            .drop("task")
        )

    def lists(self) -> DataFrame:
        """Materialize one row per multi-article `basket` with its sorted `nodes` array."""
        return self._listed(skew_aware_join(self.lines, self.articles, ["stock_code"]))

    def _listed(self, lines: DataFrame, *extra_columns: str) -> DataFrame:
        """Group the given lines as `lists` does, adding a parallel array per extra column."""
        grouped = (
            lines.repartition(
                _num_tasks(lines, self.lines.count(), _ROWS_PER_TASK), "invoice_no"
            )
            .groupBy("invoice_no")
            .agg(
                F.sort_array(F.collect_list(F.struct("node", *extra_columns))).alias(
                    "held"
                )
            )
        )
        basket_arrays = grouped.filter(F.size("held") > 1).select(
            F.monotonically_increasing_id().alias("basket"),
            F.col("held.node").alias("nodes"),
            *[f"held.{name}" for name in extra_columns],
        )
        return materialize(basket_arrays)


@dataclass(frozen=True)
class _Network:
    """Basket `lines`, partitioned by basket into `blocks` and cached across iterations.

    `nodes` holds each article's weighted degree (`strength`) and the `blocks` that contain it.
    """

    lines: DataFrame
    nodes: DataFrame
    blocks: int

    @classmethod
    @contextmanager
    def of(cls, basket_arrays: DataFrame) -> Iterator["_Network"]:
        num_blocks = _num_tasks(
            basket_arrays,
            basket_arrays.agg(F.sum(F.size("nodes"))).first()[0],
            _LINES_PER_BLOCK,
        )
        other_count = (F.size("nodes") - 1).alias("others")
        lines = (
            basket_arrays.withColumn(
                "block", F.pmod(F.hash("basket"), F.lit(num_blocks))
            )
            .repartitionById(num_blocks, "block")
            .select("block", "basket", other_count, F.explode("nodes").alias("node"))
            .sortWithinPartitions("block", "basket")
        )
        strength = F.sum("others").cast("double").alias("strength")
        # Spark knows how a cached table is partitioned only once it has been computed.
        with cached(lines):
            lines.count()
            nodes = (
                lines.groupBy("block", "node")
                .agg(F.sum("others").alias("others"))
                .repartition(num_blocks, "node")
                .groupBy("node")
                .agg(strength, F.collect_list("block").alias("blocks"))
            )
            with cached(nodes):
                nodes.count()
                yield cls(lines, nodes, num_blocks)

    def sum_neighbours(self, values: DataFrame) -> DataFrame:
        """For each `node`, sum the other articles' `value` across its baskets into `total`.

        Subtracting the node's own value from each basket sum avoids generating pairs. Only one
        value and one subtotal per article and block are shuffled.
        """
        block_values = (
            self.nodes.join(values.hint("shuffle_hash"), "node")
            .select(F.explode("blocks").alias("block"), "node", "value")
            .repartitionById(self.blocks, "block")
        )
        joined = self.lines.join(block_values.hint("shuffle_hash"), ["block", "node"])
        neighbour_sum = F.sum("value").over(
            Window.partitionBy("block", "basket")
        ) - F.col("value")
        contributions = joined.select("node", neighbour_sum.alias("around"))
        return contributions.groupBy("node").agg(F.sum("around").alias("total"))


def _num_tasks(rows: DataFrame, workload: float | None, per_task: int) -> int:
    """Return the task count needed to split `workload` by `per_task`, at least one per core."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        ceil((workload or 0) / per_task),
    )


def basket_lines(sales: DataFrame) -> DataFrame:
    """Materialize one row per distinct article in each basket."""
    purchases = sales.filter(is_purchase() & all_non_empty("invoice_no", "stock_code"))
    return materialize(purchases.select("invoice_no", "stock_code").distinct())


def _count_baskets(lines: DataFrame) -> DataFrame:
    return lines.agg(F.count_distinct("invoice_no"))


def bought_together(sales: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Return article pairs that share at least `min_baskets` baskets, with their lift.

    A qualifying pair must also co-occur outside the `min_baskets` - 1 largest baskets, so those are
    never expanded into pairs. Candidates come from the other baskets, and bitmasks supply the
    counts for the largest. Infrequent articles are pruned first, and any remaining large basket is
    split across tasks.
    """
    baskets = Baskets.of(sales, set_aside=min_baskets - 1)
    pairs = baskets.shared(min_baskets).withColumn(
        "together", F.col("ordinary") + F.col("large")
    )
    pairs = pairs.filter(F.col("together") >= min_baskets)
    counts = baskets.articles.select("node", F.struct("stock_code", "baskets"))
    pairs = skew_aware_join(pairs, counts.toDF("node", "rarer"), ["node"])
    pairs = skew_aware_join(pairs, counts.toDF("other", "commoner"), ["other"])
    first = F.least("rarer", "commoner")
    second = F.greatest("rarer", "commoner")
    observed = F.col("together").cast("double") * _count_baskets(baskets.lines).scalar()
    return pairs.select(
        first["stock_code"].alias("code_a"),
        second["stock_code"].alias("code_b"),
        "together",
        first["baskets"].alias("baskets_a"),
        second["baskets"].alias("baskets_b"),
        (observed / (first["baskets"].cast("double") * second["baskets"])).alias(
            "lift"
        ),
    )


def copurchase_rank(sales: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each article's neighbour count and PageRank in the co-purchase graph.

    Edges are weighted by the number of shared baskets. Articles that are only ever bought alone
    are excluded.
    """
    baskets = Baskets.of(sales, set_aside=0)
    basket_arrays = baskets.lists()
    with _Network.of(basket_arrays) as network:
        scores = page_rank(
            network.nodes.drop("blocks"), network.sum_neighbours, damping
        )
    ranked = _neighbour_counts(basket_arrays, baskets.articles).join(scores, "node")
    return ranked.select("stock_code", "neighbour_count", "score")


def _neighbour_counts(basket_arrays: DataFrame, articles: DataFrame) -> DataFrame:
    """Count the distinct other articles in the union of each article's baskets.

    Whole baskets are shuffled to their articles' partitions, rather than one row per pair. Hot keys
    (best sellers) would overload a task, so they are partially aggregated map-side instead.
    Articles that occur in exactly the same baskets share one union.
    """
    size = F.size("nodes")
    encoded_size = F.when(size <= _MAX_LISTED, size).otherwise(size / 64)
    line_count, workload = basket_arrays.agg(
        F.sum(size), F.sum(size * encoded_size)
    ).first()
    num_tasks = _num_tasks(basket_arrays, workload, _ROWS_PER_TASK)
    is_hot = (
        F.col("node")
        > articles.filter(F.col("baskets") <= (line_count or 0) / num_tasks).count()
    )
    representatives = articles.groupBy("alike").agg(F.min("node").alias("node"))
    neighbours = basket_arrays.filter(size <= _MAX_LISTED).select(
        F.explode("nodes").alias("node"), "nodes", F.lit(0).cast("bigint").alias("bits")
    )
    large_baskets = basket_arrays.filter(size > _MAX_LISTED)
    if not large_baskets.isEmpty():
        neighbours = neighbours.unionByName(
            _build_neighbour_bitmaps(large_baskets, representatives)
        )
    partitioned = neighbours.filter(~is_hot).repartition(num_tasks, "node")
    counts = _bitmap_union_sizes(partitioned).union(
        _bitmap_union_sizes(neighbours.filter(is_hot))
    )
    counts = counts.join(representatives, "node").drop("node")
    return skew_aware_join(articles, counts, ["alike"]).select(
        "node", "stock_code", "neighbour_count"
    )


def _word_index(node: str) -> Column:
    return F.shiftright(node, 6).alias("word")


def _bit_mask(node: str) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col(node) % 64)


def _build_neighbour_bitmaps(
    basket_arrays: DataFrame, selected_nodes: DataFrame
) -> DataFrame:
    """Return each selected `node` with its baskets encoded as 64-bit bitmap words.

    In each row, `bits` encodes up to 64 articles and `nodes` holds one of them to locate the word.
    """
    lines = basket_arrays.select("basket", F.explode("nodes").alias("node"))
    bitmaps = lines.groupBy("basket", _word_index("node")).agg(
        F.array(F.min("node")).alias("nodes"), F.bit_or(_bit_mask("node")).alias("bits")
    )
    members = skew_aware_join(lines, selected_nodes, ["node"], "left_semi")
    neighbours = fan_out_join(materialize(members), materialize(bitmaps), ["basket"])
    return neighbours.select("node", "nodes", "bits")


def _bitmap_union_sizes(neighbours: DataFrame) -> DataFrame:
    """Compute the `neighbour_count` per `node` from a sparse bitmap of co-purchased articles."""
    return (
        neighbours.select("node", "bits", F.explode("nodes").alias("other"))
        .groupBy("node", _word_index("other"))
        .agg(
            F.bit_count(F.bit_or(_bit_mask("other").bitwiseOR(F.col("bits")))).alias(
                "articles"
            )
        )
        .groupBy("node")
        .agg((F.sum("articles") - 1).alias("neighbour_count"))
    )


def frequent_itemsets(
    sales: DataFrame, min_baskets: int = 10, support_divisor: int = 500
) -> DataFrame:
    """Find all frequent itemsets of two or more articles using Apriori.

    An itemset must occur in at least `min_baskets` baskets and 1 / `support_divisor` of all baskets.
    Each iteration adds one article by joining frequent itemsets that differ only in their last
    article, so baskets are first pruned to their frequent articles. There are at most
    `support_divisor` times the mean basket size of those, regardless of catalog or invoice size.
    """
    lines = basket_lines(sales)
    min_support = max(
        min_baskets, ceil(_count_baskets(lines).first()[0] / support_divisor)
    )
    # An itemset is stored as a sorted prefix (`stem`) plus its `last` article.
    empty_prefix = F.array().cast("array<string>").alias("stem")
    candidates = lines.select(
        "invoice_no", empty_prefix, F.col("stock_code").alias("last")
    )
    levels = []
    while True:
        counts = candidates.groupBy("stem", "last").count()
        levels.append(materialize(counts.filter(F.col("count") >= min_support)))
        if levels[-1].isEmpty():
            break
        candidates = _extend_itemsets(
            skew_aware_join(candidates, levels[-1], ["stem", "last"], "left_semi")
        )
    items = F.array_append("stem", F.col("last"))
    itemsets = reduce(DataFrame.unionByName, levels).filter(F.size(items) > 1)
    return itemsets.select(
        F.array_join(items, "|").alias("stock_codes"),
        F.size(items).alias("set_size"),
        F.col("count").alias("basket_count"),
    )


def _extend_itemsets(frequent: DataFrame) -> DataFrame:
    """Generate each basket's candidates of the next size, splitting large baskets across tasks."""
    itemsets = materialize(frequent.select("invoice_no", "stem", "last"))
    pairs = fan_out_join(
        itemsets.withColumnRenamed("last", "ending"), itemsets, ["invoice_no", "stem"]
    )
    next_prefix = F.array_append("stem", F.col("ending")).alias("stem")
    return pairs.filter(F.col("ending") < F.col("last")).select(
        "invoice_no", next_prefix, "last"
    )
