"""Deterministic partitioning for reproducible seeded training."""

from pyspark.sql import DataFrame

# Default number of training tasks. On a cluster, pass about one per core.
TRAINING_TASKS = 8


def repartition_deterministically(
    df: DataFrame, num_partitions: int, *keys: str
) -> DataFrame:
    """Hash-partition the rows by `keys` and sort each partition by the same keys.

    MLlib samples rows by position. Without this, the same data and seed would produce a different
    model whenever the file splits or session settings changed.
    """
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
