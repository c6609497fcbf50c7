"""Skew-aware aggregation that avoids an extra shuffle when there are no hot keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A key is considered hot at roughly HOT_KEY_SAMPLE_THRESHOLD / SAMPLE_FRACTION rows or more.
SAMPLE_FRACTION = 0.001
HOT_KEY_SAMPLE_THRESHOLD = 10
# Aggregating and sorting this many readings uses about 250 MB per task.
TASK_ROWS = 500_000


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count for at most `TASK_ROWS` rows each: one, or a multiple of the core count.

    By default Spark sizes tasks by compressed bytes, but telemetry takes about 30 times as much
    space in a task's hash tables and sort buffers.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        1 if row_count <= TASK_ROWS else cores * ceil(row_count / (cores * TASK_ROWS))
    )


def exceeds_core_capacity(spark: SparkSession, row_count: int) -> bool:
    """Return whether `row_count` rows require more than one task per core."""
    return task_count(spark, row_count) > spark.sparkContext.defaultParallelism


def spread(rows: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Repartition by `keys` into enough partitions for `row_count` rows."""
    num_partitions = task_count(rows.sparkSession, row_count)
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions > 1
        else rows.repartition(*keys)
    )


@dataclass(frozen=True, eq=False)
class PartitionedGroups:
    """Rows grouped by `keys`, whose aggregates are partitioned by the `partition` columns."""

    rows: DataFrame
    partition: Sequence[str]
    keys: Sequence[str]
    row_count: int
    has_hot_group: bool

    def agg(self, *aggregates: Column) -> DataFrame:
        """Return one row per group, with its keys and `aggregates`."""
        if self.has_hot_group:
            aggregated = self.rows.groupBy(*self.keys).agg(*aggregates)
            return spread(aggregated, self.partition, self.row_count)
        repartitioned = spread(self.rows, self.partition, self.row_count)
        return repartitioned.groupBy(*self.keys).agg(*aggregates)

    def count(self) -> DataFrame:
        """Return one row per group, with its keys and row `count`."""
        return self.agg(F.count("*").alias("count"))


def group_within_partition(
    rows: DataFrame, partition_keys: Sequence[str], *extra_keys: str
) -> PartitionedGroups:
    """Group mostly unique rows by `partition_keys` and `extra_keys` before a window on the former.

    Map-side aggregation barely reduces such rows, so the aggregation and the window share a single
    shuffle on `partition_keys`. If there is a hot key, such as a heavily duplicated reading, rows
    are aggregated map-side first and shuffled twice. Both plans give the same result, and larger
    inputs increase the number of window tasks rather than their size.
    """
    keys = [*partition_keys, *extra_keys]
    return PartitionedGroups(
        rows, partition_keys, keys, *_estimate_size_and_skew(rows, keys)
    )


def _estimate_size_and_skew(rows: DataFrame, keys: Sequence[str]) -> tuple[int, bool]:
    """Sample the keys and return the estimated row count and whether any key is hot."""
    key_counts = (
        rows.select(*keys).sample(SAMPLE_FRACTION, seed=0).groupBy(*keys).count()
    )
    sample_size, max_count = key_counts.agg(
        *(F.zeroifnull(agg_fn("count")) for agg_fn in (F.sum, F.max))
    ).first()
    return round(sample_size / SAMPLE_FRACTION), max_count >= HOT_KEY_SAMPLE_THRESHOLD
