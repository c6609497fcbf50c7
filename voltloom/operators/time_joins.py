"""As-of and trailing-window joins, implemented with a union and window functions.

A range join compares every row of a key with every nearby row of the other side, which is
quadratic for a hot key. Here both sides are unioned, partitioned into time blocks, sorted and
scanned once.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltloom.functions.clock import (
    to_micros,
    micros_between,
    period_index,
    overlapping_periods,
    shift_timestamp,
)
from voltloom.operators.joins import broadcast_if_small
from voltloom.sources.scratch import checkpointed

BLOCK = timedelta(minutes=5)
ROWS_PER_GROUP = 20_000


def with_nearest(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tolerance: timedelta,
    *,
    block: timedelta = BLOCK,
    rows_per_group: int = ROWS_PER_GROUP,
) -> DataFrame:
    """Add a `nearest` struct holding the `right` row with the same keys and closest event_time.

    `right` must have one row per key and event_time. Ties go to the earlier row, and `nearest` is
    null if there is no match within `tolerance`. Right rows near a block boundary are replicated
    into the adjacent block, and blocks with more than `rows_per_group` left rows are salted.
    """
    group_cols = [*keys, "_block"]
    left = left.withColumn("_block", period_index("event_time", block))
    right = right.select(
        *keys,
        "event_time",
        F.struct(*(name for name in right.columns if name not in keys)).alias("_mark"),
        F.explode(overlapping_periods("event_time", tolerance, tolerance, block)).alias(
            "_block"
        ),
    )
    left, right = _salt_skewed_groups(left, right, group_cols, rows_per_group)

    # The Python API has no IGNORE NULLS for lag and lead; using it in SQL lets both share one sort.
    window_clause = f"IGNORE NULLS OVER (PARTITION BY {', '.join(group_cols)}, _salt ORDER BY event_time)"
    combined = left.unionByName(right, allowMissingColumns=True).withColumns(
        {
            "_before": F.expr(f"lag(_mark) {window_clause}"),
            "_after": F.expr(f"lead(_mark) {window_clause}"),
        }
    )
    gap_before = micros_between("_before.event_time", "event_time")
    gap_after = micros_between("event_time", "_after.event_time")
    min_gap = F.least(gap_before, gap_after, F.lit(to_micros(tolerance)))
    nearest = F.when(gap_before == min_gap, F.col("_before")).when(
        gap_after == min_gap, F.col("_after")
    )
    return (
        combined.where(F.col("_mark").isNull())
        .withColumn("nearest", nearest)
        .drop("_block", "_salt", "_mark", "_before", "_after")
    )


def trailing_sums(
    events: DataFrame, amounts: DataFrame, key: str, lookback: timedelta
) -> DataFrame:
    """Add to each event the sums of its key's amounts in `[event_time - lookback, event_time)`.

    Both sides must have one row per `key` and event_time. The other columns of `amounts` are
    summed, giving 0 for an empty window. Blocks are `lookback` long, so every window is a suffix
    of one block plus a prefix of the next, and both can be derived from a running sum.
    """
    value_cols = [name for name in amounts.columns if name not in (key, "event_time")]
    bounds = F.array(
        F.struct(
            shift_timestamp("event_time", -lookback).alias("event_time"),
            F.lit(False).alias("_is_end"),
        ),
        F.struct(F.col("event_time"), F.lit(True).alias("_is_end")),
    )
    boundary_rows = events.select(
        key, F.struct(*events.columns).alias("_instant"), F.inline(bounds)
    )
    ordered_window = Window.partitionBy(
        key, period_index("event_time", lookback)
    ).orderBy("event_time", F.asc_nulls_last("_is_end"))
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    block_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    partial_sums = {}
    for name in value_cols:
        prefix_sum = F.zeroifnull(F.sum(name).over(running_window))
        suffix_sum = F.zeroifnull(F.sum(name).over(block_window)) - prefix_sum
        partial_sums[name] = F.when(F.col("_is_end"), prefix_sum).otherwise(suffix_sum)
    return (
        boundary_rows.unionByName(amounts, allowMissingColumns=True)
        .withColumns(partial_sums)
        .where(F.col("_is_end").isNotNull())
        .groupBy(*(F.col("_instant")[name].alias(name) for name in events.columns))
        .agg(*(F.sum(name).alias(name) for name in value_cols))
    )


def _salt_skewed_groups(
    left: DataFrame, right: DataFrame, group_cols: list[str], rows_per_group: int
) -> tuple[DataFrame, DataFrame]:
    """Salt the left rows of each skewed group and replicate its right rows to every `_salt` value.

    A salt bucket is never much smaller than the group's right side, so the added replicas do not
    outnumber the left rows.
    """
    group_sizes = left.groupBy(group_cols).agg(F.count("*").alias("rows"))
    skewed = checkpointed(group_sizes.where(F.col("rows") > rows_per_group))
    skewed_count = skewed.count()
    if skewed_count == 0:
        return left.withColumn("_salt", F.lit(0)), right.withColumn("_salt", F.lit(0))
    required_salts = F.ceil(
        F.col("rows") / F.greatest("count", F.lit(rows_per_group))
    ).cast("int")
    skewed = skewed.join(right.groupBy(group_cols).count(), group_cols, "left")
    skewed = broadcast_if_small(
        skewed.select(*group_cols, required_salts.alias("_salts")), skewed_count
    )
    salt_count = F.coalesce("_salts", F.lit(1))
    # Hashing the partition id spreads exact duplicates; a retried task rereads the same split.
    salted = left.withColumn("_salt", F.hash(F.spark_partition_id(), *left.columns))
    salted = salted.join(skewed, group_cols, "left").withColumn(
        "_salt", F.pmod("_salt", salt_count)
    )
    replicated = right.join(skewed, group_cols, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted.drop("_salts"), replicated.drop("_salts")
