"""Skew-resistant window operations on time series.

A window partitioned by meter or transformer would send all rows of a hot key to one executor.
These operators split each series into time blocks, process the blocks in parallel, and then merge
across block boundaries using at most two rows per block. Results do not depend on the block size.

In a sparse series every row is on a block boundary, so the merge stage uses as many tasks as the
per-block stage.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltloom.functions.clock import to_micros, micros_between, period_index
from voltloom.operators.joins import lookup
from voltloom.operators.skew import PartitionedGroups, group_within_partition, spread

BLOCK = timedelta(minutes=15)


def with_time_block(rows: DataFrame, block_size: timedelta = BLOCK) -> DataFrame:
    """Add `_block`, the time block of event_time, as required by `find_runs` and `with_next`."""
    return rows.withColumn("_block", period_index("event_time", block_size))


def group_by_event_time(
    rows: DataFrame, key: str, block_size: timedelta = BLOCK
) -> PartitionedGroups:
    """Group rows by `key` and event_time, with aggregates partitioned by `key` and `_block`."""
    return group_within_partition(
        with_time_block(rows, block_size), [key, "_block"], "event_time"
    )


def find_runs(
    points: DataFrame,
    key: str,
    state_columns: Sequence[str] = (),
    *,
    max_gap: timedelta | None = None,
    measures: Mapping[str, Callable[[str], Column]] | None = None,
    keep: Column | None = None,
    row_count: int = 0,
) -> DataFrame:
    """Find maximal runs of consecutive points with equal `state_columns`, at most `max_gap` apart.

    `points` is an aggregate of `group_by_event_time`, with one row per key and timestamp. Each run
    has the key, the state columns, start_time, end_time, moment_count (its number of points), and
    previous_end and next_start (the timestamps of the points just before and after it).

    `measures` maps additional columns to aggregate functions, such as `F.max`. Each must support
    re-aggregating partial results and be unaffected by dropping null values inside a run. Only runs
    matching the `keep` predicate are returned. Pass the `row_count` from `group_by_event_time` to
    size the merge stage.
    """
    merger = _RunMerger(
        key,
        state_columns,
        max_gap,
        measures or {},
        F.lit(True) if keep is None else keep,
    )
    null_timestamp = F.lit(None).cast("timestamp")
    point_segments = points.select(
        key,
        "_block",
        *state_columns,
        *merger.measures,
        F.col("event_time").alias("start_time"),
        F.col("event_time").alias("end_time"),
        F.lit(1).alias("moment_count"),
        null_timestamp.alias("previous_end"),
        null_timestamp.alias("next_start"),
    )
    segments = _gather_block_boundaries(
        merger.fuse(point_segments), _is_unfinished(), merger.keep
    )
    return (
        merger.fuse(spread(segments, [key, "_block"], row_count))
        .where(merger.keep)
        .drop("_block")
    )


def at_run_start(column: str) -> Column:
    """Return the value of `column` at the start of a run, for use as a `find_runs` measure."""
    return F.min_by(column, "start_time")


def with_next(
    rows: DataFrame,
    key: str,
    columns: Sequence[str],
    *,
    ties: Sequence[Column] = (),
    keep: Column | None = None,
    row_count: int = 0,
) -> DataFrame:
    """Add `next`, a struct of `columns` from the key's following row, or null on its last row.

    Rows must have the `_block` column from `with_time_block`, and event_time followed by the `ties`
    tiebreakers must order each key's rows uniquely. Only rows matching the `keep` predicate, which
    may reference `next`, are returned. An estimated `row_count` sizes the merge stage.
    """
    keep = F.lit(True) if keep is None else keep
    block_window = Window.partitionBy(key, "_block").orderBy("event_time", *ties)
    next_row = F.lead(F.struct(*columns)).over(block_window)
    rows_with_next = rows.withColumns(
        {"next": next_row, "_is_first": F.row_number().over(block_window) == 1}
    )
    regrouped = _gather_block_boundaries(
        rows_with_next, F.col("_is_first") | F.col("next").isNull(), keep
    )
    return (
        spread(regrouped, [key, "_block"], row_count)
        .withColumn("next", F.coalesce("next", next_row))
        .where(keep)
        .drop("_block", "_is_first")
    )


def with_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    amount: Column,
    blocks: Sequence[Column],
) -> DataFrame:
    """Add `running_total`, the cumulative sum of `amount` per key, including the current row.

    `blocks` lists bucketing expressions from coarsest to finest; each must be non-decreasing along
    `order`. A row's total is the running sum within its finest block plus, at each level, the
    totals of the preceding blocks in the same parent block.
    """
    levels = {f"_level_{depth}": block for depth, block in enumerate(blocks)}
    rows_with_blocks = rows.withColumns(levels)
    block_window = Window.partitionBy(*keys, *levels).orderBy(*order)
    result = rows_with_blocks.withColumn(
        "running_total",
        F.sum(amount).over(block_window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    group_keys = list(keys)
    for level in levels:
        cumulative_amount = F.sum("_amount").over(
            Window.partitionBy(*group_keys).orderBy(level)
        )
        group_keys = [*group_keys, level]
        offsets = (
            rows_with_blocks.groupBy(group_keys)
            .agg(F.sum(amount).alias("_amount"))
            .select(
                *group_keys, (cumulative_amount - F.col("_amount")).alias("_offset")
            )
        )
        result = (
            lookup(result, offsets, group_keys)
            .withColumn("running_total", F.col("running_total") + F.col("_offset"))
            .drop("_offset")
        )
    return result.drop(*levels)


def _gather_block_boundaries(
    rows: DataFrame, is_boundary: Column, keep: Column
) -> DataFrame:
    """Move each key's boundary rows to a null block; retain other rows only if they match `keep`."""
    return rows.where(is_boundary | keep).withColumn(
        "_block", F.when(~is_boundary, F.col("_block"))
    )


def _is_unfinished() -> Column:
    return F.col("previous_end").isNull() | F.col("next_start").isNull()


@dataclass(frozen=True, eq=False)
class _RunMerger:
    """Merges adjacent run segments within each block. A segment may be a single point."""

    key: str
    state: Sequence[str]
    max_gap: timedelta | None
    measures: Mapping[str, Callable[[str], Column]]
    keep: Column

    def fuse(self, segments: DataFrame) -> DataFrame:
        block_window = Window.partitionBy(self.key, "_block").orderBy("start_time")
        running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
        previous_end = F.lag("end_time").over(block_window)
        next_start = F.lead("start_time").over(block_window)
        previous_state = [F.lag(name).over(block_window) for name in self.state]
        next_state = [F.lead(name).over(block_window) for name in self.state]
        flagged_segments = segments.withColumns(
            {
                "_opens": self._breaks(
                    "previous_end", previous_state, previous_end, "start_time"
                ),
                "_closes": self._breaks(
                    "next_start", next_state, "end_time", next_start
                ),
                "_counted": F.sum("moment_count").over(running_window),
                "previous_end": F.coalesce("previous_end", previous_end),
                "next_start": F.coalesce("next_start", next_start),
            }
        )
        point_count = F.max("_counted") - F.min(
            F.col("_counted") - F.col("moment_count")
        )
        return (
            flagged_segments.where(self._matters())
            .withColumn("_run", F.count_if("_opens").over(running_window))
            .groupBy(self.key, "_block", "_run", *self.state)
            .agg(
                F.min("start_time").alias("start_time"),
                F.max("end_time").alias("end_time"),
                point_count.alias("moment_count"),
                F.min_by("previous_end", "start_time").alias("previous_end"),
                F.max_by("next_start", "start_time").alias("next_start"),
                *(
                    aggregate(name).alias(name)
                    for name, aggregate in self.measures.items()
                ),
            )
            .drop("_run")
        )

    def _breaks(
        self,
        boundary_column: str,
        adjacent_state: list[Column],
        end: Column | str,
        start: Column | str,
    ) -> Column:
        """Return whether one side of a segment is a run boundary, in this or an earlier pass."""
        gap_micros = micros_between(end, start)
        within_max_gap = (
            gap_micros.isNotNull()
            if self.max_gap is None
            else gap_micros <= to_micros(self.max_gap)
        )
        is_same_run = F.col(boundary_column).isNull() & within_max_gap
        for name, adjacent_value in zip(self.state, adjacent_state):
            is_same_run &= F.col(name).eqNullSafe(adjacent_value)
        return ~is_same_run.eqNullSafe(True)

    def _matters(self) -> Column:
        """Return whether a segment can affect the result. Most cannot and are dropped early."""
        is_run_start = F.col("_opens")
        is_run_end = F.col("_closes")
        is_required = is_run_start | is_run_end
        for name in self.measures:
            is_required |= F.col(name).isNotNull()
        return F.when(
            is_run_start & is_run_end, _is_unfinished() | self.keep
        ).otherwise(is_required)
