"""Track which event dates a fact table contains and which of them have new rows.

Facts are partitioned by ingestion date and gold by event date. Per-partition statistics map one to
the other: a digest of the partition's file names and its row count per event date. Only partitions
whose files have changed are recounted.
"""

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import groupby
from typing import Self, TypedDict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltloom.functions.clock import utc_date
from voltloom.sources import files

# The partition directory value that Spark uses for rows with a null day.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartitionStats(TypedDict):
    """The file name digest and row counts per event date for one ingestion-date partition."""

    files: str
    rows: dict[str, int]


StatsByPartition = dict[str, PartitionStats]


def digest(names: Iterable[str]) -> str:
    """Return a short hash of the file names for change detection."""
    return hashlib.blake2b("\n".join(names).encode(), digest_size=16).hexdigest()


@dataclass(frozen=True)
class Arrivals:
    """A snapshot of a fact table, with its current and previous partition statistics."""

    rows: DataFrame
    tally: StatsByPartition
    earlier: StatsByPartition

    @classmethod
    def of(cls, df: DataFrame, previous: StatsByPartition) -> Self:
        """Compute partition statistics for a fact table that was read with its `day` column."""
        paths_by_day = groupby(
            files.list_input_files(df),
            lambda path: path.split("/")[-2].partition("=")[2],
        )
        digests = {
            day: digest(path.rpartition("/")[2] for path in paths)
            for day, paths in paths_by_day
        }
        unchanged = {
            day: previous[day]
            for day in previous
            if previous[day]["files"] == digests.get(day)
        }
        changed = {
            day: PartitionStats(files=digests[day], rows={})
            for day in digests
            if day not in unchanged
        }
        if changed:
            counts = (
                df.where(_partition_day().isin(list(changed)))
                .groupBy("day", _event_date())
                .count()
            )
            for day, date, count in counts.select(
                _partition_day(), _as_string("date"), "count"
            ).collect():
                changed[day]["rows"][date] = count
        return cls(df, unchanged | changed, previous)

    def reopened(self, df: DataFrame) -> Self:
        """Return a snapshot of a new read of the table, without recounting unchanged partitions."""
        return replace(self.of(df, self.tally), earlier=self.earlier)

    @property
    def row_count(self) -> int:
        """The number of rows in this snapshot."""
        return sum(sum(stats["rows"].values()) for stats in self.tally.values())

    @property
    def grown_dates(self) -> set[str]:
        """The event dates with new rows since the previous snapshot."""
        return {
            date
            for day, stats in self.tally.items()
            for date, count in stats["rows"].items()
            if day not in self.earlier or self.earlier[day]["rows"].get(date) != count
        }

    @property
    def grown_row_count(self) -> int:
        """The number of rows with an event date in `grown_dates`."""
        dates = self.grown_dates
        partition_stats = self.tally.values()
        counts = (entry for stats in partition_stats for entry in stats["rows"].items())
        return sum(count for date, count in counts if date in dates)

    def recent(self) -> DataFrame:
        """Return the new rows, plus any older rows in the same ingestion-date partitions."""
        changed_days = [
            day for day, stats in self.tally.items() if stats != self.earlier.get(day)
        ]
        return self.rows.where(_partition_day().isin(changed_days))

    def on_grown_dates(self) -> DataFrame:
        """Return all rows for `grown_dates`, scanning only the partitions that contain them."""
        dates = self.grown_dates
        days = [
            day
            for day, stats in self.tally.items()
            if not dates.isdisjoint(stats["rows"])
        ]
        return self.rows.where(
            _partition_day().isin(days) & is_in_dates(_event_date(), dates)
        )


def is_in_dates(date: Column, dates: Iterable[str]) -> Column:
    """Check whether `date` matches any of the given date strings."""
    return date.isin([F.lit(date_str).cast("date") for date_str in sorted(dates)])


def _event_date() -> Column:
    return utc_date("event_time").alias("date")


def _partition_day() -> Column:
    return F.coalesce(_as_string("day"), F.lit(_NULL_PARTITION))


def _as_string(name: str) -> Column:
    return F.col(name).cast("string")
