"""The main pipeline: load three landing feeds through bronze and silver into five gold tables.

Bronze and fact tables are written by streams, so updates are incremental and can resume after an
interruption at any point. Dimensions are overwritten when their source data changes. Gold is
recomputed per date, so late-arriving rows update the affected dates and leave the rest untouched.
"""

import threading
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltloom.concurrency import run_concurrently
from voltloom.functions.clock import READING_INTERVAL, WINDOW_DURATION
from voltloom.functions.exact import to_fixed_point
from voltloom.operators import rules
from voltloom.plans import gold, publishing
from voltloom.plans.definitions import FEEDS, Feed, compute_table
from voltloom.plans.live_jobs import LiveJob
from voltloom.sources import catalog
from voltloom.sources.catalog import Table
from voltloom.sources.files import BATCH_BYTES
from voltloom.sources.landing import Landing
from voltloom.sources.warehouse import Warehouse
from voltloom.streaming.sinks import append_to, await_streams, running


@dataclass(frozen=True)
class Medallion:
    """The medallion pipeline from a landing zone to a warehouse.

    A row that violates a not-null rule fails the update with a RuleViolation, and its batch is not
    committed to silver. With `set_aside`, such rows go to a quarantine table instead.
    """

    landing: Landing
    warehouse: Warehouse
    set_aside: bool = False
    batch_bytes: int = BATCH_BYTES

    def update(self) -> None:
        """Run the pipeline once, updating all thirteen tables from the available landing data."""
        run_concurrently(self.warehouse.spark, self.take_to_silver, FEEDS)
        self.refresh()

    def take_to_silver(self, feed: Feed) -> None:
        """Load a feed's new landing data into its bronze table, then into its fact table."""
        await_streams([self.ingest(feed)])
        await_streams(self.conform(feed))

    def run_continuously(
        self,
        stop_event: threading.Event,
        every: timedelta = READING_INTERVAL,
        refresh_every: timedelta = WINDOW_DURATION,
        *,
        live: Sequence[LiveJob] = (),
        on_refresh: Callable[
            [gold.ProcessedVersions], None
        ] = lambda processed_versions: None,
    ) -> None:
        """Run the streams and `live` jobs, refreshing gold periodically, until `stop_event` is set.

        After each periodic refresh, `on_refresh` receives the number of rows of each fact table
        processed into gold. A final refresh on shutdown leaves gold consistent with silver. If a
        stream fails, the others are stopped and its exception is raised.
        """
        streams = chain(
            (self.ingest(feed, every) for feed in FEEDS),
            (query for feed in FEEDS for query in self.conform(feed, every)),
            (job.start(self.warehouse, self.warehouse, every) for job in live),
        )
        self._refresh_dimensions()
        with running(streams) as active_queries:
            next_refresh_at = time.monotonic()
            while not stop_event.wait(every.total_seconds()):
                for query in active_queries:
                    if error := query.exception():
                        raise error
                if time.monotonic() >= next_refresh_at:
                    on_refresh(self.refresh())
                    next_refresh_at = time.monotonic() + refresh_every.total_seconds()
        self.refresh()

    def ingest(self, feed: Feed, every: timedelta | None = None) -> StreamingQuery:
        """Start copying a landing log into its bronze table, unchanged and exactly once."""
        raw_df = self.landing.stream(feed.log, self.batch_bytes)
        large_files = self.landing.has_large_files(feed.log)
        return append_to(self.warehouse, feed.bronze, raw_df, every, large_files)

    def conform(
        self, feed: Feed, every: timedelta | None = None
    ) -> Iterator[StreamingQuery]:
        """Start the streams that conform, validate and append new bronze rows to the fact table."""
        conformed_df = feed.conform(
            self.warehouse.stream(feed.bronze, self.batch_bytes)
        )
        if self.set_aside:
            yield append_to(
                self.warehouse,
                feed.fact,
                rules.filter_valid(conformed_df, feed.rules),
                every,
            )
            yield append_to(
                self.warehouse,
                feed.rejected,
                rules.filter_invalid(conformed_df, feed.rules),
                every,
            )
        else:
            yield append_to(
                self.warehouse,
                feed.fact,
                rules.enforce(conformed_df, feed.rules),
                every,
            )

    def refresh(self) -> gold.ProcessedVersions:
        """Refresh the dimension and gold tables, and register the gold tables for SQL."""
        self._refresh_dimensions()
        processed_versions = gold.update(self.warehouse)
        self.warehouse.register(*catalog.GOLD)
        publishing.republish_if_stale(self.warehouse)
        return processed_versions

    def _refresh_dimensions(self) -> None:
        def replace_if_changed(table: Table) -> None:
            source_df = compute_table(table, self.landing.read)
            if not self.warehouse.has(table) or _rows_differ(
                source_df, self.warehouse.read(table)
            ):
                self.warehouse.replace(table, source_df)

        run_concurrently(self.warehouse.spark, replace_if_changed, catalog.DIMENSIONS)


def _rows_differ(left_df: DataFrame, right_df: DataFrame) -> bool:
    combined_df = left_df.withColumn("side", F.lit(1)).unionByName(
        right_df.withColumn("side", F.lit(-1))
    )
    count_diff_df = combined_df.groupBy(left_df.columns).agg(
        F.sum("side").alias("balance")
    )
    return not count_diff_df.where(F.col("balance") != 0).isEmpty()


def inventory(warehouse: Warehouse) -> DataFrame:
    """Summarize the current contents of the thirteen tables, one row per table.

    Columns: layer, table_name, row_count, rejected_count (a fact table's quarantined rows)
    and total_kwh (total energy, which must match between the two billing tables).
    """
    quarantine_tables = {feed.fact: feed.rejected for feed in FEEDS}

    def summarize_table(table: Table) -> DataFrame:
        rejected_count, total_kwh = F.lit(0), F.lit(None)
        if table in quarantine_tables:
            rejected_count = (
                warehouse.read_or_empty(quarantine_tables[table])
                .agg(F.count("*"))
                .scalar()
            )
        if "total_kwh" in table.schema.names:
            total_kwh = to_fixed_point("total_kwh").sum().to_double()
        totals = warehouse.read_or_empty(table).agg(
            F.count("*").alias("row_count"), total_kwh.cast("double").alias("total_kwh")
        )
        return totals.select(
            F.lit(table.layer).alias("layer"),
            F.lit(table.name).alias("table_name"),
            "row_count",
            rejected_count.cast("long").alias("rejected_count"),
            "total_kwh",
        )

    return reduce(DataFrame.unionByName, map(summarize_table, catalog.MEDALLION))
