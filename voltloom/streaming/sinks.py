"""Streaming sinks that write to warehouse tables and store checkpoints alongside them.

Without `trigger_interval`, a query processes all available data and stops. With it, the query runs
a micro-batch at that interval until stopped. In both modes, a restart resumes from the checkpoint.
"""

import threading
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from voltloom.functions.clock import to_interval_string
from voltloom.operators.rules import reporting_violations
from voltloom.operators.skew import exceeds_core_capacity, task_count
from voltloom.session import is_local_mode
from voltloom.sources import files
from voltloom.sources.catalog import Table
from voltloom.sources.schema_checks import reporting_absences
from voltloom.sources.splits import rebalance_by_partition
from voltloom.sources.warehouse import TABLE_FORMAT, Warehouse, select_stored_columns

_STREAM_START_LOCK = threading.Lock()
_CLUSTER_PARTITIONS = 200
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Use RocksDB on a cluster, where state (e.g. a week of readings) exceeds executor heap memory.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# All state stores on an executor share one memory budget. With changelog checkpointing disabled,
# each store flushes its write buffer on commit, freeing memory for the active stores.
_LARGE_STATE_SETTINGS = ROCKSDB_STATE_SETTINGS | {
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
}


def append_to(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    trigger_interval: timedelta | None = None,
    large_files: bool = False,
) -> StreamingQuery:
    """Append a stream to a table exactly once. Readers only see fully committed batches.

    Set `large_files` for a stateless stream of large files to rebalance it before writing, since
    each task sorts all of its rows by the partition columns.
    """
    if not warehouse.is_streamed(table) and files.has_data(
        warehouse.spark, warehouse.path(table)
    ):
        raise ValueError(
            f"{table.name} holds rows from a batch job, which a stream would hide"
        )
    df = select_stored_columns(table, df)
    if large_files:
        df = rebalance_by_partition(df, table.folders)
    writer = df.writeStream.format(TABLE_FORMAT).partitionBy(*table.folders)
    return _start_stream(
        writer.option("path", warehouse.path(table)), warehouse, table, trigger_interval
    )


def append_updates_to(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    trigger_interval: timedelta | None = None,
    state_rows: int = 0,
) -> StreamingQuery:
    """Append each update-mode micro-batch exactly once to a table partitioned by `batch`.

    A new query starts with enough state partitions to hold `state_rows` rows.
    """
    writer = df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: warehouse.write_batch(table, batch_id, batch_df)
    )
    return _start_stream(writer, warehouse, table, trigger_interval, state_rows)


def get_initial_backlog(
    warehouse: Warehouse, table: Table, count_rows: Callable[[], int]
) -> int:
    """Return the backlog row count for a table's first batch, cached across restarts."""
    backlog_path = f"{warehouse.progress_path(table)}/first_backlog"
    cached_count = files.read_text(warehouse.spark, backlog_path)
    if not (cached_count and warehouse.has(table)):
        cached_count = str(count_rows())
        files.write_text(warehouse.spark, backlog_path, cached_count)
    return int(cached_count)


def append_transformed_to(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Transform each micro-batch and append it exactly once to a table partitioned by `batch`.

    Unlike a stream-static join, `transform` can reload a table for every micro-batch.
    """
    writer = df.writeStream.foreachBatch(
        lambda batch_df, batch_id: warehouse.write_batch(
            table, batch_id, transform(batch_df)
        )
    )
    return _start_stream(writer, warehouse, table, trigger_interval)


def apply_batch_updates(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    apply_update: Callable[[str, DataFrame], None],
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Call `apply_update(update_name, batch_df)` per micro-batch. Replays reuse the same name."""
    writer = df.writeStream.foreachBatch(
        lambda batch_df, batch_id: apply_update(f"batch-{batch_id}", batch_df)
    )
    return _start_stream(writer, warehouse, table, trigger_interval)


@contextmanager
def running(queries: Iterable[StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Yield the streaming queries and stop them all on exit, even if an exception is raised."""
    with reporting_violations(), reporting_absences(), ExitStack() as stack:
        started_queries = []
        for query in queries:
            stack.callback(query.stop)
            started_queries.append(query)
        yield started_queries


def await_streams(queries: Iterable[StreamingQuery]) -> None:
    """Wait for queries started without `trigger_interval` to terminate, raising if any fails."""
    with running(queries) as started_queries:
        for query in started_queries:
            query.awaitTermination()


def _start_stream(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    table: Table,
    trigger_interval: timedelta | None,
    state_rows: int = 0,
) -> StreamingQuery:
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": to_interval_string(trigger_interval)}
    )
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", warehouse.progress_path(table)
    )
    with _stream_defaults(warehouse.spark, state_rows):
        return writer.start()


@contextmanager
def _stream_defaults(spark: SparkSession, state_rows: int) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which a query copies at startup.

    Also temporarily increase the shuffle partition count if it is too low for `state_rows`.
    """
    # State partitions are fixed at the first start and never coalesced, so match the core count.
    # Enforce a minimum on a cluster, where some executors may not have registered yet.
    is_local = is_local_mode(spark)
    cores = spark.sparkContext.defaultParallelism
    defaults = {
        _PARTITIONS_SETTING: str(
            cores if is_local else max(cores, _CLUSTER_PARTITIONS)
        ),
        # Merge a hot key's sessions before they are shuffled to one task.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
        **({} if is_local else ROCKSDB_STATE_SETTINGS),
        **(_LARGE_STATE_SETTINGS if exceeds_core_capacity(spark, state_rows) else {}),
    }
    with _STREAM_START_LOCK, ExitStack() as stack:
        for key, value in defaults.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                stack.callback(spark.conf.unset, key)
        current_partitions = spark.conf.get(_PARTITIONS_SETTING)
        if (required_partitions := task_count(spark, state_rows)) > int(
            current_partitions
        ):
            spark.conf.set(_PARTITIONS_SETTING, required_partitions)
            stack.callback(spark.conf.set, _PARTITIONS_SETTING, current_partitions)
        yield
