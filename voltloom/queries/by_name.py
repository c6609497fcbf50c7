"""Scan, incrementally read, mirror or refresh the thirteen medallion tables by name."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from voltloom.plans.definitions import TABLE_BUILDERS, compute_table, open_tables
from voltloom.sources.catalog import BRONZE, FACTS, MEDALLION, get_table_by_name
from voltloom.sources.warehouse import Warehouse
from voltloom.streaming.sinks import append_to, await_streams


def snapshot_scan(
    spark: SparkSession, data_dir: str, table: str = "fact_meters"
) -> DataFrame:
    """Return a full snapshot of a table's current contents, for export."""
    return open_tables(spark, data_dir).read(get_table_by_name(table, MEDALLION))


def stream_table_scan(
    spark: SparkSession,
    data_dir: str,
    table: str = "fact_grid_events",
    arrived_after: datetime | None = None,
) -> DataFrame:
    """Read a bronze or fact table, filtering to ingestion_time after `arrived_after` if given."""
    source = get_table_by_name(table, BRONZE + FACTS)
    tables = open_tables(spark, data_dir)
    return (
        tables.arrived_after(source, arrived_after)
        if arrived_after
        else tables.read(source)
    )


def stream_append_sink(
    spark: SparkSession,
    data_dir: str,
    storage_dir: str | None = None,
    table: str = "fact_transformers",
) -> DataFrame:
    """Append a bronze or fact table's new rows to its mirror exactly once; return the mirror."""
    source = get_table_by_name(table, BRONZE + FACTS)
    warehouse = Warehouse.at(spark, storage_dir)
    mirror = replace(source, layer="mirror")
    tables = open_tables(spark, data_dir)
    source_df = tables.stream(source)
    await_streams(
        [
            append_to(
                warehouse, mirror, source_df, large_files=tables.has_large_files(source)
            )
        ]
    )
    return warehouse.read(mirror)


def refresh_table(
    spark: SparkSession,
    data_dir: str,
    storage_dir: str | None = None,
    table: str = "transformer_health",
) -> DataFrame:
    """Recompute, overwrite and return a dimension or gold table."""
    target = get_table_by_name(table, tuple(TABLE_BUILDERS))
    warehouse = Warehouse.at(spark, storage_dir)
    warehouse.replace(target, compute_table(target, open_tables(spark, data_dir).read))
    return warehouse.read(target)
