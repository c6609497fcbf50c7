"""Publish a warehouse's tables in Spark's catalog as LAYER.TABLE, for other sessions to query.

Each table is exposed as a permanent view over its directory. Views are resolved at query time, so
file and partition listings are never stale, and dropping a view does not affect the data. With the
built-in catalog, views are visible to all of the application's sessions; with a metastore, to all
its users.
"""

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltloom.concurrency import run_concurrently
from voltloom.sources import catalog, files
from voltloom.sources.catalog import Table
from voltloom.sources.warehouse import TABLE_FORMAT, Warehouse

LAYERS = ("bronze", "silver", "gold")
DESCRIPTIONS = {
    catalog.BRONZE_METERS: "Meter readings exactly as they were delivered",
    catalog.BRONZE_TRANSFORMERS: "Transformer snapshots exactly as they were delivered",
    catalog.BRONZE_GRID_EVENTS: "Breaker and service events exactly as they were delivered",
    catalog.FACT_METERS: "Meter readings that have both ids and a time, repeats included",
    catalog.FACT_TRANSFORMERS: "Checked snapshots with load percentage and offline flag",
    catalog.FACT_GRID_EVENTS: "Checked grid events, marked as outage starts, ends or unknown",
    catalog.DIM_LOCATIONS: "The area, coordinates and service band of each listed transformer",
    catalog.DIM_TARIFFS: "Announced prices per kWh by service band, with parsed start dates",
    catalog.AREA_DEMAND: "Demand and headroom per transformer and 15-minute window",
    catalog.TRANSFORMER_HEALTH: "Load, offline minutes and uptime per transformer and window",
    catalog.BILLING_SUMMARY: "Energy per meter and UTC day, priced at the latest tariff",
    catalog.BILLING_BY_AREA: "Energy, cost and active meters per UTC day, area and service band",
    catalog.OUTAGE_LOG: "One row per breaker trip, paired by rank with a reclose",
}


def publish(warehouse: Warehouse, prefix: str = "") -> None:
    """Register the thirteen tables as views in PREFIXbronze, PREFIXsilver and PREFIXgold.

    Publishing is idempotent and copies no data.
    """
    spark = warehouse.spark
    catalog_dir = _catalog_path(warehouse)
    for layer in LAYERS:
        # Dropping a database deletes its location, so it must not be the layer's data directory.
        location = f"{catalog_dir}/{prefix}{layer}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(prefix + layer)} LOCATION '{location}'"
        )
    has_files_flags = run_concurrently(
        spark, lambda table: _create_view(warehouse, table, prefix), DESCRIPTIONS
    )
    manifest = {
        "prefix": prefix,
        "empty": [
            t.name
            for t, has_files in zip(DESCRIPTIONS, has_files_flags)
            if not has_files
        ],
    }
    files.write_text(spark, f"{catalog_dir}/published.json", json.dumps(manifest))


def republish_if_stale(warehouse: Warehouse) -> None:
    """Republish the views if any table that was published without data files now has some."""
    manifest_json = files.read_text(
        warehouse.spark, f"{_catalog_path(warehouse)}/published.json"
    )
    manifest = json.loads(manifest_json or "{}")
    previously_empty = (
        table for table in DESCRIPTIONS if table.name in manifest.get("empty", ())
    )
    if any(
        files.list_input_files(warehouse.read_or_empty(table))
        for table in previously_empty
    ):
        publish(warehouse, manifest["prefix"])


def data_dictionary(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Return one row per column, with null counts, for published tables visible to the session."""

    def profile_table(layer: str, table_name: str, description: str) -> DataFrame:
        df = spark.sql(
            f"SELECT * FROM {_quote_identifier(prefix + layer)}.{_quote_identifier(table_name)}"
        )
        column_stats = (
            F.struct(
                F.lit(position).alias("column_no"),
                F.lit(column_name).alias("column_name"),
                F.lit(data_type).alias("data_type"),
                F.count("*").alias("row_count"),
                (F.count("*") - F.count(df[position - 1])).alias("null_count"),
            )
            for position, (column_name, data_type) in enumerate(df.dtypes, start=1)
        )
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.lit(layer).alias("layer"),
            F.lit(table_name).alias("table_name"),
            F.inline("columns"),
            F.lit(description).alias("description"),
        )

    profiles = (
        profile_table(layer, table.name, table.description)
        for layer in LAYERS
        for table in spark.catalog.listTables(_quote_identifier(prefix + layer))
        if not table.isTemporary
    )
    return reduce(DataFrame.unionByName, profiles)


def _create_view(warehouse: Warehouse, table: Table, prefix: str) -> bool:
    """Create a view over the table and return whether the table has data files.

    Spark cannot infer a schema without files, so such a table gets an empty, explicitly typed view.
    """
    has_files = bool(files.list_input_files(warehouse.read_or_empty(table)))
    if has_files:
        source = f"{TABLE_FORMAT}.{_quote_identifier(files.qualify_path(warehouse.spark, warehouse.path(table)))}"
        query = f"SELECT {', '.join(table.schema.names)} FROM {source}"
    else:
        null_columns = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
            for f in table.schema
        )
        query = f"SELECT {', '.join(null_columns)} WHERE false"
    view_name = f"{_quote_identifier(prefix + table.layer)}.{table.name}"
    warehouse.spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} COMMENT '{DESCRIPTIONS[table]}' AS {query}"
    )
    return has_files


def _catalog_path(warehouse: Warehouse) -> str:
    return files.qualify_path(warehouse.spark, f"{warehouse.root}/_catalog")


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
