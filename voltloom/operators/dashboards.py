"""Datasets for dashboard maps and charts, built on the gold tables."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltloom.functions.clock import HOUR, period_start, utc_date
from voltloom.functions.exact import to_fixed_point
from voltloom.sources.catalog import AREA_DEMAND, BILLING_BY_AREA, OUTAGE_LOG, Table


@dataclass(frozen=True)
class Dataset:
    """A Spark SQL query that a BI tool can run unmodified against registered tables.

    The queries sum values as whole multiples of 0.0001, so refreshes are deterministic.
    """

    table: Table
    sql: str

    def over(self, df: DataFrame) -> DataFrame:
        """Run the query against `df` instead of the registered table."""
        query = f"WITH {self.table.name} AS (SELECT * FROM {{rows}}) {self.sql}"
        return df.sparkSession.sql(query, rows=df)


def _sum_sql(column: str) -> str:
    return f"(sum(rint({column} * 1e4)) / 1e4)"


def _mean_sql(column: str) -> str:
    return f"try_divide({_sum_sql(column)}, count({column}))"


DEMAND_MAP = Dataset(
    AREA_DEMAND,
    f"""SELECT transformer_id, area_name, latitude, longitude,
        {_mean_sql("total_load_kw")} AS avg_total_load_kw, {_mean_sql("load_pct")} AS avg_load_pct
    FROM area_demand GROUP BY ALL ORDER BY avg_total_load_kw DESC NULLS LAST""",
)
OUTAGE_FREQUENCY = Dataset(
    OUTAGE_LOG,
    f"""SELECT area_name, service_band, count(*) AS outage_count,
        {_mean_sql("duration_minutes")} AS avg_duration_minutes,
        {_sum_sql("duration_minutes")} AS total_downtime_minutes
    FROM outage_log GROUP BY ALL ORDER BY outage_count DESC""",
)
OUTAGE_DURATION = Dataset(
    OUTAGE_LOG,
    f"""SELECT area_name, service_band, {_mean_sql("duration_minutes")} AS avg_duration_minutes,
        max(duration_minutes) AS max_duration_minutes, count(*) AS outage_count
    FROM outage_log GROUP BY ALL ORDER BY avg_duration_minutes DESC NULLS LAST""",
)
TOTAL_ENERGY = Dataset(
    BILLING_BY_AREA,
    f"SELECT {_sum_sql('total_kwh')} AS total_kwh_consumed FROM billing_by_area",
)
ENERGY_BY_AREA = Dataset(
    BILLING_BY_AREA,
    f"""SELECT area_name, {_sum_sql("total_kwh")} AS total_kwh,
        {_sum_sql("total_cost_naira")} AS total_cost_naira
    FROM billing_by_area GROUP BY ALL ORDER BY total_cost_naira DESC NULLS LAST""",
)


def current_load_map(demand: DataFrame) -> DataFrame:
    """Return the latest demand window for each transformer, even if it is stale or incomplete."""
    row = F.struct(
        "area_name",
        "latitude",
        "longitude",
        "window_start",
        "total_load_kw",
        "load_pct",
        "headroom_kva",
    )
    latest = F.max_by(row, "window_start").alias("latest")
    return (
        demand.groupBy("transformer_id")
        .agg(latest)
        .select("transformer_id", "latest.*")
    )


def outage_trend(outages: DataFrame) -> DataFrame:
    """Compute the count and mean duration of logged outages per area and UTC start date."""
    return outages.groupBy(utc_date("outage_start").alias("date"), "area_name").agg(
        F.count("*").alias("outage_count"),
        to_fixed_point("duration_minutes").mean().alias("avg_duration_minutes"),
    )


def uptime_trend(health: DataFrame, bucket_size: timedelta = HOUR) -> DataFrame:
    """Average the uptime of each transformer's health windows per epoch-aligned time bucket."""
    bucket_start = period_start("window_start", bucket_size).alias("bucket_start")
    return health.groupBy("transformer_id", "area_name", bucket_start).agg(
        to_fixed_point("uptime_pct").mean().alias("avg_uptime_pct"),
        F.count("*").alias("window_count"),
    )


def top_outage_transformers(
    outages: DataFrame, top_n: int = 5, period: tuple[datetime, datetime] | None = None
) -> DataFrame:
    """Return the `top_n` transformers by logged outage count per UTC week, breaking ties by id.

    If `period` is given, only outages that start in `[start, end)` are counted.
    """
    if period is not None:
        start, end = period
        outages = outages.where(
            (F.col("outage_start") >= start) & (F.col("outage_start") < end)
        )
    week_start = F.trunc(utc_date("outage_start"), "week").alias("week_start")
    rank_window = Window.partitionBy("week_start").orderBy(
        F.desc("outage_count"), "transformer_id"
    )
    return (
        outages.groupBy(week_start, "transformer_id", "area_name")
        .agg(F.count("*").alias("outage_count"))
        .withColumn("rank_no", F.row_number().over(rank_window))
        .where(F.col("rank_no") <= top_n)
        .select("week_start", "rank_no", "transformer_id", "area_name", "outage_count")
    )


def transformer_scorecard(
    demand: DataFrame, health: DataFrame, outages: DataFrame, bills: DataFrame
) -> DataFrame:
    """Combine demand, health, outage and billing metrics per transformer and UTC day.

    The four gold tables are unioned and aggregated once rather than joined.
    """
    key_cols = ("transformer_id", "area_name")
    window_date = utc_date("window_start").alias("date")
    unioned = bills.select(*key_cols, "date", "total_kwh", "estimated_cost_naira")
    for df in (
        demand.select(*key_cols, window_date, "active_meter_count", "headroom_kva"),
        health.select(
            *key_cols, window_date, "peak_load_pct", "offline_minutes", "uptime_pct"
        ),
        outages.select(
            *key_cols, utc_date("outage_start").alias("date"), "outage_start"
        ),
    ):
        unioned = unioned.unionByName(df, allowMissingColumns=True)
    return unioned.groupBy("transformer_id", "date", "area_name").agg(
        F.max("active_meter_count").alias("peak_active_meters"),
        F.min("headroom_kva").alias("min_headroom_kva"),
        F.max("peak_load_pct").alias("peak_load_pct"),
        F.sum("offline_minutes").alias("offline_minutes"),
        to_fixed_point("uptime_pct").mean().alias("avg_uptime_pct"),
        F.count("outage_start").alias("outage_count"),
        to_fixed_point("total_kwh").sum().alias("total_kwh"),
        to_fixed_point("estimated_cost_naira").sum().alias("total_cost_naira"),
    )
