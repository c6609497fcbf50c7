"""Statements and revenue reports over the daily bills. All sums are exact."""

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltloom.functions.exact import FixedPoint, to_fixed_point
from voltloom.operators.billing import sum_energy_and_cost
from voltloom.operators.joins import lookup


def monthly_meter_statement(bills: DataFrame) -> DataFrame:
    """Compute each meter's monthly energy, cost and peak day across all its transformers."""
    daily_totals = bills.groupBy("meter_id", "date").agg(
        *sum_energy_and_cost("estimated_cost_naira"),
        F.sum("reading_count").alias("reading_count"),
    )
    peak_sort_key = F.struct("total_kwh", -F.unix_date("date"), "date")
    return (
        daily_totals.groupBy("meter_id", F.trunc("date", "month").alias("month_start"))
        .agg(
            *sum_energy_and_cost(),
            F.sum("reading_count").alias("reading_count"),
            F.count("*").alias("billed_days"),
            F.max(F.when(F.col("total_kwh").isNotNull(), peak_sort_key)).alias("peak"),
        )
        .withColumns(
            {"peak_date": F.col("peak.date"), "peak_day_kwh": F.col("peak.total_kwh")}
        )
        .drop("peak")
    )


def top_consumers(bills: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each area's `top_n` meters by energy, with their share of the area total.

    Spark applies the top-N limit within each partition before the ranking shuffle, so a large area
    is not processed by a single task.
    """
    meter_totals = (
        bills.where(F.col("total_kwh").isNotNull())
        .groupBy("area_name", "meter_id")
        .agg(*sum_energy_and_cost("estimated_cost_naira"))
    )
    rank_window = Window.partitionBy("area_name").orderBy(
        F.desc("total_kwh"), "meter_id"
    )
    top_meters = meter_totals.withColumn(
        "rank_no", F.row_number().over(rank_window)
    ).where(F.col("rank_no") <= top_n)
    area_totals = meter_totals.groupBy("area_name").agg(
        to_fixed_point("total_kwh").sum().alias("area_kwh")
    )
    return lookup(top_meters, area_totals, ["area_name"]).select(
        "area_name",
        "rank_no",
        "meter_id",
        "total_kwh",
        "total_cost_naira",
        F.try_divide(100 * F.col("total_kwh"), "area_kwh").alias("share_pct"),
    )


def billing_subtotals(bills: DataFrame) -> DataFrame:
    """Compute monthly energy, cost and distinct meters by area and band, area, band and overall.

    `level` distinguishes a subtotal row from a group with a null key.
    """
    month = F.col("month_start")
    area = F.col("area_name")
    band = F.col("service_band")
    # The order must match the grouping ids that Spark assigns to these sets.
    grouping_sets = {
        "area_band": [month, area, band],
        "area": [month, area],
        "band": [month, band],
        "all": [month],
    }
    return (
        bills.groupBy(
            F.trunc("date", "month").alias("month_start"), area, band, "meter_id"
        )
        .agg(*sum_energy_and_cost("estimated_cost_naira"))
        .groupingSets(list(grouping_sets.values()), month, area, band)
        .agg(
            F.lit(list(grouping_sets))[F.grouping_id().cast("int")].alias("level"),
            *sum_energy_and_cost(),
            F.count_distinct("meter_id").alias("active_meters"),
        )
        .select(
            month, "level", area, band, "total_kwh", "total_cost_naira", "active_meters"
        )
    )


def area_cost_trend(area_bills: DataFrame) -> DataFrame:
    """Compute each area's daily cost, month-to-date and trailing 7-day totals, and daily change."""
    cost_sum = to_fixed_point("total_cost_naira").sum()
    daily_costs = area_bills.groupBy("area_name", "date").agg(
        cost_sum.units.alias("cost")
    )
    day_window = Window.partitionBy("area_name").orderBy(F.unix_date("date"))
    month_window = Window.partitionBy("area_name", F.trunc("date", "month")).orderBy(
        "date"
    )
    metrics = {
        "cost_naira": F.col("cost"),
        "month_to_date_naira": F.sum("cost").over(month_window),
        "trailing_7_days_naira": F.sum("cost").over(day_window.rangeBetween(-6, 0)),
        "change_naira": F.col("cost")
        - F.sum("cost").over(day_window.rangeBetween(-1, -1)),
    }
    return daily_costs.select(
        "area_name",
        "date",
        *(
            FixedPoint(units, cost_sum.places).alias(name)
            for name, units in metrics.items()
        ),
    )


def area_period_cost(area_bills: DataFrame, area_prefix: str) -> DataFrame:
    """Sum monthly energy and cost over areas whose name starts with the literal `area_prefix`.

    Matching ignores leading spaces and is case-insensitive for ASCII letters.
    """
    normalized_name, normalized_prefix = (
        F.translate(F.ltrim(text), string.ascii_uppercase, string.ascii_lowercase)
        for text in (F.col("area_name"), F.lit(area_prefix))
    )
    return (
        area_bills.where(normalized_name.startswith(normalized_prefix))
        .groupBy(F.trunc("date", "month").alias("month_start"))
        .agg(
            *sum_energy_and_cost(), F.count_distinct("area_name").alias("matched_names")
        )
    )
