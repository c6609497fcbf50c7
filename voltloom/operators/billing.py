"""Daily bills per meter, priced by the service band of the meter's transformer."""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from voltloom.functions.clock import utc_date
from voltloom.functions.exact import FixedPoint, to_fixed_point
from voltloom.operators.joins import with_location
from voltloom.sources.catalog import BILLING_SUMMARY

BILL_KEY = ["meter_id", "transformer_id", "date"]


def group_by_bill(readings: DataFrame) -> GroupedData:
    """Group readings by bill key: meter, transformer and UTC day."""
    return readings.withColumn("date", utc_date("event_time")).groupBy(BILL_KEY)


def sum_billed_energy(energy: FixedPoint) -> FixedPoint:
    """Return an aggregate expression for total energy, rounded to billing precision."""
    return energy.sum().round(4)


def compute_cost(energy: FixedPoint) -> FixedPoint:
    """Compute the cost of `energy` at the row's tariff_price_per_kwh, or 0 if the price is missing."""
    return energy.multiply(to_fixed_point("tariff_price_per_kwh").or_else(0), 2)


def sum_energy_and_cost(cost_col: str = "total_cost_naira") -> tuple[Column, Column]:
    """Return exact sum expressions for total_kwh and `cost_col`, both already rounded."""
    return to_fixed_point("total_kwh").sum().alias("total_kwh"), to_fixed_point(
        cost_col
    ).sum().alias("total_cost_naira")


def daily_meter_energy(readings: DataFrame) -> DataFrame:
    """Aggregate total energy, mean power, mean power factor and reading count per bill."""
    return group_by_bill(readings).agg(
        sum_billed_energy(to_fixed_point("energy_kwh_interval")).alias("total_kwh"),
        to_fixed_point("power_kw").rounded_mean(2).alias("avg_power_kw"),
        to_fixed_point("power_factor").rounded_mean(3).alias("avg_power_factor"),
        F.count("*").alias("reading_count"),
    )


def latest_tariff(tariffs: DataFrame) -> DataFrame:
    """Return each band's latest price by effective date, even if that price is future-dated or null.

    Tariffs without an effective date are ignored. Ties on the date resolve to the higher price.
    """
    return (
        tariffs.where(F.col("effective_from").isNotNull())
        .groupBy("service_band")
        .agg(F.max(F.struct("effective_from", "tariff_price_per_kwh")).alias("latest"))
        .select("service_band", "latest.tariff_price_per_kwh")
    )


def band_prices(locations: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Return each band's `latest_tariff` with its transformer count from `locations`."""
    transformer_counts = locations.groupBy("service_band").agg(
        F.count("*").alias("transformer_count")
    )
    return (
        latest_tariff(tariffs)
        .join(transformer_counts, "service_band", "left")
        .fillna(0, "transformer_count")
    )


def tariff_periods(tariffs: DataFrame) -> DataFrame:
    """Return each band's prices with their validity intervals, [effective_from, superseded_on)."""
    window_spec = Window.partitionBy("service_band").orderBy("effective_from")
    return (
        tariffs.where(F.col("effective_from").isNotNull())
        .groupBy("service_band", "effective_from")
        .agg(F.max("tariff_price_per_kwh").alias("tariff_price_per_kwh"))
        .withColumn("superseded_on", F.lead("effective_from").over(window_spec))
    )


def priced_locations(locations: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Return the area, band and latest price for each transformer in `locations`.

    Joining the dimensions first avoids shuffling large tables on the low-cardinality band key.
    """
    bands = locations.select("transformer_id", "area_name", "service_band")
    return bands.join(latest_tariff(tariffs), "service_band", "left")


def with_latest_price(
    df: DataFrame, locations: DataFrame, tariffs: DataFrame
) -> DataFrame:
    """Add area_name, service_band and tariff_price_per_kwh for each row's transformer."""
    return df.join(priced_locations(locations, tariffs), "transformer_id", "left")


def billing_summary(
    readings: DataFrame, locations: DataFrame, tariffs: DataFrame
) -> DataFrame:
    """Compute daily energy and estimated cost per meter and transformer.

    Every day is priced at the band's latest tariff, so a new price restates history. Duplicate
    readings are billed again. `billing_as_of_tariff` and the billing audits measure both effects.
    """
    return priced_bills(
        daily_meter_energy(readings), priced_locations(locations, tariffs)
    )


def priced_bills(days: DataFrame, prices: DataFrame) -> DataFrame:
    """Price `daily_meter_energy` rows, or reprice existing bills, using `priced_locations` output."""
    return (
        with_location(days, prices, "area_name", "service_band", "tariff_price_per_kwh")
        .withColumn(
            "estimated_cost_naira",
            compute_cost(to_fixed_point("total_kwh")).to_double(),
        )
        .select(BILLING_SUMMARY.schema.names)
    )


def billing_by_area(bills: DataFrame) -> DataFrame:
    """Sum the rounded bills and count distinct meters per day, area and band."""
    return bills.groupBy("date", "area_name", "service_band").agg(
        *sum_energy_and_cost("estimated_cost_naira"),
        F.count_distinct("meter_id").alias("active_meters"),
    )


def billing_as_of_tariff(bills: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Price each bill at the tariff effective on its date and report the latest tariff's extra cost."""
    periods = tariff_periods(tariffs).withColumnRenamed("service_band", "tariff_band")
    join_conditions = [
        F.col("service_band") == F.col("tariff_band"),
        F.col("date") >= F.col("effective_from"),
        F.col("superseded_on").isNull() | (F.col("date") < F.col("superseded_on")),
    ]
    cost = compute_cost(to_fixed_point("total_kwh"))
    return (
        bills.drop("tariff_price_per_kwh")
        .join(periods, join_conditions, "left")
        .select(
            *BILL_KEY,
            "service_band",
            "total_kwh",
            "effective_from",
            F.col("tariff_price_per_kwh").alias("price_in_force"),
            cost.alias("cost_naira"),
            (to_fixed_point("estimated_cost_naira") - cost).alias("repricing_naira"),
        )
    )
