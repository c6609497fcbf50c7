"""Row-level transforms from raw inputs to the silver layer, for both batch and streaming."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltloom.functions.exact import to_fixed_point, int_to_fixed_point
from voltloom.sources import catalog
from voltloom.sources.catalog import Table

# Status and event codes sent by devices. Matching is case- and whitespace-sensitive.
OFFLINE = "offline"
TRIP = "breaker_trip"
RECLOSE = "breaker_reclose"

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def meters(raw: DataFrame) -> DataFrame:
    """Cast meter readings to the fact table schema without changing or dropping values."""
    return _cast_to_schema(raw, catalog.FACT_METERS)


def transformers(raw: DataFrame) -> DataFrame:
    """Conform snapshots, adding load_pct (kW over the row's kVA capacity) and is_offline.

    The percentage is not clamped, and is null if the load is null or the capacity is null or zero.
    Any status other than `offline`, including null, counts as online.
    """
    load_pct = (to_fixed_point("load_kw") * 100).divide(
        int_to_fixed_point(F.col("capacity_kva")), 2
    )
    derived_cols = {
        "load_pct": load_pct.to_double(),
        "is_offline": F.col("status").eqNullSafe(OFFLINE),
    }
    return _cast_to_schema(raw.withColumns(derived_cols), catalog.FACT_TRANSFORMERS)


def grid_events(raw: DataFrame) -> DataFrame:
    """Classify events as outage start, outage end or unknown, using asset_id as transformer_id."""
    direction_map = F.create_map(
        *map(F.lit, (TRIP, "outage_start", RECLOSE, "outage_end"))
    )
    derived_cols = {
        "transformer_id": F.col("asset_id"),
        "event_direction": F.coalesce(
            direction_map[F.col("event_type")], F.lit("unknown")
        ),
        "is_trip": F.col("event_type").eqNullSafe(TRIP),
    }
    return _cast_to_schema(raw.withColumns(derived_cols), catalog.FACT_GRID_EVENTS)


def locations(raw: DataFrame) -> DataFrame:
    """Cast transformer areas, coordinates and service bands to the dimension schema as is."""
    return _cast_to_schema(raw, catalog.DIM_LOCATIONS)


def tariffs(raw: DataFrame) -> DataFrame:
    """Conform all tariff records; effective_from is null unless it is a valid yyyy-MM-dd date."""
    date_str = F.col("effective_from")
    effective_from = F.when(date_str.rlike(_ISO_DATE), date_str.try_cast("date"))
    return _cast_to_schema(
        raw.withColumn("effective_from", effective_from), catalog.DIM_TARIFFS
    )


def _cast_to_schema(df: DataFrame, table: Table) -> DataFrame:
    return df.selectExpr(
        *(
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in table.schema
        )
    )
