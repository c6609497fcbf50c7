"""Great-circle distance and a spatial grid index that turns radius searches into equi-joins.

The grid divides the globe into rows of equal height, and each row into enough columns that its
cells are no wider than they are tall. It handles the antimeridian and the poles. Points are
structs with `latitude` and `longitude` in degrees.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0

# Margin for floating-point error, so points on a cell or search boundary are not missed.
_SAFETY_FACTOR = 1.001


def make_point() -> Column:
    """Build a point struct from the row's coordinates, or null if either is missing."""
    has_coordinates = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return F.when(has_coordinates, F.struct("latitude", "longitude"))


def distance_m(origin: Column, target: Column) -> Column:
    """Return the great-circle distance between two points in metres (haversine formula)."""
    lat_term = F.sin(F.radians(target["latitude"] - origin["latitude"]) / 2)
    lon_term = F.sin(F.radians(target["longitude"] - origin["longitude"]) / 2)
    lon_scale = F.cos(F.radians(origin["latitude"])) * F.cos(
        F.radians(target["latitude"])
    )
    haversine = F.abs(lat_term * lat_term + lon_scale * lon_term * lon_term)
    return 2 * EARTH_RADIUS_M * F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))


def get_grid_cell(point: Column, diameter_m: Column) -> Column:
    """Return the cell containing `point`. Points in one cell are at most `diameter_m` apart."""
    height = _row_height(diameter_m)
    latitude, lon_turns = _normalize_coordinates(point)
    row = F.floor(latitude / height)
    num_columns = _column_count(row, height)
    return _make_cell(row, F.floor(lon_turns * num_columns), num_columns)


def explode_nearby_cells(
    df: DataFrame, radius_m: Column, diameter_m: Column
) -> DataFrame:
    """Explode each row into every `cell` that may have a point within `radius_m` of its `place`."""
    height = _row_height(diameter_m)
    latitude, lon_turns = _normalize_coordinates(F.col("place"))
    lat_delta = radius_m * (_SAFETY_FACTOR / EARTH_RADIUS_M)
    lon_delta = F.when(F.abs(latitude) + lat_delta >= math.pi / 2, 0.5).otherwise(
        F.asin(F.sin(lat_delta) / F.cos(latitude)) / math.tau
    )
    south = F.floor((latitude - lat_delta) / height)
    north = F.floor((latitude + lat_delta) / height)
    num_columns = F.col("_columns")
    west = F.floor(F.col("_west") * num_columns)
    east = F.least(F.floor(F.col("_east") * num_columns), west + num_columns - 1)
    return (
        df.withColumns({"_west": lon_turns - lon_delta, "_east": lon_turns + lon_delta})
        .withColumn("_row", F.explode(F.sequence(south, north)))
        .withColumn("_columns", _column_count(F.col("_row"), height))
        .withColumn("_column", F.explode(F.sequence(west, east)))
        .select(
            *df.columns,
            _make_cell(F.col("_row"), F.col("_column"), num_columns).alias("cell"),
        )
    )


def make_sentinel_cell(cell_id: Column) -> Column:
    """Build an off-grid cell with no neighbours, for a record without coordinates."""
    return F.struct(F.lit(2**62).alias("row"), cell_id.alias("column"))


def _normalize_coordinates(point: Column) -> tuple[Column, Column]:
    """Return latitude in radians and longitude in turns, wrapping latitudes beyond a pole."""
    angle = F.radians(point["latitude"])
    lon_shift = F.when(F.cos(angle) < 0, 0.5).otherwise(0.0)
    return (
        F.atan2(F.sin(angle), F.abs(F.cos(angle))),
        point["longitude"] / 360 + lon_shift,
    )


def _row_height(diameter_m: Column) -> Column:
    return diameter_m / (EARTH_RADIUS_M * math.sqrt(2) * _SAFETY_FACTOR)


def _column_count(row: Column, height: Column) -> Column:
    widest_latitude = F.least(F.abs(row), F.abs(row + 1)) * height
    return F.greatest(F.ceil(math.tau * F.cos(widest_latitude) / height), F.lit(1))


def _make_cell(row: Column, column: Column, num_columns: Column) -> Column:
    return F.struct(row.alias("row"), F.pmod(column, num_columns).alias("column"))
