"""Exact fixed-point arithmetic on measures stored as doubles.

Bills must not depend on the order in which Spark sums readings, and rounding ties are common when
inputs have only a few decimal places. Each measure is therefore converted to a scaled integer
(2.345 kW becomes 2345) for computation and converted back at the end. This matches DecimalType
results without allocating a BigDecimal for every reading.

The scaled integers are stored as doubles. Every operation is exact up to 10^15 units (ten billion
kWh). Beyond that, a double cannot represent the trailing digits anyway, and results are rounded to
16 significant digits. Extreme outliers therefore still count in full, and no overflow can block a
refresh.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places of each measure, as reported by the devices or rounded in the tables.
COLUMN_SCALES = {
    "voltage_v": 2,
    "current_a": 2,
    "power_kw": 3,
    "power_factor": 3,
    "energy_kwh_interval": 5,
    "load_kw": 2,
    "tariff_price_per_kwh": 2,
    "load_pct": 2,
    "total_load_kw": 2,
    "apparent_load_kva": 2,
    "avg_load_kw": 2,
    "avg_power_factor": 3,
    "uptime_pct": 2,
    "total_kwh": 4,
    "estimated_cost_naira": 2,
    "total_cost_naira": 2,
    "duration_minutes": 2,
}


def divide_truncated(dividend: Column, divisor: Column | int) -> Column:
    """Divide two integers, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def divide_half_up(dividend: Column, divisor: Column | int) -> Column:
    """Divide two integers and return the nearest integer as a double, with ties away from zero."""
    # A 0.25 offset breaks ties away from zero but is too small to cross a rounding boundary.
    return F.rint((dividend + F.signum(dividend) * 0.25) / divisor)


@dataclass(frozen=True, eq=False)
class FixedPoint:
    """A fixed-point decimal with value `units / 10 ** places`. Null operands produce null."""

    units: Column
    places: int = 0

    def __add__(self, other: FixedPoint) -> FixedPoint:
        places = max(self.places, other.places)
        return FixedPoint(self.round(places).units + other.round(places).units, places)

    def __sub__(self, other: FixedPoint) -> FixedPoint:
        places = max(self.places, other.places)
        return FixedPoint(self.round(places).units - other.round(places).units, places)

    def __mul__(self, int_multiplier: Column | int) -> FixedPoint:
        return FixedPoint(self.units * int_multiplier, self.places)

    def round(self, places: int) -> FixedPoint:
        """Rescale to `places` decimals, rounding ties away from zero."""
        if places == self.places:
            return self
        factor = 10 ** abs(places - self.places)
        if places > self.places:
            return FixedPoint(self.units * factor, places)
        return FixedPoint(divide_half_up(self.units, factor), places)

    def multiply(self, other: FixedPoint, places: int) -> FixedPoint:
        """Return the product rounded to `places` decimals.

        Only the rounded result needs to fit in the exact range, not the full-precision product.
        """
        rescaled = self.round(max(self.places, places - other.places))
        factor = 10 ** (rescaled.places + other.places - places)
        low = rescaled.units % factor
        high = (rescaled.units - low) / factor
        return FixedPoint(
            high * other.units + divide_half_up(low * other.units, factor), places
        )

    def divide(self, divisor: FixedPoint | int, places: int) -> FixedPoint:
        """Return the quotient rounded to `places` decimals, or null where the divisor is zero."""
        if isinstance(divisor, int):
            divisor = int_to_fixed_point(divisor)
        common_places = max(self.places - places, divisor.places)
        nonzero_divisor = F.nullifzero(divisor.round(common_places).units)
        return FixedPoint(
            divide_half_up(self.round(common_places + places).units, nonzero_divisor),
            places,
        )

    def where(self, condition: Column) -> FixedPoint:
        """Return the value where `condition` is true and null otherwise."""
        return FixedPoint(F.when(condition, self.units), self.places)

    def or_else(self, fallback: int) -> FixedPoint:
        """Replace nulls with `fallback`."""
        return FixedPoint(
            F.coalesce(self.units, F.lit(fallback * 10**self.places)), self.places
        )

    def sum(self) -> FixedPoint:
        """Aggregate non-null values into their sum."""
        return FixedPoint(F.sum(self.units), self.places)

    def rounded_mean(self, places: int) -> FixedPoint:
        """Aggregate non-null values into their mean, rounded to `places` decimals."""
        return self.sum().divide(FixedPoint(F.count(self.units)), places)

    def mean(self) -> Column:
        """Aggregate non-null values into their unrounded mean as a double, independent of row order."""
        return F.try_divide(F.sum(self.units), F.count(self.units) * 10**self.places)

    def to_double(self) -> Column:
        """Convert to the nearest double. Adding zero normalises -0.0 to 0.0."""
        return self.units / float(10**self.places) + 0.0

    def alias(self, name: str) -> Column:
        """Return the value as a double column named `name`."""
        return self.to_double().alias(name)


def to_fixed_point(column_name: str) -> FixedPoint:
    """Convert a double column to fixed point using its scale in `COLUMN_SCALES`.

    NaN and infinity have no decimal representation and become null.
    """
    places = COLUMN_SCALES[column_name]
    value = F.col(column_name)
    return FixedPoint(
        F.when(F.abs(value) < math.inf, F.rint(value * float(10**places))), places
    )


def int_to_fixed_point(value: Column | int) -> FixedPoint:
    """Convert an integer column or literal to fixed point with zero decimal places."""
    return FixedPoint(F.lit(value).cast("double"))
