"""Formulas relating voltage, current, power and energy, with the same rounding as the meters."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltloom.functions.clock import HOUR, to_micros
from voltloom.functions.exact import COLUMN_SCALES, FixedPoint


def compute_power_kw(volts: FixedPoint, amperes: FixedPoint) -> FixedPoint:
    """Compute power in kW. Meters report voltage times current, without the power factor."""
    kilovolts = FixedPoint(volts.units, volts.places + 3)
    return kilovolts.multiply(amperes, COLUMN_SCALES["power_kw"])


def compute_energy_kwh(power_kw: FixedPoint, duration: timedelta) -> FixedPoint:
    """Compute the energy in kWh consumed at `power_kw` over `duration`."""
    hours = Fraction(to_micros(duration), to_micros(HOUR))
    return (power_kw * hours.numerator).divide(
        hours.denominator, COLUMN_SCALES["energy_kwh_interval"]
    )


def reactive_energy_ratio(power_factor: Column) -> Column:
    """Return the ratio of reactive to active energy for a power factor in (0, 1]."""
    return F.sqrt(1 - power_factor * power_factor) / power_factor
