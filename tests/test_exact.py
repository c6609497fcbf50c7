import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_sorted_rows
from voltloom.functions.electrical import compute_power_kw
from voltloom.functions.exact import to_fixed_point, int_to_fixed_point


def round_half_up(value: Decimal, places: int) -> float:
    return float(value.quantize(Decimal(10) ** -places, ROUND_HALF_UP))


def test_fixed_point_arithmetic_matches_python_decimal(spark):
    rng = random.Random(0)
    pairs = [
        (
            Decimal(rng.randint(-2000, 2000) * 5) / 1000,
            Decimal(rng.randint(-40, 40) * 5) / 100,
        )
        for _ in range(2000)
    ]
    df = spark.createDataFrame(
        [(n, float(a), float(b)) for n, (a, b) in enumerate(pairs)],
        "n int, power_kw double, load_kw double",
    )
    a = to_fixed_point("power_kw")
    b = to_fixed_point("load_kw")
    results = [
        a + b,
        a - b,
        a.multiply(b, 3),
        a.round(2),
        a.divide(b, 2),
        b.divide(8, 0),
    ]

    assert collect_sorted_rows(
        df.select("n", *(result.to_double() for result in results))
    ) == [
        (
            n,
            float(a + b),
            float(a - b),
            round_half_up(a * b, 3),
            round_half_up(a, 2),
            round_half_up(a / b, 2) if b else None,
            round_half_up(b / 8, 0),
        )
        for n, (a, b) in enumerate(pairs)
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_sum_rounds_half_up_without_floating_point_error(spark, partitions):
    df = spark.range(1005, numPartitions=partitions).select(
        F.lit(0.001).alias("power_kw")
    )
    power = to_fixed_point("power_kw")

    assert df.agg(power.sum().round(2).to_double(), power.mean()).first() == (
        1.01,
        0.001,
    )


def test_product_of_max_register_values_does_not_overflow(spark):
    register_max = (2**32 - 1) / 100
    df = spark.createDataFrame(
        [(register_max, -register_max)], "voltage_v double, current_a double"
    )

    power = compute_power_kw(to_fixed_point("voltage_v"), to_fixed_point("current_a"))

    assert df.select(power.units).first() == (-1_844_674_406_511_962,)


def test_nulls_propagate_unless_coalesced(spark):
    df = spark.range(2).select(F.lit(None).cast("double").alias("load_kw"))
    load = to_fixed_point("load_kw")
    results = [
        load.sum(),
        load.rounded_mean(1),
        load.sum() + int_to_fixed_point(1),
        load.sum().or_else(3),
    ]

    assert df.agg(*(r.to_double() for r in results)).first() == (None, None, None, 3.0)
