"""Helpers for building complex column expressions over arrays."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Otherwise Spark re-evaluates it at every reference, and once per element inside a lambda.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running_totals(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an array in log2(size) passes."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        offset = F.pow(2, exponent).cast("int")
        return F.transform(sums, lambda x, i: x + F.zeroifnull(F.get(sums, i - offset)))

    max_exponent = F.floor(F.log2(F.size(numbers) + 1)).cast("int")
    return F.aggregate(F.sequence(F.lit(0), max_exponent), numbers, scan_step)


def replace_each(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    """Apply literal (search, replacement) pairs to `text` in order."""
    return reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)), replacements, text
    )
