"""Named data-quality rules, with helpers to drop, quarantine or fail on invalid rows."""

import operator
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each rule name to the SQL condition a row must satisfy. A null result is a violation.
Rules = Mapping[str, str]

_VIOLATION_PREFIX = "A row breaks the rules: "


class RuleViolation(ValueError):
    """Raised when an update is rejected for invalid rows. The message lists the violated rules."""


def not_null(*columns: str) -> Rules:
    """Build a not-null rule named `valid_COLUMN` for each column."""
    return {f"valid_{column}": f"{column} IS NOT NULL" for column in columns}


def keeps(condition: str) -> Column:
    """Return whether a row satisfies `condition`, treating null as false."""
    return F.coalesce(F.expr(condition), F.lit(False))


def passes_all(rules: Rules) -> Column:
    """Return whether a row satisfies every rule. The result is never null."""
    return reduce(operator.and_, map(keeps, rules.values()), F.lit(True))


def violated_rule_names(rules: Rules) -> Column:
    """Return the comma-separated names of the rules a row violates, in rule order."""
    return F.concat_ws(
        ",", *(F.when(~keeps(condition), name) for name, condition in rules.items())
    )


def filter_valid(rows: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that satisfy every rule."""
    return rows.where(passes_all(rules))


def filter_invalid(
    rows: DataFrame, rules: Rules, output_column: str = "broken_rules"
) -> DataFrame:
    """Return the rows that violate any rule, listing all violated rules in `output_column`."""
    return rows.where(~passes_all(rules)).withColumn(
        output_column, violated_rule_names(rules)
    )


def enforce(rows: DataFrame, rules: Rules) -> DataFrame:
    """Add a check that fails any job reading an invalid row and reports the violated rules.

    The check is a filter because an unused column would be pruned. Including the partition id makes
    it non-deterministic, so the optimiser neither moves it nor pushes later filters below it.
    """
    error_expr = F.raise_error(
        F.format_string(
            f"{_VIOLATION_PREFIX}%s in partition %d",
            violated_rule_names(rules),
            F.spark_partition_id(),
        )
    )
    return rows.where(F.when(passes_all(rules), True).otherwise(error_expr.isNotNull()))


@contextmanager
def reporting_violations() -> Iterator[None]:
    """Re-raise job or stream failures caused by `enforce` as `RuleViolation`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        violation_match = re.search(rf"{_VIOLATION_PREFIX}\w[\w,]*", str(error))
        if violation_match is None:
            raise
        raise RuleViolation(violation_match.group()) from error
