"""Validate input data against its declared schema.

When a Parquet or ORC file is missing a column, Spark fills in the column's default, normally null.
This module sets each default to a sentinel that never occurs in real data. A column missing from
any file is then detected during the scan, without a separate pass over the file footers.
"""

import operator
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from voltloom.sources.catalog import Table

# SQL literals that mark a column as missing from a file, keyed by data type.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854770001L",
    "double": "-1.797693134862001E308D",
    "string": r"'\uFFFF absent column'",
    "timestamp": "TIMESTAMP '9999-12-30 01:02:03.456789Z'",
}


class SchemaMismatch(ValueError):
    """Raised when input data has a missing column, a type mismatch, or mixed file formats."""


def validate_schema(
    table: Table, actual_schema: StructType, read_as: Mapping[str, str]
) -> None:
    """Raise SchemaMismatch for missing columns or type mismatches not allowed by `read_as`."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in table.schema:
        actual = actual_types.get(field.name, "missing")
        declared = field.dataType.simpleString()
        if declared not in (actual, read_as.get(actual)):
            errors.append(f"{field.name} is {actual}, not {declared}")
    if errors:
        raise SchemaMismatch(f"{table.name}: {'; '.join(errors)}")


def build_sentinel_schema(table: Table) -> StructType:
    """Build a read schema that fills missing columns with sentinel values.

    Inputs to `validate_no_missing_columns` and `guard_missing_columns` must be read with it.
    """
    schema = StructType()
    for field in table.schema:
        schema.add(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": _get_sentinel(field)},
        )
    return schema


def validate_no_missing_columns(table: Table, sentinel_df: DataFrame) -> None:
    """Raise SchemaMismatch if any file is missing a column.

    Spark uses column statistics to skip files that have every column.
    """
    missing_flags = [_is_missing(field) for field in table.schema]
    invalid_row = (
        sentinel_df.where(reduce(operator.or_, missing_flags))
        .select(missing_flags)
        .first()
    )
    if invalid_row is not None:
        raise SchemaMismatch(
            _format_missing_column_error(table, table.schema[invalid_row.index(True)])
        )


def guard_missing_columns(table: Table, sentinel_df: DataFrame) -> DataFrame:
    """Select the declared columns, failing any job that uses a column missing from a file."""
    return sentinel_df.select(
        *(
            F.when(
                _is_missing(field),
                F.raise_error(_format_missing_column_error(table, field)),
            )
            .otherwise(F.col(field.name))
            .alias(field.name)
            for field in table.schema
        )
    )


@contextmanager
def reporting_absences() -> Iterator[None]:
    """Re-raise streaming failures caused by `guard_missing_columns` as SchemaMismatch."""
    try:
        yield
    except PySparkException as error:
        error_match = re.search(
            r"_EXCEPTION\] (\w+: \w+ is missing from a file)", str(error)
        )
        if error_match is None:
            raise
        raise SchemaMismatch(error_match.group(1)) from error


def _get_sentinel(field: StructField) -> str:
    return _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]


def _is_missing(field: StructField) -> Column:
    return F.expr(f"{field.name} = {_get_sentinel(field)}")


def _format_missing_column_error(table: Table, field: StructField) -> str:
    return f"{table.name}: {field.name} is missing from a file"
