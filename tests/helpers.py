"""Test helpers for order-independent row comparison and DuckDB queries over a landing directory."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from voltloom.sources.catalog import Table
from voltloom.sources.warehouse import Warehouse

INPUT_TABLES = (
    "meter_readings",
    "transformer_snapshots",
    "grid_events",
    "transformer_locations",
    "tariffs",
)

Rows = DataFrame | pa.Table | Iterable[tuple]


def collect_sorted_rows(result: Rows, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(result, key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert multiset equality. Doubles may differ by summation error, far below any rounding step."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, landing_dir: Path | str, sql: str) -> int:
    """Assert that `df` matches DuckDB's columns, types and rows for `sql`. Return the row count."""
    actual = df.toArrow()
    expected = run_duckdb(landing_dir, sql)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual, expected)
    return actual.num_rows


def run_duckdb(landing_dir: Path | str, sql: str) -> pa.Table:
    """Run `sql` in a UTC DuckDB session with the five input tables registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            path = Path(landing_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return pa.table(connection.sql(sql))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, raising the metadata length limit to show scan filters in full."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def data_files(folder: Path | str) -> set[tuple[Path, int]]:
    """Return (path, mtime) for each Parquet file under `folder`, for detecting rewrites."""
    files = Path(folder).rglob("*.parquet")
    return {(path, path.stat().st_mtime_ns) for path in files if path.is_file()}


def delete_last_commit(warehouse: Warehouse, table: Table) -> None:
    """Simulate a table's stream crashing after writing its last batch but before committing it."""
    commits_dir = Path(warehouse.progress_path(table), "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    return (1, round(value + 1e-9 * math.pi, 6) if isinstance(value, float) else value)


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, (float, int)):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return found == wanted
