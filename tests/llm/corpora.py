"""Test helpers for building small synthetic corpora and querying corpus tables with DuckDB."""

import hashlib
import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """a b bytes count digest documents fingerprint found hash id ids key keys layout licence
n_tokens outcome piece position row rows score segment size statistics term tokens value word"""


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame from literal rows via Arrow, so reading it needs no Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return rows.withColumns(dict.fromkeys(CONFLICTING_COLUMNS.split(), F.lit("extra")))


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows and add the conflicting columns."""
    return with_conflicting_columns(table(spark, rows, "doc_id long, text string"))


def generate_text(
    seed: int, words: int, syllables: str = "ta ren mo li sha dun ke or vi pel"
) -> str:
    """Generate sentences of synthetic words built from random syllables."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    generated_words = [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return " ".join(
        " ".join(generated_words[i : i + 9]).capitalize() + "."
        for i in range(0, words, 9)
    )


def sha256(data: str | bytes) -> str:
    """Return the SHA-256 hex digest of bytes or a UTF-8 encoded string."""
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def run_corpus_sql(corpus_dir: Path | str, sql: str) -> pa.Table:
    """Run `sql` in DuckDB with the corpus tables registered as views."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "labels", "conversations", "pages"):
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that no operator in the physical plan runs Python."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("EvalPython", "InPandas", "InArrow")
    )
