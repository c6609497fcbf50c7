"""Session settings that limit executor off-heap memory usage when processing text.

Spark sends a Python worker 10,000 rows per batch. For documents that is tens of megabytes, and
the JVM and the worker each hold several copies. Parquet's vectored reads add native buffers as
large as a text column. Spark neither tracks nor spills this memory, and the allocators retain
much of it after the task ends, so it accumulates across a chain of operators.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

from voltloom.llm.arrays import SLICE_BYTES

SMALL_BUFFER_CONFIG = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES),
    "parquet.hadoop.vectored.io.enabled": "false",
}


def configure_small_buffers(spark: SparkSession) -> list[str]:
    """Apply the `SMALL_BUFFER_CONFIG` entries not yet set on the session and return their keys.

    The settings are not reverted, because Spark reads them at execution time rather than when a
    DataFrame is defined.
    """
    configured_keys = {key.removeprefix("spark.hadoop.") for key in spark.conf.getAll}
    missing_keys = [key for key in SMALL_BUFFER_CONFIG if key not in configured_keys]
    for key in missing_keys:
        spark.conf.set(key, SMALL_BUFFER_CONFIG[key])
    return missing_keys


@contextmanager
def small_buffers(spark: SparkSession) -> Iterator[None]:
    """Apply `configure_small_buffers` for the duration of a `with` block."""
    with ExitStack() as stack:
        for key in configure_small_buffers(spark):
            stack.callback(spark.conf.unset, key)
        yield
