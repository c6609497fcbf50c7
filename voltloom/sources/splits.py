"""Read telemetry in splits small enough to fit in task memory once decompressed.

A task that writes day partitions sorts its whole split, and one that deduplicates holds it in a
hash table. Readings take ten times their on-disk size there, over a gigabyte for a default split.
"""

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltloom.sources import files

SPLIT_BYTES = 32 * 2**20

# Spark cannot split one map task's output for a single shuffle key, so partition keys are salted.
_SALT_BUCKETS = 16
_SPLIT_SIZE_SETTING = "spark.sql.files.maxPartitionBytes"
_ADVISORY_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def read_in_small_splits(
    spark: SparkSession, load: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Call `load` with splits capped at `SPLIT_BYTES` and return the result bound to `spark`.

    Spark takes the split size from the session that opened the files, and rereads it for each
    micro-batch. Opening them in a separate session leaves the caller's configuration unchanged.
    """
    reader_session = _create_size_capped_session(spark, _SPLIT_SIZE_SETTING)
    view_name = f"voltloom_{uuid.uuid4().hex}"
    load(reader_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def any_file_exceeds_split(spark: SparkSession, path: str) -> bool:
    """Return whether any file at or below `path` is larger than `SPLIT_BYTES`.

    One task may have to read such a file whole: Spark cannot split row groups or compressed text.
    """
    _, total_bytes, _ = files.get_fingerprint(spark, path)
    if total_bytes <= SPLIT_BYTES:
        return False
    return (
        not spark.read.load(path, "binaryFile")
        .where(F.col("length") > SPLIT_BYTES)
        .isEmpty()
    )


def rebalance_by_partition(rows: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Rebalance rows into tasks of Spark's advisory size, each covering few table partitions."""
    salted_df = rows.withColumn(
        "_share", F.pmod(F.xxhash64(*rows.columns), F.lit(_SALT_BUCKETS))
    )
    return salted_df.hint("rebalance", *map(F.col, [*partition_cols, "_share"])).drop(
        "_share"
    )


def create_small_task_session(spark: SparkSession, partitions: int) -> SparkSession:
    """Create a session configured like `spark`, with at least `partitions` shuffle partitions.

    It coalesces small shuffle partitions and small files into tasks of at most `SPLIT_BYTES`.
    """
    session = _create_size_capped_session(
        spark, _SPLIT_SIZE_SETTING, _ADVISORY_SIZE_SETTING
    )
    session.conf.set(
        _PARTITIONS_SETTING, max(partitions, int(spark.conf.get(_PARTITIONS_SETTING)))
    )
    return session


def _create_size_capped_session(spark: SparkSession, *sizes: str) -> SparkSession:
    """Create a session configured like `spark`, capping the `sizes` settings at `SPLIT_BYTES`."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    for key in sizes:
        session.conf.set(key, min(SPLIT_BYTES, _parse_bytes(spark.conf.get(key))))
    return session


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)
