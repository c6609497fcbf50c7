"""Intermediate tables written to the cluster's shared storage so they survive executor loss."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from voltloom.sources import files
from voltloom.sources.scratch import get_scratch_root

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames as temporary tables, deleted on exit."""
    with files.working_folder(spark, get_scratch_root(spark), "corpus") as scratch_dir:
        table_ids = itertools.count()
        yield lambda df: materialize(df, f"{scratch_dir}/{next(table_ids)}")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet table and read it back.

    Upstream shuffle files are not needed after the write, so shuffle cleanup is enabled to free
    their disk space immediately instead of waiting for garbage collection.
    """
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
