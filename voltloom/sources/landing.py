"""The landing zone: three append-only telemetry logs and two manually maintained lookup tables."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from voltloom.concurrency import run_concurrently
from voltloom.sources import files, schema_checks
from voltloom.sources.catalog import Table
from voltloom.sources.formats import FORMATS, PARQUET, FileFormat
from voltloom.sources.schema_checks import SchemaMismatch, validate_schema
from voltloom.sources.splits import any_file_exceeds_split, read_in_small_splits


@dataclass(frozen=True)
class Landing:
    """A directory that stores each input as `NAME.FORMAT`, either a file or a directory of files.

    Each input can use a different format. New logs are created in `new_format`.
    """

    spark: SparkSession
    root: str
    new_format: FileFormat = PARQUET

    def locate(self, table: Table) -> tuple[str, FileFormat]:
        """Return an input's path and file format."""
        stem = f"{self.root}/{table.name}"
        formats = [
            kind for kind in FORMATS if files.exists(self.spark, f"{stem}.{kind.name}")
        ]
        if len(formats) > 1:
            raise SchemaMismatch(f"{table.name} has landed in more than one format")
        kind = formats[0] if formats else self.new_format
        return f"{stem}.{kind.name}", kind

    def read(self, table: Table) -> DataFrame:
        """Read all landed rows with the declared schema.

        A typed input is rejected if any file is missing a column, which would read as nulls.
        """
        path, kind = self.locate(table)
        if kind.is_typed and files.has_data(self.spark, path):
            _validate_all_files(
                self.spark, table, path, kind, files.get_fingerprint(self.spark, path)
            )
        df = self.spark.read.load(path, kind.name, table.schema, **kind.read_options)
        return df.select(table.schema.names)

    def stream(self, table: Table, batch_bytes: int | None = None) -> DataFrame:
        """Stream a log with the declared schema, in micro-batches of up to roughly `batch_bytes`.

        Without a batch size, all pending files form one batch, so a watermark drops none of their
        rows as late. For typed formats, the first file's schema is validated up front. Any other
        file with a type mismatch, or missing a referenced column, fails the batch that reads it.
        """
        path, kind = self.locate(table)
        if kind.is_typed and files.has_data(self.spark, path):
            _validate_first_file(
                self.spark, table, path, kind, files.get_fingerprint(self.spark, path)
            )
        if files.is_file(self.spark, path):
            # Spark streams only from directories and globs, so match the single file with a glob.
            path = f"{self.root}/{{{table.name}}}.{kind.name}"
        options = files.stream_options(batch_bytes) | dict(kind.read_options)

        def load(spark: SparkSession) -> DataFrame:
            reader = spark.readStream.format(kind.name).options(**options)
            if not kind.is_typed:
                return reader.load(path, schema=table.schema).select(table.schema.names)
            sentinel_df = reader.load(
                path, schema=schema_checks.build_sentinel_schema(table)
            )
            return schema_checks.guard_missing_columns(table, sentinel_df)

        return read_in_small_splits(self.spark, load)

    def has_large_files(self, table: Table) -> bool:
        """Return whether a log has a file that may be too large for one task."""
        return any_file_exceeds_split(self.spark, self.locate(table)[0])

    def create(self, table: Table) -> None:
        """Create an empty log directory, so that it can be read before any data lands."""
        path, _ = self.locate(table)
        files.create_directory(self.spark, path)

    def append(self, table: Table, batch_df: DataFrame) -> bool:
        """Append a batch to a log as new files. Return False without writing if it is empty."""
        validate_schema(table, batch_df.schema, read_as={})
        if batch_df.isEmpty():
            return False
        path, kind = self.locate(table)
        writer = batch_df.select(table.schema.names).write
        writer.save(path, kind.name, "append", **kind.write_options)
        return True

    def deliver(self, batches: Mapping[Table, DataFrame]) -> None:
        """Append one batch to each of several logs concurrently."""
        run_concurrently(
            self.spark, lambda table: self.append(table, batches[table]), batches
        )


@lru_cache(maxsize=256)
def _validate_first_file(
    spark: SparkSession, table: Table, path: str, kind: FileFormat, version: tuple
) -> None:
    """Validate the column names and types in one file's footer. Cached per input `version`."""
    validate_schema(table, spark.read.load(path, kind.name).schema, kind.read_as)


@lru_cache(maxsize=256)
def _validate_all_files(
    spark: SparkSession, table: Table, path: str, kind: FileFormat, version: tuple
) -> None:
    """Validate that no file is missing a column. Cached per input `version`."""
    _validate_first_file(spark, table, path, kind, version)
    if not files.is_file(spark, path):
        sentinel_df = spark.read.load(
            path, kind.name, schema_checks.build_sentinel_schema(table)
        )
        schema_checks.validate_no_missing_columns(table, sentinel_df)
