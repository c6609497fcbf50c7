"""Table storage: plain Parquet directories at `ROOT/LAYER/NAME` that any Spark job can read."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from voltloom.functions.clock import utc_date
from voltloom.sources import files, scratch
from voltloom.sources.catalog import INGESTION_TIME_COLUMN, Table, UnknownTable
from voltloom.sources.splits import any_file_exceeds_split, read_in_small_splits

TABLE_FORMAT = "parquet"


def select_stored_columns(table: Table, rows: DataFrame) -> DataFrame:
    """Select the table's `stored_columns`, deriving the `day` partition column if needed."""
    day_cols = [utc_date(table.filed_by).alias("day")] if table.filed_by else []
    return rows.select(*table.schema.names, *day_cols)


def get_partition_path(table: Table) -> Column:
    """Return each row's relative partition path. Partition values must be dates or numbers."""
    return F.concat_ws(
        "/", *(F.concat(F.lit(f"{name}="), name) for name in table.folders)
    )


@dataclass(frozen=True)
class Warehouse:
    """The tables under one storage root. Each table must have a single writer at a time."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Self:
        """Return the warehouse at `root`, or an empty one in scratch space if no root is given."""
        return cls(spark, root or scratch.new_scratch_path(spark))

    def path(self, table: Table) -> str:
        """Return the table's data directory."""
        return f"{self.root}/{table.layer}/{table.name}"

    def progress_path(self, table: Table) -> str:
        """Return the directory where the table's writer records its progress."""
        return f"{self.root}/_progress/{table.layer}/{table.name}"

    def has(self, table: Table) -> bool:
        """Return whether the table's data directory exists."""
        return files.exists(self.spark, self.path(table))

    def is_streamed(self, table: Table) -> bool:
        """Return whether the table is written by a streaming file sink.

        Readers of such a table see only the files listed in the sink's metadata log.
        """
        return files.exists(self.spark, f"{self.path(table)}/_spark_metadata")

    def read(self, table: Table) -> DataFrame:
        """Read the table's current contents."""
        return self.read_stored(table).select(table.schema.names)

    def read_stored(self, table: Table) -> DataFrame:
        """Read the table including its `day` column, if any, to allow partition pruning."""
        if table.layer == "landing":
            raise UnknownTable(
                f"{table.name} lies in the landing area, not in {self.root}"
            )
        if not self.has(table):
            raise UnknownTable(f"{table.name} has not been built in {self.root}")
        return self.spark.read.load(
            self.path(table), TABLE_FORMAT, table.stored_columns
        )

    def read_folders(self, table: Table, partitions: Iterable[str]) -> DataFrame:
        """Read `partitions` (paths from `get_partition_path`) without listing any others."""
        paths = [f"{self.path(table)}/{partition}" for partition in partitions]
        existing_paths = [path for path in paths if files.exists(self.spark, path)]
        if not existing_paths:
            return self.empty(table)
        reader = self.spark.read.option("basePath", self.path(table))
        return reader.load(existing_paths, TABLE_FORMAT, table.stored_columns).select(
            table.schema.names
        )

    def arrived_after(self, table: Table, cutoff: datetime) -> DataFrame:
        """Return bronze or fact rows ingested after `cutoff`, pruning earlier day partitions."""
        predicate = (F.col("day") >= utc_date(F.lit(cutoff))) & (
            F.col(INGESTION_TIME_COLUMN) > cutoff
        )
        return self.read_stored(table).where(predicate).select(table.schema.names)

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return self.read(table) if self.has(table) else self.empty(table)

    def empty(self, table: Table) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in table.schema
        ]
        return self.spark.range(0).select(columns).limit(0)

    def stream(self, table: Table, batch_bytes: int | None = None) -> DataFrame:
        """Stream an append-only table in micro-batches of up to roughly `batch_bytes`."""

        def load(spark: SparkSession) -> DataFrame:
            reader = spark.readStream.options(**files.stream_options(batch_bytes))
            return reader.load(self.path(table), TABLE_FORMAT, table.stored_columns)

        return read_in_small_splits(self.spark, load).select(table.schema.names)

    def has_large_files(self, table: Table) -> bool:
        """Return whether the table has a file that may be too large for one task."""
        return any_file_exceeds_split(self.spark, self.path(table))

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the whole table with `rows`. Supports at most one partition column.

        The old data stays readable while the job runs and is preserved if it fails. Spark does
        this only for dynamic partition overwrites, so an unpartitioned table is written as a
        single partition, `current=true`.

        Rows are rebalanced by partition first, as every task would otherwise write a small file to
        each date partition. Spark splits a partition that is too large for one task.
        """
        rows = select_stored_columns(table, rows)
        (partition_col,) = table.folders or ["current"]
        if table.folders:
            rows = rows.hint("rebalance", F.col(partition_col))
        else:
            rows = rows.withColumn(partition_col, F.lit(True))
        old_partitions = {
            name
            for name in files.list_names(self.spark, self.path(table))
            if "=" in name
        }
        if not old_partitions:
            self._swap_in(table, rows, [partition_col])
            return
        observation = Observation()
        partition_path = F.concat(F.lit(f"{partition_col}="), partition_col)
        written_partitions = F.array_join(F.collect_set(partition_path), " ").alias(
            "folders"
        )
        self._swap_in(
            table, rows.observe(observation, written_partitions), [partition_col]
        )
        for stale_partition in old_partitions.difference(
            observation.get["folders"].split()
        ):
            self._overwrite_folder(
                table, stale_partition, self.empty(table).drop(partition_col)
            )

    def replace_partitions(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the partitions present in `rows`. A failed job leaves them all unchanged."""
        if not table.folders:
            raise ValueError(f"{table.name} has no partitions")
        if self.is_streamed(table):
            raise ValueError(
                f"A stream keeps {table.name}, so readers would not see other rows"
            )
        self._swap_in(table, select_stored_columns(table, rows), table.folders)

    def initialise(self, table: Table, rows: DataFrame) -> None:
        """Initialise the table with `rows`, deleting any existing data before the write."""
        writer = rows.select(table.schema.names).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.save(
            self.path(table), TABLE_FORMAT, "overwrite", list(table.partitioned_by)
        )

    def write_batch(self, table: Table, batch_id: int, rows: DataFrame) -> None:
        """Write `rows` idempotently by overwriting the partition `batch=<batch_id>`."""
        self._overwrite_folder(table, f"batch={batch_id}", rows)

    def register(self, *tables: Table) -> None:
        """Register each table's current contents as a temporary view in this session."""
        for table in tables:
            self.read(table).createOrReplaceTempView(table.name)

    def _overwrite_folder(self, table: Table, partition: str, rows: DataFrame) -> None:
        rows.write.save(f"{self.path(table)}/{partition}", TABLE_FORMAT, "overwrite")

    def _swap_in(
        self, table: Table, rows: DataFrame, partition_cols: list[str]
    ) -> None:
        writer = rows.write.option("partitionOverwriteMode", "dynamic")
        writer.save(self.path(table), TABLE_FORMAT, "overwrite", partition_cols)
