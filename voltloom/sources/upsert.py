"""Exactly-once upserts into a partitioned table, rewriting only the affected partitions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltloom.sources import files
from voltloom.sources.catalog import Table
from voltloom.sources.warehouse import Warehouse, get_partition_path

# The partition layout of existing tables depends on this value; do not change it while they exist.
NUM_BUCKETS = 8


def transformer_bucket() -> Column:
    """Return the hash bucket of transformer_id, so that updates rewrite only affected buckets."""
    return F.pmod(F.hash("transformer_id"), F.lit(NUM_BUCKETS))


@dataclass(frozen=True)
class UpsertTable:
    """A table with idempotent updates: each update ID is applied at most once.

    Overwriting several partitions is not atomic, so an update first stages their new contents in
    the table's progress directory. If it is interrupted after staging, the next update republishes
    the staged rows before reading the table.
    """

    warehouse: Warehouse
    table: Table

    def needs(self, update_id: str) -> bool:
        """Recover any interrupted update, then return whether `update_id` is still unapplied."""
        spark = self.warehouse.spark
        for dir_name in files.list_names(spark, self._path("staged")):
            staged_id = unquote(dir_name.partition("-")[2])
            staging_dir = self._path("staged", dir_name)
            if files.exists(
                spark, f"{staging_dir}/_COMPLETE"
            ) and not self._has_applied(staged_id):
                self._publish(staged_id, staging_dir)
        return not self._has_applied(update_id)

    def read(self) -> DataFrame:
        """Read the table as of its last committed update."""
        if self._is_new():
            return self.warehouse.empty(self.table)
        return self.warehouse.read(self.table)

    def read_around(self, changes_df: DataFrame) -> DataFrame:
        """Read the partitions affected by `changes_df`, collecting their paths to the driver."""
        partition_paths = (
            changes_df.select(get_partition_path(self.table)).distinct().collect()
        )
        return self.warehouse.read_folders(
            self.table, (path for (path,) in partition_paths)
        )

    def upsert(
        self, update_id: str, changes_df: DataFrame, keys: Sequence[str]
    ) -> None:
        """Insert `changes_df`, replacing existing rows with the same non-null keys."""

        def upsert_rows(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return existing_df.join(new_df, list(keys), "left_anti").unionByName(new_df)

        self.merge(update_id, changes_df.select(self.table.schema.names), upsert_rows)

    def merge(
        self,
        update_id: str,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the affected partitions with `merge_fn(existing_df, changes_df)`."""
        if not self.needs(update_id):
            return
        if self._is_new():
            self.rewrite(update_id, merge_fn(self.read(), changes_df))
            return
        changes_df.persist()
        try:
            self.rewrite(update_id, merge_fn(self.read_around(changes_df), changes_df))
        finally:
            changes_df.unpersist()

    def rewrite(self, update_id: str, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`. Callers must check `needs(update_id)` first."""
        spark = self.warehouse.spark
        # Rebalancing coalesces a small partition into one file and splits a large one.
        df = df.select(self.table.schema.names).hint(
            "rebalance", *self.table.partitioned_by
        )
        if self._is_new():
            # Skip staging: there is no data to lose yet, and a retry starts from an empty table.
            self.warehouse.initialise(self.table, df)
            files.touch(spark, self._receipt(update_id))
            return
        with files.working_folder(
            spark, self._path("staged"), update_id
        ) as staging_dir:
            df.write.parquet(staging_dir)
            files.touch(spark, f"{staging_dir}/_COMPLETE")
            self._publish(update_id, staging_dir)

    def _publish(self, update_id: str, staging_dir: str) -> None:
        spark = self.warehouse.spark
        staged_df = spark.read.schema(self.table.schema).parquet(staging_dir)
        self.warehouse.replace_partitions(self.table, staged_df)
        files.touch(spark, self._receipt(update_id))

    def _is_new(self) -> bool:
        return not files.has_data(self.warehouse.spark, self._path("applied"))

    def _has_applied(self, update_id: str) -> bool:
        return files.exists(self.warehouse.spark, self._receipt(update_id))

    def _receipt(self, update_id: str) -> str:
        return self._path("applied", f"update-{quote(update_id, safe='')}")

    def _path(self, *parts: str) -> str:
        return "/".join((self.warehouse.progress_path(self.table), *parts))
