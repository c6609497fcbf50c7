"""Corpus table loading and shared handling of null, malformed and duplicate rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltloom.operators.joins import broadcast_if_small


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read `{name}.parquet` under `base_path` on any file system that Spark supports."""
    return spark.read.parquet(f"{base_path}/{name}.parquet")


def normalize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the deterministic one-third split held out from training."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def deduplicate_by_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Deduplicate on `key`, keeping the row with the greatest value in the `order_by` column.

    The key must be narrow and non-null. It is scanned on its own first, which avoids shuffling
    the wide rows when few keys are duplicated.
    """
    duplicate_keys = df.groupBy(key).count().where(F.col("count") > 1).select(key)
    duplicate_count = duplicate_keys.count()
    if duplicate_count == 0:
        return df
    duplicate_keys = broadcast_if_small(duplicate_keys, duplicate_count)
    row = F.struct("*")
    max_row = F.max_by(row, F.struct(order_by, F.to_json(row))).alias("row")
    deduplicated = (
        _filter_by_keys(df, duplicate_keys, key, "left_semi")
        .groupBy(key)
        .agg(max_row)
        .select("row.*")
    )
    return _filter_by_keys(df, duplicate_keys, key, "left_anti").union(deduplicated)


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Make `doc_id` a unique key, for operators that split and reassemble documents.

    Rows with a null id are dropped, since results could not reference them. For duplicate ids,
    the row with the lexicographically greatest text is kept.
    """
    return deduplicate_by_key(
        documents.where(F.col("doc_id").isNotNull()), "doc_id", "text"
    )


def prepare_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, applying `normalize_text` and `deduplicate_by_doc_id`."""
    doc_id = F.col("doc_id").cast("long")
    text = normalize_text("text")
    return deduplicate_by_doc_id(
        documents.select(doc_id.alias("doc_id"), text.alias("text"))
    )


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose id is not in `excluded`.

    `excluded` is counted before the join, so materialize it first to avoid recomputation.
    """
    ids = excluded.select("doc_id")
    return _filter_by_keys(
        documents, broadcast_if_small(ids, ids.count()), "doc_id", "left_anti"
    )


def _filter_by_keys(df: DataFrame, keys: DataFrame, key: str, how: str) -> DataFrame:
    """Apply a semi or anti join that preserves column order, unlike a join by column name."""
    join_condition = F.col(f"rows.{key}") == F.col(f"keys.{key}")
    return df.alias("rows").join(keys.alias("keys"), join_condition, how)
