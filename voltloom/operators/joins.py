"""Skew-tolerant join helpers for enriching and filtering rows.

No input is broadcast without a size check. The locations table grows with the fleet, so Spark
broadcasts it only while it is below `spark.sql.autoBroadcastJoinThreshold`. Above that, both sides
are shuffled and adaptive query execution (AQE) splits the skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 200_000
# The Bloom filter uses one 64-bit word per `_KEYS_PER_WORD` keys, capped at 8 MB.
FILTER_WORDS = 1 << 20
_KEYS_PER_WORD = 4


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `row_count` is at most `BROADCAST_ROWS`. Assumes narrow rows."""
    return F.broadcast(rows) if row_count <= BROADCAST_ROWS else rows


def hint_hash_join(keys: DataFrame, row_count: int) -> DataFrame:
    """Hint a hash join on distinct `keys` to avoid sorting: broadcast if small, else shuffle."""
    return keys.hint("broadcast" if row_count <= BROADCAST_ROWS else "shuffle_hash")


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match one of the distinct `keys`.

    `keys` is counted first, so materialise it to avoid recomputation. The key columns must have
    the same names and types on both sides.

    If there are too many keys to broadcast, a Bloom filter drops most unmatched rows before the
    shuffle. Its false positive rate rises beyond a few million keys, but the semi-join is exact.
    """
    key_count = keys.count()
    if key_count > BROADCAST_ROWS:
        rows = _apply_bloom_filter(
            rows, keys, min(key_count // _KEYS_PER_WORD + 1, FILTER_WORDS)
        )
    return rows.join(hint_hash_join(keys, key_count), keys.columns, "left_semi")


def with_location(rows: DataFrame, locations: DataFrame, *columns: str) -> DataFrame:
    """Add or replace `columns` by left-joining `locations`; unmatched transformers get nulls."""
    location_lookup = locations.select("transformer_id", *columns)
    return rows.drop(*columns).join(location_lookup, "transformer_id", "left")


def lookup(rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join `lookup_df`, which must have one row per key, using null-safe equality on `keys`.

    Use this to join an aggregate back to its source rows. With plain equality, Spark would run the
    final aggregation in the join stage, which prevents skew join optimisation. The null-safe
    condition forces a separate shuffle on each side, so AQE can split skewed partitions.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, "left"
    ).drop(*key_aliases.values())


def _apply_bloom_filter(rows: DataFrame, keys: DataFrame, words: int) -> DataFrame:
    """Pre-filter `rows` with a Bloom filter on `keys`, keeping all matches and some false positives.

    The filter has `words` 64-bit words, and each key sets four bits in one of them.
    """
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.shiftrightunsigned(key_hash, 24) % words
    bitmask = F.lit(0)
    for shift in range(0, 24, 6):
        bit_index = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        bitmask = bitmask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (F.col("_word") == word_index) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")
