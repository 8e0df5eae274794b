"""Skew-tolerant joins that broadcast only tables known to be small."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

MAX_BROADCAST_BYTES = 64 * 2**20
# Maximum number of 64-bit key hashes to broadcast; each hash table entry takes about 48 bytes.
MAX_BROADCAST_KEYS = MAX_BROADCAST_BYTES // 48
# Maximum keys per bucket for a hash join. Unlike a sort, a task's hash table cannot spill to disk.
MAX_HASHED_KEYS = 250_000


def lookup_join(
    rows: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup ``table`` that has one row per key and the same key type.

    No broadcast is forced: Spark broadcasts ``table`` if it is under the session's threshold, and otherwise AQE splits
    skewed partitions. AQE does so only when both join sides come directly from a shuffle and no downstream step relies
    on the partitioning, which rules out a table just deduplicated by ``key``. Adding the key's hash as a join key
    leaves the result unchanged but forces dedicated shuffles, so the skew join optimisation always applies.
    """
    hash_col = f"_hash_of_{key}"
    hash_expr = f"hash({key}) AS {hash_col}"
    return (
        rows.selectExpr("*", hash_expr)
        .join(table.selectExpr("*", hash_expr), [key, hash_col], how)
        .drop(hash_col)
    )


def broadcast_if_small(table: DataFrame, measured_bytes: float) -> DataFrame:
    """Add a broadcast hint if the measured size is within the limit. Use when Spark cannot estimate the size."""
    return broadcast(table) if measured_bytes <= MAX_BROADCAST_BYTES else table


def prefilter_by_join_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], key_count: int
) -> DataFrame:
    """Prefilter a large table at scan time, before a join with ``keys_df`` (``key_count`` rows) shuffles it.

    All matching rows are kept, but false positives are possible, so the join is still required. Hashes are broadcast
    instead of keys because they have a fixed size. Above :data:`MAX_BROADCAST_KEYS`, no filter is applied.
    """
    if key_count > MAX_BROADCAST_KEYS:
        return rows
    hashes = broadcast(keys_df.select(xxhash64(*keys).alias("wanted_hash")))
    return rows.join(hashes, xxhash64(*keys) == col("wanted_hash"), "left_semi")


def filter_by_bucketed_keys(
    rows: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    keys_per_bucket: float,
    how: str,
) -> DataFrame:
    """Filter ``rows`` with a ``left_semi`` or ``left_anti`` join against the identically bucketed ``keys_df``.

    Each task reads the same bucket of both sides, so there is no shuffle and a broadcast would only add traffic.
    """
    join_strategy = "shuffle_hash" if keys_per_bucket <= MAX_HASHED_KEYS else "merge"
    return rows.join(keys_df.select(*keys).hint(join_strategy), list(keys), how)
