"""Join helpers for large inputs and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if ``n_rows``, a guaranteed upper bound, is within the limit. Assumes narrow rows."""
    return F.broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def skew_join(
    df: DataFrame, per_key_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``per_key_df`` onto ``df`` so that a hot key can be split across several tasks.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle and nothing
    downstream relies on its partitioning. A plain join next to an aggregation on the same keys meets neither condition.
    Adding a hash of the keys as an extra join key restores both; a small side is still broadcast at runtime.
    """
    key_hash = F.xxhash64(*keys)
    left, right = (side.withColumn("_key_hash", key_hash) for side in (df, per_key_df))
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")
