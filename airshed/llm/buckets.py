"""Lookups in a hash-bucketed table. Each block of texts shuffles one packed row per bucket instead of one per entry."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def hash_to_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Assign each 64-bit key to a bucket using Fibonacci hashing."""
    buckets = keys.view(np.uint64) * _GOLDEN_RATIO
    buckets >>= 32
    buckets *= n_buckets
    buckets >>= 32
    return buckets.astype(np.min_scalar_type(n_buckets))


def sort_by_bucket(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stable sort indices of ``buckets``, the distinct bucket IDs, and their offsets in sorted order."""
    sizes = np.bincount(buckets)
    return (
        np.argsort(buckets, kind="stable"),
        np.flatnonzero(sizes),
        np.append(0, np.cumsum(sizes[sizes > 0])),
    )


def cogroup_lookup(
    requests_df: DataFrame,
    lookup_df: DataFrame,
    n_salts: int,
    lookup_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup ``requests_df`` and ``lookup_df`` by ``bucket`` and apply ``lookup_fn`` to each group.

    Either side may be empty. Each bucket's requests are salted by ``block`` to spread them over ``n_salts`` tasks.
    """
    salts = F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    replicated_df = lookup_df.withColumnRenamed("bucket", "for_bucket").withColumn(
        "for_share", salts
    )
    return (
        requests_df.withColumn("share", F.pmod(F.hash("block"), F.lit(n_salts)))
        .groupBy("bucket", "share")
        .cogroup(replicated_df.groupBy("for_bucket", "for_share"))
        .applyInArrow(lookup_fn, schema)
    )
