"""Partition sizing and skew handling, with a distributed fallback for groups too large for a single task."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.operators.joins import skew_join, broadcast_if_small
from airshed.workspace import materialize

MAX_ROWS_IN_TASK = 200_000
ROWS_PER_SHUFFLE_TASK = 1_000_000

Transform = Callable[[DataFrame], DataFrame]


def estimate_num_partitions(df: DataFrame, n_rows: int | None = None) -> int:
    """Estimate the partition count for sorting or grouping narrow rows. Counts ``df`` unless ``n_rows`` is given.

    Adaptive query execution only coalesces the session's shuffle partitions, so their size grows with the input.
    """
    n_rows = df.count() if n_rows is None else n_rows
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_rows / ROWS_PER_SHUFFLE_TASK),
    )


def route_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    in_task: Transform,
    across_tasks: Transform,
    max_rows: int | None = None,
) -> DataFrame:
    """Apply ``in_task`` to groups that fit in one task and ``across_tasks`` to oversized groups.

    Group sizes are counted eagerly, using column pruning and map-side aggregation. ``keys`` must not be null.
    """
    oversized_keys = (
        df.groupBy(*keys)
        .count()
        .filter(F.col("count") > (max_rows or MAX_ROWS_IN_TASK))
        .select(*keys)
    )
    oversized_keys = materialize(oversized_keys, "oversized-groups")
    n_oversized = oversized_keys.count()
    if n_oversized == 0:
        return in_task(df)
    oversized_keys = broadcast_if_small(oversized_keys, n_oversized)
    small_groups, large_groups = (
        skew_join(df, oversized_keys, keys, how) for how in ("left_anti", "left_semi")
    )
    return in_task(small_groups).unionByName(across_tasks(large_groups))
