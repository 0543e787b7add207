"""As-of join to the nearest timestamp in either direction.

Left rows and right-side candidates are unioned and sorted by time per key and day, which avoids a pairwise join.
Candidates near midnight are replicated to the adjacent day. A day too large for one task is first
aggregated to one row per second and side, and the matches are joined back.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.dates import SECONDS_PER_DAY, to_seconds
from airshed.operators.joins import skew_join
from airshed.operators.skew import route_by_group_size


def join_nearest_in_time(
    left: DataFrame,
    right: DataFrame,
    key: str,
    value_cols: Sequence[str],
    tolerance_seconds: int,
) -> DataFrame:
    """Add a ``nearest`` struct to each left row: the timestamp and ``value_cols`` of its key's closest right row.

    It is null if there is no match within the tolerance. Ties are broken by earliest timestamp, then smallest values.
    Keys and timestamps must not be null.
    """
    ts_seconds = to_seconds("timestamp")
    first_day, row_day, last_day = (
        F.floor((ts_seconds + offset) / SECONDS_PER_DAY)
        for offset in (-tolerance_seconds, 0, tolerance_seconds)
    )
    candidates = right.select(
        key,
        "timestamp",
        F.explode(F.sequence(first_day, last_day)).alias("_day"),
        F.struct("timestamp", *value_cols).alias("_offer"),
    )
    return route_by_group_size(
        left.withColumn("_day", row_day).unionByName(
            candidates, allowMissingColumns=True
        ),
        [key, "_day"],
        in_task=partial(_find_nearest_per_row, key=key, tolerance=tolerance_seconds),
        across_tasks=partial(
            _find_nearest_per_second, key=key, tolerance=tolerance_seconds
        ),
    ).select(*left.columns, "nearest")


def _find_nearest_per_row(timeline: DataFrame, key: str, tolerance: int) -> DataFrame:
    day_window = Window.partitionBy(key, "_day").orderBy(
        "timestamp", F.asc_nulls_last("_offer")
    )
    is_first_in_second = ~F.col("timestamp").eqNullSafe(
        F.lag("timestamp").over(day_window)
    )
    prev_gap = to_seconds("timestamp") - to_seconds("_before.timestamp")
    next_gap = to_seconds("_after.timestamp") - to_seconds("timestamp")
    use_previous = prev_gap <= F.least(next_gap, F.lit(tolerance))
    return (
        timeline.withColumn("_best", F.when(is_first_in_second, F.col("_offer")))
        .withColumns(
            {
                "_before": F.expr("lag(_best) IGNORE NULLS").over(day_window),
                "_after": F.expr("lead(_best) IGNORE NULLS").over(day_window),
            }
        )
        .filter(F.col("_offer").isNull())
        .withColumn(
            "nearest",
            F.when(use_previous, F.col("_before")).when(
                next_gap <= tolerance, F.col("_after")
            ),
        )
        .drop("_offer", "_best", "_before", "_after")
    )


def _find_nearest_per_second(
    timeline: DataFrame, key: str, tolerance: int
) -> DataFrame:
    is_left_row = F.col("_offer").isNull()
    per_second_df = timeline.groupBy(key, "_day", "timestamp", is_left_row).agg(
        F.min("_offer").alias("_offer")
    )
    matches = _find_nearest_per_row(per_second_df, key, tolerance).select(
        key, "timestamp", "nearest"
    )
    return skew_join(
        timeline.filter(is_left_row).drop("_offer"), matches, [key, "timestamp"]
    )
