"""Run detection, sessionization and row numbering over each key's time series.

A window partitioned only by sensor would put all of the busiest sensor's readings in one task. These operators
process time buckets first, then apply the per-key window to only one or two summary rows per bucket.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.dates import to_seconds
from airshed.operators.skew import estimate_num_partitions

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def find_constant_runs(
    df: DataFrame, key: str, value_cols: Sequence[str], min_length: int = 1
) -> DataFrame:
    """Find each key's maximal runs of consecutive timestamps over which ``value_cols`` are constant.

    Rows with the same key and timestamp are deduplicated, keeping the one with the smallest values.
    Returns the key, ``start_time``, ``end_time``, ``length`` (in timestamps) and ``value_cols``. The input is counted
    eagerly so that larger inputs get more partitions rather than larger ones.
    """
    n_partitions = estimate_num_partitions(df)
    df = df.repartition(n_partitions, key, "timestamp")
    deduplicated_df = df.groupBy(key, "timestamp").agg(
        F.min(F.struct(*value_cols)).alias("state")
    )
    intraday_runs = _find_intraday_runs(deduplicated_df, key, n_partitions)

    # Only a day's first and last runs can extend into another day. The rest stay partitioned by day.
    at_day_boundary = F.col("opens_day") | F.col("closes_day")
    merge_window = Window.partitionBy(key, "lane").orderBy("start_time")
    continues_run = F.col("opens_day") & F.col("state").eqNullSafe(
        F.lag("state").over(merge_window)
    )
    return (
        intraday_runs.filter(at_day_boundary | (F.col("length") >= min_length))
        .withColumn("lane", F.when(~at_day_boundary, F.col("day")))
        .repartition(n_partitions, key, "lane")
        .withColumn("starts_run", ~continues_run)
        .withColumn(
            "run",
            F.count_if("starts_run").over(merge_window.rowsBetween(*_CUMULATIVE_FRAME)),
        )
        .groupBy(
            key,
            "lane",
            "run",
            *(F.col("state")[name].alias(name) for name in value_cols)
        )
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("length").alias("length"),
        )
        .filter(F.col("length") >= min_length)
        .select(key, "start_time", "end_time", "length", *value_cols)
    )


def _find_intraday_runs(df: DataFrame, key: str, n_partitions: int) -> DataFrame:
    day_window = Window.partitionBy(key, "day").orderBy("timestamp")
    return (
        df.withColumn("day", F.to_date("timestamp"))
        .repartition(n_partitions, key, "day")
        .withColumns(
            {
                "changed": ~F.col("state").eqNullSafe(F.lag("state").over(day_window)),
                "opens_day": F.lag("timestamp").over(day_window).isNull(),
                "closes_day": F.lead("timestamp").over(day_window).isNull(),
            }
        )
        .withColumn(
            "piece",
            F.count_if("changed").over(day_window.rowsBetween(*_CUMULATIVE_FRAME)),
        )
        .groupBy(key, "day", "piece", "state")
        .agg(
            F.min("timestamp").alias("start_time"),
            F.max("timestamp").alias("end_time"),
            F.count("*").alias("length"),
            F.bool_or("opens_day").alias("opens_day"),
            F.bool_or("closes_day").alias("closes_day"),
        )
    )


def with_position_and_next_time(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Add ``position`` (1-based row number) and ``next_time`` within each key. ``time_col`` must be unique per key."""
    df = df.withColumn("_day", F.to_date(time_col))
    key_window = Window.partitionBy(key).orderBy("_day")
    day_offsets = (
        df.groupBy(key, "_day")
        .agg(F.count("*").alias("n"), F.min(time_col).alias("first"))
        .select(
            key,
            "_day",
            (
                F.sum("n").over(key_window.rowsBetween(*_CUMULATIVE_FRAME)) - F.col("n")
            ).alias("position"),
            F.lead("first").over(key_window).alias("next_time"),
        )
    )
    day_window = Window.partitionBy(key, "_day").orderBy(time_col)
    return (
        df.join(day_offsets, [key, "_day"])
        .withColumns(
            {
                "position": F.col("position") + F.row_number().over(day_window),
                "next_time": F.coalesce(F.lead(time_col).over(day_window), "next_time"),
            }
        )
        .drop("_day")
    )


def aggregate_activity_spans(
    df: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Aggregate readings into ``start_time``, ``end_time`` and ``n_readings`` per bucket of ``max_gap`` seconds.

    A gap longer than ``max_gap`` cannot fit inside a bucket, so the spans preserve all such gaps.
    """
    return (
        df.groupBy(*keys, F.floor(to_seconds("timestamp") / max_gap).alias("slot"))
        .agg(
            F.min("timestamp").alias("start_time"),
            F.max("timestamp").alias("end_time"),
            F.count("*").alias("n_readings"),
        )
        .drop("slot")
    )


def find_gaps(df: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Find gaps of more than ``max_gap`` seconds between a key's timestamps, as ``last_seen`` and ``back_at``.

    The result also includes a row for each key's final timestamp, with a null ``back_at``.
    """
    next_start = F.lead("start_time").over(
        Window.partitionBy(*keys).orderBy("start_time")
    )
    return (
        aggregate_activity_spans(df, keys, max_gap)
        .select(
            *keys, F.col("end_time").alias("last_seen"), next_start.alias("back_at")
        )
        .filter(
            F.col("back_at").isNull()
            | (to_seconds("back_at") - to_seconds("last_seen") > max_gap)
        )
    )


def with_session_number(
    spans: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Add a per-key ``session`` number shared by spans that overlap or are at most ``max_gap`` seconds apart."""
    window = Window.partitionBy(*keys).orderBy("start_time", "end_time")
    prev_max_end = F.max("end_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return spans.withColumn(
        "session", to_seconds("start_time") - to_seconds(prev_max_end) > max_gap
    ).withColumn("session", F.count_if("session").over(window))
