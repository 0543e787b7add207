"""Raise an alert whenever a location's 24-hour mean PM10 exceeds the daily limit.

An alert is written as soon as the mean so far exceeds the limit, rather than three days later when its window is
final. Later readings update the alert, or delete it if they bring the mean back within the limit.

No watermark is used, since it would drop on-time readings whose file is processed late. Each batch stores a partial
count and sum per location and six-hour step, and the affected windows are recomputed from those partial aggregates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airshed.functions.dates import (
    SECONDS_PER_DAY,
    from_seconds,
    year_month_columns,
    to_seconds,
)
from airshed.operators.cleaning import filter_complete_readings
from airshed.schemas import PERIOD_TYPES, PM10_DAILY_LIMIT, POLLUTION
from airshed.sources.partitioned import PartitionedTable
from airshed.streaming.feeds import is_too_late
from airshed.streaming.runtime import Deployment

_STEPS_PER_WINDOW = 4
_STEP_SECONDS = SECONDS_PER_DAY // _STEPS_PER_WINDOW

_KEY = ("location", "window_start")
_TYPES = {
    "location": "bigint",
    "window_start": "timestamp_ntz",
    "window_end": "timestamp_ntz",
    "n_readings": "bigint",
    "mean_pm10": "double",
}
_STEP_TYPES = {
    "location": "bigint",
    "timestamp": "timestamp_ntz",
    "n_readings": "bigint",
    "sum_pm10": "double",
}


def start(
    pollution: DataFrame, deployment: Deployment, limit: float = PM10_DAILY_LIMIT
) -> StreamingQuery:
    """Maintain the ``alerts`` table over 24-hour windows that slide every six hours, aligned to midnight."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        step_log = deployment.log(batch_df.sparkSession, "steps", _STEP_TYPES)
        new_steps = step_log.write(_aggregate_by_step(batch_df), batch_id)
        lookup_steps = _explode_step_offsets(
            new_steps, 1 - _STEPS_PER_WINDOW, _STEPS_PER_WINDOW - 1
        )
        windows = _aggregate_affected_windows(
            new_steps.union(step_log.earlier(lookup_steps, batch_id, _STEP_SECONDS)),
            batch_id,
        )
        # Round to six decimals so summation order cannot trigger an alert for a mean that is exactly at the limit.
        _alerts_table(batch_df.sparkSession, deployment).upsert(
            windows, _KEY, keep=F.round("mean_pm10", 6) > limit
        )

    return deployment.start(
        filter_complete_readings(pollution.filter(~is_too_late()), POLLUTION),
        process_batch,
    )


def read(spark: SparkSession, deployment: Deployment) -> DataFrame:
    """Return one row per location and window that exceeds the limit, including windows that are still open."""
    return _alerts_table(spark, deployment).read().select(*_TYPES)


def _aggregate_by_step(readings: DataFrame) -> DataFrame:
    step_start = from_seconds(
        F.floor(to_seconds("timestamp") / _STEP_SECONDS) * _STEP_SECONDS
    )
    steps = readings.groupBy("location", step_start.alias("timestamp"))
    return steps.agg(F.count("*").alias("n_readings"), F.sum("pm10").alias("sum_pm10"))


def _explode_step_offsets(steps: DataFrame, least: int, most: int) -> DataFrame:
    """Emit each row once per offset from ``least`` to ``most`` inclusive, shifting ``timestamp`` by that many steps."""
    exploded = steps.withColumn(
        "shift", F.explode(F.sequence(F.lit(least), F.lit(most)))
    )
    return exploded.withColumn(
        "timestamp",
        from_seconds(to_seconds("timestamp") + F.col("shift") * _STEP_SECONDS),
    )


def _aggregate_affected_windows(steps: DataFrame, batch_id: int) -> DataFrame:
    return (
        _explode_step_offsets(steps, 1 - _STEPS_PER_WINDOW, 0)
        .groupBy("location", F.col("timestamp").alias("window_start"))
        .agg(
            F.sum("n_readings").alias("n_readings"),
            (F.sum("sum_pm10") / F.sum("n_readings")).alias("mean_pm10"),
            F.max("batch").alias("last_batch"),
        )
        .filter(F.col("last_batch") == batch_id)
        .withColumn(
            "window_end", from_seconds(to_seconds("window_start") + SECONDS_PER_DAY)
        )
        .withColumns(year_month_columns("window_start"))
    )


def _alerts_table(spark: SparkSession, deployment: Deployment) -> PartitionedTable:
    return PartitionedTable(
        spark, deployment.table("alerts"), _TYPES | PERIOD_TYPES, sort_by=_KEY
    )
