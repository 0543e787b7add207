"""Detect sensor outages, stuck values and position changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.dates import to_seconds
from airshed.operators.cleaning import has_no_missing_values
from airshed.operators.sequences import (
    find_constant_runs,
    find_gaps,
    with_position_and_next_time,
)
from airshed.schemas import MATCH_KEY, MAX_GAP_SECONDS, POLLUTION
from airshed.sources.tables import read_feeds, read_pollution
from airshed.workspace import materialize


def find_outages(
    readings: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Find sensor outages in unioned readings. Ongoing outages are measured up to the feed's latest reading."""
    gaps = find_gaps(
        readings.filter(has_no_missing_values(["sensor_id", "timestamp"])),
        ["feed", "sensor_id"],
        max_gap_seconds,
    )
    feed_end_times = gaps.groupBy("feed").agg(F.max("last_seen").alias("feed_end"))
    outage_seconds = to_seconds(F.coalesce("back_at", "feed_end")) - to_seconds(
        "last_seen"
    )
    return (
        # Safe to broadcast: one row per feed.
        gaps.join(F.broadcast(feed_end_times), "feed")
        .select(
            "feed",
            "sensor_id",
            "last_seen",
            "back_at",
            outage_seconds.alias("silent_seconds"),
        )
        .filter(F.col("silent_seconds") > max_gap_seconds)
    )


def find_stuck_runs(pollution: DataFrame, min_readings: int = 6) -> DataFrame:
    """Find runs of raw readings in which both of a sensor's PM values are constant. Time gaps do not end a run."""
    measures = POLLUTION.delivered_measures
    valid_readings = pollution.filter(
        has_no_missing_values(["sensor_id", "timestamp", *measures])
    )
    return find_constant_runs(
        valid_readings, "sensor_id", measures, min_readings
    ).withColumnRenamed("length", "n_readings")


def build_position_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 position history per location. Versions start at 1 and are valid until the next begins."""
    position_runs = materialize(
        find_constant_runs(
            readings.filter(has_no_missing_values(MATCH_KEY)),
            "location",
            ["lat", "lon"],
        ),
        "stays",
    )
    return with_position_and_next_time(position_runs, "location", "start_time").select(
        "location",
        F.col("position").cast("int").alias("version"),
        "lat",
        "lon",
        F.col("start_time").alias("valid_from"),
        F.col("next_time").alias("valid_to"),
        F.col("length").alias("n_timestamps"),
    )


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensor outages longer than two hours, including ongoing ones."""
    return find_outages(read_feeds(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find PM sensors that report the same values six or more times in a row."""
    return find_stuck_runs(read_pollution(spark, data_dir))


def coordinate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each location's coordinates over time to explain split daily rows and moving map points."""
    return build_position_history(read_pollution(spark, data_dir))
