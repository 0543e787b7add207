"""Filter out incomplete readings and join pollution readings to weather readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators.cleaning import filter_complete_readings
from airshed.operators.matching import join_readings
from airshed.operators.nearest_in_time import join_nearest_in_time
from airshed.schemas import MATCH_KEY, POLLUTION, WEATHER
from airshed.sources.tables import read_pollution, read_weather


def with_nearest_weather(
    pollution: DataFrame, weather: DataFrame, tolerance_seconds: int = 300
) -> DataFrame:
    """Join each complete pollution reading to the weather reading nearest in time at the same location.

    Weather columns are null if there is no match within ``tolerance_seconds``.
    """
    matched = join_nearest_in_time(
        pollution, weather, "location", WEATHER.measures, tolerance_seconds
    )
    return matched.select(
        *MATCH_KEY,
        *POLLUTION.measures,
        F.col("nearest.timestamp").alias("weather_timestamp"),
        *(f"nearest.{measure}" for measure in WEATHER.measures),
    )


def clean_pollution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete pollution readings with a date column and the measures renamed to PM10 and PM2.5."""
    return filter_complete_readings(read_pollution(spark, data_dir), POLLUTION)


def clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete weather readings with a date column."""
    return filter_complete_readings(read_weather(spark, data_dir), WEATHER)


def matched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join pollution and weather readings on location, coordinates and timestamp."""
    return join_readings(
        clean_pollution(spark, data_dir), clean_weather(spark, data_dir)
    )


def nearest_weather_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each pollution reading to the nearest weather reading within five minutes to tolerate clock skew."""
    return with_nearest_weather(
        clean_pollution(spark, data_dir), clean_weather(spark, data_dir)
    )
