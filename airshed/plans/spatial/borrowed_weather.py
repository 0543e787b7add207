"""Daily means for each pollution sensor, joined with the nearest weather station that reported that day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators.joins import skew_join
from airshed.operators.proximity import join_nearest
from airshed.plans.readings.matches import clean_pollution, clean_weather
from airshed.schemas import (
    DAY_KEY,
    POLLUTION,
    POLLUTION_METRICS,
    WEATHER,
    WEATHER_METRICS,
    Feed,
)
from airshed.workspace import materialize

_POSITION_DAY_KEY = ("date", "lat", "lon")


def join_nearest_station_weather(
    pollution: DataFrame, weather: DataFrame, max_metres: int = 5_000
) -> DataFrame:
    """Join daily means of complete pollution readings with those of the nearest weather station within ``max_metres``.

    Ties on distance in whole metres are broken by preferring the row's own location, then the smallest location, lat
    and lon. The weather columns are null if no station is in range.
    """
    daily_pollution = _materialize_daily_means(pollution, POLLUTION)
    daily_weather = _materialize_daily_means(weather, WEATHER)
    stations = daily_weather.select(
        "date",
        "location",
        F.col("lat").alias("near_lat"),
        F.col("lon").alias("near_lon"),
        F.struct("location", "lat", "lon", *WEATHER_METRICS).alias("own"),
    )
    sites = stations.groupBy("date", "near_lat", "near_lon").agg(
        F.min("own").alias("first")
    )
    nearest_sites = join_nearest(
        daily_pollution.select(*_POSITION_DAY_KEY).distinct(),
        sites,
        max_metres,
        on=["date"],
    )
    return (
        skew_join(daily_pollution, nearest_sites, _POSITION_DAY_KEY, "left")
        .join(stations, ["location", "date", "near_lat", "near_lon"], "left")
        .groupBy(*DAY_KEY, *POLLUTION_METRICS)
        .agg(F.coalesce(F.min("own"), F.min("first")).alias("lender"))
        .select(
            *DAY_KEY,
            *POLLUTION_METRICS,
            F.col("lender.location").alias("weather_location"),
            *(f"lender.{metric}" for metric in WEATHER_METRICS),
        )
    )


def _materialize_daily_means(readings: DataFrame, feed: Feed) -> DataFrame:
    means = readings.groupBy(*DAY_KEY).agg(
        *(F.avg(measure).alias(f"avg_{measure}") for measure in feed.measures)
    )
    return materialize(means, f"{feed.name}-days")


def borrowed_weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily rows with weather from up to 5 km away, covering locations without a working weather sensor."""
    return join_nearest_station_weather(
        clean_pollution(spark, data_dir), clean_weather(spark, data_dir)
    )
