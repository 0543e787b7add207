"""Pollution profiles by time of day and weather conditions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.dates import is_weekend
from airshed.functions.numeric import floor_to_multiple
from airshed.operators.quantiles import exact_quantiles
from airshed.plans.readings.matches import clean_pollution, clean_weather
from airshed.schemas import MATCH_KEY, POLLUTION


def profile_by_hour(pollution: DataFrame) -> DataFrame:
    """Compute the count, means and exact PM2.5 median of complete readings by location, weekend flag and hour."""
    readings = pollution.withColumns(
        {"is_weekend": is_weekend("date"), "hour": F.hour("timestamp")}
    )
    aggregates = [
        F.count("*").alias("n_readings"),
        *(F.avg(m).alias(f"mean_{m}") for m in POLLUTION.measures),
    ]
    return exact_quantiles(
        readings,
        ["location", "is_weekend", "hour"],
        "pm2_5",
        {"median_pm2_5": 0.5},
        aggregates,
    )


def average_by_weather_band(
    pollution: DataFrame,
    weather: DataFrame,
    temperature_step: float = 5,
    humidity_step: float = 10,
) -> DataFrame:
    """Average pollution over matched pairs of complete readings, per temperature and humidity band.

    Both feeds are pre-aggregated by match key, so duplicate readings add weight without causing join fan-out.
    """
    bands = {
        "temperature_from": floor_to_multiple("temperature", temperature_step),
        "humidity_from": floor_to_multiple("humidity", humidity_step),
    }
    pollution_totals = pollution.groupBy(*MATCH_KEY).agg(
        F.count("*").alias("n_pollution"),
        *(F.sum(measure).alias(measure) for measure in POLLUTION.measures),
    )
    weather_counts = (
        weather.withColumns(bands)
        .groupBy(*MATCH_KEY, *bands)
        .agg(F.count("*").alias("n_weather"))
    )
    n_pairs = F.sum(F.col("n_pollution") * F.col("n_weather"))
    return (
        pollution_totals.join(weather_counts, list(MATCH_KEY))
        .groupBy(*bands)
        .agg(
            n_pairs.alias("n_pairs"),
            F.count_distinct("location").alias("n_locations"),
            *(
                (F.sum(F.col(m) * F.col("n_weather")) / n_pairs).alias(f"mean_{m}")
                for m in POLLUTION.measures
            ),
        )
    )


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each location's hourly pollution on weekdays and weekends, e.g. to show rush hours and evening fires."""
    return profile_by_hour(clean_pollution(spark, data_dir))


def pollution_by_weather_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean pollution in bands of 5 degrees Celsius and 10% humidity."""
    return average_by_weather_band(
        clean_pollution(spark, data_dir), clean_weather(spark, data_dir)
    )
