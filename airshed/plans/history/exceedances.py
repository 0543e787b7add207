"""Exceedances of the daily PM10 limit: yearly counts and episodes of consecutive days."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.functions.numeric import arg_max
from airshed.operators.metric_means import average_by_location_day
from airshed.schemas import PM10_ALLOWED_EXCEEDANCES, PM10_DAILY_LIMIT
from airshed.sources.tables import read_archive


def compute_yearly_exceedances(
    daily: DataFrame,
    limit: float = PM10_DAILY_LIMIT,
    allowed_exceedances: int = PM10_ALLOWED_EXCEEDANCES,
) -> DataFrame:
    """Count the days above ``limit`` and find the peak day, per location and year.

    ``breach_date`` is the date on which the count first exceeds ``allowed_exceedances``.
    """
    is_exceedance = F.col("pm10") > limit
    exceedance_dates = F.sort_array(
        F.collect_list(F.when(is_exceedance, F.col("date")))
    )
    return (
        average_by_location_day(daily, "avg_pm10", "pm10")
        .groupBy("location", F.year("date").alias("year"))
        .agg(
            F.count("*").alias("n_days"),
            F.count_if(is_exceedance).alias("n_exceedances"),
            F.max("pm10").alias("worst_pm10"),
            arg_max("date", "pm10").alias("worst_date"),
            F.get(exceedance_dates, allowed_exceedances).alias("breach_date"),
        )
    )


def find_smog_episodes(
    daily: DataFrame, limit: float = PM10_DAILY_LIMIT, min_days: int = 2
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive calendar days on which a location's PM10 exceeds ``limit``."""
    # Gaps and islands: date minus row number is constant across consecutive days, so it identifies the episode.
    episode_id = F.unix_date("date") - F.row_number().over(
        Window.partitionBy("location").orderBy("date")
    )
    return (
        average_by_location_day(daily, "avg_pm10", "pm10")
        .filter(F.col("pm10") > limit)
        .withColumn("episode", episode_id)
        .groupBy("location", "episode")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("n_days"),
            F.avg("pm10").alias("mean_pm10"),
            F.max("pm10").alias("peak_pm10"),
        )
        .filter(F.col("n_days") >= min_days)
        .drop("episode")
    )


def pm10_exceedance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days above the daily PM10 limit per location and year, to show where action is needed."""
    return compute_yearly_exceedances(read_archive(spark, data_dir))


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find smog episodes: two or more consecutive days above the daily PM10 limit."""
    return find_smog_episodes(read_archive(spark, data_dir))
