"""Reliability metrics per location: reporting completeness and agreement between co-located sensors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.dates import SECONDS_PER_HOUR, year_month_columns, to_seconds
from airshed.functions.numeric import pearson
from airshed.operators.cleaning import filter_complete_readings
from airshed.operators.joins import skew_join
from airshed.plans.readings.matches import clean_pollution
from airshed.schemas import PERIOD_KEY, POLLUTION
from airshed.sources.tables import read_pollution
from airshed.workspace import materialize

# Air quality regulations require data for 75% of a day's hours for its daily mean to be valid.
VALID_DAY_HOURS = 18


def compute_monthly_completeness(
    pollution: DataFrame, valid_day_hours: int = VALID_DAY_HOURS
) -> DataFrame:
    """Compute reporting days, valid days and hourly coverage per location and month from complete readings."""
    # Count distinct hours with a bitmask (one bit per hour) to avoid shuffling the individual values.
    distinct_hours = F.bit_count(
        F.bit_or(F.call_function("shiftleft", F.lit(1), F.hour("timestamp")))
    )
    hours_in_month = 24 * F.dayofmonth(F.last_day(F.min("date")))
    return (
        pollution.groupBy("location", "date")
        .agg(distinct_hours.alias("n_hours"))
        .withColumns(year_month_columns("date"))
        .groupBy("location", *PERIOD_KEY)
        .agg(
            F.count("*").alias("n_days"),
            F.count_if(F.col("n_hours") >= valid_day_hours).alias("n_valid_days"),
            F.sum("n_hours").alias("n_hours"),
            (F.sum("n_hours") / hours_in_month).alias("coverage"),
        )
    )


def compare_colocated_sensors(pollution: DataFrame) -> DataFrame:
    """Compare each sensor's hourly PM2.5 in the raw feed with the mean of the other sensors at its location.

    The leave-one-out mean subtracts the sensor's value from the hourly total, which avoids a pairwise self-join.
    """
    hour_key = ["location", "hour"]
    hourly = (
        filter_complete_readings(
            pollution.filter(F.col("sensor_id").isNotNull()),
            POLLUTION,
            keep=["sensor_id"],
        )
        .groupBy(
            "location",
            "sensor_id",
            F.floor(to_seconds("timestamp") / SECONDS_PER_HOUR).alias("hour"),
        )
        .agg(F.avg("pm2_5").alias("own"))
    )
    hourly = materialize(hourly, "sensor-hours")
    totals = (
        hourly.groupBy(*hour_key)
        .agg(F.sum("own").alias("total"), F.count("*").alias("n"))
        .filter(F.col("n") > 1)
    )
    difference = F.col("own") - F.col("others")
    return (
        skew_join(hourly, totals, hour_key)
        # Round to nine decimals so floating-point error from subtracting ``own`` does not make a constant series vary.
        .withColumn(
            "others", F.round((F.col("total") - F.col("own")) / (F.col("n") - 1), 9)
        )
        .withColumn("own", F.round("own", 9))
        .groupBy("location", "sensor_id")
        .agg(
            F.count("*").alias("n_hours"),
            F.avg(difference).alias("bias"),
            F.sqrt(F.avg(F.pow(difference, 2))).alias("rmse"),
            pearson("own", "others").alias("r"),
        )
    )


def reporting_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each location's days with enough hours of readings for a valid daily mean."""
    return compute_monthly_completeness(clean_pollution(spark, data_dir))


def colocated_sensor_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bias, RMSE and correlation between co-located PM sensors to find those that need calibration."""
    return compare_colocated_sensors(read_pollution(spark, data_dir))
