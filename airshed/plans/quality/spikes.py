"""Detect days whose PM2.5 mean is driven by a few outliers."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators.quantiles import with_median_across_tasks, with_median_in_task
from airshed.operators.skew import route_by_group_size
from airshed.plans.readings.matches import clean_pollution

# Converts the median absolute deviation (MAD) to a standard deviation for normally distributed values.
_MAD_TO_SIGMA = 1.4826
_LOCATION_DAY_KEY = ("location", "date")


def find_spike_days(
    pollution: DataFrame, sigmas: float = 5, min_readings: int = 10
) -> DataFrame:
    """Find location-days with complete readings more than ``sigmas`` scaled MADs above the daily median."""
    compute_spikes = partial(
        _compute_spike_days, sigmas=sigmas, min_readings=min_readings
    )
    return route_by_group_size(
        pollution.select(*_LOCATION_DAY_KEY, "pm2_5"),
        _LOCATION_DAY_KEY,
        in_task=partial(compute_spikes, with_median=with_median_in_task),
        across_tasks=partial(compute_spikes, with_median=with_median_across_tasks),
    )


def _compute_spike_days(
    readings: DataFrame,
    with_median: Callable[..., DataFrame],
    sigmas: float,
    min_readings: int,
) -> DataFrame:
    deviation = F.col("pm2_5") - F.col("median_pm2_5")
    is_spike = (F.col("mad") > 0) & (deviation > sigmas * _MAD_TO_SIGMA * F.col("mad"))
    return (
        readings.transform(with_median, _LOCATION_DAY_KEY, "pm2_5", "median_pm2_5")
        .withColumn("distance", F.abs(deviation))
        .transform(with_median, _LOCATION_DAY_KEY, "distance", "mad")
        .groupBy(*_LOCATION_DAY_KEY)
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if(is_spike).alias("n_spikes"),
            F.max("median_pm2_5").alias("median_pm2_5"),
            F.max("mad").alias("mad"),
            F.avg("pm2_5").alias("mean_pm2_5"),
            F.avg(F.when(~is_spike, F.col("pm2_5"))).alias("mean_without_spikes"),
        )
        .filter((F.col("n_readings") >= min_readings) & (F.col("n_spikes") > 0))
    )


def pollution_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose PM2.5 mean is driven by a few outliers, and report the mean without them."""
    return find_spike_days(clean_pollution(spark, data_dir))
