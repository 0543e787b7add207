"""Daily PM means corrected for hygroscopic particle growth.

An optical PM sensor has no dryer, so it overestimates particle mass on humid days. The growth factor follows
Crilley et al., "Evaluation of a low-cost optical particle counter (Alphasense OPC-N2) for ambient air
monitoring", Atmospheric Measurement Techniques 11, 2018.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.numeric import clamp
from airshed.operators.cleaning import is_from_feed
from airshed.operators.matching import aggregate_by_match_key
from airshed.schemas import DAY_KEY, POLLUTION, WEATHER
from airshed.sources.tables import read_feeds

# Hygroscopicity of urban aerosol, and its density relative to water.
DEFAULT_KAPPA = 0.4
_PARTICLE_DENSITY = 1.65
# Cap humidity because the growth factor diverges at saturation, where humidity sensors are least accurate.
_MAX_HUMIDITY = 95.0
_SATURATED = 100.0


def dry_mass_fraction(humidity: Column, kappa: float = DEFAULT_KAPPA) -> Column:
    """Return the dry fraction of the measured particle mass, given relative humidity as a percentage."""
    humidity = clamp(humidity, 0.0, _MAX_HUMIDITY)
    return 1 / (1 + kappa / _PARTICLE_DENSITY * humidity / (100 - humidity))


def correct_for_humidity(
    readings: DataFrame, kappa: float = DEFAULT_KAPPA
) -> DataFrame:
    """Compute daily means over matched pairs in unioned readings, with and without per-pair humidity correction.

    ``saturated_share`` is the fraction of pairs at 100% humidity. If it stays near 1 for days, the humidity sensor is
    faulty and the corrected means are far too low.
    """
    n_saturated = F.count_if(F.col("humidity") >= _SATURATED).alias("n_saturated")
    dry_fraction_sum = F.sum(
        F.when(is_from_feed(WEATHER), dry_mass_fraction(F.col("humidity"), kappa))
    ).alias("dry_shares")
    n_pairs = F.sum(F.col("n_pollution") * F.col("n_weather"))
    means = (
        (F.sum(F.col(measure) * F.col(weight)) / n_pairs).alias(f"{prefix}_{measure}")
        for prefix, weight in (("avg", "n_weather"), ("dry", "dry_shares"))
        for measure in POLLUTION.measures
    )
    saturated_share = (
        F.sum(F.col("n_pollution") * F.col("n_saturated")) / n_pairs
    ).alias("saturated_share")
    grouped_by_day = aggregate_by_match_key(
        readings, dry_fraction_sum, n_saturated
    ).groupBy(*DAY_KEY)
    return grouped_by_day.agg(n_pairs.alias("n_pairs"), *means, saturated_share)


def humidity_corrected_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute humidity-corrected daily PM10 and PM2.5 to distinguish fog from pollution."""
    return correct_for_humidity(read_feeds(spark, data_dir))
