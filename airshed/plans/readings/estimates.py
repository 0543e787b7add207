"""Single-pass approximate aggregations over all readings, using bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.dates import format_year_month
from airshed.plans.readings.matches import clean_pollution

_EXPOSURE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p98": 0.98}


def estimate_exposure(pollution: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate PM2.5 percentiles per location, with a relative rank error of at most ``1 / accuracy``."""
    percentiles = F.percentile_approx(
        "pm2_5", list(_EXPOSURE_QUANTILES.values()), accuracy
    )
    return pollution.groupBy("location").agg(
        F.count("*").alias("n_readings"),
        *(
            percentiles[index].alias(name)
            for index, name in enumerate(_EXPOSURE_QUANTILES)
        ),
    )


def estimate_coverage(pollution: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct locations and location-hours per day, per month and overall.

    HyperLogLog sketches are built once per day and merged for longer periods. The default sketch size gives a
    standard error below 1%.
    """
    sketch_inputs = {
        "n_locations": F.col("location"),
        "n_location_hours": F.xxhash64("location", "date", F.hour("timestamp")),
    }
    daily_sketches = pollution.groupBy("date").agg(
        F.count("*").alias("n_readings"),
        *(
            F.hll_sketch_agg(column, sketch_bits).alias(name)
            for name, column in sketch_inputs.items()
        ),
    )
    periods = F.array(
        F.col("date").cast("string"),
        format_year_month(F.year("date"), F.month("date")),
        F.lit("all"),
    )
    return (
        daily_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
    )


def approx_reading_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each location's typical and peak PM2.5 exposure from individual readings."""
    return estimate_exposure(clean_pollution(spark, data_dir))


def approx_network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many locations and location-hours the PM network covered per day, per month and overall."""
    return estimate_coverage(clean_pollution(spark, data_dir))
