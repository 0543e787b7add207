"""Daily air quality index bands per location, which are more familiar to the public than raw concentrations."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.operators.metric_means import compute_metric_means
from airshed.sources.tables import read_archive

# The European Air Quality Index as used until 2024: band names, and the upper bounds of 24-hour means in ug/m3.
BANDS = ("good", "fair", "moderate", "poor", "very poor", "extremely poor")
UPPER_BOUNDS = {"avg_pm10": (20, 40, 50, 100, 150), "avg_pm2_5": (10, 20, 25, 50, 75)}


def count_days_per_band(daily: DataFrame) -> DataFrame:
    """Compute the count and share of days per location, year and band. The worse pollutant sets each day's band."""

    def band_level(metric: str) -> Column:
        return 1 + sum(
            (F.col(metric) > bound).cast("int") for bound in UPPER_BOUNDS[metric]
        )

    return (
        compute_metric_means(daily, ["location", "date"], list(UPPER_BOUNDS))
        .withColumn("level", F.greatest(*map(band_level, UPPER_BOUNDS)))
        .filter(F.col("level").isNotNull())
        .groupBy("location", F.year("date").alias("year"), "level")
        .agg(
            F.element_at(F.lit(list(BANDS)), F.col("level")).alias("band"),
            F.count("*").alias("n_days"),
        )
        .withColumn(
            "share",
            F.col("n_days")
            / F.sum("n_days").over(Window.partitionBy("location", "year")),
        )
    )


def air_quality_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days in each air quality band per location and year."""
    return count_days_per_band(read_archive(spark, data_dir))
