"""Daily means that exclude duplicate and physically impossible readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators.cleaning import is_complete
from airshed.operators.matching import compute_daily_means_with_counts
from airshed.schemas import COMBINED_FEED_TYPES
from airshed.sources import storage
from airshed.sources.partitioned import daily_table
from airshed.sources.tables import read_feeds, write_table
from airshed.workspace import create_scratch_dir

# Values the dust sensor reports when saturated, in µg/m³.
SATURATION_LIMITS = {"pm10": 1999.9, "pm2_5": 999.9}
# The weather sensor's operating ranges (inclusive), in °C, per cent and Pa.
WEATHER_RANGES = {
    "temperature": (-40, 85),
    "humidity": (0, 100),
    "pressure": (30_000, 110_000),
}


def rejection_reason() -> Column:
    """Return the first validation rule that a combined feed reading fails, or null if it is valid."""
    rules = {
        "incomplete": ~is_complete(),
        "pm2_5_negative": F.col("pm2_5") < 0,
        "pm2_5_above_pm10": F.col("pm2_5") > F.col("pm10"),
        **{
            f"{name}_saturated": F.col(name) >= limit
            for name, limit in SATURATION_LIMITS.items()
        },
        **{
            f"{name}_out_of_range": ~F.col(name).between(*bounds)
            for name, bounds in WEATHER_RANGES.items()
        },
    }
    return F.coalesce(
        *(F.when(is_violated, reason) for reason, is_violated in rules.items())
    )


def build_screened(readings: DataFrame, output_path: str) -> DataFrame:
    """Write the daily means of valid, deduplicated readings to ``output_path/daily`` and return the written table.

    Rejected readings are written to ``output_path/quarantine`` with a ``reason`` column.
    """
    checked_df = readings.withColumn("reason", rejection_reason())
    write_table(
        checked_df.filter(F.col("reason").isNotNull()).hint("rebalance"),
        storage.child(output_path, "quarantine"),
    )

    valid_df = (
        checked_df.filter(F.col("reason").isNull())
        .select(*COMBINED_FEED_TYPES)
        .distinct()
    )
    table = daily_table(
        readings.sparkSession, storage.child(output_path, "daily"), n_pairs="bigint"
    )
    table.overwrite(compute_daily_means_with_counts(valid_df))
    return table.read()


def screened_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily means from a data directory's feeds, excluding duplicate and invalid readings."""
    return build_screened(
        read_feeds(spark, data_dir), create_scratch_dir(spark, "screened")
    )
