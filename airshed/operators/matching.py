"""Join pollution readings to weather readings and compute daily means over the matched pairs.

The join key is timestamp, location, lat and lon, so m pollution and n weather readings with the same key produce
m * n pairs. The means do not require materializing the pairs: each pollution reading has weight n and each weather
reading has weight m. Per-key counts and sums are sufficient, and are partially aggregated before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.dates import year_month_columns
from airshed.operators.cleaning import is_complete, is_from_feed
from airshed.schemas import (
    DAILY_TYPES,
    DAY_KEY,
    FEEDS,
    MATCH_KEY,
    MEASURES,
    POLLUTION,
    WEATHER,
)

PAIR_COLUMNS = (*MATCH_KEY, "date", *MEASURES)


def join_readings(pollution: DataFrame, weather: DataFrame) -> DataFrame:
    """Join complete readings on the match key, one row per pair. Adaptive query execution splits skewed keys."""
    return pollution.join(weather.drop("date"), list(MATCH_KEY)).select(*PAIR_COLUMNS)


def aggregate_by_match_key(readings: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate unioned readings into per-feed counts and per-measure sums for each match key found in both feeds."""
    return (
        readings.filter(is_complete())
        .groupBy(*MATCH_KEY)
        .agg(
            *(F.count_if(is_from_feed(feed)).alias(f"n_{feed.name}") for feed in FEEDS),
            *(F.sum(measure).alias(measure) for measure in MEASURES),
            *aggregates,
        )
        .filter((F.col("n_pollution") > 0) & (F.col("n_weather") > 0))
        .withColumn("date", F.to_date("timestamp"))
    )


def compute_daily_means(readings: DataFrame) -> DataFrame:
    """Build the daily table from unioned readings: five means per location, position and date."""
    return compute_daily_means_with_counts(readings).drop("n_pairs")


def compute_daily_means_with_counts(readings: DataFrame) -> DataFrame:
    """Build the daily table from unioned readings, including each row's matched pair count as ``n_pairs``."""
    weights = dict.fromkeys(POLLUTION.measures, "n_weather") | dict.fromkeys(
        WEATHER.measures, "n_pollution"
    )
    # Cast to double so the means stay correct even if the pair count would overflow 64 bits.
    total_weight = F.sum(F.col("n_pollution").cast("double") * F.col("n_weather"))
    return (
        aggregate_by_match_key(readings)
        .groupBy(*DAY_KEY)
        .agg(
            *(
                (F.sum(F.col(measure) * F.col(weight)) / total_weight).alias(
                    f"avg_{measure}"
                )
                for measure, weight in weights.items()
            ),
            F.sum(F.col("n_pollution") * F.col("n_weather")).alias("n_pairs"),
        )
        .withColumns(year_month_columns("date"))
        .select(*DAILY_TYPES, "n_pairs")
    )
