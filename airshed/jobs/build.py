"""Full builds of the daily table from raw CSV files or ingested readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators.cleaning import union_feeds
from airshed.operators.matching import compute_daily_means
from airshed.operators.metric_means import mean_aggregates
from airshed.schemas import MATCH_KEY, METRICS, PERIOD_KEY, POLLUTION, WEATHER
from airshed.sources import storage
from airshed.sources.partitioned import daily_table
from airshed.sources.raw_csv import read_raw_folder
from airshed.sources.tables import read_pollution, read_weather, require_columns
from airshed.workspace import create_scratch_dir


def build_from_csv(spark: SparkSession, raw_dir: str, output_path: str) -> DataFrame:
    """Overwrite the table at ``output_path`` with daily means from raw CSV files, and return it."""
    storage.require_source_outside_target(spark, raw_dir, output_path)
    return _write_daily_table(read_raw_folder(spark, raw_dir), output_path)


def build_from_readings(
    pollution_df: DataFrame, weather_df: DataFrame, output_path: str
) -> DataFrame:
    """Overwrite the table at ``output_path`` with daily means from the pollution and weather feeds, and return it."""
    for feed_df, feed in ((pollution_df, POLLUTION), (weather_df, WEATHER)):
        require_columns(
            feed_df, MATCH_KEY + feed.delivered_measures, f"the {feed.name} feed"
        )
    return _write_daily_table(union_feeds(pollution_df, weather_df), output_path)


def _write_daily_table(readings_df: DataFrame, output_path: str) -> DataFrame:
    table = daily_table(readings_df.sparkSession, output_path)
    table.overwrite(compute_daily_means(readings_df))
    return table.read()


def summarize_table(daily_df: DataFrame) -> DataFrame:
    """Return the row count, distinct location count and metric means for each month of a daily table."""
    counts = F.count("*").alias("n_rows"), F.count_distinct("location").alias(
        "n_locations"
    )
    return (
        daily_df.groupBy(*PERIOD_KEY)
        .agg(*counts, *mean_aggregates(METRICS))
        .orderBy(*PERIOD_KEY)
    )


def readings_to_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily table from the pollution and weather feeds, writing it to a scratch directory."""
    pollution_df = read_pollution(spark, data_dir)
    weather_df = read_weather(spark, data_dir)
    return build_from_readings(
        pollution_df, weather_df, create_scratch_dir(spark, "daily")
    )
