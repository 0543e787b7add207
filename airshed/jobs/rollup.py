"""Precomputed means for every combination of location, year and month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators.metric_means import sum_count_aggregates
from airshed.schemas import METRICS, PERIOD_KEY
from airshed.sources.tables import read_archive, write_table
from airshed.workspace import create_scratch_dir

_DIMENSIONS = ("location", *PERIOD_KEY)


def build_metric_cube(daily_df: DataFrame) -> DataFrame:
    """Compute counts and means for all eight grouping sets. Rolled-up dimensions are null.

    The cube expands its input eightfold, so daily rows are pre-aggregated to monthly sums and counts.
    """
    monthly_df = (
        daily_df.groupBy(*_DIMENSIONS)
        .agg(*sum_count_aggregates())
        .withColumn("member", F.col("location"))
    )
    return monthly_df.cube(*_DIMENSIONS).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count_distinct("member").alias("n_locations"),
        *(
            F.try_divide(F.sum(f"sum_{metric}"), F.sum(f"count_{metric}")).alias(metric)
            for metric in METRICS
        ),
    )


def write_rollup(daily_df: DataFrame, output_path: str) -> DataFrame:
    """Overwrite the table at ``output_path`` with the cube and return the written table."""
    return write_table(
        build_metric_cube(daily_df).sortWithinPartitions(*_DIMENSIONS), output_path
    )


def pollution_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute means for every combination of location, year and month, so dashboards need not scan the archive."""
    return write_rollup(
        read_archive(spark, data_dir), create_scratch_dir(spark, "rollup")
    )
