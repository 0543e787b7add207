"""Reconcile the archive's latest days, published before all readings arrived, against the current feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators.matching import compute_daily_means_with_counts
from airshed.operators.metric_means import mean_aggregates
from airshed.schemas import DAY_KEY, METRICS
from airshed.sources.tables import read_archive, read_feeds

PROVISIONAL_DAYS = 7

_COMPARISON_STRUCT_TYPE = (
    "struct<metric: string, archive_value: double, feed_value: double>"
)


def compare_provisional_days(
    daily: DataFrame, readings: DataFrame, n_days: int = PROVISIONAL_DAYS
) -> DataFrame:
    """Compare the table's last ``n_days`` days with means recomputed from unioned readings, per station-day and metric.

    Station-days missing from one side are included, with a count of 0 and a null value for that side.
    """
    end_date = F.lit(daily.agg(F.max("date")).first()[0]).cast("date")
    start_date = F.date_sub(end_date, n_days - 1)
    archived = daily.filter(F.col("date").between(start_date, end_date)).groupBy(
        *DAY_KEY
    )
    archived = archived.agg(
        F.count("*").alias("n_archive_rows"),
        F.struct(*mean_aggregates(METRICS)).alias("archive"),
    )
    recomputed = compute_daily_means_with_counts(
        readings.filter(F.to_date("timestamp").between(start_date, end_date))
    )
    comparisons = F.array(
        *(
            F.struct(F.lit(name), F.col("archive")[name], F.col(name)).cast(
                _COMPARISON_STRUCT_TYPE
            )
            for name in METRICS
        )
    )
    return (
        archived.join(recomputed, list(DAY_KEY), "full")
        .fillna(0, ["n_archive_rows", "n_pairs"])
        .select("*", F.inline(comparisons))
        .select(
            *DAY_KEY,
            "metric",
            "n_archive_rows",
            "n_pairs",
            "archive_value",
            "feed_value"
        )
        .withColumn("difference", F.col("archive_value") - F.col("feed_value"))
    )


def provisional_day_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the archive's provisional last week with daily means recomputed from the feeds."""
    return compare_provisional_days(
        read_archive(spark, data_dir), read_feeds(spark, data_dir)
    )
