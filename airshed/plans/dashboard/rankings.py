"""Locations ranked by the unweighted mean of their daily PM2.5. Ties are broken by the lowest location ID."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.functions.numeric import round_half_even
from airshed.operators.matching import compute_daily_means
from airshed.operators.metric_means import mean_aggregates, compute_metric_means
from airshed.operators.ordering import top_n, top_n_per_group, with_running_total
from airshed.schemas import PERIOD_KEY, POLLUTION_METRICS
from airshed.sources.tables import read_archive, read_feeds

DEFAULT_TOP_N = 5


def get_most_polluted(daily: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the ``n`` most polluted locations with their rank and unrounded means."""
    means = compute_metric_means(daily, ["location"]).filter(
        F.col("avg_pm2_5").isNotNull()
    )
    return top_n(means, _ranking_order(), n)


def rank_locations(daily: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Rank all locations and flag the ``n`` most polluted. Locations without PM2.5 data get a null rank."""
    means = (
        daily.groupBy("location")
        .agg(F.count("*").alias("n_rows"), *mean_aggregates(POLLUTION_METRICS))
        .withColumn("is_ranked", F.col("avg_pm2_5").isNotNull())
    )
    return with_running_total(
        means, ["is_ranked"], _ranking_order(), F.lit(1), "rank"
    ).select(
        "location",
        "n_rows",
        *POLLUTION_METRICS,
        F.when(F.col("is_ranked"), F.col("rank")).alias("rank"),
        (F.col("is_ranked") & (F.col("rank") <= n)).alias("is_top"),
    )


def get_most_polluted_by_period(daily: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the ``n`` most polluted locations per month, with the number of months each is in the top ``n``."""
    means = compute_metric_means(daily, [*PERIOD_KEY, "location"]).filter(
        F.col("avg_pm2_5").isNotNull()
    )
    n_top_periods = F.count("*").over(Window.partitionBy("location"))
    return top_n_per_group(means, PERIOD_KEY, _ranking_order(), n).select(
        *PERIOD_KEY,
        "rank",
        "location",
        *POLLUTION_METRICS,
        n_top_periods.alias("n_top_periods"),
    )


def _ranking_order() -> list[Column]:
    return [-F.col("avg_pm2_5"), F.col("location")]


def _round_for_display(ranking: DataFrame) -> DataFrame:
    return ranking.withColumns(
        {metric: round_half_even(metric) for metric in POLLUTION_METRICS}
    )


def readings_to_top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five locations with the highest PM2.5 directly from the raw readings."""
    return _round_for_display(
        get_most_polluted(compute_daily_means(read_feeds(spark, data_dir)))
    )


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most polluted locations over the full history, with means rounded to two decimals."""
    return _round_for_display(get_most_polluted(read_archive(spark, data_dir)))


def location_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all locations by PM2.5 over the full history, flagging the five most polluted."""
    return rank_locations(read_archive(spark, data_dir))


def monthly_top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most polluted locations per month and how often each is in the top five."""
    return get_most_polluted_by_period(read_archive(spark, data_dir))
