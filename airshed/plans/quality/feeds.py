"""Data quality checks for both feeds: missing values, duplicates, late arrivals and unmatched readings.

The transformations take the unioned readings returned by ``union_feeds``.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.functions.dates import (
    SECONDS_PER_DAY,
    format_year_month,
    year_month_columns,
    to_seconds,
)
from airshed.functions.numeric import nan_to_null
from airshed.operators.cleaning import is_complete, is_from_feed, case_by_feed
from airshed.schemas import (
    FEEDS,
    MATCH_KEY,
    MEASURES,
    PERIOD_KEY,
    POLLUTION,
    WEATHER,
    Feed,
)
from airshed.sources.tables import read_feeds

_OUTCOME_COLUMNS = ("n_incomplete", "n_matched", "n_position_differs", "n_no_partner")


def profile_columns(readings: DataFrame) -> DataFrame:
    """Compute null and NaN counts, min, max and mean for each coordinate and measure, per feed and month."""

    def build_stats(column: str) -> Column:
        return F.struct(
            F.count_if(F.col(column).isNull()).alias("n_null"),
            F.count_if(F.isnan(column)).alias("n_nan"),
            F.min(nan_to_null(column)).alias("min_value"),
            F.max(nan_to_null(column)).alias("max_value"),
            F.avg(nan_to_null(column)).alias("mean_value"),
        ).alias(column)

    def build_stats_map(feed: Feed) -> Column:
        names = F.lit(["lat", "lon", *feed.delivered_measures])
        return F.map_from_arrays(names, F.array("lat", "lon", *feed.measures))

    period = F.coalesce(format_year_month(), F.lit("unknown"))
    return (
        readings.withColumns(year_month_columns("timestamp"))
        .groupBy("feed", *PERIOD_KEY)
        .agg(F.count("*").alias("n_rows"), *map(build_stats, ("lat", "lon", *MEASURES)))
        .select(
            "*",
            F.explode(case_by_feed(build_stats_map)).alias("column_name", "figures"),
        )
        .select("feed", period.alias("period"), "column_name", "n_rows", "figures.*")
    )


def find_duplicate_keys(readings: DataFrame) -> DataFrame:
    """Find match keys with multiple complete readings in a feed, and count their distinct versions."""
    versions = (
        readings.filter(is_complete()).groupBy("feed", *MATCH_KEY, *MEASURES).count()
    )
    return (
        versions.groupBy(*MATCH_KEY)
        .agg(
            *(
                F.sum(F.when(is_from_feed(feed), F.col("count")).otherwise(0)).alias(
                    f"n_{feed.name}"
                )
                for feed in FEEDS
            ),
            *(
                F.count_if(is_from_feed(feed)).alias(f"n_{feed.name}_versions")
                for feed in FEEDS
            ),
        )
        .filter(F.greatest("n_pollution", "n_weather") > 1)
        .withColumn("n_pairs", F.col("n_pollution") * F.col("n_weather"))
    )


def count_match_outcomes(readings: DataFrame) -> DataFrame:
    """Count readings per feed and location by outcome: incomplete, matched, coordinate mismatch or unmatched.

    Counts are rolled up from match key to timestamp to location, which avoids joining the feeds. Each
    location's incomplete readings are grouped into a single row with a null timestamp.
    """
    masked_keys = (
        F.when(is_complete(), F.col(name)).alias(name)
        for name in ("timestamp", "lat", "lon")
    )
    key_counts = readings.groupBy("location", *masked_keys).agg(
        *(F.count_if(is_from_feed(feed)).alias(feed.name) for feed in FEEDS)
    )
    in_both_feeds = (F.least(POLLUTION.name, WEATHER.name) > 0).cast("int")
    timestamp_counts = key_counts.groupBy("location", "timestamp").agg(
        *(F.sum(feed.name).alias(feed.name) for feed in FEEDS),
        *(
            F.sum(F.col(feed.name) * in_both_feeds).alias(f"{feed.name}_matched")
            for feed in FEEDS
        ),
    )

    def sum_outcomes(feed: Feed, other_feed: Feed) -> Column:
        n_readings = F.col(feed.name)
        n_matched = F.col(f"{feed.name}_matched")
        complete = F.col("timestamp").isNotNull()
        in_other_feed = F.col(other_feed.name) > 0
        counts = (
            F.when(~complete, n_readings),
            F.when(complete, n_matched),
            F.when(complete & in_other_feed, n_readings - n_matched),
            F.when(complete & ~in_other_feed, n_readings),
        )
        totals = (
            F.sum(count.otherwise(0)).alias(name)
            for name, count in zip(_OUTCOME_COLUMNS, counts, strict=True)
        )
        return F.struct(
            F.lit(feed.name).alias("feed"), F.sum(n_readings).alias("n_rows"), *totals
        )

    return (
        timestamp_counts.groupBy("location")
        .agg(
            F.array(
                sum_outcomes(POLLUTION, WEATHER), sum_outcomes(WEATHER, POLLUTION)
            ).alias("feeds")
        )
        .select("location", F.inline("feeds"))
        .filter(F.col("n_rows") > 0)
        .select("feed", "location", "n_rows", *_OUTCOME_COLUMNS)
    )


def summarize_arrival_delays(
    readings: DataFrame, late_after_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Summarize arrival delays per feed and date, including the exact 95th percentile in seconds.

    The percentile is computed from a histogram with one-second bins, whose size depends on the maximum delay
    rather than the number of readings.
    """
    day_window = Window.partitionBy("feed", "date")
    histogram = (
        readings.filter(F.col("timestamp").isNotNull())
        .withColumns(
            {
                "date": F.to_date("timestamp"),
                "delay": to_seconds("received_at") - to_seconds("timestamp"),
            }
        )
        .groupBy("feed", "date", "delay")
        .agg(F.count("*").alias("n"), F.max("received_at").alias("received_at"))
        .withColumn(
            "covers_95",
            100 * F.sum("n").over(day_window.orderBy("delay"))
            >= 95 * F.sum("n").over(day_window),
        )
    )
    return histogram.groupBy("feed", "date").agg(
        F.sum("n").alias("n_rows"),
        F.sum(
            F.when(F.col("delay") > late_after_seconds, F.col("n")).otherwise(0)
        ).alias("n_late"),
        F.min(F.when(F.col("covers_95"), F.col("delay"))).alias("p95_delay"),
        F.max("delay").alias("max_delay"),
        F.max("received_at").alias("complete_at"),
    )


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values and value ranges of both feeds' coordinates and measures by month."""
    return profile_columns(read_feeds(spark, data_dir))


def repeated_reading_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate match keys, which carry extra weight in the daily means."""
    return find_duplicate_keys(read_feeds(spark, data_dir))


def match_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each location's readings that are excluded from the daily table, by reason."""
    return count_match_outcomes(read_feeds(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival delays per day to help decide when a day can be treated as final."""
    return summarize_arrival_delays(read_feeds(spark, data_dir))
