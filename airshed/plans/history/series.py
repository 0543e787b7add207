"""Daily time series per location: gap filling, rolling statistics, year-over-year change and lagged correlations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.functions.numeric import pearson
from airshed.operators.metric_means import (
    location_date_window,
    average_by_location_day,
    compute_metric_means,
    replace_nan_with_null,
)
from airshed.plans.dashboard.filters import DEFAULT_WINDOW_DAYS
from airshed.schemas import PERIOD_KEY, WEATHER_METRICS
from airshed.sources.tables import read_archive


def fill_gaps(df: DataFrame, column: str) -> DataFrame:
    """Fill missing dates between each location's first and last observation using linear interpolation."""
    step, span = F.col("step"), F.col("span")
    return (
        df.withColumns(
            {
                "span": F.coalesce(
                    F.datediff(F.lead("date").over(location_date_window()), "date"),
                    F.lit(1),
                ),
                "rise": F.lead(column).over(location_date_window()) - F.col(column),
            }
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), span - 1)))
        .select(
            "location",
            F.date_add("date", step).alias("date"),
            F.when(step > 0, F.col(column) + F.col("rise") * step / span)
            .otherwise(F.col(column))
            .alias(column),
            (step > 0).alias("is_filled"),
            F.when(step > 0, span - 1).otherwise(0).alias("gap_days"),
        )
    )


def with_rolling_stats(
    df: DataFrame, column: str, window_days: int = DEFAULT_WINDOW_DAYS
) -> DataFrame:
    """Add a rolling count, mean and maximum over each date and the preceding ``window_days`` days."""
    window = location_date_window().rangeBetween(-window_days, Window.currentRow)
    aggregates = {
        "n_days": F.count("*"),
        "window_mean": F.avg(column),
        "window_max": F.max(column),
    }
    return df.withColumns(
        {name: expr.over(window) for name, expr in aggregates.items()}
    )


def compare_year_over_year(daily: DataFrame) -> DataFrame:
    """Compare each location's monthly PM2.5 with the same month one year earlier, with no fallback to older years."""
    previous_year_window = (
        Window.partitionBy("location", "month").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        replace_nan_with_null(daily)
        .filter(F.col("avg_pm2_5").isNotNull())
        .groupBy("location", *PERIOD_KEY)
        .agg(F.count("*").alias("n_values"), F.avg("avg_pm2_5").alias("mean_pm2_5"))
        .withColumn("previous_pm2_5", F.max("mean_pm2_5").over(previous_year_window))
        .withColumn("change", F.col("mean_pm2_5") - F.col("previous_pm2_5"))
        .withColumn(
            "change_percent", F.try_divide(100 * F.col("change"), "previous_pm2_5")
        )
    )


def correlate_with_lagged_weather(daily: DataFrame, max_lag_days: int = 7) -> DataFrame:
    """Correlate PM2.5 with each weather metric at the same location, lagged by 0 to ``max_lag_days`` days.

    The result has a row for every metric and lag, even those with no paired observations.
    """
    weather = F.struct("date", *WEATHER_METRICS)
    lagged_weather = F.array(
        *(
            F.lag(weather, offset).over(location_date_window())
            for offset in range(max_lag_days + 1)
        )
    )
    pairs = (
        compute_metric_means(
            daily, ["location", "date"], ["avg_pm2_5", *WEATHER_METRICS]
        )
        .select("date", "avg_pm2_5", lagged_weather.alias("recent"))
        .filter(F.col("avg_pm2_5").isNotNull())
        .select("date", "avg_pm2_5", F.explode("recent").alias("earlier"))
        .select(
            F.datediff("date", "earlier.date").alias("lag_days"),
            "avg_pm2_5",
            "earlier.*",
        )
        .filter(F.col("lag_days") <= max_lag_days)
    )
    all_lags = daily.sparkSession.range(max_lag_days + 1).select(
        F.col("id").cast("int").alias("lag_days")
    )
    aggregates = (
        F.struct(
            F.lit(name).alias("metric"),
            F.count(name).alias("n_pairs"),
            pearson("avg_pm2_5", name).alias("r"),
        )
        for name in WEATHER_METRICS
    )
    return (
        pairs.unionByName(all_lags, allowMissingColumns=True)
        .groupBy("lag_days")
        .agg(F.array(*aggregates).alias("figures"))
        .select("lag_days", F.inline("figures"))
        .select("metric", "lag_days", "n_pairs", "r")
    )


def trend_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous daily PM10 series per location, linearly interpolating missing days."""
    return fill_gaps(
        average_by_location_day(read_archive(spark, data_dir), "avg_pm10", "pm10"),
        "pm10",
    )


def rolling_day_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling PM10 statistics per location over a trailing 60-day window."""
    return with_rolling_stats(
        average_by_location_day(read_archive(spark, data_dir), "avg_pm10", "pm10"),
        "pm10",
    )


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in monthly mean PM2.5 per location."""
    return compare_year_over_year(read_archive(spark, data_dir))


def lagged_weather_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate daily PM2.5 with the weather at lags of 0 to 7 days."""
    return correlate_with_lagged_weather(read_archive(spark, data_dir))
