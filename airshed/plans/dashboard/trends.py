"""Trend series and summary statistics for dashboard selections.

A trend covers the full history of the selected locations, regardless of the selected year and month. Its window is
the chart's initial zoom range: the trailing days up to the latest date of any selected location, both ends inclusive.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators.joins import skew_join
from airshed.operators.metric_means import mean_aggregates, sum_count_aggregates
from airshed.plans.dashboard.filters import Selection
from airshed.schemas import DAY_KEY, METRICS, PERIOD_KEY
from airshed.sources.tables import read_archive, read_table
from airshed.workspace import materialize

_RANGE_JOIN_BIN_DAYS = 32


def build_trend(daily: DataFrame, selection: Selection) -> DataFrame:
    """Build the date-ordered trend series for one selection already resolved by ``Selection.completed``."""
    filtered = daily.filter(F.col("location").isin(list(selection.locations)))
    settings = {
        "metric": F.lit(selection.metric),
        "window_days": F.lit(selection.days),
        "last_date": filtered.agg(F.max("date")).scalar(),
    }
    return (
        filtered.withColumns(settings)
        .select(*_trend_columns())
        .orderBy("date", "location", "lat", "lon")
    )


def build_selection_trends(
    daily: DataFrame, selections: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build the date-ordered trend series for each saved selection over its selected ``locations``."""
    last_dates = daily.groupBy("location").agg(F.max("date").alias("last_date"))
    end_dates = (
        skew_join(locations, last_dates, ["location"])
        .groupBy("selection_id")
        .agg(F.max("last_date").alias("last_date"))
    )
    settings = selections.select("selection_id", "metric", "window_days").join(
        end_dates, "selection_id"
    )
    return (
        daily.join(skew_join(locations, settings, ["selection_id"]), "location")
        .select("selection_id", *_trend_columns())
        .orderBy("selection_id", "date", "location", "lat", "lon")
    )


def build_selection_overviews(
    daily: DataFrame, selections: DataFrame, locations: DataFrame
) -> DataFrame:
    """Compute summary statistics for each selection's period, trend and window.

    The daily table is pre-aggregated so that selections are never joined to individual daily rows.
    """
    period_stats = daily.groupBy(*PERIOD_KEY).agg(
        F.count("*").alias("n_period_rows"),
        F.count_distinct("location").alias("n_period_locations"),
        *mean_aggregates(METRICS),
    )
    location_settings = locations.join(selections.drop(*PERIOD_KEY), "selection_id")
    location_totals = daily.groupBy("location").agg(
        F.max("date").alias("last_date"), *sum_count_aggregates()
    )
    trend_stats = (
        skew_join(location_settings, location_totals, ["location"])
        .groupBy("selection_id")
        .agg(F.max("last_date").alias("last_date"), *_rollup_aggregates("trend"))
    )
    trend_stats = materialize(trend_stats, "selection-trends")
    window_stats = _compute_window_stats(
        daily,
        skew_join(
            location_settings,
            trend_stats.select("selection_id", "last_date"),
            ["selection_id"],
        ),
    )
    has_window = F.col("window_days") > 0
    return (
        # Safe to broadcast: one row per calendar month.
        selections.join(F.broadcast(period_stats), list(PERIOD_KEY), "left")
        .join(trend_stats, "selection_id", "left")
        .join(window_stats, "selection_id", "left")
        .select(
            "selection_id",
            "n_period_rows",
            "n_period_locations",
            _selected_metric_value().alias("period_mean"),
            "n_trend_rows",
            "last_date",
            F.when(has_window, F.col("n_window_rows"))
            .otherwise(F.col("n_trend_rows"))
            .alias("n_window_rows"),
            F.when(has_window, F.col("window_mean"))
            .otherwise(F.col("trend_mean"))
            .alias("window_mean"),
        )
        .fillna(
            0, ["n_period_rows", "n_period_locations", "n_trend_rows", "n_window_rows"]
        )
    )


def _compute_window_stats(daily: DataFrame, location_settings: DataFrame) -> DataFrame:
    """Aggregate each selection's window, using a binned range join to avoid matching a location's full history."""

    def date_bin(date: Column | str) -> Column:
        return F.floor(F.unix_date(date) / _RANGE_JOIN_BIN_DAYS)

    daily_totals = (
        daily.groupBy("location", "date")
        .agg(*sum_count_aggregates())
        .withColumn("block", date_bin("date"))
    )
    return (
        location_settings.filter(F.col("window_days") > 0)
        .withColumn(
            "block",
            F.explode(F.sequence(date_bin(_window_start()), date_bin("last_date"))),
        )
        .join(daily_totals, ["location", "block"])
        .filter(F.col("date") >= _window_start())
        .groupBy("selection_id")
        .agg(*_rollup_aggregates("window"))
    )


def _rollup_aggregates(scope: str) -> list[Column]:
    mean = F.try_divide(
        F.sum(_selected_metric_value("sum_")), F.sum(_selected_metric_value("count_"))
    )
    return [F.sum("n_rows").alias(f"n_{scope}_rows"), mean.alias(f"{scope}_mean")]


def _selected_metric_value(prefix: str = "") -> Column:
    return F.coalesce(
        *(
            F.when(F.col("metric") == metric, F.col(prefix + metric))
            for metric in METRICS
        )
    )


def _window_start() -> Column:
    return F.date_sub("last_date", "window_days")


def _trend_columns() -> list[Column | str]:
    has_window = F.col("window_days") > 0
    return [
        *DAY_KEY,
        "metric",
        _selected_metric_value().alias("value"),
        F.when(has_window, _window_start()).alias("window_start"),
        F.when(has_window, F.col("last_date")).alias("window_end"),
        (~has_window | (F.col("date") >= _window_start())).alias("in_window"),
    ]


def _read_saved_selections(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "dashboard_selections"), read_table(
        spark, data_dir, "selection_locations"
    )


def trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trend series for every saved selection, flagging rows in its trailing window."""
    return build_selection_trends(
        read_archive(spark, data_dir), *_read_saved_selections(spark, data_dir)
    )


def selection_overviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for all saved selections."""
    return build_selection_overviews(
        read_archive(spark, data_dir), *_read_saved_selections(spark, data_dir)
    )
