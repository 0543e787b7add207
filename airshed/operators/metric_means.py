"""Unweighted means of the daily table's metrics. Null and NaN are ignored; duplicate rows are included."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airshed.functions.numeric import nan_to_null
from airshed.schemas import METRICS, POLLUTION_METRICS


def replace_nan_with_null(daily: DataFrame) -> DataFrame:
    """Replace NaN with null in every metric column of the daily table."""
    return daily.withColumns({metric: nan_to_null(metric) for metric in METRICS})


def mean_aggregates(metrics: Sequence[str]) -> list[Column]:
    """Build a mean expression for each metric, aliased to the metric's name."""
    return [F.avg(nan_to_null(metric)).alias(metric) for metric in metrics]


def sum_count_aggregates() -> list[Column]:
    """Build additive aggregates for rolling up means: ``n_rows``, ``sum_<metric>`` and ``count_<metric>``."""
    return [
        F.count("*").alias("n_rows"),
        *(F.sum(nan_to_null(metric)).alias(f"sum_{metric}") for metric in METRICS),
        *(F.count(nan_to_null(metric)).alias(f"count_{metric}") for metric in METRICS),
    ]


def compute_metric_means(
    daily: DataFrame, keys: Sequence[str], metrics: Sequence[str] = POLLUTION_METRICS
) -> DataFrame:
    """Compute the mean of each metric per group. The mean is null if all of its values are missing."""
    return daily.groupBy(*keys).agg(*mean_aggregates(metrics))


def average_by_group(
    daily: DataFrame, keys: Sequence[str], metric: str, output_col: str
) -> DataFrame:
    """Average ``metric`` per group as ``output_col``, omitting groups whose values are all missing."""
    valid_df = daily.filter(F.col(metric).isNotNull() & ~F.isnan(metric))
    return valid_df.groupBy(*keys).agg(F.avg(metric).alias(output_col))


def average_by_location_day(
    daily: DataFrame, metric: str, output_col: str
) -> DataFrame:
    """Average ``metric`` per location and date.

    The result has at most 366 rows per location and year, so window partitions by location are always small.
    """
    return average_by_group(daily, ("location", "date"), metric, output_col)


def location_date_window() -> WindowSpec:
    """Return a window partitioned by location and ordered by date, with range frames measured in calendar days."""
    return Window.partitionBy("location").orderBy(F.unix_date("date"))
