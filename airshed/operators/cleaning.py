"""Filter out incomplete raw readings, and union the two feeds into one table."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.schemas import MATCH_KEY, MEASURES, POLLUTION, WEATHER, Feed

_NAN_CHECK_COLUMNS = {"lat", "lon", *MEASURES, *POLLUTION.delivered_measures}


def has_no_missing_values(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when none of ``columns`` is null or NaN.

    Unlike ``dropna``, this form allows the null checks to be pushed down to the Parquet reader.
    """
    columns = list(columns)
    null_checks = [F.col(name).isNotNull() for name in columns]
    return reduce(
        and_,
        null_checks
        + [~F.isnan(name) for name in columns if name in _NAN_CHECK_COLUMNS],
    )


def rename_measures(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Rename raw measure columns to their analysis names: ``p1`` to ``pm10`` and ``p2`` to ``pm2_5``."""
    return raw_df.withColumnsRenamed(
        dict(zip(feed.delivered_measures, feed.measures, strict=True))
    )


def filter_complete_readings(
    raw_df: DataFrame, feed: Feed, keep: Iterable[str] = ()
) -> DataFrame:
    """Return the readings with no missing match key or measure values, adding a ``date`` column.

    Duplicates and implausible values are retained. Other columns, including those in ``keep``, are not checked.
    """
    return (
        rename_measures(raw_df, feed)
        .filter(has_no_missing_values(MATCH_KEY + feed.measures))
        .select(*MATCH_KEY, F.to_date("timestamp").alias("date"), *feed.measures, *keep)
    )


def union_feeds(pollution: DataFrame, weather: DataFrame) -> DataFrame:
    """Union the raw rows of both feeds, tagged with a ``feed`` column. The other feed's measures are null.

    Grouping this table replaces most joins between the feeds and allows partial aggregation before the shuffle.
    """
    pollution, weather = (
        rename_measures(raw_df, feed).withColumn("feed", F.lit(feed.name))
        for raw_df, feed in ((pollution, POLLUTION), (weather, WEATHER))
    )
    return pollution.unionByName(weather, allowMissingColumns=True)


def is_from_feed(feed: Feed) -> Column:
    """Return a predicate that matches the unioned rows from ``feed``."""
    return F.col("feed") == feed.name


def case_by_feed(build_expr: Callable[[Feed], Column]) -> Column:
    """Build a CASE expression that selects ``build_expr(feed)`` according to each unioned row's feed."""
    return F.when(is_from_feed(POLLUTION), build_expr(POLLUTION)).otherwise(
        build_expr(WEATHER)
    )


def is_complete() -> Column:
    """Return a predicate that matches unioned rows with a complete match key and all of their feed's measures."""
    return case_by_feed(lambda feed: has_no_missing_values(MATCH_KEY + feed.measures))
