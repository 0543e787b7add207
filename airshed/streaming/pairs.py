"""Join the live pollution and weather feeds, allowing bounded lateness for matching readings.

Readings are buffered in a table rather than in stream-stream join state, which costs several key-value operations
per reading and cannot split a skewed join key. Readings past the allowed lateness go to a separate table, so a batch
never looks back further than that delay, and older months of the buffer table can be expired.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airshed.functions.dates import SECONDS_PER_HOUR
from airshed.operators.cleaning import is_complete, is_from_feed, union_feeds
from airshed.operators.matching import join_readings
from airshed.schemas import (
    MATCH_KEY,
    MATCH_KEY_TYPES,
    MEASURES,
    POLLUTION,
    COMBINED_FEED_TYPES,
    WEATHER,
    Feed,
)
from airshed.streaming.feeds import MAX_DELAY_SECONDS, is_too_late
from airshed.streaming.runtime import Deployment

_PAIR_TYPES = {**MATCH_KEY_TYPES, "date": "date", **dict.fromkeys(MEASURES, "double")}
_TOO_LATE_TYPES = {
    "sensor_id": "bigint",
    **COMBINED_FEED_TYPES,
    "received_at": "timestamp_ntz",
}


def start(
    pollution: DataFrame,
    weather: DataFrame,
    deployment: Deployment,
    max_delay_seconds: int = MAX_DELAY_SECONDS,
) -> StreamingQuery:
    """Append matched pairs to the ``pairs`` table, and readings past the allowed lateness to ``too_late``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        too_late = is_too_late(max_delay_seconds)
        too_late_table = deployment.batch_table(spark, "too_late", _TOO_LATE_TYPES)
        too_late_table.overwrite_partition(
            batch_df.filter(too_late).hint("rebalance"), (batch_id,)
        )

        reading_log = deployment.log(spark, "waiting", COMBINED_FEED_TYPES)
        new_readings = reading_log.write(
            batch_df.filter(is_complete() & ~too_late), batch_id
        )
        pairs = _join_new_pairs(
            new_readings, reading_log.earlier(new_readings, batch_id, SECONDS_PER_HOUR)
        )
        deployment.batch_table(spark, "pairs", _PAIR_TYPES).overwrite_partition(
            pairs, (batch_id,)
        )

    return deployment.start(union_feeds(pollution, weather), process_batch)


def read(spark: SparkSession, deployment: Deployment) -> DataFrame:
    """Return all pairs matched so far."""
    return deployment.batch_table(spark, "pairs", _PAIR_TYPES).read().drop("batch")


def _join_new_pairs(new_readings: DataFrame, prior_readings: DataFrame) -> DataFrame:
    """Return pairs with at least one new reading, so each pair is emitted by the batch that completes it."""

    def select_feed(df: DataFrame, feed: Feed) -> DataFrame:
        return df.filter(is_from_feed(feed)).select(*MATCH_KEY, "date", *feed.measures)

    new_pollution_pairs = join_readings(
        select_feed(new_readings, POLLUTION),
        select_feed(new_readings.union(prior_readings), WEATHER),
    )
    return new_pollution_pairs.unionByName(
        join_readings(
            select_feed(prior_readings, POLLUTION), select_feed(new_readings, WEATHER)
        )
    )
