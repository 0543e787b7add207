"""Streaming sources for the live feeds, and the allowed lateness for readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from airshed.functions.dates import SECONDS_PER_HOUR, to_seconds
from airshed.schemas import Feed, to_ddl
from airshed.sources import storage

MAX_DELAY_SECONDS = 72 * SECONDS_PER_HOUR
# Additional files are deferred to the next batch. Results do not depend on this limit or on file order.
MAX_FILES_PER_BATCH = 10_000


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a reader that accepts files of any age. By default Spark skips files a week older than the newest."""
    return spark.readStream.options(
        maxFilesPerTrigger=MAX_FILES_PER_BATCH, maxFileAge="36500d"
    )


def read_feed_stream(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Stream the delivered readings from Parquet files as they arrive in ``folder``."""
    storage.require_folder(spark, folder, f"{feed.name} folder")
    return (
        file_stream_reader(spark).schema(to_ddl(feed.delivered_types)).parquet(folder)
    )


def is_too_late(max_delay_seconds: int = MAX_DELAY_SECONDS) -> Column:
    """Return whether the delay from event time to arrival exceeds the limit. This is the only lateness criterion."""
    return to_seconds("received_at") - to_seconds("timestamp") > max_delay_seconds
