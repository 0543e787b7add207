"""Maintain the daily table from the live feeds, updating days as late readings arrive.

Lateness is unbounded, so no watermark could ever evict state from a state store. Readings are stored in a
table instead, and each batch recomputes the affected days from that table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airshed.functions.dates import SECONDS_PER_DAY
from airshed.operators.cleaning import is_complete, union_feeds
from airshed.operators.matching import compute_daily_means
from airshed.schemas import DAY_KEY, COMBINED_FEED_TYPES
from airshed.sources.partitioned import daily_table
from airshed.streaming.runtime import Deployment


def start(
    pollution: DataFrame, weather: DataFrame, deployment: Deployment
) -> StreamingQuery:
    """Upsert new and changed days into the ``daily`` table after each batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        reading_log = deployment.log(
            batch_df.sparkSession, "readings", COMBINED_FEED_TYPES
        )
        new_readings = reading_log.write(batch_df, batch_id)
        readings = new_readings.union(
            reading_log.earlier(new_readings, batch_id, SECONDS_PER_DAY)
        )
        daily_table(batch_df.sparkSession, deployment.table("daily")).upsert(
            compute_daily_means(readings), DAY_KEY
        )

    complete_readings = (
        union_feeds(pollution, weather)
        .filter(is_complete())
        .select(*COMBINED_FEED_TYPES)
    )
    return deployment.start(complete_readings, process_batch)


def read(spark: SparkSession, deployment: Deployment) -> DataFrame:
    """Return the current contents of the daily table."""
    return daily_table(spark, deployment.table("daily")).read()
