"""Ingest raw CSV files into one typed table per feed as they arrive, processing each file exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airshed.operators.cleaning import is_complete, is_from_feed
from airshed.schemas import (
    FEEDS,
    MATCH_KEY,
    MATCH_KEY_TYPES,
    MEASURES,
    COMBINED_FEED_TYPES,
    Feed,
)
from airshed.sources.partitioned import PartitionedTable
from airshed.sources.raw_csv import parse_lines
from airshed.sources.raw_folder import RawFolder, list_files
from airshed.streaming.feeds import file_stream_reader
from airshed.streaming.runtime import Deployment


def start(
    spark: SparkSession, raw_folder: str, deployment: Deployment
) -> StreamingQuery:
    """Append the fully parsed lines of new files to the ``pollution`` and ``weather`` tables."""

    def process_batch(new_files: DataFrame, batch_id: int) -> None:
        # The stream carries only file names (at most ``MAX_FILES_PER_BATCH``); the read strategy depends on file size.
        lines = RawFolder(
            spark, raw_folder, names=[row.path for row in new_files.collect()]
        ).lines()
        readings = (
            parse_lines(lines)
            .filter(is_complete())
            .select("path", *COMBINED_FEED_TYPES)
            .persist()
        )
        try:
            for feed in FEEDS:
                _feed_table(spark, deployment, feed).overwrite_partition(
                    readings.filter(is_from_feed(feed)), (batch_id,)
                )
        finally:
            readings.unpersist()

    return deployment.start(
        list_files(spark, raw_folder, reader=file_stream_reader(spark)).select("path"),
        process_batch,
    )


def read(spark: SparkSession, deployment: Deployment) -> DataFrame:
    """Return all ingested readings with their source file and family. The other family's measures are null."""
    pollution, weather = (
        _feed_table(spark, deployment, feed)
        .read()
        .withColumn("family", F.lit(feed.name))
        for feed in FEEDS
    )
    readings = pollution.unionByName(weather, allowMissingColumns=True)
    return readings.select("path", "family", *MATCH_KEY, *MEASURES)


def _feed_table(
    spark: SparkSession, deployment: Deployment, feed: Feed
) -> PartitionedTable:
    types = {
        "path": "string",
        **MATCH_KEY_TYPES,
        **dict.fromkeys(feed.measures, "double"),
    }
    return deployment.batch_table(spark, feed.name, types)
