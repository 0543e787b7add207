"""Incremental refresh of a daily table with new and late-arriving readings.

For each feed the table stores a watermark (the latest arrival time processed) and the row count at that time. A
refresh reads each feed from its watermark, inclusive, since the upload at the watermark may have been only partially
loaded. All earlier rows are kept in a reading log next to the table, so late readings can be matched against them.
"""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from airshed.functions.dates import SECONDS_PER_DAY, timestamp_ntz_lit
from airshed.operators.cleaning import is_complete, is_from_feed, case_by_feed
from airshed.operators.joins import skew_join
from airshed.operators.matching import compute_daily_means_with_counts
from airshed.operators.skew import MAX_ROWS_IN_TASK
from airshed.schemas import ARRIVAL_DATE, DAY_KEY, FEEDS, COMBINED_FEED_TYPES
from airshed.session import default_settings
from airshed.sources import storage
from airshed.sources.partitioned import daily_table
from airshed.sources.reading_log import ReadingLog
from airshed.sources.tables import read_feeds_with_arrival_date
from airshed.workspace import materialize, create_scratch_dir

log = logging.getLogger(__name__)

_RECORDS, _READINGS = "_refreshes", "_readings"
# A task aggregates every arrival it scans, so bound its input by writing small files and reading one file per task.
_SMALL_FILES_CONF = {"spark.sql.files.maxRecordsPerFile": str(MAX_ROWS_IN_TASK)}
_TASK_PER_FILE_CONF = {"spark.sql.files.openCostInBytes": "1g"}

# Maps each feed to [latest arrival time in ISO format, row count at that time].
Watermarks = dict[str, list]


def get_latest_watermark(spark: SparkSession, path: str) -> datetime | None:
    """Return the latest arrival time included in the table at ``path``, or ``None`` before its first refresh."""
    _, watermarks = _load_checkpoint(spark, path)
    return max(
        (datetime.fromisoformat(time) for time, _ in watermarks.values()), default=None
    )


def refresh_table(
    readings: DataFrame, path: str, arrived_before: datetime | None = None
) -> DataFrame:
    """Incrementally refresh the table at ``path`` from all combined feed readings to date, and return the table.

    Only location-days with new readings are recomputed, and only their month partitions are rewritten. The checkpoint
    is written last, so an interrupted refresh is safe to rerun. The output includes ``n_pairs``.

    Each feed must be loaded in arrival order, but either may lag and an upload may be loaded in parts. If the readings
    have an ``arrival_date`` column, partitions before the watermarks are pruned.
    """
    spark = readings.sparkSession
    table, (n_refreshes, watermarks) = daily_table(
        spark, path, n_pairs="bigint"
    ), _load_checkpoint(spark, path)
    if arrived_before is not None:
        readings = readings.filter(
            F.col("received_at") < timestamp_ntz_lit(arrived_before)
        )
    if ARRIVAL_DATE in readings.columns:
        readings = readings.filter(
            F.coalesce(
                F.col(ARRIVAL_DATE) >= F.to_date(_feed_watermark(watermarks)),
                F.lit(True),
            )
        )
    arrivals = readings.filter(
        F.col("received_at") >= _feed_watermark(watermarks)
    ).select(*COMBINED_FEED_TYPES, "received_at")
    arrivals, on_watermark_date = _stage_arrivals(arrivals, watermarks)

    new_watermarks, unchanged_feeds = _advance_watermarks(
        arrivals.filter(on_watermark_date), watermarks
    )
    if new_watermarks != watermarks:
        valid_df = arrivals.filter(is_complete()).withColumn(
            "date", F.to_date("timestamp")
        )
        is_processed = (
            on_watermark_date
            & (F.col("received_at") == _feed_watermark(watermarks))
            & F.col("feed").isin(unchanged_feeds)
        )
        reading_log = ReadingLog(
            spark, storage.child(path, _READINGS), COMBINED_FEED_TYPES, "location"
        )
        with default_settings(spark, _TASK_PER_FILE_CONF):
            reading_log.write(
                valid_df.filter(F.col("received_at") < _feed_watermark(new_watermarks)),
                n_refreshes,
            )
            affected_df = (
                _get_affected_readings(valid_df, is_processed, reading_log, n_refreshes)
                if n_refreshes
                else valid_df
            )
            table.upsert(compute_daily_means_with_counts(affected_df), DAY_KEY)
        checkpoint = {"n_refreshes": n_refreshes + 1, "marks": new_watermarks}
        storage.write_record(spark, _checkpoint_path(path, n_refreshes), checkpoint)
    log.info(
        "%s is current to %s",
        path,
        {feed: time for feed, (time, _) in new_watermarks.items()},
    )
    return table.read()


def _checkpoint_path(path: str, batch_id: int) -> str:
    """Return one of two alternating checkpoint paths, so an interrupted write leaves the other intact."""
    return storage.child(path, _RECORDS, f"{batch_id % 2}.json")


def _load_checkpoint(spark: SparkSession, path: str) -> tuple[int, Watermarks]:
    checkpoints = filter(
        None,
        (storage.read_json(spark, _checkpoint_path(path, slot)) for slot in range(2)),
    )
    return max(
        (
            (checkpoint["n_refreshes"], checkpoint["marks"])
            for checkpoint in checkpoints
        ),
        default=(0, {}),
    )


def _feed_watermark(watermarks: Watermarks) -> Column:
    """Return the watermark for each row's feed, or ``datetime.min`` if the feed has none."""
    times = {
        feed: datetime.fromisoformat(time) for feed, (time, _) in watermarks.items()
    }
    return case_by_feed(
        lambda feed: timestamp_ntz_lit(times.get(feed.name, datetime.min))
    )


def _stage_arrivals(
    arrivals: DataFrame, watermarks: Watermarks
) -> tuple[DataFrame, Column]:
    """Materialize the arrivals and return them with a predicate matching the old and new watermark dates.

    Spark pushes date predicates down to Parquet, but not ``TIMESTAMP_NTZ`` predicates.
    """
    max_dates = Observation()
    arrivals = arrivals.withColumn(ARRIVAL_DATE, F.to_date("received_at")).observe(
        max_dates,
        *(
            F.max(F.when(is_from_feed(feed), F.col(ARRIVAL_DATE))).alias(feed.name)
            for feed in FEEDS
        ),
    )
    with default_settings(arrivals.sparkSession, _SMALL_FILES_CONF):
        arrivals = materialize(arrivals, "arrivals")
    old_dates = (datetime.fromisoformat(time).date() for time, _ in watermarks.values())
    return arrivals, F.col(ARRIVAL_DATE).isin(
        [*old_dates, *filter(None, max_dates.get.values())]
    )


def _get_affected_readings(
    valid_df: DataFrame, is_processed: Column, reading_log: ReadingLog, batch_id: int
) -> DataFrame:
    """Return the new arrivals plus all previously processed readings for the same location-days."""
    new_df = valid_df.filter(~is_processed)
    affected_days = new_df.groupBy("location", "date").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
    )
    affected_days = materialize(affected_days, "affected-days")
    processed_df = skew_join(
        valid_df.filter(is_processed),
        affected_days.select("location", "date"),
        ["location", "date"],
        "left_semi",
    )
    time_bounds = affected_days.select(
        "location", F.explode(F.array("first", "last")).alias("timestamp")
    )
    logged_df = reading_log.earlier(time_bounds, batch_id, SECONDS_PER_DAY)
    return (
        new_df.select(*COMBINED_FEED_TYPES)
        .union(processed_df.select(*COMBINED_FEED_TYPES))
        .union(logged_df.select(*COMBINED_FEED_TYPES))
    )


def _advance_watermarks(
    arrivals: DataFrame, watermarks: Watermarks
) -> tuple[Watermarks, list[str]]:
    """Return the updated watermarks and the feeds whose row count at the old watermark is unchanged."""
    count_at_old_watermark = F.max(
        F.when(F.col("received_at") == _feed_watermark(watermarks), F.col("count"))
    )
    upload_counts = arrivals.groupBy("feed", "received_at").count()
    feed_stats = (
        upload_counts.groupBy("feed")
        .agg(F.max(F.struct("received_at", "count")), count_at_old_watermark)
        .collect()
    )
    latest = {
        feed: [time.isoformat(), n_rows] for feed, (time, n_rows), _ in feed_stats
    }
    return watermarks | latest, [
        feed
        for feed, _, n_rows in feed_stats
        if feed in watermarks and n_rows == watermarks[feed][1]
    ]


def daily_table_late_refresh(
    spark: SparkSession, data_dir: str, first_build_at: datetime = datetime(2024, 2, 1)
) -> DataFrame:
    """Build a daily table as of ``first_build_at``, refresh it, and return it with pair counts before and after."""
    readings = read_feeds_with_arrival_date(spark, data_dir)
    path = create_scratch_dir(spark, "daily")
    initial_df = refresh_table(readings, path, arrived_before=first_build_at)
    initial_counts = materialize(
        initial_df.select(*DAY_KEY, F.col("n_pairs").alias("n_pairs_before")),
        "first-build",
    )
    return (
        refresh_table(readings, path)
        .join(initial_counts, list(DAY_KEY), "left")
        .fillna({"n_pairs_before": 0})
    )
