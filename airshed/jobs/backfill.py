"""Month-by-month backfill of the daily table that can be interrupted at any point and resumed."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.dates import year_month_columns
from airshed.jobs.build import summarize_table
from airshed.operators.cleaning import is_complete
from airshed.operators.matching import compute_daily_means
from airshed.schemas import PERIOD_KEY, COMBINED_FEED_TYPES
from airshed.sources import storage
from airshed.sources.partitioned import Partition, daily_table
from airshed.sources.tables import read_feeds
from airshed.workspace import create_scratch_dir, get_checkpoint_dir, working_folder

log = logging.getLogger(__name__)

MAX_FULL_SCANS = 4

_COMPLETION_MARKER_DIR = "_finished"


def list_month_partitions(df: DataFrame) -> list[Partition]:
    """Return the sorted (year, month) partitions with at least one complete reading in the combined feeds."""
    return sorted(
        tuple(row)
        for row in _filter_complete_readings(df)
        .select(*PERIOD_KEY)
        .distinct()
        .collect()
    )


def get_completed_months(spark: SparkSession, path: str) -> set[Partition]:
    """Return the months already backfilled for the table at ``path``."""
    marker_names = storage.list_names(
        spark, storage.child(path, _COMPLETION_MARKER_DIR)
    )
    return {
        tuple(map(int, name.removesuffix(".json").split("-"))) for name in marker_names
    }


def backfill_table(
    readings: DataFrame, path: str, months: list[Partition] | None = None
) -> DataFrame:
    """Backfill the pending ``months`` (by default, all months with readings) and return the table as a DataFrame.

    A month is marked complete only after its files are written, and later runs skip it. Partial output from an
    interrupted month is overwritten.
    """
    spark = readings.sparkSession
    table = daily_table(spark, path)
    completed = get_completed_months(spark, path)
    pending = [
        month
        for month in (list_month_partitions(readings) if months is None else months)
        if month not in completed
    ]
    with _stage_by_month(readings, pending) as source_df:
        for year, month in pending:
            month_df = source_df.filter(
                (F.col("year") == year) & (F.col("month") == month)
            )
            table.overwrite_partition(compute_daily_means(month_df), (year, month))
            marker = {"application": spark.sparkContext.applicationId}
            storage.write_record(
                spark,
                storage.child(path, _COMPLETION_MARKER_DIR, f"{year}-{month:02d}.json"),
                marker,
            )
            log.info("finished %d-%02d of %s", year, month, path)
    return table.read()


@contextmanager
def _stage_by_month(
    readings: DataFrame, months: list[Partition]
) -> Iterator[DataFrame]:
    """Yield the complete readings, staged in month partitions if there are more than ``MAX_FULL_SCANS`` months.

    Parquet predicate pushdown does not apply to ``timestamp_ntz``, so each month filter scans the feeds in full.
    Beyond a few months, it is cheaper to write a partitioned copy first, which needs no shuffle.
    """
    spark = readings.sparkSession
    complete_df = _filter_complete_readings(readings).select(
        *COMBINED_FEED_TYPES, *PERIOD_KEY
    )
    if len(months) <= MAX_FULL_SCANS:
        yield complete_df
        return
    month_filter = (F.col("year") * 12 + F.col("month")).isin(
        [year * 12 + month for year, month in months]
    )
    with working_folder(spark, get_checkpoint_dir(spark), "backfill") as staging_dir:
        complete_df.filter(month_filter).write.mode("append").partitionBy(
            *PERIOD_KEY
        ).parquet(staging_dir)
        yield spark.read.schema(complete_df.schema).parquet(staging_dir)


def _filter_complete_readings(readings: DataFrame) -> DataFrame:
    return readings.filter(is_complete()).withColumns(year_month_columns("timestamp"))


def daily_backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill half of the months in the input feeds, resume in a second run, and summarize the table."""
    readings = read_feeds(spark, data_dir)
    path = create_scratch_dir(spark, "daily")
    months = list_month_partitions(readings)
    backfill_table(readings, path, months[: len(months) // 2])
    return summarize_table(backfill_table(readings, path, months))
