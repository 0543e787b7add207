"""Compact a feed's small arrival-date partitions into a month-partitioned store.

Each run first records its input files in a manifest. Rows are tagged with the run ID, so retries are idempotent.
Landing files are left in place: ``list_compacted_files`` returns those that a lifecycle policy can safely expire.
"""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.errors import CopyError, InvalidRequestError
from airshed.functions.dates import year_month_columns
from airshed.operators.joins import broadcast_if_small
from airshed.operators.skew import estimate_num_partitions
from airshed.schemas import ARRIVAL_DATE, PERIOD_KEY, PERIOD_TYPES, Feed, to_ddl
from airshed.sources import storage
from airshed.sources.partitioned import Partition, PartitionedTable

log = logging.getLogger(__name__)

FILE_BYTES = 128 * 2**20

_RUN_COLUMN = "compaction_run"
_TAKEN, _FINISHED = "_taken", "_finished"


def get_reading_store(spark: SparkSession, path: str, feed: Feed) -> PartitionedTable:
    """Return a feed's readings table, partitioned by event year and month. Null timestamps go to year 0, month 0."""
    column_types = feed.delivered_types | {_RUN_COLUMN: "int"} | PERIOD_TYPES
    return PartitionedTable(
        spark,
        path,
        column_types,
        sort_by=("location", "timestamp"),
        file_bytes=FILE_BYTES,
    )


def compact_feed(spark: SparkSession, landing: str, store: str, feed: Feed) -> None:
    """Load all unprocessed files under ``landing`` into ``store`` without modifying or deduplicating their rows.

    Only partitions with new rows are rewritten, and their old files are kept until the new ones are verified. An
    interrupted run is recovered first, and an empty landing directory adds no rows.
    """
    storage.require_folder(spark, landing, "landing folder")
    storage.require_source_outside_target(spark, landing, store)
    storage.require_source_outside_target(spark, store, landing)
    table = get_reading_store(spark, store, feed)
    manifest = _taken(spark, store)
    run = _count_completed_runs(spark, store)
    table.recover()
    # An interrupted run restarts with the same run ID and reprocesses its files along with any new arrivals.
    listing_df = _read_landing_files(
        spark, landing, "binaryFile", storage.LISTING_SCHEMA
    )
    manifest.overwrite_partition(
        listing_df.join(list_compacted_files(spark, store), "file", "left_anti").hint(
            "rebalance"
        ),
        (run,),
    )
    files_df = manifest.read([(run,)])
    n_files, n_dated, dates = files_df.agg(
        F.count("*"), F.count(ARRIVAL_DATE), F.collect_set(ARRIVAL_DATE)
    ).first()
    if n_dated < n_files:
        raise InvalidRequestError(
            f"{n_files - n_dated} files of {landing} lie in no folder {ARRIVAL_DATE}=<date>"
        )
    if n_files:
        landing_df = _read_landing_files(
            spark, landing, "parquet", to_ddl(feed.delivered_types)
        ).filter(F.col(ARRIVAL_DATE).isin(dates))
        _merge_into_partitions(
            table,
            landing_df.join(broadcast_if_small(files_df, n_files), "file", "left_semi"),
            run,
        )
        storage.write_record(
            spark, storage.child(store, _FINISHED, f"{run}.json"), {"n_files": n_files}
        )
    log.info("%s took in %d files of %s", store, n_files, landing)


def list_compacted_files(spark: SparkSession, store: str) -> DataFrame:
    """Return each compacted and verified ``file`` as a path relative to the landing directory."""
    return (
        _taken(spark, store)
        .read()
        .filter(F.col(_RUN_COLUMN) < _count_completed_runs(spark, store))
        .select("file")
    )


def summarize_store(spark: SparkSession, store: str, feed: Feed) -> DataFrame:
    """Return monthly counts of rows, distinct rows, arrival dates and data files, plus the latest arrival time."""
    store_df = get_reading_store(spark, store, feed).read()
    files_df = (
        store_df.withColumn("file", F.input_file_name())
        .groupBy(*PERIOD_KEY, "file")
        .count()
    )
    counts = (
        files_df.groupBy(*PERIOD_KEY)
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_files"))
        .toArrow()
    )
    n_partitions = estimate_num_partitions(store_df, sum(counts["n_rows"].to_pylist()))
    # Nearly all rows are distinct, so partial aggregation before the shuffle would hold a whole file in memory.
    repartitioned_df = store_df.repartition(
        n_partitions, "sensor_id", "location", "timestamp", "received_at"
    )
    distinct_df = repartitioned_df.select(*PERIOD_KEY, *feed.delivered_types).distinct()
    monthly_df = distinct_df.groupBy(*PERIOD_KEY).agg(
        F.count("*").alias("n_distinct_rows"),
        F.count_distinct(F.to_date("received_at")).alias("n_arrival_dates"),
        F.max("received_at").alias("last_received_at"),
    )
    monthly_df = monthly_df.join(
        F.broadcast(spark.createDataFrame(counts)), list(PERIOD_KEY)
    )
    stat_cols = (
        "n_rows",
        "n_distinct_rows",
        "n_arrival_dates",
        "last_received_at",
        "n_files",
    )
    return monthly_df.select(F.lit(feed.name).alias("feed"), *PERIOD_KEY, *stat_cols)


def _taken(spark: SparkSession, store: str) -> PartitionedTable:
    column_types = {"file": "string", ARRIVAL_DATE: "date", _RUN_COLUMN: "int"}
    return PartitionedTable(
        spark,
        storage.child(store, _TAKEN, "files"),
        column_types,
        partition_by=(_RUN_COLUMN,),
    )


def _count_completed_runs(spark: SparkSession, store: str) -> int:
    return len(storage.list_names(spark, storage.child(store, _FINISHED)))


def _read_landing_files(
    spark: SparkSession, landing: str, kind: str, schema: str
) -> DataFrame:
    df = spark.read.format(kind).schema(schema).load(landing)
    # The arrival date comes from partition discovery, so the column is missing until a partition contains a file.
    arrival_date = F.col(ARRIVAL_DATE) if ARRIVAL_DATE in df.columns else F.lit(None)
    relative_path = F.substring_index("_metadata.file_path", "/", -2)
    return df.withColumns(
        {ARRIVAL_DATE: arrival_date.cast("date"), "file": relative_path}
    )


def _merge_into_partitions(
    table: PartitionedTable, new_df: DataFrame, run: int
) -> None:
    partition_cols = {
        name: F.coalesce(expr, F.lit(0))
        for name, expr in year_month_columns("timestamp").items()
    }
    new_df = new_df.withColumns(partition_cols | {_RUN_COLUMN: F.lit(run)}).select(
        *table.types
    )
    # Scan the landing files once to get the affected partitions, row counts and checksums for verifying the staged copy.
    new_checksums_df = table.spark.createDataFrame(_compute_checksums(new_df).toArrow())
    partitions = table.partitions_of(new_checksums_df)
    existing_df = table.read(partitions).filter(F.col(_RUN_COLUMN) != run)
    expected = _collect_partition_totals(
        new_checksums_df.union(_compute_checksums(existing_df))
    )
    with table.replacing(partitions) as staging_table:
        replace(
            staging_table, expected_rows=sum(n_rows for n_rows, _ in expected.values())
        ).overwrite(existing_df.union(new_df))
        if (
            _collect_partition_totals(_compute_checksums(staging_table.read()))
            != expected
        ):
            raise CopyError(
                f"the rows staged for {table.path} differ from those read; the store was left as it is"
            )


def _compute_checksums(df: DataFrame) -> DataFrame:
    return df.groupBy(*PERIOD_KEY).agg(
        F.count("*").alias("n_rows"), F.sum(F.hash(*df.columns)).alias("checksum")
    )


def _collect_partition_totals(checksums_df: DataFrame) -> dict[Partition, tuple]:
    return {
        row[:2]: row[2:]
        for row in checksums_df.groupBy(*PERIOD_KEY).sum("n_rows", "checksum").collect()
    }
