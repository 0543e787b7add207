"""Publish the daily table to shared storage."""

import logging
from collections.abc import Collection

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from airshed.errors import CopyError, InvalidRequestError, MissingInputError
from airshed.jobs.build import build_from_csv, summarize_table
from airshed.sources import storage
from airshed.sources.partitioned import PartitionedTable, daily_table

log = logging.getLogger(__name__)

DEFAULT_PREFIX = "processed-data"


def publish_table(
    spark: SparkSession, source: str, target: str, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Overwrite ``target/prefix`` with the daily table at ``source`` and return the published table.

    An empty table from a successful build is published; a directory with no data or ``_SUCCESS`` marker is rejected.
    """
    storage.require_folder(spark, source, "source table")
    source_table = daily_table(spark, source)
    target_table = daily_table(spark, _resolve_publish_path(target, prefix))
    storage.require_source_outside_target(spark, target_table.path, source)
    partition_dirs = source_table.folder_digests().keys()
    if not all(map(source_table.partition_in, partition_dirs)):
        raise InvalidRequestError(
            f"{source} holds files outside year=/month= folders, so it is no daily table"
        )
    if not partition_dirs and not storage.exists(
        spark, storage.child(source, "_SUCCESS")
    ):
        raise MissingInputError(
            f"no table was built in {source}; {target_table.path} was left as it is"
        )
    copy_table(
        source_table,
        target_table,
        partition_dirs | target_table.folder_digests().keys(),
    )
    return target_table.read()


def build_and_publish(
    spark: SparkSession,
    raw_dir: str,
    output_path: str,
    target: str,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Build the daily table from raw files, publish it on success, and summarize the published copy."""
    storage.require_source_outside_target(
        spark, raw_dir, _resolve_publish_path(target, prefix)
    )
    build_from_csv(spark, raw_dir, output_path)
    return summarize_table(publish_table(spark, output_path, target, prefix))


def copy_table(
    source: PartitionedTable,
    target: PartitionedTable,
    partition_dirs: Collection[str],
    allow_empty: bool = True,
) -> None:
    """Sync ``partition_dirs`` from source to target and verify that the tables' row counts match.

    The executors stage all partitions before any is swapped in, so a failed source read leaves the target unchanged.
    Partitions missing from the source are deleted only after the swap.
    """
    storage.require_source_outside_target(source.spark, source.path, target.path)
    storage.require_source_outside_target(source.spark, target.path, source.path)
    partitions = {
        source.partition_in(partition_dir) for partition_dir in partition_dirs
    }
    try:
        source_df = source.read()
        row_counts = {
            row[:-1]: row[-1]
            for row in source_df.groupBy(*source.partition_by).count().collect()
        }
        n_source_rows = sum(row_counts.values())
        if n_source_rows == 0 and not allow_empty:
            raise MissingInputError(
                f"{source.path} is empty; {target.path} was left as it is"
            )
        target.overwrite_partitions_of(
            source_df.filter(source.is_in(partitions & row_counts.keys()))
        )
        target.overwrite_with_no_rows(partitions - row_counts.keys() - {None})
        if None in partitions:
            # Only a full overwrite removes files outside the partition layout. The source was just read successfully.
            target.overwrite(source_df)
        n_target_rows = target.read().count()
    except (Py4JJavaError, PySparkException) as error:
        raise CopyError(f"could not copy {source.path} to {target.path}") from error
    if n_target_rows != n_source_rows:
        raise CopyError(
            f"{target.path} holds {n_target_rows} rows after the copy, but its source {n_source_rows}"
        )
    log.info("%s now holds the %d rows of %s", target.path, n_target_rows, source.path)


def _resolve_publish_path(target: str, prefix: str) -> str:
    """Validate and return ``target/prefix``. The target is shared, so only a subdirectory may be overwritten."""
    if {"", ".", ".."} & set(prefix.strip("/").split("/")):
        raise InvalidRequestError(
            f"the prefix {prefix!r} does not name a folder inside {target}"
        )
    return storage.child(target, prefix)
