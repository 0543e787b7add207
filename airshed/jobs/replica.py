"""Incremental replication of the published daily table, copying only changed month partitions.

A sync state file in the replica stores a digest of file names, sizes and modification times for each remote and
replica partition. A partition is copied again if either digest differs from the stored one.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.errors import MissingInputError
from airshed.functions.numeric import nan_to_null
from airshed.jobs.publish import copy_table
from airshed.schemas import PERIOD_KEY
from airshed.sources import storage
from airshed.sources.partitioned import daily_table

log = logging.getLogger(__name__)

_SYNC_STATE_FILE = "_last_sync.json"


def sync_replica(spark: SparkSession, remote: str, replica: str) -> DataFrame:
    """Sync ``replica`` from ``remote`` and return the replica table. Raise if the remote is missing or empty."""
    storage.require_folder(spark, remote, "remote table")
    source = daily_table(spark, remote)
    target = daily_table(spark, replica)
    remote_digests, replica_digests = source.folder_digests(), target.folder_digests()
    partitions = set(filter(source.partition_in, remote_digests))
    state_path = storage.child(replica, _SYNC_STATE_FILE)
    sync_state = storage.read_json(spark, state_path) or {}
    stale = {
        folder
        for folder in partitions
        if sync_state.get(folder)
        != [remote_digests[folder], replica_digests.get(folder)]
    }
    orphaned = replica_digests.keys() - partitions
    if not partitions:
        raise MissingInputError(
            f"the remote table {remote} is empty; the replica was left as it is"
        )
    if stale or orphaned:
        copy_table(source, target, stale | orphaned, allow_empty=False)
        replica_digests = target.folder_digests()
        storage.write_record(
            spark,
            state_path,
            {f: [remote_digests[f], replica_digests.get(f)] for f in partitions},
        )
    log.info(
        "%d of %d months of %s were out of date", len(stale), len(partitions), replica
    )
    return target.read()


def summarize_replica(daily_df: DataFrame) -> DataFrame:
    """Return monthly row and location counts, date range and mean PM2.5, to reconcile a replica with its remote."""
    monthly_df = daily_df.groupBy(*PERIOD_KEY).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("location").alias("n_locations"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.avg(nan_to_null("avg_pm2_5")).alias("mean_pm2_5"),
    )
    return monthly_df.orderBy(*PERIOD_KEY)
