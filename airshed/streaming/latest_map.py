"""Maintain a live map table with the latest pollution reading for each location.

The streaming state holds the full map, one row per location, so the table needs no merge or staging copy. Each batch
writes the buckets with new readings once, directly from state, which also restores any bucket lost in a crash.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airshed.operators.cleaning import filter_complete_readings
from airshed.schemas import POLLUTION
from airshed.sources.partitioned import PartitionedTable
from airshed.streaming.runtime import Deployment

_TYPES = {
    "location": "bigint",
    "lat": "double",
    "lon": "double",
    "timestamp": "timestamp_ntz",
    **dict.fromkeys(POLLUTION.measures, "double"),
    "n_readings": "bigint",
    "bucket": "int",
}


def start(pollution: DataFrame, deployment: Deployment) -> StreamingQuery:
    """Update the changed locations in the ``map`` table after each batch."""
    latest_reading = F.max(
        F.struct("timestamp", "received_at", *POLLUTION.measures, "lat", "lon")
    )
    locations = (
        filter_complete_readings(pollution, POLLUTION, keep=["received_at"])
        .groupBy("location")
        .agg(latest_reading.alias("newest"), F.count("*").alias("n_readings"))
        .select("location", "newest.*", "n_readings")
        .withColumn("bucket", F.pmod(F.hash("location"), deployment.n_buckets))
    )
    # Adaptive query execution is disabled in a stateful batch's session, so the table uses the caller's session.
    table = _map_table(pollution.sparkSession, deployment)

    def process_batch(snapshot_df: DataFrame, _batch_id: int) -> None:
        snapshot_df = snapshot_df.repartitionById(
            deployment.n_buckets, "bucket"
        ).persist()
        try:
            changed_buckets = [
                bucket
                for bucket, _ in _count_readings_per_bucket(snapshot_df)
                - _count_readings_per_bucket(table.read())
            ]
            table.overwrite_partitions_of(
                snapshot_df.filter(F.col("bucket").isin(changed_buckets))
            )
        finally:
            snapshot_df.unpersist()

    return deployment.start(locations, process_batch, output_mode="complete")


def read(spark: SparkSession, deployment: Deployment) -> DataFrame:
    """Return the latest reading and total reading count for each location."""
    return _map_table(spark, deployment).read().drop("bucket")


def _count_readings_per_bucket(locations: DataFrame) -> set[tuple[int, int]]:
    return set(
        map(tuple, locations.groupBy("bucket").agg(F.sum("n_readings")).collect())
    )


def _map_table(spark: SparkSession, deployment: Deployment) -> PartitionedTable:
    return PartitionedTable(
        spark, deployment.table("map"), _TYPES, ("bucket",), sort_by=("location",)
    )
