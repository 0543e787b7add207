"""Shared output configuration and query startup for the streaming jobs."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airshed.errors import InvalidRequestError
from airshed.session import default_settings
from airshed.sources import storage
from airshed.sources.partitioned import PartitionedTable
from airshed.sources.reading_log import DEFAULT_BUCKETS, ReadingLog

_QUERY_SETTINGS = {
    # State grows with the number of locations, so use RocksDB to keep it off the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_METADATA_FILE = "_deployment.json"


@dataclass(frozen=True)
class Deployment:
    """Output directory, checkpoint location and trigger settings for a streaming job.

    With an ``interval`` such as ``"10 minutes"``, the job runs until stopped. Without one, it processes all available
    data and exits, which suits scheduled runs. History is split into ``n_buckets`` buckets by location or sensor, so
    a few late readings touch only a small part of it. The bucket count cannot change after the first run.
    """

    output: str
    checkpoint: str
    interval: str | None = None
    n_buckets: int = DEFAULT_BUCKETS

    def table(self, name: str) -> str:
        """Return the path of the named output table."""
        return storage.child(self.output, name)

    def batch_table(
        self, spark: SparkSession, name: str, types: dict[str, str]
    ) -> PartitionedTable:
        """Return a table partitioned by ``batch``, so a replayed micro-batch overwrites its own partition."""
        return PartitionedTable(
            spark,
            self.table(name),
            types | {"batch": "bigint"},
            partition_by=("batch",),
        )

    def log(
        self,
        spark: SparkSession,
        name: str,
        types: dict[str, str],
        key: str = "location",
    ) -> ReadingLog:
        """Return the log of readings from earlier micro-batches."""
        return ReadingLog(spark, self.table(name), types, key, self.n_buckets)

    def start(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``batch_handler`` on each micro-batch. The last batch may be replayed."""
        self._claim_folders(stream_df.sparkSession)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(batch_handler)
            .trigger(**trigger)
        )
        with default_settings(stream_df.sparkSession, _QUERY_SETTINGS):
            return writer.option("checkpointLocation", self.checkpoint).start()

    def _claim_folders(self, spark: SparkSession) -> None:
        """Check that the output and checkpoint have matching metadata, writing it on the first run.

        A different checkpoint would restart batch IDs at 0 and overwrite existing output.
        """
        metadata_paths = [
            storage.child(directory, _METADATA_FILE)
            for directory in (self.checkpoint, self.output)
        ]
        checkpoint_metadata, output_metadata = (
            storage.read_json(spark, path) for path in metadata_paths
        )
        if output_metadata is None and not storage.exists(
            spark, storage.child(self.checkpoint, "offsets")
        ):
            if set(storage.list_names(spark, self.output)) - {_METADATA_FILE}:
                raise InvalidRequestError(
                    f"{self.output} is not empty; a new checkpoint needs a new output folder"
                )
            checkpoint_metadata = output_metadata = {
                "id": uuid.uuid4().hex,
                "n_buckets": self.n_buckets,
            }
            for path in metadata_paths:
                storage.write_record(spark, path, output_metadata)
        if output_metadata is None or output_metadata != checkpoint_metadata:
            raise InvalidRequestError(
                f"{self.output} was not written under the checkpoint {self.checkpoint}"
            )
        if output_metadata["n_buckets"] != self.n_buckets:
            raise InvalidRequestError(
                f"{self.output} has {output_metadata['n_buckets']} buckets, not {self.n_buckets}"
            )
