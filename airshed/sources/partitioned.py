"""Parquet tables with Hive-style ``column=value`` partitioning, such as the daily table."""

import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators.skew import estimate_num_partitions
from airshed.schemas import DAILY_TYPES, PERIOD_KEY, to_ddl
from airshed.session import default_settings
from airshed.sources import storage
from airshed.sources.tables import create_empty_df, write_table
from airshed.workspace import working_folder

Partition = tuple[int, ...]

_STAGING_DIR = "_staging"
# Lists the partitions that are fully staged until all are committed; empty or absent otherwise.
_PENDING_COMMIT_FILE = "_pending.json"
_PACKING_SETTINGS = {
    # Each task writes one partition. Without concurrent writers, Spark would still sort its rows by partition first.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
    # Prevent a union of single-partition DataFrames from collapsing into one task.
    "spark.sql.unionOutputPartitioning": "false",
}


@dataclass(frozen=True)
class PartitionedTable:
    """A table with an explicit schema, partitioned by low-cardinality integer columns such as month.

    Concurrent writers are not supported. Files are sorted by ``sort_by`` so that filters on it can skip row groups.
    If ``file_bytes`` is set, updates compact each partition into files of about that size; ``expected_rows`` then
    lets ``overwrite`` choose the number of tasks without counting rows.
    """

    spark: SparkSession
    path: str
    types: dict[str, str]
    partition_by: tuple[str, ...] = PERIOD_KEY
    sort_by: tuple[str, ...] = ()
    file_bytes: int | None = None
    expected_rows: int | None = None

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the table, or only the given partitions without listing the others. Missing paths read as empty."""
        candidates = (
            [self.path] if partitions is None else map(self.folder_of, partitions)
        )
        folders = [
            folder for folder in candidates if storage.exists(self.spark, folder)
        ]
        return (
            self._scan(*folders) if folders else create_empty_df(self.spark, self.types)
        )

    def is_in(self, partitions: Iterable[Partition]) -> Column:
        """Return a predicate that prunes a scan to the given partitions."""
        return F.concat_ws("/", *self.partition_by).isin(
            ["/".join(map(str, partition)) for partition in partitions]
        )

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partition values in ``df``, sorted."""
        return sorted(
            tuple(row) for row in df.select(*self.partition_by).distinct().collect()
        )

    def folder_of(self, partition: Partition) -> str:
        """Return a partition's path, or a parent path if only its leading values are given."""
        segments = (
            f"{name}={value}"
            for name, value in zip(self.partition_by, partition, strict=False)
        )
        return storage.child(self.path, *segments)

    def partition_in(self, folder: str) -> Partition | None:
        """Parse partition values from a ``folder_digests`` key, or return None if it does not match the layout."""
        match = re.fullmatch(
            "".join(rf"{name}=(0|[1-9]\d*)/" for name in self.partition_by), folder
        )
        return tuple(map(int, match.groups())) if match else None

    def folder_digests(self) -> dict[str, int]:
        """Map each data folder's relative path to a digest of its file names, sizes and modification times."""
        if not storage.is_folder(self.spark, self.path):
            return {}
        relative_path = F.substr(
            "_metadata.file_path",
            F.lit(len(storage.encoded_uri(self.spark, self.path)) + 2),
        )
        files = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(self.path)
        )
        folders = files.groupBy(F.regexp_replace(relative_path, "[^/]+$", ""))
        return dict(
            folders.agg(
                F.bit_xor(F.xxhash64(relative_path, "length", "modificationTime"))
            ).collect()
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table, dropping any partitions not present in ``df``."""
        if self.file_bytes:
            n_tasks = estimate_num_partitions(df, self.expected_rows)
            # Small consecutive ranges can be compacted into large files without re-sorting. The hash breaks ties.
            df = df.repartitionByRange(
                n_tasks, *self.partition_by, *self.sort_by, F.hash(*self.types)
            )
        else:
            # Unlike ``repartition``, rebalancing spreads a large partition over many tasks.
            df = df.hint("rebalance", *self.partition_by)
        self._write(df, "static")

    def overwrite_partitions_of(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite), without a shuffle.

        Spark stages the new partitions and commits them only after every task has succeeded.
        """
        self._write(df, "dynamic")

    def overwrite_partition(self, df: DataFrame, partition: Partition) -> None:
        """Overwrite a single partition with ``df``, even if ``df`` is empty."""
        output_df = df.select(
            *(name for name in self.types if name not in self.partition_by)
        )
        output_df = (
            output_df.sortWithinPartitions(*self.sort_by) if self.sort_by else output_df
        )
        output_df.write.mode("overwrite").parquet(self.folder_of(partition))

    def copy_from(
        self, source: "PartitionedTable", partitions: Sequence[Partition]
    ) -> None:
        """Overwrite the given partitions with their contents in ``source``, without a shuffle."""
        if source.file_bytes:
            with default_settings(self.spark, _PACKING_SETTINGS):
                self._write_in_order(source._packed(partitions), "dynamic")
        else:
            self.overwrite_partitions_of(source.read(partitions))
        self.overwrite_with_no_rows(
            partition for partition in partitions if not source._has(partition)
        )

    def overwrite_with_no_rows(self, partitions: Iterable[Partition]) -> None:
        """Truncate the given partitions, skipping any that do not exist."""
        for partition in filter(self._has, partitions):
            replace(self, path=self.folder_of(partition))._write(
                create_empty_df(self.spark, self.types), "static"
            )

    def upsert(
        self, changes: DataFrame, keys: Sequence[str], keep: Column | None = None
    ) -> None:
        """Replace all existing rows that match ``changes`` on ``keys``, and insert the unmatched changes.

        A change that does not satisfy ``keep`` is treated as a delete. The keys must determine the partition;
        partitions without changes are not rewritten. The operation is idempotent.
        """
        self.recover()
        with working_folder(
            self.spark, storage.child(self.path, _STAGING_DIR), "changes"
        ) as folder:
            changes = changes.select(
                *self.types, (F.lit(True) if keep is None else keep).alias("_keep")
            )
            changes = write_table(changes, folder)
            if affected_partitions := self.partitions_of(changes):
                unchanged_df = self.read(affected_partitions).join(
                    changes.select(*keys), list(keys), "left_anti"
                )
                with self.replacing(affected_partitions) as staging_table:
                    staging_table.overwrite(
                        unchanged_df.unionByName(changes.filter("_keep").drop("_keep"))
                    )

    @contextmanager
    def replacing(
        self, partitions: Sequence[Partition]
    ) -> Iterator["PartitionedTable"]:
        """Yield a staging table whose ``partitions`` replace the existing ones if the block succeeds.

        No partition is overwritten until all are staged, so ``recover`` can finish after a crash without data loss.
        """
        with working_folder(
            self.spark, storage.child(self.path, _STAGING_DIR), "update"
        ) as folder:
            yield self._staged(folder)
            storage.write_record(
                self.spark, storage.child(folder, _PENDING_COMMIT_FILE), partitions
            )
            self._install(folder, partitions)

    def recover(self) -> None:
        """Complete any update that was interrupted while committing its staged partitions."""
        for name in storage.list_names(
            self.spark, storage.child(self.path, _STAGING_DIR)
        ):
            folder = storage.child(self.path, _STAGING_DIR, name)
            if partitions := storage.read_json(
                self.spark, storage.child(folder, _PENDING_COMMIT_FILE)
            ):
                self._install(folder, partitions)

    def _staged(self, folder: str) -> "PartitionedTable":
        return replace(self, path=storage.child(folder, "partitions"))

    def _install(self, folder: str, partitions: Sequence[Partition]) -> None:
        self.copy_from(self._staged(folder), partitions)
        storage.write_record(
            self.spark, storage.child(folder, _PENDING_COMMIT_FILE), []
        )

    def _packed(self, partitions: Sequence[Partition]) -> DataFrame:
        """Scan each given partition's files in order, coalesced into one task per ``file_bytes`` of data."""
        coalesced_scans = []
        for folder in map(self.folder_of, filter(self._has, partitions)):
            file_names = (
                name
                for name in storage.list_names(self.spark, folder)
                if not name.startswith(("_", "."))
            )
            scans = [self._scan(storage.child(folder, name)) for name in file_names]
            n_tasks = (
                storage.get_folder_size(self.spark, folder) // self.file_bytes or 1
            )
            boundaries = sorted(
                {
                    len(scans) * task_index // n_tasks
                    for task_index in range(n_tasks + 1)
                }
            )
            coalesced_scans += (
                reduce(DataFrame.union, scans[start:end]).coalesce(1)
                for start, end in pairwise(boundaries)
            )
        return reduce(
            DataFrame.union, coalesced_scans, create_empty_df(self.spark, self.types)
        )

    def _scan(self, *paths: str) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(self.types)).option(
            "basePath", self.path
        )
        return reader.parquet(*paths).select(*self.types)

    def _has(self, partition: Partition) -> bool:
        return storage.exists(self.spark, self.folder_of(partition))

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        sorted_df = df.select(*self.types).sortWithinPartitions(
            *self.partition_by, *self.sort_by
        )
        self._write_in_order(sorted_df, overwrite_mode)

    def _write_in_order(self, sorted_df: DataFrame, overwrite_mode: str) -> None:
        writer = sorted_df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(*self.partition_by).parquet(self.path)


def daily_table(spark: SparkSession, path: str, **extra_types: str) -> PartitionedTable:
    """Return the daily means table at ``path``, partitioned by year and month, with any extra columns."""
    return PartitionedTable(
        spark, path, DAILY_TYPES | extra_types, sort_by=("location", "date")
    )
