"""Scratch space on shared storage for intermediate tables that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from airshed.errors import InvalidRequestError
from airshed.session import default_settings, is_local
from airshed.sources import storage

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise InvalidRequestError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="airshed-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a directory on shared storage that is deleted when the application exits."""
    filesystem, path = _create_dir(spark, get_checkpoint_dir(spark), purpose)
    filesystem.deleteOnExit(path)
    return path.toString()


@contextmanager
def working_folder(spark: SparkSession, parent: str, purpose: str) -> Iterator[str]:
    """Yield a new directory under ``parent``. It is deleted on success and left in place on failure."""
    filesystem, path = _create_dir(spark, parent, purpose)
    yield path.toString()
    filesystem.delete(path, True)


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` to shared storage as Parquet and return a DataFrame that reads it back.

    This truncates the lineage, gives the planner accurate size statistics and still allows column pruning.
    """
    spark = frame.sparkSession
    path = create_scratch_dir(spark, purpose)
    frame.write.mode("append").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def temporary_table(
    frame: DataFrame, purpose: str, bucket_by: tuple[int, str] | None = None
) -> Iterator[DataFrame]:
    """Materialize ``frame`` in a working directory. The result is valid only inside the ``with`` block.

    Pass ``bucket_by=(n_buckets, column)`` to join or group on that column without a shuffle. Spark keeps bucketing
    metadata only in the catalog, so a bucketed table is registered there until the block exits.
    """
    spark = frame.sparkSession
    with working_folder(spark, get_checkpoint_dir(spark), purpose) as path:
        if bucket_by is None:
            frame.write.mode("append").parquet(path)
            yield spark.read.schema(frame.schema).parquet(path)
            return
        table_name = f"airshed_{uuid.uuid4().hex}"
        # Without concurrent output writers, Spark sorts a task's rows even if it writes only one bucket.
        with default_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "2"}):
            frame.write.bucketBy(*bucket_by).saveAsTable(
                table_name, "parquet", path=path
            )
        try:
            yield spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")


def _create_dir(spark: SparkSession, parent: str, purpose: str):
    filesystem, path = storage.resolve_path(
        spark, storage.child(parent, f"{purpose}-{uuid.uuid4().hex}")
    )
    filesystem.mkdirs(path)
    return filesystem, path
