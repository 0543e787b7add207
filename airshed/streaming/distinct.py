"""Deduplicate pollution readings, which sensors may deliver more than once.

Duplicates are dropped however late they arrive, so seen readings are kept in a log, from which each batch reads only
its own buckets and dates. If a higher-priority duplicate arrives in a later batch, for example when an upload is
split across batches, the superseded row is deleted from the output table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airshed.operators.cleaning import has_no_missing_values
from airshed.schemas import POLLUTION
from airshed.streaming.runtime import Deployment

_DEDUP_KEY = ("sensor_id", "timestamp")
_TYPES = {
    name: POLLUTION.delivered_types[name] for name in _DEDUP_KEY
} | POLLUTION.delivered_types
# Among duplicates of a reading, keep the row that sorts first by these columns.
_DEDUP_ORDER = ("received_at", "p1", "p2", "location", "lat", "lon")


def start(pollution: DataFrame, deployment: Deployment) -> StreamingQuery:
    """Keep the first delivery for each sensor and timestamp in the ``readings`` table."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = deployment.batch_table(batch_df.sparkSession, "readings", _TYPES)
        seen_log = deployment.log(
            batch_df.sparkSession,
            "seen",
            _TYPES | {"supersedes": "bigint"},
            key="sensor_id",
        )
        upserts = seen_log.write(
            _compute_upserts(
                batch_df, seen_log.earlier(batch_df, batch_id, span_seconds=1)
            ),
            batch_id,
        )
        superseded = upserts.filter(F.col("supersedes").isNotNull()).withColumn(
            "batch", F.col("supersedes")
        )
        if not superseded.isEmpty():
            table.upsert(superseded, [*_DEDUP_KEY, "batch"], keep=F.lit(False))
        table.overwrite_partition(upserts, (batch_id,))

    return deployment.start(
        pollution.filter(has_no_missing_values(_TYPES)), process_batch
    )


def read(spark: SparkSession, deployment: Deployment) -> DataFrame:
    """Return the deduplicated readings, one row per sensor and timestamp."""
    return deployment.batch_table(spark, "readings", _TYPES).read().drop("batch")


def _compute_upserts(new_readings: DataFrame, prior_readings: DataFrame) -> DataFrame:
    """Return the new readings that rank first for their key. ``supersedes`` is the batch holding the row to replace."""
    sort_key = F.struct(*_DEDUP_ORDER, F.col("batch").isNull().alias("is_new"))
    return (
        new_readings.unionByName(prior_readings, allowMissingColumns=True)
        .groupBy(*_DEDUP_KEY)
        .agg(F.min(sort_key).alias("best"), F.max("batch").alias("supersedes"))
        .filter("best.is_new")
        .select(*_DEDUP_KEY, "best.*", "supersedes")
    )
