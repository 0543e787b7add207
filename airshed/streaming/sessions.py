"""Incremental sessionization of dust sensor readings.

Spark's session windows emit a session only after it closes, which may never happen for a healthy sensor. This job
instead merges each micro-batch into the stored sessions it could extend, so the table also includes open sessions.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airshed.functions.dates import year_month_columns, timestamp_ntz_lit
from airshed.operators.cleaning import has_no_missing_values
from airshed.operators.sequences import aggregate_activity_spans, with_session_number
from airshed.schemas import MAX_GAP_SECONDS, PERIOD_TYPES
from airshed.sources.partitioned import PartitionedTable
from airshed.streaming.feeds import is_too_late
from airshed.streaming.runtime import Deployment

_KEY = ("sensor_id", "end_time")
_TYPES = {
    "sensor_id": "bigint",
    "start_time": "timestamp_ntz",
    "end_time": "timestamp_ntz",
    "n_readings": "bigint",
}


def start(
    pollution: DataFrame, deployment: Deployment, max_gap: int = MAX_GAP_SECONDS
) -> StreamingQuery:
    """Start the query that maintains the ``sessions`` table. A gap of more than ``max_gap`` seconds ends a session."""

    def upsert_sessions(batch: DataFrame, batch_id: int) -> None:
        min_timestamp = batch.agg(F.min("timestamp")).first()[0]
        if min_timestamp is None:
            return
        table = _sessions_table(batch.sparkSession, deployment)
        table.recover()
        cutoff = min_timestamp - timedelta(seconds=max_gap)
        candidates_df = table.read().filter(
            (F.col("year") * 12 + F.col("month") >= cutoff.year * 12 + cutoff.month)
            & (F.col("end_time") >= timestamp_ntz_lit(cutoff))
        )
        # Merging a replayed batch would double-count readings, so skip it if stored rows already have its batch ID.
        if candidates_df.filter(F.col("batch") == batch_id).isEmpty():
            changes_df = _compute_session_changes(
                candidates_df, batch, max_gap
            ).withColumn("batch", F.lit(batch_id).cast("bigint"))
            table.upsert(changes_df, _KEY, keep=F.col("is_current"))

    readings_df = pollution.filter(
        has_no_missing_values(["sensor_id", "timestamp"]) & ~is_too_late()
    )
    return deployment.start(
        readings_df.select("sensor_id", "timestamp"), upsert_sessions
    )


def read(spark: SparkSession, deployment: Deployment) -> DataFrame:
    """Return one row per session, including open sessions."""
    return _sessions_table(spark, deployment).read().select(*_TYPES)


def _compute_session_changes(
    stored_df: DataFrame, batch: DataFrame, max_gap: int
) -> DataFrame:
    """Return new and updated sessions, plus tombstones (``is_current`` false) for the keys they supersede."""
    new_spans_df = aggregate_activity_spans(batch, ["sensor_id"], max_gap).withColumn(
        "is_new", F.lit(True)
    )
    spans_df = new_spans_df.unionByName(
        stored_df.select(*_TYPES, F.lit(False).alias("is_new"))
    )
    return (
        with_session_number(spans_df, ["sensor_id"], max_gap)
        .groupBy("sensor_id", "session")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("new_end"),
            F.sum("n_readings").alias("n_readings"),
            F.collect_list(F.when(~F.col("is_new"), F.col("end_time"))).alias(
                "old_ends"
            ),
            F.bool_or("is_new").alias("has_changed"),
        )
        .filter("has_changed")
        .withColumn(
            "end_time", F.explode(F.array_union(F.array("new_end"), "old_ends"))
        )
        .select(*_TYPES, (F.col("end_time") == F.col("new_end")).alias("is_current"))
        .withColumns(year_month_columns("end_time"))
    )


def _sessions_table(spark: SparkSession, deployment: Deployment) -> PartitionedTable:
    """Return the sessions table, partitioned by end month so that partition pruning skips old sessions."""
    types = _TYPES | {"batch": "bigint"} | PERIOD_TYPES
    return PartitionedTable(spark, deployment.table("sessions"), types, sort_by=_KEY)
