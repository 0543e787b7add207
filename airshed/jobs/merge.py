"""Upsert new daily means into the existing daily table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators.matching import compute_daily_means
from airshed.schemas import DAY_KEY
from airshed.sources.partitioned import daily_table
from airshed.sources.tables import read_archive, read_feeds
from airshed.workspace import materialize, create_scratch_dir


def merge_readings(readings_df: DataFrame, path: str) -> DataFrame:
    """Upsert the daily means of the combined feeds into the table at ``path``.

    Each new row replaces all existing rows with the same location, coordinates and date, so the readings must
    cover whole days. Partitions without new rows are not rewritten. Returns every row of the merged table with its
    ``origin``: updated, inserted or kept.
    """
    table = daily_table(readings_df.sparkSession, path)
    table.recover()
    updates_df = materialize(compute_daily_means(readings_df), "fresh-days")
    existing_df = table.read(table.partitions_of(updates_df))
    existing_keys_df = existing_df.select(
        *DAY_KEY, F.lit("updated").alias("origin")
    ).distinct()
    origins_df = (
        updates_df.select(*DAY_KEY)
        .join(existing_keys_df, list(DAY_KEY), "left")
        .fillna({"origin": "inserted"})
    )
    origins_df = materialize(origins_df, "origins")

    table.upsert(updates_df, DAY_KEY)
    return (
        table.read().join(origins_df, list(DAY_KEY), "left").fillna({"origin": "kept"})
    )


def daily_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily means from the input feeds into a scratch copy of the archive, replacing provisional days."""
    history_table = daily_table(spark, create_scratch_dir(spark, "history"))
    history_table.overwrite(read_archive(spark, data_dir))
    return merge_readings(read_feeds(spark, data_dir), history_table.path)
