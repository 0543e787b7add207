"""Deduplication of a daily table after repeated uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators.joins import skew_join
from airshed.schemas import DAILY_TYPES, DAY_KEY
from airshed.sources import storage
from airshed.sources.partitioned import daily_table
from airshed.sources.tables import read_archive, write_table
from airshed.workspace import create_scratch_dir


def deduplicate_and_flag_conflicts(daily_df: DataFrame) -> DataFrame:
    """Drop exact duplicates, adding ``n_copies`` and a ``has_conflict`` flag for keys with multiple versions.

    All conflicting versions are retained, since there is no way to tell which is the latest.
    """
    versions = daily_df.groupBy(*DAILY_TYPES).agg(F.count("*").alias("n_copies"))
    conflicts = (
        versions.groupBy(*DAY_KEY)
        .agg((F.count("n_copies") > 1).alias("has_conflict"))
        .filter("has_conflict")
    )
    return skew_join(versions, conflicts, DAY_KEY, "left").fillna(
        {"has_conflict": False}
    )


def repair_table(daily_df: DataFrame, output_path: str) -> DataFrame:
    """Write the deduplicated table to ``output_path/daily`` and its conflicting rows to ``output_path/conflicts``."""
    table = daily_table(
        daily_df.sparkSession,
        storage.child(output_path, "daily"),
        n_copies="bigint",
        has_conflict="boolean",
    )
    table.overwrite(deduplicate_and_flag_conflicts(daily_df))
    repaired_df = table.read()
    write_table(
        repaired_df.filter("has_conflict").hint("rebalance"),
        storage.child(output_path, "conflicts"),
    )
    return repaired_df


def daily_table_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a data directory's archive and flag days with conflicting versions."""
    return repair_table(
        read_archive(spark, data_dir), create_scratch_dir(spark, "repair")
    )
