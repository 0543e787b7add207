"""Split raw CSV lines into valid readings and quarantined records so that none are silently dropped."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators.cleaning import is_from_feed, case_by_feed
from airshed.schemas import FEEDS, MATCH_KEY, Feed
from airshed.sources import storage
from airshed.sources.raw_csv import parse_lines
from airshed.sources.raw_lines import extract_data_lines
from airshed.sources.tables import read_table, write_table
from airshed.workspace import materialize, create_scratch_dir


def quarantine_lines(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Route data lines to ``pollution``, ``weather`` or ``quarantine`` under ``output_dir``.

    Returns the quarantined lines with their path, line number, raw text and first required column that failed to parse.
    """
    is_rejected = F.col("bad_column").isNotNull()
    parsed_df = parse_lines(lines_df).withColumn(
        "bad_column", case_by_feed(_first_invalid_field)
    )
    parsed_df = materialize(
        parsed_df.withColumn("line", F.when(is_rejected, F.col("line"))),
        "checked-lines",
    )

    for feed in FEEDS:
        valid_df = parsed_df.filter(is_from_feed(feed) & ~is_rejected).select(
            "path", "line_number", *MATCH_KEY, *feed.measures
        )
        write_table(valid_df, storage.child(output_dir, feed.name))

    rejected_df = parsed_df.filter(is_rejected).select(
        "path", "line_number", F.col("feed").alias("family"), "bad_column", "line"
    )
    return write_table(
        rejected_df.hint("rebalance"), storage.child(output_dir, "quarantine")
    )


def _first_invalid_field(feed: Feed) -> Column:
    column_pairs = zip(MATCH_KEY + feed.measures, feed.csv_columns, strict=True)
    return F.coalesce(
        *(
            F.when(F.col(column).isNull(), csv_column)
            for column, csv_column in column_pairs
        )
    )


def csv_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines that the daily job would drop, with their path, line number and rejection reason."""
    lines_df = extract_data_lines(read_table(spark, data_dir, "raw_files"))
    return quarantine_lines(lines_df, create_scratch_dir(spark, "lines"))
