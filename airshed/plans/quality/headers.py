"""Header validation for raw CSV files, to be run before loading them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.csv_fields import split_fields
from airshed.functions.numeric import arg_max
from airshed.operators.cleaning import case_by_feed
from airshed.schemas import Feed
from airshed.sources.raw_lines import filter_source_files
from airshed.sources.tables import read_table
from airshed.workspace import materialize


def check_headers(headers: DataFrame) -> DataFrame:
    """Report each file's column count, missing columns, and whether it has its feed's most common header.

    Expects ``path``, ``feed`` and ``header`` columns. Ties for most common go to the header that sorts first.
    """
    headers = materialize(headers.select("path", "feed", "header"), "headers")
    header_counts = headers.groupBy("feed", "header").count()
    most_common_headers = header_counts.groupBy("feed").agg(
        arg_max("header", "count").alias("usual")
    )

    def format_missing_columns(feed: Feed) -> Column:
        return F.concat_ws(
            ",",
            *(
                F.when(~F.array_contains("names", name), name)
                for name in feed.csv_columns
            )
        )

    return (
        # Safe to broadcast: one row per feed.
        headers.join(F.broadcast(most_common_headers), "feed")
        .withColumn("names", split_fields("header"))
        .select(
            "path",
            F.col("feed").alias("family"),
            F.size("names").alias("n_columns"),
            case_by_feed(format_missing_columns).alias("missing_columns"),
            (F.col("header") == F.col("usual")).alias("is_usual"),
        )
    )


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check raw file headers for missing required columns and deviations from the feed's most common header."""
    return check_headers(filter_source_files(read_table(spark, data_dir, "raw_files")))
