"""Parse raw CSV uploads into typed readings using an explicit schema. Unparseable values become null."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.csv_fields import parse_field, split_fields
from airshed.operators.cleaning import is_from_feed
from airshed.schemas import FEEDS, MATCH_KEY, MATCH_KEY_TYPES, Feed
from airshed.sources.raw_folder import read_data_lines

# Column types in layout order. The feeds' measures share positions, so each line is parsed for only one feed.
_FIELD_TYPES = (
    *MATCH_KEY_TYPES.values(),
    *["double"] * max(len(feed.measures) for feed in FEEDS),
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines into combined-feed readings by adding the match key and the five measure columns."""
    names = [
        *MATCH_KEY,
        *(f"measure_{index}" for index in range(len(_FIELD_TYPES) - len(MATCH_KEY))),
    ]
    raw_fields = (
        F.get("fields", F.get("layout", index)).alias(name)
        for index, name in enumerate(names)
    )
    parsed_fields = (
        parse_field(F.col(name), data_type).alias(name)
        for name, data_type in zip(names, _FIELD_TYPES, strict=True)
    )
    measures = (
        F.when(is_from_feed(feed), F.col(f"measure_{index}")).alias(measure)
        for feed in FEEDS
        for index, measure in enumerate(feed.measures)
    )
    return (
        lines.withColumn("fields", split_fields("line"))
        .select(*lines.columns, *raw_fields)
        # The generator stops predicate pushdown from duplicating the parsing in every downstream filter.
        .select(*lines.columns, F.inline(F.array(F.struct(*parsed_fields))))
        .select(*lines.columns, *MATCH_KEY, *measures)
    )


def read_raw_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every data line of both feeds as a combined-feed reading, with its source file and raw text."""
    return parse_lines(read_data_lines(spark, folder))


def scan_feed(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read a feed's files into a typed DataFrame with one row per data line, even if no field can be parsed."""
    column_renames = zip(feed.measures, feed.delivered_measures, strict=True)
    readings = parse_lines(read_data_lines(spark, folder, [feed]))
    return readings.select(
        "path",
        *MATCH_KEY,
        *(
            F.col(measure).alias(delivered_name)
            for measure, delivered_name in column_renames
        ),
    )
