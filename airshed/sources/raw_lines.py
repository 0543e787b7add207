"""Extract data lines from raw CSV uploads.

Column order varies between files, but Spark's CSV source applies one header to all of them. Files are therefore
read as text, and each data line carries its ``path``, its ``feed`` and its own file's column ``layout``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.csv_fields import split_fields, strip_carriage_return
from airshed.operators.cleaning import case_by_feed
from airshed.schemas import FEEDS

_LINES_PER_CHUNK = 1_000


def feed_from_path(path: Column) -> Column:
    """Return the feed name for a relative path, or null for unrelated files and files in subfolders."""
    return F.when(
        ~path.contains("/"),
        F.coalesce(*(F.when(path.contains(f.file_token), f.name) for f in FEEDS)),
    )


def header_column_indices(header: Column | str) -> Column:
    """Return the zero-based header index of each column required by the row's feed, or -1 if it is missing."""
    required_columns = case_by_feed(lambda feed: F.lit(list(feed.csv_columns)))
    # One expression per column would make the generated loop over lines too large for the JVM to compile.
    return F.transform(
        required_columns,
        lambda name: (F.array_position(split_fields(header), name) - 1).cast("int"),
    )


def filter_source_files(files: DataFrame) -> DataFrame:
    """Filter ``path`` and ``content`` rows to the non-empty files of either feed, adding ``feed`` and ``header``."""
    return (
        files.withColumn("feed", feed_from_path(F.col("path")))
        .filter(F.col("feed").isNotNull() & (F.col("content") != ""))
        .withColumn(
            "header", strip_carriage_return(F.substring_index("content", "\n", 1))
        )
    )


def explode_numbered_lines(files: DataFrame) -> DataFrame:
    """Explode ``path``, ``feed`` and ``content`` rows into one row per line, with ``text`` and ``line_number``."""
    header = strip_carriage_return(F.substring_index("content", "\n", 1))
    # Wrapping the layout in a generator makes Spark evaluate it once per file instead of once per line.
    with_layout = files.select(
        "path",
        "feed",
        "content",
        F.explode(F.array(header_column_indices(header))).alias("layout"),
    )
    lines = with_layout.select(
        "path",
        "feed",
        "layout",
        F.posexplode(F.split("content", "\n")).alias("index", "text"),
    )
    return lines.withColumn("line_number", F.col("index").cast("bigint") + 1)


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop headers and empty lines from numbered lines, returning the remaining text as ``line``."""
    lines = lines.select(
        "path",
        "feed",
        "layout",
        "line_number",
        strip_carriage_return("text").alias("line"),
    )
    return lines.filter((F.col("line_number") > 1) & (F.col("line") != ""))


def extract_data_lines(files: DataFrame) -> DataFrame:
    """Extract data lines from ``path`` and ``content`` rows, repartitioned so large files are parsed in parallel."""
    lines = explode_numbered_lines(filter_source_files(files))
    return filter_data_lines(
        lines.repartition("path", F.floor(F.col("line_number") / _LINES_PER_CHUNK))
    )
