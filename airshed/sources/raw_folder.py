"""Read the top-level source files of a raw upload folder, reading each file once.

Small files are read whole, including the header. Large or compressed files are streamed in splits, after a separate
task reads only the header line. Neither read path shuffles or sorts lines, and both produce the same result.
"""

import logging
import re
from collections.abc import Sequence
from functools import cached_property, reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from airshed.errors import InvalidRequestError, MissingInputError
from airshed.functions.csv_fields import strip_carriage_return
from airshed.operators.joins import broadcast_if_small
from airshed.schemas import FEEDS, Feed
from airshed.session import first_row_per_partition, with_task_per_split
from airshed.sources import storage
from airshed.sources.raw_lines import (
    filter_data_lines,
    feed_from_path,
    header_column_indices,
    explode_numbered_lines,
    filter_source_files,
)
from airshed.workspace import create_scratch_dir

log = logging.getLogger(__name__)

MAX_WHOLE_FILE_BYTES = 8 * 2**20
SPLIT_BYTES = 32 * 2**20

# File extensions that Spark uses to select a codec, mapped to each format's magic number as a hex pattern.
_MAGIC_NUMBERS = {
    "bz2": "425A68",
    "deflate": "78(01|5E|9C|DA)",
    "gz": "1F8B",
    "gzip": "1F8B",
    "lz4": "00|04224D18",
    "snappy": "00|FF060000",
    "zst": "28B52FFD",
    "zstd": "28B52FFD",
}
# A task must load a whole file to inspect its first bytes, so larger files are checked through the file system API.
_MAX_INSPECTED_BYTES = 256 * 2**20
_COPY_SUFFIX = ".txt"
_NEVER_SPLIT_BYTES = 2**38
_ROW_IDS_PER_TASK = 2**33


class RawFolder:
    """Reader for the non-empty files of ``feeds`` in ``folder``, optionally limited to the given ``names``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        feeds: Sequence[Feed] = FEEDS,
        names: list[str] | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._feeds = feeds
        self._names = names
        self._files = list_files(spark, folder, feeds, names)
        count_exprs = (
            F.count("*"),
            F.count_if(_may_stream()),
            F.count_if(_has_codec_suffix()),
        )
        counts = self._files.groupBy("feed").agg(*count_exprs).collect()
        self.n_files = {feed: n_files for feed, n_files, _, _ in counts}
        self._max_streamed, self._n_suffixed = (
            sum(row[column] for row in counts) for column in (2, 3)
        )

    def lines(self, numbered: bool = False) -> DataFrame:
        """Return the data lines. ``line_number`` is opt-in because it requires counting the lines of streamed files."""
        lines = filter_data_lines(explode_numbered_lines(self._whole_files()))
        if self._max_streamed:
            lines = lines.union(filter_data_lines(self._streamed_lines(numbered)))
        return lines if numbered else lines.drop("line_number")

    def headers(self) -> DataFrame:
        """Return the ``path``, ``feed`` and ``header`` of each file."""
        headers = filter_source_files(self._whole_files()).select(
            "path", "feed", "header"
        )
        return (
            headers.union(self._streamed_headers()) if self._max_streamed else headers
        )

    @cached_property
    def _is_streamed(self) -> Column:
        """Whether to stream a file. Misnamed plain text is read whole if it fits, or Spark would try to decompress it."""
        misnamed = []
        if self._n_suffixed:
            hex_prefix = F.hex(F.substring("content", 1, 4))
            codec_matches = (
                (_file_extension() == suffix) & hex_prefix.rlike(f"^({magic})")
                for suffix, magic in _MAGIC_NUMBERS.items()
            )
            candidates = self._files.filter(
                _has_codec_suffix() & (F.col("length") <= _MAX_INSPECTED_BYTES)
            )
            misnamed = [
                row.path
                for row in candidates.filter(~reduce(or_, codec_matches))
                .select("path")
                .collect()
            ]
        return _may_stream() & ~F.col("path").isin(misnamed)

    @cached_property
    def _large_misnamed(self) -> list[str]:
        """Names of uncompressed files that have a codec extension and are too large to read whole."""
        if not self._n_suffixed:
            return []
        candidates = self._files.filter(
            _has_codec_suffix() & (F.col("length") > _MAX_INSPECTED_BYTES)
        )
        misnamed = []
        for name, suffix in candidates.select("path", _file_extension()).collect():
            first_bytes = storage.read_first_bytes(
                self._spark, storage.child(self._folder, unquote(name)), 4
            )
            if not re.match(_MAGIC_NUMBERS[suffix], first_bytes.hex().upper()):
                misnamed.append(name)
        return misnamed

    @cached_property
    def _copies(self) -> str:
        """Scratch folder with ``.txt`` copies of the large misnamed files, since Spark selects codecs by extension."""
        scratch_dir = create_scratch_dir(self._spark, "plain-text")
        for name in map(unquote, self._large_misnamed):
            source = storage.child(self._folder, name)
            log.warning(
                "%s is not compressed and is read through a copy; rename it to spare that",
                source,
            )
            storage.copy_file(
                self._spark, source, storage.child(scratch_dir, name + _COPY_SUFFIX)
            )
        return scratch_dir

    def _whole_files(self) -> DataFrame:
        text = F.col("content").cast("string")
        text = F.when(
            text.startswith("\N{BYTE ORDER MARK}"), F.substr(text, F.lit(2))
        ).otherwise(text)
        return self._files.filter(~self._is_streamed).select(
            "path", "feed", text.alias("content")
        )

    def _streamed_text(self, split_bytes: int) -> DataFrame:
        session = with_task_per_split(self._spark, split_bytes)
        reader = session.read.format("text").option("lineSep", "\n")
        columns = F.col("_metadata.file_block_start").alias("split"), F.col(
            "value"
        ).alias("text")
        text_df = _scan(
            session, reader, self._folder, self._feeds, self._names, columns
        ).filter(self._is_streamed)
        if not self._large_misnamed:
            return text_df
        copies_df = _scan(session, reader, self._copies, self._feeds, None, columns)
        copies_df = copies_df.withColumn(
            "path", F.left("path", F.length("path") - len(_COPY_SUFFIX))
        )
        return text_df.filter(~F.col("path").isin(self._large_misnamed)).union(
            copies_df
        )

    def _streamed_headers(self) -> DataFrame:
        first_splits = (
            self._streamed_text(_NEVER_SPLIT_BYTES)
            .filter(F.col("split") == 0)
            .select("path", "feed", "text")
        )
        # Each file gets its own task, which stops after the first line.
        return first_row_per_partition(first_splits).select(
            "path", "feed", strip_carriage_return("text").alias("header")
        )

    def _streamed_lines(self, numbered: bool) -> DataFrame:
        text_df = self._streamed_text(SPLIT_BYTES)
        # Each split gets its own task, so a row's position in its partition equals its position in the split.
        lines = text_df.withColumn(
            "place", F.monotonically_increasing_id() % _ROW_IDS_PER_TASK + 1
        )
        if numbered:
            running_total = F.sum("count").over(
                Window.partitionBy("path").orderBy("split")
            )
            split_offsets = (
                text_df.groupBy("path", "split")
                .count()
                .withColumn("n_before", running_total - F.col("count"))
            )
            lines = lines.join(
                broadcast_if_small(split_offsets, text_df.rdd.getNumPartitions()),
                ["path", "split"],
            )
        else:
            lines = lines.withColumn("n_before", F.sign("split").cast("bigint"))
        layouts = self._streamed_headers().select(
            "path", "feed", header_column_indices("header").alias("layout")
        )
        lines = lines.drop("feed").join(
            broadcast_if_small(layouts, self._max_streamed), "path"
        )
        return lines.withColumn("line_number", F.col("n_before") + F.col("place"))


def read_data_lines(
    spark: SparkSession,
    folder: str,
    feeds: Sequence[Feed] = FEEDS,
    numbered: bool = False,
) -> DataFrame:
    """Read the data lines of the folder's files. Raise if any of ``feeds`` has no file or an upload is incomplete."""
    raw_folder = RawFolder(spark, folder, feeds)
    # Hadoop adds this suffix to a file while it is being copied, and Spark silently skips such files.
    if n_unfinished := storage.count_matching(
        spark, folder, _filename_glob(feeds) + "._COPYING_"
    ):
        raise InvalidRequestError(
            f"{folder} holds {n_unfinished} unfinished uploads (*._COPYING_); wait for them"
        )
    for feed in feeds:
        log.info(
            "%s holds %d %s source files",
            folder,
            raw_folder.n_files.get(feed.name, 0),
            feed.name,
        )
        if feed.name not in raw_folder.n_files:
            raise MissingInputError(
                f"{folder} has no non-empty {feed.name} file (*{feed.file_token}*)"
            )
    return raw_folder.lines(numbered)


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path``, ``feed`` and ``header`` of each source file in the folder."""
    return RawFolder(spark, folder).headers()


def list_files(
    spark: SparkSession,
    folder: str,
    feeds: Sequence[Feed] = FEEDS,
    names: list[str] | None = None,
    reader: DataStreamReader | None = None,
) -> DataFrame:
    """List non-empty source files as ``path``, ``feed``, ``length`` and ``content``. Only ``content`` opens them."""
    storage.require_folder(spark, folder, "raw folder")
    reader = (reader or spark.read).format("binaryFile").schema(storage.LISTING_SCHEMA)
    return _scan(spark, reader, folder, feeds, names, ["content"]).filter(
        F.col("length") > 0
    )


def count_source_files(spark: SparkSession, folder: str) -> DataFrame:
    """Count non-empty files, skipped empty files and total bytes per family, without opening any file."""
    non_empty_files = list_files(spark, folder).select(
        "feed", F.lit(0).alias("listed"), "length"
    )
    # Spark plans no task for empty files, so they appear only in its file index, which stays in the JVM.
    scan_df = (
        spark.read.format("binaryFile").options(**_reader_options(FEEDS)).load(folder)
    )
    relative_path = F.substr("uri", F.lit(len(_folder_uri_prefix(spark, folder)) + 1))
    listed_files = storage.list_input_files(scan_df).select(
        feed_from_path(relative_path), F.lit(1), F.lit(None)
    )
    families = spark.range(1).select(
        F.explode(F.lit([feed.name for feed in FEEDS])), F.lit(0), F.lit(None)
    )
    return (
        non_empty_files.union(
            listed_files.filter(feed_from_path(relative_path).isNotNull())
        )
        .union(families)
        .groupBy(F.col("feed").alias("family"))
        .agg(
            F.count("length").alias("n_files"),
            (F.sum("listed") - F.count("length")).alias("n_empty_files"),
            F.coalesce(F.sum("length"), F.lit(0)).alias("n_bytes"),
        )
    )


def _scan(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    feeds: Sequence[Feed],
    names: list[str] | None,
    columns: Sequence[Column | str],
) -> DataFrame:
    """Scan top-level files. Filters on ``path`` and ``length`` are pushed down, so pruned files are never opened."""
    file_name = F.col("_metadata.file_name")
    scan_df = reader.options(**_reader_options(feeds)).load(folder)
    scan_df = scan_df.filter(
        F.col("_metadata.file_path")
        == F.concat(F.lit(_folder_uri_prefix(spark, folder)), file_name)
    )
    scan_df = scan_df if names is None else scan_df.filter(file_name.isin(names))
    file_size = F.col("_metadata.file_size")
    return scan_df.select(
        file_name.alias("path"),
        feed_from_path(file_name).alias("feed"),
        file_size.alias("length"),
        *columns,
    )


def _folder_uri_prefix(spark: SparkSession, folder: str) -> str:
    return storage.encoded_uri(spark, folder).rstrip("/") + "/"


def _filename_glob(feeds: Sequence[Feed]) -> str:
    return "*{" + ",".join(feed.file_token for feed in feeds) + "}*"


def _reader_options(feeds: Sequence[Feed]) -> dict[str, str]:
    """Build reader options. Recursive lookup disables the partition discovery an ``a=b`` subfolder would trigger."""
    return {"pathGlobFilter": _filename_glob(feeds), "recursiveFileLookup": "true"}


def _file_extension() -> Column:
    return F.lower(F.substring_index("path", ".", -1))


def _has_codec_suffix() -> Column:
    return _file_extension().isin(*_MAGIC_NUMBERS)


def _may_stream() -> Column:
    return (F.col("length") > MAX_WHOLE_FILE_BYTES) | _has_codec_suffix()
