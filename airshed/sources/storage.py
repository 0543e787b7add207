"""Path utilities and I/O for small metadata files stored alongside tables, on any Hadoop-compatible file system."""

import json
from contextlib import closing
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.errors import InvalidRequestError, MissingInputError

# Schema of Spark's ``binaryFile`` source.
LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def child(folder: str, *names: str) -> str:
    """Join ``names`` onto the ``folder`` path, skipping empty names."""
    return "/".join(
        [folder.rstrip("/"), *filter(None, (name.strip("/") for name in names))]
    )


def resolve_path(spark: SparkSession, uri: str):
    """Return the Hadoop file system and fully qualified path for ``uri``."""
    path = _hadoop_path(spark, uri)
    filesystem = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return filesystem, filesystem.makeQualified(path)


def encoded_uri(spark: SparkSession, uri: str) -> str:
    """Return ``uri`` encoded as it appears in Spark's ``_metadata.file_path``."""
    _, path = resolve_path(spark, uri)
    return _hadoop_path(spark, path.toString()).toUri().toString()


def exists(spark: SparkSession, uri: str) -> bool:
    """Return whether a file or folder exists at ``uri``."""
    filesystem, path = resolve_path(spark, uri)
    return filesystem.exists(path)


def is_folder(spark: SparkSession, uri: str) -> bool:
    """Return whether ``uri`` is an existing folder."""
    filesystem, path = resolve_path(spark, uri)
    return filesystem.exists(path) and filesystem.getFileStatus(path).isDirectory()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """The sorted names in a small bookkeeping folder; none if it does not exist."""
    filesystem, path = resolve_path(spark, folder)
    entries = filesystem.listStatus(path) if filesystem.exists(path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    filesystem, path = resolve_path(spark, folder)
    return filesystem.getContentSummary(path).getLength()


def count_matching(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the entries in ``folder`` whose names match the glob ``pattern``."""
    filesystem, path = resolve_path(spark, folder)
    return len(
        filesystem.listStatus(
            path, getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
        )
    )


def list_input_files(df: DataFrame) -> DataFrame:
    """List the ``uri`` of every input file, even empty ones, in ``encoded_uri`` format. The list stays in the JVM."""
    spark = df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    uris_df = DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )
    return uris_df.select(
        F.regexp_replace("value", "^([^/]+):///", "$1:/").alias("uri")
    )


def require_folder(spark: SparkSession, uri: str, role: str) -> None:
    """Raise if ``uri`` is not a folder. ``role`` describes the folder in the error message."""
    if not is_folder(spark, uri):
        raise MissingInputError(f"the {role} {uri} does not exist")


def require_source_outside_target(
    spark: SparkSession, source: str, target: str
) -> None:
    """Refuse a ``target`` that is or contains ``source``, since replacing it would destroy the source."""
    if _canonical_folder_uri(spark, source).startswith(
        _canonical_folder_uri(spark, target)
    ):
        raise InvalidRequestError(
            f"{target} is or contains {source}; choose separate folders"
        )


def write_bytes(spark: SparkSession, uri: str, content: bytes) -> None:
    """Write a small file, overwriting any existing one."""
    filesystem, path = resolve_path(spark, uri)
    with closing(filesystem.create(path, True)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, uri: str) -> bytes:
    """Read a small file into memory."""
    filesystem, path = resolve_path(spark, uri)
    with closing(filesystem.open(path)) as stream:
        return bytes(stream.readAllBytes())


def read_first_bytes(spark: SparkSession, uri: str, n_bytes: int) -> bytes:
    """Read the first ``n_bytes`` of a file of any size without loading the rest."""
    filesystem, path = resolve_path(spark, uri)
    with closing(filesystem.open(path)) as stream:
        return bytes(stream.readNBytes(n_bytes))


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file of any size to a new path, streaming the data entirely within the JVM."""
    (source_fs, source_path), (target_fs, target_path) = resolve_path(
        spark, source
    ), resolve_path(spark, target)
    with closing(source_fs.open(source_path)) as in_stream, closing(
        target_fs.create(target_path, False)
    ) as out_stream:
        in_stream.transferTo(out_stream)


def write_record(spark: SparkSession, uri: str, record: Any) -> None:
    """Write ``record`` as a small JSON document."""
    write_bytes(spark, uri, json.dumps(record).encode())


def read_json(spark: SparkSession, uri: str) -> Any:
    """Read a small JSON document, returning ``None`` if it is missing or only partially written."""
    try:
        return json.loads(read_bytes(spark, uri)) if exists(spark, uri) else None
    except json.JSONDecodeError:
        return None


def _hadoop_path(spark: SparkSession, uri: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)


def _canonical_folder_uri(spark: SparkSession, uri: str) -> str:
    filesystem, path = resolve_path(spark, uri)
    if filesystem.getUri().getScheme() == "file":
        return (
            child(
                "file:"
                + spark._jvm.java.io.File(path.toUri().getPath()).getCanonicalPath()
            )
            + "/"
        )
    return child(path.toString()) + "/"
