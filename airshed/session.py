"""Session settings. Library functions work with any session; the command line uses ``session_builder``."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One site can account for a third of a feed, so splitting skewed partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column expression makes building wide plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(name: str = "airshed") -> SparkSession.Builder:
    """Return a session builder with the recommended settings; master and sizing are left to the cluster."""
    return SparkSession.builder.appName(name).config(map=SETTINGS)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def with_task_per_split(spark: SparkSession, split_bytes: int) -> SparkSession:
    """Return a copy of the session that reads files in splits of ``split_bytes``, with one task per split.

    The default split size depends on the number of cores, which changes as a cluster adds or removes executors.
    """
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", split_bytes)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session


def first_row_per_partition(df: DataFrame) -> DataFrame:
    """Return the first row of each partition, using the LocalLimit of ``limit(1)`` without its GlobalLimit."""
    spark = df.sparkSession
    local_limit = df.limit(1)._jdf.queryExecution().analyzed().child()
    return DataFrame(
        spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
            spark._jsparkSession, local_limit
        ),
        spark,
    )
