"""Read the input tables of a data folder, each stored as ``<name>.parquet`` (a file or a folder)."""

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from airshed.errors import InvalidRequestError, MissingInputError
from airshed.operators.cleaning import union_feeds
from airshed.schemas import (
    ARRIVAL_DATE,
    DAILY_TYPES,
    FEEDS,
    PERIOD_TYPES,
    POLLUTION,
    WEATHER,
)
from airshed.sources import storage

TABLE_TYPES = {
    "pollution_readings": POLLUTION.delivered_types,
    "weather_readings": WEATHER.delivered_types,
    "raw_files": {
        "path": "string",
        "modified_at": "timestamp_ntz",
        "content": "string",
    },
    "daily_archive": DAILY_TYPES,
    "dashboard_selections": {
        "selection_id": "bigint",
        **PERIOD_TYPES,
        "metric": "string",
        "window_days": "int",
    },
    "selection_locations": {"selection_id": "bigint", "location": "bigint"},
}


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise an error listing any of ``columns`` that are missing from ``df``."""
    available = {name.lower() for name in df.columns}
    missing = [name for name in columns if name not in available]
    if missing:
        raise InvalidRequestError(
            f"{table_name} lacks the required columns: {', '.join(missing)}"
        )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, validate its columns and cast them to the declared types."""
    return read_typed(spark, data_dir, name, TABLE_TYPES[name])


def read_typed(
    spark: SparkSession,
    data_dir: str,
    name: str,
    types: dict[str, str],
    **optional: str,
) -> DataFrame:
    """Read and cast the ``types`` columns of any table in a data folder, plus any ``optional`` columns present."""
    path = storage.child(data_dir, f"{name}.parquet")
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        raise MissingInputError(f"there is no readable table at {path}") from error
    require_columns(df, types, name)
    types = types | {
        column: dtype for column, dtype in optional.items() if column in df.columns
    }
    return df.selectExpr(
        *(
            f"CAST(`{column}` AS {dtype}) AS `{column}`"
            for column, dtype in types.items()
        )
    )


def read_pollution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pollution readings as delivered."""
    return read_table(spark, data_dir, "pollution_readings")


def read_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the weather readings as delivered."""
    return read_table(spark, data_dir, "weather_readings")


def read_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the delivered readings from both feeds."""
    return union_feeds(read_pollution(spark, data_dir), read_weather(spark, data_dir))


def read_feeds_with_arrival_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``read_feeds``, but keep the ``arrival_date`` partition column, if present, to allow partition pruning."""
    feed_dfs = (
        read_typed(
            spark,
            data_dir,
            f"{feed.name}_readings",
            feed.delivered_types,
            **{ARRIVAL_DATE: "date"},
        )
        for feed in FEEDS
    )
    return union_feeds(*feed_dfs)


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published history of daily means."""
    return read_table(spark, data_dir, "daily_archive")


def create_empty_df(spark: SparkSession, types: dict[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given column names and types."""
    return spark.range(0).selectExpr(
        *(f"CAST(NULL AS {dtype}) AS `{column}`" for column, dtype in types.items())
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the unpartitioned table at ``path`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
