"""Helpers for building test rows, DataFrames and input files."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from itertools import groupby
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from airshed.operators.cleaning import union_feeds
from airshed.schemas import ARRIVAL_DATE, DAILY_TYPES, POLLUTION, WEATHER, Feed, to_ddl
from airshed.sources.tables import TABLE_TYPES

NAN = float("nan")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def to_datetime(value: str | datetime | None) -> datetime | None:
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def dust(
    time, p1=20.0, p2=10.0, *, location=1, lat=44.0, lon=0.5, sensor=100, received=None
) -> tuple:
    """Build a pollution feed row. ``received`` defaults to one hour after the event time."""
    return (
        sensor,
        location,
        lat,
        lon,
        to_datetime(time),
        p1,
        p2,
        to_datetime(received) or to_datetime(time) + timedelta(hours=1),
    )


def weather(
    time,
    temperature=5.0,
    humidity=70.0,
    pressure=98_000.0,
    *,
    location=1,
    lat=44.0,
    lon=0.5,
    received=None,
):
    """Build a weather feed row with the same default location as ``dust``."""
    arrival_time = to_datetime(received) or to_datetime(time) + timedelta(hours=1)
    return (
        200,
        location,
        lat,
        lon,
        to_datetime(time),
        temperature,
        humidity,
        pressure,
        arrival_time,
    )


def daily_row(
    day,
    pm10=20.0,
    pm2_5=10.0,
    temperature=5.0,
    humidity=70.0,
    pressure=98_000.0,
    *,
    location=1,
    lat=44.0,
    lon=0.5,
):
    """Build a row of the daily table."""
    day = date.fromisoformat(day) if isinstance(day, str) else day
    return (
        location,
        lat,
        lon,
        day,
        pm10,
        pm2_5,
        temperature,
        humidity,
        pressure,
        day.year,
        day.month,
    )


def make_arrow_table(types: Mapping[str, str], rows: Iterable[Sequence]) -> pa.Table:
    rows = list(rows)
    columns = (
        pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
        for i, dtype in enumerate(types.values())
    )
    return pa.table(list(columns), names=list(types))


def make_df(spark: SparkSession, rows: Iterable[Sequence], **types: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(types, rows), to_ddl(types))


def make_daily_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, rows, **DAILY_TYPES)


def make_readings_df(
    spark: SparkSession, dust_rows: Iterable[Sequence], weather_rows: Iterable[Sequence]
) -> DataFrame:
    pollution_df = make_df(spark, dust_rows, **POLLUTION.delivered_types)
    return union_feeds(
        pollution_df, make_df(spark, weather_rows, **WEATHER.delivered_types)
    )


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write each input table to ``data_dir`` as Parquet and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(TABLE_TYPES[name], rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_landing_files(
    landing_dir: Path, feed: Feed, rows: Iterable[Sequence]
) -> None:
    """Append feed rows to a landing directory, writing one new file per arrival date partition."""
    landing_dir.mkdir(exist_ok=True)
    for arrival_date, partition_rows in groupby(
        sorted(rows, key=lambda row: row[-1]), key=lambda row: row[-1].date()
    ):
        (partition_dir := landing_dir / f"{ARRIVAL_DATE}={arrival_date}").mkdir(
            exist_ok=True
        )
        pq.write_table(
            make_arrow_table(feed.delivered_types, partition_rows),
            partition_dir / f"{len(get_parquet_mtimes(landing_dir))}.parquet",
        )


def write_files(base_dir: Path, files: Mapping[str, str]) -> str:
    """Write each text to its relative path under ``base_dir`` as UTF-8, without newline translation."""
    base_dir.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(content.encode())
    return str(base_dir)


def get_parquet_mtimes(base_dir: Path | str) -> dict[str, int]:
    """Map each Parquet file under ``base_dir`` to its modification time, for detecting rewrites."""
    return {
        str(path.relative_to(base_dir)): path.stat().st_mtime_ns
        for path in Path(base_dir).rglob("*.parquet")
    }
