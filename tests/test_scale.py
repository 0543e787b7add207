"""Test query plan properties that only matter on a cluster: pruning, shuffles, data skew and scratch space."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from airshed.catalog import ANALYSES
from airshed.errors import InvalidRequestError
from airshed.operators.joins import skew_join
from airshed.operators.matching import compute_daily_means, join_readings
from airshed.plans.dashboard.filters import Selection
from airshed.schemas import MEASURES, POLLUTION, WEATHER
from airshed.session import default_settings, with_task_per_split
from airshed.sources.partitioned import PartitionedTable, daily_table
from airshed.sources.tables import read_archive, read_feeds
from airshed.workspace import materialize, get_checkpoint_dir, working_folder
from tests.builders import get_parquet_mtimes
from tests.comparison import get_physical_plan


@pytest.fixture
def hot_rows(spark):
    """Yield a DataFrame where a third of the rows share one key, with AQE thresholds lowered to detect the skew."""
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with default_settings(spark, skew_conf):
        key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
        yield spark.range(0, 60_000, numPartitions=6).select(
            key.alias("location"), F.rand(1).alias("value")
        )


def get_executed_plan(df) -> str:
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


def test_skew_join_splits_hot_key_between_aggregations(hot_rows):
    means_df = hot_rows.groupBy("location").agg(F.avg("value").alias("mean"))
    counts_df = (
        skew_join(hot_rows, means_df, ["location"])
        .groupBy("location")
        .agg(F.count_if(F.col("value") > F.col("mean")))
    )
    assert "skew=true" in get_executed_plan(counts_df)


def test_join_readings_splits_skewed_join_key(hot_rows):
    key_columns = {
        "timestamp": F.col("location"),
        "lat": F.col("location"),
        "lon": F.col("location"),
        "date": F.lit(0),
    }
    readings_df = hot_rows.withColumns(
        key_columns | dict.fromkeys(MEASURES, F.col("value"))
    )
    weather_df = readings_df.filter("location > 0 OR value < 0.0001").drop(
        *POLLUTION.measures
    )
    joined_df = join_readings(readings_df.drop(*WEATHER.measures), weather_df)
    assert "skew=true" in get_executed_plan(joined_df.agg(F.sum("pm10")))


def test_large_partition_is_written_by_multiple_tasks(spark, hot_rows, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path), {"value": "double", "bucket": "int"}, ("bucket",)
    )
    table.overwrite(hot_rows.withColumn("bucket", (F.col("location") % 2).cast("int")))
    assert len(get_parquet_mtimes(tmp_path / "bucket=0")) > 1


def test_daily_means_use_two_shuffles_and_no_join(spark, sample_dir):
    plan = get_physical_plan(
        compute_daily_means(read_feeds(spark, sample_dir)), "formatted"
    )
    assert plan.count("+- Exchange") == 2 and "Join" not in plan
    assert (
        "IsNotNull(p1)" in plan
        and "sensor_id" not in plan
        and "received_at" not in plan
    )


@pytest.mark.parametrize("name", ["monthly_top_locations", "map_point_sample"])
def test_per_group_limits_are_applied_before_shuffle(spark, sample_dir, name):
    plan_lines = get_physical_plan(ANALYSES[name](spark, sample_dir)).splitlines()
    assert any(
        "WindowGroupLimit" in line and line.endswith("Partial") for line in plan_lines
    )


def test_partition_pruning_reads_only_requested_months(spark, messy_dir, tmp_path):
    table = daily_table(spark, str(tmp_path))
    table.overwrite(read_archive(spark, messy_dir))
    for path in (tmp_path / "year=2022").rglob("*.parquet"):
        # Deliberately corrupt the file so that reading it would fail.
        path.write_text("not Parquet")
    assert Selection(2021, 10).period_rows(table.read()).count() == 2
    assert table.read([(2021, 10), (2024, 1), (2030, 1)]).count() == 3


def test_intermediate_tables_are_materialized_in_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    checkpoint_dir = urlsplit(get_checkpoint_dir(spark)).path
    assert files and all(
        Path(urlsplit(file).path).is_relative_to(checkpoint_dir) for file in files
    )


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InvalidRequestError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_file_splits_are_independent_of_executor_count(spark, tmp_path):
    for name, size in (("large", 250), ("small", 1), ("tiny", 1)):
        (tmp_path / name).write_text("x" * size)
    for n_cores in ("1", "1000"):
        with default_settings(
            spark,
            {"spark.sql.files.minPartitionNum": n_cores, "fs.some.option": "inherited"},
        ):
            session = with_task_per_split(spark, 100)
        assert session.read.text(str(tmp_path)).rdd.getNumPartitions() == 5
        assert session.conf.get("fs.some.option") == "inherited"


def test_insight_narrative_scans_archive_once(spark, sample_dir):
    assert (
        get_physical_plan(ANALYSES["insight_narrative"](spark, sample_dir)).count(
            "FileScan"
        )
        == 1
    )


def test_working_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "neighbour.txt").touch()
    with working_folder(spark, str(tmp_path), "trial"):
        assert len(list(tmp_path.iterdir())) == 2
    assert [path.name for path in tmp_path.iterdir()] == ["neighbour.txt"]
