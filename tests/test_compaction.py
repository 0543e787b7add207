"""Test compaction of arrival-date partitions into monthly files, including incremental, failed and repeated runs."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from airshed.errors import CopyError, InvalidRequestError
from airshed.jobs import compaction
from airshed.jobs.compaction import (
    compact_feed,
    list_compacted_files,
    get_reading_store,
    summarize_store,
)
from airshed.operators import skew
from airshed.schemas import POLLUTION
from airshed.session import default_settings
from airshed.sources import storage
from airshed.sources.partitioned import PartitionedTable
from tests.builders import (
    NAN,
    make_arrow_table,
    to_datetime,
    get_parquet_mtimes,
    dust,
    write_landing_files,
)
from tests.comparison import assert_rows_equal
from tests.task_metrics import task_metrics

JANUARY = to_datetime("2024-01-15")
FEBRUARY = to_datetime("2024-02-15")


class CompactionHarness:
    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.landing = base_dir / "landing"
        self.store = base_dir / "store"
        self.landed = []

    def compact(self, *rows) -> None:
        self.landed += rows
        write_landing_files(self.landing, POLLUTION, rows)
        compact_feed(self.spark, str(self.landing), str(self.store), POLLUTION)

    def stored(self):
        return (
            get_reading_store(self.spark, str(self.store), POLLUTION)
            .read()
            .select(*POLLUTION.delivered_types)
        )


def test_preserves_rows_and_rewrites_only_affected_partitions(spark, tmp_path):
    harness = CompactionHarness(spark, tmp_path)
    harness.compact(
        *(dust(JANUARY, p1) for p1 in (NAN, NAN, None)),
        dust(FEBRUARY),
        dust(None, received=JANUARY),
    )
    february_mtimes = get_parquet_mtimes(harness.store / "year=2024/month=2")
    harness.compact(dust(JANUARY, received=FEBRUARY))
    assert get_parquet_mtimes(harness.store / "year=2024/month=2") == february_mtimes

    year_mtimes = get_parquet_mtimes(harness.store / "year=2024")
    harness.compact()
    assert get_parquet_mtimes(harness.store / "year=2024") == year_mtimes
    assert_rows_equal(harness.stored(), harness.landed)
    expected = [
        (0, 0, 1, 1, 1, JANUARY, 1),
        (2024, 1, 4, 3, 2, FEBRUARY, 1),
        (2024, 2, 1, 1, 1, FEBRUARY + timedelta(hours=1), 1),
    ]
    assert_rows_equal(
        summarize_store(spark, str(harness.store), POLLUTION).drop("feed"), expected
    )
    assert_rows_equal(
        list_compacted_files(spark, str(harness.store)),
        zip(get_parquet_mtimes(harness.landing)),
    )


def test_empty_landing_directory_adds_no_rows(spark, tmp_path):
    harness = CompactionHarness(spark, tmp_path)
    harness.landing.mkdir()
    harness.compact()
    assert harness.stored().isEmpty()
    harness.compact(dust(JANUARY))
    assert_rows_equal(harness.stored(), harness.landed)


@pytest.mark.parametrize("folder", ["", "arrival_date=__HIVE_DEFAULT_PARTITION__"])
def test_file_without_arrival_date_is_rejected_and_not_marked_compacted(
    spark, tmp_path, folder
):
    harness = CompactionHarness(spark, tmp_path)
    spark.range(1, numPartitions=1).toDF("location").write.parquet(
        str(harness.landing / folder)
    )
    with pytest.raises(InvalidRequestError, match="1 files"):
        harness.compact()
    assert list_compacted_files(spark, str(harness.store)).isEmpty()


@pytest.mark.parametrize("fatal_record", range(3))
def test_next_run_recovers_from_failure_at_any_record_write(
    spark, tmp_path, monkeypatch, fatal_record
):
    harness = CompactionHarness(spark, tmp_path)
    write_record = storage.write_record
    remaining_writes = iter(range(fatal_record))
    harness.compact(dust(JANUARY, 1.0))

    def write_record_or_fail(*args):
        if next(remaining_writes, None) is None:
            raise OSError("storage went away")
        write_record(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage, "write_record", write_record_or_fail)
        harness.compact(dust(JANUARY, 2.0), dust(FEBRUARY))
    assert list_compacted_files(spark, str(harness.store)).count() == 1
    harness.compact(dust(JANUARY, 3.0))
    assert_rows_equal(harness.stored(), harness.landed)


def test_keeps_existing_files_when_rewrite_drops_a_row(spark, tmp_path, monkeypatch):
    harness = CompactionHarness(spark, tmp_path)
    overwrite = PartitionedTable.overwrite
    harness.compact(dust(JANUARY, 1.0))
    monkeypatch.setattr(
        PartitionedTable,
        "overwrite",
        lambda table, df: overwrite(table, df.filter("p1 > 1")),
    )
    with pytest.raises(CopyError):
        harness.compact(dust(JANUARY, 2.0))
    assert_rows_equal(harness.stored(), [dust(JANUARY, 1.0)])


def test_keeps_existing_files_when_rewrite_changes_a_value(
    spark, tmp_path, monkeypatch
):
    harness = CompactionHarness(spark, tmp_path)
    overwrite = PartitionedTable.overwrite
    harness.compact(dust(JANUARY, 1.5))
    monkeypatch.setattr(
        PartitionedTable,
        "overwrite",
        lambda table, df: overwrite(table, df.replace(1.5, 9.0)),
    )
    with pytest.raises(CopyError):
        harness.compact(dust(JANUARY, 2.0))
    assert_rows_equal(harness.stored(), [dust(JANUARY, 1.5)])


def test_counts_empty_files_and_null_rows_correctly(spark, tmp_path):
    harness = CompactionHarness(spark, tmp_path)
    null_row = (*[None] * 7, JANUARY)
    assert summarize_store(spark, str(harness.store), POLLUTION).isEmpty()
    (partition_dir := harness.landing / "arrival_date=2024-01-01").mkdir(parents=True)
    pq.write_table(
        make_arrow_table(POLLUTION.delivered_types, []), partition_dir / "empty.parquet"
    )
    harness.compact()
    assert summarize_store(spark, str(harness.store), POLLUTION).isEmpty()
    assert list_compacted_files(spark, str(harness.store)).count() == 1

    harness.compact(null_row, null_row)
    harness.compact(null_row)
    assert_rows_equal(harness.stored(), harness.landed)
    assert_rows_equal(
        summarize_store(spark, str(harness.store), POLLUTION),
        [("pollution", 0, 0, 3, 1, 1, JANUARY, 1)],
    )


def test_avoids_extra_scans_to_count_rows_or_find_affected_partitions(spark, tmp_path):
    harness = CompactionHarness(spark, tmp_path)
    rows = [dust(JANUARY, location=location) for location in range(5_000)]
    with task_metrics(spark) as tasks:
        harness.compact(*rows)
    # Expect five scans: three of the landing rows (aggregate, sample, sort) and two of the staged rows (verify, commit).
    assert sum(task.rows_scanned for task in tasks) < 5.1 * len(rows)
    with task_metrics(spark) as tasks:
        summary_rows = summarize_store(spark, str(harness.store), POLLUTION).collect()
    assert sum(task.rows_scanned for task in tasks) < 2.1 * len(rows)
    assert [(row.n_rows, row.n_distinct_rows, row.n_files) for row in summary_rows] == [
        (5_000, 5_000, 1)
    ]


def test_larger_partition_keeps_task_memory_bounded_and_writes_one_sorted_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_SHUFFLE_TASK", 25_000)
    memory_peaks = []
    for n_rows in (100_000, 600_000):
        landing_dir = tmp_path / f"landing-{n_rows}"
        store_dir = tmp_path / f"store-{n_rows}"
        expr_by_type = {
            "bigint": "id * 7919 % 1000003",
            "double": "1D",
            "timestamp_ntz": "timestamp_ntz'2024-01-15'",
        }
        columns = (
            f"{expr_by_type[data_type]} AS {name}"
            for name, data_type in POLLUTION.delivered_types.items()
        )
        spark.range(n_rows).selectExpr(*columns).write.parquet(
            str(landing_dir / "arrival_date=2024-01-15")
        )
        with task_metrics(spark) as tasks:
            compact_feed(spark, str(landing_dir), str(store_dir), POLLUTION)
            summary_rows = (
                summarize_store(spark, str(store_dir), POLLUTION).drop("feed").collect()
            )
        memory_peaks.append(max(task.peak_memory for task in tasks))
        assert_rows_equal(summary_rows, [(2024, 1, n_rows, n_rows, 1, JANUARY, 1)])
        locations = pq.read_table(store_dir / "year=2024/month=1")[
            "location"
        ].to_pylist()
        assert locations == sorted(locations)
    assert memory_peaks[1] < 1.1 * memory_peaks[0]


def test_large_partition_is_split_into_files_of_target_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(compaction, "FILE_BYTES", 100_000)
    harness = CompactionHarness(spark, tmp_path)
    rng = random.Random(9)
    rows = [
        dust(JANUARY + timedelta(minutes=n), rng.random(), rng.random())
        for n in range(20_000)
    ]
    with default_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}
    ):
        harness.compact(*rows)
    file_sizes = [
        path.stat().st_size
        for path in (harness.store / "year=2024/month=1").glob("*.parquet")
    ]
    assert 1 < len(file_sizes) <= 1.2 * sum(
        file_sizes
    ) / 100_000 and harness.stored().count() == len(rows)
