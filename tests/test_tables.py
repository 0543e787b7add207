"""Tests for building, publishing and maintaining the stored daily table, including partial failures."""

from datetime import timedelta
from pathlib import Path

import pytest

from airshed.errors import CopyError, InvalidRequestError, MissingInputError
from airshed.jobs.backfill import backfill_table, get_completed_months
from airshed.jobs.build import build_from_csv, build_from_readings
from airshed.jobs.merge import merge_readings
from airshed.jobs.publish import build_and_publish, publish_table
from airshed.jobs.refresh import get_latest_watermark, refresh_table
from airshed.jobs.repair import repair_table
from airshed.jobs.replica import sync_replica
from airshed.jobs.screening import build_screened
from airshed.schemas import DAILY_TYPES, DAY_KEY, POLLUTION, WEATHER
from airshed.session import default_settings
from airshed.sources.partitioned import PartitionedTable, daily_table
from airshed.sources.raw_folder import count_source_files
from airshed.sources.tables import read_feeds_with_arrival_date
from tests.builders import (
    NAN,
    to_datetime,
    make_daily_df,
    get_parquet_mtimes,
    daily_row,
    dust,
    make_df,
    write_landing_files,
    make_readings_df,
    weather,
    write_files,
)
from tests.comparison import assert_rows_equal
from tests.messy_network import RAW_FILES
from tests.task_metrics import task_metrics

JANUARY = "2024-01-15"
FEBRUARY = "2024-02-15"
MARCH = "2024-03-15"
RAW_DAILY_ROWS = [
    daily_row("2024-03-10", 25.0, 10.0, -2.5, 80.0, 98_000.0, lat=44.3),
    daily_row("2024-04-01", 60.0, -1.0, 10.0, 60.0, 99_000.0, lat=44.3),
]


def store(spark, path: Path, rows) -> PartitionedTable:
    table = daily_table(spark, str(path))
    table.overwrite(make_daily_df(spark, rows))
    return table


def list_month_partitions(path: Path) -> set[str]:
    return {str(Path(name).parent) for name in get_parquet_mtimes(path)}


def test_build_overwrites_the_entire_target(spark, tmp_path):
    raw_dir = write_files(tmp_path / "raw", RAW_FILES)
    output_path = store(spark, tmp_path / "daily", [daily_row(JANUARY)]).path
    assert_rows_equal(build_from_csv(spark, raw_dir, output_path), RAW_DAILY_ROWS)
    assert list_month_partitions(tmp_path / "daily") == {
        "year=2024/month=3",
        "year=2024/month=4",
    }


@pytest.mark.parametrize("target", ["raw", "raw/", ".", "raw/../raw", "link"])
def test_build_refuses_to_overwrite_its_input(spark, tmp_path, target):
    raw_dir = write_files(tmp_path / "raw", RAW_FILES)
    (tmp_path / "link").symlink_to(raw_dir)
    with pytest.raises(InvalidRequestError, match="is or contains"):
        build_from_csv(spark, raw_dir, f"file://{tmp_path}/{target}")
    assert (tmp_path / "raw" / "notes.txt").exists()


def test_jobs_support_a_non_default_filesystem(spark, tmp_path):
    write_files(tmp_path / "raw", RAW_FILES)
    root = "viewfs://store/data"
    with default_settings(
        spark, {"fs.viewfs.mounttable.store.link./data": tmp_path.as_uri()}
    ):
        assert_rows_equal(
            count_source_files(spark, f"{root}/raw").drop("n_bytes"),
            [("pollution", 5, 1), ("weather", 2, 0)],
        )
        build_and_publish(spark, f"{root}/raw", f"{root}/daily", f"{root}/bucket")
        assert_rows_equal(
            sync_replica(
                spark, f"{root}/bucket/processed-data", str(tmp_path / "replica")
            ),
            RAW_DAILY_ROWS,
        )


def test_build_reports_missing_feed_columns(spark, tmp_path):
    pollution_df = make_df(spark, [dust(JANUARY)], **POLLUTION.delivered_types)
    weather_df = make_df(spark, [weather(JANUARY)], **WEATHER.delivered_types)
    with pytest.raises(
        InvalidRequestError,
        match="weather feed lacks the required columns: lon, pressure",
    ):
        build_from_readings(
            pollution_df, weather_df.drop("pressure", "lon"), str(tmp_path)
        )


def test_republishing_removes_stale_files(spark, tmp_path):
    bucket = Path(write_files(tmp_path / "bucket", {"other/keep.txt": "not ours"}))
    publish_table(
        spark,
        store(spark, tmp_path / "daily", [daily_row(JANUARY), daily_row(MARCH)]).path,
        str(bucket),
    )
    mtimes_before = get_parquet_mtimes(bucket)
    rows = [daily_row(JANUARY, NAN, None)] * 2
    assert_rows_equal(
        publish_table(spark, store(spark, tmp_path / "daily", rows).path, str(bucket)),
        rows,
    )
    assert list_month_partitions(bucket) == {"processed-data/year=2024/month=1"}
    assert (
        not mtimes_before.keys() & get_parquet_mtimes(bucket).keys()
        and (bucket / "other/keep.txt").exists()
    )


def test_nothing_is_published_if_the_build_fails_or_the_source_is_corrupt(
    spark, tmp_path
):
    source = store(spark, tmp_path / "daily", [daily_row(JANUARY)]).path
    bucket = str(tmp_path / "bucket")
    publish_table(spark, source, bucket)
    mtimes_before = get_parquet_mtimes(bucket)
    with pytest.raises(MissingInputError):
        build_and_publish(spark, write_files(tmp_path / "raw", {}), source, bucket)
    # Deliberately add a corrupt file to the source.
    write_files(Path(source), {"year=2024/month=2/part-0.parquet": "not Parquet"})
    with pytest.raises(CopyError):
        publish_table(spark, source, bucket)
    assert get_parquet_mtimes(bucket) == mtimes_before


@pytest.mark.parametrize("copy", [publish_table, sync_replica])
def test_corrupt_data_page_leaves_the_existing_copy_intact(spark, tmp_path, copy):
    old_rows = [daily_row(JANUARY), daily_row(MARCH)]
    target = str(tmp_path / "target")
    copy(spark, store(spark, tmp_path / "daily", old_rows).path, target)
    mtimes_before = get_parquet_mtimes(target)
    source = store(
        spark, tmp_path / "daily", [daily_row(JANUARY, 1.0), daily_row(FEBRUARY)]
    ).path
    (data_file,) = Path(source, "year=2024/month=2").glob("*.parquet")
    # Deliberately corrupt a data page. The footer stays intact, so the rows can still be counted.
    data_file.write_bytes(
        data_file.read_bytes()[:4] + b"\xff" * 60 + data_file.read_bytes()[64:]
    )
    data_file.with_name(f".{data_file.name}.crc").unlink()
    assert daily_table(spark, source).read().count() == 2
    with pytest.raises(CopyError):
        copy(spark, source, target)
    assert get_parquet_mtimes(target) == mtimes_before


def test_publish_accepts_an_empty_table_but_rejects_empty_or_non_table_directories(
    spark, tmp_path
):
    bucket = str(tmp_path / "bucket")
    publish_table(
        spark, store(spark, tmp_path / "daily", [daily_row(JANUARY)]).path, bucket
    )
    mtimes_before = get_parquet_mtimes(bucket)
    with pytest.raises(MissingInputError):
        publish_table(spark, write_files(tmp_path / "nothing", {}), bucket)
    with pytest.raises(InvalidRequestError):
        publish_table(
            spark,
            write_files(tmp_path / "other", {"_SUCCESS": "", "notes.txt": "no table"}),
            bucket,
        )
    assert get_parquet_mtimes(bucket) == mtimes_before
    assert publish_table(
        spark, store(spark, tmp_path / "daily", []).path, bucket
    ).isEmpty() and not get_parquet_mtimes(bucket)


def test_publish_removes_files_from_a_different_layout(spark, tmp_path):
    bucket = write_files(
        tmp_path / "bucket", {"processed-data/export.csv": "location,date"}
    )
    assert_rows_equal(
        publish_table(
            spark, store(spark, tmp_path / "daily", [daily_row(MARCH)]).path, bucket
        ),
        [daily_row(MARCH)],
    )
    assert not Path(bucket, "processed-data/export.csv").exists()


def test_publish_rejects_a_target_inside_the_source(spark, tmp_path):
    with pytest.raises(InvalidRequestError):
        publish_table(spark, str(tmp_path), str(tmp_path))


@pytest.mark.parametrize("prefix", ["", "/", ".", "air/.."])
def test_publish_rejects_a_prefix_that_resolves_to_the_bucket_root(
    spark, tmp_path, prefix
):
    source, bucket = (write_files(tmp_path / name, {}) for name in ("daily", "bucket"))
    with pytest.raises(InvalidRequestError, match="prefix"):
        publish_table(spark, source, bucket, prefix)


def test_sync_copies_only_changed_partitions_and_drops_deleted_ones(spark, tmp_path):
    remote = store(
        spark, tmp_path / "remote", [daily_row(JANUARY), daily_row(FEBRUARY)]
    )
    replica = tmp_path / "replica"
    sync_replica(spark, remote.path, str(replica))
    january_mtimes = get_parquet_mtimes(replica / "year=2024/month=1")

    remote.upsert(
        make_daily_df(spark, [daily_row(FEBRUARY, 1.0), daily_row(MARCH)]), DAY_KEY
    )
    assert_rows_equal(
        sync_replica(spark, remote.path, str(replica)),
        [daily_row(JANUARY), daily_row(FEBRUARY, 1.0), daily_row(MARCH)],
    )
    assert get_parquet_mtimes(replica / "year=2024/month=1") == january_mtimes

    synced_mtimes = get_parquet_mtimes(replica)
    sync_replica(spark, remote.path, str(replica))
    assert get_parquet_mtimes(replica) == synced_mtimes

    remote.overwrite(make_daily_df(spark, [daily_row(MARCH)]))
    assert_rows_equal(
        sync_replica(spark, remote.path, str(replica)), [daily_row(MARCH)]
    )
    assert list_month_partitions(replica) == {"year=2024/month=3"}


def test_sync_repairs_an_externally_modified_replica(spark, tmp_path):
    remote = store(
        spark, tmp_path / "remote", [daily_row(JANUARY), daily_row(FEBRUARY)]
    )
    replica = tmp_path / "replica"
    sync_replica(spark, remote.path, str(replica))
    # Deliberately add a corrupt file that exists only in the replica.
    write_files(replica, {"year=2024/month=1/stray.parquet": "not Parquet"})
    assert_rows_equal(
        sync_replica(spark, remote.path, str(replica)),
        [daily_row(JANUARY), daily_row(FEBRUARY)],
    )


def test_sync_leaves_the_replica_unchanged_if_the_remote_is_missing_or_empty(
    spark, tmp_path
):
    replica = store(spark, tmp_path / "replica", [daily_row(JANUARY)])
    store(spark, tmp_path / "empty", [])
    daily_table(spark, str(tmp_path / "hollow")).overwrite_partition(
        make_daily_df(spark, []), (2024, 1)
    )
    for remote in ("absent", "empty", "hollow"):
        with pytest.raises(MissingInputError):
            sync_replica(spark, str(tmp_path / remote), replica.path)
    assert_rows_equal(replica.read(), [daily_row(JANUARY)])


def test_merge_replaces_all_rows_for_a_key_and_preserves_other_partitions(
    spark, tmp_path
):
    unchanged_rows = [daily_row(JANUARY, NAN)] * 2 + [daily_row(FEBRUARY, location=2)]
    table = store(
        spark,
        tmp_path,
        [*unchanged_rows, daily_row(FEBRUARY, 1.0), daily_row(FEBRUARY, 2.0)],
    )
    january_mtimes = get_parquet_mtimes(tmp_path / "year=2024/month=1")
    readings_df = make_readings_df(
        spark, [dust(FEBRUARY), dust(MARCH)], [weather(FEBRUARY), weather(MARCH)]
    )

    expected = [(*row, "kept") for row in unchanged_rows] + [
        (*daily_row(FEBRUARY), "updated"),
        (*daily_row(MARCH), "inserted"),
    ]
    assert_rows_equal(merge_readings(readings_df, table.path), expected)
    merge_readings(readings_df, table.path)
    assert_rows_equal(table.read(), [row[:-1] for row in expected])
    assert get_parquet_mtimes(tmp_path / "year=2024/month=1") == january_mtimes


def test_upsert_completes_a_previously_interrupted_partition_overwrite(
    spark, tmp_path, monkeypatch
):
    table = store(spark, tmp_path, [daily_row(JANUARY), daily_row(JANUARY, location=2)])

    def truncate_partition_and_fail(self, _source, _partitions):
        self.overwrite_partition(make_daily_df(spark, []), (2024, 1))
        raise OSError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PartitionedTable, "copy_from", truncate_partition_and_fail)
        table.upsert(make_daily_df(spark, [daily_row(JANUARY, 1.0)]), DAY_KEY)
    table.upsert(make_daily_df(spark, [daily_row(JANUARY, location=3)]), DAY_KEY)
    assert_rows_equal(
        table.read(),
        [
            daily_row(JANUARY, 1.0),
            daily_row(JANUARY, location=2),
            daily_row(JANUARY, location=3),
        ],
    )

    # Staging data left over from an interrupted cleanup must never be committed again.
    for staged_file in (tmp_path / "_staging").rglob("*.parquet"):
        staged_file.unlink()
    table.recover()
    assert_rows_equal(
        table.read(),
        [
            daily_row(JANUARY, 1.0),
            daily_row(JANUARY, location=2),
            daily_row(JANUARY, location=3),
        ],
    )


def test_refresh_joins_late_readings_to_earlier_ones_and_preserves_other_partitions(
    spark, tmp_path
):
    path = str(tmp_path)
    late_arrival_ts = to_datetime("2024-03-10T02:30")
    readings_df = make_readings_df(
        spark,
        [dust(JANUARY), dust(FEBRUARY)],
        [weather(JANUARY, received=late_arrival_ts), weather(FEBRUARY)],
    )
    assert_rows_equal(
        refresh_table(readings_df, path, arrived_before=late_arrival_ts),
        [(*daily_row(FEBRUARY), 1)],
    )
    assert get_latest_watermark(spark, path) == to_datetime("2024-02-15T01:00")
    february_mtimes = get_parquet_mtimes(tmp_path / "year=2024/month=2")

    assert_rows_equal(
        refresh_table(readings_df, path),
        [(*daily_row(JANUARY), 1), (*daily_row(FEBRUARY), 1)],
    )
    assert (
        get_latest_watermark(spark, path) == late_arrival_ts
        and get_parquet_mtimes(tmp_path / "year=2024/month=2") == february_mtimes
    )

    refreshed_mtimes = get_parquet_mtimes(tmp_path)
    refresh_table(readings_df, path)
    assert (
        get_latest_watermark(spark, path) == late_arrival_ts
        and get_parquet_mtimes(tmp_path) == refreshed_mtimes
    )


def test_upload_split_across_refreshes_matches_a_full_build(spark, tmp_path):
    dust_rows = [dust(JANUARY, 10.0), dust(JANUARY, 30.0), dust(FEBRUARY)]
    weather_rows = [weather(JANUARY)] * 2
    steps = {(1, 0): [], (1, 1): [(10.0, 1)], (3, 1): [(20.0, 2)], (3, 2): [(20.0, 4)]}
    for (n_dust, n_weather), expected in steps.items():
        result_df = refresh_table(
            make_readings_df(spark, dust_rows[:n_dust], weather_rows[:n_weather]),
            str(tmp_path),
        )
        assert_rows_equal(result_df.select("avg_pm10", "n_pairs"), expected)


def test_refresh_prunes_old_arrival_partitions_and_unaffected_months(spark, tmp_path):
    landing_dirs = {
        feed: tmp_path / f"{feed.name}_readings.parquet"
        for feed in (POLLUTION, WEATHER)
    }
    for feed, make_reading in ((POLLUTION, dust), (WEATHER, weather)):
        write_landing_files(
            landing_dirs[feed], feed, map(make_reading, (JANUARY, FEBRUARY, MARCH))
        )
    path = str(tmp_path / "daily")
    refresh_table(read_feeds_with_arrival_date(spark, str(tmp_path)), path)

    # Deliberately corrupt all February files so that reading any of them would fail.
    for pattern in (f"arrival_date={FEBRUARY}/*.parquet", "month=2/*.parquet"):
        for data_file in tmp_path.rglob(pattern):
            data_file.write_text("not Parquet")
    write_landing_files(
        landing_dirs[POLLUTION], POLLUTION, [dust(JANUARY, 40.0, received="2024-04-01")]
    )
    assert_rows_equal(
        refresh_table(read_feeds_with_arrival_date(spark, str(tmp_path)), path).filter(
            "month = 1"
        ),
        [(*daily_row(JANUARY, 30.0), 2)],
    )


def test_refresh_scans_for_affected_days_once_and_skips_the_scan_on_initial_build(
    spark, tmp_path
):
    n_pairs = 2_000
    timestamps = [
        to_datetime(day) + timedelta(seconds=second)
        for day in (JANUARY, FEBRUARY)
        for second in range(n_pairs)
    ]
    readings_df = make_readings_df(
        spark, map(dust, timestamps), map(weather, timestamps)
    )
    # Input is scanned for watermarks, the log and means; later refreshes also scan for affected days and already ingested rows.
    for arrived_before, n_scans in ((to_datetime(FEBRUARY), 3), (None, 5)):
        with task_metrics(spark) as tasks:
            result_df = refresh_table(readings_df, str(tmp_path), arrived_before)
        assert sum(task.rows_scanned for task in tasks) < (n_scans + 0.1) * 2 * n_pairs
    assert_rows_equal(
        result_df, [(*daily_row(JANUARY), n_pairs), (*daily_row(FEBRUARY), n_pairs)]
    )


def test_refresh_matches_a_full_build_for_empty_edge_case_and_duplicate_input(
    spark, tmp_path
):
    path = str(tmp_path)
    before_1970 = "1969-12-31T23:59:59.5"
    assert (
        refresh_table(make_readings_df(spark, [], []), path).isEmpty()
        and get_latest_watermark(spark, path) is None
    )

    incomplete_rows = [
        dust(None, received=FEBRUARY),
        dust(JANUARY, location=None),
        dust(JANUARY, NAN),
        dust(JANUARY, None),
    ]
    early_rows = [
        dust(JANUARY, 10.0),
        dust(before_1970, received=JANUARY),
        *[dust(JANUARY, 40.0, received=FEBRUARY)] * 2,
    ]
    late_rows = [
        weather(event_time, received=MARCH)
        for event_time in (JANUARY, JANUARY, "1969-12-31", before_1970, None)
    ]
    readings_df = make_readings_df(
        spark,
        incomplete_rows + early_rows,
        [*late_rows, weather(JANUARY, location=None, received="2024-04-01")],
    )
    assert refresh_table(
        readings_df, path, to_datetime(MARCH)
    ).isEmpty() and get_latest_watermark(spark, path) == to_datetime(FEBRUARY)
    expected = [(*daily_row(JANUARY, 30.0), 6), (*daily_row("1969-12-31"), 1)]
    assert_rows_equal(
        refresh_table(readings_df, path, to_datetime("2024-04-01")), expected
    )
    assert_rows_equal(refresh_table(readings_df, path), expected)
    assert get_latest_watermark(spark, path) == to_datetime("2024-04-01")


@pytest.mark.parametrize("max_scans", [0, 9])
def test_backfill_resumes_incomplete_months_and_overwrites_partial_output(
    spark, tmp_path, monkeypatch, max_scans
):
    monkeypatch.setattr("airshed.jobs.backfill.MAX_FULL_SCANS", max_scans)
    path = str(tmp_path)
    readings_df = make_readings_df(
        spark,
        [dust(JANUARY), dust(FEBRUARY), dust(MARCH)],
        [weather(JANUARY), weather(FEBRUARY)],
    )
    backfill_table(readings_df, path, [(2024, 1)])
    january_mtimes = get_parquet_mtimes(tmp_path / "year=2024/month=1")
    partial_output_df = make_daily_df(
        spark, [daily_row(FEBRUARY, 999.0), daily_row(MARCH, 999.0)]
    )
    partial_output_df.write.mode("append").partitionBy("year", "month").parquet(path)

    assert_rows_equal(
        backfill_table(readings_df, path), [daily_row(JANUARY), daily_row(FEBRUARY)]
    )
    assert get_completed_months(spark, path) == {(2024, 1), (2024, 2), (2024, 3)}
    assert get_parquet_mtimes(tmp_path / "year=2024/month=1") == january_mtimes


def test_repair_quarantines_conflicts_and_is_idempotent(spark, tmp_path):
    rows = [
        daily_row(JANUARY, NAN),
        daily_row(JANUARY, NAN),
        daily_row(JANUARY, None),
        daily_row(MARCH),
        daily_row(MARCH),
    ]
    repaired_df = repair_table(make_daily_df(spark, rows), str(tmp_path / "once"))
    conflicts = [
        (*daily_row(JANUARY, NAN), 2, True),
        (*daily_row(JANUARY, None), 1, True),
    ]
    assert_rows_equal(repaired_df, [*conflicts, (*daily_row(MARCH), 2, False)])
    assert_rows_equal(spark.read.parquet(str(tmp_path / "once/conflicts")), conflicts)
    rerun_df = repair_table(repaired_df.select(*DAILY_TYPES), str(tmp_path / "twice"))
    assert [row.n_copies for row in rerun_df.collect()] == [1, 1, 1]


def test_screening_records_a_reason_for_each_rejected_reading(spark, tmp_path):
    readings_df = make_readings_df(
        spark,
        [
            dust(JANUARY),
            dust(JANUARY, sensor=5),
            dust(JANUARY, NAN),
            dust(JANUARY, 5.0, 6.0),
            dust(JANUARY, 1999.9),
        ],
        [weather(JANUARY), weather(JANUARY, pressure=980.0)],
    )
    assert_rows_equal(
        build_screened(readings_df, str(tmp_path)), [(*daily_row(JANUARY), 1)]
    )
    reasons = sorted(
        row.reason for row in spark.read.parquet(str(tmp_path / "quarantine")).collect()
    )
    assert reasons == [
        "incomplete",
        "pm10_saturated",
        "pm2_5_above_pm10",
        "pressure_out_of_range",
    ]
