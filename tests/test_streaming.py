"""Tests for streaming jobs with restarts, batch replays, late data and sensor clock skew."""

from dataclasses import replace
from datetime import timedelta
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from airshed.errors import InvalidRequestError
from airshed.schemas import FEEDS, POLLUTION
from airshed.sources import reading_log
from airshed.streaming import (
    alerts,
    csv_ingest,
    daily,
    distinct,
    latest_map,
    pairs,
    sessions,
)
from airshed.streaming.feeds import read_feed_stream
from airshed.streaming.runtime import Deployment
from tests.builders import (
    NAN,
    make_arrow_table,
    to_datetime,
    get_parquet_mtimes,
    daily_row,
    dust,
    weather,
    write_files,
)
from tests.comparison import assert_rows_equal
from tests.messy_network import RAW_FILES


def timestamp_at_hour(hours: float, seconds: int = 0):
    """Return a timestamp offset from midnight on the day DST starts in the session time zone."""
    return to_datetime("2024-03-10") + timedelta(hours=hours, seconds=seconds)


def delete_last_commit(deployment: Deployment) -> None:
    """Delete the latest checkpoint commit to simulate a crash right after the batch's writes."""
    commits_dir = Path(deployment.checkpoint, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


class StreamingJobHarness:
    """Run a streaming job on its input directories, restarting from the checkpoint for each delivery."""

    def __init__(self, spark, base_dir: Path, job, feeds=(POLLUTION,)):
        self.spark, self.job = spark, job
        self.inboxes = {
            feed: Path(write_files(base_dir / feed.name, {})) for feed in feeds
        }
        self.deployment = Deployment(
            str(base_dir / "output"), str(base_dir / "checkpoint")
        )

    def deliver(self, *rows_by_feed):
        for (feed, inbox), rows in zip(self.inboxes.items(), rows_by_feed, strict=True):
            pq.write_table(
                make_arrow_table(feed.delivered_types, rows),
                inbox / f"{len(list(inbox.iterdir()))}.parquet",
            )
        return self._run()

    def replay_last_batch(self) -> None:
        delete_last_commit(self.deployment)
        self._run()

    def result(self):
        return self.job.read(self.spark, self.deployment)

    def _run(self):
        streams = (
            read_feed_stream(self.spark, str(inbox), feed)
            for feed, inbox in self.inboxes.items()
        )
        query = self.job.start(*streams, self.deployment)
        query.awaitTermination()
        return query.lastProgress


def test_csv_ingest_loads_each_file_exactly_once(spark, tmp_path):
    deployment = Deployment(str(tmp_path / "output"), str(tmp_path / "checkpoint"))
    first_files = {"a_sds011sof.csv", "e_sds011sof.csv"}
    for names in (first_files, RAW_FILES.keys() - first_files):
        inbox = write_files(tmp_path / "raw", {name: RAW_FILES[name] for name in names})
        csv_ingest.start(spark, inbox, deployment).awaitTermination()
    delete_last_commit(deployment)
    csv_ingest.start(spark, inbox, deployment).awaitTermination()

    expected = [
        ("a_sds011sof.csv", "pollution", pm10, None) for pm10 in (30.0, 30.0, 60.0)
    ]
    expected += [("b_sds011sof.csv.bak", "pollution", 15.0, None)]
    expected += [
        ("a_bme280sof.csv", "weather", None, temperature)
        for temperature in (-2.5, 10.0)
    ]
    assert_rows_equal(
        csv_ingest.read(spark, deployment).select(
            "path", "family", "pm10", "temperature"
        ),
        expected,
    )


def test_join_accepts_readings_up_to_exactly_three_days_late(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, pairs, FEEDS)
    future_ts = timestamp_at_hour(9_000)
    initial_rows = [
        dust(timestamp_at_hour(-9), 9.0),
        dust(timestamp_at_hour(0), 1.0),
        dust(timestamp_at_hour(0), 2.0),
        dust(future_ts, 3.0, received=timestamp_at_hour(1)),
    ]
    harness.deliver(
        initial_rows, [weather(future_ts, location=2, received=timestamp_at_hour(1))]
    )
    harness.deliver(
        [dust(timestamp_at_hour(0), 4.0, received=timestamp_at_hour(70))],
        [weather(timestamp_at_hour(0), 6.0, received=timestamp_at_hour(70))],
    )
    harness.deliver(
        [],
        [
            weather(timestamp_at_hour(0), 7.0, received=timestamp_at_hour(72)),
            weather(
                timestamp_at_hour(0), 8.0, received=timestamp_at_hour(72, seconds=1)
            ),
            weather(future_ts, 9.0, received=timestamp_at_hour(73)),
        ],
    )
    harness.replay_last_batch()
    expected = [
        *product([timestamp_at_hour(0)], [1.0, 2.0, 4.0], [6.0, 7.0]),
        (future_ts, 3.0, 9.0),
    ]
    assert_rows_equal(
        harness.result().select("timestamp", "pm10", "temperature"), expected
    )
    too_late_df = spark.read.parquet(harness.deployment.table("too_late"))
    assert_rows_equal(too_late_df.select("feed", "temperature"), [("weather", 8.0)])


def test_daily_aggregates_are_updated_by_arbitrarily_late_readings(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, daily, FEEDS)
    harness.deliver(
        [
            dust(timestamp_at_hour(2), 10.0),
            dust(timestamp_at_hour(3), 40.0),
            dust(timestamp_at_hour(2), location=2),
        ],
        [weather(timestamp_at_hour(2), location=2)],
    )
    assert_rows_equal(harness.result(), [daily_row("2024-03-10", location=2)])
    harness.deliver(
        [],
        [
            weather(timestamp_at_hour(hour), received=timestamp_at_hour(2_000))
            for hour in (2, 2, 3)
        ],
    )
    harness.replay_last_batch()
    assert_rows_equal(
        harness.result(),
        [daily_row("2024-03-10", 20.0), daily_row("2024-03-10", location=2)],
    )


def test_deduplicates_an_upload_split_across_batches(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, distinct)
    harness.deliver(
        [
            dust(timestamp_at_hour(0), 9.0),
            dust(timestamp_at_hour(0), 8.0),
            dust(timestamp_at_hour(1), 5.0),
            dust(timestamp_at_hour(-5), NAN),
        ]
    )
    first_valid_reading = dust(timestamp_at_hour(-5), received=timestamp_at_hour(5_000))
    harness.deliver(
        [
            dust(timestamp_at_hour(1), 4.0),
            dust(timestamp_at_hour(0), 1.0, received=timestamp_at_hour(5_000)),
            first_valid_reading,
        ]
    )
    harness.replay_last_batch()
    expected = [
        (timestamp_at_hour(0), 8.0),
        (timestamp_at_hour(1), 4.0),
        (timestamp_at_hour(-5), 20.0),
    ]
    assert_rows_equal(harness.result().select("timestamp", "p1"), expected)
    assert_rows_equal(
        spark.read.parquet(harness.deployment.table("readings")).select(
            "timestamp", "p1"
        ),
        expected,
    )


def test_latest_map_counts_older_readings_but_shows_only_the_latest(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, latest_map)
    harness.deliver(
        [
            dust(timestamp_at_hour(5), 1.0),
            dust(timestamp_at_hour(5), 2.0),
            dust(timestamp_at_hour(5), 9.0, location=2),
            dust(timestamp_at_hour(1), location=3),
        ]
    )
    harness.deliver(
        [
            dust(timestamp_at_hour(4), 50.0, received=timestamp_at_hour(99)),
            dust(timestamp_at_hour(5), 3.0, location=2, received=timestamp_at_hour(99)),
        ]
    )
    harness.replay_last_batch()
    expected = [
        (1, timestamp_at_hour(5), 2.0, 3),
        (2, timestamp_at_hour(5), 3.0, 2),
        (3, timestamp_at_hour(1), 20.0, 1),
    ]
    assert_rows_equal(
        harness.result().select("location", "timestamp", "pm10", "n_readings"), expected
    )


def test_latest_map_rewrites_only_changed_buckets_and_recovers_a_lost_bucket(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, latest_map)
    table_path = tmp_path / "output/map"
    harness.deliver(
        [dust(timestamp_at_hour(1)), dust(timestamp_at_hour(1), location=2)]
    )
    mtimes_before = get_parquet_mtimes(table_path)
    harness.deliver([dust(timestamp_at_hour(2))])
    (rewritten_file,) = get_parquet_mtimes(table_path).keys() - mtimes_before.keys()
    assert (
        len(mtimes_before) == len(get_parquet_mtimes(table_path)) == 2
        and not (table_path / "_staging").exists()
    )

    (table_path / rewritten_file).unlink()
    harness.replay_last_batch()
    assert_rows_equal(
        harness.result().select("location", "timestamp", "n_readings"),
        [(1, timestamp_at_hour(2), 2), (2, timestamp_at_hour(1), 1)],
    )


def test_alerts_are_raised_immediately_and_retracted_when_the_mean_falls(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, alerts)
    harness.deliver(
        [
            dust(timestamp_at_hour(2.5), 70.0),
            dust(timestamp_at_hour(9_000), 10.0, received=timestamp_at_hour(3)),
        ]
    )
    assert_rows_equal(
        harness.result(),
        [
            (1, timestamp_at_hour(start), timestamp_at_hour(start + 24), 1, 70.0)
            for start in (-18, -12, -6, 0)
        ],
    )
    harness.deliver([dust(timestamp_at_hour(12), 30.0)])
    harness.replay_last_batch()
    assert_rows_equal(
        harness.result().select("window_start", "n_readings"),
        [(timestamp_at_hour(-18), 1), (timestamp_at_hour(-12), 1)],
    )
    harness.deliver(
        [
            dust(timestamp_at_hour(1), 0.0, received=timestamp_at_hour(73)),
            dust(timestamp_at_hour(1), 900.0, received=timestamp_at_hour(74)),
        ]
    )
    assert harness.result().isEmpty()


@pytest.mark.parametrize("files_per_batch", [1, 10_000])
def test_alerts_are_independent_of_file_order_and_clock_skew(
    spark, tmp_path, monkeypatch, files_per_batch
):
    monkeypatch.setattr("airshed.streaming.feeds.MAX_FILES_PER_BATCH", files_per_batch)
    harness = StreamingJobHarness(spark, tmp_path, alerts)
    for name, reading in (
        ("a", dust(timestamp_at_hour(9_000), received=timestamp_at_hour(900))),
        ("b", dust(timestamp_at_hour(800))),
    ):
        pq.write_table(
            make_arrow_table(POLLUTION.delivered_types, [reading]),
            harness.inboxes[POLLUTION] / f"{name}.parquet",
        )
    assert harness.deliver([dust(timestamp_at_hour(0), 70.0)]).batchId == (
        2 if files_per_batch == 1 else 0
    )
    assert harness.result().count() == 4


def test_old_batches_are_compacted_and_a_late_reading_scans_only_its_bucket(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(reading_log, "BATCHES_PER_GENERATION", 2)
    harness = StreamingJobHarness(spark, tmp_path, daily, FEEDS)
    log_dir = tmp_path / "output/readings"
    harness.deliver(
        [dust(timestamp_at_hour(2), 10.0), dust(timestamp_at_hour(2), location=2)], []
    )
    harness.deliver(
        [dust(timestamp_at_hour(3), 40.0), dust(timestamp_at_hour(3), location=2)], []
    )
    harness.deliver(
        [], [weather(timestamp_at_hour(2), received=timestamp_at_hour(2_000))]
    )
    harness.replay_last_batch()
    compacted_files = {
        pq.read_table(path)["location"][0].as_py(): path
        for path in (log_dir / "compacted").rglob("*.parquet")
    }
    assert len(get_parquet_mtimes(log_dir / "compacted")) == len(compacted_files) == 2

    # Deliberately corrupt the other location's bucket so that reading it would fail.
    compacted_files[2].write_text("not Parquet")
    harness.deliver(
        [], [weather(timestamp_at_hour(3), received=timestamp_at_hour(2_001))]
    )
    assert_rows_equal(harness.result(), [daily_row("2024-03-10", 25.0)])
    assert len(list((log_dir / "recent").iterdir())) == 2


def test_rejects_mismatched_checkpoint_output_or_bucket_count(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, distinct)
    harness.deliver([dust(timestamp_at_hour(0))])
    original_deployment = harness.deployment
    mtimes_before = get_parquet_mtimes(tmp_path / "output")
    for overrides in (
        {"checkpoint": str(tmp_path / "other")},
        {"output": str(tmp_path / "other")},
        {"n_buckets": 3},
    ):
        harness.deployment = replace(original_deployment, **overrides)
        with pytest.raises(InvalidRequestError):
            harness.deliver([dust(timestamp_at_hour(1))])
    assert get_parquet_mtimes(tmp_path / "output") == mtimes_before


def test_late_reading_merges_two_sessions(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, sessions)
    month_end = 22 * 24
    before_ts = timestamp_at_hour(month_end - 2)
    after_ts = timestamp_at_hour(month_end + 2)
    beyond_gap_ts = timestamp_at_hour(month_end + 4, seconds=1)
    harness.deliver(
        [
            dust(before_ts),
            dust(before_ts, NAN),
            dust(after_ts),
            dust(beyond_gap_ts),
            dust(after_ts, sensor=None),
        ]
    )
    assert harness.result().count() == 3
    harness.deliver(
        [
            dust(
                timestamp_at_hour(month_end), received=timestamp_at_hour(month_end + 72)
            ),
            dust(timestamp_at_hour(month_end + 3), received=timestamp_at_hour(999)),
        ]
    )
    harness.replay_last_batch()
    assert_rows_equal(
        harness.result(),
        [(100, before_ts, after_ts, 4), (100, beyond_gap_ts, beyond_gap_ts, 1)],
    )


def test_job_with_a_trigger_interval_keeps_running(spark, tmp_path):
    inbox = write_files(tmp_path / "raw", {})
    deployment = Deployment(
        str(tmp_path / "output"), str(tmp_path / "checkpoint"), interval="1 second"
    )
    write_files(tmp_path, {"upload": RAW_FILES["a_bme280sof.csv"]})
    query = csv_ingest.start(spark, inbox, deployment)
    try:
        query.processAllAvailable()
        (tmp_path / "upload").rename(Path(inbox, "a_bme280sof.csv"))
        # The first call may return based on a directory listing taken just before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert query.isActive and csv_ingest.read(spark, deployment).count() == 2
    finally:
        query.stop()
