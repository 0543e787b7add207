"""Test reading folders of raw CSV files. All file contents are synthetic."""

import bz2
import gzip

import pytest

from airshed.errors import InvalidRequestError, MissingInputError
from airshed.jobs.quarantine import quarantine_lines
from airshed.operators import joins
from airshed.schemas import POLLUTION, WEATHER
from airshed.session import default_settings
from airshed.sources.raw_csv import scan_feed
from airshed.sources.raw_folder import count_source_files, read_headers, read_data_lines
from airshed.sources.raw_lines import extract_data_lines, filter_source_files
from airshed.sources.tables import read_table
from tests.builders import to_datetime, write_files
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.messy_network import RAW_FILES

NIGHT = to_datetime("2024-03-10T02:30")
APRIL = to_datetime("2024-04-01")


@pytest.fixture
def raw_folder(tmp_path) -> str:
    return write_files(
        tmp_path / "raw files",
        RAW_FILES | {"month=3/z_sds011sof.csv": RAW_FILES["G_SDS011SOF.CSV"]},
    )


def test_each_file_is_parsed_with_its_own_header(spark, raw_folder):
    null_row = (None,) * 6
    first_file_rows = [(NIGHT, 1, 44.3, 0.5, 30.0, 12.5)] * 2 + [null_row] * 2
    first_file_rows += [
        (None, 1, 44.3, 0.5, 1.0, 1.0),
        (None, None, 44.3, 0.5, None, None),
        null_row,
        (None, 1, 44.3, None, None, None),
        (APRIL, 1, 44.3, 0.5, 60.0, -1.0),
    ]
    expected = {
        "a_sds011sof.csv": first_file_rows,
        "b_sds011sof.csv.bak": [
            (NIGHT, 1, 44.3, 0.5, 15.0, 5.0),
            (to_datetime("2024-03-10T05:00"), 1, 44.3, 0.5, 15.0, None),
        ],
        "c_sds011sof.csv": [null_row],
        "f_sds011sof.csv": [null_row] * 2,
    }
    result = scan_feed(spark, raw_folder, POLLUTION)
    assert result.columns == ["path", "timestamp", "location", "lat", "lon", "p1", "p2"]
    assert_rows_equal(
        result, [(path, *row) for path, rows in expected.items() for row in rows]
    )


def test_column_missing_from_header_is_null(spark, raw_folder):
    result = scan_feed(spark, raw_folder, WEATHER).filter("path = 'b_bme280sof.csv'")
    assert_rows_equal(
        result, [("b_bme280sof.csv", APRIL, 1, 44.3, 0.5, None, 50.0, None)]
    )


@pytest.mark.parametrize(("broadcast_rows", "whole_file_bytes"), [(0, 0), (1_000, 200)])
def test_files_split_across_tasks_preserve_header_and_line_numbers(
    spark, raw_folder, messy_dir, monkeypatch, broadcast_rows, whole_file_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(
        "airshed.sources.raw_folder.MAX_WHOLE_FILE_BYTES", whole_file_bytes
    )
    monkeypatch.setattr("airshed.sources.raw_folder.SPLIT_BYTES", 41)
    files_df = read_table(spark, messy_dir, "raw_files")
    lines = extract_data_lines(files_df).collect()
    headers = filter_source_files(files_df).select("path", "feed", "header").collect()
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows_equal(read_data_lines(spark, raw_folder, numbered=True), lines)
        assert_rows_equal(
            read_data_lines(spark, raw_folder),
            [(*line[:3], line.line) for line in lines],
        )
        assert_rows_equal(read_headers(spark, raw_folder), headers)


def test_reads_compressed_uploads(spark, tmp_path):
    (tmp_path / "a_bme280sof.csv.gz").write_bytes(
        gzip.compress(RAW_FILES["a_bme280sof.csv"].encode())
    )
    assert scan_feed(spark, tmp_path.as_uri() + "/", WEATHER).dropna().count() == 2


def test_compression_is_detected_from_content_not_extension(spark, tmp_path):
    content = RAW_FILES["a_bme280sof.csv"].encode()
    files = {
        f"plain_bme280sof.{suffix}": content
        for suffix in ("csv.gz", "bz2", "deflate", "lz4", "snappy", "zst")
    }
    files |= {
        "packed_bme280sof.bz2": bz2.compress(content),
        "packed_bme280sof.gz": gzip.compress(content),
    }
    files["marked_bme280sof.csv"] = "\N{BYTE ORDER MARK}".encode() + content
    for name, file_bytes in files.items():
        (tmp_path / name).write_bytes(file_bytes)
    readings_df = scan_feed(spark, str(tmp_path), WEATHER).dropna()
    assert_rows_equal(
        readings_df.groupBy("path").count(), [(name, 2) for name in files]
    )


def test_reads_oversized_plain_text_with_compression_extension(
    spark, tmp_path, monkeypatch
):
    content = RAW_FILES["a_bme280sof.csv"].encode()
    files = dict.fromkeys(
        (
            "a_bme280sof.csv",
            "b_bme280sof.csv.gz",
            "c 5%+_bme280sof.bz2",
            "d_bme280sof.zst",
        ),
        content,
    )
    files |= {
        "packed_bme280sof.bz2": bz2.compress(content),
        "packed_bme280sof.gz": gzip.compress(content),
    }
    for name, file_bytes in files.items():
        (tmp_path / name).write_bytes(file_bytes)
    folder = str(tmp_path)
    lines, headers = read_data_lines(
        spark, folder, [WEATHER], numbered=True
    ), read_headers(spark, folder)
    lines, headers = lines.collect(), headers.collect()
    assert len({line.path for line in lines}) == len(files)
    monkeypatch.setattr("airshed.sources.raw_folder._MAX_INSPECTED_BYTES", 10)
    monkeypatch.setattr("airshed.sources.raw_folder.SPLIT_BYTES", 97)
    assert_rows_equal(read_data_lines(spark, folder, [WEATHER], numbered=True), lines)
    assert_rows_equal(read_headers(spark, folder), headers)
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == files


def test_unfinished_upload_raises_error(spark, tmp_path):
    folder = write_files(
        tmp_path,
        dict.fromkeys(("a_bme280sof.csv", "b_bme280sof.csv._COPYING_"), "timestamp\n"),
    )
    with pytest.raises(InvalidRequestError, match="1 unfinished upload"):
        scan_feed(spark, folder, WEATHER)


def test_regular_files_are_scanned_once_without_shuffle_or_sort(spark, raw_folder):
    plan = get_physical_plan(scan_feed(spark, raw_folder, POLLUTION))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan and "Sort" not in plan


def test_reads_large_file_header_without_full_scan(spark, tmp_path):
    # Deliberately truncate the gzip file so that reading it to the end would fail.
    (tmp_path / "a_bme280sof.gz").write_bytes(
        gzip.compress(b"timestamp,lat\n" + b"some,line\n" * 5_000_000, 1)[:-99]
    )
    assert_rows_equal(
        read_headers(spark, str(tmp_path)),
        [("a_bme280sof.gz", "weather", "timestamp,lat")],
    )


def test_source_files_are_counted_from_directory_listing(spark, raw_folder, tmp_path):
    def get_total_bytes(token: str) -> int:
        return sum(
            len(text.encode())
            for path, text in RAW_FILES.items()
            if token in path and "/" not in path
        )

    expected = [
        ("pollution", 5, 1, get_total_bytes("sds011sof")),
        ("weather", 2, 0, get_total_bytes("bme280sof")),
    ]
    assert_rows_equal(count_source_files(spark, raw_folder), expected)
    empty_folder = write_files(tmp_path / "nothing", {})
    assert_rows_equal(
        count_source_files(spark, empty_folder),
        [("pollution", 0, 0, 0), ("weather", 0, 0, 0)],
    )


def test_missing_folder_or_feed_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(MissingInputError, match="raw folder"):
        scan_feed(spark, str(tmp_path / "absent"), POLLUTION)
    folder = write_files(
        tmp_path, {"a_sds011sof.csv": "timestamp\n", "a_bme280sof.csv": ""}
    )
    with pytest.raises(MissingInputError, match="no non-empty weather file"):
        read_data_lines(spark, folder)


def test_every_data_line_is_either_accepted_or_quarantined(spark, raw_folder, tmp_path):
    lines_df = read_data_lines(spark, raw_folder, numbered=True)
    quarantine_lines(lines_df, str(tmp_path / "sorted"))
    output_dfs = (
        spark.read.parquet(str(tmp_path / "sorted" / name))
        for name in ("pollution", "weather", "quarantine")
    )
    line_keys_per_table = [
        df.select("path", "line_number").collect() for df in output_dfs
    ]
    assert [len(rows) for rows in line_keys_per_table] == [4, 2, 12]
    assert_rows_equal(
        lines_df.select("path", "line_number"),
        [row for rows in line_keys_per_table for row in rows],
    )
