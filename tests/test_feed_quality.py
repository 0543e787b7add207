"""Test feed analyses on small synthetic datasets against hand-computed results."""

import math
from datetime import date, timedelta

from airshed.operators.cleaning import filter_complete_readings
from airshed.plans.quality.feeds import (
    summarize_arrival_delays,
    count_match_outcomes,
    profile_columns,
    find_duplicate_keys,
)
from airshed.plans.quality.provisional import compare_provisional_days
from airshed.plans.quality.reliability import (
    compare_colocated_sensors,
    compute_monthly_completeness,
)
from airshed.plans.quality.spikes import find_spike_days
from airshed.plans.readings.humidity import correct_for_humidity
from airshed.plans.readings.profiles import average_by_weather_band, profile_by_hour
from airshed.schemas import POLLUTION, WEATHER
from tests.builders import (
    NAN,
    to_datetime,
    make_daily_df,
    daily_row,
    dust,
    make_df,
    make_readings_df,
    weather,
)
from tests.comparison import assert_rows_equal

FRIDAY = to_datetime("2024-02-02")


def after(**offset):
    return FRIDAY + timedelta(**offset)


def get_complete_readings(spark, rows, feed=POLLUTION):
    return filter_complete_readings(make_df(spark, rows, **feed.delivered_types), feed)


def test_profile_distinguishes_null_from_nan_and_keeps_null_timestamps(spark):
    rows = [dust(FRIDAY, value) for value in (1.0, 1.0, 7.0, None, NAN)] + [
        dust(None, NAN, received=FRIDAY)
    ]
    profile_df = (
        profile_columns(make_readings_df(spark, rows, []))
        .filter("column_name = 'p1'")
        .drop("feed", "column_name")
    )
    assert_rows_equal(
        profile_df,
        [("2024-02", 5, 1, 1, 1.0, 7.0, 3.0), ("unknown", 1, 0, 1, None, None, None)],
    )


def test_duplicate_key_versions_are_distinguished_by_measures_only(spark):
    pollution_rows = [dust(FRIDAY), dust(FRIDAY, sensor=7), dust(FRIDAY, 21.0)]
    pollution_rows += [dust(after(hours=1)), dust(after(hours=1), NAN)]
    result_df = find_duplicate_keys(
        make_readings_df(spark, pollution_rows, [weather(FRIDAY)] * 2)
    )
    assert_rows_equal(result_df, [(FRIDAY, 1, 44.0, 0.5, 3, 2, 2, 1, 6)])


def test_each_reading_gets_first_applicable_match_outcome(spark):
    pollution_rows = [
        dust(FRIDAY, NAN),
        dust(FRIDAY),
        dust(FRIDAY),
        dust(FRIDAY, lat=44.001),
        dust(after(seconds=1)),
    ]
    weather_rows = [
        weather(FRIDAY),
        weather(after(seconds=1), None),
        weather(FRIDAY, location=None),
    ]
    expected = [
        ("pollution", 1, 5, 1, 2, 1, 1),
        ("weather", 1, 2, 1, 1, 0, 0),
        ("weather", None, 1, 1, 0, 0, 0),
    ]
    assert_rows_equal(
        count_match_outcomes(make_readings_df(spark, pollution_rows, weather_rows)),
        expected,
    )


def test_p95_arrival_delay_uses_nearest_rank(spark):
    delays = [-5, *range(1, 18), 86_400, 86_401]
    pollution_rows = [dust(FRIDAY, received=after(seconds=delay)) for delay in delays]
    weather_rows = [
        weather(FRIDAY, received=after(seconds=delay)) for delay in (*delays, 90_000)
    ]
    expected = [
        ("pollution", 20, 1, 86_400, 86_401, after(seconds=86_401)),
        ("weather", 21, 2, 86_401, 90_000, after(seconds=90_000)),
    ]
    assert_rows_equal(
        summarize_arrival_delays(
            make_readings_df(spark, pollution_rows, weather_rows)
        ).drop("date"),
        expected,
    )


def test_spike_detection_requires_ten_readings_and_nonzero_spread(spark):
    baseline = [9.0] * 4 + [10.0] * 2 + [11.0] * 2
    values_by_location = {
        1: [*baseline, 17.4, 17.5],
        2: [10.0] * 9 + [900.0],
        3: [*baseline, 900.0],
    }
    rows = [
        dust(FRIDAY, p2=value, location=location)
        for location, values in values_by_location.items()
        for value in values
    ]
    assert_rows_equal(
        find_spike_days(get_complete_readings(spark, rows)),
        [(1, FRIDAY.date(), 10, 1, 10.0, 1.0, 11.29, 10.6)],
    )


def test_valid_day_requires_at_least_18_distinct_hours(spark):
    rows = [
        dust(after(hours=hour, minutes=minute))
        for hour in (*range(18), *range(24, 41))
        for minute in (0, 59)
    ]
    assert_rows_equal(
        compute_monthly_completeness(get_complete_readings(spark, rows)),
        [(1, 2024, 2, 2, 1, 35, 35 / (29 * 24))],
    )


def test_colocated_sensors_are_compared_on_overlapping_hours_only(spark):
    readings_by_sensor = {
        100: [(0, 9.0), (0.5, 11.0), (1, 20.0), (2, 99.0)],
        101: [(0, 11.0), (1, 27.0)],
        None: [(0, 500.0)],
    }
    rows = [
        dust(after(hours=hour), p2=value, sensor=sensor_id)
        for sensor_id, series in readings_by_sensor.items()
        for hour, value in series
    ]
    result_df = compare_colocated_sensors(
        make_df(spark, rows, **POLLUTION.delivered_types)
    )
    assert_rows_equal(
        result_df,
        [(1, 100, 2, -4.0, math.sqrt((1 + 49) / 2), 1.0), (1, 101, 2, 4.0, 5.0, 1.0)],
    )


def test_hourly_profile_starts_weekend_at_midnight_and_interpolates_median(spark):
    rows = [
        dust(after(hours=23, minutes=59), p2=value) for value in (1.0, 2.0, 4.0, 13.0)
    ] + [dust(after(hours=24))]
    expected = [(1, False, 23, 4, 20.0, 5.0, 3.0), (1, True, 0, 1, 20.0, 10.0, 10.0)]
    assert_rows_equal(profile_by_hour(get_complete_readings(spark, rows)), expected)


def test_weather_bands_round_down_with_separate_band_for_saturation(spark):
    weather_rows = [
        weather(FRIDAY, -0.5, 100.0),
        weather(FRIDAY, 0.0, 99.9),
        weather(FRIDAY, 4.9, 90.0),
    ]
    pollution_df = get_complete_readings(spark, [dust(FRIDAY), dust(FRIDAY, 40.0)])
    result_df = average_by_weather_band(
        pollution_df, get_complete_readings(spark, weather_rows, WEATHER)
    )
    assert_rows_equal(
        result_df, [(-5.0, 100.0, 2, 1, 30.0, 10.0), (0.0, 90.0, 4, 1, 30.0, 10.0)]
    )


def test_humidity_correction_applies_per_pair_and_flags_saturation(spark):
    weather_rows = [
        weather(FRIDAY, humidity=humidity) for humidity in (0.0, 50.0, 95.0, 100.0)
    ]
    # With this hygroscopicity (kappa), the dry fractions are 1, 1/2, 1/20 and 1/20 (humidity is capped at 95%).
    result_df = correct_for_humidity(
        make_readings_df(spark, [dust(FRIDAY)] * 2, weather_rows), kappa=1.65
    )
    assert_rows_equal(
        result_df, [(1, 44.0, 0.5, FRIDAY.date(), 8, 20.0, 10.0, 8.0, 4.0, 0.25)]
    )


def test_provisional_week_ends_on_global_max_archive_date(spark):
    archive_rows = [
        daily_row("2024-02-01"),
        daily_row("2024-02-02", 10.0),
        daily_row("2024-02-02", 14.0),
        daily_row("2024-02-08", NAN, location=2),
    ]
    timestamps = [after(days=days) for days in (-1, 0, 0, 1, 7)]
    readings_df = make_readings_df(
        spark, map(dust, timestamps), map(weather, timestamps)
    )
    result_df = compare_provisional_days(
        make_daily_df(spark, archive_rows), readings_df
    )
    expected = [
        (1, date(2024, 2, 2), 2, 4, 12.0, 20.0, -8.0),
        (1, date(2024, 2, 3), 0, 1, None, 20.0, None),
        (2, date(2024, 2, 8), 1, 0, None, None, None),
    ]
    assert_rows_equal(
        result_df.filter("metric = 'avg_pm10'").drop("lat", "lon", "metric"), expected
    )
