"""End-to-end tests from two small synthetic CSV files to dashboard metrics, with hand-computed expected values."""

from datetime import date

import pytest

from airshed.jobs.build import build_from_csv
from airshed.plans.dashboard.filters import Selection, get_period_options
from airshed.plans.dashboard.insights import build_findings, compute_key_facts
from airshed.plans.dashboard.rankings import get_most_polluted
from airshed.plans.dashboard.summaries import (
    STATISTICS,
    correlate_metrics,
    build_seasonal_series,
    build_summary_table,
)
from airshed.plans.dashboard.trends import build_trend
from airshed.schemas import DAILY_TYPES, METRICS
from tests.builders import make_arrow_table, daily_row, write_files
from tests.comparison import assert_rows_equal

POLLUTION_CSV = """\
timestamp,location,lat,lon,P1,P2,note
2018-01-01T00:00:00,1,42.5,23.25,100,60,matches two weather rows
2018-01-01T12:00:00,1,42.5,23.25,40,30,plain match
2018-01-01T18:00:01,1,42.5,23.25,999,999,one second off
2018-01-02T00:00:00,1,42.5,23.25,50,20,plain match
2018-01-02T06:00:00,1,42.5,23.25,,25,null P1
2018-01-01T23:59:59,2,42.75,23.5,30,10,last second of the day
2018-01-02T00:00:00,2,42.75,23.5,NaN,12,NaN P1
2018-01-03T00:00:00,2,42.751,23.5,70,70,latitude differs
2018-02-01T08:00:00,1,42.5,23.25,44,24,plain match
2018-10-01T08:00:00,3,42.625,23.375,12,4,two-digit month
2018-10-02T08:00:00,3,42.625,23.375,80,80,partner has null pressure
2019-01-15T08:00:00,2,42.75,23.5,64,38,January of a second year
"""
WEATHER_CSV = """\
timestamp,location,lat,lon,temperature,humidity,pressure,note
2018-01-01T00:00:00,1,42.5,23.25,-4,80,95000,duplicate key
2018-01-01T00:00:00,1,42.5,23.25,-2,86,95030,duplicate key
2018-01-01T12:00:00,1,42.5,23.25,3,74,95060,
2018-01-01T18:00:00,1,42.5,23.25,1,70,95100,one second off
2018-01-02T00:00:00,1,42.5,23.25,2,70,95200,
2018-01-02T06:00:00,1,42.5,23.25,9,10,90000,partner has null P1
2018-01-01T23:59:59,2,42.75,23.5,4,60,94800,
2018-01-02T00:00:00,2,42.75,23.5,4,60,94800,partner has NaN P1
2018-01-03T00:00:00,2,42.75,23.5,5,65,94700,latitude differs
2018-02-01T08:00:00,1,42.5,23.25,5,66,95400,
2018-10-01T08:00:00,3,42.625,23.375,15,50,95600,
2018-10-02T08:00:00,3,42.625,23.375,14,55,,null pressure
2019-01-15T08:00:00,2,42.75,23.5,-6,90,94600,
"""
LOCATION_1 = {"location": 1, "lat": 42.5, "lon": 23.25}
LOCATION_2 = {"location": 2, "lat": 42.75, "lon": 23.5}
LOCATION_3 = {"location": 3, "lat": 42.625, "lon": 23.375}
EXPECTED_DAILY_ROWS = [
    daily_row("2018-01-01", 80.0, 50.0, -1.0, 80.0, 95_030.0, **LOCATION_1),
    daily_row("2018-01-01", 30.0, 10.0, 4.0, 60.0, 94_800.0, **LOCATION_2),
    daily_row("2018-01-02", 50.0, 20.0, 2.0, 70.0, 95_200.0, **LOCATION_1),
    daily_row("2018-02-01", 44.0, 24.0, 5.0, 66.0, 95_400.0, **LOCATION_1),
    daily_row("2018-10-01", 12.0, 4.0, 15.0, 50.0, 95_600.0, **LOCATION_3),
    daily_row("2019-01-15", 64.0, 38.0, -6.0, 90.0, 94_600.0, **LOCATION_2),
]


@pytest.fixture(scope="module")
def daily(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("example")
    raw_dir = write_files(
        base_dir / "raw",
        {"a_sds011sof.csv": POLLUTION_CSV, "a_bme280sof.csv": WEATHER_CSV},
    )
    return build_from_csv(spark, raw_dir, str(base_dir / "daily"))


def test_daily_table(daily):
    assert_rows_equal(daily, EXPECTED_DAILY_ROWS)


def test_period_options_sort_months_numerically(daily):
    expected = [
        ("2018-01", 1, 1),
        ("2018-02", 1, 2),
        ("2018-10", 1, 3),
        ("2019-01", 2, 1),
    ]
    assert_rows_equal(
        get_period_options(daily).select("label", "year_position", "month_position"),
        expected,
    )


def test_summary_and_correlations_match_pandas(daily):
    daily_pdf = make_arrow_table(DAILY_TYPES, EXPECTED_DAILY_ROWS).to_pandas()
    summary_pdf = (
        daily_pdf.query("year == 2018 and month == 1")[list(METRICS)]
        .describe()
        .round(2)
    )
    assert tuple(summary_pdf.index) == STATISTICS
    assert_rows_equal(
        build_summary_table(Selection(2018, 1).period_rows(daily)).drop(
            "year", "month"
        ),
        summary_pdf.itertuples(),
    )
    assert_rows_equal(
        correlate_metrics(daily), daily_pdf[list(METRICS)].corr().itertuples()
    )


def test_seasonal_series_aggregates_across_years_and_rankings_weight_days_equally(
    daily,
):
    pm2_5_df = (
        build_seasonal_series(daily)
        .where("variable = 'avg_pm2_5'")
        .select("month_name", "value")
    )
    assert pm2_5_df.collect() == [("Jan", 29.5), ("Feb", 24.0), ("Oct", 4.0)]
    assert_rows_equal(
        get_most_polluted(daily),
        [(1, 1, 58.0, 94 / 3), (2, 2, 47.0, 24.0), (3, 3, 12.0, 4.0)],
    )


def test_cold_is_the_only_weather_finding(daily):
    findings_df = build_findings(compute_key_facts(daily)).select(
        "code", "highest", "lowest"
    )
    assert_rows_equal(
        findings_df, [("months", 1, 10), ("locations", 1, 3), ("cold", None, None)]
    )


def test_trend_window_includes_its_start_date(daily):
    trend_df = build_trend(daily, Selection(days=30).completed(daily))
    assert [row.date for row in trend_df.where("in_window").collect()] == [
        date(2018, 1, 2),
        date(2018, 2, 1),
    ]
