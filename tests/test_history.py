"""Test daily table analyses on small synthetic datasets against hand-computed results."""

from datetime import date, timedelta

from airshed.jobs.rollup import build_metric_cube
from airshed.operators.metric_means import average_by_location_day
from airshed.plans.dashboard.trends import build_selection_overviews
from airshed.plans.history.exceedances import (
    find_smog_episodes,
    compute_yearly_exceedances,
)
from airshed.plans.history.index_bands import count_days_per_band
from airshed.plans.history.series import (
    compare_year_over_year,
    correlate_with_lagged_weather,
    fill_gaps,
    with_rolling_stats,
)
from airshed.sources.tables import TABLE_TYPES
from tests.builders import NAN, make_daily_df, daily_row, make_df
from tests.comparison import assert_rows_equal


def date_at_offset(offset_days: int) -> date:
    """Return the date ``offset_days`` days after 2022-01-01."""
    return date(2022, 1, 1) + timedelta(days=offset_days)


def make_pm10_series(spark, pm10_by_day: dict[int, float]):
    return average_by_location_day(
        make_daily_df(
            spark,
            [daily_row(date_at_offset(n), value) for n, value in pm10_by_day.items()],
        ),
        "avg_pm10",
        "pm10",
    )


def test_yearly_limit_is_breached_on_36th_exceedance_day(spark):
    rows = [
        daily_row(date_at_offset(n), 51.0, location=location)
        for n in range(35)
        for location in (1, 2)
    ]
    rows += [
        daily_row(date_at_offset(40), 50.0),
        daily_row(date_at_offset(41), 20.0),
        daily_row(date_at_offset(41), 90.0, lat=45.0),
        daily_row(date_at_offset(42), 55.0),
        daily_row(date_at_offset(43), NAN),
    ]
    expected = [
        (1, 2022, 38, 37, 55.0, date_at_offset(41), date_at_offset(41)),
        (2, 2022, 35, 35, 51.0, date_at_offset(0), None),
    ]
    assert_rows_equal(compute_yearly_exceedances(make_daily_df(spark, rows)), expected)


def test_smog_episode_spans_year_boundary_but_ends_at_missing_day(spark):
    pm10_by_day = {
        -2: 60.0,
        -1: 70.0,
        0: 110.0,
        1: NAN,
        2: 80.0,
        3: 50.0,
        4: 51.0,
        5: 53.0,
        7: 99.0,
    }
    episodes_df = find_smog_episodes(
        make_daily_df(
            spark,
            [daily_row(date_at_offset(n), value) for n, value in pm10_by_day.items()],
        )
    )
    assert_rows_equal(
        episodes_df,
        [
            (1, date_at_offset(-2), date_at_offset(0), 3, 80.0, 110.0),
            (1, date_at_offset(4), date_at_offset(5), 2, 52.0, 53.0),
        ],
    )


def test_index_band_includes_upper_bound_and_uses_worse_pollutant(spark):
    values = [
        (20.0, 10.0),
        (20.1, 1.0),
        (5.0, 20.0),
        (None, 75.1),
        (150.0, NAN),
        (None, NAN),
    ]
    bands_df = count_days_per_band(
        make_daily_df(
            spark,
            [daily_row(date_at_offset(n), *pair) for n, pair in enumerate(values)],
        )
    )
    expected = [
        (1, "good", 1, 0.2),
        (2, "fair", 2, 0.4),
        (5, "very poor", 1, 0.2),
        (6, "extremely poor", 1, 0.2),
    ]
    assert_rows_equal(bands_df.drop("location", "year"), expected)


def test_fill_gaps_interpolates_linearly_without_extrapolating(spark):
    filled_df = fill_gaps(
        make_pm10_series(spark, {0: 10.0, 1: NAN, 3: 40.0, 4: 5.0, 6: None}), "pm10"
    )
    expected = [
        (10.0, False, 0),
        (20.0, True, 2),
        (30.0, True, 2),
        (40.0, False, 0),
        (5.0, False, 0),
    ]
    assert_rows_equal(
        filled_df, [(1, date_at_offset(n), *row) for n, row in enumerate(expected)]
    )


def test_rolling_window_spans_61_calendar_days(spark):
    rolling_df = with_rolling_stats(
        make_pm10_series(spark, {0: 90.0, 60: 30.0, 61: 10.0}), "pm10"
    )
    expected = [
        (date_at_offset(0), 90.0, 1, 90.0, 90.0),
        (date_at_offset(60), 30.0, 2, 60.0, 90.0),
        (date_at_offset(61), 10.0, 2, 20.0, 30.0),
    ]
    assert_rows_equal(rolling_df.drop("location"), expected)


def test_year_over_year_does_not_fall_back_to_older_year(spark):
    values = [
        (2019, 10.0),
        (2021, 0.0),
        (2022, 6.0),
        (2022, 10.0),
        (2022, NAN),
        (2023, 6.0),
    ]
    changes_df = compare_year_over_year(
        make_daily_df(
            spark, [daily_row(date(year, 3, 1), pm2_5=value) for year, value in values]
        )
    )
    expected = [
        (2019, 1, 10.0, None, None, None),
        (2021, 1, 0.0, None, None, None),
        (2022, 2, 8.0, 0.0, 8.0, None),
        (2023, 1, 6.0, 8.0, -2.0, -25.0),
    ]
    assert_rows_equal(changes_df.drop("location", "month"), expected)


def test_lags_count_calendar_days_and_not_rows(spark):
    values_by_day = {
        0: (7.0, 1.0),
        1: (9.0, 4.0),
        2: (6.0, 2.0),
        3: (8.0, 3.0),
        9: (1.0, 9.0),
    }
    rows = [
        daily_row(date_at_offset(n), pm2_5=pm2_5, temperature=temperature)
        for n, (pm2_5, temperature) in values_by_day.items()
    ]
    result_df = correlate_with_lagged_weather(make_daily_df(spark, rows)).filter(
        "lag_days IN (1, 4, 6)"
    )
    expected = [
        ("avg_temperature", 1, 3, -1.0),
        ("avg_temperature", 4, 0, None),
        ("avg_temperature", 6, 1, None),
    ]
    assert_rows_equal(result_df.filter("metric = 'avg_temperature'"), expected)


def test_metric_cube_averages_rows_not_subgroup_means(spark):
    rows = [
        daily_row("2021-01-01", 10.0),
        daily_row("2021-01-02", 20.0),
        daily_row("2022-01-01", 60.0),
    ]
    rows += [daily_row("2022-02-01", NAN, location=2)]
    cube = {
        row[:3]: row[3:6]
        for row in build_metric_cube(make_daily_df(spark, rows)).collect()
    }
    assert cube[None, None, None] == (4, 2, 30.0) and cube[None, None, 1] == (
        3,
        1,
        30.0,
    )
    assert cube[None, 2022, None] == (2, 2, 60.0) and cube[2, 2022, 2] == (1, 1, None)
    assert len(cube) == 1 + 2 + 2 + 2 + 3 + 2 + 3 + 3


def test_selection_overview_applies_month_and_location_filters_independently(spark):
    rows = [
        daily_row(date_at_offset(0), 10.0),
        daily_row(date_at_offset(39), 20.0),
        daily_row(date_at_offset(40), 30.0),
        daily_row(date_at_offset(100), NAN, location=2),
    ]
    rows.append(daily_row(date_at_offset(1), 50.0, location=3))
    selections = [
        (1, 2022, 1, "avg_pm10", 60),
        (2, 2030, 1, "avg_pm10", 0),
        (3, 2022, 4, "avg_humidity", 5),
    ]
    overviews_df = build_selection_overviews(
        make_daily_df(spark, rows),
        make_df(spark, selections, **TABLE_TYPES["dashboard_selections"]),
        make_df(
            spark,
            [(1, 1), (1, 2), (2, 1), (3, 9)],
            **TABLE_TYPES["selection_locations"]
        ),
    )
    expected = [
        (1, 2, 2, 30.0, 4, date_at_offset(100), 2, 30.0),
        (2, 0, 0, None, 3, date_at_offset(40), 3, 20.0),
        (3, 1, 1, 70.0, 0, None, 0, None),
    ]
    assert_rows_equal(overviews_df, expected)
