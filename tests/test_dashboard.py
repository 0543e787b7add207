"""Test the dashboard report for a single selection and the rules that generate its findings."""

from datetime import date

import pytest

from airshed.errors import InvalidRequestError
from airshed.jobs.report import write_report
from airshed.plans.dashboard.filters import Selection
from airshed.plans.dashboard.insights import build_findings, with_narrative
from airshed.plans.dashboard.summaries import seasonal_profile
from airshed.plans.dashboard.trends import build_trend, trend_series
from tests.builders import make_daily_df, daily_row, make_df
from tests.comparison import assert_rows_equal


@pytest.fixture(scope="module")
def daily(spark):
    rows = [
        daily_row("2021-10-01", location=1),
        daily_row("2021-02-01", location=9),
        daily_row("2021-02-01", location=4),
    ]
    rows += [
        daily_row(f"2022-01-0{n}", pm2_5=float(n), location=1 + n // 9)
        for n in (1, 2, 3, 9)
    ]
    return make_daily_df(spark, rows)


@pytest.mark.parametrize(
    "choice", [{"metric": "pm10"}, {"days": -1}, {"days": 366}, {"month": 13}]
)
def test_invalid_selections_are_rejected(choice):
    with pytest.raises(InvalidRequestError):
        Selection(**choice)


def test_unset_filters_default_to_first_available_option(daily):
    assert Selection().completed(daily) == Selection(2021, 2, (4,))
    assert Selection(year=2022).completed(daily) == Selection(2022, 1, (1,))
    assert Selection(locations=()).completed(daily) == Selection(2021, 2, ())
    assert Selection(2030, 1).completed(daily) == Selection(2030, 1, ())


def test_each_report_table_applies_only_relevant_filters(daily, tmp_path):
    tables = write_report(
        daily, str(tmp_path), Selection(2022, 1, (1,), "avg_pm2_5", days=1)
    )
    assert {path.name for path in tmp_path.iterdir()} == set(tables)
    filter_options = [
        [row[0] for row in tables[name].collect()]
        for name in ("years", "months", "locations")
    ]
    assert filter_options == [[2021, 2022], [1], [1, 2]]

    summary = dict(
        tables["summary"]
        .filter("metric = 'avg_pm2_5'")
        .select("statistic", "value")
        .collect()
    )
    assert [summary[name] for name in ("count", "25%", "50%", "75%")] == [
        4,
        1.75,
        2.5,
        4.5,
    ]
    assert [
        tables[name].count() for name in ("map_points", "seasonal", "top", "narrative")
    ] == [4, 6, 4, 1]

    window = date(2022, 1, 2), date(2022, 1, 3)
    expected = [
        (10.0, *window, False),
        (1.0, *window, False),
        (2.0, *window, True),
        (3.0, *window, True),
    ]
    assert (
        tables["trend"]
        .select("value", "window_start", "window_end", "in_window")
        .collect()
        == expected
    )


def test_trend_is_empty_without_locations_and_unbounded_with_zero_days(daily):
    assert build_trend(daily, Selection(locations=())).isEmpty()
    unbounded_df = build_trend(daily, Selection(locations=(4,), days=0))
    assert_rows_equal(
        unbounded_df.select("window_start", "window_end", "in_window"),
        [(None, None, True)],
    )


def test_chart_series_are_sorted(spark, messy_dir):
    points = [
        (row.selection_id, row.date) for row in trend_series(spark, messy_dir).collect()
    ]
    months = [row.month for row in seasonal_profile(spark, messy_dir).collect()]
    assert points == sorted(points) and months == sorted(months)


@pytest.mark.parametrize(
    ("correlations", "expected"),
    [((-0.2, None), {}), ((0.9, -0.21), {4: "dry"}), ((-0.21, 0.0), {3: "cold"})],
)
def test_weather_findings_require_correlation_below_threshold(
    spark, correlations, expected
):
    int_columns = ("highest_month", "lowest_month", "worst_location", "best_location")
    column_types = dict.fromkeys(int_columns, "int") | {
        "r_temperature": "double",
        "r_humidity": "double",
    }
    stats_df = make_df(spark, [(12, 7, 4001, 4002, *correlations)], **column_types)
    assert dict(build_findings(stats_df).select("position", "code").collect()) == {
        1: "months",
        2: "locations",
        **expected,
    }
    narrative = with_narrative(stats_df).first().narrative
    assert all(str(number) in narrative for number in (12, 7, 4001, 4002))
    assert {word for word in ("cold", "dry") if word in narrative} == set(
        expected.values()
    )
