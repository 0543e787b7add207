"""Test models against NumPy, on held-out data, and on synthetic series with known ground truth."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from airshed.plans.models.clusters import (
    QUARTERS,
    cluster_profiles,
    seasonal_location_clusters,
)
from airshed.plans.models.drift import detect_drift, sensor_drift_detection
from airshed.plans.models.levels import adjust_for_coverage, coverage_adjusted_levels
from airshed.plans.models.next_day import (
    DEFAULT_SPLIT_DATE,
    exceedance_warning_model,
    forecast_next_day,
    next_day_pm2_5_forecast,
    predict_exceedances,
)
from airshed.plans.models.regression import (
    pm2_5_weather_regression,
    regress_on_weather,
    weather_adjusted_trends,
)
from airshed.schemas import METRICS, WEATHER_METRICS
from airshed.sources.tables import read_archive
from tests.brute_force import find_components
from tests.builders import NAN, make_daily_df, daily_row, make_df
from tests.comparison import assert_rows_equal

WEATHER_COLUMNS = list(WEATHER_METRICS)


def load_daily_archive(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/daily_archive.parquet")


def fit_ols_coefficients(predictors: pd.DataFrame, target: pd.Series) -> np.ndarray:
    return np.linalg.lstsq(
        (predictors - predictors.mean()).to_numpy(), target - target.mean(), rcond=None
    )[0]


def build_forecast_cases(data_dir: str, metric: str) -> pd.DataFrame:
    daily_means = (
        load_daily_archive(data_dir)
        .groupby(["location", "date"])[metric]
        .mean()
        .dropna()
        .reset_index()
    )
    lagged = daily_means.assign(date=daily_means.date + timedelta(days=1)).rename(
        columns={metric: "previous"}
    )
    return lagged.merge(daily_means.rename(columns={metric: "actual"}))


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)


def test_weather_regression_matches_numpy(spark, data_dir):
    pdf = load_daily_archive(data_dir).dropna(subset=["avg_pm2_5", *WEATHER_COLUMNS])
    slopes = fit_ols_coefficients(pdf[WEATHER_COLUMNS], pdf.avg_pm2_5)
    residuals = pdf.avg_pm2_5 - pdf[WEATHER_COLUMNS] @ slopes
    expected_fit = (
        residuals.mean(),
        *slopes,
        residuals.std(ddof=0),
        1 - residuals.var() / pdf.avg_pm2_5.var(),
    )
    assert_rows_equal(
        pm2_5_weather_regression(spark, data_dir), [(len(pdf), *expected_fit)]
    )


def test_regression_on_constant_pm2_5_returns_fit_with_null_r2(spark):
    rows = [
        daily_row("2021-01-01", 1.0, 0.3, float(n), float(n * n), float(n**3))
        for n in range(9)
    ]
    assert_rows_equal(
        regress_on_weather(make_daily_df(spark, rows)),
        [(9, 0.3, 0.0, 0.0, 0.0, 0.0, None)],
    )


def test_trends_match_numpy(spark, data_dir):
    expected = []
    for location, pdf in (
        load_daily_archive(data_dir)
        .dropna(subset=["avg_pm2_5", *WEATHER_COLUMNS])
        .groupby("location")
    ):
        pdf = pdf.assign(years=[day.toordinal() / 365.25 for day in pdf.date])
        varying_cols = [
            metric for metric in WEATHER_COLUMNS if pdf[metric].nunique() > 1
        ]
        trends = [
            fit_ols_coefficients(pdf[["years", *covariates]], pdf.avg_pm2_5)[0]
            for covariates in ([], varying_cols)
        ]
        if len(pdf) >= 30:
            expected.append(
                (
                    int(location),
                    len(pdf),
                    *(trends if pdf.date.nunique() > 1 else [None, None]),
                )
            )
    assert_rows_equal(
        weather_adjusted_trends(spark, data_dir), expected, tolerance=1e-7
    )


def test_adjusted_levels_match_full_least_squares_fit(spark, data_dir):
    monthly = (
        load_daily_archive(data_dir)
        .groupby(["location", "year", "month"])
        .avg_pm2_5.mean()
        .dropna()
        .reset_index()
    )
    monthly["period"] = monthly.year.astype(str) + "-" + monthly.month.astype(str)
    design = pd.concat(
        [pd.get_dummies(monthly.location), pd.get_dummies(monthly.period)], axis=1
    ).astype(float)
    effects = dict(
        zip(
            design.columns,
            np.linalg.lstsq(design, monthly.avg_pm2_5, rcond=None)[0],
            strict=True,
        )
    )
    expected = []
    for component in find_components(
        zip(monthly.location, monthly.period, strict=True)
    ):
        subset = monthly[monthly.location.isin(component)]
        offset = subset.period.map(effects).mean()
        expected += [
            (int(k), len(g), g.avg_pm2_5.mean(), effects[k] + offset)
            for k, g in subset.groupby("location")
        ]
    assert_rows_equal(
        coverage_adjusted_levels(spark, data_dir), expected, tolerance=1e-8
    )


def test_coverage_adjustment_removes_seasonal_bias_of_winter_only_location(spark):
    rows = [
        daily_row("2021-01-01", pm2_5=30.0),
        daily_row("2021-07-01", pm2_5=10.0),
        daily_row("2021-01-01", pm2_5=30.0, location=2),
    ]
    levels = dict(
        adjust_for_coverage(make_daily_df(spark, rows))
        .select("location", "adjusted_level")
        .collect()
    )
    assert levels[1] == pytest.approx(levels[2])


def test_clusters_converge_and_explain_most_variance(spark, data_dir):
    archive = load_daily_archive(data_dir)
    profiles = archive.pivot_table(
        "avg_pm2_5", "location", (archive.month - 1) // 3
    ).dropna()
    result = (
        to_pandas(seasonal_location_clusters(spark, data_dir))
        .set_index("location")
        .sort_index()
    )
    points = result[list(QUARTERS)]
    assert list(result.index) == list(profiles.index) and np.allclose(points, profiles)

    centroids = points.groupby(result.cluster).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.allclose(result.distance, distances.min(axis=1))
    assert (result.distance**2).sum() <= 0.5 * points.var(ddof=0).sum() * len(points)


@pytest.mark.parametrize(
    "levels", [[3.0], [3.0, 3.0], [1.0, 1.0, 9.0], [1.0] * 300 + [1.001, 1.002, 500.0]]
)
def test_few_distinct_profiles_each_get_their_own_cluster(spark, levels):
    profiles_df = make_df(
        spark, [(level,) * 4 for level in levels], **dict.fromkeys(QUARTERS, "double")
    )
    result = cluster_profiles(profiles_df).collect()
    assert {row.cluster for row in result} == set(range(len(set(levels))))
    assert max(row.distance for row in result) < 1e-9


def test_forecasts_cover_all_held_out_cases_and_beat_persistence_baseline(
    spark, data_dir
):
    cases = build_forecast_cases(data_dir, "avg_pm2_5")
    result = to_pandas(next_day_pm2_5_forecast(spark, data_dir))
    held_out = cases[cases.date >= DEFAULT_SPLIT_DATE]
    assert_rows_equal(
        result.drop(columns="forecast").itertuples(index=False),
        held_out.itertuples(index=False),
    )
    assert np.linalg.norm(result.forecast - result.actual) <= 0.92 * np.linalg.norm(
        result.previous - result.actual
    )


def test_forecast_does_not_leak_same_day_or_future_data(spark, sample_dir):
    daily_df = read_archive(spark, sample_dir)
    cutoff = date(2023, 5, 1)
    perturbed_df = daily_df.withColumns(
        {m: F.col(m) * F.when(F.col("date") >= cutoff, 3).otherwise(1) for m in METRICS}
    )
    before, after = (
        forecast_next_day(df).where(F.col("date") <= cutoff).drop("actual")
        for df in (daily_df, perturbed_df)
    )
    assert_rows_equal(after, before.collect(), tolerance=1e-7)


def test_exceedance_model_meets_held_out_auc_and_brier_score_thresholds(
    spark, sample_dir
):
    cases = build_forecast_cases(sample_dir, "avg_pm10")
    result = to_pandas(exceedance_warning_model(spark, sample_dir))
    assert (
        len(result) == (cases.date >= DEFAULT_SPLIT_DATE).sum()
        and result.probability.between(0, 1).all()
    )
    pos_scores = result.probability[result.exceeded].to_numpy()
    neg_scores = result.probability[~result.exceeded].to_numpy()
    assert (pos_scores[:, None] > neg_scores).mean() >= 0.9
    base_rate = (cases.actual[cases.date < DEFAULT_SPLIT_DATE] > 50).mean()
    assert ((result.probability - result.exceeded) ** 2).mean() < 0.8 * (
        (base_rate - result.exceeded) ** 2
    ).mean()


def test_exceedance_model_covers_all_held_out_cases_in_messy_archive(spark, messy_dir):
    cases = build_forecast_cases(messy_dir, "avg_pm10")
    result = exceedance_warning_model(spark, messy_dir).collect()
    expected = [
        (case.location, case.date, case.actual > 50) for case in cases.itertuples()
    ]
    assert_rows_equal(
        [row[:3] for row in result],
        [case for case in expected if case[1] >= DEFAULT_SPLIT_DATE],
    )
    assert all(0 <= row.probability <= 1 for row in result)


def test_next_day_models_fit_on_twenty_training_cases(spark):
    # Alternate low and high pollution so the previous day's value is the worst possible forecast.
    rows = [
        daily_row(
            DEFAULT_SPLIT_DATE + timedelta(days=n), *[(10.0, 10.0), (90.0, 90.0)][n % 2]
        )
        for n in range(-21, 4)
    ]
    daily_df = make_daily_df(spark, rows)
    assert all(
        row.forecast == pytest.approx(row.actual, rel=0.1)
        for row in forecast_next_day(daily_df).collect()
    )
    assert all(
        abs(row.probability - row.exceeded) < 0.1
        for row in predict_exceedances(daily_df).collect()
    )


def test_next_day_models_use_and_log_persistence_fallback_without_training_data(
    spark, caplog
):
    rows = [
        daily_row("2023-03-01", 50.0, 8.0, NAN, None),
        daily_row("2023-03-02", 70.0, 9.0),
        daily_row("2023-03-04"),
    ]
    daily_df = make_daily_df(spark, rows)
    assert_rows_equal(
        forecast_next_day(daily_df), [(1, date(2023, 3, 2), 8.0, 9.0, 8.0)]
    )
    assert_rows_equal(predict_exceedances(daily_df), [(1, date(2023, 3, 2), True, 0.5)])
    assert caplog.text.count("no model fits 0 training cases") == 2


def test_drift_detection_estimates_onset_and_ignores_seasonality_and_gain(spark):
    rng = random.Random(8)
    start_date = date(2021, 1, 1)
    onset = 500
    rows = []
    for day_index in range(1_000):
        ambient_pm2_5 = rng.lognormvariate(3, 0.5)
        years_since_onset = max(0, day_index - onset) / 365.25
        factors = {
            1: 0.6**years_since_onset,
            2: 1.6**years_since_onset,
            3: 1 + 0.5 * math.cos(day_index / 58.13),
            4: 0.3,
        }
        for location in range(1, 10):
            value = (
                ambient_pm2_5 * factors.get(location, 1) * rng.lognormvariate(0, 0.2)
            )
            value = rng.choice([value] * 12 + [None, NAN, 0.0, -1.0])
            rows.append(
                daily_row(
                    start_date + timedelta(days=day_index),
                    pm2_5=value,
                    location=location,
                    lat=44 + location / 500,
                )
            )
    (result,) = (
        detect_drift(make_daily_df(spark, rows)).where("status != 'steady'").collect()
    )
    assert result.location == 1
    assert abs((result.drift_start - start_date).days - onset) <= 60
    assert (result.annual_loss, result.sensitivity_loss) == pytest.approx(
        (0.4, 0.5), abs=0.06
    )


def test_drift_detection_assigns_status_to_every_location_in_300_day_archive(spark):
    rng = random.Random(9)
    start_date = date(2021, 1, 1)
    rows = []
    for day_index in range(300):
        day, ambient_pm2_5 = start_date + timedelta(days=day_index), rng.lognormvariate(
            3, 0.5
        )
        factors = {
            1: 0.3 ** (max(0, day_index - 90) / 365.25),
            2: 1,
            3: 1,
            4: 2,
            5: 1,
        } | ({6: 1} if day_index < 20 else {})
        rows += [
            daily_row(
                day, pm2_5=ambient_pm2_5 * f * rng.lognormvariate(0, 0.15), location=n
            )
            for n, f in factors.items()
        ]
        rows += [
            daily_row(day, pm2_5=ambient_pm2_5, location=7, lat=50.0),
            daily_row(day, pm2_5=NAN, location=8),
        ]
    statuses = [
        "drifting",
        *["steady"] * 4,
        "too_few_weeks",
        "no_neighbours",
        "no_values",
    ]
    assert_rows_equal(
        detect_drift(make_daily_df(spark, rows)).select("location", "status"),
        enumerate(statuses, start=1),
    )


def test_drift_injected_into_sample_archive_is_the_only_new_detection(
    spark, sample_dir
):
    def get_drifting_locations(rows) -> set[int]:
        return {row.location for row in rows if row.status == "drifting"}

    baseline = sensor_drift_detection(spark, sample_dir).collect()
    assert sorted(row.location for row in baseline) == sorted(
        load_daily_archive(sample_dir).location.unique()
    )
    assert 1 <= len(get_drifting_locations(baseline)) <= 5

    still_reporting = [
        row
        for row in baseline
        if row.status == "steady" and row.last_date >= date(2023, 9, 1)
    ]
    _, target_location = max((row.n_weeks, row.location) for row in still_reporting)
    years = F.when(
        F.col("location") == target_location,
        F.greatest(F.datediff("date", F.lit("2022-05-01")), F.lit(0)) / 365.25,
    )
    drifted_df = read_archive(spark, sample_dir).withColumn(
        "avg_pm2_5", F.col("avg_pm2_5") * 0.5 ** years.otherwise(0)
    )
    assert get_drifting_locations(
        detect_drift(drifted_df).collect()
    ) == get_drifting_locations(baseline) | {target_location}
