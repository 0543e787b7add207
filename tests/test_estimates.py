"""Test approximate aggregates and samples against exact results."""

from collections import Counter

import pandas as pd
import pytest

from airshed.plans.dashboard.maps import map_point_sample
from airshed.plans.dashboard.summaries import approx_summary_quartiles
from airshed.plans.readings.estimates import (
    approx_network_coverage,
    approx_reading_percentiles,
)
from airshed.schemas import METRICS
from airshed.sources.tables import read_archive


def load_complete_pollution_readings(data_dir: str) -> pd.DataFrame:
    readings_pdf = pd.read_parquet(f"{data_dir}/pollution_readings.parquet")
    return readings_pdf.dropna(
        subset=["timestamp", "location", "lat", "lon", "p1", "p2"]
    )


def assert_within_rank_error(
    values: pd.Series, estimates: dict[float, float], relative_error: float = 0.002
) -> None:
    for probability, estimate in estimates.items():
        assert (values < estimate).sum() <= (probability + relative_error) * len(
            values
        ) + 1
        assert (values <= estimate).sum() >= (probability - relative_error) * len(
            values
        ) - 1
    estimates_with_bounds = [values.min(), *estimates.values(), values.max()]
    assert estimates_with_bounds == sorted(estimates_with_bounds)


def test_approx_quartiles_by_month_year_and_overall(spark, data_dir):
    values_pdf = (
        pd.read_parquet(f"{data_dir}/daily_archive.parquet")
        .melt("date", METRICS, "metric")
        .dropna()
    )
    date_labels = values_pdf.date.astype(str)
    periods_pdf = pd.concat(
        values_pdf.assign(period=period)
        for period in (date_labels.str[:7], date_labels.str[:4], "all")
    )
    groups = dict(list(periods_pdf.groupby(["period", "metric"]).value))
    actual = approx_summary_quartiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(groups)
    for row in actual:
        group = groups[row[:2]]
        assert (row.n_values, row.min_value, row.max_value) == (
            len(group),
            group.min(),
            group.max(),
        )
        assert_within_rank_error(group, {0.25: row.q25, 0.5: row.q50, 0.75: row.q75})


def test_approx_exposure_percentiles(spark, data_dir):
    groups = dict(
        list(load_complete_pollution_readings(data_dir).groupby("location").p2)
    )
    actual = approx_reading_percentiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (location, len(group)) for location, group in groups.items()
    )
    for row in actual:
        assert_within_rank_error(
            groups[row.location], {0.5: row.p50, 0.9: row.p90, 0.98: row.p98}
        )


def test_approx_network_coverage(spark, data_dir):
    readings_pdf = load_complete_pollution_readings(data_dir)
    hour_labels = readings_pdf.timestamp.dt.strftime("%Y-%m-%d %H")
    periods_pdf = pd.concat(
        readings_pdf.assign(period=period, hour=hour_labels)
        for period in (hour_labels.str[:10], hour_labels.str[:7], "all")
    )
    groups = dict(list(periods_pdf.groupby("period")))
    actual = approx_network_coverage(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (period, len(group)) for period, group in groups.items()
    )
    for row in actual:
        group = groups[row.period]
        exact_counts = group.location.nunique(), len(
            group[["location", "hour"]].drop_duplicates()
        )
        assert row[2:] == pytest.approx(exact_counts, rel=0.03, abs=1)


def test_map_sample_is_representative_subset_of_each_month(spark, data_dir):
    sample_df = map_point_sample(spark, data_dir)
    columns = sample_df.columns[:-1]
    all_points = (
        read_archive(spark, data_dir)
        .dropna(subset="avg_pm2_5")
        .select(*columns)
        .collect()
    )
    sampled_points = sample_df.collect()

    def count_occurrences(rows) -> Counter:
        return Counter(
            tuple("NaN" if value != value else value for value in row[: len(columns)])
            for row in rows
        )

    assert count_occurrences(sampled_points) <= count_occurrences(all_points)
    sampled_points = pd.DataFrame(sampled_points, columns=sample_df.columns).groupby(
        ["year", "month"]
    )
    for period, month_points in pd.DataFrame(all_points, columns=columns).groupby(
        ["year", "month"]
    ):
        month_sample = sampled_points.get_group(period)
        assert len(month_sample) == min(100, len(month_points)) and set(
            month_sample.n_points
        ) == {len(month_points)}
        assert (
            abs(month_sample.avg_pm2_5.mean() - month_points.avg_pm2_5.mean())
            <= 0.4 * month_points.avg_pm2_5.std(ddof=0) + 1e-9
        )
