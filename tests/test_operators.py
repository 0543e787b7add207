"""Test operators against brute-force reference results on synthetic data."""

import random
from collections import Counter
from datetime import timedelta
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed.operators import skew
from airshed.operators.components import connected_components
from airshed.operators.least_squares import fit_least_squares
from airshed.operators.matching import compute_daily_means_with_counts
from airshed.operators.nearest_in_time import join_nearest_in_time
from airshed.operators.ordering import with_running_total
from airshed.operators.quantiles import exact_quantiles
from airshed.operators.sampling import sample_per_group
from airshed.operators.sequences import find_constant_runs, with_position_and_next_time
from airshed.session import default_settings
from tests.brute_force import group_by_label, find_components
from tests.builders import (
    NAN,
    to_datetime,
    daily_row,
    dust,
    make_df,
    make_readings_df,
    weather,
)
from tests.comparison import assert_rows_equal
from tests.task_metrics import task_metrics

START = to_datetime("2024-01-01")


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so small shuffles keep multiple partitions."""
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_daily_means_weight_each_reading_by_match_count(spark):
    readings_df = make_readings_df(
        spark,
        [
            dust(START, 100.0, 60.0),
            dust("2024-01-01T12:00", 40.0, 30.0),
            dust("2024-01-01T18:00:01"),
            dust(START, NAN),
        ],
        [
            weather(START, -4.0),
            weather(START, -2.0),
            weather("2024-01-01T12:00", 3.0),
            weather("2024-01-01T18:00"),
        ],
    )
    assert_rows_equal(
        compute_daily_means_with_counts(readings_df),
        [(*daily_row("2024-01-01", 80.0, 50.0, -1.0), 3)],
    )


def test_daily_means_avoid_join_explosion_on_duplicate_keys(spark):
    readings_df = make_readings_df(spark, [dust(START)], [weather(START)])
    duplicated_df = readings_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("location") * 1_000_000))
    )
    assert_rows_equal(
        compute_daily_means_with_counts(duplicated_df),
        [(*daily_row("2024-01-01"), 10**12)],
    )


def test_running_totals_accumulate_across_partitions(spark, many_slices):
    rows = [(int(number % 7 == 0), number, number % 5) for number in range(300)]
    df = make_df(spark, rows, key="int", number="int", weight="int")
    result = with_running_total(
        df, ["key"], [F.desc("number")], F.col("weight"), "total"
    )
    assert_rows_equal(
        result,
        [
            (k, n, w, sum(r[2] for r in rows if r[0] == k and r[1] >= n))
            for k, n, w in rows
        ],
    )


@pytest.mark.parametrize("max_rows", [0, 10, 10_000])
def test_quantiles_are_exact_regardless_of_skew_threshold(
    spark, many_slices, monkeypatch, max_rows
):
    monkeypatch.setattr(skew, "MAX_ROWS_IN_TASK", max_rows)
    rng = random.Random(1)
    groups = {
        1: [rng.gauss(0, 50) for _ in range(500)],
        2: [1.0, 2.0, 3.0, 9.0],
        3: [0.1] * 200 + [7.0] * 199,
        4: [5.5],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [(5, None)] * 12
    quantiles = {
        "lowest": 0.0,
        "quarter": 0.25,
        "half": 0.5,
        "most": 0.75,
        "highest": 1.0,
    }
    df = make_df(spark, rows, key="int", value="double")
    result = exact_quantiles(
        df, ["key"], "value", quantiles, [F.count("value").alias("n")]
    )
    expected = [
        (key, len(v), *np.quantile(v, list(quantiles.values())).tolist())
        for key, v in groups.items()
    ]
    assert_rows_equal(result, [*expected, (5, 0, *[None] * 5)])


@pytest.mark.parametrize("min_length", [1, 4])
def test_constant_runs_span_midnight_and_multiple_days(spark, min_length):
    rng, rows, value = random.Random(2), [], 0.0
    for key in (1, 2):
        for hour in sorted(rng.sample(range(900), 200)):
            value = float(rng.randrange(3)) if rng.random() < 0.25 else value
            rows.append((key, START + timedelta(hours=hour), value))
    expected = []
    for (key, value), run in groupby(rows, lambda row: (row[0], row[2])):
        times = [row[1] for row in run]
        if len(times) >= min_length:
            expected.append((key, times[0], times[-1], len(times), value))

    conflicting_rows = [(key, time, value + 1) for key, time, value in rows[::5]]
    df = make_df(
        spark,
        conflicting_rows + rows + rows[::3],
        key="int",
        timestamp="timestamp_ntz",
        value="double",
    )
    assert_rows_equal(find_constant_runs(df, "key", ["value"], min_length), expected)


def test_constant_runs_keep_rows_per_task_bounded(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SHUFFLE_TASK", 2000)
    timestamp_expr = (
        "timestamp_ntz'2024-01-01' + make_dt_interval(0, id % 20 * 8) AS timestamp"
    )
    df = spark.range(40_000).selectExpr(
        "id div 20 AS key", timestamp_expr, "id div 10 AS value"
    )
    with task_metrics(spark) as tasks:
        runs = find_constant_runs(df, "key", ["value"], 6).collect()
    assert [run.length for run in runs] == [10] * 4000
    assert max(task.rows_received for task in tasks) < 3000


def test_row_numbering_continues_across_days(spark):
    times = [START + timedelta(hours=hour) for hour in (0, 1, 23, 24, 100, 101)]
    df = make_df(
        spark,
        [(1, time) for time in times] + [(2, START)],
        key="int",
        time="timestamp_ntz",
    )
    expected = [
        (1, time, index + 1, [*times, None][index + 1])
        for index, time in enumerate(times)
    ]
    assert_rows_equal(
        with_position_and_next_time(df, "key", "time"), [*expected, (2, START, 1, None)]
    )


@pytest.mark.parametrize("max_rows", [0, 10_000])
def test_nearest_in_time_join_matches_across_midnight(spark, monkeypatch, max_rows):
    monkeypatch.setattr(skew, "MAX_ROWS_IN_TASK", max_rows)
    rng = random.Random(3)

    def sample_time_near_midnight():
        return START + timedelta(
            days=rng.randrange(12), seconds=50 * rng.randint(-12, 12)
        )

    left = [(rng.randrange(3), sample_time_near_midnight()) for _ in range(300)]
    right = [
        (rng.randrange(2), sample_time_near_midnight(), float(rng.randrange(9)))
        for _ in range(70)
    ]
    expected = []
    for key, time in left:
        candidates = [
            (abs((t - time).total_seconds()), t, value)
            for k, t, value in right
            if k == key
        ]
        expected.append(
            (
                key,
                time,
                *min((c for c in candidates if c[0] <= 300), default=(0, None, None))[
                    1:
                ],
            )
        )

    result = join_nearest_in_time(
        make_df(spark, left, key="int", timestamp="timestamp_ntz"),
        make_df(spark, right, key="int", timestamp="timestamp_ntz", value="double"),
        "key",
        ["value"],
        300,
    )
    assert_rows_equal(
        result.select("key", "timestamp", "nearest.timestamp", "nearest.value"),
        expected,
    )


def test_connected_components_handles_long_chain_star_and_isolated_edges(spark):
    chain = [(node, node + 1) for node in range(200)]
    star = [(1_000, leaf) for leaf in range(1_001, 1_200)]
    edges = [*chain, *star, (2_000, 2_001), (2_001, 2_000), (-5, 3_000)]
    result = connected_components(
        make_df(spark, [*edges, (4_000, 4_000)], a="bigint", b="bigint")
    ).collect()
    assert group_by_label(result) == find_components(edges)


def test_least_squares_matches_numpy_and_returns_null_when_rank_deficient(spark):
    rng = np.random.default_rng(4)
    a = rng.normal(98_000, 300, 60)
    b = rng.normal(0, 0.01, 60)
    y = 3 + 0.02 * a - 400 * b + rng.normal(0, 1, 60)
    cases = {
        "full": (a, b),
        "optional": (a * 0 + 0.1, b),
        "required": (a, b * 0 + 0.1),
        "twins": (a, 3 * a + 1),
    }
    rows = [
        (name, *values)
        for name, columns in cases.items()
        for values in zip(*columns, y, strict=True)
    ]
    df = make_df(
        spark,
        [*rows, ("single", 1.0, 2.0, 3.0)],
        case="string",
        a="double",
        b="double",
        y="double",
    )
    fits = {
        row[0]: row[2:]
        for row in fit_least_squares(
            df, "y", ["a", "b"], ["case"], optional=["a"]
        ).collect()
    }

    def fit_with_numpy(*columns):
        design = np.column_stack([np.ones(60), *columns])
        coefficients = np.linalg.lstsq(design, y, rcond=None)[0]
        residuals = y - design @ coefficients
        return [*coefficients, residuals.std(), 1 - residuals.var() / y.var()]

    assert fits["full"] == pytest.approx(fit_with_numpy(a, b), rel=1e-8)
    assert fits["optional"] == pytest.approx(
        fit_with_numpy(a * 0, b), rel=1e-8, abs=1e-9
    )
    assert fits["required"] == fits["twins"] == fits["single"] == (None,) * 5


def test_sampling_is_deterministic_regardless_of_partitioning(spark):
    df = make_df(
        spark,
        [(n % 2, n % 40) for n in range(200)] + [(2, None)] * 3,
        key="int",
        value="int",
    )
    sample = sample_per_group(df, ["key"], 10).collect()
    assert Counter(row.key for row in sample) == {0: 10, 1: 10, 2: 3}
    assert_rows_equal(sample_per_group(df.repartition(5), ["key"], 10), sample)


def test_duplicate_rows_are_sampled_individually(spark):
    """When sampling 4 of 10 rows, 6 of them identical, the number of identical rows sampled is hypergeometric."""
    df = spark.range(30_000).selectExpr(
        "id DIV 10 AS key", "greatest(id % 10, 5) AS value"
    )
    counts_df = (
        sample_per_group(df, ["key"], 4)
        .groupBy("key")
        .agg(F.count_if(F.col("value") == 5))
    )
    duplicate_counts = [row[1] for row in counts_df.collect()]
    assert (np.mean(duplicate_counts), np.var(duplicate_counts)) == pytest.approx(
        (2.4, 0.64), abs=0.06
    )
