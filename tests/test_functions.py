"""Test column expressions on edge cases where naive use of Spark built-ins gives the wrong result."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed.functions.csv_fields import parse_field, split_fields
from airshed.functions.dates import from_seconds, to_seconds
from airshed.functions.numeric import (
    floor_to_multiple,
    arg_max,
    arg_min,
    pearson,
    round_half_even,
)
from tests.builders import to_datetime, make_df


def evaluate_expression(spark, values, data_type, expression):
    return [
        row[0]
        for row in make_df(spark, [(value,) for value in values], x=data_type)
        .select(expression)
        .collect()
    ]


def test_round_half_even_matches_numpy(spark):
    ties = [number / 1000 for number in range(-995, 2000, 10)]
    assert evaluate_expression(spark, ties, "double", round_half_even("x")) == list(
        np.round(ties, 2)
    )


def test_floor_to_multiple_rounds_toward_negative_infinity(spark):
    values = [-0.5, -5.0, -1e-300, 0.0, 4.999, 100.0]
    assert evaluate_expression(spark, values, "double", floor_to_multiple("x", 5)) == [
        -5,
        -5,
        -5,
        0,
        0,
        100,
    ]


def test_correlation_with_a_constant_is_null_even_across_partitions(spark):
    df = spark.range(0, 1000, numPartitions=7).select(
        F.col("id").cast("double").alias("x"),
        F.when(F.col("id") >= 0, 0.1).alias("constant"),
    )
    assert df.agg(pearson("x", "constant"), pearson("x", -F.col("x"))).first() == (
        None,
        pytest.approx(-1),
    )


def test_correlation_checks_zero_variance_on_complete_pairs_only(spark):
    df = make_df(
        spark, [(1.0, 0.7), (2.0, 0.7), (3.0, 0.7), (None, 9.0)], x="double", y="double"
    )
    assert df.agg(pearson("x", "y")).first()[0] is None


def test_arg_max_and_arg_min_break_ties_by_smallest_key_and_skip_nulls(spark):
    df = make_df(
        spark,
        [(0, None), (4, 9.0), (2, 9.0), (7, 1.0), (5, 1.0)],
        key="int",
        value="double",
    )
    assert df.agg(arg_max("key", "value"), arg_min("key", "value")).first() == (2, 5)


def test_wall_clock_seconds_ignore_daylight_saving(spark):
    timestamps = [
        to_datetime("2024-03-10T01:30"),
        to_datetime("2024-03-10T02:30"),
        to_datetime("2024-03-10T03:30"),
        to_datetime("1969-12-31T23:59:59"),
    ]
    seconds = evaluate_expression(spark, timestamps, "timestamp_ntz", to_seconds("x"))
    assert list(np.diff(seconds[:3])) == [3600, 3600] and seconds[3] == -1
    assert (
        evaluate_expression(spark, seconds, "bigint", from_seconds("x")) == timestamps
    )


def test_quoted_commas_do_not_shift_later_fields(spark):
    lines = ['"1","a, b",2', ",,", '"",x,"' + "y," * 50_000 + '",3']
    assert evaluate_expression(spark, lines, "string", split_fields("x")) == [
        ["1", "", "2"],
        ["", "", ""],
        ["", "x", "", "3"],
    ]


# The malformed values are synthetic test data.
@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            "double",
            {"-0.50": -0.5, "007": 7.0},
            ["", "NaN", "1e3", " 1", "1.", ".5", "+1", "1d", "1\r", None],
        ),
        (
            "bigint",
            {"-9223372036854775808": -(2**63)},
            ["9223372036854775808", "1.0", "1L"],
        ),
        (
            "timestamp_ntz",
            {"2024-02-29T23:59:59": to_datetime("2024-02-29T23:59:59")},
            [
                "2023-02-29T00:00:00",
                "2024-01-01T24:00:00",
                "2024-01-01T00:00:60",
                "2024-01-01",
                "2024-01-01T00:00:00Z",
            ],
        ),
    ],
)
def test_parse_field_accepts_only_expected_format(spark, kind, readable, unreadable):
    actual = evaluate_expression(
        spark, [*readable, *unreadable], "string", parse_field(F.col("x"), kind)
    )
    assert actual == [*readable.values()] + [None] * len(unreadable)
