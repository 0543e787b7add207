"""Test each analysis against its reference SQL and on empty input tables."""

import pytest

from airshed.catalog import ANALYSES
from airshed.sql_text import load_reference_sql, sql_path
from tests.comparison import assert_matches_sql, get_physical_plan

ANALYSES_WITH_SQL = [
    name for name, analysis in ANALYSES.items() if sql_path(analysis).exists()
]
EMPTY_INPUT_ROW_COUNTS = {
    "lagged_weather_correlations": 24,
    "pm2_5_weather_regression": 1,
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("name", ANALYSES_WITH_SQL)
def test_matches_reference_sql_without_cross_joins_or_row_wise_udfs(
    spark, data_dir, name
):
    result_df = ANALYSES[name](spark, data_dir)
    assert_matches_sql(result_df, data_dir, load_reference_sql(ANALYSES[name]))
    plan = get_physical_plan(result_df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize("name", ANALYSES)
def test_handles_empty_input_tables(spark, empty_dir, name):
    assert len(
        ANALYSES[name](spark, empty_dir).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
