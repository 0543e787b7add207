"""Order-insensitive result assertions and DuckDB helpers for running reference SQL."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def connect_duckdb(data_dir: str) -> "duckdb.DuckDBPyConnection":
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    # Parquet statistics exclude NaN, so DuckDB can wrongly infer that a column contains no NaN values.
    connection.execute("SET disabled_optimizers = 'statistics_propagation'")
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same schema and rows as the result of ``sql`` in DuckDB."""
    connection = connect_duckdb(data_dir)
    expected_schema = [
        (name, dtype)
        for name, dtype, *_ in connection.execute(f"DESCRIBE {sql}").fetchall()
    ]
    assert [
        (name, _DUCKDB_TYPES[dtype]) for name, dtype in df.dtypes
    ] == expected_schema
    assert_rows_equal(df, connection.execute(sql).fetchall())


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs have the same rows, ignoring order but counting duplicates.

    Floats are compared within ``tolerance``. Null and NaN are distinct.
    """
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}: {actual_rows[:5]} against {expected_rows[:5]}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        if row != expected_row:
            assert all(
                _values_match(a, b, tolerance)
                for a, b in zip(row, expected_row, strict=True)
            ), f"{row} is not {expected_row}"


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as text. Once ``df`` has been collected, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
