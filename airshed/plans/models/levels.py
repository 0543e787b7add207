"""Coverage-adjusted PM2.5 levels for comparing locations that reported in different months.

The mean of a location that only reported in winter is biased upwards. The fixed-effects model
``monthly mean = location level + month effect`` removes this bias. Given the effects, a level is the location's mean
minus the mean effect of its months, so the levels can be eliminated from the normal equations. Spark aggregates the
reduced system, which has one equation per calendar month regardless of the number of locations and is solved exactly.
"""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators.metric_means import average_by_group
from airshed.schemas import PERIOD_KEY
from airshed.sources.tables import read_archive
from airshed.workspace import materialize

_EIGENVALUE_TOLERANCE = 1e-13


def adjust_for_coverage(daily: DataFrame) -> DataFrame:
    """Return each location's unadjusted mean of monthly PM2.5 and its least-squares level net of month effects."""
    coverage = (
        average_by_group(daily, ["location", *PERIOD_KEY], "avg_pm2_5", "value")
        .withColumn("period", F.col("year") * 12 + F.col("month"))
        .groupBy("location")
        .agg(
            F.count("*").alias("n_periods"),
            F.avg("value").alias("plain_mean"),
            F.collect_list(F.struct("period", "value")).alias("cells"),
        )
    )
    coverage = materialize(coverage, "coverage")
    periods = sorted(
        row[0]
        for row in coverage.select(F.explode("cells.period")).distinct().collect()
    )
    effects = _estimate_month_effects(coverage, periods) if periods else []

    effect_by_period = F.map_from_arrays(
        F.lit(periods).cast("array<int>"), F.lit(effects).cast("array<double>")
    )
    total_effect = F.aggregate(
        "cells.period", F.lit(0.0), lambda acc, period: acc + effect_by_period[period]
    )
    level = F.col("plain_mean") - total_effect / F.col("n_periods")
    return coverage.select(
        "location", "n_periods", "plain_mean", level.alias("adjusted_level")
    )


def _estimate_month_effects(coverage: DataFrame, periods: list[int]) -> list[float]:
    period_weights = F.transform(
        F.lit(periods),
        lambda period: F.array_contains("cells.period", period).cast("double")
        / F.col("n_periods"),
    )
    equations = (
        coverage.withColumn("shares", array_to_vector(period_weights))
        .select("plain_mean", "shares", F.inline("cells"))
        .groupBy("period")
        .agg(
            F.count("*").alias("n_cells"),
            F.sum(F.col("value") - F.col("plain_mean")).alias("excess"),
            Summarizer.sum(F.col("shares")).alias("overlap"),
        )
    )
    rows = sorted(equations.collect(), key=lambda row: row.period)
    overlap = np.array([row.overlap.toArray() for row in rows])
    return _solve_centred_effects(
        overlap,
        np.array([row.excess for row in rows]),
        np.array([row.n_cells for row in rows]),
    ).tolist()


def _solve_centred_effects(
    overlap: np.ndarray, excess: np.ndarray, n_cells: np.ndarray
) -> np.ndarray:
    """Solve for month effects that average to 0 over the location-months of each connected component.

    Months are connected when they share a location, and each component's effects are only identified up to a
    constant. After scaling each month by the square root of its location count, the minimum-norm solution is centred.
    """
    scale = np.sqrt(n_cells)
    overlap = (overlap + overlap.T) / 2
    laplacian = (np.diag(overlap.sum(axis=1)) - overlap) / np.outer(scale, scale)
    eigenvalues, eigenvectors = np.linalg.eigh(laplacian)
    is_nonzero = eigenvalues > _EIGENVALUE_TOLERANCE
    basis = eigenvectors[:, is_nonzero]
    return basis @ (basis.T @ (excess / scale) / eigenvalues[is_nonzero]) / scale


def coverage_adjusted_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate PM2.5 levels that are comparable across locations that reported in different months."""
    return adjust_for_coverage(read_archive(spark, data_dir))
