"""Ordinary least squares per group, using covariances that are partially aggregated before the shuffle.

No task has to hold a whole group: one aggregation produces its covariance matrix, and the normal equations
are solved on that single row by Gauss-Jordan elimination in column expressions.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.numeric import has_multiple_values

# A predictor is treated as collinear if the others leave less than this fraction of its variance unexplained.
_RANK_TOLERANCE = 1e-11


def fit_least_squares(
    df: DataFrame,
    target: str,
    predictors: Sequence[str],
    keys: Sequence[str] = (),
    optional: Collection[str] = (),
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Regress ``target`` on ``predictors`` with an intercept. These columns must not contain null or NaN.

    Returns the keys, any additional ``aggregates``, ``n_rows``, ``intercept``, ``coef_<predictor>``, ``rmse`` and
    ``r2``. A predictor in ``optional`` that is constant in a group is excluded and gets a coefficient of 0. If the
    solution is still not unique, the intercept, coefficients and fit metrics are null.
    """
    variables = [*predictors, target]
    target_idx = len(predictors)
    fits = df.groupBy(*keys).agg(
        *aggregates, F.count("*").alias("n_rows"), *_moment_aggregates(variables)
    )
    base_cols = [name for name in fits.columns if not name.startswith("_")]

    fits = fits.withColumn("_unique", F.col("n_rows") > 0)
    for pivot, predictor in enumerate(predictors):
        fits = _eliminate_column(
            fits, pivot, len(variables), may_be_constant=predictor in optional
        )

    coefficients = {
        f"coef_{name}": _matrix_entry(index, target_idx)
        for index, name in enumerate(predictors)
    }
    fitted_mean = sum(
        _matrix_entry(index, target_idx) * F.col(f"_mean_{index}")
        for index in range(target_idx)
    )
    residual_variance = F.greatest(_matrix_entry(target_idx, target_idx), F.lit(0.0))
    fit_stats = {
        "intercept": F.col(f"_mean_{target_idx}") - fitted_mean,
        **coefficients,
        "rmse": F.sqrt(residual_variance),
        "r2": 1 - F.try_divide(residual_variance, f"_variance_{target_idx}"),
    }
    return fits.select(
        *base_cols,
        *(
            F.when(F.col("_unique"), value).alias(name)
            for name, value in fit_stats.items()
        ),
    )


def _matrix_entry(row: int, column: int) -> Column:
    return F.col(f"_entry_{row}_{column}")


def _moment_aggregates(variables: Sequence[str]) -> list[Column]:
    """Build aggregate expressions for the means, variances (null for a constant) and covariance matrix."""
    moments = []
    for row, name in enumerate(variables):
        moments.append(F.avg(name).alias(f"_mean_{row}"))
        moments.append(
            F.when(has_multiple_values(name), F.covar_pop(name, name)).alias(
                f"_variance_{row}"
            )
        )
        for column, other in enumerate(variables):
            moments.append(
                F.covar_pop(*sorted((name, other))).alias(f"_entry_{row}_{column}")
            )
    return moments


def _eliminate_column(
    fits: DataFrame, pivot: int, size: int, may_be_constant: bool
) -> DataFrame:
    """Eliminate the pivot column from all other rows. Only the columns to its right need updating."""
    variance = F.col(f"_variance_{pivot}")
    diagonal = _matrix_entry(pivot, pivot)
    is_valid_pivot = F.coalesce(diagonal > _RANK_TOLERANCE * variance, F.lit(False))
    is_allowed_constant = variance.isNull() & F.lit(may_be_constant)
    updates = {"_unique": F.col("_unique") & (is_valid_pivot | is_allowed_constant)}
    for column in range(pivot + 1, size):
        scaled = F.when(
            is_valid_pivot, F.try_divide(_matrix_entry(pivot, column), diagonal)
        ).otherwise(0.0)
        for row in range(size):
            value = (
                scaled
                if row == pivot
                else _matrix_entry(row, column) - _matrix_entry(row, pivot) * scaled
            )
            updates[f"_entry_{row}_{column}"] = value
    return fits.withColumns(updates)
