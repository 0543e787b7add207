"""Numeric helpers for null handling, rounding and correlation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning Column inputs unchanged."""
    return F.col(value) if isinstance(value, str) else value


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so that aggregates ignore it."""
    return F.nanvl(value, F.lit(None).cast("double"))


def round_half_even(value: Column | str, decimals: int = 2) -> Column:
    """Round half to even by scaling, rounding to an integer and scaling back, matching numpy and pandas.

    Spark's ``round`` and ``bround`` use the decimal representation of a double and differ on ties such as 0.575.
    """
    scale = float(10**decimals)
    return F.rint(as_column(value) * scale) / scale


def clamp(
    value: Column, lower_bound: Column | float, upper_bound: Column | float
) -> Column:
    """Clamp a value to the given bounds. The value must not be null."""
    return F.least(F.greatest(value, F.lit(lower_bound)), F.lit(upper_bound))


def floor_to_multiple(value: Column | str, step: float) -> Column:
    """Round a value down to a multiple of ``step``, returning a double."""
    value = as_column(value)
    remainder = value % float(step)
    return value - remainder - F.when(remainder < 0, float(step)).otherwise(0.0)


def has_multiple_values(value: Column | str) -> Column:
    """Check whether a group has more than one distinct value.

    Variance is unreliable here: merging partial aggregates often gives a tiny positive result for constant input.
    """
    return F.coalesce(F.min(value) < F.max(value), F.lit(False))


def pearson(x: Column | str, y: Column | str) -> Column:
    """Compute a group's Pearson correlation over non-null pairs, returning null if either column is constant.

    Spark's ``corr`` raises a division error in that case under ANSI mode. Inputs must not contain NaN.
    """
    x, y = as_column(x), as_column(y)
    is_defined = has_multiple_values(F.when(y.isNotNull(), x)) & has_multiple_values(
        F.when(x.isNotNull(), y)
    )
    denominator = F.sqrt(F.regr_sxx(y, x)) * F.sqrt(F.regr_syy(y, x))
    r = F.when(is_defined, F.try_divide(F.regr_sxy(y, x), denominator))
    return r / F.greatest(F.abs(r), F.lit(1.0))


def arg_max(key: str, value: str) -> Column:
    """Return the key with the highest value in a group, ignoring null values. Ties go to the smallest key."""
    return _min_by(key, -F.col(value))


def arg_min(key: str, value: str) -> Column:
    """Return the key with the lowest value in a group, ignoring null values. Ties go to the smallest key."""
    return _min_by(key, F.col(value))


def _min_by(key: str, value: Column) -> Column:
    return F.min(
        F.when(
            value.isNotNull(), F.struct(value.alias("value"), F.col(key).alias("key"))
        )
    )["key"]


def hashed_uniform(*cols: Column | str) -> Column:
    """Hash ``cols`` to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / float(2**52)
