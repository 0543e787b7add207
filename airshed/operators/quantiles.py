"""Exact quantiles per group, for groups of any size.

Spark's ``percentile`` holds a group's distinct values in the memory of one task. It is the fastest option for
typical groups, so it is used for those that pass a size check. Larger groups use a distributed sort.
Quantiles are interpolated linearly at the zero-based position p * (n - 1). Group keys must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.operators.joins import skew_join
from airshed.operators.ordering import with_running_total
from airshed.operators.skew import route_by_group_size
from airshed.workspace import materialize


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Compute ``aggregates`` and quantiles of ``value`` per group. ``quantiles`` maps column names to probabilities."""

    def aggregate_in_task(df: DataFrame) -> DataFrame:
        percentiles = F.percentile(value, list(quantiles.values()))
        quantile_cols = (
            percentiles[index].alias(name) for index, name in enumerate(quantiles)
        )
        return df.groupBy(*keys).agg(*aggregates, *quantile_cols)

    def aggregate_across_tasks(df: DataFrame) -> DataFrame:
        quantiles_df = quantiles_by_sorting(df, keys, value, quantiles)
        return df.groupBy(*keys).agg(*aggregates).join(quantiles_df, list(keys), "left")

    return route_by_group_size(rows, keys, aggregate_in_task, aggregate_across_tasks)


def quantiles_by_sorting(
    rows: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute quantiles from the rank range of each distinct value. Groups with only nulls are omitted."""
    histogram = (
        rows.filter(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count("*").alias("_copies"))
    )
    ranked = with_running_total(histogram, keys, [value], F.col("_copies"), "_end")
    sizes = ranked.groupBy(*keys).agg(F.sum("_copies").alias("_n"))

    def value_at(rank: Column) -> Column:
        return F.max(
            F.when(
                (F.col("_end") - F.col("_copies") <= rank) & (rank < F.col("_end")),
                F.col(value),
            )
        )

    def quantile(probability: float) -> Column:
        position = (F.col("_n") - 1) * probability
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        fraction = F.max(position - F.floor(position))
        return F.when(lower == upper, lower).otherwise(
            (1 - fraction) * lower + fraction * upper
        )

    return (
        skew_join(ranked, sizes, keys)
        .groupBy(*keys)
        .agg(*(quantile(p).alias(n) for n, p in quantiles.items()))
    )


def with_median_in_task(
    rows: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add the group's median to each row using a window. Repeated calls with the same keys share one shuffle."""
    return rows.withColumn(name, F.median(value).over(Window.partitionBy(*keys)))


def with_median_across_tasks(
    rows: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add the group's median to each row without shuffling a whole group to one task."""
    medians = materialize(
        quantiles_by_sorting(rows, keys, value, {name: 0.5}), "medians"
    )
    return skew_join(rows, medians, keys, "left")
