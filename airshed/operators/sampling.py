"""Deterministic uniform sampling with a fixed sample size per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.numeric import hashed_uniform
from airshed.operators.ordering import top_n_per_group


def sample_per_group(
    df: DataFrame, keys: Sequence[str], sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample ``sample_size`` rows from each group without replacement. Duplicates count as separate rows.

    Each row gets an exponentially distributed score from a hash of its content, and the lowest scores are selected,
    so the sample is independent of row order, partitioning and task retries. At most ``sample_size`` of n duplicate
    rows can be selected, so their lowest scores are generated directly as order statistics: the i-th exceeds the
    previous one by an exponential variate divided by n - i + 1.
    """
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    row_counts = row_counts.withColumn("_content", F.xxhash64(F.lit(seed), *df.columns))

    def append_next_score(scores: Column, rank: Column) -> Column:
        increment = -F.log(hashed_uniform("_content", rank)) / (
            F.col("_copies") - rank + 1
        )
        return F.array_append(
            scores,
            F.coalesce(F.try_element_at(scores, F.lit(-1)), F.lit(0.0)) + increment,
        )

    ranks = F.sequence(F.lit(1), F.least("_copies", F.lit(sample_size)))
    scores = F.aggregate(ranks, F.array().cast("array<double>"), append_next_score)
    candidates = row_counts.select(*df.columns, F.explode(scores).alias("_ticket"))
    return top_n_per_group(
        candidates, keys, ["_ticket", *df.columns], sample_size
    ).select(*df.columns)
