"""Running totals and ranks over groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.workspace import materialize


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
    name: str,
) -> DataFrame:
    """Add column ``name``: the running total of ``weight`` within each group. A weight of 1 gives a rank.

    Rows are range-partitioned evenly. Each partition is summed independently and offset by the total of the
    preceding ones, so the only window over a whole group sees one row per partition. Range boundaries come
    from sampling, so the partitioned rows are materialized before being read twice.

    ``keys`` must not be null, and ``order_by`` must be unique within each group.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "slices")
    offsets = (
        partitioned_df.groupBy(*keys, "_slice")
        .agg(F.sum(weight).alias("_total"))
        .select(
            *keys,
            "_slice",
            (
                _cumulative_sum(F.col("_total"), keys, ["_slice"]) - F.col("_total")
            ).alias(name)
        )
    )
    return (
        partitioned_df.join(offsets, [*keys, "_slice"])
        .withColumn(
            name, F.col(name) + _cumulative_sum(weight, [*keys, "_slice"], order_by)
        )
        .select(*df.columns, name)
    )


def _cumulative_sum(
    weight: Column, keys: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def top_n(df: DataFrame, ascending_cols: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows in ascending order with their ``rank``. Each task emits only its local top ``n``."""
    entry = F.struct(
        F.struct(*ascending_cols).alias("order"), F.struct(*df.columns).alias("row")
    )
    return (
        df.orderBy(*ascending_cols)
        .limit(n)
        .agg(F.sort_array(F.collect_list(entry)).alias("leaders"))
        .select(F.posexplode("leaders.row").alias("index", "row"))
        .select((F.col("index") + 1).alias("rank"), "row.*")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with their ``rank``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit in every task
    before the shuffle, so a large group is never shuffled to one task in full.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)
