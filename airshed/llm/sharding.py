"""Contiguous shards of nearly equal byte size, assigned using global prefix sums. No Python runs on the executors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.errors import InvalidRequestError
from airshed.functions.numeric import as_column
from airshed.llm.columns import columns_except
from airshed.operators.joins import broadcast_if_small
from airshed.workspace import materialize

RECORD_HEADER_BYTES = 8

_OUTPUT_COLUMNS = ("size", "byte_offset", "shard", "slot")
_SORT_COLUMNS = ("key", "row.size", "tiebreak")


def record_size(text_column: str = "text") -> Column:
    """Return a document's size in a shard, in bytes: its UTF-8 length (0 if null) plus a length header."""
    return (
        F.coalesce(F.octet_length(text_column), F.lit(0)).cast("bigint")
        + RECORD_HEADER_BYTES
    )


def assign_shards(
    df: DataFrame, n_shards: int, size: Column, order_by: Sequence[Column | str]
) -> DataFrame:
    """Assign rows, in ascending ``order_by`` order, to ``n_shards`` contiguous shards of nearly equal size.

    Adds ``size``, ``byte_offset`` (total bytes before the row), ``shard`` and ``slot`` (consecutive from 0 per shard),
    overwriting columns with the same names. A row is assigned to the shard containing its middle byte, so no shard
    deviates from the target size by more than the largest row. Rows larger than the target can leave shards empty.
    Order by a hash to randomise the corpus order.

    Rows are range-partitioned, and each partition's prefix sums are offset by the totals of the preceding partitions,
    so no task has to process a whole shard or all rows of a skewed key. A null or negative size counts as 0, and null
    keys sort first. Rows that tie on ``order_by``, including duplicates, get consecutive slots in ascending size order.
    Empty input gives empty output.
    """
    if n_shards < 1:
        raise InvalidRequestError(f"there must be at least one shard, not {n_shards}")
    records = df.select(
        F.struct(
            *columns_except(df, _OUTPUT_COLUMNS),
            F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
        ).alias("row"),
        F.struct(
            *(as_column(key).alias(f"key_{i}") for i, key in enumerate(order_by))
        ).alias("key"),
    ).withColumn("tiebreak", F.xxhash64(F.col("row").cast("string")))
    # Range boundaries are sampled and can change on recomputation, so materialize before using the partition ids.
    records = records.repartitionByRange(*_SORT_COLUMNS).withColumn(
        "part", F.spark_partition_id()
    )
    records = materialize(records, "shard-order")

    running_window = (
        Window.partitionBy("part")
        .orderBy(*_SORT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sharded = (
        records.withColumn(
            "local_offset", F.sum("row.size").over(running_window) - F.col("row.size")
        )
        .withColumn("local_rank", F.row_number().over(running_window))
        .join(F.broadcast(_partition_offsets(records)), "part")
        .withColumn("byte_offset", F.col("bytes_before") + F.col("local_offset"))
        .withColumn("rank", F.col("rows_before") + F.col("local_rank"))
        .withColumn("shard", _shard_of_middle_byte(n_shards))
    )
    first_ranks = sharded.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    return sharded.join(broadcast_if_small(first_ranks, n_shards), "shard").select(
        "row.*",
        "byte_offset",
        "shard",
        (F.col("rank") - F.col("first_rank")).alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output as Parquet to new ``shard=N`` directories. File name order follows slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _partition_offsets(records: DataFrame) -> DataFrame:
    """Return each partition's byte and row offsets and the total byte count, in at most one row per shuffle partition."""
    totals = records.groupBy("part").agg(
        F.sum("row.size").alias("bytes"), F.count("*").alias("rows")
    )
    running_window = Window.orderBy("part")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return totals.select(
        "part",
        (F.sum("bytes").over(running_window) - F.col("bytes")).alias("bytes_before"),
        (F.sum("rows").over(running_window) - F.col("rows")).alias("rows_before"),
        F.sum("bytes").over(full_window).alias("all_bytes"),
    )


def _shard_of_middle_byte(n_shards: int) -> Column:
    # Use decimals: offset * n_shards can overflow 64 bits, and a double would lose precision at shard boundaries.
    twice_midpoint = (2 * F.col("byte_offset") + F.col("row.size")).cast(
        "decimal(20,0)"
    )
    shard = F.call_function(
        "div", twice_midpoint * n_shards, 2 * F.greatest("all_bytes", F.lit(1))
    )
    return F.least(shard, F.lit(n_shards - 1)).cast("int")
