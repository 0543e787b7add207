"""A table of historical readings, for incremental jobs whose state is too large for a state store."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.dates import year_month_columns, to_seconds
from airshed.operators.joins import skew_join, broadcast_if_small
from airshed.schemas import PERIOD_KEY, PERIOD_TYPES
from airshed.sources import storage
from airshed.sources.partitioned import PartitionedTable

DEFAULT_BUCKETS = 8
BATCHES_PER_GENERATION = 24

_MANIFEST_FILE = "_generations.json"


class ReadingLog:
    """A log of readings with lookup by ``key`` and time. Batch IDs start at 0, and the last batch may be replayed.

    Recent batches are stored in a ring buffer, one per slot. When full, the buffer is compacted into one generation of
    ``year=/month=/bucket=`` partitions and its slots are reused, so each reading is written twice in total. Lookups in
    the compacted history list only the requested months and buckets, and skip other dates by row group.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        types: dict[str, str],
        key: str,
        n_buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        self._spark = spark
        self._path = path
        self._key = key
        self._n_buckets = n_buckets
        self._types = types | {
            "date": "date",
            **PERIOD_TYPES,
            "bucket": "int",
            "batch": "bigint",
        }
        self._compacted = PartitionedTable(
            spark,
            storage.child(path, "compacted"),
            self._types | {"generation": "bigint"},
            partition_by=(*PERIOD_KEY, "bucket", "generation"),
            sort_by=("date", key),
        )

    def write(self, readings: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch and read it back, including the ``date`` and ``batch`` columns."""
        self._compact_before(batch_id)
        slot = self._slot(batch_id % BATCHES_PER_GENERATION)
        slot.overwrite(
            readings.withColumns(
                self._place() | {"batch": F.lit(batch_id).cast("bigint")}
            )
        )
        return slot.read()

    def earlier(
        self, lookup_df: DataFrame, batch_id: int, span_seconds: int
    ) -> DataFrame:
        """Return readings from batches before ``batch_id`` that match a ``lookup_df`` row on key and time span.

        The span must divide a day evenly. No shuffle is needed unless there are too many lookup keys to broadcast.
        """
        self._compact_before(batch_id)
        span = F.floor(to_seconds("timestamp") / span_seconds).alias("span")
        lookup_df = (
            lookup_df.withColumns(self._place())
            .select(self._key, span, *self._place())
            .distinct()
        )
        key_counts = lookup_df.groupBy(*self._place()).count().collect()
        months = sorted({(row.year, row.month) for row in key_counts})
        scans = [
            self._compacted.read(
                sorted({(row.year, row.month, row.bucket) for row in key_counts})
            ).drop("generation"),
            *(
                self._slot(number).read(months)
                for number in range(batch_id % BATCHES_PER_GENERATION)
            ),
        ]
        history_df = reduce(DataFrame.union, scans).filter(
            F.col("date").isin(sorted({row.date for row in key_counts}))
        )
        lookup_df = broadcast_if_small(
            lookup_df.select(self._key, "span"), sum(row["count"] for row in key_counts)
        )
        return skew_join(
            history_df.select("*", span), lookup_df, [self._key, "span"], "left_semi"
        ).select(*self._types)

    def _place(self) -> dict[str, Column]:
        bucket = F.pmod(F.hash(self._key), F.lit(self._n_buckets))
        return {
            "date": F.to_date("timestamp"),
            **year_month_columns("timestamp"),
            "bucket": bucket,
        }

    def _slot(self, number: int) -> PartitionedTable:
        path = storage.child(self._path, "recent", f"slot={number}")
        return PartitionedTable(
            self._spark, path, self._types, sort_by=("date", self._key)
        )

    def _compact_before(self, batch_id: int) -> None:
        """Compact a full buffer. A generation is recorded before slot reuse, so it is never built from reused slots."""
        n_generations = batch_id // BATCHES_PER_GENERATION
        manifest_path = storage.child(self._path, _MANIFEST_FILE)
        if n_generations > (storage.read_json(self._spark, manifest_path) or 0):
            buffered_df = reduce(
                DataFrame.union,
                (self._slot(number).read() for number in range(BATCHES_PER_GENERATION)),
            )
            buffered_df = buffered_df.withColumn(
                "generation", F.lit(n_generations - 1)
            ).hint("rebalance", *PERIOD_KEY, "bucket")
            self._compacted.overwrite_partitions_of(buffered_df)
            storage.write_record(self._spark, manifest_path, n_generations)
