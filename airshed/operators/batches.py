"""Apply vectorized functions to a DataFrame in Arrow batches of about one megabyte.

A *kernel* takes one Arrow array per input column and returns a dictionary of Arrow arrays, numpy arrays or lists.
Batches are sized in bytes and never split a row, so task memory scales with the largest row, not the partition.
"""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import airshed
from airshed.sources import storage
from airshed.workspace import create_scratch_dir

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**20

Kernel = Callable[..., Mapping[str, object]]

_contexts_with_package = WeakSet()


def map_batches(
    df: DataFrame, kernel: Kernel, inputs: Sequence[Column | str], schema: str
) -> DataFrame:
    """Apply ``kernel`` to each batch. It may return any number of rows, such as partial counts."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            to_record_batch(kernel(*batch.columns), arrow_schema) for batch in batches
        )

    return (
        df.select(*inputs)
        .toDF(*(f"input_{i}" for i in range(len(inputs))))
        .mapInArrow(apply_kernel, schema)
    )


def to_record_batch(columns: Mapping[str, object], schema: pa.Schema) -> pa.RecordBatch:
    """Convert a kernel's output to a record batch, casting each column to its type in ``schema``."""

    def to_arrow_array(values, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )


def prepare_workers(spark: SparkSession) -> None:
    """Set the Arrow batch size limit if unset, and ship this package to the executors once per SparkContext."""
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(airshed.__file__).parent
    buffer = io.BytesIO()
    # A package imported from an archive was shipped with --py-files, so the executors already have it.
    if package_dir.is_dir():
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.write(module, module.relative_to(package_dir.parent))
        uri = storage.child(create_scratch_dir(spark, "code"), "airshed-modules.zip")
        storage.write_bytes(spark, uri, buffer.getvalue())
        spark.sparkContext.addPyFile(uri)
    _contexts_with_package.add(spark.sparkContext)
