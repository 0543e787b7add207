"""Helpers for adding the output of a batch kernel (see ``airshed.operators.batches``) to its input DataFrame."""

from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airshed.llm.columns import columns_except
from airshed.operators.batches import Kernel, prepare_workers, to_record_batch


def with_batch_columns(
    df: DataFrame, kernel: Kernel, input_cols: Sequence[Column | str], schema: str
) -> DataFrame:
    """Run ``kernel`` as an Arrow UDF and add the columns in ``schema``, replacing any with the same name.

    The kernel must return one value per row for each column. Only ``input_cols`` are sent to the Python workers.
    """
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        return to_record_batch(kernel(*columns), arrow_schema).to_struct_array()

    # Expand the struct with a generator so the optimizer does not re-evaluate the UDF in a downstream filter.
    output_cols = F.inline(
        F.array(F.arrow_udf(apply_kernel, spark_schema)(*input_cols))
    )
    return df.select(*columns_except(df, spark_schema.names), output_cols)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it does not start a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def to_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array | Mapping[str, object]
) -> pa.ListArray:
    """Split ``values`` at ``offsets`` into one list per row. A mapping of columns produces lists of structs."""
    if isinstance(values, Mapping):
        values = pa.record_batch(dict(values)).to_struct_array()
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
