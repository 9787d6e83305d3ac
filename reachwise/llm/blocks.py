"""Helpers for running NumPy code on size-bounded blocks of text in Spark tasks."""

import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reachwise.llm.arrays import lengths_to_offsets, run_offsets, run_starts

# Intermediate arrays use tens of times as much memory as the text. An oversized text is never
# split; it becomes the last row of its block.
BLOCK_BYTES = 2**21

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Any]


def block_slices(values: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return slices that split a string or list array into blocks of about ``block_bytes``."""
    if pa.types.is_list(values.type):
        lengths = pc.list_value_length(values).fill_null(0).to_numpy() * np.int64(4)
    else:
        lengths = pc.binary_length(values).fill_null(0).to_numpy()
    boundaries = run_offsets(
        run_starts(lengths_to_offsets(lengths)[:-1] // block_bytes)
    ).tolist()
    return map(slice, boundaries, boundaries[1:])


def with_computed_columns(
    df: DataFrame, schema: str, func: Callable[..., Columns], *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to blocks of the ``inputs``.

    Only the input columns are sent to Python workers. The first determines the block boundaries.
    """
    _limit_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        blocks = (
            [column[rows] for column in columns] for rows in block_slices(columns[0])
        )
        return pa.concat_arrays(
            [to_record_batch(func(*b), arrow_schema).to_struct_array() for b in blocks]
        )

    # The explode prevents Catalyst from duplicating the UDF call in each filter on its output.
    result_col = temp_column_name()
    result_df = df.withColumn(
        result_col,
        F.explode(F.array(F.arrow_udf(process_batch, spark_schema)(*inputs))),
    )
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def map_blocks(
    df: DataFrame,
    schema: str | StructType,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Flat-map ``func`` over blocks of rows, sized by ``text``, to produce rows with ``schema``."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_text_blocks(batches, block_bytes):
            yield from func(block)

    return map_partitions(df, schema, process_partition)


def map_partitions(
    df: DataFrame,
    schema: str | StructType,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to values."""
    _limit_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (
            to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        spark_schema,
    )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in batches
        for rows in block_slices(batch["text"], block_bytes)
    )


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a batch from NumPy arrays, Arrow arrays or lists. NumPy uint64 is bit-cast to int64."""

    def to_arrow(values, dtype: pa.DataType) -> pa.Array:
        if isinstance(values, np.ndarray):
            values = pa.array(
                values.view(np.int64) if values.dtype == np.uint64 else values
            )
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return pa.record_batch(
        [to_arrow(columns[f.name], f.type) for f in schema], schema=schema
    )


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a value of bounded size together with its class definitions."""
    return spark.sparkContext.broadcast(_CodeShippingWrapper(value))


class _CodeShippingWrapper:
    """Serializes a value with cloudpickle and unpickles as the value itself."""

    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the batch size unless already set. The JVM and Python both hold several batch copies."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 2 * BLOCK_BYTES)
