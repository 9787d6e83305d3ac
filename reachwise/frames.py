"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` and unpersist it on exit. Lost blocks are recomputed from lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def aggregate_to_rows(
    frame: DataFrame, agg_structs: Sequence[Column], group_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute several structs of aggregates in one scan and expand each into a row."""
    aggregated = frame.groupBy(*group_keys).agg(F.array(*agg_structs).alias("_records"))
    return aggregated.select(*group_keys, F.inline("_records"))


def constant_group_key(column: str) -> Column:
    """Return a key that is always 0. A literal key would make Catalyst plan nested loop joins."""
    return F.pmod(F.xxhash64(column), F.lit(1))
