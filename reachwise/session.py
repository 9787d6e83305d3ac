"""Spark session defaults and helpers for partitioning, batching and concurrent jobs."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CONCURRENT_JOBS = 8
# Each batch rescans the input, so cap the batch count regardless of input size.
MOST_WAVES = 12

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Recording the Python call site of every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs repeat many small stages; cache their generated classes to avoid recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Concurrent writers avoid a sort when a write is partitioned across a few tables.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Forest model rows can be megabytes each, so make Parquet check its buffer size early.
    "spark.hadoop.parquet.page.size.row.check.min": "4",
    # Streaming aggregations have an unbounded number of groups, so keep their state on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended defaults. The library does not require them."""
    builder = SparkSession.builder.appName("reachwise")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None
    ):
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, sc.defaultParallelism)
    return spark


def get_task_count(spark: SparkSession) -> int:
    """Return the partition count for small, compute-heavy stages that AQE would coalesce."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
    )


def repartition_round_robin(
    df: DataFrame, keys: Sequence[str], offset: Column
) -> DataFrame:
    """Add a ``_task`` partition ID and repartition each group round-robin by ``offset``.

    Hash partitioning a small number of expensive work items would skew the load across tasks.
    """
    n_tasks = get_task_count(df.sparkSession)
    partition_id = F.pmod(F.hash(*keys).cast("long") + offset, F.lit(n_tasks)).cast(
        "int"
    )
    return df.withColumn("_task", partition_id).repartitionById(n_tasks, "_task")


def split_into_batches(n_items: int, target_batches: float) -> list[range]:
    """Split item indices evenly into the target number of batches, capped at ``MOST_WAVES``."""
    n_batches = max(min(math.ceil(target_batches), n_items, MOST_WAVES), 1)
    return [
        range(n_items * i // n_batches, n_items * (i + 1) // n_batches)
        for i in range(n_batches)
    ]


def run_in_parallel(
    spark: SparkSession, jobs: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        wrapped_jobs = (inheritable_thread_target(spark)(job) for job in jobs)
        futures = [pool.submit(copy_context().run, job) for job in wrapped_jobs]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
