"""Streaming source for the feed of post measurements."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from reachwise.operators.preparation import nan_to_null
from reachwise.schema import POST_FEED_SCHEMA
from reachwise.sources.files import require_path
from reachwise.sources.folder import Folder

BYTES_PER_CORE = 512 * 2**20


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, or a single Parquet file.

    A backlog is processed in batches sized to the cluster, unless ``files_per_batch`` is given.
    """
    if Folder(spark, require_path(spark, path)).is_file():
        # The file source requires a directory or a glob, so match the single file with a glob.
        folder, file_name = posixpath.split(path)
        path = posixpath.join(folder, f"{{{file_name}}}")
    if files_per_batch is None:
        rate_limit = {
            "maxBytesPerTrigger": BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        }
    else:
        rate_limit = {"maxFilesPerTrigger": files_per_batch}
    return nan_to_null(
        spark.readStream.schema(POST_FEED_SCHEMA).options(**rate_limit).parquet(path)
    )
