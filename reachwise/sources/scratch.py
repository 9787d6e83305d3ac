"""Working folders on shared storage, so that intermediate results outlive any executor."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from reachwise.sources.folder import Folder, OwnedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Parquet options for rows of megabytes, so that writers and readers buffer only a few of them.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 4,
}

_scoped_folders: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names for intermediate data.

    Only a session without separate executors may leave it unset; it uses the temporary folder.
    """
    context = spark.sparkContext
    named = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if named:
        return named
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    """Make a new folder in the shared folder.

    It is removed at the end of the enclosing ``scratch_scope``, or else of the application.
    """
    shared = Folder(spark, shared_folder(spark)).qualified()
    folder = shared.make(f"reachwise-{purpose}-{uuid.uuid4().hex}")
    folder.remove_at_exit()
    if (made := _scoped_folders.get()) is not None:
        made.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch folders made inside on leaving. Whatever reads them must be done by then.

    As a decorator it suits a job that writes all its results to lasting tables.
    """
    made: list[OwnedFolder] = []
    outer = _scoped_folders.set(made)
    try:
        yield
    finally:
        _scoped_folders.reset(outer)
        for folder in made:
            folder.remove()


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Compute ``frame`` once into a scratch table, which cuts its lineage."""
    return materialize_to_folder(
        frame, create_scratch_folder(frame.sparkSession, purpose)
    )


def materialize_in_batches(
    waves: Iterable[DataFrame], folder: OwnedFolder
) -> DataFrame:
    """Compute frames of large rows into one table, so that their shuffles take turns on disk."""
    path = f"{folder.path}/rows"
    for wave in waves:
        wave.write.options(**LARGE_ROW_WRITE_OPTIONS).parquet(path, mode="append")
        release_shuffles(wave.sparkSession)
    return wave.sparkSession.read.schema(wave.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark drop the shuffle files of finished writes, as it does after collecting garbage."""
    spark.sparkContext._jvm.System.gc()


def keeps_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make an operator store its result and remove the scratch tables that led to it."""

    @wraps(operator)
    def run(frame: DataFrame, *args, **options) -> DataFrame:
        folder = create_scratch_folder(frame.sparkSession, operator.__name__.strip("_"))
        with scratch_scope():
            return materialize_to_folder(operator(frame, *args, **options), folder)

    return run


class ScratchSlot:
    """The state of a loop. Storing the next table removes the one before."""

    def __init__(self, purpose: str):
        self._purpose = purpose
        self._folder: OwnedFolder | None = None

    def store(self, frame: DataFrame) -> DataFrame:
        earlier, self._folder = self._folder, create_scratch_folder(
            frame.sparkSession, self._purpose
        )
        stored = materialize_to_folder(frame, self._folder)
        if earlier:
            earlier.remove()
        return stored

    def clear(self) -> None:
        """Remove the last table. Whatever reads it must be done."""
        if self._folder:
            self._folder.remove()


def materialize_to_folder(frame: DataFrame, folder: Folder) -> DataFrame:
    """Compute ``frame`` into a scratch folder, which may belong to an outer ``scratch_scope``."""
    path = f"{folder.path}/rows"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
