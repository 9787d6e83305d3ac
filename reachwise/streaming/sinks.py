"""Idempotent streaming sinks. Replaying a batch does not produce duplicates."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reachwise.operators.merging import MergeRule
from reachwise.sources.buckets import Buckets
from reachwise.sources.folder import Folder
from reachwise.sources.warehouse import (
    MissingInputError,
    Warehouse,
    read_versions,
    write_version,
)

MAX_PENDING_BATCHES = 100


@dataclass(frozen=True)
class Destination:
    """A stream's output table, with its checkpoint stored in the same warehouse.

    Without a trigger ``interval`` (such as ``"1 minute"``), the stream stops after processing all
    available data. On restart, it resumes from its checkpoint.
    """

    warehouse: Warehouse
    table: str
    interval: str | None = None

    def read(self) -> DataFrame:
        """Read the current contents of the output table."""
        return self.warehouse.read(self.table)

    def append(self, stream_df: DataFrame) -> StreamingQuery:
        """Append every row to the table exactly once."""
        path = self.warehouse.versions(self.table).folder.path
        return self._start(stream_df.writeStream.format("parquet").option("path", path))

    def replace(
        self,
        totals_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StreamingQuery:
        """Replace the table with a low-cardinality running aggregate after every batch."""

        def write_batch(batch_df: DataFrame, _: int) -> None:
            self.warehouse.write(self.table, transform(batch_df))

        return self._start(
            totals_df.writeStream.outputMode("complete").foreachBatch(write_batch)
        )

    def for_each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame], None]
    ) -> StreamingQuery:
        """Call ``process_batch`` on each batch. The last batch may be replayed after a restart."""
        return self._start(
            stream_df.writeStream.foreachBatch(
                lambda batch_df, _: process_batch(batch_df)
            )
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        checkpoint = self.warehouse.versions(self.table, "checkpoints").folder.path
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


class KeyedTable:
    """A merge-on-read table with one row per key, designed for frequent small upserts.

    ``merge`` writes the deduplicated batch as a delta, and ``read`` merges the deltas with the base
    version. The table is compacted once the deltas are as large as the base, or their count reaches
    ``MAX_PENDING_BATCHES``.

    Rows are bucketed by key, so a small batch reads only the matching buckets. For sequential keys,
    prefer ``in_ranges``, which disables bucketing and lets range scans skip unrelated files.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        precedence: MergeRule,
        *,
        in_ranges: bool = False,
    ):
        self.precedence = precedence
        self._in_ranges = in_ranges
        self._spark = warehouse.spark
        self._versions = warehouse.versions(name, "keyed")

    def version(self) -> str | None:
        """Return a token that changes with every merge, or ``None`` before the first merge."""
        latest_version = self._versions.latest()
        return latest_version.token if latest_version else None

    def read(self) -> DataFrame:
        """Return the highest-precedence row for each key."""
        if not (versions := self._versions.current()):
            raise MissingInputError(
                f"Nothing has been merged into {self._versions.folder.path}"
            )
        base_df = read_versions(self._spark, versions[:1])
        if len(versions) == 1:
            return base_df
        return self.precedence.merge(base_df, read_versions(self._spark, versions[1:]))

    def winners_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``. May include rows for other keys."""
        stored_df = read_versions(self._spark, self._versions.current(), near=keys_df)
        candidates_df, _ = self.precedence.sort_out(stored_df, keys_df)
        return self.precedence.winners(candidates_df)

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert rows, updating an existing key only if the new row takes precedence."""
        table_exists = self.version() is not None
        self._write(
            self.precedence.winners(updates_df), updates_df, append=table_exists
        )
        if table_exists and self._is_due():
            self._write(
                self.read(), read_versions(self._spark, self._versions.current())
            )

    def _write(
        self, deduplicated_df: DataFrame, source_df: DataFrame, *, append: bool = False
    ) -> None:
        key = self.precedence.key
        buckets = None if self._in_ranges else Buckets.sized(key, source_df.count())
        write_version(self._versions, deduplicated_df, append=append, buckets=buckets)

    def _is_due(self) -> bool:
        versions = self._versions.current()
        base_size, *delta_sizes = (
            Folder(self._spark, v.path).size_in_bytes() for v in versions
        )
        return sum(delta_sizes) >= base_size or len(delta_sizes) >= MAX_PENDING_BATCHES
