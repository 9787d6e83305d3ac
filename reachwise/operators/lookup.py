"""Join per-group results back to the rows, broadcasting only after a size check.

There are usually a few dozen segments, but the operators accept arbitrary keys, so the number of
groups is unbounded. Each lookup table is therefore measured before it is broadcast.
"""

import uuid
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachwise.frames import cached
from reachwise.operators.key_filter import mark_candidates
from reachwise.sources.scratch import materialize

IN_MEMORY_ROWS = 10_000
BROADCAST_ROWS = 2_000_000
BROADCAST_BYTES = 128 * 2**20


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table and a flag for whether it is small enough to broadcast."""

    frame: DataFrame
    small: bool

    @classmethod
    def of(cls, table: DataFrame) -> "Lookup":
        """Collect a table to the driver, falling back to shared storage if it is too large.

        Executors replace oversized rows with null, which bounds the number of bytes collected.
        """
        schema = table.schema.toNullable()
        row = F.col("row")
        packed = table.select(F.struct("*").cast(schema).alias("row"))
        row_or_null = F.when(
            _estimate_row_bytes(row) <= BROADCAST_BYTES / IN_MEMORY_ROWS, row
        ).alias("row")
        with nullcontext() if table.isLocal() else cached(packed):
            head = packed.select(row_or_null).limit(IN_MEMORY_ROWS + 1).toArrow()["row"]
            if len(head) > IN_MEMORY_ROWS or head.null_count:
                return cls.stored(packed.select("row.*"))
        rows = pa.Table.from_struct_array(head.combine_chunks())
        return cls(table.sparkSession.createDataFrame(rows, schema), small=True)

    @classmethod
    def bounded(cls, table: DataFrame) -> "Lookup":
        """Collect a table to the driver without a size check. The caller must ensure it is small."""
        schema = table.schema.toNullable()
        return cls(
            table.sparkSession.createDataFrame(table.toArrow(), schema), small=True
        )

    @classmethod
    def stored(cls, table: DataFrame) -> "Lookup":
        """Materialize a table to shared storage and check it against the broadcast limits."""
        df = materialize(table, "lookup")
        n_rows, n_bytes = df.agg(
            F.count("*"), F.sum(_estimate_row_bytes(F.struct("*")))
        ).first()
        return cls(
            df, small=n_rows <= BROADCAST_ROWS and (n_bytes or 0) <= BROADCAST_BYTES
        )

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> "Lookup":
        """Apply a filter or projection without repeating the size check."""
        return Lookup(transform(self.frame), self.small)

    def attach_to(
        self, rows: DataFrame, keys: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Equi-join ``rows`` (the left side) with this table on ``keys``."""
        keys = list(keys)
        if self.small:
            return rows.join(F.broadcast(self.frame), keys, how)
        if rows.isStreaming:
            return rows.join(self.frame, keys, how)
        return _skew_aware_join(rows, self.frame, keys, how)


def join_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a per-group table to ``rows``, broadcasting it to avoid a shuffle if it is small."""
    return Lookup.of(table).attach_to(rows, keys, how)


def computed(table: DataFrame) -> DataFrame:
    """Materialize a per-group table so that downstream consumers do not rescan the source rows."""
    df = Lookup.of(table).frame
    # A single partition lets a small table be grouped without a shuffle and written as one file.
    return df.coalesce(1) if df.isLocal() else df


def _estimate_row_bytes(row: Column) -> Column:
    return F.octet_length(row.cast("string"))


def _skew_aware_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join on skewed keys, shuffling only rows that may match and do not have a hot key.

    Lookup entries for the most frequent keys are broadcast, up to the broadcast size limit. With
    the top ``k`` keys removed, no remaining key accounts for more than ``1/k`` of the rows.
    """
    join_key = F.struct(*keys)
    hot_key_col = f"_{uuid.uuid4().hex}"
    may_match_col = f"_{uuid.uuid4().hex}"
    rows = mark_candidates(rows, table, keys, may_match_col)
    key_counts = (
        rows.filter(F.col(may_match_col)).groupBy(join_key.alias("_hot_key")).count()
    )
    top_keys = key_counts.orderBy(F.desc("count")).limit(IN_MEMORY_ROWS)
    entry_bytes = F.sum(_estimate_row_bytes(F.struct("*"))).alias("length")
    key_sizes = top_keys.join(
        table.groupBy(join_key.alias("_hot_key")).agg(entry_bytes), "_hot_key", "left"
    )
    bytes_per_key = _estimate_row_bytes(F.col("_hot_key")) + F.coalesce(
        "length", F.lit(0)
    )
    frequency_window = Window.orderBy(F.desc("count"), "_hot_key")
    cumulative_sizes = key_sizes.withColumn(
        "sum", F.sum(bytes_per_key).over(frequency_window)
    )
    keys_within_limit = (
        cumulative_sizes.filter(F.col("sum") <= BROADCAST_BYTES)
        .select("_hot_key")
        .toDF(hot_key_col)
    )
    hot_keys = F.broadcast(materialize(keys_within_limit, "hot-keys"))

    flagged = rows.join(hot_keys, join_key == F.col(hot_key_col), "left")
    needs_shuffle = F.col(may_match_col) & F.col(hot_key_col).isNull()
    map_side_rows, shuffle_rows = (
        flagged.filter(condition).drop(may_match_col, hot_key_col)
        for condition in (~needs_shuffle, needs_shuffle)
    )
    hot_entries = F.broadcast(
        table.join(hot_keys, join_key == F.col(hot_key_col), "left_semi")
    )
    return map_side_rows.join(hot_entries, keys, how).unionByName(
        shuffle_rows.join(table, keys, how)
    )
