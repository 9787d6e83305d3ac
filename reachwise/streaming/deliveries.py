"""Streaming deduplication by delivery ID, regardless of how late a duplicate arrives.

Streaming ``dropDuplicates`` has no map-side aggregation, so a heavily duplicated ID would skew one
task, and without a watermark it keeps a state entry per ID indefinitely. Instead, each batch is
deduplicated with a regular aggregation, and seen IDs are stored in a bitmap table with one ``word``
per 64 consecutive IDs. Sequential IDs therefore take about one bit each.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reachwise.frames import cached
from reachwise.operators.merging import MergeRule
from reachwise.sources.versions import compute_input_tag
from reachwise.streaming.sinks import Destination, KeyedTable


class _BitmapUnion(MergeRule):
    """Merge each word's bitmaps with bitwise OR. Sorting enables data skipping in range scans."""

    def winners(self, df: DataFrame) -> DataFrame:
        merged_df = df.groupBy(self.key).agg(F.bit_or("bits").alias("bits"))
        return merged_df.sortWithinPartitions(self.key)


_BITMAP_UNION = _BitmapUnion("word", order=())


def write_deduplicated_stream(
    deliveries_df: DataFrame,
    to: Destination,
    mode: str = "append",
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Apply ``transform`` to each batch's previously unseen deliveries and write the result.

    Replays are idempotent. Each write is tagged with the version of the seen-IDs table it used, and
    that table is updated afterwards. If the stream stops between the two steps, the replayed batch
    matches the tag and skips the write. If it stops later, all its IDs are already recorded.
    """
    seen_ids = KeyedTable(
        to.warehouse, f"{to.table}_ids", _BITMAP_UNION, in_ranges=True
    )

    def process_batch(batch_df: DataFrame) -> None:
        tag = compute_input_tag(seen_ids.version())
        latest_version = to.warehouse.versions(to.table).latest()
        with cached(_build_id_bitmaps(batch_df)) as bitmaps_df, cached(
            _join_seen_bitmaps(bitmaps_df, seen_ids)
        ) as joined_df:
            if latest_version is None or latest_version.tag != tag:
                deduplicated_df = batch_df.dropDuplicates(["delivery_id"])
                new_df = deduplicated_df.join(
                    _get_duplicate_delivery_ids(joined_df), "delivery_id", "left_anti"
                )
                to.warehouse.write(
                    to.table, transform(new_df.select(*batch_df.columns)), mode, tag=tag
                )
            seen_ids.merge(
                joined_df.selectExpr("word", "bits & ~known AS bits").filter(
                    "bits != 0"
                )
            )

    return to.for_each_batch(deliveries_df, process_batch)


def _build_id_bitmaps(deliveries_df: DataFrame) -> DataFrame:
    word_expr = "shiftright(delivery_id, 6)"
    bit_expr = "shiftleft(1L, int(delivery_id & 63))"
    return _BITMAP_UNION.winners(
        deliveries_df.selectExpr(f"{word_expr} AS word", f"{bit_expr} AS bits")
    )


def _join_seen_bitmaps(bitmaps_df: DataFrame, seen_ids: KeyedTable) -> DataFrame:
    """Add each word's seen bits as ``known``, reading only the batch's range of words."""
    if seen_ids.version() is None:
        return bitmaps_df.selectExpr("*", "0L AS known")
    in_range = F.col("word").between(
        *bitmaps_df.agg(F.min("word"), F.max("word")).first()
    )
    seen_df = (
        seen_ids.winners_for(bitmaps_df)
        .filter(in_range)
        .withColumnRenamed("bits", "known")
    )
    return bitmaps_df.join(seen_df, "word", "left").fillna(0, "known")


def _get_duplicate_delivery_ids(bitmaps_df: DataFrame) -> DataFrame:
    bit_positions = F.expr(
        "filter(sequence(0, 63), place -> getbit(bits & known, place) = 1)"
    )
    duplicates_df = bitmaps_df.filter("bits & known != 0").select(
        "word", F.explode(bit_positions).alias("place")
    )
    return duplicates_df.selectExpr("shiftleft(word, 6) | place AS delivery_id")
