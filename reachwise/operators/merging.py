"""Deduplicate and upsert by key to handle late, duplicate and corrected records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachwise.schema import require_columns

# The bitmap of updated keys has at most 2**20 rows of two longs, which bounds the broadcast size.
_WORD_BITS = 20


@dataclass(frozen=True)
class MergeRule:
    """Deduplication rule that keeps the last (or first) row per key by ``order``, nulls lowest.

    The result is independent of arrival order, so merges are idempotent and can be batched in any
    way. A boolean column in ``sticky`` stays true once it is true for any row of the key. If
    ``within`` is set, one row is kept per key and combination of those columns.
    """

    key: str
    order: tuple[str, ...]
    keep_last: bool = True
    sticky: tuple[str, ...] = ()
    within: tuple[str, ...] = ()

    def winners(self, rows: DataFrame) -> DataFrame:
        """Deduplicate by key. With partial aggregation, each task shuffles only one row per key."""
        group_cols = (self.key, *self.within)
        require_columns(rows, [*group_cols, *self.order, *self.sticky])
        value_cols = [
            column
            for column in rows.columns
            if column not in (*group_cols, *self.sticky)
        ]
        agg_func = F.max_by if self.keep_last else F.min_by
        deduplicated = rows.groupBy(*group_cols).agg(
            agg_func(F.struct(*value_cols), F.struct(*self.order)).alias("_winner"),
            *(F.bool_or(flag).alias(flag) for flag in self.sticky),
        )
        return deduplicated.select(*group_cols, "_winner.*", *self.sticky).select(
            *rows.columns
        )

    def merge(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        """Upsert ``updates`` into a table with one row per key. Unaffected rows are not shuffled."""
        candidates, unaffected = self.sort_out(existing, updates)
        return unaffected.unionByName(self.winners(candidates.unionByName(updates)))

    def sort_out(
        self, existing: DataFrame, updates: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split existing rows into those that may have an update and those that definitely do not.

        Each updated key sets one bit of a fixed-size bitmap. Hash collisions put false positives in
        the first DataFrame, which adds a little work but does not affect the merge result.
        """
        word_index = F.expr(
            f"shiftrightunsigned(xxhash64(`{self.key}`), {64 - _WORD_BITS})"
        )
        bitmask = F.expr(f"shiftleft(1L, int(xxhash64(`{self.key}`) & 63))")
        bitmap = F.broadcast(
            updates.groupBy(word_index.alias("_word")).agg(
                F.bit_or(bitmask).alias("_bits")
            )
        )
        is_set = (word_index == F.col("_word")) & (
            F.col("_bits").bitwiseAND(bitmask) != 0
        )
        return existing.join(bitmap, is_set, "left_semi"), existing.join(
            bitmap, is_set, "left_anti"
        )


LATEST_MEASUREMENT = MergeRule("post_id", ("measured_at", "delivery_id"))
