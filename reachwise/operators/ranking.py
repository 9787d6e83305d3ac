"""Top-k rankings and running sums that avoid a global sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def top_n_rows(frame: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the first ``n`` rows by ascending ``order_by``, with their rank (``place``) first."""
    entry = F.struct(
        F.struct(*order_by).alias("order"), F.struct(*frame.columns).alias("row")
    )
    top_rows = frame.orderBy(*order_by).limit(n)
    ranking = top_rows.agg(F.array_sort(F.collect_list(entry)).alias("top"))
    return ranking.select(F.posexplode("top.row")).selectExpr(
        "pos + 1 AS place", "col.*"
    )


def top_per_group(
    frame: DataFrame, keys: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their rank as ``place``.

    Spark limits each task to ``n`` rows per group before the shuffle (``WindowGroupLimit``).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return frame.withColumn("place", row_number).filter(f"place <= {n}")


def with_running_sums(
    frame: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Order,
    columns: Sequence[str],
) -> DataFrame:
    """Add each group's inclusive running sum (``<column>_so_far``) and total (``<column>_total``).

    Rows are ordered by ``bucket``, then ``order_by``; keys and buckets must be non-null. A task
    sorts either one bucket's rows or one group's bucket subtotals, never an entire group.
    """
    bucketed = frame.withColumn("_cell", bucket)
    bucket_keys = [*keys, "_cell"]
    group_window = Window.partitionBy(*keys).orderBy("_cell")
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals = bucketed.groupBy(*bucket_keys).agg(
        *(F.sum(c).alias(c) for c in columns)
    )
    offsets = subtotals.select(
        *bucket_keys,
        *(
            (F.sum(c).over(group_window) - F.col(c)).alias(f"{c}_so_far")
            for c in columns
        ),
        *(F.sum(c).over(total_window).alias(f"{c}_total") for c in columns),
    )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(*order_by)
    running_sums = {
        f"{c}_so_far": F.col(f"{c}_so_far") + F.sum(c).over(bucket_window)
        for c in columns
    }
    return bucketed.join(offsets, bucket_keys).withColumns(running_sums).drop("_cell")
