"""Fit value ranges on training data, and clip or audit out-of-range values in new posts."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachwise.frames import aggregate_to_rows
from reachwise.functions.features import clamp
from reachwise.schema import COUNT_COLUMNS, FEATURE_COLUMNS, require_columns


class Range(NamedTuple):
    """Inclusive bounds. Both are ``None`` (unbounded) for a column with no non-null values."""

    low: float | None
    high: float | None

    def below(self, column: str) -> Column:
        """Return 1 where the column is strictly below the lower bound, else 0."""
        return F.when(F.col(column) < self.low, 1).otherwise(0)

    def above(self, column: str) -> Column:
        """Return 1 where the column is strictly above the upper bound, else 0."""
        return F.when(F.col(column) > self.high, 1).otherwise(0)


Ranges = Mapping[str, Range]


def fit_ranges(posts: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> Ranges:
    """Compute the global min and max of each of ``columns``, skipping missing columns."""
    present = [column for column in columns if column in posts.columns]
    if not present:
        return {}
    min_max = posts.agg(
        *(F.array(F.min(column), F.max(column)) for column in present)
    ).first()
    return {column: Range(*bounds) for column, bounds in zip(present, min_max)}


def nullify_hidden_counts(posts: DataFrame) -> DataFrame:
    """Replace negative likes, comments and shares (sentinels for hidden counts) with null."""
    require_columns(posts, COUNT_COLUMNS)
    return posts.withColumns(
        {c: F.expr(f"if({c} >= 0, {c}, NULL)") for c in COUNT_COLUMNS}
    )


def fit_count_ranges(posts: DataFrame) -> Ranges:
    """Compute the min and max of raw likes, comments and shares, ignoring hidden counts."""
    return fit_ranges(nullify_hidden_counts(posts), COUNT_COLUMNS)


def count_out_of_range(ranges: Ranges) -> tuple[Column, Column]:
    """Return per-row counts of the values below and above their ranges."""
    n_below = sum((bounds.below(column) for column, bounds in ranges.items()), F.lit(0))
    n_above = sum((bounds.above(column) for column, bounds in ranges.items()), F.lit(0))
    return n_below, n_above


def clip_to_ranges(
    posts: DataFrame, ranges: Ranges, count_as: str | None = None
) -> DataFrame:
    """Clip each column that has a range, so that the model does not extrapolate.

    ``count_as`` names an optional output column for the number of clipped values in each row.
    """
    ranges = {
        column: bounds for column, bounds in ranges.items() if column in posts.columns
    }
    updates = {
        column: clamp(F.col(column), *bounds) for column, bounds in ranges.items()
    }
    if count_as:
        n_below, n_above = count_out_of_range(ranges)
        updates[count_as] = n_below + n_above
    return posts.withColumns(updates)


def audit_ranges(posts: DataFrame, ranges: Ranges) -> DataFrame:
    """Return one row per feature with train and test min/max, and out-of-range and null counts."""
    require_columns(posts, ranges)
    feature_stats = [
        F.struct(
            F.lit(column).alias("feature"),
            F.lit(bounds.low).cast("double").alias("train_min"),
            F.lit(bounds.high).cast("double").alias("train_max"),
            F.expr(f"double(min(`{column}`)) AS test_min"),
            F.expr(f"double(max(`{column}`)) AS test_max"),
            F.count_if(bounds.below(column) == 1).alias("n_below"),
            F.count_if(bounds.above(column) == 1).alias("n_above"),
            F.expr(f"count_if(`{column}` IS NULL) AS n_undefined"),
        )
        for column, bounds in ranges.items()
    ]
    return aggregate_to_rows(posts, feature_stats)
