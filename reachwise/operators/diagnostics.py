"""Diagnostics for segment sizes, model coverage and data quality."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachwise.operators.lookup import join_lookup, computed
from reachwise.operators.ranges import Ranges, nullify_hidden_counts, count_out_of_range
from reachwise.schema import (
    COUNT_COLUMNS,
    MIN_SAMPLES,
    SEGMENT_COLUMNS,
    require_columns,
)
from reachwise.session import get_task_count

# 2**14 hashes per sketch: exact up to that many distinct values, with about 0.8% error above that.
_SKETCH_SIZE = 14


def segment_sizes(posts: DataFrame, keys: Sequence[str] = SEGMENT_COLUMNS) -> DataFrame:
    """Return each segment's row count as ``n_rows``."""
    require_columns(posts, keys)
    return posts.groupBy(*keys).agg(F.expr("count(*) AS n_rows"))


def cross_join_summary(summary: DataFrame, dimension: DataFrame) -> DataFrame:
    """Cross join a summary with ``dimension`` to build a report grid.

    This is a Cartesian product, so use it only on summaries, never on posts. ``dimension`` is
    hash-bucketed and the summary is replicated per bucket, spreading any grid evenly across tasks.
    """
    n_buckets = get_task_count(summary.sparkSession)
    bucketed_df = dimension.withColumn(
        "_strip", F.pmod(F.hash(*dimension.columns), F.lit(n_buckets))
    )
    replicated_df = summary.withColumn(
        "_strip", F.expr(f"explode(sequence(0, {n_buckets - 1}))")
    )
    partitioned_df = replicated_df.repartition(n_buckets, *replicated_df.columns)
    return join_lookup(partitioned_df, bucketed_df, ["_strip"], "inner").drop("_strip")


def segment_grid(posts: DataFrame, min_samples: int = MIN_SAMPLES) -> DataFrame:
    """Label every platform and post type combination ``empty``, ``too_small`` or ``eligible``."""
    sizes_df = computed(segment_sizes(posts))
    grid_df = cross_join_summary(
        *(sizes_df.select(key).distinct() for key in SEGMENT_COLUMNS)
    )
    status = f"""CASE WHEN n_rows >= {min_samples} THEN 'eligible'
                      WHEN n_rows > 0 THEN 'too_small' ELSE 'empty' END AS status"""
    return (
        join_lookup(grid_df, sizes_df, SEGMENT_COLUMNS)
        .fillna({"n_rows": 0})
        .selectExpr("*", status)
    )


def flag_model_coverage(
    df: DataFrame, weights: DataFrame, keys: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Add ``has_model``: 1 if the row's segment is in the weights table, otherwise 0."""
    trained_segments_df = (
        weights.select(*keys).distinct().withColumn("has_model", F.lit(1))
    )
    return join_lookup(df, trained_segments_df, keys).fillna({"has_model": 0})


def find_missing_segments(
    posts: DataFrame, weights: DataFrame, keys: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Return the segments that have no weights, with their row count and share of all rows."""
    sizes_df = computed(segment_sizes(posts, keys))
    row_share = F.col("n_rows") / sizes_df.agg(F.sum("n_rows")).scalar()
    return join_lookup(sizes_df, weights.select(*keys), keys, "left_anti").withColumn(
        "row_share", row_share
    )


def count_invalid_values(
    posts: DataFrame, ranges: Ranges, keys: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Count unusable, below-range and above-range values per segment. Supports streaming input.

    ``ranges`` covers either the raw counts or the features. Nulls and negative raw counts are
    considered unusable.
    """
    require_columns(posts, [*keys, *ranges])
    if set(COUNT_COLUMNS) <= set(ranges):
        posts = nullify_hidden_counts(posts)
    n_below, n_above = count_out_of_range(ranges)
    null_count_expr = " + ".join(
        ["0", *(f"int(`{column}` IS NULL)" for column in ranges)]
    )
    return posts.groupBy(*keys).agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"sum({null_count_expr}) AS n_unusable"),
        F.sum(n_below).alias("n_below"),
        F.sum(n_above).alias("n_above"),
    )


def diagnose(
    posts: DataFrame,
    weights: DataFrame,
    ranges: Ranges,
    keys: Sequence[str] = SEGMENT_COLUMNS,
) -> DataFrame:
    """Return a one-row summary of model coverage, training quality and out-of-range values."""
    require_columns(weights, [*keys, "r_squared"])
    quality_df = weights.selectExpr(
        """struct(count(*) AS n_segments, avg(r_squared) AS mean,
                  min(r_squared) AS min, max(r_squared) AS max)"""
    )
    coverage_df = flag_model_coverage(
        count_invalid_values(posts, ranges, keys), weights, keys
    ).selectExpr(
        "count(*) AS n_test_segments",
        "count_if(has_model = 0) AS n_missing_segments",
        "coalesce(sum(n_rows) FILTER (WHERE has_model = 0), 0) AS n_rows_without_weights",
        "coalesce(sum(n_below + n_above), 0) AS n_outlier_cells",
    )
    return coverage_df.withColumn("quality", quality_df.scalar()).selectExpr(
        "n_test_segments",
        "quality.n_segments AS n_trained_segments",
        "n_missing_segments",
        "n_rows_without_weights",
        *(f"quality.{name} AS {name}_r_squared" for name in ("mean", "min", "max")),
        "n_outlier_cells",
    )


def estimate_distinct(
    posts: DataFrame, aliases: Mapping[str, str], keys: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Estimate distinct non-null counts per segment; ``aliases`` maps columns to output names.

    A theta sketch keeps the smallest hashes, so the estimate depends only on the set of values.
    """
    require_columns(posts, [*keys, *aliases])
    estimates = []
    for column, alias in aliases.items():
        # Hash first, because the sketch ignores empty strings.
        hashed = F.expr(f"if(`{column}` IS NULL, NULL, xxhash64(`{column}`))")
        sketch = F.theta_sketch_agg(hashed, _SKETCH_SIZE)
        estimates.append(F.theta_sketch_estimate(sketch).alias(alias))
    return posts.groupBy(*keys).agg(F.expr("count(*) AS n_rows"), *estimates)
