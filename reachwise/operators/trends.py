"""Identify and explain trending posts.

Segments are few and can be heavily skewed, so this module avoids window functions over a segment's
posts. Statistics are aggregated and joined back instead, which avoids shuffling the posts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachwise.functions.features import log_count
from reachwise.functions.statistics import standard_deviation, mean
from reachwise.functions.weights import (
    dominant_interaction,
    select_by_max_weight,
    weighted_sum,
)
from reachwise.operators.linear import fit_linear
from reachwise.operators.lookup import Lookup, join_lookup
from reachwise.operators.quantiles import quantiles
from reachwise.operators.ranking import top_per_group
from reachwise.schema import (
    FEATURE_COLUMNS,
    MISSING_TEXT,
    SEGMENT_COLUMNS,
    WEIGHT_COLUMNS,
    ZSCORE_COLUMNS,
    require_columns,
)

TRENDING_PERCENTILE = 90.0
TOP_POSTS = 5
# Fallback weights of likes, comments and shares for segments without a model.
DEFAULT_WEIGHTS = (0.33, 0.33, 0.34)

_EXPLANATION_TEMPLATE = "Weighted score %.2f. On %s %s posts, %s count most (weight %.4f); z-score here: %.2f."


def trending_thresholds(
    posts: DataFrame,
    column: str = "reach_log",
    keys: Sequence[str] = SEGMENT_COLUMNS,
    percentile: float = TRENDING_PERCENTILE,
    accuracy: int | None = None,
    *,
    log_of: str | None = None,
) -> Lookup:
    """Compute each group's ``threshold``, a percentile of ``column`` (exact without ``accuracy``).

    If ``column`` is ``ln(count + 1)``, set ``log_of`` to the raw count column to rank by it instead.
    The sort order is the same, and ranking integers takes one fewer pass.
    """
    require_columns(posts, [column])
    rank_column, transform = column, F.col
    if log_of:
        posts = posts.filter(F.col(log_of) > -1)
        rank_column = log_of
        transform = log_count
    quantile_lookup = quantiles(
        posts, [rank_column], [percentile / 100], keys, accuracy, transform
    )
    return _extract_thresholds(quantile_lookup, rank_column)


def label_trending(
    posts: DataFrame,
    column: str = "reach_log",
    keys: Sequence[str] = SEGMENT_COLUMNS,
    percentile: float = TRENDING_PERCENTILE,
    accuracy: int | None = None,
    *,
    log_of: str | None = None,
) -> DataFrame:
    """Add ``threshold`` and ``is_trending``, which is 1 at or above the threshold to include ties."""
    thresholds = trending_thresholds(
        posts, column, keys, percentile, accuracy, log_of=log_of
    )
    return thresholds.attach_to(posts, keys).withColumn(
        "is_trending", _reaches_threshold(column)
    )


def label_trending_by_columns(
    posts: DataFrame,
    flags: Mapping[str, str],
    keys: Sequence[str] = SEGMENT_COLUMNS,
    percentile: float = TRENDING_PERCENTILE,
    accuracy: int | None = None,
) -> DataFrame:
    """Add trending flags for several columns in shared passes. ``flags`` maps column to flag name."""
    quantile_lookup = quantiles(posts, list(flags), [percentile / 100], keys, accuracy)
    return label_from_quantiles(posts, flags, quantile_lookup, keys)


def label_from_quantiles(
    posts: DataFrame,
    flags: Mapping[str, str],
    quantile_lookup: Lookup,
    keys: Sequence[str] = SEGMENT_COLUMNS,
) -> DataFrame:
    """Like ``label_trending_by_columns``, given one ``quantiles`` row per group and column."""
    for column, flag in flags.items():
        posts = _extract_thresholds(quantile_lookup, column).attach_to(posts, keys)
        posts = posts.withColumn(flag, _reaches_threshold(column)).drop("threshold")
    return posts


def add_zscores(
    posts: DataFrame,
    output_names: Mapping[str, str] | None = None,
    keys: Sequence[str] = SEGMENT_COLUMNS,
) -> DataFrame:
    """Standardize columns within each group. ``output_names`` maps each to its z-score column.

    Defaults to the three feature columns. Nulls stay null, and groups with zero variance get 0.
    """
    output_names = output_names or dict(zip(FEATURE_COLUMNS, ZSCORE_COLUMNS))
    require_columns(posts, [*keys, *output_names])
    agg_exprs, zscores = {}, {}
    for index, (column, name) in enumerate(output_names.items()):
        mean_column = f"_mean_{index}"
        stddev_column = f"_deviation_{index}"
        agg_exprs |= {
            mean_column: mean(column),
            stddev_column: standard_deviation(column),
        }
        zscores[name] = F.expr(
            f"""CASE WHEN {stddev_column} > 0 THEN (`{column}` - {mean_column}) / {stddev_column}
                     WHEN `{column}` IS NOT NULL THEN 0d END"""
        )
    group_stats = posts.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return join_lookup(posts, group_stats, keys).withColumns(zscores).drop(*agg_exprs)


def add_weighted_score(
    posts: DataFrame, weights: DataFrame, keys: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Add each post's z-score sum, using its group's relative weights, and the top-weighted feature.

    Missing z-score columns default to 0.
    """
    require_columns(weights, [*keys, *WEIGHT_COLUMNS])
    missing_zscores = {
        name: F.lit(0.0) for name in ZSCORE_COLUMNS if name not in posts.columns
    }
    group_weights = weights.select(*keys, *WEIGHT_COLUMNS, F.expr("1 AS has_weights"))
    weighted = join_lookup(posts.withColumns(missing_zscores), group_weights, keys)
    return weighted.fillna(
        {**dict(zip(WEIGHT_COLUMNS, DEFAULT_WEIGHTS)), "has_weights": 0}
    ).withColumns(
        {
            "weighted_score": weighted_sum(WEIGHT_COLUMNS, ZSCORE_COLUMNS),
            "max_zscore": F.greatest(*ZSCORE_COLUMNS),
            "primary_driver": dominant_interaction(),
            "primary_weight": F.greatest(*WEIGHT_COLUMNS),
        }
    )


def filter_trending(labelled_posts: DataFrame) -> DataFrame:
    """Return the posts flagged by ``label_trending``."""
    require_columns(labelled_posts, ["is_trending"])
    return labelled_posts.filter("is_trending = 1")


def explain_top_posts(
    labelled_posts: DataFrame,
    weights: DataFrame,
    top_n: int = TOP_POSTS,
    rank_by: str = "reach_log",
    group_column: str = "platform",
) -> DataFrame:
    """Return each group's top trending posts by reach, with rounded metrics and an explanation.

    Z-scores and ``weights`` are per group and post type.
    """
    keys = [group_column, "post_type"]
    require_columns(labelled_posts, ["post_id", "reach_log", rank_by])
    trending = filter_trending(add_zscores(labelled_posts, keys=keys))
    top_posts = top_per_group(
        trending, [group_column], [F.desc(rank_by), "post_id"], top_n
    )
    explanation = F.format_string(
        _EXPLANATION_TEMPLATE,
        "weighted_score",
        *keys,
        "primary_driver",
        F.greatest(*WEIGHT_COLUMNS),
        "_leading_zscore",
    )
    rounded = add_weighted_score(top_posts, weights, keys).select(
        group_column,
        "place",
        "post_id",
        "post_type",
        F.bround("reach_log", 4).alias("reach_log"),
        *(
            F.bround(name, 2).alias(name)
            for name in [*ZSCORE_COLUMNS, "weighted_score"]
        ),
        *(F.bround(name, 4).alias(name) for name in WEIGHT_COLUMNS),
        "primary_driver",
        F.bround(
            select_by_max_weight([F.col(name) for name in ZSCORE_COLUMNS]), 2
        ).alias("_leading_zscore"),
    )
    return rounded.withColumn("explanation", explanation).drop("_leading_zscore")


def trend_report(
    posts: DataFrame, group_column: str, top_n: int = TOP_POSTS
) -> DataFrame:
    """Fit weights, then label and explain trending posts by ``group_column`` instead of platform.

    The column is cast to string and returned as ``group_value``, with the text ``None`` for nulls.
    """
    columns = ["post_id", "post_type", *FEATURE_COLUMNS, "reach", "reach_log"]
    require_columns(posts, [group_column, *columns])
    keys = ["group_value", "post_type"]
    group_value = F.coalesce(F.col(group_column).cast("string"), F.lit(MISSING_TEXT))
    keyed_posts = posts.select(group_value.alias("group_value"), *columns)
    labelled_posts = label_trending(keyed_posts, keys=keys)
    return explain_top_posts(
        labelled_posts, fit_linear(keyed_posts, keys), top_n, "reach", "group_value"
    )


def _extract_thresholds(quantile_lookup: Lookup, column: str) -> Lookup:
    return quantile_lookup.narrowed(
        lambda df: df.filter(F.col("column_name") == column)
        .drop("column_name", "fraction", "n_values")
        .withColumnRenamed("quantile", "threshold")
    )


def _reaches_threshold(column: str) -> Column:
    return F.expr(f"if(`{column}` >= threshold AND NOT isnan(`{column}`), 1, 0)")
