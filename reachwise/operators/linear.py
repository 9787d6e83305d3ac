"""Linear engagement weights: one least-squares fit per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachwise.functions.features import log_log, total_interactions
from reachwise.functions.statistics import pearson
from reachwise.functions.weights import relative_weights
from reachwise.operators.moments import (
    select_regression_variables,
    group_moments,
    moment_aggregates,
    solve_least_squares,
)
from reachwise.schema import (
    COUNT_COLUMNS,
    FEATURE_COLUMNS,
    MIN_SAMPLES,
    MODEL_COLUMNS,
    SEGMENT_COLUMNS,
    require_columns,
)


def fit_linear(
    posts: DataFrame,
    keys: Sequence[str] = SEGMENT_COLUMNS,
    target: str = "reach_log",
    *,
    features: Sequence[str] = FEATURE_COLUMNS,
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """Fit linear weights, returning one row per group with at least ``min_samples`` complete rows.

    The model has an intercept and no regularization. If the slopes are not unique, the minimum-norm
    solution is used, so a constant feature gets a slope of 0.
    """
    moments = group_moments(posts, keys, target, features)
    return weights_from_moments(moments, keys, target, min_samples)


def weights_from_moments(
    moments: DataFrame,
    passthrough_cols: Sequence[str] = SEGMENT_COLUMNS,
    target: str = "reach_log",
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """Compute a weights table from a moments table, with ``passthrough_cols`` as leading columns."""
    fitted = solve_least_squares(moments.filter(f"n_samples >= {min_samples}"))
    metadata = {"model_type": F.lit("linear"), "target_col": F.lit(target)}
    return fitted.withColumns({**relative_weights(), **metadata}).select(
        *passthrough_cols, *MODEL_COLUMNS
    )


def compare_with_plain_sum(
    posts: DataFrame,
    keys: Sequence[str] = SEGMENT_COLUMNS,
    target: str = "reach_log",
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """Compare the R-squared of learned weights with an unweighted interaction sum, per group."""
    require_columns(posts, COUNT_COLUMNS)
    with_baseline = posts.withColumn("plain_sum", log_log(total_interactions()))
    groups = select_regression_variables(
        with_baseline, [*keys, "plain_sum"], target
    ).groupBy(*keys)
    moments = groups.agg(
        *moment_aggregates(), pearson("plain_sum", "y").alias("plain_r")
    )
    eligible = moments.dropna(subset=list(keys)).filter(f"n_samples >= {min_samples}")
    return solve_least_squares(eligible).select(
        *keys,
        "n_samples",
        F.expr("r_squared AS learned_r_squared"),
        F.expr(
            "if(cov_yy = 0, 1d, coalesce(plain_r * plain_r, 0d)) AS baseline_r_squared"
        ),
        F.expr("learned_r_squared - baseline_r_squared AS r_squared_gain"),
    )
