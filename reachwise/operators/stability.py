"""Evaluate model weights over time, across segments and against a simple baseline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachwise.functions.features import period_start, total_interactions
from reachwise.operators.diagnostics import cross_join_summary
from reachwise.operators.linear import fit_linear, weights_from_moments
from reachwise.operators.lookup import join_lookup, computed
from reachwise.operators.metrics import error_profile
from reachwise.operators.moments import (
    PREDICTORS,
    RANK_TOLERANCE,
    cov_column_name,
    group_moments,
    cumulative_moments,
)
from reachwise.operators.scoring import (
    COEFFICIENTS,
    SCORE_COLUMN,
    score_linear,
    scoring_coefficients,
)
from reachwise.operators.trends import label_trending_by_columns
from reachwise.schema import (
    COUNT_COLUMNS,
    SEGMENT_COLUMNS,
    WEIGHT_COLUMNS,
    require_columns,
)


def backtest_by_month(
    posts: DataFrame, keys: Sequence[str] = SEGMENT_COLUMNS, target: str = "reach_log"
) -> DataFrame:
    """Compute each month's error metrics using weights trained on all earlier months.

    Monthly moments are merged over an expanding window, so any number of months takes two scans.
    """
    dated = _with_period(posts, "month")
    month_keys = [*keys, "month_start"]
    cumulative = cumulative_moments(
        group_moments(dated, month_keys, target), keys, "month_start"
    )
    next_month = F.lead("month_start").over(
        Window.partitionBy(*keys).orderBy("month_start")
    )
    train_moments = cumulative.withColumn("month_start", next_month).filter(
        "month_start IS NOT NULL"
    )
    weights = computed(weights_from_moments(train_moments, month_keys, target))
    errors = error_profile(
        score_linear(dated, weights, month_keys), SCORE_COLUMN, target, month_keys
    )
    return join_lookup(
        errors, weights.select(*month_keys, "n_samples"), month_keys, "inner"
    ).select(
        *month_keys,
        F.expr("n_samples AS n_train"),
        F.expr("n_rows AS n_test"),
        "mae",
        "rmse",
    )


def drift_by_quarter(
    posts: DataFrame, keys: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Fit quarterly weights and add ``drift``, the total variation distance from the prior fit."""
    weights = fit_linear(_with_period(posts, "quarter"), [*keys, "quarter_start"])
    window = Window.partitionBy(*keys).orderBy("quarter_start")
    l1_distance = sum(
        F.abs(F.col(weight) - F.lag(weight).over(window)) for weight in WEIGHT_COLUMNS
    )
    return weights.select(
        *keys,
        "quarter_start",
        "n_samples",
        *WEIGHT_COLUMNS,
        (l1_distance / 2).alias("drift"),
    )


def compare_weights(
    fitted: DataFrame, saved: DataFrame, keys: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Diff the weights of all segments in either table, marked ``new``, ``retired`` or ``both``."""
    require_columns(saved, [*keys, *WEIGHT_COLUMNS])
    previous = saved.select(*keys, F.struct(*WEIGHT_COLUMNS).alias("saved"))
    return fitted.join(previous, list(keys), "full").select(
        *keys,
        F.expr(
            "if(saved IS NULL, 'new', if(n_samples IS NULL, 'retired', 'both')) AS status"
        ),
        "n_samples",
        *(
            F.expr(f"{weight} - saved.{weight} AS {name}_change")
            for weight, name in zip(WEIGHT_COLUMNS, COEFFICIENTS)
        ),
    )


def transfer_matrix(
    posts: DataFrame,
    weights: DataFrame,
    keys: Sequence[str] = SEGMENT_COLUMNS,
    target: str = "reach_log",
) -> DataFrame:
    """Evaluate every segment's weights (``model_<key>``) on every segment's posts.

    A linear model's error metrics can be derived from a segment's moments, so the posts are
    scanned once and never scored.
    """
    models = scoring_coefficients(weights, keys)
    models = models.withColumnsRenamed({key: f"model_{key}" for key in keys})
    terms = list(zip(COEFFICIENTS, PREDICTORS))

    def sum_exprs(exprs) -> str:
        return f"({' + '.join(exprs)})"

    pair_stats = cross_join_summary(
        group_moments(posts, keys, target), models
    ).selectExpr(
        "*",
        f"intercept + {sum_exprs(f'{a} * mean_{v}' for a, v in terms)} - mean_y AS bias",
        f"{sum_exprs(f'{a} * cov_{v}y' for a, v in terms)} AS covariance",
        f"{sum_exprs(f'{a} * {b} * {cov_column_name(v, w)}' for a, v in terms for b, w in terms)} AS variance",
        f"{RANK_TOLERANCE}d * {sum_exprs(f'{a} * {a} * cov_{v}{v}' for a, v in terms)} AS noise",
    )
    correlation = "least(greatest(covariance / sqrt(variance * cov_yy), -1d), 1d)"
    return pair_stats.select(
        *(f"model_{key}" for key in keys),
        *keys,
        F.expr("n_samples AS n_rows"),
        F.expr(
            "sqrt(bias * bias + greatest(variance - 2 * covariance + cov_yy, 0d)) AS rmse"
        ),
        F.expr(
            f"if(variance > noise AND cov_yy > 0, {correlation}, NULL) AS pearson_r"
        ),
    )


def compare_recall_to_baseline(
    posts: DataFrame,
    weights: DataFrame,
    keys: Sequence[str] = SEGMENT_COLUMNS,
    target: str = "reach_log",
) -> DataFrame:
    """Compare each segment model's recall of trending posts with a total-interactions baseline."""
    require_columns(posts, [*COUNT_COLUMNS, target])
    scored = score_linear(posts, weights, keys).filter("has_model = 1")
    flags = {target: "actual", SCORE_COLUMN: "learned", "plain_sum": "baseline"}
    labelled = label_trending_by_columns(
        scored.withColumn("plain_sum", total_interactions()), flags, keys
    )
    return labelled.groupBy(*keys).agg(
        *(F.expr(f"sum({flag}) AS n_{flag}") for flag in flags.values()),
        *(
            F.expr(f"try_divide(sum(actual * {flag}), sum(actual)) AS {flag}_recall")
            for flag in ("learned", "baseline")
        ),
    )


def _with_period(posts: DataFrame, period: str) -> DataFrame:
    require_columns(posts, ["post_timestamp"])
    dated = posts.filter("post_timestamp IS NOT NULL")
    return dated.withColumn(f"{period}_start", period_start("post_timestamp", period))
