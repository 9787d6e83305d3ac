"""Regression and classification metrics, computed globally or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachwise.functions.labels import fit_warning, grade, overall_grade
from reachwise.functions.statistics import (
    round_to_significant_bits,
    pearson,
    pearson_p_value,
)
from reachwise.operators.ranking import top_n_rows
from reachwise.schema import require_columns

GRID_BINS = 20
# Each cell of the confusion matrix, as (actual, predicted).
CONFUSION_CELLS = {
    "true_positives": (1, 1),
    "false_positives": (0, 1),
    "false_negatives": (1, 0),
    "true_negatives": (0, 0),
}

_TREND_FLAGS = ("predicted_trending", "actual_trending")
# Avoids division by zero when the actual value is 0.
_EPSILON = 1e-10
# Relative tolerance for a constant target: smaller errors are rounding and count as an exact fit.
_EXACT_FIT_TOLERANCE = 1e-12
_BITS_PER_LEVEL = (33, 13)

# Lower and upper bounds of the grid axes; both are ``None`` if there are no values.
Bounds = Sequence[float | None]


def r_squared(predicted: str, actual: str) -> Column:
    """The aggregate ``1 - SSE / SST``. For a constant target: 1 if it is met exactly, else 0."""
    target = f"if(`{predicted}` IS NULL, NULL, `{actual}`)"
    mse = f"avg({_error(predicted, actual)} * {_error(predicted, actual)})"
    return F.expr(f"""if(min({target}) = max({target}),
               double(sqrt({mse}) <= {_EXACT_FIT_TOLERANCE}d * abs(max({target}))),
               1 - try_divide({mse}, var_pop({target})))""")


def error_aggregates(predicted: str, actual: str) -> list[Column]:
    """Return aggregates for ``n_rows``, ``bias`` (mean error), ``mae`` and ``rmse``."""
    error = _error(predicted, actual)
    return [
        F.expr(f"count({error}) AS n_rows"),
        F.expr(f"avg({error}) AS bias"),
        F.expr(f"avg(abs({error})) AS mae"),
        F.expr(f"sqrt(avg({error} * {error})) AS rmse"),
    ]


def error_profile(
    scored_df: DataFrame, predicted: str, actual: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count, bias, MAE and RMSE per group. Supports streaming DataFrames."""
    require_columns(scored_df, [*keys, predicted, actual])
    return scored_df.groupBy(*keys).agg(*error_aggregates(predicted, actual))


def merge_error_profiles(profiles: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge ``error_profile`` results from disjoint sets of rows into one profile per group."""
    return profiles.groupBy(*keys).agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("try_divide(sum(n_rows * bias), sum(n_rows)) AS bias"),
        F.expr("try_divide(sum(n_rows * mae), sum(n_rows)) AS mae"),
        F.expr("sqrt(try_divide(sum(n_rows * rmse * rmse), sum(n_rows))) AS rmse"),
    )


def regression_metrics(
    scored_df: DataFrame, predicted: str, actual: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute MAE, RMSE, R-squared, Pearson's r and p-value; flag biased or uncorrelated scores."""
    require_columns(scored_df, [*keys, predicted, actual])
    return _with_significance(
        scored_df.groupBy(*keys).agg(*_fit_aggregates(predicted, actual))
    )


def classification_metrics(
    labelled_df: DataFrame,
    predicted: str = "predicted_trending",
    actual: str = "actual_trending",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1. A zero denominator gives 0."""
    require_columns(labelled_df, [*keys, predicted, actual])
    return _with_rates(
        labelled_df.groupBy(*keys).agg(*_confusion_aggregates(predicted, actual))
    )


def build_scorecard(
    labelled_df: DataFrame, predicted: str, actual: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute regression metrics, trend metrics and grades in a single scan."""
    require_columns(labelled_df, [*keys, predicted, actual, *_TREND_FLAGS])
    return finalize_scorecard(
        labelled_df.groupBy(*keys).agg(*scorecard_aggregates(predicted, actual))
    )


def scorecard_aggregates(predicted: str, actual: str) -> list[Column]:
    """Return all aggregates a scorecard needs, so they can be observed during a write."""
    return [*_fit_aggregates(predicted, actual), *_confusion_aggregates(*_TREND_FLAGS)]


def finalize_scorecard(aggregates: DataFrame) -> DataFrame:
    """Add derived metrics and grades to the results of ``scorecard_aggregates``."""
    r2 = F.col("r_squared")
    recall = F.col("trend_recall")
    return _with_rates(_with_significance(aggregates)).withColumns(
        {
            "regression_grade": grade(r2),
            "trend_grade": grade(recall),
            "overall_grade": overall_grade(r2, recall),
        }
    )


def confusion_matrix(metrics: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot the confusion counts into four rows per group, including zero counts."""
    cells = ", ".join(f"{a}, {p}, {name}" for name, (a, p) in CONFUSION_CELLS.items())
    return metrics.select(
        *keys,
        F.expr(f"stack(4, {cells}) AS (actual_trending, predicted_trending, n_rows)"),
    )


def roc_auc(
    labelled_df: DataFrame, score: str, label: str, keys: Sequence[str]
) -> DataFrame:
    """Compute ROC AUC per group: the fraction of (trending, other) pairs ranked correctly.

    Ties count as half, and a group with only one class gets 0. To avoid materializing pairs or
    sorting a whole group, pairs are counted hierarchically: within each score, between scores in
    a narrow bin, then between progressively wider bins. Each level merges at most about a million
    entries per task, regardless of group size.
    """
    require_columns(labelled_df, [*keys, score, label])
    scores = labelled_df.select(*keys, F.expr(f"double(`{score}`) AS _value"), label)
    counts = scores.groupBy(*keys, "_value").agg(
        F.expr(f"count_if(`{label}` = 1) AS n_trending"),
        F.expr(f"count_if(`{label}` = 0) AS n_other"),
    )
    counts = counts.dropna(subset="_value").selectExpr(
        "*", "n_trending / 2 * n_other AS _wins"
    )
    for bits in _BITS_PER_LEVEL:
        binned_df = counts.withColumn(
            "_cell", round_to_significant_bits("_value", bits)
        )
        counts = _merge_rank_counts(binned_df, [*keys, "_cell"]).withColumnRenamed(
            "_cell", "_value"
        )
    auc_sql = "coalesce(try_divide(_wins, double(n_trending) * n_other), 0d) AS roc_auc"
    return _merge_rank_counts(counts, keys).select(
        *keys, "n_trending", "n_other", F.expr(auc_sql)
    )


def prediction_grid(
    scored_df: DataFrame, predicted: str, actual: str, bins: int = GRID_BINS
) -> DataFrame:
    """Build a 2D histogram of actual and predicted values, with the same bounds on both axes."""
    require_columns(scored_df, [predicted, actual])
    columns = (predicted, actual)
    bounds = scored_df.agg(
        F.min(F.least(*columns)), F.max(F.greatest(*columns))
    ).first()
    axes = {"actual_bin": actual, "score_bin": predicted}
    cells = scored_df.groupBy(
        *(_bin(column, bins, bounds).alias(n) for n, column in axes.items())
    )
    return _with_axis_bounds(cells.agg(F.expr("count(*) AS n_rows")).dropna(), bounds)


def grid_aggregate(
    predicted: str, actual: str, bounds: Bounds, bins: int = GRID_BINS
) -> Column:
    """Return the ``prediction_grid`` counts as one ``grid`` aggregate to observe during a write.

    The frequency sketch has capacity for every cell, so nothing is evicted and counts are exact.
    """
    cell_index = (
        (_bin(actual, bins, bounds) - 1) * bins + _bin(predicted, bins, bounds) - 1
    )
    capacity = F.lit(bins**2 + 1)
    return F.call_function(
        "approx_top_k", F.coalesce(cell_index, F.lit(-1)), capacity, capacity
    ).alias("grid")


def grid_from_observation(
    observed_df: DataFrame, bounds: Bounds, bins: int = GRID_BINS
) -> DataFrame:
    """Expand an observed ``grid_aggregate`` result into ``prediction_grid`` rows."""
    cells = observed_df.select(F.inline("grid")).filter("item >= 0")
    bin_exprs = (
        f"int(item DIV {bins}) + 1 AS actual_bin",
        f"item % {bins} + 1 AS score_bin",
    )
    return _with_axis_bounds(cells.selectExpr(*bin_exprs, "count AS n_rows"), bounds)


def prediction_samples(
    scored_df: DataFrame, predicted: str, actual: str, size: int = 5
) -> DataFrame:
    """Return the first posts by ID, with errors and their ratio of mean score to mean actual."""
    require_columns(scored_df, ["post_id", predicted, actual])
    posts = scored_df.selectExpr(
        "post_id", f"`{actual}` AS actual", f"`{predicted}` AS score"
    )
    aggregated_df = top_n_rows(posts, ["post_id"], size).selectExpr(
        "array_sort(collect_list(struct(*))) AS samples",
        f"try_divide(avg(score), avg(actual) + {_EPSILON}d) AS scale_ratio",
    )
    return aggregated_df.select(F.inline("samples"), "scale_ratio").selectExpr(
        "* EXCEPT (scale_ratio)",
        "score - actual AS difference",
        f"100 * abs(score - actual) / (abs(actual) + {_EPSILON}d) AS error_pct",
        "scale_ratio",
    )


def _bin(column: str, bins: int, bounds: Bounds) -> Column:
    low, high = bounds
    index = F.floor(bins * (F.col(column) - low) / (high - low if high != low else 1.0))
    return F.when(index >= bins, bins).otherwise(index + 1).cast("int")


def _with_axis_bounds(cells: DataFrame, bounds: Bounds) -> DataFrame:
    literals = (F.lit(bound).cast("double") for bound in bounds)
    return cells.withColumns(dict(zip(("axis_min", "axis_max"), literals)))


def _error(predicted: str, actual: str) -> str:
    return f"(double(`{predicted}`) - `{actual}`)"


def _fit_aggregates(predicted: str, actual: str) -> list[Column]:
    n_rows, _, mae, rmse = error_aggregates(predicted, actual)
    r2 = r_squared(predicted, actual).alias("r_squared")
    return [n_rows, r2, mae, rmse, pearson(predicted, actual).alias("pearson_r")]


def _confusion_aggregates(predicted: str, actual: str) -> list[Column]:
    return [
        F.expr(f"count_if(`{actual}` = {a} AND `{predicted}` = {p}) AS {name}")
        for name, (a, p) in CONFUSION_CELLS.items()
    ]


def _with_significance(metrics: DataFrame) -> DataFrame:
    return metrics.withColumns(
        {
            "p_value": pearson_p_value("pearson_r", "n_rows"),
            "warning": fit_warning(F.col("pearson_r"), F.col("r_squared")),
        }
    )


def _with_rates(counts: DataFrame) -> DataFrame:
    def rate(numerator: str, denominator: str) -> str:
        return f"coalesce(try_divide({numerator}, {denominator}), 0d)"

    recall = rate("true_positives", "true_positives + false_negatives")
    misclassified = "false_positives + false_negatives"
    return counts.selectExpr(
        "*",
        f"{rate('true_positives + true_negatives', ' + '.join(CONFUSION_CELLS))} AS accuracy",
        f"{rate('true_positives', 'true_positives + false_positives')} AS trend_precision",
        f"{recall} AS trend_recall",
        f"{rate('2 * true_positives', f'2 * true_positives + {misclassified}')} AS f1_score",
        f"100 * {recall} AS accuracy_percentage",
    )


def _merge_rank_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge counts per group, adding pairs of a trending row and a lower-scored other row."""
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_value")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        counts.withColumn("_beaten", F.sum("n_other").over(preceding))
        .groupBy(*keys)
        .agg(
            F.expr("sum(n_trending) AS n_trending"),
            F.expr("sum(n_other) AS n_other"),
            F.expr("sum(_wins + double(n_trending) * coalesce(_beaten, 0)) AS _wins"),
        )
    )
