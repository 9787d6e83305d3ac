"""Fit weights for losses with no closed-form solution: Huber and logistic regression.

MLlib fits one model per call and supports neither of these exact objectives. Here Newton's method
runs on all groups at once: each step is a weighted least-squares fit, which takes one aggregation
over the cached rows. A step that does not reduce a group's loss is shortened in the next iteration
(backtracking line search).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachwise.frames import cached
from reachwise.operators.lookup import Lookup
from reachwise.operators.moments import (
    PAIRS,
    PREDICTORS,
    VARIABLES,
    select_regression_variables,
    group_moments,
    moments_from_sums,
    solve_least_squares,
)
from reachwise.schema import MIN_SAMPLES, SEGMENT_COLUMNS, SLOPE_COLUMNS

HUBER_THRESHOLD = 0.5
RIDGE = 0.001

# A group has converged when the expected loss reduction of its next step is below this value.
_TOLERANCE = 1e-12
# After this many iterations, the cache is rebuilt with only the rows of unconverged groups.
_PASSES_PER_PHASE = 12
_MIN_DAMPING = 1e-6

# Coefficient "0" is the prediction at the group's mean features, which keeps the sums well scaled.
_TERMS = "0" + PREDICTORS


@dataclass(frozen=True)
class _Loss:
    """A convex per-row loss and its derivatives, as SQL expressions over ``fit`` and ``y``.

    The expressions may also use the group's ``n_rows``, ``mean_target`` and ``damping``. Damping
    decreases towards 0 after accepted steps and increases towards 1 after rejected ones.
    """

    value: str
    slope: str
    curvature: str
    row_weight: str
    ridge: float = 0.0


def fit_huber(
    posts: DataFrame,
    keys: Sequence[str] = SEGMENT_COLUMNS,
    target: str = "reach_log",
    *,
    threshold: float = HUBER_THRESHOLD,
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """Fit a Huber regression per group and return its coefficients and ``mean_loss``.

    The loss is quadratic for residuals up to ``threshold`` and linear beyond, which limits the
    influence of outliers.
    """
    delta, abs_error = f"{threshold}d", "abs(fit - y)"
    loss = _Loss(
        value=f"if({abs_error} <= {delta}, {abs_error} * {abs_error} / 2, {delta} * ({abs_error} - {delta} / 2))",
        slope=f"least(greatest(fit - y, -{delta}), {delta})",
        # The linear region has no curvature. At damping 1 this is the iteratively reweighted
        # least squares (IRLS) step, which never increases the loss.
        curvature=f"if({abs_error} <= {delta}, 1d, damping * {delta} / {abs_error})",
        row_weight="1 / n_rows",
    )
    moments = group_moments(posts, keys, target).filter(f"n_samples >= {min_samples}")
    start = solve_least_squares(moments).withColumn("level", F.col("mean_y"))
    return _minimize(
        select_regression_variables(posts, keys, target), keys, start, loss
    ).select(
        *keys,
        F.expr("n_rows AS n_samples"),
        *SLOPE_COLUMNS,
        "intercept",
        F.expr("loss AS mean_loss"),
    )


def fit_logistic(
    labelled: DataFrame,
    keys: Sequence[str] = ("platform",),
    label: str = "is_trending",
    *,
    ridge: float = RIDGE,
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """Fit a logistic regression for the log-odds of label 1 in each group with both classes.

    ``min_loss`` is the average of the two classes' mean log losses, plus ``ridge`` times the
    squared slopes. This L2 penalty keeps the slopes finite when the classes are separable.
    """
    probability = "(1 / (1 + exp(-fit)))"
    loss = _Loss(
        value="greatest(fit, 0d) - y * fit + log1p(exp(-abs(fit)))",
        slope=f"{probability} - y",
        curvature=f"greatest({probability} * (1 - {probability}), 1e-12d)",
        row_weight="1 / (2 * n_rows * if(y = 1, mean_target, 1 - mean_target))",
        ridge=ridge,
    )
    is_eligible = f"n_samples >= {min_samples} AND cov_yy > 0"
    moments = group_moments(labelled, keys, label).filter(is_eligible)
    start = moments.withColumns(dict.fromkeys(["level", *SLOPE_COLUMNS], F.lit(0.0)))
    return _minimize(
        select_regression_variables(labelled, keys, label), keys, start, loss
    ).select(
        *keys,
        F.expr("n_rows AS n_samples"),
        F.expr("bigint(round(n_rows * mean_target)) AS n_trending"),
        *SLOPE_COLUMNS,
        "intercept",
        F.expr("loss AS min_loss"),
    )


def _minimize(
    rows: DataFrame, keys: Sequence[str], start: DataFrame, loss: _Loss
) -> DataFrame:
    """Minimize the loss until every group converges.

    ``start`` is a moments table that also holds the initial ``level`` and slopes.
    """
    state = Lookup.of(
        start.selectExpr(
            *(f"`{key}`" for key in keys),
            "n_samples AS n_rows",
            "mean_y AS mean_target",
            *(f"mean_{v} AS centre_{v}" for v in PREDICTORS),
            *(
                f"{name} AS best_{term}"
                for term, name in zip(_TERMS, ["level", *SLOPE_COLUMNS])
            ),
            *(f"0d AS step_{term}" for term in _TERMS),
            "double('inf') AS loss",
            "1d AS promise",
            "0.01d AS damping",
        )
    )

    def get_unconverged() -> Lookup:
        return state.narrowed(lambda df: df.filter(f"promise > {_TOLERANCE}d"))

    # Each iteration lowers the loss or at least halves the expected reduction, so every group with
    # finite sums terminates.
    while True:
        with cached(
            get_unconverged().attach_to(rows, keys, "left_semi")
        ) as active_rows:
            for _ in range(_PASSES_PER_PHASE):
                if get_unconverged().frame.isEmpty():
                    return _extract_coefficients(state.frame)
                converged = state.frame.filter(f"promise <= {_TOLERANCE}d")
                updated = _line_search_step(active_rows, keys, get_unconverged(), loss)
                state = Lookup.of(updated.unionByName(converged))
        if not state.frame.filter("NOT promise < double('inf')").isEmpty():
            raise OverflowError("The values of some group are too large to fit")


def _line_search_step(
    rows: DataFrame, keys: Sequence[str], state: Lookup, loss: _Loss
) -> DataFrame:
    """Evaluate each group's step: accept it and compute the next Newton step, or backtrack."""
    trial_sums = state.attach_to(
        _compute_weighted_sums(rows, keys, state, loss), keys, "inner"
    )
    if loss.ridge:
        ridge = f"{loss.ridge}d"
        trial_slopes = {v: f"(best_{v} + step_{v})" for v in PREDICTORS}
        penalty = {
            "tried_loss": f"{ridge} * ({' + '.join(f'{t} * {t}' for t in trial_slopes.values())})"
        }
        penalty |= {f"sum_{v}{v}": f"2 * {ridge}" for v in PREDICTORS}
        penalty |= {
            f"sum_{v}y": f"-2 * {ridge} * {trial_slopes[v]}" for v in PREDICTORS
        }
        trial_sums = trial_sums.withColumns(
            {c: F.expr(f"{c} + {term}") for c, term in penalty.items()}
        )

    newton_step = dict(zip(_TERMS, ["intercept", *SLOPE_COLUMNS]))
    expected_reduction = " + ".join(
        ["intercept * sum_y", *(f"{newton_step[v]} * sum_{v}y" for v in PREDICTORS)]
    )
    evaluated = solve_least_squares(moments_from_sums(trial_sums)).selectExpr(
        "*",
        "tried_loss < loss AS taken",
        # Choose the backtracking factor by quadratic interpolation between the step's endpoints.
        "least(greatest(try_divide(promise, 2 * (tried_loss - loss + promise)), 0.01d), 0.5d) cut",
    )
    updates = {
        **{
            f"best_{term}": f"if(taken, best_{term} + step_{term}, best_{term})"
            for term in _TERMS
        },
        **{
            f"step_{term}": f"if(taken, {newton_step[term]}, cut * step_{term})"
            for term in _TERMS
        },
        "loss": "if(taken, tried_loss, loss)",
        "promise": f"if(taken, {expected_reduction}, cut * promise)",
        "damping": f"if(taken, greatest(damping / 10, {_MIN_DAMPING}d), least(damping / cut, 1d))",
    }
    return evaluated.selectExpr(
        *(
            f"{updates.get(name, f'`{name}`')} AS `{name}`"
            for name in state.frame.columns
        )
    )


def _compute_weighted_sums(
    rows: DataFrame, keys: Sequence[str], state: Lookup, loss: _Loss
) -> DataFrame:
    """Compute each group's trial loss and the weighted least-squares sums for its next step."""
    centred = {v: f"({v} - centre_{v})" for v in PREDICTORS}
    effects = (f"(best_{v} + step_{v}) * {centred[v]}" for v in PREDICTORS)
    prediction = " + ".join(["best_0 + step_0", *effects])
    terms = (
        state.attach_to(rows.filter("y IS NOT NULL"), keys, "inner")
        .selectExpr("*", f"{prediction} AS fit", f"{loss.row_weight} AS row_weight")
        .selectExpr("*", f"{loss.curvature} AS curvature")
        .selectExpr(
            *(f"`{key}`" for key in keys),
            *(f"{centred[v]} AS {v}" for v in PREDICTORS),
            f"-({loss.slope}) / curvature AS y",
            "row_weight * curvature AS weight",
            f"row_weight * ({loss.value}) AS row_loss",
        )
    )
    return terms.groupBy(*keys).agg(
        F.expr("sum(row_loss) AS tried_loss"),
        F.expr("sum(weight) AS n_samples"),
        *(F.expr(f"sum(weight * {v}) AS sum_{v}") for v in VARIABLES),
        *(F.expr(f"sum(weight * {v} * {w}) AS sum_{v}{w}") for v, w in PAIRS),
    )


def _extract_coefficients(state: DataFrame) -> DataFrame:
    centre_offset = " + ".join(f"best_{v} * centre_{v}" for v in PREDICTORS)
    return state.selectExpr(
        "*",
        *(f"best_{v} AS {name}" for v, name in zip(PREDICTORS, SLOPE_COLUMNS)),
        f"best_0 - ({centre_offset}) AS intercept",
    )
