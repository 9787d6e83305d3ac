import numpy as np
import pytest

from reachwise.operators.linear import fit_linear, weights_from_moments
from reachwise.operators.moments import group_moments, cumulative_moments
from reachwise.queries.inputs import Inputs
from reachwise.schema import (
    SEGMENT_COLUMNS,
    SLOPE_COLUMNS,
    WEIGHT_COLUMNS,
    WEIGHTS_SCHEMA,
)
from tests.helpers import (
    FEATURE_SCHEMA,
    assert_same_rows,
    collect_by_key,
    frame,
    get_physical_plan,
)


def make_design_matrices() -> dict[str, np.ndarray]:
    """Build a matrix of features and target for each group, covering every feature matrix rank."""
    rng = np.random.default_rng(3)
    a, b, c, noise = 1.5 + 0.2 * rng.normal(size=(4, 60))
    constant = np.full(60, 0.7)
    y = 1 + 2 * a + 3 * b - c + noise
    counts = rng.integers(5, 5000, 60)
    groups = {
        "exact": (a, b, c, 1 + 2 * a + 3 * b - c),
        "noisy": (a, b, c, y),
        "first constant": (constant, b, c, y),
        "last constant": (a, b, constant, y),
        "two constant": (constant, b, constant, y),
        "all constant": (constant, constant, constant, y),
        "constant target": (a, b, c, constant),
        "twins": (a, a, c, y),
        "twins and constant": (a, a, constant, 2 * a),
        "multiples": (a, 2 * a, -3 * a, y),
        "sum of two": (a, b, a + b, y),
        "nearly collinear": (*(np.log1p(np.log1p(counts // k)) for k in (1, 2, 3)), y),
        "unequal scales": (1e-4 * a, b, 1e3 * c, y),
    }
    matrices = {name: np.column_stack(columns) for name, columns in groups.items()}
    matrices["three points"] = matrices["noisy"][np.arange(60) % 3]
    matrices["one hot row"] = matrices["noisy"][np.maximum(np.arange(-30_000, 12), 0)]
    return matrices


def make_posts_df(spark, matrices):
    rows = [
        (name, "Image", *map(float, row))
        for name, matrix in matrices.items()
        for row in matrix
    ]
    return frame(spark, FEATURE_SCHEMA, rows)


@pytest.mark.parametrize("partitions", [1, 7])
def test_fit_matches_minimum_norm_solution_for_every_rank(spark, partitions):
    matrices = make_design_matrices()
    fits = collect_by_key(
        fit_linear(make_posts_df(spark, matrices).repartition(partitions)), "platform"
    )
    assert fits.keys() == matrices.keys()
    for name, matrix in matrices.items():
        shifted = matrix - matrix[0]
        centred = shifted - shifted.mean(axis=0)
        slopes = np.linalg.lstsq(centred[:, :3], centred[:, 3], rcond=1e-10)[0]
        intercept = (matrix[:, 3] - matrix[:, :3] @ slopes).mean()
        variance = centred[:, 3].var()
        r_squared = (
            1 - (centred[:, 3] - centred[:, :3] @ slopes).var() / variance
            if variance
            else 1
        )
        actual = [
            fits[name][column] for column in (*SLOPE_COLUMNS, "intercept", "r_squared")
        ]
        assert actual == pytest.approx(
            [*slopes, intercept, r_squared], rel=1e-7, abs=1e-9
        ), name
        weight_sum = sum(fits[name][weight] for weight in WEIGHT_COLUMNS)
        assert weight_sum == pytest.approx(1 if slopes.any() else 0)


def test_fit_excludes_small_groups_null_keys_and_incomplete_rows(spark):
    points = [tuple(map(float, row)) for row in make_design_matrices()["noisy"]]
    rows = [("ten", "Image", *point) for point in points[:10]]
    rows += [("nine", "Image", *point) for point in points[:9]]
    rows += [(None, "Image", *point) for point in points]
    for name in ("ten", "nine"):
        rows += [
            (name, "Image", None, 1.0, 1.0, 1.0),
            (name, "Image", 1.0, 1.0, 1.0, float("nan")),
        ]
    fits = fit_linear(frame(spark, FEATURE_SCHEMA, rows))
    assert_same_rows(fits, fit_linear(frame(spark, FEATURE_SCHEMA, rows[:10])))
    assert [(fit.platform, fit.n_samples) for fit in fits.collect()] == [("ten", 10)]


def test_empty_input_returns_empty_dataframe_with_weights_columns(spark):
    weights = fit_linear(frame(spark, FEATURE_SCHEMA, []))
    assert weights.columns == WEIGHTS_SCHEMA.names and weights.isEmpty()


def test_fit_fails_fast_and_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="post_type, reach_log"):
        fit_linear(frame(spark, FEATURE_SCHEMA, []).drop("post_type", "reach_log"))


def test_fit_uses_one_shuffle_and_no_python_udfs(spark, tiny_dir):
    inputs = Inputs(spark, tiny_dir)
    plan = get_physical_plan(fit_linear(inputs.usable(inputs.train)))
    assert plan.count("Exchange") == 1 and "partial_covar_pop" in plan
    assert "Python" not in plan and "post_content" not in plan


def test_weights_from_cumulative_moments_match_full_fit(spark):
    posts = make_posts_df(spark, make_design_matrices())
    parts = posts.coalesce(1).selectExpr(
        "*", "monotonically_increasing_id() % 4 AS part"
    )
    pooled = cumulative_moments(
        group_moments(parts, [*SEGMENT_COLUMNS, "part"]), SEGMENT_COLUMNS, "part"
    )
    assert_same_rows(
        weights_from_moments(pooled.filter("part = 3")), fit_linear(posts), 1e-6
    )
