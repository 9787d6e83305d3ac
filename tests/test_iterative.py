import numpy as np
import pytest

from reachwise.operators import iterative
from reachwise.operators.iterative import fit_huber, fit_logistic
from reachwise.queries.inputs import Inputs
from reachwise.queries.trends import logistic_trending_weights
from reachwise.queries.weights import robust_weights
from reachwise.schema import FEATURE_COLUMNS, SEGMENT_COLUMNS, SLOPE_COLUMNS
from tests.helpers import FEATURE_SCHEMA, collect_by_key, frame


def design(group) -> np.ndarray:
    return np.column_stack([np.ones(len(group)), group[list(FEATURE_COLUMNS)]])


def coefficients(fit) -> np.ndarray:
    return np.array([fit[name] for name in ("intercept", *SLOPE_COLUMNS)])


def huber_loss(residuals) -> float:
    abs_residuals = np.abs(residuals)
    return np.where(
        abs_residuals <= 0.5, abs_residuals**2 / 2, 0.5 * (abs_residuals - 0.25)
    ).mean()


def assert_minimal_huber_loss(fits, posts):
    groups = {
        key: rows
        for key, rows in posts.toPandas().groupby(list(SEGMENT_COLUMNS))
        if len(rows) >= 10
    }
    fits = collect_by_key(fits, *SEGMENT_COLUMNS)
    assert fits.keys() == groups.keys()
    for key, rows in groups.items():
        x, y = design(rows), rows.reach_log.to_numpy()
        sqrt_weights = np.ones(len(y))
        for _ in range(2000):
            reference_coefs = np.linalg.lstsq(
                x * sqrt_weights[:, None], y * sqrt_weights, rcond=1e-10
            )[0]
            sqrt_weights = np.sqrt(
                0.5 / np.maximum(np.abs(y - x @ reference_coefs), 0.5)
            )
        fit = fits[key]
        assert fit.n_samples == len(rows)
        assert fit.mean_loss == pytest.approx(
            huber_loss(y - x @ coefficients(fit)), abs=1e-10
        )
        assert fit.mean_loss <= huber_loss(y - x @ reference_coefs) + 1e-9, key


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_robust_weights_minimize_huber_loss(spark, request, tables):
    inputs = Inputs(spark, request.getfixturevalue(tables))
    posts = inputs.usable(inputs.train).select(
        *SEGMENT_COLUMNS, *FEATURE_COLUMNS, "reach_log"
    )
    assert_minimal_huber_loss(robust_weights(spark, inputs.data_dir), posts)


def test_huber_converges_when_nearly_every_row_is_an_outlier(spark, monkeypatch):
    monkeypatch.setattr(iterative, "_PASSES_PER_PHASE", 1)
    rng = np.random.default_rng(5)
    rows = [
        (
            str(group),
            "Image",
            *map(float, 1.5 + 0.2 * rng.normal(size=3)),
            8 * rng.normal(),
        )
        for group in range(40)
        for _ in range(10 + group)
    ]
    posts = frame(spark, FEATURE_SCHEMA, rows)
    assert_minimal_huber_loss(fit_huber(posts), posts)


def test_huber_converges_when_groups_exceed_broadcast_limit(
    spark, tiny_broadcasts, tiny_dir
):
    inputs = Inputs(spark, tiny_dir)
    posts = inputs.usable(inputs.train).select(
        *SEGMENT_COLUMNS, *FEATURE_COLUMNS, "reach_log"
    )
    assert_minimal_huber_loss(fit_huber(posts), posts)


def assert_logistic_optimum(fits, labelled):
    groups = (
        labelled.select("platform", *FEATURE_COLUMNS, "is_trending")
        .toPandas()
        .groupby("platform")
    )
    eligible = {
        key: g for key, g in groups if len(g) >= 10 and g.is_trending.nunique() == 2
    }
    fits = collect_by_key(fits, "platform")
    assert fits.keys() == eligible.keys()
    for platform, rows in eligible.items():
        x = design(rows)
        y = rows.is_trending.to_numpy()
        coefs = coefficients(fits[platform])
        sample_weights = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())
        logits, slopes = x @ coefs, coefs * [0, 1, 1, 1]
        loss = (
            sample_weights @ (np.logaddexp(0, logits) - y * logits)
            + 0.001 * slopes @ slopes
        )
        gradient = (
            x.T @ (sample_weights * (1 / (1 + np.exp(-logits)) - y)) + 0.002 * slopes
        )
        assert (fits[platform].n_samples, fits[platform].n_trending) == (
            len(y),
            y.sum(),
        )
        assert fits[platform].min_loss == pytest.approx(loss, abs=1e-11)
        assert np.abs(gradient).max() < 1e-6


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_logistic_weights_converge_to_zero_gradient(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    labelled = Inputs(spark, data_dir).labelled_train()
    assert_logistic_optimum(logistic_trending_weights(spark, data_dir), labelled)


def test_logistic_weights_are_finite_for_separable_classes(spark):
    rows = [
        ("apart", "Image", x / 3, 1.0, x % 2, float(x > 15))
        for x in map(float, range(20))
    ]
    labelled = frame(spark, FEATURE_SCHEMA, rows).withColumnRenamed(
        "reach_log", "is_trending"
    )
    assert_logistic_optimum(fit_logistic(labelled), labelled)
