"""Test single-task and distributed trees, using an exhaustive split search as the reference."""

import math

import numpy as np
import pytest

from reachwise.operators import forests, voting
from reachwise.operators.forests import ForestSettings, out_of_bag
from reachwise.operators.trees import SplitRule, apply_trees, grow_trees
from tests.helpers import FEATURE_SCHEMA, frame


def find_best_split(x, y):
    """Return the best (gain, feature index, threshold), or ``None`` if all features are constant."""
    splits = []
    for feature_index, values in enumerate(x):
        distinct = np.unique(values)
        for threshold in (distinct[1:] + distinct[:-1]) / 2:
            children = (y[values > threshold], y[values <= threshold])
            gain = len(y) * y.var() - sum(
                len(child) * child.var() for child in children
            )
            splits.append((gain, feature_index, threshold))
    return max(splits, default=None)


def fit_exhaustive_tree(x, y, depth, gains):
    fitted = np.full(len(y), y.mean())
    if depth and (split := find_best_split(x, y)):
        gain, feature_index, threshold = split
        gains[feature_index] += gain
        for mask in (x[feature_index] > threshold, x[feature_index] <= threshold):
            fitted[mask] = fit_exhaustive_tree(x[:, mask], y[mask], depth - 1, gains)
    return fitted


@pytest.mark.parametrize("depth", [0, 1, 4, math.inf])
def test_batched_trees_match_exhaustive_search_on_bootstrap_samples(depth):
    rng = np.random.default_rng(0)
    x = rng.integers(0, [70, 4, 5], (500, 3)).T / 7
    y = np.sin(x[0]) * x[1] + 0.3 * x[2] + rng.normal(size=500)
    sample_counts = rng.multinomial(500, np.full(500, 1 / 500), 3)
    trees, actual_gains, _ = grow_trees(x, y, sample_counts, SplitRule(depth), rng)
    for tree_index, counts in enumerate(sample_counts):
        row_indices = np.repeat(np.arange(500), counts)
        expected_gains = np.zeros(3)
        expected = fit_exhaustive_tree(
            x[:, row_indices], y[row_indices], depth, expected_gains
        )
        assert apply_trees(trees, 3, x[:, row_indices])[:, tree_index] == pytest.approx(
            expected
        )
        assert actual_gains[tree_index].sum() == pytest.approx(expected_gains.sum())
        assert depth > 1 or actual_gains[tree_index] == pytest.approx(expected_gains)


def test_constant_target_is_never_split():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(2, 300))
    sample_counts = rng.integers(1, 9, (1, 300))
    trees, gains, _ = grow_trees(x, np.full(300, 0.1), sample_counts, SplitRule(9), rng)
    assert gains.tolist() == [[0, 0]] and set(apply_trees(trees, 1, x).flat) == {0.1}


def test_tree_splits_on_zero_gain_and_adjacent_floats():
    next_float = np.nextafter(1.0, 2)
    x = np.array([[0, 0, 1, 1], [1, next_float, 1, next_float]])
    y = np.array([0.0, 1, 1, 0])
    trees, *_ = grow_trees(
        x, y, np.ones((1, 4), int), SplitRule(), np.random.default_rng(0)
    )
    assert apply_trees(trees, 1, x)[:, 0].tolist() == y.tolist()


def test_grow_trees_handles_max_rows_per_task():
    x = np.arange(forests.ROWS_PER_TASK, dtype=float)[None]
    y = 1.0 * (x[0] > 1234)
    sample_counts = np.ones(x.shape, int)
    trees, *_ = grow_trees(x, y, sample_counts, SplitRule(), np.random.default_rng(0))
    assert (apply_trees(trees, 1, x)[:, 0] == y).all()


def test_duplicate_features_share_importance_evenly():
    x = np.tile(np.arange(20.0), (2, 1))
    sample_counts = np.ones((200, 20), int)
    gains = grow_trees(
        x, x[0], sample_counts, SplitRule(3), np.random.default_rng(0)
    ).gains
    assert gains.sum(axis=0) / gains.sum() == pytest.approx([0.5, 0.5], abs=0.1)


def test_distributed_trees_fit_in_bag_rows_exactly(spark, monkeypatch):
    monkeypatch.setattr(forests, "ROWS_PER_TASK", 120)
    monkeypatch.setattr(voting, "POINTS_PER_BLOCK", 90)
    rng = np.random.default_rng(2)
    x = rng.uniform(size=(500, 3))
    rows = [
        ("Wide", "", *features, features.sum(), f"{n}") for n, features in enumerate(x)
    ]
    rows += [("Alike", "", 1.0, 1.0, 1.0, y, "") for y in rng.uniform(size=400)]
    rows += [
        ("Narrow", "", *features, features[0], f"n{n}")
        for n, features in enumerate(x[:12])
    ]
    posts = frame(spark, f"{FEATURE_SCHEMA}, post_id string", rows)
    predictions = out_of_bag(
        posts, target="reach_log", settings=ForestSettings(n_trees=12)
    )
    pdf = predictions.toPandas().set_index("platform")
    unique = pdf.drop("Alike").fillna(0)
    expected_sums = (
        unique.n_oob * unique.out_of_bag + (12 - unique.n_oob) * unique.reach_log
    )
    assert len(pdf) == len(rows) and np.allclose(12 * unique.fitted, expected_sums)
    assert (pdf.out_of_bag - pdf.reach_log)["Wide"].abs().mean() < 0.1
    assert pdf.fitted["Alike"].tolist() == pytest.approx([0.5] * 400, abs=0.04)


def predict_exhaustive_tree(x, y, depth, x_test):
    predictions = np.full(x_test.shape[1], y.mean())
    if depth and (split := find_best_split(x, y)):
        _, feature_index, threshold = split
        for compare in (np.greater, np.less_equal):
            train_mask = compare(x[feature_index], threshold)
            test_mask = compare(x_test[feature_index], threshold)
            predictions[test_mask] = predict_exhaustive_tree(
                x[:, train_mask], y[train_mask], depth - 1, x_test[:, test_mask]
            )
    return predictions
