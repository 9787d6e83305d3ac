"""Tests for full-size forest queries, checked exactly where possible and by holdout accuracy otherwise."""

import math

import numpy as np
import pytest
from reachwise.queries import trends
from reachwise.queries.inputs_sql import (
    PREDICTION,
    TEST,
    TRAIN,
    fitted,
    with_trending_flag,
)
from reachwise.queries.weights_sql import LINEAR_WEIGHTS
from reachwise.schema import (
    FEATURE_COLUMNS,
    SEGMENT_COLUMNS,
    SLOPE_COLUMNS,
    WEIGHT_COLUMNS,
)
from tests.helpers import run_sql

KEYS = list(SEGMENT_COLUMNS)


@pytest.fixture(scope="module")
def linear(small_dir):
    return run_sql(small_dir, LINEAR_WEIGHTS).to_pandas().set_index(KEYS).sort_index()


@pytest.fixture(scope="module")
def held_out(small_dir):
    """Return usable test posts with their label, linear score and training engagement rate statistics."""
    sql = f"""
        WITH {TRAIN}, {TEST}, rates AS (
            SELECT platform, post_type, avg(engagement_rate) AS usual,
                min(engagement_rate) AS lowest, max(engagement_rate) AS highest
            FROM train GROUP BY ALL HAVING count(*) >= 10
        )
        SELECT *, {PREDICTION} AS linear_score
        FROM {with_trending_flag("test", "reach_log", "is_trending")}
        LEFT JOIN rates USING (platform, post_type)
        LEFT JOIN {fitted("train")} USING (platform, post_type)
        ORDER BY post_id"""
    return run_sql(small_dir, sql).to_pandas()


def assert_valid_forest_weights(weights, linear_weights):
    weights = weights.toPandas().set_index(KEYS).sort_index()
    assert weights.n_samples.equals(linear_weights.n_samples)
    raw_weights = weights[list(SLOPE_COLUMNS)]
    weight_sums = weights[list(WEIGHT_COLUMNS)].sum(axis=1)
    assert (raw_weights >= 0).all().all() and (
        raw_weights.sum(axis=1) <= 1 + 1e-9
    ).all()
    assert weight_sums.tolist() == pytest.approx(
        (raw_weights.sum(axis=1) > 0).astype(float).tolist()
    )
    metadata = weights[["intercept", "model_type", "target_col"]].drop_duplicates()
    assert metadata.values.tolist() == [[0, "rf", "engagement_rate"]]
    assert weights.r_squared.max() <= 1
    assert weights.r_squared @ weights.n_samples / weights.n_samples.sum() >= 0.25
    return weights


def fit_reference_forest(x, y, n_trees):
    """Fit fully grown trees node by node and return the fitted values and feature importances."""
    rng = np.random.default_rng(0)
    predictions = np.zeros(len(y))
    importances = np.zeros(len(x))
    for _ in range(n_trees):
        nodes = [(rng.integers(len(y), size=len(y)), np.arange(len(y)))]
        gains = np.zeros(len(x))
        while nodes:
            in_bag, node_rows = nodes.pop()
            sorted_rows = in_bag[x[:, in_bag].argsort()]
            n_left = np.arange(1, len(in_bag))
            values = np.take_along_axis(x, sorted_rows, axis=1)
            residual_sums = (y[sorted_rows] - y[in_bag].mean()).cumsum(axis=1)[:, :-1]
            gain = (
                residual_sums**2
                / (n_left - n_left**2 / len(in_bag))
                * (np.diff(values) > 0)
            )
            if gain.max(initial=0) < 1e-20:
                predictions[node_rows] += y[in_bag].mean() / n_trees
                continue
            jittered = gain * rng.uniform(1, 1.000001, (len(x), 1))
            feature_idx, split_idx = np.unravel_index(jittered.argmax(), gain.shape)
            gains[feature_idx] += gain[feature_idx, split_idx]
            right_mask = (
                x[feature_idx] > values[feature_idx, split_idx : split_idx + 2].mean()
            )
            nodes += [
                (in_bag[mask[in_bag]], node_rows[mask[node_rows]])
                for mask in (right_mask, ~right_mask)
            ]
        importances += gains / gains.sum()
    return predictions, importances


def test_classifier_meets_minimum_auc_on_held_out_posts(spark, small_dir, held_out):
    predicted = trends.predict_trending(spark, small_dir).orderBy("post_id").toPandas()
    probability = predicted.trending_probability
    assert (
        predicted.post_id.equals(held_out.post_id) and probability.between(0, 1).all()
    )
    assert predicted.predicted_trending.eq(probability > 0.5).all()
    positives, negatives = (
        probability[held_out.is_trending == label].to_numpy() for label in (1, 0)
    )
    assert (positives[:, None] > negatives).mean() >= 0.8


def test_classifier_metrics_match_confusion_matrix(spark, small_dir):
    n_rows = run_sql(small_dir, f"WITH {TRAIN} SELECT 1 FROM train").num_rows
    row = trends.trending_classifier_metrics(spark, small_dir).first()
    tp, fp, fn, tn = row[2:6]
    assert (row.n_train + row.n_test, row.n_test) == (n_rows, math.ceil(n_rows / 5))
    assert row.accuracy == pytest.approx((tp + tn) / row.n_test)
    assert row.trend_precision == pytest.approx(tp / (tp + fp))
    assert row.trend_recall == pytest.approx(tp / (tp + fn))
    assert row.roc_auc >= 0.8


def test_feature_importances_are_ranked_and_sum_to_one(spark, awkward_dir):
    ranking = (
        trends.trending_feature_importance(spark, awkward_dir)
        .orderBy("place")
        .toPandas()
    )
    assert set(ranking.feature) == set(FEATURE_COLUMNS) and ranking.place.tolist() == [
        1,
        2,
        3,
    ]
    assert ranking.importance.is_monotonic_decreasing
    assert ranking.importance.sum() == pytest.approx(1)
