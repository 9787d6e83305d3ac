import numpy as np
import pytest
from pyspark.errors import PySparkException

from reachwise.operators import correlation, metrics
from reachwise.operators.ranges import Range
from reachwise.operators.scoring import (
    SCORE_COLUMN,
    align_scale,
    align_to_actual,
    score_linear,
)
from reachwise.schema import WEIGHTS_SCHEMA
from tests.helpers import (
    FEATURE_SCHEMA,
    collect_by_key,
    collect_column,
    frame,
    spark_usage,
)

WEIGHTS_ROW = (
    "Instagram",
    "Image",
    0.5,
    0.25,
    0.25,
    2.0,
    1.0,
    -1.0,
    10.0,
    0.9,
    10,
    "linear",
    "y",
)


def test_segment_without_weights_scores_zero_regardless_of_features(spark):
    rows = [
        (p, "Image", x, 2.0, 3.0, 0.0)
        for p in ("Instagram", "instagram")
        for x in (1.0, None)
    ]
    weights = frame(spark, WEIGHTS_SCHEMA, [WEIGHTS_ROW])
    scored = score_linear(frame(spark, FEATURE_SCHEMA, rows), weights)
    assert [row[-2:] for row in scored.collect()] == [
        (11, 1),
        (None, 1),
        (0, 0),
        (0, 0),
    ]


def test_rejects_missing_columns_and_duplicate_weights(spark):
    posts = frame(spark, FEATURE_SCHEMA, [])
    weights = frame(spark, WEIGHTS_SCHEMA, [WEIGHTS_ROW])
    with pytest.raises(ValueError, match="shares_log_log"):
        score_linear(posts.drop("shares_log_log"), weights)
    with pytest.raises(PySparkException, match="weights twice"):
        score_linear(posts, weights.union(weights))
    with pytest.raises(ValueError, match="views"):
        correlation.correlation_report(posts, [("reach_log", "views")])


@pytest.mark.parametrize(
    ("usual", "actual", "sample_size", "offset"),
    [
        (Range(2.0, 9.0), "actual", None, 0),
        (Range(0.0, 2.0), "actual", None, 0),
        (Range(None, None), "actual", None, 0),
        (Range(2.5, 9.5), "actual", None, 5),
        (Range(2.5, 9.5), "actual", 100, 5),
        (Range(2.5, 9.5), None, None, 4),
    ],
)
def test_scores_shift_only_when_strictly_out_of_range(
    spark, usual, actual, sample_size, offset
):
    scored = frame(
        spark, f"{SCORE_COLUMN} double, actual double", [(1.0, 5.0), (3.0, 9.0)]
    )
    aligned = align_scale(scored, usual, actual, sample_size)
    assert collect_column(aligned, SCORE_COLUMN) == [1 + offset, 3 + offset]
    assert collect_column(aligned, "score_offset") == [offset, offset]


@pytest.mark.parametrize(
    ("actuals", "means"),
    [
        ([0.0, 100.0], [-1, 0, 0.5, 1, 99, 99.5, 101]),
        ([5.0], [4, 5]),
        ([1.0] * 3 + [2.0] * 196 + [3.0] * 2, [1, 2, 2.5, 3]),
    ],
)
def test_rank_based_offset_matches_percentile_based_offset(spark, actuals, means):
    low, high = np.percentile(actuals, [1, 99])
    for mean in means:
        scored = frame(
            spark,
            f"{SCORE_COLUMN} double, actual double",
            [(mean * 1.0, y) for y in actuals],
        )
        offset = align_to_actual(scored, "actual").first().score_offset
        assert offset == pytest.approx(
            0 if low <= mean <= high else np.mean(actuals) - mean
        )


def test_scores_well_within_range_are_aligned_in_single_scan(spark):
    rows = [(None, 1.0), (50.0, None), *((50.0, y * 1.0) for y in range(100))]
    scored = frame(spark, f"{SCORE_COLUMN} double, actual double", rows)
    with spark_usage(spark) as baseline:
        scored.groupBy().sum().collect()
    with spark_usage(spark) as usage:
        aligned = align_to_actual(scored, "actual")
    assert usage.n_jobs == baseline.n_jobs and set(
        collect_column(aligned, "score_offset")
    ) == {0}
    assert (
        align_to_actual(scored.filter("actual IS NULL"), "actual").first().score_offset
        == 0
    )


def test_regression_metrics_match_known_values(spark):
    cases = {
        "shifted": ([11, 12, 13], [1, 2, 3]),
        "loose": ([1, 2, 3, 4], [1, 3, 2, 4]),
        "unrelated": ([1, 2, 1, 2], [1, 1, 2, 2]),
        "met": ([0.1] * 3, [0.1] * 3),
        "missed": ([1, 2, 3], [2, 2, 2]),
    }
    rows = [
        (name, float(p), float(a))
        for name, columns in cases.items()
        for p, a in zip(*columns)
    ]
    scored = frame(
        spark, "name string, p double, a double", [*rows, ("loose", None, 50.0)]
    )
    results = collect_by_key(
        metrics.regression_metrics(scored, "p", "a", ["name"]), "name"
    )
    assert results["shifted"][1:] == pytest.approx(
        (3, -149, 10, 10, 1, 0, "scale_shift"), abs=1e-7
    )
    assert results["loose"][1:] == pytest.approx(
        (4, 0.6, 0.5, 0.5**0.5, 0.8, 0.2, None)
    )
    assert results["unrelated"].warning == "low_correlation"
    assert results["met"][1:] == (3, 1, 0, 0, None, None, None)
    assert (results["missed"].r_squared, results["missed"].pearson_r) == (0, None)


def test_single_class_gives_zero_rates_and_full_confusion_matrix(spark):
    labelled = frame(spark, "actual_trending int, predicted_trending int", [(0, 0)] * 3)
    counts = metrics.classification_metrics(labelled)
    assert tuple(counts.first()) == (0, 0, 0, 3, 1, 0, 0, 0, 0)
    cells = sorted(map(tuple, metrics.confusion_matrix(counts).collect()))
    assert cells == [(0, 0, 3), (0, 1, 0), (1, 0, 0), (1, 1, 0)]


def test_roc_auc_matches_pairwise_reference(spark):
    rng = np.random.default_rng(2)
    labels = rng.integers(0, 2, 500)
    signal = labels + rng.normal(size=500)
    scores = {
        "spread": signal * 1e6,
        "tied": signal.round(),
        "crowded": 5 + signal * 1e-9,
        "constant": np.zeros(500),
    }
    rows = [
        (name, float(s), int(y))
        for name, xs in scores.items()
        for s, y in zip(xs, labels)
    ]
    labelled = frame(
        spark, "name string, score double, label int", [*rows, ("one class", 1.0, 1)]
    )
    results = collect_by_key(
        metrics.roc_auc(labelled, "score", "label", ["name"]), "name"
    )
    assert results["one class"][1:] == (1, 0, 0)
    for name, values in scores.items():
        concordance = np.sign(values[labels == 1, None] - values[labels == 0]) / 2 + 0.5
        assert results[name][1:] == pytest.approx(
            (*concordance.shape, concordance.mean())
        )


@pytest.mark.parametrize(
    ("points", "cells"),
    [
        ([(0.0, 10.0), (0.49, 0.5)], [(2, 1, 1, 0, 10), (20, 1, 1, 0, 10)]),
        ([(3.0, 3.0)] * 2, [(1, 1, 2, 3, 3)]),
        ([], []),
    ],
)
def test_prediction_grid_edge_cases(spark, points, cells):
    grid = metrics.prediction_grid(frame(spark, "p double, a double", points), "p", "a")
    assert sorted(map(tuple, grid.collect())) == cells


def test_correlations_drop_null_and_non_finite_values_pairwise(spark):
    rows = [(1.0, 2.0, 0.1), (2.0, 4.0, 0.1), (3.0, 6.0, 0.1)]
    rows += [(None, 0.0, 7.0), (9.0, np.inf, None)]
    df = frame(spark, "x double, y double, z double", rows).repartition(3)
    results = collect_by_key(
        correlation.correlate(df, [("x", "y"), ("x", "z")]), "col2"
    )
    assert results["y"][2:6] == pytest.approx((3, 1, "very strong", "positive"))
    assert results["z"][2:] == (3, None, None, None, None)
    assert collect_column(
        correlation.correlate(df.limit(0), [("x", "y")]), "n_pairs"
    ) == [0]
