"""Test that validation reports computed from shared scans match those computed separately."""

import numpy as np
import pytest

from reachwise.operators import metrics
from reachwise.operators.diagnostics import find_missing_segments
from reachwise.operators.preparation import (
    add_features,
    fit_medians,
    fit_medians_and_ranges,
)
from reachwise.operators.quantiles import RankSearch
from reachwise.operators.ranges import Range, fit_ranges
from reachwise.operators.scoring import SCORE_COLUMN, ScoreSpread
from reachwise.queries.inputs import MEASURES, Inputs
from tests.helpers import assert_same_rows, frame, spark_usage

FLAGS = {"reach_log": "actual_trending", SCORE_COLUMN: "predicted_trending"}


@pytest.mark.parametrize("percentile", [0.5, 1.5, 30, 50, 98.5, 99.5])
def test_offset_from_quantile_bounds_matches_exact_percentile_range(spark, percentile):
    rng = np.random.default_rng(3)
    groups = rng.integers(4, size=2000)
    actual = rng.normal(groups, 1.0)
    score = float(np.percentile(actual, percentile))
    rows = [(int(group), float(value), score) for group, value in zip(groups, actual)]
    scored = frame(spark, f"key int, actual double, {SCORE_COLUMN} double", rows)
    search = RankSearch.start(
        scored, ["actual", SCORE_COLUMN], [0, 0.1, 0.9, 1], ["key"]
    )
    spread = ScoreSpread.of(search, "actual")
    with spark_usage(spark) as usage:
        offset = spread.offset(scored)
    assert offset == pytest.approx(
        0 if 1 <= percentile <= 99 else actual.mean() - score
    )
    assert (usage.n_jobs == 0) == (30 <= percentile <= 50)
    assert spread.bounds(100.0) == (actual.min(), score + 100)


def test_observed_grid_matches_prediction_grid_with_all_cells_populated(spark):
    exprs = ("double(id % 997) AS actual", "double(nullif(id * id % 1009, 4)) AS score")
    scored = spark.range(0, 100_000, 1, 7).selectExpr(*exprs)
    bounds = (0.0, 1008.0)
    aggregated = scored.agg(metrics.grid_aggregate("score", "actual", bounds))
    expected = metrics.prediction_grid(scored, "score", "actual")
    assert expected.count() == metrics.GRID_BINS**2
    assert_same_rows(metrics.grid_from_observation(aggregated, bounds), expected)


def test_medians_and_ranges_are_computed_in_single_scan(spark, small_dir):
    posts = Inputs(spark, small_dir).train
    with spark_usage(spark) as usage:
        result = fit_medians_and_ranges(posts, MEASURES)
    assert result == (fit_medians(posts, MEASURES), fit_ranges(add_features(posts)))
    assert usage.read_rows == posts.count()


def test_ranges_ignore_sentinel_and_null_counts(spark):
    rows = [
        (-1, -1, None, 4),
        (3, -1, None, 6),
        (-1, None, None, None),
        (2**40 + 1, -1, None, 9),
    ]
    posts = frame(spark, "likes long, comments long, shares long, reach long", rows)
    medians, ranges = fit_medians_and_ranges(posts, ["reach", "shares"])
    assert medians == {"reach": 6, "shares": None}
    assert ranges == fit_ranges(add_features(posts))
    assert ranges["comments_log_log"] == ranges["shares_log_log"] == Range(None, None)
