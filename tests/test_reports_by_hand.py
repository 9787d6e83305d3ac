"""Tests for time-based and cross-group reports, using cases small enough to verify by hand."""

import math
from datetime import date, datetime
from itertools import product
from operator import mul

import pytest

from reachwise.operators import diagnostics, stability
from reachwise.operators.trends import trend_report
from reachwise.plans.retraining import retrain
from reachwise.schema import (
    FIT_COLUMNS,
    POST_FEED_SCHEMA,
    POSTS_SCHEMA,
    WEIGHT_COLUMNS,
    WEIGHTS_SCHEMA,
    ZSCORE_COLUMNS,
)
from tests.helpers import FEATURE_SCHEMA, collect_by_key, frame

SCHEMA = f"{FEATURE_SCHEMA}, post_timestamp timestamp_ntz"


def make_monthly_posts(
    month: int, slopes: tuple, intercept: float = 0.0
) -> list[tuple]:
    """Build 16 posts, two at each corner of the unit cube, with an exactly linear target."""
    return [
        ("a", "b", *x, intercept + sum(map(mul, x, slopes)), datetime(2023, month, 28))
        for x in list(product([0.0, 1.0], repeat=3)) * 2
    ]


def test_backtest_trains_on_all_prior_months(spark):
    monthly_posts = [
        make_monthly_posts(m, (1, 2, 3), intercept)
        for m, intercept in [(1, 0), (2, 4), (5, 1)]
    ]
    errors = stability.backtest_by_month(frame(spark, SCHEMA, sum(monthly_posts, [])))
    assert {
        month_start: row[3:]
        for month_start, row in collect_by_key(errors, "month_start").items()
    } == {
        date(2023, 2, 1): pytest.approx((16, 16, 4, 4)),
        date(2023, 5, 1): pytest.approx((32, 16, 1, 1)),
    }


def test_drift_is_total_variation_distance_between_weights(spark):
    posts = frame(
        spark,
        SCHEMA,
        make_monthly_posts(3, (2, 1, 1)) + make_monthly_posts(7, (0, -1, 3)),
    )
    rows = collect_by_key(stability.drift_by_quarter(posts), "quarter_start")
    assert rows[date(2023, 1, 1)][3:] == pytest.approx((16, 0.5, 0.25, 0.25, None))
    assert rows[date(2023, 7, 1)][3:] == pytest.approx((16, 0, 0.25, 0.75, 0.5))


def test_transfer_matrix_evaluates_models_across_segments(spark):
    def make_model(platform: str, alpha: float, beta: float, intercept: float) -> dict:
        slopes = {"alpha_raw": alpha, "beta_raw": beta, "gamma_raw": 0.0}
        return {
            "platform": platform,
            "post_type": "b",
            **slopes,
            "intercept": intercept,
        }

    models = [make_model("shifted", 1.0, 0.0, 3.0), make_model("other", 0.0, 1.0, 0.0)]
    weights = frame(spark, WEIGHTS_SCHEMA, [*models, make_model("flat", 0.0, 0.0, 0.5)])
    posts = frame(spark, SCHEMA, make_monthly_posts(1, (1, 0, 0)))
    rows = collect_by_key(stability.transfer_matrix(posts, weights), "model_platform")
    assert rows["shifted"][4:] == pytest.approx((16, 3, 1))
    assert rows["other"][4:] == pytest.approx((16, math.sqrt(0.5), 0))
    assert rows["flat"][4:] == pytest.approx((16, 0.5, None))


def test_segment_grid_supports_high_cardinality_dimensions(spark):
    posts = spark.range(10_500).selectExpr(
        "string(id % 3) AS platform", "string(id) AS post_type"
    )
    status_counts = diagnostics.segment_grid(posts).groupBy("status").count()
    assert dict(status_counts.collect()) == {"too_small": 10_500, "empty": 21_000}


def test_trend_report_explains_top_posts_with_group_weights(spark):
    rows = [
        (*row, f"p{n:02}", row[5])
        for n, row in enumerate(make_monthly_posts(1, (1, 2, -5)))
    ]
    posts = frame(spark, f"{SCHEMA}, post_id string, reach double", rows)
    report = collect_by_key(
        trend_report(posts.withColumnRenamed("platform", "topic"), "topic"), "post_id"
    )
    assert {post_id: row.place for post_id, row in report.items()} == {
        "p06": 1,
        "p14": 2,
    }
    # Half of the 16 values are 1 and half are 0, so each has an absolute z-score of sqrt(15 / 16).
    top_post = report["p06"]
    metric_columns = [*WEIGHT_COLUMNS, *ZSCORE_COLUMNS, "weighted_score"]
    assert [top_post[name] for name in metric_columns] == [
        0.125,
        0.25,
        0.625,
        0.97,
        0.97,
        -0.97,
        -0.24,
    ]
    assert (top_post.group_value, top_post.primary_driver) == ("a", "Shares")


def test_retraining_keeps_saved_weights_on_tie(spark, warehouse):
    base_post = {"post_type": "b", "likes": 1, "comments": 2, "shares": 3, "reach": 0}
    rows = [
        base_post | {"post_id": f"{p}{n}", "platform": p}
        for p in "xyz"
        for n in range(10)
    ]
    posts = frame(spark, POSTS_SCHEMA, rows)
    zero_weights = dict.fromkeys(FIT_COLUMNS, 0) | {"post_type": "b"}
    saved_weights = [
        zero_weights | {"platform": "x"},
        zero_weights | {"platform": "y", "intercept": 2},
    ]
    input_dfs = (
        posts,
        frame(spark, POST_FEED_SCHEMA, []),
        posts,
        frame(spark, WEIGHTS_SCHEMA, saved_weights),
    )
    report = retrain(warehouse, *input_dfs).select(
        "platform", "saved_rmse", "new_rmse", "chosen"
    )
    expected = [("x", 0, 0, "saved"), ("y", 2, 0, "new"), ("z", None, 0, "new")]
    assert sorted(report.collect()) == expected
