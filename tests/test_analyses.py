"""Test effects, forecasts, drift and retraining against NumPy and hand-computed results."""

import math
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from reachwise.operators.drift import distribution_drift
from reachwise.operators.effects import fit_creator_and_campaign_effects
from reachwise.operators.forecast import forecast_reach
from reachwise.queries import scores, trends
from reachwise.schema import COUNT_COLUMNS, POST_FEED_SCHEMA, SEGMENT_COLUMNS
from tests.helpers import collect_by_key, frame


def read_posts(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet").fillna(
        dict.fromkeys(SEGMENT_COLUMNS, "None")
    )


def test_effects_match_dense_ridge_regression(spark, tiny_dir):
    posts = read_posts(tiny_dir, "train_posts")
    posts = posts.fillna({"reach": posts.reach.median()}).query("reach >= 0")
    y = np.log1p(posts.reach)
    residuals = y - y.groupby([posts.platform, posts.post_type]).transform("mean")
    entity_ids = {"creator": posts.influencer_id, "campaign": posts.campaign_id}
    design = (
        pd.concat(
            {kind: pd.get_dummies(ids) for kind, ids in entity_ids.items()}, axis=1
        )
        * 1.0
    )
    effects = np.linalg.solve(
        design.T @ design + np.eye(design.shape[1]), design.T @ residuals
    )
    actual = collect_by_key(
        trends.creator_campaign_effects(spark, tiny_dir), "kind", "entity_id"
    )
    assert len(actual) == len(effects)
    for key, n_rows, effect in zip(design.columns, design.sum(), effects):
        assert actual[key][2:] == pytest.approx((n_rows, math.exp(effect)), rel=1e-8)


def test_fits_campaign_effects_when_creator_ids_are_null(spark):
    schema = (
        "platform string, influencer_id string, campaign_id string, reach_log double"
    )
    posts = frame(spark, schema, [("a", None, "x", 4.0), ("a", None, None, 0.0)])
    actual = fit_creator_and_campaign_effects(posts, keys=["platform"]).collect()
    assert actual == [("campaign", "x", 1, 1.0)]


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_forecasts_match_row_level_least_squares(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    feed = read_posts(data_dir, "post_feed").sort_values(["measured_at", "delivery_id"])
    feed["age_hours"] = (
        feed.measured_at - feed.post_timestamp
    ).dt.total_seconds() / 3600
    feed = feed[(feed[["age_hours", *COUNT_COLUMNS, "reach"]] >= 0).all(axis=1)]
    early, settled = (
        feed.query(age_filter)
        .drop_duplicates("post_id", keep="last")
        .set_index("post_id")
        for age_filter in ("age_hours <= 24", "age_hours >= 72")
    )
    expected = early.join(settled.reach.rename("settled_reach")).assign(
        forecast_reach_log=np.nan
    )
    for _, segment in expected.groupby(list(SEGMENT_COLUMNS)):
        x = pd.concat(
            [segment.age_hours, np.log1p(np.log1p(segment[list(COUNT_COLUMNS)]))],
            axis=1,
        )
        y = np.log1p(segment.settled_reach.dropna())
        if len(y) >= 10:
            centred = x - x.loc[y.index].mean()
            slopes = np.linalg.lstsq(centred.loc[y.index], y - y.mean(), 1e-7)[0]
            expected.loc[segment.index, "forecast_reach_log"] = (
                y.mean() + centred @ slopes
            )
    actual = (
        scores.early_reach_forecast(spark, data_dir).toPandas().set_index("post_id")
    )
    pd.testing.assert_frame_equal(
        actual.sort_index(),
        expected[actual.columns].sort_index(),
        check_dtype=False,
        rtol=1e-8,
    )


def test_forecast_handles_collinear_counts_and_dst_transition(spark):
    def make_feed_record(post_id: int, day: int, likes: int, reach: int) -> dict:
        published_at = datetime(2024, 3, 9, 12)
        timestamps = {
            "post_timestamp": published_at,
            "measured_at": published_at.replace(day=day),
        }
        counts = {"likes": likes, "comments": likes, "shares": 0, "reach": reach}
        return {
            "delivery_id": 100 * day + post_id,
            "post_id": f"{post_id}",
            **timestamps,
            **counts,
        }

    feed = [make_feed_record(n, 10, 9 * (n % 2), 0) for n in range(11)]
    feed += [make_feed_record(n, 12, 500, [4, 99][n % 2]) for n in range(10)]
    rows = collect_by_key(
        forecast_reach(frame(spark, POST_FEED_SCHEMA, feed)), "post_id"
    )
    assert rows["1"][1:] == pytest.approx(("None", "None", 1001, 24, 99, math.log(100)))
    assert rows["10"][4:] == pytest.approx((24, None, math.log(5)))


def test_drift_matches_hand_computed_values(spark):
    train = [("same", 1), ("same", 2), ("same", 2), ("same", 9), ("gone", 1)] + [
        ("far", 1)
    ] * 9
    test = [("same", 2), ("same", 10**12), ("same", -1), ("gone", None)] + [
        ("far", 2)
    ] * 9
    dfs = (frame(spark, "key string, likes long", rows) for rows in (train, test))
    rows = collect_by_key(distribution_drift(*dfs, ["likes"], ["key"]), "key")
    assert {key: row[2:] for key, row in rows.items()} == {
        "same": (4, 2, 0.5, 0),
        "gone": (1, 0, None, None),
        "far": (9, 9, 1.0, 1),
    }


def test_trend_report_validates_and_accepts_custom_grouping_column(spark, tiny_dir):
    with pytest.raises(ValueError, match="Missing columns: region"):
        trends.trend_report_by_group(spark, tiny_dir, "region")
    report = trends.trend_report_by_group(spark, tiny_dir, "audience_gender").toPandas()
    assert set(report.group_value) == {"Female", "Male", "Other", "None"}
