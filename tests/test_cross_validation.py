"""Test cross-validation against a reference least-squares fit on the training folds."""

import numpy as np
import pytest

from reachwise.plans import cross_validation
from reachwise.plans.cross_validation import cross_validate
from reachwise.queries.inputs import Inputs
from reachwise.queries.inputs_sql import TRAIN
from reachwise.queries.weights import cross_validate_weights
from reachwise.schema import FEATURE_COLUMNS, SEGMENT_COLUMNS, SLOPE_COLUMNS
from tests.helpers import collect_by_key, run_sql


def test_out_of_fold_scores_and_metrics_match_least_squares(
    spark, warehouse, awkward_dir
):
    inputs = Inputs(spark, awkward_dir)
    scored = cross_validate(warehouse, inputs.usable(inputs.train)).toPandas()
    posts = run_sql(awkward_dir, f"WITH {TRAIN} FROM train").to_pandas()
    assert sorted(scored.post_id) == sorted(posts.post_id)
    scored = scored.merge(
        posts[["post_id", *FEATURE_COLUMNS]].drop_duplicates("post_id")
    )
    weights = collect_by_key(
        warehouse.read(cross_validation.WEIGHTS_TABLE), *SEGMENT_COLUMNS, "fold"
    )
    metrics = collect_by_key(
        warehouse.read(cross_validation.METRICS_TABLE), *SEGMENT_COLUMNS
    )
    for key, segment in scored.groupby(list(SEGMENT_COLUMNS)):
        for fold, holdout in segment.groupby("fold"):
            train = segment[segment.fold != fold]
            assert (
                set(holdout.n_train) == {len(train)}
                and abs(len(holdout) - len(segment) / 5) < 1
            )
            if len(train) < 10:
                assert holdout.score.isna().all()
                continue
            x = train[list(FEATURE_COLUMNS)].to_numpy()
            y = train.actual.to_numpy()
            centred = (x - x.mean(axis=0)) * (np.ptp(x, axis=0) > 0)
            slopes = np.linalg.lstsq(centred, y - y.mean(), rcond=1e-9)[0]
            expected = (
                holdout[list(FEATURE_COLUMNS)].to_numpy() - x.mean(axis=0)
            ) @ slopes + y.mean()
            fold_weights = weights.pop((*key, fold))
            assert [fold_weights[name] for name in SLOPE_COLUMNS] == pytest.approx(
                slopes, abs=1e-6
            )
            assert holdout.score.to_numpy() == pytest.approx(expected)
        if len(errors := (segment.score - segment.actual).dropna()):
            row = metrics.pop(key)
            variance = segment.actual[errors.index].var(ddof=0)
            expected = (len(errors), errors.abs().mean(), (errors**2).mean() ** 0.5)
            assert (row.n_rows, row.mae, row.rmse) == pytest.approx(expected)
            assert variance < 1e-20 or row.r_squared == pytest.approx(
                1 - row.rmse**2 / variance
            )
    assert weights == metrics == {}


def test_duplicate_posts_are_assigned_to_folds_independently(spark, small_dir):
    folds_by_post = (
        cross_validate_weights(spark, small_dir).toPandas().groupby("post_id").fold
    )
    assert (folds_by_post.nunique()[folds_by_post.size() > 1] > 1).mean() > 0.6


def test_missing_columns_raise_before_writing_tables(spark, warehouse):
    with pytest.raises(ValueError, match="Missing columns: post_id, platform"):
        cross_validate(warehouse, spark.range(3))
    assert warehouse.tables() == []
