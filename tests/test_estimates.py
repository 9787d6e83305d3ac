"""Tests that approximate queries match exact results within their stated error bounds."""

import math

import numpy as np
import pytest

from reachwise.operators.bootstrap import bootstrap_weights
from reachwise.operators.diagnostics import estimate_distinct
from reachwise.queries import (
    evaluation,
    evaluation_sql,
    features,
    profiles,
    trends,
    weights,
)
from reachwise.queries.inputs import Inputs
from reachwise.schema import (
    COUNT_COLUMNS,
    FEATURE_COLUMNS,
    NUMERIC_COLUMNS,
    SEGMENT_COLUMNS,
)
from tests.helpers import assert_same_rows, collect_by_key, run_sql


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(estimate, values, fraction):
    sorted_values, n = sorted(values), len(values)
    min_rank = min(max(math.floor((fraction - 0.001) * n), 1), n)
    max_rank = min(math.ceil((fraction + 0.001) * n) + 1, n)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approx_medians_are_within_rank_error(spark, data_dir):
    posts = run_sql(data_dir, "SELECT * FROM train_posts").to_pandas()
    actual = collect_by_key(
        features.approx_training_medians(spark, data_dir), "column_name"
    )
    assert set(actual) == set(NUMERIC_COLUMNS)
    for name, row in actual.items():
        assert row.n_values == posts[name].count()
        assert_near_rank(row.approx_median, posts[name].dropna(), 0.5)


def test_trending_labels_use_approx_thresholds(spark, data_dir):
    labelled = trends.approx_label_trending(spark, data_dir)
    exact = trends.label_trending(spark, data_dir)
    assert_same_rows(*(df.drop("threshold", "is_trending") for df in (labelled, exact)))
    for _, rows in labelled.toPandas().groupby(list(SEGMENT_COLUMNS)):
        (threshold,) = rows.threshold.unique()
        assert rows.is_trending.tolist() == (rows.reach_log >= threshold).tolist()
        if rows.reach_log.count():
            assert_near_rank(threshold, rows.reach_log.dropna(), 0.9)


def test_approx_cutoffs_are_within_rank_error(spark, data_dir):
    scored = evaluation.scored_test_posts(spark, data_dir)
    assert_same_rows(scored, run_sql(data_dir, evaluation_sql.SCORED_TEST_POSTS))
    segments = scored.toPandas().groupby(list(SEGMENT_COLUMNS))
    cutoffs = evaluation.approx_validation_cutoffs(spark, data_dir)
    actual = collect_by_key(cutoffs, *SEGMENT_COLUMNS, "measure", "pct")
    assert len(actual) == 6 * segments.ngroups and {key[3] for key in actual} == {
        1,
        90,
        99,
    }
    for (platform, post_type, measure, pct), row in actual.items():
        values = segments.get_group((platform, post_type))[measure]
        assert row.n_rows == len(values)
        assert_near_rank(row.cutoff, values, pct / 100)


def test_approx_coverage_matches_exact_counts(spark, data_dir):
    posts = run_sql(data_dir, "SELECT * FROM train_posts").to_pandas()
    segments = posts.fillna(dict.fromkeys(SEGMENT_COLUMNS, "None")).groupby(
        list(SEGMENT_COLUMNS)
    )
    actual = collect_by_key(
        profiles.approx_segment_coverage(spark, data_dir), *SEGMENT_COLUMNS
    )
    assert len(actual) == segments.ngroups
    for key, rows in segments:
        expected = [
            len(rows),
            *rows[["post_id", "influencer_id", "campaign_id"]].nunique(),
        ]
        assert list(actual[key][2:]) == expected


def test_distinct_estimates_ignore_duplicates_and_partitioning(spark):
    unique_df = spark.range(0, 150_000, 1, 1).selectExpr(
        "'a' AS key", "string(id) AS value"
    )
    duplicated_df = unique_df.union(unique_df).union(unique_df).repartition(5)
    actual = [
        estimate_distinct(df, {"value": "n"}, ["key"]).first().n
        for df in (unique_df, duplicated_df)
    ]
    assert actual[0] == actual[1] == pytest.approx(150_000, rel=0.03)


def compute_relative_slopes(matrix: np.ndarray) -> np.ndarray:
    centred = matrix - matrix.mean(axis=0)
    slopes = np.abs(np.linalg.lstsq(centred[:, :3], centred[:, 3], rcond=None)[0])
    return slopes / slopes.sum()


def test_bootstrap_errors_match_numpy_resampling(spark, data_dir):
    inputs = Inputs(spark, data_dir)
    rng = np.random.default_rng(11)
    posts = (
        inputs.usable(inputs.train)
        .select(*SEGMENT_COLUMNS, *FEATURE_COLUMNS, "reach_log")
        .toPandas()
    )
    actual = collect_by_key(
        weights.bootstrap_weight_errors(spark, data_dir), *SEGMENT_COLUMNS, "metric"
    )
    sizes = posts.groupby(list(SEGMENT_COLUMNS)).size()
    assert len(actual) == 3 * (sizes >= 10).sum() and (sizes >= 200).any()
    assert all(0 <= row.std_error <= 1 for row in actual.values())
    for key, rows in posts.groupby(list(SEGMENT_COLUMNS)):
        if len(rows) >= 200:
            matrix = rows.iloc[:, 2:].to_numpy()
            refits = [
                compute_relative_slopes(rng.choice(matrix, len(matrix)))
                for _ in range(2000)
            ]
            metric_rows = [actual[(*key, metric)] for metric in COUNT_COLUMNS]
            assert [row.weight for row in metric_rows] == pytest.approx(
                compute_relative_slopes(matrix)
            )
            assert [row.std_error for row in metric_rows] == pytest.approx(
                np.std(refits, 0), rel=0.3
            )


def test_bootstrap_errors_depend_on_seed_but_not_partitioning(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    posts = inputs.usable(inputs.train)
    errors = bootstrap_weights(posts).toArrow()
    assert_same_rows(bootstrap_weights(posts.repartition(6)), errors)
    with pytest.raises(AssertionError, match="std_error"):
        assert_same_rows(bootstrap_weights(posts, seed=1), errors)
