import math

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F
from reachwise.operators import preparation
from reachwise.operators.preparation import AgeScale, PreparationState
from reachwise.operators.ranges import Range, audit_ranges, clip_to_ranges, fit_ranges
from reachwise.queries.inputs import Inputs
from reachwise.schema import PROCESSED_COLUMNS
from tests.helpers import assert_same_rows, collect_column, frame

COUNTS_SCHEMA = "likes long, comments long, shares long"


def test_imputation_uses_interpolated_median_and_is_idempotent(spark):
    rows = [
        (x, None, text) for x, text in zip([1.0, 2.0, 3.0, 4.0], ["", " a", None, "b"])
    ]
    posts = frame(
        spark,
        "x double, empty long, text string",
        [*rows, (None,) * 3, {"x": math.nan}],
    )
    filled = preparation.fill_all_missing(posts, preparation.fit_medians(posts))
    assert collect_column(filled, "x") == [1, 2, 3, 4, 2.5, 2.5]
    assert collect_column(filled, "empty") == [None] * 6
    assert collect_column(filled, "text") == ["", " a", "None", "b", "None", "None"]
    refilled = preparation.fill_all_missing(filled, preparation.fit_medians(filled))
    assert_same_rows(refilled, filled)


def test_density_is_null_one_stddev_below_mean_age(spark):
    posts = frame(
        spark, f"{COUNTS_SCHEMA}, audience_age long", [(1, 2, 3, 20), (10, 20, 11, 40)]
    )
    prepared = preparation.prepare(posts, preparation.fit_preparation_state(posts))
    assert collect_column(prepared, "age_scaled") == [-1, 1]
    assert collect_column(prepared, "engagement_density") == [None, 20.5]
    assert collect_column(prepared, "raw_age_density") == [6 / 21, 1]
    unscaled = preparation.prepare(posts, PreparationState(medians={}))
    assert collect_column(unscaled, "engagement_density") == [6 / 21, 1]


@pytest.mark.parametrize(
    ("age", "scale"), [(0.1, AgeScale(0.1, 1.0)), (None, AgeScale(None, None))]
)
def test_scaling_handles_constant_or_all_null_ages(spark, age, scale):
    posts = frame(spark, "audience_age double", [age] * 33).repartition(4)
    state = preparation.fit_preparation_state(posts)
    assert state.age == scale
    assert set(collect_column(preparation.prepare(posts, state), "age_scaled")) == {
        age and 0.0
    }


def test_steps_with_missing_input_columns_are_skipped(spark):
    posts = frame(spark, COUNTS_SCHEMA, [(1, 2, 3)])
    state = preparation.fit_preparation_state(posts)
    (row,) = preparation.select_model_columns(
        preparation.prepare(posts, state), state
    ).collect()
    assert list(row.asDict()) == [*PROCESSED_COLUMNS[3:6], "engagement_density"]
    assert row.engagement_density == 6


def test_null_timestamp_string_gives_null_calendar_parts(spark):
    posts = frame(spark, "post_timestamp string", ["2025-01-04 23:00:00", None])
    prepared = preparation.prepare(posts, preparation.fit_preparation_state(posts))
    assert collect_column(prepared, "day_of_week") == [5, None]


def test_one_hot_encoding_resolves_column_name_collisions(spark):
    train_df = frame(
        spark, "post_type string", ["Video", "Video", "VIDEO", "Video ", None]
    )
    categories = preparation.fit_categories(train_df, ["post_type"])
    test_df = frame(spark, "post_type string", ["Video", None, "new"])
    encoded = preparation.one_hot(test_df, preparation.indicator_names(categories))
    suffixes = ("none", "video_2", "video", "video_3")
    assert encoded.columns[1:] == [f"post_type_{suffix}" for suffix in suffixes]
    assert [row[1:] for row in encoded.collect()] == [
        (0, 0, 1, 0),
        (1, 0, 0, 0),
        (0, 0, 0, 0),
    ]


def test_sparse_vector_matches_one_hot_columns(spark, awkward_dir, request):
    inputs = Inputs(spark, awkward_dir)
    state = preparation.fit_preparation_state(inputs.train, numbers=[])
    indicator_columns = [
        name for mapping in state.indicators.values() for name in mapping.values()
    ]
    one_hot_df = preparation.one_hot(inputs.test, state.indicators)
    encoded = preparation.add_category_vector(one_hot_df, state.categories)
    for *flags, vector in encoded.select(
        *indicator_columns, preparation.as_ml_vector()
    ).collect():
        assert isinstance(vector, SparseVector) and vector.toArray().tolist() == flags
    request.getfixturevalue("tiny_broadcasts")
    compared_columns = ("post_id", "category_vector.*")
    joined = preparation.add_category_vector(inputs.test, state.categories)
    assert_same_rows(
        joined.select(*compared_columns), encoded.select(*compared_columns)
    )


def test_clipping_preserves_nulls_and_boundary_values(spark):
    ranges = fit_ranges(frame(spark, "x double", [1.0, 5.0, None]), ["x", "absent"])
    posts = frame(spark, "x double", [0.0, 1.0, 5.0, 9.0, None])
    clipped = clip_to_ranges(
        posts, ranges | {"only_in_training": Range(0, 1)}, count_as="changed"
    )
    assert collect_column(clipped, "x") == [1, 1, 5, 5, None]
    assert collect_column(clipped, "changed") == [1, 0, 0, 1, 0]
    assert_same_rows(clip_to_ranges(clipped, ranges), clipped)
    assert tuple(audit_ranges(posts, ranges).first()) == ("x", 1, 5, 0, 9, 1, 1, 1)


def test_column_without_training_range_is_not_clipped(spark):
    ranges = fit_ranges(frame(spark, "x double", [None]), ["x"])
    posts = frame(spark, "x double", [3.0])
    assert tuple(clip_to_ranges(posts, ranges, count_as="changed").first()) == (3, 0)
    assert tuple(audit_ranges(posts, ranges).first()) == (
        "x",
        None,
        None,
        3,
        3,
        0,
        0,
        0,
    )
