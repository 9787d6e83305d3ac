"""Tests for random forest storage and shuffle costs, and that batching does not change results."""

import tracemalloc

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reachwise.operators import forests, trees, voting
from reachwise.operators.forests import (
    ForestSettings,
    fit_forests,
    train_forests,
    out_of_bag,
)
from reachwise.operators.trees import LEAF, NODE, SplitRule, apply_trees, grow_trees
from reachwise.schema import FEATURE_COLUMNS
from tests.helpers import assert_same_rows, get_physical_plan, spark_usage

STUMP = np.array([(0, 0.5, 2, 1), (LEAF, 7, 0, 0), (LEAF, 3, 0, 0)], NODE)


def make_grid_posts(spark, n_rows: int, side: int = 20):
    """Build one segment of posts with features on a 3D grid, repeating after side**3 rows."""
    features = (
        f"double(id DIV {side**axis} % {side}) AS {name}"
        for axis, name in enumerate(FEATURE_COLUMNS)
    )
    rate = f"id % {side} + pmod(hash(id), 1000) / 1000d AS engagement_rate"
    key_exprs = ("string(id) AS post_id", "'Grid' AS platform", "'Image' AS post_type")
    return spark.range(n_rows).selectExpr(*key_exprs, *features, rate)


def test_vote_grouped_map_input_has_no_array_columns(spark):
    posts = make_grid_posts(spark, 50)
    model = train_forests(posts, settings=ForestSettings(n_trees=2))
    votes = model.votes(
        posts.withColumnsRenamed({name: f"_{name}" for name in FEATURE_COLUMNS})
    )
    plan_node = votes._jdf.queryExecution().analyzed()
    while plan_node.nodeName() != "FlatMapGroupsInArrow":
        plan_node = plan_node.children().head()
    assert "array<" not in plan_node.child().schema().catalogString()
    assert votes.filter("n_votes = 2").count() == 50


def test_packed_full_tree_is_under_half_its_unpacked_size():
    rng = np.random.default_rng(0)
    x = np.log1p(rng.integers(0, 300, (3, 5_000)))
    y = rng.normal(size=5_000)
    packed = grow_trees(x, y, np.ones((1, 5_000), int), SplitRule(), rng).nodes
    _, unique_indices, counts = np.unique(
        x, axis=1, return_index=True, return_counts=True
    )
    assert len(packed) < (2 * len(unique_indices) - 1) * NODE.itemsize / 2
    assert (apply_trees(packed, 1, x)[:, 0] == y)[unique_indices[counts == 1]].all()


def test_apply_trees_supports_unpacked_nodes():
    assert apply_trees(STUMP.tobytes(), 1, np.array([[0.5, 0.6]])).tolist() == [
        [3],
        [7],
    ]


def test_batched_voting_matches_unbatched_exactly(spark, monkeypatch):
    monkeypatch.setattr(voting, "POINTS_PER_BLOCK", 200)
    posts = make_grid_posts(spark, 500, side=8)
    settings = ForestSettings(n_trees=9)
    expected = out_of_bag(posts, settings=settings).toArrow()
    monkeypatch.setattr(voting, "BYTES_PER_WAVE", 1)
    monkeypatch.setattr("reachwise.session.MOST_WAVES", 3)
    add_votes, calls = voting._add_votes, []
    monkeypatch.setattr(
        voting, "_add_votes", lambda *args: calls.append(args) or add_votes(*args)
    )
    assert_same_rows(out_of_bag(posts, settings=settings), expected, tolerance=0)
    assert len(calls) == 3


def test_large_segments_train_in_batches_without_shuffling_every_draw(
    spark, monkeypatch
):
    monkeypatch.setattr(forests, "ROWS_PER_TASK", 4_000)
    posts = make_grid_posts(spark, 8_000)
    settings = ForestSettings(n_trees=30, max_depth=4)
    with spark_usage(spark) as usage:
        unbatched = train_forests(posts, settings=settings)
    assert (
        usage.shuffled_rows < 8_000 * 30 / 3
        and unbatched.segments.first().n_crown_nodes == 30
    )
    monkeypatch.setattr(forests, "DRAWS_PER_WAVE", 8_000 * 10)
    batched = train_forests(posts, settings=settings)
    assert_same_rows(
        batched.trees.drop("gains"), unbatched.trees.drop("gains"), tolerance=1e-12
    )


def test_scoring_shuffles_few_bytes_per_node(spark):
    posts = make_grid_posts(spark, 8_000)
    model = train_forests(posts, settings=ForestSettings(n_trees=8))
    with spark_usage(spark) as usage:
        assert model.predict(make_grid_posts(spark, 10), "rate").dropna().count() == 10
    assert usage.shuffled_bytes < 6 * (2 * 0.632 * 8_000 * 8)


def test_pack_tree_accepts_any_node_order_and_rejects_cycles():
    assert apply_trees(trees.pack_tree(STUMP), 1, np.array([[0.5, 0.6]])).tolist() == [
        [3],
        [7],
    ]
    with pytest.raises(ValueError, match="twice"):
        trees.pack_tree(np.array([(0, 0.5, 0, 1), (LEAF, 7, 0, 0)], NODE))


def test_z_order_cell_join_ranks_each_feature_once(spark):
    posts_with_cells = voting._with_z_order_cells(
        make_grid_posts(spark, 100), ["platform"], FEATURE_COLUMNS
    )
    joined = posts_with_cells.join(spark.range(5).toDF("_cell"), "_cell")
    assert get_physical_plan(joined).count("size(filter(") == len(FEATURE_COLUMNS)


@pytest.fixture
def stored_waves(spark, monkeypatch, tmp_path):
    """Record the tree batch IDs present in scratch directories at each `_add_votes` call."""

    def spy_add_votes(*args):
        files = tmp_path.glob("reachwise-parts-*/rows/*.parquet")
        snapshots.append(
            {
                batch_id
                for path in files
                for batch_id in pq.read_table(path)["batch"].to_pylist()
            }
        )
        return add_votes(*args)

    add_votes, snapshots = voting._add_votes, []
    monkeypatch.setattr(voting, "_add_votes", spy_add_votes)
    monkeypatch.setattr(
        "reachwise.sources.scratch.shared_folder", lambda _: tmp_path.as_uri()
    )
    monkeypatch.setattr(forests, "DRAWS_PER_PASSING_WAVE", 1)
    monkeypatch.setattr("reachwise.session.MOST_WAVES", 2)
    return snapshots


def test_transient_forests_store_one_batch_and_match_persisted_forests(
    spark, monkeypatch, stored_waves
):
    monkeypatch.setattr(forests, "ROWS_PER_TASK", 250)
    monkeypatch.setattr(voting, "POINTS_PER_BLOCK", 200)
    platform = (
        "CASE WHEN int(post_id) < 5 THEN 'Few' WHEN int(post_id) < 60 THEN 'Narrow' END"
    )
    posts = (
        make_grid_posts(spark, 560, side=8)
        .withColumn("platform", F.expr(platform))
        .fillna("Wide")
    )
    settings = ForestSettings(n_trees=4)
    actual = train_forests(posts, settings=settings, keep_trees=False).predict(
        posts, "rate"
    )
    assert (
        stored_waves == [{0, 1}, {2, 3}] and actual.filter("rate IS NULL").count() == 5
    )
    persisted_model = train_forests(posts, settings=settings)
    assert persisted_model.segments.filter("n_crown_nodes > 0").count() == 1
    assert_same_rows(actual, persisted_model.predict(posts, "rate"), tolerance=0)


def test_fitting_weights_stores_one_tree_batch_at_a_time(spark, stored_waves):
    posts = make_grid_posts(spark, 300, side=6)
    settings = ForestSettings(n_trees=10)
    actual, _ = fit_forests(posts, settings=settings, keep_trees=False)
    assert stored_waves == [{0, 2, 4}, {6, 8}]
    assert_same_rows(actual, fit_forests(posts, settings=settings)[0], tolerance=1e-12)
    assert fit_forests(posts, min_samples=301, keep_trees=False)[0].isEmpty()


def test_classification_tree_memory_is_bounded_with_duplicate_values():
    rng, n_rows = np.random.default_rng(0), 50_000
    x = rng.integers(0, 10, (3, n_rows)) / 10
    y = 1.0 * (rng.uniform(size=n_rows) < x[0])
    sample_counts = rng.integers(1, 4, (1, n_rows))
    tracemalloc.start()
    try:
        tree = grow_trees(
            x, y, sample_counts, SplitRule(n_inputs=1, class_weights=(1.0, 7 / 3)), rng
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 200 * n_rows
    is_leaf = trees.unpack_trees(tree.nodes, 1)["input"] == LEAF
    assert tree.counts[is_leaf].sum(axis=0).tolist() == [
        sample_counts[0, y == label].sum() for label in (0, 1)
    ]
