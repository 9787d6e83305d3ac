"""Test classifier nodes against an exhaustive split search on their samples, and node table predictions."""

import math
from collections.abc import Iterator

import numpy as np
import pytest

from reachwise.operators import forests
from reachwise.operators.sampling import split_stratified
from reachwise.queries.inputs import Inputs
from reachwise.queries.trends import trending_classifier_trees
from reachwise.schema import COUNT_COLUMNS
from tests.helpers import frame

CLASS_WEIGHTS = (1.0, 7 / 3)


def collect_nodes_by_id(nodes) -> dict:
    return {
        (row["tree_id"], row["node_id"]): row for row in nodes.toArrow().to_pylist()
    }


def compute_weighted_gini(labels, weights) -> float:
    positive_rate = np.average(labels, weights=weights)
    return weights.sum() * 2 * positive_rate * (1 - positive_rate)


def check_subtree(
    nodes: dict, tree_id: int, node_id: int, x, labels, sample_counts
) -> Iterator[tuple]:
    """Pop and validate a subtree's nodes, yielding each split's feature and non-constant feature count."""
    node = nodes.pop((tree_id, node_id))
    weights = sample_counts * np.take(CLASS_WEIGHTS, labels)
    assert [node["n_other"], node["n_trending"]] == [
        sample_counts[labels == label].sum() for label in (0, 1)
    ]
    assert math.isclose(
        node["trending_probability"], np.average(labels, weights=weights)
    )
    if not np.ptp(labels) or not np.ptp(x, axis=1).any():
        assert {
            node[name] for name in ("feature", "threshold", "left_id", "right_id")
        } == {None}
        return
    values = x[COUNT_COLUMNS.index(node["feature"])]
    distinct = np.unique(values)
    thresholds = distinct[1:] / 2 + distinct[:-1] / 2
    split_masks = {t: (values <= t, values > t) for t in thresholds}
    impurities = {
        t: sum(
            compute_weighted_gini(labels[mask], weights[mask])
            for mask in split_masks[t]
        )
        for t in thresholds
    }
    assert impurities[node["threshold"]] <= min(impurities.values()) + 1e-9
    yield node["feature"], np.count_nonzero(np.ptp(x, axis=1))
    for child_id, mask in zip(
        (node["left_id"], node["right_id"]), split_masks[node["threshold"]]
    ):
        yield from check_subtree(
            nodes, tree_id, child_id, x[:, mask], labels[mask], sample_counts[mask]
        )


def predict_leaf_probability(nodes: dict, tree_id: int, post: dict) -> float:
    node = nodes[tree_id, 0]
    while node["feature"]:
        goes_left = post[f"{node['feature']}_log_log"] <= node["threshold"]
        node = nodes[tree_id, node["left_id" if goes_left else "right_id"]]
    return node["trending_probability"]


def test_all_100_trees_sample_80_percent_of_rows_and_balance_classes(
    spark, awkward_dir
):
    n_rows = Inputs(spark, awkward_dir).labelled_train().count()
    nodes = trending_classifier_trees(spark, awkward_dir)
    assert nodes.schema.simpleString() == (
        "struct<tree_id:int,node_id:bigint,feature:string,threshold:double,left_id:bigint,"
        "right_id:bigint,n_trending:bigint,n_other:bigint,trending_probability:double>"
    )
    roots = nodes.where("node_id = 0").toPandas()
    assert sorted(roots.tree_id) == list(range(1, 101))
    assert set(roots.n_trending + roots.n_other) == {n_rows - math.ceil(n_rows / 5)}
    assert roots.trending_probability.mean() == pytest.approx(0.5, abs=0.02)
