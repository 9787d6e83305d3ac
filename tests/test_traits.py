"""Compare the model of categorical, time and word features with dense ridge regression."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from reachwise.operators import sparse_ridge
from reachwise.operators.sparse_ridge import fit_ridge
from reachwise.plans.drafts import EFFECTS_TABLE, score_drafts, train_draft_model
from reachwise.queries.inputs_sql import filled
from reachwise.queries.scores import predict_reach_before_posting
from reachwise.schema import POSTS_SCHEMA
from reachwise.sources.warehouse import MissingInputError
from tests.helpers import collect_by_key, frame, run_sql

TRAIT_COLUMNS = ("platform", "post_type", "sentiment", "influencer_id", "campaign_id")


def traits_of(post: dict) -> set[tuple]:
    timestamp = post["post_timestamp"]
    caption = (post["post_content"] or "").encode().lower()
    categories = {name: post[name] for name in TRAIT_COLUMNS}
    categories |= {
        "hour": timestamp and timestamp.hour,
        "weekday": timestamp and timestamp.weekday(),
    }
    words = {("word", word) for word in re.findall(rb"[^ \t\r\n]+", caption)}
    return {(kind, str(value)) for kind, value in categories.items()} | words


def predict_reference_ridge(
    x_train: list[set], y, x_test: list[set], penalty: float
) -> np.ndarray:
    """Predict with dual-form ridge regression, using shared feature counts as the kernel."""
    kernel = np.array(
        [[len(row & train_row) for train_row in x_train] for row in x_train + x_test]
    )
    equations = np.pad(
        kernel[: len(y)] + penalty * np.eye(len(y)), (0, 1), constant_values=1
    )
    equations[-1, -1] = 0
    *dual_coefs, intercept = np.linalg.solve(equations, [*y, 0])
    return kernel[len(y) :] @ dual_coefs + intercept


def test_predictions_match_closed_form_ridge(spark, tiny_dir):
    train = run_sql(
        tiny_dir, f"FROM {filled('train_posts')} WHERE reach >= 0"
    ).to_pylist()
    test = run_sql(tiny_dir, "FROM test_posts ORDER BY post_id").to_pylist()
    x_train, x_test = (list(map(traits_of, posts)) for posts in (train, test))
    expected = predict_reference_ridge(
        x_train, np.log1p([post["reach"] for post in train]), x_test, 10
    )
    predictions = sorted(predict_reach_before_posting(spark, tiny_dir).collect())
    vocabulary = set().union(*x_train)
    expected_counts = [
        (post["post_id"], len(features), len(features - vocabulary))
        for post, features in zip(test, x_test)
    ]
    assert [row[:3] for row in predictions] == expected_counts
    assert [row.predicted_reach_log for row in predictions] == pytest.approx(
        expected, abs=1e-8
    )


def test_fit_matches_reference_when_features_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(sparse_ridge, "BROADCAST_TRAITS", 2)
    monkeypatch.setattr(sparse_ridge, "ENTRIES_PER_TASK", 10)
    rng = np.random.default_rng(0)
    x = [set(rng.choice(list("abcd"), n % 4).tolist()) for n in range(60)]
    y = rng.random(60)
    df = frame(spark, "traits array<string>, y double", zip(map(list, x), y))
    effects = dict(fit_ridge(df, 2, intercept=F.lit("")).drop("n_rows").collect())
    predictions = [
        sum(effects[feature] for feature in ["", *features]) for features in x
    ]
    assert predictions == pytest.approx(predict_reference_ridge(x, y, x, 2), abs=1e-8)


def test_saved_model_tokenizes_full_caption_without_feature_collisions(
    spark, warehouse
):
    caption = "None NONE\tÉ é\r\n" + "filler " * 10_000 + "a\x0cb"
    rows = [{"post_id": "long", "post_content": caption}, *[{"post_id": "bare"}] * 2]
    posts = frame(spark, POSTS_SCHEMA, rows)
    with pytest.raises(MissingInputError):
        score_drafts(warehouse, posts)
    train_draft_model(
        warehouse, posts.selectExpr("*", "if(post_id = 'long', 4d, 0d) reach_log")
    )
    model = collect_by_key(warehouse.read(EFFECTS_TABLE), "kind", "value")
    word_effects = {
        value: row.effect for (kind, value), row in model.items() if kind == "word"
    }
    assert word_effects == pytest.approx(
        dict.fromkeys(["none", "É", "é", "filler", "a\x0cb"], 0.2)
    )
    assert model["hour", "None"].n_rows == 3 and len(model) == 13
    scores = [
        (*row[:3], round(row[3], 6)) for row in score_drafts(warehouse, posts).collect()
    ]
    assert sorted(scores) == [("bare", 7, 0, 1), ("bare", 7, 0, 1), ("long", 12, 0, 2)]


def test_partition_local_features_are_solved_locally_and_match_reference(
    spark, monkeypatch
):
    def spy_pull(design, coefs, **kwargs):
        coef_sizes.add(len(coefs))
        return original_pull(design, coefs, **kwargs)

    original_pull = sparse_ridge._pull
    coef_sizes = set()
    monkeypatch.setattr(sparse_ridge, "_pull", spy_pull)
    monkeypatch.setattr(sparse_ridge, "ENTRIES_PER_TASK", 40)
    # "busy" has too many entries for one task, and "a" is the partition key (first feature)
    # in only one of its rows.
    feature_lists = [[f"creator {n % 25}", *"ab"[: n % 3]] for n in range(70)]
    feature_lists += [["busy", "b"]] * 30 + [["a"], []]
    x = list(map(set, feature_lists))
    y = np.random.default_rng(0).random(len(feature_lists))
    df = frame(spark, "traits array<string>, y double", zip(feature_lists, y))
    fitted = fit_ridge(df, 2, intercept=F.lit(""), owner=F.get("traits", 0))
    effects = dict(fitted.drop("n_rows").collect())
    predictions = [
        sum(effects[feature] for feature in ["", *features]) for features in x
    ]
    assert predictions == pytest.approx(predict_reference_ridge(x, y, x, 2), abs=1e-8)
    assert coef_sizes == {4} and len(effects) == 29
