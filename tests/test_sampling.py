import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reachwise.operators import sampling
from reachwise.queries import scores, storage, trends
from reachwise.queries.evaluation_sql import SCORED_TEST_POSTS
from reachwise.queries.inputs import Inputs
from tests.helpers import assert_same_rows, collect_column, frame, run_sql, spark_usage


@pytest.mark.parametrize(
    ("n_rows", "percent", "n_train"),
    [(999, 70, 699), (100, 29, 28), (1, 70, 0), (0, 70, 0)],
)
def test_split_has_exact_sizes_and_preserves_all_rows(spark, n_rows, percent, n_train):
    split = sampling.split_train_test(spark.range(n_rows), percent)
    assert sorted(collect_column(split, "id")) == list(range(n_rows))
    assert collect_column(split, "dataset").count("train") == n_train


def test_split_depends_on_seed_not_row_order(spark):
    df = spark.range(600).selectExpr("id % 400 AS value")
    split = sampling.split_train_test(df).toArrow()
    assert_same_rows(
        sampling.split_train_test(df.orderBy(F.desc("value")).repartition(3)), split
    )
    with pytest.raises(AssertionError):
        assert_same_rows(sampling.split_train_test(df, seed=1), split)


def test_duplicate_rows_are_split_independently(spark, monkeypatch):
    monkeypatch.setattr(sampling, "COPIES_PER_TASK", 100)
    df = spark.range(6000).selectExpr("if(id < 2050, NULL, id) AS value")
    numbered = sampling.add_copy_numbers(df).where("value IS NULL")
    assert sorted(collect_column(numbered, "copy_number")) == list(range(2050))
    assert numbered.select(F.spark_partition_id()).distinct().count() > 1
    assignments = collect_column(
        sampling.split_train_test(df).where("value IS NULL"), "dataset"
    )
    assert assignments.count("train") / 2050 == pytest.approx(0.7, abs=0.04)


def test_split_cutoff_is_exact_with_ties_and_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(sampling, "ROWS_AT_CUT", 3)
    df = spark.range(7003).selectExpr("id % 1000 AS value")
    assert (
        collect_column(sampling.split_train_test(df), "dataset").count("train") == 4902
    )


def test_split_and_sample_shuffle_few_rows(spark):
    skewed_df = spark.range(0, 1_000_000, 1, 4).selectExpr(
        "if(id % 3 = 0, 0, id) AS value"
    )
    for transform in (
        sampling.split_train_test,
        lambda df: sampling.sample_rows(df, 100),
    ):
        with spark_usage(spark) as usage:
            transform(skewed_df).write.format("noop").mode("overwrite").save()
        assert 0 < usage.shuffled_rows < 60_000


def test_split_shuffles_few_bytes_per_unique_row(spark):
    df = spark.range(0, 200_000, 1, 4).selectExpr("sha2(string(id), 512) AS caption")
    with spark_usage(spark) as usage:
        sampling.split_train_test(df).write.format("noop").mode("overwrite").save()
    assert usage.shuffled_bytes < 10 * 200_000


def test_split_of_duplicate_groups_follows_hypergeometric_distribution(spark):
    value_expr = "CASE WHEN id < 20000 THEN id DIV 2 WHEN id < 50000 THEN -1 - (id - 20000) DIV 15 END"
    split = sampling.split_train_test(
        spark.range(150_000).selectExpr(f"{value_expr} AS value")
    )
    groups = split.groupBy("value").agg(
        F.count("*"), F.count_if(F.col("dataset") == "train")
    )
    observed = Counter(row[1:] for row in groups.collect())
    assert (
        sum(n_train * n_groups for (_, n_train), n_groups in observed.items())
        == 105_000
    )
    for size, n_groups in [(2, 10_000), (15, 2_000)]:
        for n_train in range(size + 1):
            n_combinations = math.comb(105_000, n_train) * math.comb(
                45_000, size - n_train
            )
            expected = n_groups * n_combinations / math.comb(150_000, size)
            assert abs(observed[size, n_train] - expected) < 4 * math.sqrt(expected) + 1
    (n_hot_key_train,) = (n_train for size, n_train in observed if size == 100_000)
    assert abs(n_hot_key_train - 70_000) < 4 * math.sqrt(100_000 * 0.7 * 0.3 / 3)


def test_folds_are_balanced_per_group_and_independent_of_query_plan(
    spark, monkeypatch, request
):
    exprs = ("nullif(floor(sqrt(id)), 7) AS group", "id DIV 2 AS value")
    df = spark.range(1600).selectExpr(*exprs)
    with_folds = sampling.assign_folds(df, ["group"]).toArrow()
    assert_same_rows(with_folds.drop_columns("fold"), df)
    pdf = with_folds.to_pandas().fillna(-1)
    sizes = pdf.groupby(["group", "fold"]).size().unstack(fill_value=0)
    assert (
        list(sizes) == [1, 2, 3, 4, 5]
        and (sizes.max(axis=1) - sizes.min(axis=1)).max() == 1
    )
    assert (pdf.groupby("value").fold.nunique() > 1).mean() == pytest.approx(
        0.81, abs=0.06
    )

    monkeypatch.setattr(sampling, "ROWS_AT_CUT", 10)
    request.getfixturevalue("tiny_broadcasts")
    assert_same_rows(sampling.assign_folds(df.repartition(3), ["group"]), with_folds)
    with pytest.raises(ValueError, match="two folds"):
        sampling.assign_folds(df, n_folds=1)


def test_duplicate_rows_are_sampled_independently(spark):
    sample = sampling.sample_rows(
        spark.range(100_000).selectExpr("id % 200 AS value"), 100
    )
    assert sample.count() == 100 and sample.distinct().count() > 65


@pytest.mark.parametrize("percent", [0, 100, -5, math.nan])
def test_split_rejects_invalid_percent(spark, percent):
    with pytest.raises(ValueError, match="strictly between"):
        sampling.split_train_test(spark.range(3), percent)


def test_quotas_are_within_one_row_of_proportional_allocation(spark):
    sizes = [10**13, 10**13 - 1, 7, 7, 7, 1]
    total_quota = sum(sizes) * 7 // 9
    strata = frame(spark, "_stratum long, _size long", enumerate(sizes))
    quotas = sampling.allocate_quotas(strata, total_quota, sum(sizes)).collect()
    assert sum(quota for *_, quota in quotas) == total_quota
    assert all(
        abs(quota * sum(sizes) - total_quota * size) < sum(sizes)
        for _, size, quota in quotas
    )


def test_stratified_split_supports_high_cardinality_labels(spark):
    split = sampling.split_stratified(
        spark.range(7500).selectExpr("id % 2500 AS label"), "label"
    )
    held_out = collect_column(split.where("dataset = 'test'"), "label")
    assert len(held_out) == len(set(held_out)) == 1500


def test_stratified_split_treats_rare_and_null_labels_as_strata(spark):
    labels = frame(spark, "label int", [0] * 29 + [1] + [None] * 5)
    counts = Counter(map(tuple, sampling.split_stratified(labels, "label").collect()))
    assert counts == {
        (0, "train"): 23,
        (0, "test"): 6,
        (1, "train"): 1,
        (None, "train"): 4,
        (None, "test"): 1,
    }


def test_row_ids_are_unique_and_deterministic(spark):
    rows = [("a", None), (None, "a"), ("", "a"), ("a", ""), (None, None), (None, None)]
    original_df = sampling.add_row_ids(frame(spark, "x string, y string", rows))
    reversed_df = sampling.add_row_ids(frame(spark, "x string, y string", rows[::-1]))
    assert len(set(collect_column(original_df, "post_id"))) == len(rows)
    assert_same_rows(original_df, reversed_df)


def test_sample_larger_than_input_returns_all_rows(spark):
    df = frame(spark, "x long", [1, 1, 2, None])
    assert_same_rows(sampling.sample_rows(df, 100), df)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
class TestSamplingQueries:
    @pytest.fixture
    def data_dir(self, request, tables):
        return request.getfixturevalue(tables)

    def test_base_split(self, spark, data_dir):
        split = storage.split_base_posts(spark, data_dir)
        assert_same_rows(
            split.drop("dataset"), run_sql(data_dir, "SELECT * FROM base_posts")
        )
        split_pdf = split.toPandas().assign(train=lambda pdf: pdf.dataset == "train")
        assert split_pdf.train.sum() == math.floor(len(split_pdf) * 0.7)
        segments = split_pdf.groupby(["platform", "post_type"]).train.agg(
            ["size", "mean"]
        )
        assert segments[segments["size"] >= 200]["mean"].between(0.6, 0.8).all()

    def test_stratified_split(self, spark, data_dir):
        split = trends.split_stratified(spark, data_dir)
        labelled = Inputs(spark, data_dir).labelled_train()
        assert_same_rows(
            split.drop("dataset"), labelled.select("post_id", "is_trending")
        )
        split_pdf = split.toPandas()
        held_out = split_pdf[split_pdf.dataset == "test"]
        assert len(held_out) == math.ceil(len(split_pdf) / 5)
        assert (
            abs(
                held_out.is_trending.sum()
                - len(held_out) * split_pdf.is_trending.mean()
            )
            <= 1
        )

    def test_calibration_sample(self, spark, data_dir):
        sample = scores.calibration_sample(spark, data_dir).toPandas()
        scored = run_sql(data_dir, SCORED_TEST_POSTS).to_pandas()
        assert len(sample) == 100 and not Counter(sample.post_id) - Counter(
            scored.post_id
        )
        matched_posts = (
            scored.drop_duplicates("post_id").set_index("post_id").loc[sample.post_id]
        )
        (offset,) = sample.score_offset.unique()
        assert offset == pytest.approx(
            (matched_posts.actual - matched_posts.score).mean()
        )
        residuals = scored.actual - scored.score
        assert abs(offset - residuals.mean()) <= 0.4 * residuals.std()

    def test_scores_calibrated_on_sample(self, spark, data_dir):
        sampled = scores.score_calibrated_on_sample(spark, data_dir)
        exact = scores.score_legacy_weights(spark, data_dir)
        raw_score_expr = "predicted_engagement_score - score_offset AS raw"
        assert_same_rows(
            *(df.selectExpr("post_id", raw_score_expr) for df in (sampled, exact))
        )
        residual_std = exact.selectExpr(
            "std(reach_log - predicted_engagement_score)"
        ).first()[0]
        assert (
            0
            < abs(sampled.first().score_offset - exact.first().score_offset)
            <= 0.4 * residual_std
        )
