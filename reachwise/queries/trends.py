"""Queries on trending posts, defined as the top 10% of each segment by reach."""

from pyspark.sql import DataFrame, SparkSession

from reachwise.operators import breakdowns, sampling, trends
from reachwise.operators.classifier import fit_classifier, held_out_metrics, hold_out
from reachwise.operators.effects import fit_creator_and_campaign_effects
from reachwise.operators.iterative import fit_logistic
from reachwise.operators.preparation import drop_negative
from reachwise.operators.quantiles import DEFAULT_ACCURACY
from reachwise.plans.classification import train_classifier
from reachwise.queries.inputs import Inputs
from reachwise.schema import (
    COUNT_COLUMNS,
    SEGMENT_COLUMNS,
    ZSCORE_COLUMNS,
    require_columns,
)
from reachwise.sources.warehouse import Warehouse

_POST_COLUMNS = ("post_id", *SEGMENT_COLUMNS)
_LABEL_COLUMNS = (*_POST_COLUMNS, "reach_log", "threshold", "is_trending")


def label_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training post with its segment's exact threshold and a trending label."""
    inputs = Inputs(spark, data_dir, fill=["reach"])
    return trends.label_trending(inputs.featured(inputs.train), log_of="reach").select(
        *_LABEL_COLUMNS
    )


def approx_label_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label trending posts using single-pass approximate percentile thresholds."""
    inputs = Inputs(spark, data_dir, fill=["reach"])
    posts = inputs.featured(inputs.train)
    return trends.label_trending(
        posts, accuracy=DEFAULT_ACCURACY, log_of="reach"
    ).select(*_LABEL_COLUMNS)


def segment_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute within-segment z-scores for each post's likes, comments and shares."""
    inputs = Inputs(spark, data_dir, fill=COUNT_COLUMNS)
    return trends.add_zscores(inputs.featured(inputs.train)).select(
        *_POST_COLUMNS, *ZSCORE_COLUMNS
    )


def weighted_engagement_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each post using stored relative weights, on a scale comparable across segments."""
    inputs = Inputs(spark, data_dir)
    weights = inputs.table("legacy_weights")
    scored = trends.add_weighted_score(
        trends.add_zscores(inputs.usable(inputs.train)), weights
    )
    return scored.select(
        *_POST_COLUMNS,
        "has_weights",
        "weighted_score",
        "max_zscore",
        "primary_driver",
        "primary_weight"
    )


def top_trending_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each platform's top five trending posts by reach, with an explanation for each."""
    inputs = Inputs(spark, data_dir)
    weights = inputs.saved_weights
    return trends.explain_top_posts(inputs.labelled_train(), weights, rank_by="reach")


def trend_report_by_group(
    spark: SparkSession, data_dir: str, group_column: str = "campaign_id"
) -> DataFrame:
    """Return each group's top five trending posts by reach, scored with group-specific weights."""
    inputs = Inputs(spark, data_dir)
    require_columns(inputs.train, [group_column, "post_id"])
    return trends.trend_report(inputs.usable(inputs.train), group_column)


def creator_campaign_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate creator and campaign reach multipliers, each controlling for the other."""
    inputs = Inputs(spark, data_dir, fill=["reach"])
    effects = fit_creator_and_campaign_effects(
        drop_negative(inputs.featured(inputs.train), ["reach"])
    )
    return effects.selectExpr(
        "kind", "entity_id", "n_rows", "exp(effect) AS reach_factor"
    )


def training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary counts for the training data without fitting a model."""
    return breakdowns.summarize_training(Inputs(spark, data_dir).labelled_train())


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reach, engagement, trending counts and segment-normalized reach by campaign."""
    return breakdowns.by_campaign(Inputs(spark, data_dir).labelled_train())


def top_influencers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each platform's top ten creators by trending post count."""
    return breakdowns.top_creators(Inputs(spark, data_dir).labelled_train())


def posting_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate engagement and trending rates by platform, weekday and posting hour."""
    return breakdowns.by_posting_time(Inputs(spark, data_dir).labelled_train())


def hashtag_trending_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hashtag's lift over the overall trending rate."""
    return breakdowns.by_hashtag(Inputs(spark, data_dir).labelled_train())


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 20% of the posts, stratified by the trending label."""
    labelled = Inputs(spark, data_dir).labelled_train().select("post_id", "is_trending")
    return sampling.split_stratified(labelled, "is_trending")


def trending_classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the trending classifier, trained only on interactions, on a 20% held-out set."""
    classifier, split = hold_out(Inputs(spark, data_dir).labelled_train())
    return held_out_metrics(classifier, split).drop("accuracy_percentage")


def trending_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the trending classifier's features by importance."""
    classifier, _ = hold_out(Inputs(spark, data_dir).labelled_train())
    return classifier.importance_ranking()


def trending_classifier_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full-depth trending classifier's tree nodes, as saved for inspection or reuse."""
    return train_classifier(
        Warehouse.scratch(spark), Inputs(spark, data_dir).labelled_train()
    )


def predict_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out post's trending probability from its interactions."""
    inputs = Inputs(spark, data_dir)
    posts = inputs.usable(inputs.test)
    predictions = fit_classifier(inputs.labelled_train()).predict(posts)
    return predictions.select(
        *_POST_COLUMNS, "trending_probability", "predicted_trending"
    )


def logistic_trending_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each interaction's effect on trending odds with per-platform logistic regression."""
    return fit_logistic(Inputs(spark, data_dir).labelled_train())
