"""Queries that fit and report on engagement weights for likes, comments and shares."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachwise.functions.text import parse_keywords
from reachwise.operators import insights, stability
from reachwise.operators.bootstrap import bootstrap_weights
from reachwise.operators.iterative import fit_huber
from reachwise.operators.linear import compare_with_plain_sum, fit_linear
from reachwise.operators.preparation import fit_medians, prepare_modelling_rows
from reachwise.plans.cross_validation import cross_validate
from reachwise.plans.refresh import add_batch, init_weights
from reachwise.queries.inputs import Inputs
from reachwise.schema import (
    COUNT_COLUMNS,
    FIT_COLUMNS,
    MISSING_TEXT,
    SEGMENT_COLUMNS,
    WEIGHT_COLUMNS,
)
from reachwise.sources.warehouse import Warehouse


def linear_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear weights that predict reach from interactions, per platform and post type."""
    return fit_linear(_load_training_posts(spark, data_dir))


def impression_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear weights on the unsplit base posts, with impressions as the target."""
    posts = Inputs(spark, data_dir).table("base_posts")
    medians = fit_medians(posts, [*COUNT_COLUMNS, "impressions"])
    return fit_linear(
        prepare_modelling_rows(posts, medians, "impressions"), target="impressions_log"
    )


def influencer_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit weights per creator, pooled across platforms."""
    posts = _load_training_posts(spark, data_dir).fillna(
        {"influencer_id": MISSING_TEXT}
    )
    return fit_linear(posts, ["influencer_id"]).select("influencer_id", *FIT_COLUMNS)


def interest_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit weights per platform and audience interest, exploding posts to one row per interest."""
    inputs = Inputs(spark, data_dir)
    group_keys = ["platform", "interest"]
    posts = inputs.usable(
        inputs.train.withColumn("interests", parse_keywords("audience_interests"))
    )
    weights = fit_linear(
        posts.withColumn("interest", F.explode_outer("interests")), group_keys
    )
    return weights.select(*group_keys, "n_samples", *WEIGHT_COLUMNS, "r_squared")


def robust_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit segment coefficients with Huber loss for robustness to paid and viral outliers."""
    return fit_huber(_load_training_posts(spark, data_dir))


def bootstrap_weight_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weights with standard errors from 200 bootstrap fits to quantify uncertainty."""
    return bootstrap_weights(_load_training_posts(spark, data_dir))


def refresh_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save initial weights, then add the test posts incrementally without rereading training data."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    init_weights(warehouse, inputs.train)
    return add_batch(warehouse, inputs.test, "test_posts").select(
        *SEGMENT_COLUMNS, *FIT_COLUMNS, "n_added"
    )


def fixed_weight_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the R-squared of the learned weights against an unweighted-sum baseline."""
    return compare_with_plain_sum(_load_training_posts(spark, data_dir))


def weights_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the learned weights, rounded and sorted for display."""
    return insights.weights_report(linear_weights(spark, data_dir))


def platform_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each platform's mean weights and segment counts by highest-weighted interaction."""
    return insights.platform_summary(linear_weights(spark, data_dir))


def high_impact_post_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post types with the highest comment and share weights on each platform."""
    return insights.high_impact_post_types(linear_weights(spark, data_dir))


def top_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five segments where interactions best predict reach."""
    return insights.best_segments(linear_weights(spark, data_dir))


def share_weight_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a matrix of share weights by platform and post type for a heatmap."""
    return insights.weight_matrix(linear_weights(spark, data_dir))


def weights_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the weights to one row per segment and interaction for bar charts."""
    return insights.weights_long(linear_weights(spark, data_dir))


def weight_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare newly fitted weights with the saved model's weights."""
    saved_weights = Inputs(spark, data_dir).saved_weights
    return stability.compare_weights(linear_weights(spark, data_dir), saved_weights)


def quarterly_weight_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each segment's weights by quarter to detect drift in platform behaviour."""
    return stability.drift_by_quarter(_load_training_posts(spark, data_dir))


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining, reporting each month's error for a fit on earlier data."""
    return stability.backtest_by_month(_load_training_posts(spark, data_dir))


def cross_validate_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training post's out-of-fold score from 5-fold cross-validation per segment."""
    return cross_validate(
        Warehouse.scratch(spark), _load_training_posts(spark, data_dir)
    )


def _load_training_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return inputs.usable(inputs.train)
