"""Queries that score held-out posts with saved models and check model applicability."""

from pyspark.sql import DataFrame, SparkSession

from reachwise.operators import diagnostics, scoring
from reachwise.operators.forecast import forecast_reach
from reachwise.operators.preparation import (
    add_features,
    drop_negative,
    prepare_modelling_rows,
    fill_missing_segments,
)
from reachwise.operators.ranges import (
    audit_ranges,
    clip_to_ranges,
    fit_count_ranges,
    fit_ranges,
)
from reachwise.operators.scoring import SCORE_COLUMN
from reachwise.plans.drafts import score_drafts, train_draft_model
from reachwise.queries.inputs import Inputs
from reachwise.schema import COUNT_COLUMNS, FEATURE_COLUMNS, SEGMENT_COLUMNS
from reachwise.sources.warehouse import Warehouse

_POST_KEY_COLUMNS = ("post_id", *SEGMENT_COLUMNS)


def score_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict log reach for each held-out post using its segment's saved weights."""
    inputs = Inputs(spark, data_dir, fill=COUNT_COLUMNS)
    scored = scoring.score_linear(inputs.featured(inputs.test), inputs.saved_weights)
    return scored.select(*_POST_KEY_COLUMNS, SCORE_COLUMN, "has_model")


def score_legacy_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score posts with the legacy no-intercept model, calibrated against actual reach."""
    return _aligned_legacy_scores(Inputs(spark, data_dir), sample_size=None)


def score_calibrated_on_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score posts with the legacy model, estimating the offset from a 100-post sample."""
    return _aligned_legacy_scores(
        Inputs(spark, data_dir), scoring.CALIBRATION_SAMPLE_SIZE
    )


def score_without_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legacy model scores for posts with unknown reach, centred on the training range."""
    inputs = Inputs(spark, data_dir, fill=COUNT_COLUMNS)
    posts = prepare_modelling_rows(inputs.test, inputs.medians, target=None)
    scored = scoring.score_linear(posts, inputs.table("legacy_weights"))
    expected_range = scoring.compute_expected_range(
        add_features(inputs.train), "reach_log"
    )
    return scoring.align_scale(scored, expected_range).select(
        *_POST_KEY_COLUMNS, SCORE_COLUMN, "score_offset"
    )


def early_reach_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the final reach of each post in the feed from its first-day measurements."""
    return forecast_reach(Inputs(spark, data_dir).table("post_feed"))


def predict_reach_before_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out post's reach using only its labels, timing and caption."""
    inputs = Inputs(spark, data_dir, fill=["reach"])
    warehouse = Warehouse.scratch(spark)
    drafts = inputs.test
    train_draft_model(
        warehouse, drop_negative(inputs.featured(inputs.train), ["reach"])
    )
    return score_drafts(warehouse, drafts)


def target_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each held-out target's expected range; a mean score outside it needs calibration."""
    inputs = Inputs(spark, data_dir)
    return scoring.describe_targets(
        inputs.usable(inputs.test), ["reach_log", "engagement_rate"]
    )


def calibration_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 100 scored posts and the estimated intercept correction."""
    scored = (
        Inputs(spark, data_dir)
        .scored_test()
        .select("post_id", "reach_log", SCORE_COLUMN)
    )
    sample = scoring.calibration_sample(scored, "reach_log")
    return sample.withColumnsRenamed({"reach_log": "actual", SCORE_COLUMN: "score"})


def clip_to_train_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip held-out features to the training range to prevent extrapolation."""
    inputs = Inputs(spark, data_dir, fill=COUNT_COLUMNS)
    ranges = fit_ranges(inputs.featured(inputs.train))
    clipped = clip_to_ranges(inputs.featured(inputs.test), ranges, count_as="n_clipped")
    return clipped.select("post_id", *FEATURE_COLUMNS, "n_clipped")


def feature_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far and how often each held-out feature falls outside the training range."""
    inputs = Inputs(spark, data_dir, fill=COUNT_COLUMNS)
    return audit_ranges(
        inputs.featured(inputs.test), fit_ranges(inputs.featured(inputs.train))
    )


def missing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held-out segments missing from the saved model, with their post counts."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.find_missing_segments(
        fill_missing_segments(inputs.test), inputs.saved_weights
    )


def run_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row health check of the saved model: coverage, training quality and outliers."""
    inputs = Inputs(spark, data_dir)
    weights = inputs.saved_weights
    posts = fill_missing_segments(inputs.test)
    return diagnostics.diagnose(posts, weights, fit_count_ranges(inputs.train))


def _aligned_legacy_scores(inputs: Inputs, sample_size: int | None) -> DataFrame:
    posts = inputs.usable(inputs.test)
    scored = scoring.score_linear(posts, inputs.table("legacy_weights"))
    expected_range = scoring.compute_expected_range(posts, "reach_log")
    aligned = scoring.align_scale(scored, expected_range, "reach_log", sample_size)
    return aligned.select(
        *_POST_KEY_COLUMNS, "reach_log", SCORE_COLUMN, "score_offset", "has_model"
    )
