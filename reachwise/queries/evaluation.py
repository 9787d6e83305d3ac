"""Queries that evaluate the saved model on the test set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachwise.operators import metrics, stability
from reachwise.operators.linear import fit_linear
from reachwise.operators.quantiles import estimated_quantiles
from reachwise.operators.scoring import SCORE_COLUMN, EXPECTED_RANGE_QUANTILES
from reachwise.operators.trends import TRENDING_PERCENTILE, label_trending
from reachwise.queries.inputs import Inputs
from reachwise.schema import MISSING_TEXT, SEGMENT_COLUMNS

_ACTUAL = "reach_log"
_COLUMN_ALIASES = {_ACTUAL: "actual", SCORE_COLUMN: "score"}


def scored_test_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test post with its score and its actual and predicted trending labels."""
    labelled = (
        Inputs(spark, data_dir).labelled_test().withColumnsRenamed(_COLUMN_ALIASES)
    )
    return labelled.select(
        "post_id",
        *SEGMENT_COLUMNS,
        "actual",
        "score",
        "has_model",
        "actual_trending",
        "predicted_trending",
    )


def overall_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics over the test set, including the correlation p-value."""
    return metrics.regression_metrics(
        Inputs(spark, data_dir).scored_test(), SCORE_COLUMN, _ACTUAL
    )


def segment_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics per segment, with warnings for scale shift or low correlation."""
    scored = Inputs(spark, data_dir).scored_test()
    return metrics.regression_metrics(
        scored, SCORE_COLUMN, _ACTUAL, SEGMENT_COLUMNS
    ).drop("bias")


def audience_error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute errors by audience country and gender to identify poorly predicted groups."""
    group_keys = ["audience_location", "audience_gender"]
    scored = Inputs(spark, data_dir).scored_test().filter("has_model = 1")
    return metrics.error_profile(
        scored.fillna(MISSING_TEXT, group_keys), SCORE_COLUMN, _ACTUAL, group_keys
    )


def overall_trend_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics for trending predictions over the test set."""
    return metrics.classification_metrics(
        Inputs(spark, data_dir).labelled_test()
    ).selectExpr(
        "*",
        "true_positives + false_negatives AS total_actual_trending",
        "true_positives AS correctly_identified",
    )


def trend_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test posts by actual and predicted trending label."""
    return metrics.confusion_matrix(overall_trend_metrics(spark, data_dir))


def trend_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of trending predictions per platform."""
    labelled = Inputs(spark, data_dir).labelled_test()
    return metrics.classification_metrics(labelled, keys=["platform"])


def score_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC per segment, using the score to predict the trending label."""
    labelled = label_trending(Inputs(spark, data_dir).scored_test(), log_of="reach")
    return metrics.roc_auc(labelled, SCORE_COLUMN, "is_trending", SEGMENT_COLUMNS)


def segment_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each segment on how well its weights generalize to unseen posts."""
    scorecard = metrics.build_scorecard(
        Inputs(spark, data_dir).labelled_test(), SCORE_COLUMN, _ACTUAL, SEGMENT_COLUMNS
    )
    return scorecard.select(
        *SEGMENT_COLUMNS,
        "r_squared",
        "trend_recall",
        "regression_grade",
        "trend_grade",
        "overall_grade",
    )


def prediction_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin actual and predicted values into a 2D histogram for plotting at any data size."""
    return metrics.prediction_grid(
        Inputs(spark, data_dir).scored_test(), SCORE_COLUMN, _ACTUAL
    )


def prediction_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five scored posts for spot-checking the scale of the scores."""
    return metrics.prediction_samples(
        Inputs(spark, data_dir).scored_test(), SCORE_COLUMN, _ACTUAL
    )


def approx_validation_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each segment's expected range and trending cutoff for actuals and scores in one pass."""
    scored = Inputs(spark, data_dir).scored_test().withColumnsRenamed(_COLUMN_ALIASES)
    fractions = sorted([*EXPECTED_RANGE_QUANTILES, TRENDING_PERCENTILE / 100])
    return estimated_quantiles(
        scored, ["actual", "score"], fractions, SEGMENT_COLUMNS
    ).select(
        *SEGMENT_COLUMNS,
        F.expr("column_name AS measure"),
        F.expr("int(round(100 * fraction)) AS pct"),
        F.expr("n_values AS n_rows"),
        F.expr("quantile AS cutoff"),
    )


def baseline_trend_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test set trend recall of newly fitted weights with a total-interactions baseline."""
    inputs = Inputs(spark, data_dir)
    weights = fit_linear(inputs.usable(inputs.train))
    return stability.compare_recall_to_baseline(inputs.usable(inputs.test), weights)


def weight_transfer_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each segment's saved weights on all segments to check whether per-segment models help."""
    inputs = Inputs(spark, data_dir)
    return stability.transfer_matrix(inputs.usable(inputs.test), inputs.saved_weights)
