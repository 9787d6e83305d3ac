"""Data profiling queries for raw posts: counts, distributions and correlations."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachwise.frames import union_all
from reachwise.operators import correlation, diagnostics
from reachwise.operators.drift import distribution_drift
from reachwise.operators.preparation import fill_missing_segments
from reachwise.queries.inputs import Inputs
from reachwise.schema import COUNT_COLUMNS, NUMERIC_COLUMNS, SEGMENT_COLUMNS

REACH_PAIRS = tuple((count, "reach") for count in COUNT_COLUMNS)


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per numeric column to compare the training and test sets."""
    inputs = Inputs(spark, data_dir)
    return union_all(
        correlation.summarize_columns(posts, NUMERIC_COLUMNS).select(
            F.lit(name).alias("dataset"), "*"
        )
        for name, posts in [("train", inputs.train), ("test", inputs.test)]
    )


def correlation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate raw likes, comments and shares with reach, including per-column summary statistics."""
    return correlation.correlation_report(Inputs(spark, data_dir).train, REACH_PAIRS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of numeric training columns to identify redundant features."""
    pairs = list(combinations(sorted(NUMERIC_COLUMNS), 2))
    return correlation.correlate(Inputs(spark, data_dir).train, pairs).drop("p_value")


def segment_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each interaction count's correlation with reach and its p-value, per segment."""
    posts = fill_missing_segments(Inputs(spark, data_dir).train)
    return correlation.correlate(posts, REACH_PAIRS, SEGMENT_COLUMNS).selectExpr(
        *SEGMENT_COLUMNS,
        "col1 AS metric",
        "n_pairs",
        "correlation",
        "strength",
        "p_value",
    )


def segment_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which platform and post type combinations have enough usable posts to fit a model."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.segment_grid(inputs.usable(inputs.train))


def approx_segment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct post, influencer and campaign counts per training segment."""
    posts = fill_missing_segments(Inputs(spark, data_dir).train)
    aliases = {
        f"{entity}_id": f"approx_{entity}s"
        for entity in ("post", "influencer", "campaign")
    }
    return diagnostics.estimate_distinct(posts, aliases)


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect distribution drift in counts and ages between the training and test sets, per segment."""
    inputs = Inputs(spark, data_dir)
    columns = [*COUNT_COLUMNS, "impressions", "reach", "audience_age"]
    return distribution_drift(
        fill_missing_segments(inputs.train), fill_missing_segments(inputs.test), columns
    )
