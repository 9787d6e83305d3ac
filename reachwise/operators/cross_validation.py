"""Per-group k-fold cross-validation of linear models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachwise.functions.weights import weighted_sum
from reachwise.operators.linear import weights_from_moments
from reachwise.operators.lookup import join_lookup
from reachwise.operators.moments import group_moments, cumulative_moments
from reachwise.schema import (
    FEATURE_COLUMNS,
    MIN_SAMPLES,
    SEGMENT_COLUMNS,
    SLOPE_COLUMNS,
)


def fit_fold_models(
    df: DataFrame,
    n_folds: int,
    keys: Sequence[str] = SEGMENT_COLUMNS,
    target: str = "reach_log",
) -> DataFrame:
    """Return one row of weights per group and ``fold``, trained on the group's other folds.

    The input is scanned once to compute per-fold moments, which are then pooled for each fit.
    Even single-sample fits are included, so that ``n_samples`` is available for every fold.
    """
    fold_moments_df = group_moments(df, [*keys, "fold"], target).withColumnRenamed(
        "fold", "source"
    )
    replicated_df = fold_moments_df.withColumn(
        "fold", F.explode(F.sequence(F.lit(1), F.lit(n_folds)))
    )
    cumulative_df = cumulative_moments(
        replicated_df.filter("fold != source"), [*keys, "fold"], "source"
    )
    last_source_fold = F.max("source").over(Window.partitionBy(*keys, "fold"))
    pooled_df = cumulative_df.withColumn("last", last_source_fold).filter(
        "source = last"
    )
    return weights_from_moments(pooled_df, [*keys, "fold"], target, min_samples=1)


def score_folds(
    df: DataFrame,
    weights: DataFrame,
    keys: Sequence[str] = SEGMENT_COLUMNS,
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """Add the training size ``n_train`` and an out-of-fold ``score`` if it meets ``min_samples``."""
    join_keys = [*keys, "fold"]
    joined_df = join_lookup(
        df,
        weights.select(*join_keys, *SLOPE_COLUMNS, "intercept", "n_samples"),
        join_keys,
    )
    score = F.when(
        F.col("n_samples") >= min_samples,
        weighted_sum(SLOPE_COLUMNS, FEATURE_COLUMNS, "intercept"),
    )
    n_train = F.expr("coalesce(n_samples, 0) AS n_train")
    return joined_df.select(*df.columns, n_train, score.alias("score"))
