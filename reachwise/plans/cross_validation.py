"""Evaluate linear weights with k-fold cross-validation, without a separate holdout set."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reachwise.operators.cross_validation import fit_fold_models, score_folds
from reachwise.operators.lookup import computed
from reachwise.operators.metrics import error_aggregates, r_squared
from reachwise.operators.sampling import assign_folds
from reachwise.schema import (
    FEATURE_COLUMNS,
    MIN_SAMPLES,
    SEED,
    SEGMENT_COLUMNS,
    require_columns,
)
from reachwise.sources.scratch import scratch_scope
from reachwise.sources.warehouse import Warehouse

SCORES_TABLE = "cross_validation_scores"
WEIGHTS_TABLE = "cross_validation_weights"
METRICS_TABLE = "cross_validation_metrics"


@scratch_scope()
def cross_validate(
    warehouse: Warehouse,
    posts: DataFrame,
    keys: Sequence[str] = SEGMENT_COLUMNS,
    target: str = "reach_log",
    *,
    n_folds: int = 5,
    min_samples: int = MIN_SAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Split each group's usable posts into folds and score each with weights fitted on the others.

    Returns every post with its ``fold``, ``actual``, ``n_train`` and ``score``. The score is null
    with fewer than ``min_samples`` training rows. Also writes the weights of every fitted fold, and
    each group's R-squared and error metrics over its scored posts.
    """
    columns = ["post_id", *keys, *FEATURE_COLUMNS, target]
    require_columns(posts, columns)
    with_folds = assign_folds(posts.select(*columns), keys, n_folds, seed)
    weights = computed(fit_fold_models(with_folds, n_folds, keys, target))
    scored = score_folds(with_folds, weights, keys, min_samples).withColumnRenamed(
        target, "actual"
    )
    warehouse.write_all(
        {
            SCORES_TABLE: scored.select(
                "post_id", *keys, "fold", "actual", "n_train", "score"
            ),
            WEIGHTS_TABLE: weights.filter(f"n_samples >= {min_samples}"),
        }
    )
    stored_scores = warehouse.read(SCORES_TABLE)
    r2 = r_squared("score", "actual").alias("r_squared")
    by_group = stored_scores.dropna(subset="score").groupBy(*keys)
    warehouse.write(
        METRICS_TABLE, by_group.agg(r2, *error_aggregates("score", "actual"))
    )
    return stored_scores
