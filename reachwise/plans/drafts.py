"""Train and apply a model that predicts the reach of drafts, which have no interactions yet."""

from pyspark.sql import DataFrame

from reachwise.operators.traits import (
    RIDGE_PENALTY,
    fit_trait_effects,
    predict_from_traits,
)
from reachwise.sources.scratch import scratch_scope
from reachwise.sources.warehouse import Warehouse

EFFECTS_TABLE = "trait_effects"


@scratch_scope()
def train_draft_model(
    warehouse: Warehouse, posts: DataFrame, penalty: float = RIDGE_PENALTY
) -> None:
    """Fit each trait's additive effect on ``reach_log`` and overwrite the effects table."""
    warehouse.write(EFFECTS_TABLE, fit_trait_effects(posts, penalty=penalty))


def score_drafts(warehouse: Warehouse, drafts: DataFrame) -> DataFrame:
    """Add the saved model's ``predicted_reach_log`` and a measure of traits unseen in training."""
    scored = predict_from_traits(drafts, warehouse.read(EFFECTS_TABLE))
    return scored.withColumnRenamed("prediction", "predicted_reach_log")
