"""Incrementally update linear weights from new batches of posts without rereading earlier ones.

Each batch's moments are stored alongside the model. Pooling them gives the same fit as training on
all rows. Adding a batch is idempotent: adding it again only overwrites that batch's moments.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachwise.operators.linear import weights_from_moments
from reachwise.operators.lookup import join_lookup, computed
from reachwise.operators.moments import group_moments, cumulative_moments
from reachwise.operators.preparation import (
    PreparationState,
    fit_preparation_state,
    prepare_modelling_rows,
)
from reachwise.operators.scoring import EngagementModel
from reachwise.schema import COUNT_COLUMNS, SEGMENT_COLUMNS
from reachwise.sources.models import load_state, load_weights, save_model, save_state
from reachwise.sources.warehouse import Warehouse

MOMENTS_TABLE = "batch_moments"
HISTORY_BATCH = "history"


def init_weights(warehouse: Warehouse, history: DataFrame) -> None:
    """Fit initial weights on raw posts and save them with the state that ``add_batch`` needs."""
    state = fit_preparation_state(history, [*COUNT_COLUMNS, "reach"], categories=())
    save_state(warehouse, state)
    _refit(warehouse, _batch_moments(history, state, HISTORY_BATCH))


def add_batch(warehouse: Warehouse, posts: DataFrame, batch_name: str) -> DataFrame:
    """Update the saved weights with a named batch of raw posts; return them with ``n_added``."""
    if batch_name == HISTORY_BATCH:
        raise ValueError(
            f"The name {HISTORY_BATCH!r} is kept for the posts of the first fit"
        )
    other_moments = warehouse.read(MOMENTS_TABLE).filter(F.col("batch") != batch_name)
    _refit(
        warehouse,
        other_moments.unionByName(
            _batch_moments(posts, load_state(warehouse), batch_name)
        ),
    )
    added_moments = warehouse.read(MOMENTS_TABLE).filter(F.col("batch") == batch_name)
    added_counts = added_moments.select(
        *SEGMENT_COLUMNS, F.expr("n_samples AS n_added")
    )
    return join_lookup(load_weights(warehouse), added_counts, SEGMENT_COLUMNS).fillna(
        {"n_added": 0}
    )


def _batch_moments(
    posts: DataFrame, state: PreparationState, batch_name: str
) -> DataFrame:
    moments = group_moments(
        prepare_modelling_rows(posts, state.medians), SEGMENT_COLUMNS
    )
    return moments.withColumn("batch", F.lit(batch_name))


def _refit(warehouse: Warehouse, moments: DataFrame) -> None:
    warehouse.write(MOMENTS_TABLE, moments)
    pooled = cumulative_moments(warehouse.read(MOMENTS_TABLE), SEGMENT_COLUMNS, "batch")
    last_batch = F.max("batch").over(Window.partitionBy(*SEGMENT_COLUMNS))
    totals = pooled.withColumn("last_batch", last_batch).filter("batch = last_batch")
    save_model(warehouse, EngagementModel(computed(weights_from_moments(totals))))
