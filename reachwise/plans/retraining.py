"""Retraining job: upsert the feed, refit, and promote the better weights for each segment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachwise.operators.linear import weights_from_moments
from reachwise.operators.lookup import join_lookup, computed
from reachwise.operators.moments import group_moments
from reachwise.operators.preparation import fit_medians, prepare_modelling_rows
from reachwise.operators.scoring import SCORE_COLUMN, EngagementModel, score_linear
from reachwise.plans.ingest import merge_feed, init_current_posts
from reachwise.schema import (
    COUNT_COLUMNS,
    SEGMENT_COLUMNS,
    SLOPE_COLUMNS,
    WEIGHTS_SCHEMA,
    conform_to_schema,
    require_columns,
)
from reachwise.sources.models import load_weights, save_model
from reachwise.sources.scratch import scratch_scope
from reachwise.sources.warehouse import Warehouse

CURRENT_TABLE = "current_posts_raw"
PROMOTION_TABLE = "promotion_report"

_MEASURES = (*COUNT_COLUMNS, "reach")


@scratch_scope()
def retrain(
    warehouse: Warehouse,
    posts: DataFrame,
    feed: DataFrame,
    test: DataFrame,
    saved: DataFrame,
) -> DataFrame:
    """Upsert ``feed`` into ``posts``, fit new weights and evaluate them against ``saved``.

    New weights are promoted if the segment had none or if their RMSE on the raw ``test`` posts is
    strictly lower. Overwrites the current posts table, the promotion report and the warehouse's
    model, and returns the report with the published coefficients.
    """
    saved = conform_to_schema(saved, WEIGHTS_SCHEMA)
    require_columns(test, [*SEGMENT_COLUMNS, *_MEASURES])
    init_current_posts(warehouse, CURRENT_TABLE, posts)
    merge_feed(warehouse, CURRENT_TABLE, feed)
    current_posts = warehouse.read(CURRENT_TABLE)
    medians = fit_medians(current_posts, _MEASURES)
    moments = computed(
        group_moments(prepare_modelling_rows(current_posts, medians), SEGMENT_COLUMNS)
    )
    new_weights = weights_from_moments(moments)

    candidates = _weights_as_struct(new_weights, "new").join(
        _weights_as_struct(saved, "saved"), list(SEGMENT_COLUMNS), "full"
    )
    candidates = join_lookup(
        candidates,
        moments.select(*SEGMENT_COLUMNS, F.expr("n_samples AS n_train")),
        SEGMENT_COLUMNS,
    )
    candidates = join_lookup(
        candidates,
        _compare_model_errors(
            prepare_modelling_rows(test, medians), new_weights, saved
        ),
        SEGMENT_COLUMNS,
    )
    selection_expr = (
        "if(saved IS NULL OR new_rmse < saved_rmse, 'new', 'saved') AS chosen"
    )
    decisions = computed(
        candidates.fillna(0, ["n_train", "n_test"]).selectExpr("*", selection_expr)
    )

    best_weights = decisions.selectExpr(
        "if(chosen = 'new', new, saved) AS winner"
    ).select("winner.*")
    save_model(warehouse, EngagementModel(best_weights))
    warehouse.write(PROMOTION_TABLE, decisions.drop("new", "saved"))
    published = load_weights(warehouse).select(
        *SEGMENT_COLUMNS, *SLOPE_COLUMNS, "intercept"
    )
    return warehouse.read(PROMOTION_TABLE).join(published, list(SEGMENT_COLUMNS))


def _weights_as_struct(weights: DataFrame, name: str) -> DataFrame:
    return weights.select(*SEGMENT_COLUMNS, F.struct(*WEIGHTS_SCHEMA.names).alias(name))


def _compare_model_errors(
    posts: DataFrame, new_weights: DataFrame, saved: DataFrame
) -> DataFrame:
    """Compute both models' RMSE per segment in one scan; null where a model lacks the segment."""
    agg_exprs = [F.expr("count(*) AS n_test")]
    for name, weights in (("new", new_weights), ("saved", saved)):
        error = F.expr(
            f"if(has_model = 1, {SCORE_COLUMN} - reach_log, NULL) AS _{name}"
        )
        posts = score_linear(posts, weights).select(*posts.columns, error)
        agg_exprs.append(F.expr(f"sqrt(avg(_{name} * _{name})) AS {name}_rmse"))
    return posts.groupBy(*SEGMENT_COLUMNS).agg(*agg_exprs)
