"""Estimate the separate effects of creators and campaigns on reach.

The model is a ridge regression with one coefficient per creator and per campaign, far too many for
a dense matrix. ``sparse_ridge`` fits it, using each post's two ids as sparse features (``traits``).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachwise.operators.lookup import join_lookup
from reachwise.operators.sparse_ridge import fit_ridge
from reachwise.schema import SEGMENT_COLUMNS, require_columns

_IDS = {"creator": "influencer_id", "campaign": "campaign_id"}


def fit_creator_and_campaign_effects(
    posts: DataFrame, target: str = "reach_log", keys: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Return ``kind``, ``entity_id``, ``n_rows`` and ``effect`` for each creator and each campaign.

    The effects model the deviation of a post's target from its group mean, minimizing the sum of
    squared residuals plus the sum of squared effects. Null ids contribute no effect.
    """
    require_columns(posts, [*keys, *_IDS.values(), target])
    posts = posts.dropna(subset=[*keys, target])
    means_df = posts.groupBy(*keys).agg(F.avg(target).alias("_mean"))
    entity_structs = ", ".join(
        f"struct('{kind}' AS kind, {id_col} AS entity_id)"
        for kind, id_col in _IDS.items()
    )
    features_expr = f"filter(array({entity_structs}), trait -> trait.entity_id IS NOT NULL) AS traits"
    train_df = join_lookup(posts, means_df, keys).selectExpr(
        features_expr, f"`{target}` - _mean AS y"
    )
    creator_feature = F.expr("get(filter(traits, trait -> trait.kind = 'creator'), 0)")
    return fit_ridge(train_df, penalty=1, owner=creator_feature).select(
        "trait.*", "n_rows", "effect"
    )
