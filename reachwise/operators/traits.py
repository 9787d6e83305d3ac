"""Predict reach from features (traits) available before a post is published."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachwise.operators.lookup import Lookup
from reachwise.operators.sparse_ridge import fit_ridge
from reachwise.schema import CATEGORICAL_COLUMNS, MISSING_TEXT, require_columns
from reachwise.sources.scratch import materialize

RIDGE_PENALTY = 10.0
LABELS = (*CATEGORICAL_COLUMNS, "influencer_id", "campaign_id")
TRAIT_COLUMNS = (*LABELS, "post_timestamp", "post_content")
INTERCEPT = "intercept"


def traits() -> Column:
    """Return a post's traits as an array of (``kind``, ``value``) structs.

    Includes the ``LABELS`` columns, hour and weekday (Monday is 0), each ``None`` if missing, and
    every distinct word in the full caption. Only ASCII letters are lowercased.
    """
    categoricals = {name: F.col(name) for name in LABELS}
    categoricals |= {
        "hour": F.hour("post_timestamp"),
        "weekday": F.weekday("post_timestamp"),
    }
    lowercased = F.translate(
        F.coalesce("post_content", F.lit("")), ascii_uppercase, ascii_lowercase
    )
    words = F.array_distinct(F.regexp_extract_all(lowercased, F.lit(r"[^ \t\r\n]+"), 0))
    return F.concat(
        F.array(*(_trait_struct(kind, value) for kind, value in categoricals.items())),
        F.transform(words, lambda word: _trait_struct("word", word)),
    )


def fit_trait_effects(
    posts: DataFrame, target: str = "reach_log", penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Fit a ridge model and return ``kind``, ``value``, ``n_rows`` and ``effect`` per trait.

    The result includes a row for the intercept. The penalty shrinks the effects of rare traits
    towards 0. Posts with a missing target are dropped.
    """
    require_columns(posts, [*TRAIT_COLUMNS, target])
    rows = posts.dropna(subset=target).select(
        traits().alias("traits"), F.col(target).alias("y")
    )
    creator = F.col("traits")[LABELS.index("influencer_id")]
    effects = fit_ridge(
        rows, penalty, intercept=_trait_struct(INTERCEPT, F.lit("")), owner=creator
    )
    return effects.select("trait.*", "n_rows", "effect")


def predict_from_traits(posts: DataFrame, model: DataFrame) -> DataFrame:
    """Return each post's ID, ``n_traits``, unseen trait count (``n_unseen``) and ``prediction``.

    The prediction is the intercept plus the post's trait effects. Unseen traits contribute 0.
    """
    require_columns(posts, ["post_id", *TRAIT_COLUMNS])
    post_traits = F.array_append(traits(), _trait_struct(INTERCEPT, F.lit(""))).alias(
        "traits"
    )
    indexed = posts.select(
        F.monotonically_increasing_id().alias("row"), "post_id", post_traits
    )
    entries = materialize(indexed, "traits").select(
        "row", "post_id", F.inline("traits")
    )
    effects = Lookup.stored(model.select("kind", "value", "effect"))
    return (
        effects.attach_to(entries, ["kind", "value"])
        .groupBy("row", "post_id")
        .agg(
            F.expr("int(count(*) - 1) AS n_traits"),
            F.expr(
                f"int(count_if(effect IS NULL AND kind != '{INTERCEPT}')) AS n_unseen"
            ),
            F.expr("sum(effect) AS prediction"),
        )
        .drop("row")
    )


def _trait_struct(kind: str, value: Column) -> Column:
    text = F.coalesce(value.cast("string"), F.lit(MISSING_TEXT))
    return F.struct(F.lit(kind).alias("kind"), text.alias("value"))
