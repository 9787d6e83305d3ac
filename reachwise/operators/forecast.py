"""Forecast a post's settled reach from its first-day metrics."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachwise.functions.features import log_count
from reachwise.functions.statistics import mean
from reachwise.operators.lookup import join_lookup
from reachwise.operators.preparation import (
    add_features,
    drop_negative,
    fill_missing_segments,
)
from reachwise.schema import (
    COUNT_COLUMNS,
    FEATURE_COLUMNS,
    MIN_SAMPLES,
    SEGMENT_COLUMNS,
    require_columns,
)
from reachwise.sources.scratch import materialize

EARLY_HOURS = 24
SETTLED_HOURS = 72

# Singular values of the covariance matrix below this fraction of the largest are treated as zero.
_RANK_TOLERANCE = 1e-13


def forecast_reach(
    feed: DataFrame,
    early_hours: float = EARLY_HOURS,
    settled_hours: float = SETTLED_HOURS,
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """Return one forecast row per post measured within ``early_hours`` of publication.

    For each segment, the latest reach is regressed on the counts and age at the last early
    measurement, using posts that were also measured after ``settled_hours``. ``forecast_reach_log``
    is null in segments with fewer than ``min_samples`` such posts. ``settled_reach`` is null for
    posts that have not settled yet.
    """
    posts = add_features(
        _get_early_and_settled_metrics(feed, early_hours, settled_hours), target=None
    )
    feature_cols = ["age_hours", *FEATURE_COLUMNS]
    settled = posts.dropna(subset="settled_reach").withColumn(
        "y", log_count("settled_reach")
    )
    models = _fit_least_squares(settled, feature_cols, "y", min_samples)
    terms = (
        f"slopes[{index}] * ({name} - means[{index}])"
        for index, name in enumerate(feature_cols)
    )
    forecast = F.expr(f"mean_y + {' + '.join(terms)} AS forecast_reach_log")
    return join_lookup(posts, models, SEGMENT_COLUMNS).select(
        "post_id",
        *SEGMENT_COLUMNS,
        "delivery_id",
        "age_hours",
        "settled_reach",
        forecast,
    )


def _get_early_and_settled_metrics(
    feed: DataFrame, early_hours: float, settled_hours: float
) -> DataFrame:
    """Return each post's last early measurement and its latest settled reach.

    Both come from a single aggregation that combines map-side before the shuffle.
    """
    require_columns(feed, ["post_id", "delivery_id", "measured_at", "post_timestamp"])
    age_hours = F.expr(
        "double(cast(measured_at - post_timestamp AS decimal(20, 6))) / 3600"
    )
    with_age = fill_missing_segments(feed).withColumn("age_hours", age_hours)
    valid_rows = drop_negative(with_age, ["age_hours", *COUNT_COLUMNS, "reach"])
    age = F.col("age_hours")
    sort_key = F.struct("measured_at", "delivery_id")
    early_metrics = F.struct(
        *SEGMENT_COLUMNS, "delivery_id", "age_hours", *COUNT_COLUMNS
    )
    latest = valid_rows.groupBy("post_id").agg(
        F.max_by(early_metrics, F.when(age <= early_hours, sort_key)).alias("early"),
        F.max_by("reach", F.when(age >= settled_hours, sort_key)).alias(
            "settled_reach"
        ),
    )
    early_posts = latest.where("early IS NOT NULL").select(
        "post_id", "early.*", "settled_reach"
    )
    return materialize(early_posts, "early-posts")


def _fit_least_squares(
    rows: DataFrame, feature_cols: Sequence[str], target: str, min_samples: int
) -> DataFrame:
    """Return each segment's means and minimum-norm ``slopes`` for any number of features."""

    def covariance(v: str, w: str):
        return F.expr(
            f"if(min({v}) < max({v}) AND min({w}) < max({w}), covar_pop({v}, {w}), 0d)"
        )

    n_features = len(feature_cols)
    tolerance = _RANK_TOLERANCE

    @F.pandas_udf("array<double>")
    def solve(moments: pd.Series) -> pd.Series:
        systems = (np.reshape(flat, (n_features, -1)) for flat in moments)
        return pd.Series(
            [np.linalg.pinv(m[:, :-1], tolerance) @ m[:, -1] for m in systems]
        )

    moments = rows.groupBy(*SEGMENT_COLUMNS).agg(
        F.count("*").alias("n_samples"),
        F.array(*map(mean, feature_cols)).alias("means"),
        mean(target).alias("mean_y"),
        F.array(
            *(covariance(v, w) for v in feature_cols for w in [*feature_cols, target])
        ).alias("moments"),
    )
    eligible = moments.where(F.col("n_samples") >= min_samples)
    return eligible.select(
        *SEGMENT_COLUMNS, "means", "mean_y", solve("moments").alias("slopes")
    )
