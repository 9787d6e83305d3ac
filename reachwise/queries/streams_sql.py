"""DuckDB cross-checks of the queries in ``streams``, written as equivalent batch queries."""

from reachwise.queries.features_sql import PROCESSED_COLUMNS
from reachwise.queries.inputs_sql import (
    COUNT_RANGES,
    COUNTS,
    FEATURE_RANGES,
    LATEST_DELIVERIES,
    MAE_RMSE,
    FILLED_SEGMENT,
    PREDICTION,
    SEGMENT,
    WITHOUT_NAN,
    clamped,
    expand_template,
    featured,
    filled,
    fitted,
    filter_non_negative,
    percentile,
    prepared,
    usable,
    winners,
)
from reachwise.queries.scores_sql import SAVED_SCORE

_NAMED_FEED = f"(SELECT * REPLACE ({FILLED_SEGMENT}) FROM post_feed)"

STREAM_IMPORT_POSTS = f"SELECT DISTINCT {WITHOUT_NAN} FROM post_feed"

STREAM_UPSERT_POSTS = f"""
SELECT post_id, delivery_id, measured_at, {SEGMENT}, likes, comments, shares, impressions, reach
FROM {LATEST_DELIVERIES}
"""

STREAM_PREPARE_FEATURES = (
    f"SELECT delivery_id, {PROCESSED_COLUMNS} FROM {prepared('post_feed')}"
)

STREAM_SCORE_POSTS = f"""
SELECT delivery_id, post_id, {SEGMENT}, {SAVED_SCORE}
FROM (
    SELECT * REPLACE ({expand_template(clamped("@_log_log", "@") + " AS @_log_log")})
    FROM {featured(filled("post_feed"))}, {FEATURE_RANGES}
) LEFT JOIN saved_weights USING ({SEGMENT})
"""

STREAM_SEGMENT_WEIGHTS = f"""
SELECT * EXCLUDE (alpha_likes, beta_comments, gamma_shares) FROM {fitted(usable(LATEST_DELIVERIES))}
"""

STREAM_TRENDING_ALERTS = f"""
WITH thresholds AS (
    SELECT {SEGMENT}, {percentile("ln(reach + 1)", 0.9)} AS threshold
    FROM {filter_non_negative(filled("train_posts"), ["reach"])} GROUP BY ALL
), qualifying AS (
    SELECT post_id, delivery_id, measured_at, {SEGMENT}, reach_log, threshold
    FROM {featured(_NAMED_FEED)} JOIN thresholds USING ({SEGMENT})
    WHERE measured_at IS NOT NULL AND reach_log >= threshold
)
SELECT * FROM {winners("measured_at, delivery_id", "qualifying")}
"""

STREAM_DAILY_ERROR = f"""
SELECT measured_day, platform, count(*) AS n_deliveries, avg(score - actual) AS bias, {MAE_RMSE}
FROM (
    SELECT DISTINCT delivery_id, measured_at::DATE AS measured_day, platform,
        reach_log AS actual, {PREDICTION} AS score
    FROM {featured(filter_non_negative(_NAMED_FEED))} JOIN saved_weights USING ({SEGMENT})
    WHERE measured_at IS NOT NULL
) GROUP BY ALL
"""

STREAM_DIAGNOSTICS = f"""
SELECT {SEGMENT}, (intercept IS NOT NULL)::INT AS has_model, count(*) AS n_rows,
    {expand_template("count(*) FILTER (@ IS NULL OR @ < 0)", COUNTS, " + ")} AS n_unusable,
    {expand_template("count(*) FILTER (@ >= 0 AND @ < @_low)", COUNTS, " + ")} AS n_below,
    {expand_template("count(*) FILTER (@ > @_high)", COUNTS, " + ")} AS n_above
FROM (SELECT * FROM {_NAMED_FEED}, {COUNT_RANGES}) LEFT JOIN saved_weights USING ({SEGMENT})
GROUP BY 1, 2, 3
"""

STREAM_ENGAGEMENT_GAINS = f"""
WITH days AS (
    SELECT *, measured_at::DATE AS measured_day FROM {filter_non_negative(_NAMED_FEED, COUNTS)}
    WHERE measured_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY post_id, measured_day ORDER BY measured_at DESC, delivery_id DESC) = 1
), gains AS (
    SELECT post_id, measured_day, delivery_id, {SEGMENT},
        (measured_day - lag(measured_day) OVER by_day)::INT AS n_days,
        {expand_template("@ - lag(@) OVER by_day AS @_gain")}
    FROM days WINDOW by_day AS (PARTITION BY post_id ORDER BY measured_day)
)
SELECT gains.*,
    (likes_gain * coalesce(alpha_likes, 0.33) + comments_gain * coalesce(beta_comments, 0.33)
     + shares_gain * coalesce(gamma_shares, 0.34)) / n_days AS engagement_per_day
FROM gains LEFT JOIN saved_weights USING ({SEGMENT})
"""
