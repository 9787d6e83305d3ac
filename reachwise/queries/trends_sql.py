"""DuckDB cross-checks of the queries in ``trends``."""

from reachwise.queries.inputs_sql import (
    LABELLED,
    SEGMENT,
    expand_template,
    featured,
    filled,
    fitted,
    with_trending_flag,
    usable,
    zscore,
)

_WEIGHT_COLUMNS = ("alpha_likes", "beta_comments", "gamma_shares")
_ZSCORE_EXPRS = expand_template(zscore("@_log_log") + " AS @_zscore")
_ALL_POSTS_CTE = f"WITH posts AS {featured(filled('train_posts'))}"


def _build_weighted_score_ctes(weights: str, labelled_ctes: str = LABELLED) -> str:
    return f"""
WITH {labelled_ctes}, joined AS (
    SELECT labelled.*, {_ZSCORE_EXPRS}, (w.n_samples IS NOT NULL)::INT AS has_weights,
        coalesce(w.alpha_likes, 0.33) AS alpha_likes,
        coalesce(w.beta_comments, 0.33) AS beta_comments,
        coalesce(w.gamma_shares, 0.34) AS gamma_shares
    FROM labelled LEFT JOIN {weights} w USING ({SEGMENT})
), weighted AS (
    SELECT *, alpha_likes * likes_zscore + beta_comments * comments_zscore
            + gamma_shares * shares_zscore AS weighted_score,
        greatest({expand_template("@", _WEIGHT_COLUMNS)}) AS primary_weight,
        list_position([{expand_template("@", _WEIGHT_COLUMNS)}], primary_weight) AS leader,
        ['Likes', 'Comments', 'Shares'][leader] AS primary_driver
    FROM joined
)"""


LABEL_TRENDING = f"""{_ALL_POSTS_CTE}
SELECT post_id, {SEGMENT}, reach_log, is_trending_threshold AS threshold, is_trending
FROM {with_trending_flag("posts", "reach_log", "is_trending")}
"""

SEGMENT_ZSCORES = (
    f"{_ALL_POSTS_CTE} SELECT post_id, {SEGMENT}, {_ZSCORE_EXPRS} FROM posts"
)

WEIGHTED_ENGAGEMENT_SCORES = f"""{_build_weighted_score_ctes("legacy_weights")}
SELECT post_id, {SEGMENT}, has_weights, weighted_score, greatest({expand_template("@_zscore")}) AS max_zscore,
    primary_driver, primary_weight
FROM weighted
"""

_TOP_POSTS_SQL = f"""top AS (
    SELECT platform,
        row_number() OVER (PARTITION BY platform ORDER BY reach DESC, post_id)::INT AS place,
        post_id, post_type, round_even(reach_log, 4) AS reach_log,
        {expand_template("round_even(@_zscore, 2) + 0 AS @_zscore")},
        round_even(weighted_score, 2) + 0 AS weighted_score,
        {expand_template("round_even(@, 4) AS @", _WEIGHT_COLUMNS)}, primary_driver, leader
    FROM weighted WHERE is_trending = 1 QUALIFY place <= 5
)
SELECT * EXCLUDE (leader), printf(
    'Weighted score %.2f. On %s %s posts, %s count most (weight %.4f); z-score here: %.2f.',
    weighted_score, {SEGMENT}, primary_driver, greatest({expand_template("@", _WEIGHT_COLUMNS)}),
    [{expand_template("@_zscore")}][leader]
) AS explanation
FROM top
"""

TOP_TRENDING_POSTS = f"{_build_weighted_score_ctes('saved_weights')}, {_TOP_POSTS_SQL}"

_CAMPAIGN_CTES = f"""train AS (
    SELECT * REPLACE (coalesce(campaign_id, 'None') AS platform) FROM {usable("train_posts")}
), labelled AS {with_trending_flag("train", "reach_log", "is_trending")}"""

TREND_REPORT_BY_GROUP = f"""
SELECT platform AS group_value, * EXCLUDE (platform)
FROM ({_build_weighted_score_ctes(fitted("train"), _CAMPAIGN_CTES)}, {_TOP_POSTS_SQL})
"""

TRAINING_SUMMARY = f"""
WITH {LABELLED},
eligible AS (SELECT {SEGMENT} FROM labelled GROUP BY ALL HAVING count(*) >= 10),
tops AS (SELECT least(sum(is_trending), 5) AS n FROM labelled GROUP BY platform)
SELECT (SELECT count(*) FROM labelled) AS n_rows, count(*) AS n_segments,
    count(DISTINCT platform) AS n_platforms, count(DISTINCT post_type) AS n_post_types,
    (SELECT count(*) FROM labelled WHERE is_trending = 1) AS n_trending,
    (SELECT coalesce(sum(n), 0)::BIGINT FROM tops) AS n_top_posts
FROM eligible
"""

CAMPAIGN_PERFORMANCE = f"""
WITH {LABELLED}
SELECT campaign_id, count(*) AS n_rows, count(DISTINCT influencer_id) AS n_influencers,
    sum(is_trending)::BIGINT AS n_trending, sum(reach) AS total_reach,
    avg(engagement_rate) AS mean_engagement_rate, avg(reach_zscore) AS mean_reach_zscore
FROM (SELECT *, {zscore("reach_log")} AS reach_zscore FROM labelled)
WHERE campaign_id IS NOT NULL GROUP BY ALL
"""

TOP_INFLUENCERS = f"""
WITH {LABELLED}, creators AS (
    SELECT platform, influencer_id, count(*) AS n_rows, sum(is_trending)::BIGINT AS n_trending
    FROM labelled WHERE influencer_id IS NOT NULL GROUP BY ALL HAVING n_trending > 0
)
SELECT platform,
    row_number() OVER (
        PARTITION BY platform ORDER BY n_trending DESC, n_rows, influencer_id
    )::INT AS place,
    influencer_id, n_rows, n_trending, n_trending / n_rows AS trending_share
FROM creators QUALIFY place <= 10
"""

POSTING_TIME_PROFILE = f"""
WITH {LABELLED}
SELECT platform, (isodow(post_timestamp) - 1)::INT AS day_of_week,
    hour(post_timestamp)::INT AS hour_of_day, (isodow(post_timestamp) > 5)::INT AS is_weekend,
    count(*) AS n_rows, avg(is_trending) AS trending_share,
    avg(engagement_rate) AS mean_engagement_rate
FROM labelled WHERE post_timestamp IS NOT NULL GROUP BY ALL
"""

HASHTAG_TRENDING_RATES = f"""
WITH {LABELLED}, tagged AS (
    SELECT is_trending, unnest(list_distinct(
        [lower(tag) FOR tag IN regexp_extract_all(post_content, '#([A-Za-z0-9_]+)', 1)]
    )) AS hashtag
    FROM labelled
)
SELECT hashtag, count(*) AS n_rows, sum(is_trending)::BIGINT AS n_trending,
    avg(is_trending) / (SELECT avg(is_trending) FROM labelled) AS lift
FROM tagged GROUP BY hashtag
"""
