"""DuckDB cross-checks of the queries in ``scores``."""

from reachwise.queries.inputs_sql import (
    COUNT_RANGES,
    COUNTS,
    FEATURE_RANGES,
    FILLED_SEGMENT,
    PREDICTION,
    SEGMENT,
    TEST,
    clamped,
    expand_template,
    featured,
    filled,
    filter_non_negative,
    percentile,
)

_ALL_TEST = featured(filled("test_posts"))
_LEGACY_SCORES = f"""raw AS (
    SELECT *, (n_samples IS NOT NULL)::INT AS has_model,
        coalesce(alpha_likes * likes_log_log + beta_comments * comments_log_log
                 + gamma_shares * shares_log_log, 0) AS score
    FROM test LEFT JOIN legacy_weights USING ({SEGMENT})
)"""

SAVED_SCORE = f"""if(intercept IS NULL, 0, {PREDICTION}) AS predicted_engagement_score,
    (intercept IS NOT NULL)::INT AS has_model"""

SCORE_LINEAR = f"""
SELECT post_id, {SEGMENT}, {SAVED_SCORE} FROM {_ALL_TEST} LEFT JOIN saved_weights USING ({SEGMENT})
"""

SCORE_LEGACY_WEIGHTS = f"""
WITH {TEST}, {_LEGACY_SCORES}, shift AS (
    SELECT if(avg(score) BETWEEN {percentile("reach_log", 0.01)}
                             AND {percentile("reach_log", 0.99)},
              0, avg(reach_log) - avg(score)) AS score_offset
    FROM raw
)
SELECT post_id, {SEGMENT}, reach_log, score + score_offset AS predicted_engagement_score,
    score_offset, has_model
FROM raw, shift
"""

SCORE_WITHOUT_ACTUALS = f"""
WITH test AS {featured(filter_non_negative(filled("test_posts"), COUNTS))}, {_LEGACY_SCORES}, usual AS (
    SELECT {percentile("reach_log", 0.01)} AS low, {percentile("reach_log", 0.99)} AS high
    FROM (SELECT ln(reach::DOUBLE + 1) AS reach_log FROM train_posts WHERE reach >= 0)
), shift AS (
    SELECT if(mean < low OR mean > high, (low + high) / 2 - mean, 0) AS score_offset
    FROM usual, (SELECT avg(score) AS mean FROM raw)
)
SELECT post_id, {SEGMENT}, score + score_offset AS predicted_engagement_score, score_offset
FROM raw, shift
"""

_TARGET = f"""
SELECT '@' AS target_col, count(*) AS n_rows, {percentile("@", 0.01)} AS range_low,
    {percentile("@", 0.99)} AS range_high, avg(@) AS mean_value
FROM test
"""

TARGET_RANGE = f"WITH {TEST} {expand_template(_TARGET, ['reach_log', 'engagement_rate'], 'UNION ALL')}"

_CLIPPED = "coalesce(posts.@_log_log NOT BETWEEN @_low AND @_high, false)::INT"

CLIP_TO_TRAIN_RANGE = f"""
SELECT post_id, {expand_template(clamped("@_log_log", "@") + " AS @_log_log")},
    {expand_template(_CLIPPED, COUNTS, " + ")} AS n_clipped
FROM {_ALL_TEST} posts, {FEATURE_RANGES}
"""

_AUDIT = """
SELECT '@_log_log' AS feature, min(@_low) AS train_min, max(@_high) AS train_max,
    min(@_log_log) AS test_min, max(@_log_log) AS test_max,
    count(*) FILTER (@_log_log < @_low) AS n_below, count(*) FILTER (@_log_log > @_high) AS n_above,
    count(*) FILTER (@_log_log IS NULL) AS n_undefined
FROM compared
"""

FEATURE_RANGE_AUDIT = f"""
WITH compared AS (SELECT * FROM {_ALL_TEST}, {FEATURE_RANGES}) {expand_template(_AUDIT, COUNTS, "UNION ALL")}
"""

MISSING_SEGMENTS = f"""
SELECT {SEGMENT}, count(*) AS n_rows, n_rows / (SELECT count(*) FROM test_posts) AS row_share
FROM (SELECT {FILLED_SEGMENT} FROM test_posts) ANTI JOIN saved_weights USING ({SEGMENT})
GROUP BY {SEGMENT}
"""

_OUTLIERS = expand_template(
    "count(*) FILTER (@ >= 0 AND @ NOT BETWEEN @_low AND @_high)", COUNTS, " + "
)

RUN_DIAGNOSTICS = f"""
WITH missing AS ({MISSING_SEGMENTS})
SELECT (SELECT count(*) FROM (SELECT DISTINCT {FILLED_SEGMENT} FROM test_posts)) AS n_test_segments,
    count(*) AS n_trained_segments, (SELECT count(*) FROM missing) AS n_missing_segments,
    (SELECT coalesce(sum(n_rows), 0)::BIGINT FROM missing) AS n_rows_without_weights,
    avg(r_squared) AS mean_r_squared, min(r_squared) AS min_r_squared,
    max(r_squared) AS max_r_squared,
    (SELECT {_OUTLIERS} FROM test_posts, {COUNT_RANGES}) AS n_outlier_cells
FROM saved_weights
"""
