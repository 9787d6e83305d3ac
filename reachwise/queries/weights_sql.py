"""DuckDB reference SQL used to validate the queries in ``weights``."""

from reachwise.queries.inputs_sql import (
    COUNTS,
    MAE_RMSE,
    PREDICTION,
    SEGMENT,
    TEST,
    TRAIN,
    expand_template,
    featured,
    filled,
    fitted,
    filter_non_negative,
    pearson,
)

_WEIGHT_COLUMNS = ("alpha_likes", "beta_comments", "gamma_shares")
_FITS_CTE = f"WITH {TRAIN}, fits AS {fitted('train')}"

LINEAR_WEIGHTS = (
    f"{_FITS_CTE} SELECT *, 'linear' AS model_type, 'reach_log' AS target_col FROM fits"
)

_IMPRESSION_FEATURES_SQL = featured(
    filter_non_negative(filled("base_posts", "base_posts"), [*COUNTS, "impressions"])
)

IMPRESSION_WEIGHTS = f"""
SELECT *, 'linear' AS model_type, 'impressions_log' AS target_col
FROM {fitted(_IMPRESSION_FEATURES_SQL, target="impressions_log")}
"""

INFLUENCER_WEIGHTS = f"""
WITH {TRAIN},
named AS (SELECT * REPLACE (coalesce(influencer_id, 'None') AS influencer_id) FROM train)
SELECT * FROM {fitted("named", "influencer_id")}
"""

INTEREST_WEIGHTS = f"""
WITH {TRAIN}, entries AS (
    SELECT *, unnest(list_distinct(
        [lower(trim(entry, ' ')) FOR entry IN string_split(audience_interests, ',')]
    )) AS interest
    FROM train
)
SELECT platform, interest, n_samples, {expand_template("@", _WEIGHT_COLUMNS)}, r_squared
FROM {fitted("entries", "platform, interest")} WHERE interest != ''
"""

REFRESH_WEIGHTS = f"""
WITH {TRAIN}, {TEST}, together AS (SELECT * FROM train UNION ALL SELECT * FROM test)
SELECT fits.*, coalesce(n_added, 0) AS n_added
FROM {fitted("together")} fits
LEFT JOIN (SELECT {SEGMENT}, count(*) AS n_added FROM test GROUP BY ALL) USING ({SEGMENT})
"""

FIXED_WEIGHT_BASELINE = f"""{_FITS_CTE}, plain AS (
    SELECT {SEGMENT}, if(min(reach_log) = max(reach_log), 1,
        coalesce({pearson("ln(ln(total + 1) + 1)", "reach_log")} ** 2, 0)) AS baseline_r_squared
    FROM train GROUP BY ALL
)
SELECT {SEGMENT}, n_samples, r_squared AS learned_r_squared, baseline_r_squared,
    r_squared - baseline_r_squared AS r_squared_gain
FROM fits JOIN plain USING ({SEGMENT})
"""

WEIGHTS_REPORT = f"""
SELECT * REPLACE ({expand_template("round_even(@, 4) AS @", [*_WEIGHT_COLUMNS, "r_squared"])})
FROM ({LINEAR_WEIGHTS}) ORDER BY {SEGMENT}
"""

PLATFORM_INSIGHTS = f"""{_FITS_CTE}, led AS (
    SELECT *, list_position([{expand_template("@", _WEIGHT_COLUMNS)}], greatest({expand_template("@", _WEIGHT_COLUMNS)})) AS leader
    FROM fits
)
SELECT platform, count(*) AS total_segments,
    {expand_template("round_even(avg(@), 4) AS avg_@", [*_WEIGHT_COLUMNS, "r_squared"])},
    count(*) FILTER (leader = 1) AS likes_dominant,
    count(*) FILTER (leader = 2) AS comments_dominant,
    count(*) FILTER (leader = 3) AS shares_dominant
FROM led GROUP BY platform
"""

HIGH_IMPACT_POST_TYPES = f"""{_FITS_CTE}
SELECT platform,
    first(post_type ORDER BY beta_comments DESC, post_type) AS comments_post_type,
    round_even(max(beta_comments), 4) AS beta_weight,
    first(post_type ORDER BY gamma_shares DESC, post_type) AS shares_post_type,
    round_even(max(gamma_shares), 4) AS gamma_weight
FROM fits GROUP BY platform
"""

TOP_SEGMENTS = f"""{_FITS_CTE}
SELECT row_number() OVER (ORDER BY r_squared DESC, {SEGMENT})::INT AS place, {SEGMENT},
    r_squared, n_samples
FROM fits QUALIFY place <= 5
"""

SHARE_WEIGHT_MATRIX = f"""{_FITS_CTE}
SELECT platform, max(gamma_shares) FILTER (post_type = 'Image') AS gamma_image,
    max(gamma_shares) FILTER (post_type = 'Video') AS gamma_video,
    max(gamma_shares) FILTER (post_type = 'Link') AS gamma_link,
    avg(gamma_shares) FILTER (post_type NOT IN ('Image', 'Video', 'Link')) AS gamma_other
FROM fits GROUP BY platform
"""

WEIGHTS_LONG = f"""{_FITS_CTE}
SELECT {SEGMENT}, unnest(['Likes (α)', 'Comments (β)', 'Shares (γ)']) AS weight_type,
    unnest([{expand_template("@", _WEIGHT_COLUMNS)}]) AS weight_value
FROM fits
"""

WEIGHT_CHANGE_REPORT = f"""{_FITS_CTE}
SELECT {SEGMENT},
    CASE WHEN saved.n_samples IS NULL THEN 'new' WHEN fits.n_samples IS NULL THEN 'retired'
         ELSE 'both' END AS status,
    fits.n_samples, fits.alpha_likes - saved.alpha_likes AS alpha_change,
    fits.beta_comments - saved.beta_comments AS beta_change,
    fits.gamma_shares - saved.gamma_shares AS gamma_change
FROM fits FULL JOIN saved_weights saved USING ({SEGMENT})
"""

QUARTERLY_WEIGHT_DRIFT = f"""
WITH {TRAIN}, dated AS (
    SELECT *, date_trunc('quarter', post_timestamp)::DATE AS quarter_start
    FROM train WHERE post_timestamp IS NOT NULL
)
SELECT {SEGMENT}, quarter_start, n_samples, {expand_template("@", _WEIGHT_COLUMNS)},
    ({expand_template("abs(@ - lag(@) OVER in_time)", _WEIGHT_COLUMNS, " + ")}) / 2 AS drift
FROM {fitted("dated", f"{SEGMENT}, quarter_start")}
WINDOW in_time AS (PARTITION BY {SEGMENT} ORDER BY quarter_start)
"""

MONTHLY_BACKTEST = f"""
WITH {TRAIN}, dated AS (
    SELECT *, date_trunc('month', post_timestamp)::DATE AS month_start
    FROM train WHERE post_timestamp IS NOT NULL
), earlier AS (
    SELECT * FROM (SELECT DISTINCT {SEGMENT}, month_start FROM dated) JOIN train USING ({SEGMENT})
    WHERE post_timestamp < month_start
), predicted AS (
    SELECT {SEGMENT}, month_start, n_samples, reach_log AS actual, {PREDICTION} AS score
    FROM dated JOIN {fitted("earlier", f"{SEGMENT}, month_start")} USING ({SEGMENT}, month_start)
)
SELECT {SEGMENT}, month_start, n_samples AS n_train, count(*) AS n_test, {MAE_RMSE}
FROM predicted GROUP BY ALL
"""
