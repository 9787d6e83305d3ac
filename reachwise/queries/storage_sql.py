"""DuckDB cross-checks of the queries in ``storage``."""

from reachwise.queries.inputs_sql import (
    LATEST_DELIVERIES,
    FILLED_SEGMENT,
    SEGMENT,
    WITHOUT_NAN,
    expand_template,
    parsed_time,
)

_FIELD = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'
_BAD_INTEGER = expand_template(
    "f[@] IS NOT NULL AND (NOT regexp_full_match(f[@], '-?[0-9]+') OR try(f[@]::BIGINT) IS NULL)",
    ["6", "7", "8", "9", "10", "12"],
    " OR ",
)
_CHECKED_LINES = rf"""
WITH split AS (
    SELECT *, [nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
               FOR field IN regexp_extract_all(csv_text || ',', '({_FIELD}),', 1)] AS f
    FROM post_lines
    WHERE csv_text != '' AND NOT starts_with(csv_text, 'Platform,Post ID,')
), checked AS (
    SELECT *, {parsed_time("f[5]")} AS post_timestamp,
        CASE WHEN NOT regexp_full_match(csv_text, '{_FIELD}(?:,{_FIELD}){{17}}') THEN 'bad_shape'
             WHEN f[2] IS NULL THEN 'missing_id'
             WHEN f[5] IS NOT NULL AND post_timestamp IS NULL THEN 'bad_timestamp'
             WHEN {_BAD_INTEGER} OR NOT regexp_full_match(f[11], 'NaN|-?[0-9]+(\.[0-9]+)?')
                 THEN 'bad_number' END AS reason
    FROM split
)"""

IMPORT_POSTS = f"""{_CHECKED_LINES}
SELECT line_id, dataset, f[2] AS post_id, f[1] AS platform, f[3] AS post_type,
    f[4] AS post_content, post_timestamp, f[6]::BIGINT AS likes, f[7]::BIGINT AS comments,
    f[8]::BIGINT AS shares, f[9]::BIGINT AS impressions, f[10]::BIGINT AS reach,
    nullif(f[11], 'NaN')::DOUBLE AS engagement_rate_reported, f[12]::BIGINT AS audience_age,
    f[13] AS audience_gender, f[14] AS audience_location, f[15] AS audience_interests,
    f[16] AS campaign_id, f[17] AS sentiment, f[18] AS influencer_id
FROM checked WHERE reason IS NULL
"""

IMPORT_REJECTS = f"""{_CHECKED_LINES}
SELECT line_id, dataset, file_name, reason, csv_text FROM checked WHERE reason IS NOT NULL
"""

APPEND_POSTS = expand_template(
    f"SELECT {WITHOUT_NAN} FROM @_posts", ["train", "test"], " UNION ALL "
)

UPSERT_POSTS = f"""
SELECT {WITHOUT_NAN} FROM (
    SELECT DISTINCT *, NULL::BIGINT AS delivery_id, NULL::TIMESTAMP AS measured_at, 'kept' AS action
    FROM train_posts WHERE post_id NOT IN (SELECT post_id FROM post_feed)
    UNION ALL BY NAME
    SELECT * EXCLUDE (received_at),
        if(post_id IN (SELECT post_id FROM train_posts), 'updated', 'inserted') AS action
    FROM {LATEST_DELIVERIES}
)
"""

EXPORT_POSTS = expand_template(
    f"SELECT '@' AS dataset, {WITHOUT_NAN} FROM @_posts",
    ["train", "test"],
    " UNION ALL ",
)

QUERY_STORED_POSTS = f"SELECT {WITHOUT_NAN} FROM train_posts WHERE likes > 100"

_STAGE_ROWS = expand_template(
    f"""SELECT '@' AS data_source, 'raw' AS data_type, post_id, {SEGMENT} FROM @_posts
        UNION ALL SELECT '@', 'processed', post_id, {FILLED_SEGMENT} FROM @_posts""",
    ["train", "test"],
    " UNION ALL ",
)

STAGE_CATALOG = f"""
SELECT data_source || '_data_' || data_type AS table_name, data_source, data_type,
    count(*) AS n_rows, count(DISTINCT post_id) AS n_posts,
    count(DISTINCT [{SEGMENT}]) FILTER (platform || post_type IS NOT NULL) AS n_segments,
    count(*) FILTER (platform || post_type IS NULL) AS n_null_key_rows
FROM ({_STAGE_ROWS}) GROUP BY ALL
"""

SAVE_LOAD_WEIGHTS = expand_template(
    f"""
SELECT 'saved' AS model_name, '@' AS loaded_from, {SEGMENT}, alpha_raw AS alpha,
    beta_raw AS beta, gamma_raw AS gamma, intercept, r_squared, n_samples
FROM saved_weights
UNION ALL
SELECT 'legacy', '@', {SEGMENT}, alpha_likes, beta_comments, gamma_shares, 0, r_squared, n_samples
FROM legacy_weights
""",
    ["table", "csv"],
    "UNION ALL",
)

REMEASURED_POSTS = f"""
SELECT {WITHOUT_NAN} FROM train_posts WHERE post_id IN (SELECT post_id FROM post_feed)
"""
