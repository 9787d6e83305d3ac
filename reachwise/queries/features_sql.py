"""DuckDB cross-checks of the queries in ``features``."""

from reachwise.queries.inputs_sql import (
    NUMERIC_COLUMNS,
    SEGMENT,
    age_scale,
    expand_template,
    parsed_time,
    prepared,
)

_CATEGORIES = ("platform", "post_type", "sentiment")
_TEXT_COLUMNS = (
    *_CATEGORIES,
    "post_content",
    "audience_gender",
    "audience_location",
    "audience_interests",
    "campaign_id",
    "influencer_id",
)
_NAN_TO_NULL = "if(isnan(@::DOUBLE), NULL, @::DOUBLE)"
_MEDIAN = f"(SELECT median({_NAN_TO_NULL}) FROM train_posts)"

PROCESSED_COLUMNS = f"""post_id, {SEGMENT}, {expand_template("@_log_log")}, reach_log, engagement_rate,
    engagement_density"""

PREPARE_TRAIN = f"SELECT {PROCESSED_COLUMNS} FROM {prepared('train_posts')}"

PREPARE_TEST = f"SELECT {PROCESSED_COLUMNS} FROM {prepared('test_posts')}"

_CATEGORY_COUNTS = """
SELECT 'category', '@', coalesce(@, 'None'), count(*) FROM train_posts GROUP BY 3
"""

PREPARATION_STATE = f"""
SELECT 'statistic' AS kind, 'audience_age' AS column_name, unnest(['mean', 'scale']) AS entry,
    unnest([age_mean, age_scale]) AS amount
FROM {age_scale("train_posts")}
UNION ALL {expand_template(f"SELECT 'statistic', '@', 'median', {_MEDIAN}", NUMERIC_COLUMNS, " UNION ALL ")}
UNION ALL {expand_template(_CATEGORY_COUNTS, _CATEGORIES, " UNION ALL ")}
"""

IMPUTE_MISSING = f"""
SELECT * REPLACE (
    {expand_template(f"coalesce({_NAN_TO_NULL}, {_MEDIAN}) AS @", NUMERIC_COLUMNS)},
    {expand_template("coalesce(@, 'None') AS @", _TEXT_COLUMNS)}
) FROM train_posts
"""

_FLAGS = "array_to_string([(entry = coalesce(@, 'None'))::INT FOR entry IN @_list], '') AS @_flags"

ONE_HOT_ENCODE = f"""
SELECT *, {expand_template("(@_flags NOT LIKE '%1%')::INT", _CATEGORIES, " + ")} AS n_unseen FROM (
    SELECT post_id, {expand_template(_FLAGS, _CATEGORIES)}
    FROM test_posts, (
        SELECT {expand_template("list_sort(list(DISTINCT coalesce(@, 'None'))) AS @_list", _CATEGORIES)}
        FROM train_posts
    )
)
"""

_LABELS = (*_CATEGORIES, "influencer_id", "campaign_id")
_LABEL_STRUCTS = expand_template(
    "{column_name: '@', entry: coalesce(@, 'None')}", _LABELS
)

SPARSE_CATEGORY_VECTORS = f"""
SELECT post_id, len(known)::INT AS size, coalesce(array_to_string(
    list_sort([list_position(known, own) - 1 FOR own IN [{_LABEL_STRUCTS}] IF own IN known]), ','
), '') AS indices
FROM test_posts, (
    SELECT list_sort(list(DISTINCT category)) AS known
    FROM (SELECT unnest([{_LABEL_STRUCTS}]) AS category FROM train_posts)
)
"""

TEMPORAL_FEATURES = f"""
SELECT {SEGMENT}, post_timestamp AS timestamp_text, {parsed_time("post_timestamp")} AS posted_at,
    hour(posted_at)::INT AS hour_of_day, (isodow(posted_at) - 1)::INT AS day_of_week,
    (day_of_week >= 5)::INT AS is_weekend
FROM base_posts
"""

PREPARE_IMPRESSION_FEATURES = f"""
SELECT {SEGMENT}, coalesce(sentiment, 'None') AS sentiment, {expand_template("@_log_log")}, impressions_log,
    age_scaled, engagement_rate, engagement_density,
    total / nullif(audience_age + 1, 0) AS raw_age_density
FROM {prepared("base_posts", "base_posts")}
"""
