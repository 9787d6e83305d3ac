"""DuckDB cross-checks of the queries in ``profiles``."""

from itertools import combinations

from reachwise.queries.inputs_sql import (
    COUNTS,
    FILLED_SEGMENT,
    NUMERIC_COLUMNS,
    SEGMENT,
    TRAIN,
    expand_template,
    pearson,
    with_p_value,
)

_FINITE = expand_template(
    "if(isfinite(@::DOUBLE), @::DOUBLE, NULL) AS @", NUMERIC_COLUMNS
)
_STRENGTH = """CASE WHEN abs(correlation) < 0.1 THEN 'negligible'
    WHEN abs(correlation) < 0.3 THEN 'weak' WHEN abs(correlation) < 0.5 THEN 'moderate'
    WHEN abs(correlation) < 0.7 THEN 'strong' WHEN abs(correlation) >= 0.7 THEN 'very strong'
    END AS strength"""
_DIRECTION = "['negative', 'positive'][(correlation > 0)::INT + 1] AS direction"

_SUMMARY = """
SELECT dataset, '@' AS column_name, count(@) AS n_values, count(*) FILTER (@ IS NULL) AS n_missing,
    count(*) FILTER (@ < 0) AS n_negative, avg(@) AS mean_value, stddev_samp(@) AS std_value,
    min(@) AS min_value, max(@) AS max_value
FROM numbers GROUP BY dataset
"""

COLUMN_SUMMARY = f"""
WITH numbers AS (
    {expand_template(f"SELECT '@' AS dataset, {_FINITE} FROM @_posts", ["train", "test"], " UNION ALL ")}
)
{expand_template(_SUMMARY, NUMERIC_COLUMNS, "UNION ALL")}
"""

_REPORT = f"""
SELECT '@' AS col1, 'reach' AS col2, {pearson("@", "reach")} AS correlation,
    {_STRENGTH}, {_DIRECTION},
    avg(@) AS col1_mean, stddev_samp(@) AS col1_std,
    min(@)::DOUBLE AS col1_min, max(@)::DOUBLE AS col1_max,
    avg(reach) AS col2_mean, stddev_samp(reach) AS col2_std,
    min(reach)::DOUBLE AS col2_min, max(reach)::DOUBLE AS col2_max
FROM train_posts
"""

CORRELATION_REPORT = expand_template(_REPORT, COUNTS, "UNION ALL")

_PAIRS = " UNION ALL ".join(
    f"""SELECT '{x}' AS col1, '{y}' AS col2, count({x} + {y}) AS n_pairs,
        {pearson(x, y)} AS correlation FROM numbers"""
    for x, y in combinations(sorted(NUMERIC_COLUMNS), 2)
)

CORRELATION_MATRIX = f"""
WITH numbers AS (SELECT {_FINITE} FROM train_posts)
SELECT *, {_STRENGTH}, {_DIRECTION} FROM ({_PAIRS})
"""

_BY_SEGMENT = f"""
SELECT {FILLED_SEGMENT}, '@' AS metric, count(@::DOUBLE + reach) AS n_pairs,
    {pearson("@", "reach")} AS correlation, {_STRENGTH}
FROM train_posts GROUP BY 1, 2
"""

SEGMENT_CORRELATIONS = f"""
WITH measured AS ({expand_template(_BY_SEGMENT, COUNTS, "UNION ALL")})
SELECT * FROM {with_p_value("measured", "correlation", "n_pairs")}
"""

SEGMENT_GRID = f"""
WITH {TRAIN}
SELECT {SEGMENT}, count(post_id) AS n_rows,
    CASE WHEN n_rows = 0 THEN 'empty' WHEN n_rows < 10 THEN 'too_small' ELSE 'eligible' END status
FROM (
    SELECT * FROM (SELECT DISTINCT platform FROM train), (SELECT DISTINCT post_type FROM train)
) LEFT JOIN train USING ({SEGMENT})
GROUP BY {SEGMENT}
"""

_DRIFT_VALUES = expand_template(
    f"SELECT {FILLED_SEGMENT}, '@' column_name, is_train, if(@ >= 0, @, NULL) AS value FROM posts",
    [*COUNTS, "impressions", "reach", "audience_age"],
    " UNION ALL ",
)

FEATURE_DRIFT_REPORT = f"""
WITH posts AS (
    SELECT *, true AS is_train FROM train_posts UNION ALL SELECT *, false FROM test_posts
), stacked AS ({_DRIFT_VALUES}), ranked AS (
    SELECT {SEGMENT}, column_name,
        count(if(is_train, value, NULL)) OVER whole AS n_train,
        count(if(is_train, NULL, value)) OVER whole AS n_test,
        count(if(is_train, value, NULL)) OVER (whole ORDER BY value) / nullif(n_train, 0)
            - count(if(is_train, NULL, value)) OVER (whole ORDER BY value) / nullif(n_test, 0)
            AS gap
    FROM stacked WINDOW whole AS (PARTITION BY {SEGMENT}, column_name)
)
SELECT {SEGMENT}, column_name, n_train, n_test, max(abs(gap)) AS ks_distance,
    (ks_distance > 1.358 * sqrt(1 / nullif(n_train, 0) + 1 / nullif(n_test, 0)))::INT AS drifted
FROM ranked GROUP BY {SEGMENT}, column_name, n_train, n_test
"""
