"""DuckDB cross-checks of the queries in ``evaluation``."""

from reachwise.queries.inputs_sql import (
    MAE_RMSE,
    PREDICTION,
    R_SQUARED,
    SEGMENT,
    TEST,
    TRAIN,
    TREND_PRECISION,
    TREND_RECALL,
    expand_template,
    fitted,
    with_trending_flag,
    grade,
    trend_flags_cte,
    pearson,
    scored,
    with_p_value,
)

_SCORED_CTE = f"WITH scored AS {scored()}"
_TREND_FLAGS_CTE = f"{_SCORED_CTE}, {trend_flags_cte('scored')}"
_FIT_AGGREGATES = f"count(*) AS n_rows, {R_SQUARED}, {MAE_RMSE}, {pearson('score', 'actual')} AS pearson_r"
_WITH_WARNING = f"""
SELECT *, CASE WHEN abs(pearson_r) > 0.3 AND r_squared < 0 THEN 'scale_shift'
               WHEN abs(pearson_r) < 0.1 THEN 'low_correlation' END AS warning
FROM {with_p_value("measured", "pearson_r", "n_rows")}
"""
_CLASSIFICATION_AGGREGATES = f"""
    count(*) FILTER (actual_trending = 1 AND predicted_trending = 1) AS true_positives,
    count(*) FILTER (actual_trending = 0 AND predicted_trending = 1) AS false_positives,
    count(*) FILTER (actual_trending = 1 AND predicted_trending = 0) AS false_negatives,
    count(*) FILTER (actual_trending = 0 AND predicted_trending = 0) AS true_negatives,
    avg((actual_trending = predicted_trending)::INT) AS accuracy, {TREND_PRECISION}, {TREND_RECALL},
    coalesce(2 * trend_precision * trend_recall / nullif(trend_precision + trend_recall, 0), 0)
        AS f1_score,
    100 * trend_recall AS accuracy_percentage"""

SCORED_TEST_POSTS = f"""{_TREND_FLAGS_CTE}
SELECT post_id, {SEGMENT}, actual, score, has_model, actual_trending, predicted_trending FROM judged
"""

OVERALL_REGRESSION_METRICS = (
    f"{_SCORED_CTE}, measured AS (SELECT {_FIT_AGGREGATES} FROM scored) {_WITH_WARNING}"
)

SEGMENT_REGRESSION_METRICS = f"""{_SCORED_CTE},
measured AS (SELECT {SEGMENT}, {_FIT_AGGREGATES} FROM scored GROUP BY {SEGMENT}) {_WITH_WARNING}
"""

AUDIENCE_ERROR_PROFILE = f"""{_SCORED_CTE}
SELECT {expand_template("coalesce(@, 'None') AS @", ["audience_location", "audience_gender"])},
    count(*) AS n_rows, avg(score - actual) AS bias, {MAE_RMSE}
FROM scored WHERE has_model = 1 GROUP BY 1, 2
"""

OVERALL_TREND_METRICS = f"""{_TREND_FLAGS_CTE}
SELECT {_CLASSIFICATION_AGGREGATES}, sum(actual_trending)::BIGINT AS total_actual_trending,
    true_positives AS correctly_identified
FROM judged
"""

TREND_CONFUSION_MATRIX = f"""{_TREND_FLAGS_CTE}
SELECT actual_trending, predicted_trending, count(post_id) AS n_rows
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(actual_trending, predicted_trending)
LEFT JOIN judged USING (actual_trending, predicted_trending) GROUP BY ALL
"""

TREND_CLASSIFICATION_METRICS = f"""{_TREND_FLAGS_CTE}
SELECT platform, {_CLASSIFICATION_AGGREGATES} FROM judged GROUP BY platform
"""

SCORE_ROC_AUC = f"""{_TREND_FLAGS_CTE}, ranked AS (
    SELECT *, rank() OVER (PARTITION BY {SEGMENT} ORDER BY score)
        + (count(*) OVER (PARTITION BY {SEGMENT}, score) - 1) / 2 AS mid_rank
    FROM judged
)
SELECT {SEGMENT}, sum(actual_trending)::BIGINT AS n_trending, count(*) - n_trending AS n_other,
    coalesce((sum(mid_rank * actual_trending) - n_trending * (n_trending + 1) / 2)
             / nullif(n_trending * n_other, 0), 0) AS roc_auc
FROM ranked GROUP BY {SEGMENT}
"""

SEGMENT_GRADES = f"""{_TREND_FLAGS_CTE}
SELECT *, {grade("r_squared", "Poor")} AS regression_grade,
    {grade("trend_recall", "Poor")} AS trend_grade,
    {grade("least(r_squared, trend_recall)", "Needs Improvement")} AS overall_grade
FROM (SELECT {SEGMENT}, {R_SQUARED}, {TREND_RECALL} FROM judged GROUP BY {SEGMENT})
"""

_BIN = """if(axis_min = axis_max, 1,
    least(floor(20 * (@ - axis_min) / (axis_max - axis_min)) + 1, 20))::INT AS @_bin"""

PREDICTION_GRID = f"""{_SCORED_CTE}
SELECT {expand_template(_BIN, ["actual", "score"])}, count(*) AS n_rows, axis_min, axis_max
FROM scored, (
    SELECT min(least(actual, score)) AS axis_min, max(greatest(actual, score)) AS axis_max
    FROM scored
) GROUP BY ALL
"""

PREDICTION_SAMPLES = f"""{_SCORED_CTE}
SELECT *, score - actual AS difference, 100 * abs(difference) / (abs(actual) + 1e-10) AS error_pct,
    avg(score) OVER () / (avg(actual) OVER () + 1e-10) AS scale_ratio
FROM (
    SELECT row_number() OVER (ORDER BY post_id)::INT AS place, post_id, actual, score
    FROM scored QUALIFY place <= 5
)
"""

BASELINE_TREND_RECALL = f"""
WITH {TRAIN}, {TEST},
predicted AS (SELECT *, {PREDICTION} AS score FROM test JOIN {fitted("train")} USING ({SEGMENT})),
once AS {with_trending_flag("predicted", "reach_log", "actual")},
twice AS {with_trending_flag("once", "score", "learned")}
SELECT {SEGMENT}, {expand_template("sum(@)::BIGINT AS n_@", ["actual", "learned", "baseline"])},
    {expand_template("avg(@) FILTER (actual = 1) AS @_recall", ["learned", "baseline"])}
FROM {with_trending_flag("twice", "total", "baseline")} GROUP BY {SEGMENT}
"""

WEIGHT_TRANSFER_MATRIX = f"""
WITH {TEST}, tried AS (
    SELECT model.platform AS model_platform, model.post_type AS model_post_type,
        test.platform, test.post_type, reach_log AS actual, {PREDICTION} AS score
    FROM test, saved_weights model
)
SELECT model_platform, model_post_type, {SEGMENT}, count(*) AS n_rows,
    sqrt(avg((score - actual) ** 2)) AS rmse, {pearson("score", "actual")} AS pearson_r
FROM tried GROUP BY ALL
"""
