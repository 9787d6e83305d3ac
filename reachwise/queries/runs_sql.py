"""DuckDB cross-checks of the queries in ``runs`` that do not use a random forest."""

from reachwise.queries.inputs_sql import (
    LATEST_DELIVERIES,
    MAE_RMSE,
    PREDICTION,
    R_SQUARED,
    SEGMENT,
    TREND_PRECISION,
    TREND_RECALL,
    expand_template,
    featured,
    filled,
    fitted,
    grade,
    trend_flags_cte,
    filter_non_negative,
    pearson,
    percentile,
    scored,
    usable,
)


def _validation_ctes(weights: str) -> str:
    return f"""
WITH raw AS {scored(weights)}, shift AS (
    SELECT if(avg(score) BETWEEN {percentile("actual", 0.01)} AND {percentile("actual", 0.99)},
              0, avg(actual) - avg(score)) AS shifted_by
    FROM raw
), aligned AS (SELECT * REPLACE (score + shifted_by AS score) FROM raw, shift),
{trend_flags_cte("aligned")}"""


VALIDATE_SAVED_WEIGHTS = f"""{_validation_ctes("saved_weights")}
SELECT *, {grade("least(r_squared, trend_recall)", "Needs Improvement")} AS overall_grade FROM (
    SELECT count(*) AS n_rows, max(shifted_by) AS score_offset, {R_SQUARED}, {MAE_RMSE},
        {pearson("score", "actual")} AS pearson_r, {TREND_PRECISION}, {TREND_RECALL}
    FROM judged
)
"""

TRAIN_AND_VALIDATE_LINEAR = f"""{_validation_ctes(fitted(usable("train_posts")))}
SELECT count(*) AS n_rows, count(*) FILTER (has_model = 0) AS n_without_model,
    max(shifted_by) AS score_offset, {R_SQUARED}, {MAE_RMSE}, {TREND_RECALL}
FROM judged
"""


def _rmse(weights: str, alias: str) -> str:
    return f"""(
    SELECT {SEGMENT}, sqrt(avg(({PREDICTION} - reach_log) ** 2)) AS {alias}
    FROM test JOIN {weights} USING ({SEGMENT}) GROUP BY ALL)"""


_COEFFICIENTS = ("alpha_raw", "beta_raw", "gamma_raw", "intercept")

RETRAIN_AND_PROMOTE = f"""
WITH posts AS (
    SELECT DISTINCT * FROM train_posts ANTI JOIN post_feed USING (post_id)
    UNION ALL BY NAME FROM {LATEST_DELIVERIES}
), train AS {featured(filter_non_negative(filled("posts", "posts")))},
test AS {featured(filter_non_negative(filled("test_posts", "posts")))},
fresh AS {fitted("train")}
SELECT {SEGMENT}, coalesce(trained.n, 0) AS n_train, coalesce(tested.n, 0) AS n_test,
    new_rmse, saved_rmse,
    if(saved.intercept IS NULL OR new_rmse < saved_rmse, 'new', 'saved') AS chosen,
    {expand_template("if(chosen = 'new', fresh.@, saved.@) AS @", _COEFFICIENTS)}
FROM fresh FULL JOIN saved_weights saved USING ({SEGMENT})
LEFT JOIN (SELECT {SEGMENT}, count(*) AS n FROM train GROUP BY ALL) trained USING ({SEGMENT})
LEFT JOIN (SELECT {SEGMENT}, count(*) AS n FROM test GROUP BY ALL) tested USING ({SEGMENT})
LEFT JOIN {_rmse("fresh", "new_rmse")} USING ({SEGMENT})
LEFT JOIN {_rmse("saved_weights", "saved_rmse")} USING ({SEGMENT})
"""
