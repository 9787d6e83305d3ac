"""Shared CTEs and SQL fragments for the DuckDB cross-checks.

These deliberately use naive algorithms (sorted lists, windows over all rows, per-row residuals)
to stay as independent as possible of the Spark code they verify.
"""

from collections.abc import Sequence

SEGMENT = "platform, post_type"
COUNTS = ("likes", "comments", "shares")
MEASURES = (*COUNTS, "reach")
NUMERIC_COLUMNS = (
    *COUNTS,
    "impressions",
    "reach",
    "engagement_rate_reported",
    "audience_age",
)
FILLED_SEGMENT = (
    "coalesce(platform, 'None') AS platform, coalesce(post_type, 'None') AS post_type"
)
WITHOUT_NAN = """* REPLACE (
    if(isnan(engagement_rate_reported), NULL, engagement_rate_reported) AS engagement_rate_reported
)"""
PREDICTION = """intercept + alpha_raw * likes_log_log + beta_raw * comments_log_log
                          + gamma_raw * shares_log_log"""
R_SQUARED = """if(min(actual) = max(actual), (max(abs(score - actual)) = 0)::INT::DOUBLE,
                  1 - avg((score - actual) ** 2) / var_pop(actual)) AS r_squared"""
MAE_RMSE = "avg(abs(score - actual)) AS mae, sqrt(avg((score - actual) ** 2)) AS rmse"
TREND_RECALL = """coalesce(sum(actual_trending * predicted_trending)
                           / nullif(sum(actual_trending), 0), 0) AS trend_recall"""
TREND_PRECISION = """coalesce(sum(actual_trending * predicted_trending)
                              / nullif(sum(predicted_trending), 0), 0) AS trend_precision"""


def expand_template(
    template: str, names: Sequence[str] = COUNTS, separator: str = ", "
) -> str:
    """Substitute each name for ``@`` in the template and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def percentile(value: str, fraction: float) -> str:
    """Build an aggregate expression for an exact percentile with linear interpolation."""
    sorted_values = f"list_sort(list({value}) FILTER ({value} IS NOT NULL))"
    position = f"({fraction}::DOUBLE * (count({value}) - 1))"
    lower, upper = (
        f"{sorted_values}[{round_fn}({position})::BIGINT + 1]"
        for round_fn in ("floor", "ceil")
    )
    return f"({lower} + ({position} - floor({position})) * ({upper} - {lower}))"


def pearson(x: str, y: str) -> str:
    non_null_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    has_variance = expand_template(
        f"min(@) {non_null_filter} < max(@) {non_null_filter}", [x, y], " AND "
    )
    return f"if({has_variance}, corr({x}, {y}), NULL)"


def with_p_value(table: str, r: str, n: str) -> str:
    """Build a subquery that adds ``p_value`` using the finite series for Student's t distribution."""
    term = f"exp(lgamma((j + 1) / 2) - lgamma(j / 2 + 1)) * greatest(1 - {r} ** 2, 0) ** (j / 2)"
    return f"""(
    SELECT * EXCLUDE (series, tail), if(tail < 1e-9, 0, tail) AS p_value FROM (
        SELECT *, coalesce(list_sum([{term} FOR j IN range({n} % 2, {n} - 3, 2)]), 0) AS series,
            CASE WHEN {n} > 2 THEN 1 - {n} % 2 * 2 / pi() * asin(least(abs({r}), 1))
                                     - abs({r}) * series / sqrt(pi()) END AS tail
        FROM {table}))"""


def grade(metric: str, lowest_grade: str) -> str:
    return f"""CASE WHEN {metric} >= 0.7 THEN 'Excellent' WHEN {metric} >= 0.5 THEN 'Good'
                    WHEN {metric} >= 0.3 THEN 'Moderate' ELSE '{lowest_grade}' END"""


def filled(posts: str, fit_table: str = "train_posts") -> str:
    """Build a subquery that fills null segment keys and imputes numbers with ``fit_table`` medians."""
    impute_template = (
        f"coalesce(@::DOUBLE, (SELECT median(@::DOUBLE) FROM {fit_table})) AS @"
    )
    imputed_columns = expand_template(
        impute_template, [*MEASURES, "impressions", "audience_age"]
    )
    return f"(SELECT * REPLACE ({FILLED_SEGMENT}, {imputed_columns}) FROM {posts})"


def featured(posts: str) -> str:
    """Build a subquery that adds the log-transformed features and engagement rate."""
    return f"""(
    SELECT *, {expand_template("CASE WHEN @ > exp(-1) - 1 THEN ln(ln(@ + 1) + 1) END AS @_log_log")},
        {expand_template("CASE WHEN @ > -1 THEN ln(@ + 1) END AS @_log", ["reach", "impressions"])},
        likes + comments + shares AS total,
        total / nullif(reach + 1, 0) AS engagement_rate
    FROM {posts})"""


def filter_non_negative(posts: str, columns: Sequence[str] = MEASURES) -> str:
    return (
        f"(SELECT * FROM {posts} WHERE {expand_template('@ >= 0', columns, ' AND ')})"
    )


def usable(posts: str) -> str:
    return featured(filter_non_negative(filled(posts)))


def prepared(posts: str, fit_table: str = "train_posts") -> str:
    """Build a subquery of all posts with features, standardized age and engagement density."""
    return f"""(
    SELECT *, (audience_age - age_mean) / age_scale AS age_scaled,
        total / nullif(age_scaled + 1, 0) AS engagement_density
    FROM {featured(filled(posts, fit_table))}, {age_scale(fit_table)})"""


def age_scale(posts: str) -> str:
    return f"""(
    SELECT avg(audience_age) AS age_mean,
        if(min(audience_age) = max(audience_age), 1, stddev_pop(audience_age)) AS age_scale
    FROM {filled(posts, posts)})"""


def with_trending_flag(table: str, value: str, flag: str) -> str:
    """Build a subquery that adds each segment's 90th percentile and flags rows at or above it."""
    return f"""(
    SELECT *, coalesce({value} >= {flag}_threshold, false)::INT AS {flag}
    FROM {table} JOIN (
        SELECT {SEGMENT}, {percentile(value, 0.9)} AS {flag}_threshold FROM {table} GROUP BY ALL
    ) USING ({SEGMENT}))"""


def zscore(value: str) -> str:
    window = f"OVER (PARTITION BY {SEGMENT})"
    return f"""if(min({value}) {window} = max({value}) {window}, 0 * {value},
                  ({value} - avg({value}) {window}) / stddev_samp({value}) {window})"""


def fitted(table: str, keys: str = SEGMENT, target: str = "reach_log") -> str:
    """Build a subquery that fits least-squares weights per group, using Cramer's rule at full rank."""
    pairs = ["aa", "ab", "ac", "bb", "bc", "cc", "ay", "by", "cy", "yy"]
    covariances = ", ".join(
        f"if(min({v}) < max({v}) AND min({w}) < max({w}), covar_pop({v}, {w}), 0) AS s{v}{w}"
        for v, w in pairs
    )
    return f"""(
    WITH points AS (
        SELECT {keys}, likes_log_log AS a, comments_log_log AS b, shares_log_log AS c,
            {target} AS y
        FROM {table}
    ), moments AS (
        SELECT {keys}, count(*) AS n_samples, {expand_template("avg(@) AS m@", "abcy")}, {covariances}
        FROM points GROUP BY ALL HAVING count(*) >= 10
    ), cofactors AS (
        SELECT *, sbb * scc - sbc * sbc AS kaa, saa * scc - sac * sac AS kbb,
            saa * sbb - sab * sab AS kcc, sac * sbc - sab * scc AS kab,
            sab * sbc - sac * sbb AS kac, sab * sac - saa * sbc AS kbc,
            saa + sbb + scc AS trace, kaa + kbb + kcc AS minors,
            saa * kaa + sab * kab + sac * kac AS det,
            CASE WHEN det > 1e-12 * saa * sbb * scc THEN 3 WHEN minors > 1e-12 * trace ** 2 THEN 2
                 WHEN trace > 0 THEN 1 ELSE 0 END AS dimensions
        FROM moments
    ), slopes AS (
        SELECT {keys}, n_samples, syy,
            [0, say / trace, (trace * say - saa * say - sab * sby - sac * scy) / minors,
             (kaa * say + kab * sby + kac * scy) / det][dimensions + 1] AS alpha_raw,
            [0, sby / trace, (trace * sby - sab * say - sbb * sby - sbc * scy) / minors,
             (kab * say + kbb * sby + kbc * scy) / det][dimensions + 1] AS beta_raw,
            [0, scy / trace, (trace * scy - sac * say - sbc * sby - scc * scy) / minors,
             (kac * say + kbc * sby + kcc * scy) / det][dimensions + 1] AS gamma_raw,
            my - alpha_raw * ma - beta_raw * mb - gamma_raw * mc AS intercept,
            nullif(abs(alpha_raw) + abs(beta_raw) + abs(gamma_raw), 0) AS size
        FROM cofactors
    ), residuals AS (
        SELECT {keys},
            avg((y - intercept - alpha_raw * a - beta_raw * b - gamma_raw * c) ** 2) AS mse
        FROM points JOIN slopes USING ({keys}) GROUP BY ALL
    )
    SELECT {keys}, coalesce(abs(alpha_raw) / size, 0) AS alpha_likes,
        coalesce(abs(beta_raw) / size, 0) AS beta_comments,
        coalesce(abs(gamma_raw) / size, 0) AS gamma_shares,
        alpha_raw, beta_raw, gamma_raw, intercept, if(syy = 0, 1, 1 - mse / syy) AS r_squared,
        n_samples
    FROM slopes JOIN residuals USING ({keys}))"""


def clamped(column: str, bounds: str) -> str:
    return f"""CASE WHEN {column} < {bounds}_low THEN {bounds}_low
                    WHEN {column} > {bounds}_high THEN {bounds}_high ELSE {column} END"""


COUNT_RANGES = f"""(
    SELECT {expand_template("min(@) FILTER (@ >= 0) AS @_low, max(@) FILTER (@ >= 0) AS @_high")}
    FROM train_posts)"""

FEATURE_RANGES = f"""(
    SELECT {expand_template("min(@_log_log) AS @_low, max(@_log_log) AS @_high")}
    FROM {featured(filled("train_posts"))})"""

TRAIN = f"train AS {usable('train_posts')}"
TEST = f"test AS {usable('test_posts')}"
LABELLED = (
    f"{TRAIN}, labelled AS {with_trending_flag('train', 'reach_log', 'is_trending')}"
)

_CLAMPED_TEST = f"""(
    SELECT * REPLACE ({expand_template(clamped("@", "@") + " AS @")})
    FROM {filter_non_negative(filled("test_posts"))}, {COUNT_RANGES})"""


def scored(weights: str = "saved_weights") -> str:
    """Build a subquery of the usable test posts with clipped counts, ``actual`` and ``score``."""
    return f"""(
    SELECT posts.*, reach_log AS actual, coalesce({PREDICTION}, 0) AS score,
        (intercept IS NOT NULL)::INT AS has_model
    FROM {featured(_CLAMPED_TEST)} posts LEFT JOIN {weights} USING ({SEGMENT}))"""


def trend_flags_cte(table: str) -> str:
    """Build the ``judged`` CTE, which adds actual and predicted trending flags to ``table``."""
    return f"""by_actual AS {with_trending_flag(table, "actual", "actual_trending")},
    judged AS {with_trending_flag("by_actual", "score", "predicted_trending")}"""


def winners(order_by: str, feed: str = "post_feed") -> str:
    """Build a subquery that deduplicates on ``post_id``, keeping the first row by ``order_by``."""
    return f"""(
    SELECT * FROM {feed} QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY {order_by}) = 1)"""


LATEST_DELIVERIES = winners("measured_at DESC NULLS LAST, delivery_id DESC")


def parsed_time(column: str) -> str:
    timestamp = f"try_strptime({column}, '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN strftime({timestamp}, '%Y-%m-%d %H:%M:%S') = {column} THEN {timestamp} END"
