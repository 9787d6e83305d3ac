"""Least-squares regression from moments, for any number of groups in one aggregation.

A linear fit needs only each group's count, means and covariances. Spark aggregates these map-side,
so shuffle cost is independent of group size and input rows are never shuffled.

A moments table has ``n_samples``, ``mean_<v>`` and ``cov_<vw>`` (population covariances), where
``l``, ``c`` and ``s`` stand for the likes, comments and shares features and ``y`` for the target.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachwise.schema import FEATURE_COLUMNS, SLOPE_COLUMNS, require_columns

PREDICTORS = "lcs"
VARIABLES = "lcsy"
PAIRS = tuple(combinations_with_replacement(VARIABLES, 2))
MOMENT_COLUMNS = (
    "n_samples",
    *(f"mean_{v}" for v in VARIABLES),
    *(f"cov_{v}{w}" for v, w in PAIRS),
)
SUM_COLUMNS = (
    "n_samples",
    *(f"sum_{v}" for v in VARIABLES),
    *(f"sum_{v}{w}" for v, w in PAIRS),
)

# Features are collinear when the others leave less than this share of their variance unexplained.
RANK_TOLERANCE = 1e-11
# A variance computed from raw sums is rounding noise below this fraction of the mean square.
_NOISE_TOLERANCE = 1e-13


def cov_column_name(v: str, w: str) -> str:
    """Return the covariance column name for two variables, given in either order."""
    return "cov_" + "".join(sorted(v + w, key=VARIABLES.index))


def select_regression_variables(
    df: DataFrame,
    passthrough: Sequence[str],
    target: str,
    features: Sequence[str] = FEATURE_COLUMNS,
) -> DataFrame:
    """Select three features and the target as ``l, c, s, y``, all null in incomplete rows.

    Nulling incomplete rows is cheaper than filtering them: Spark would push the filter below the
    projection that computes the features, evaluating every logarithm twice.
    """
    require_columns(df, [*passthrough, *features, target])
    quoted_columns = [f"`{name}`" for name in passthrough]
    sources = zip(VARIABLES, [*features, target], strict=True)
    renamed_df = df.selectExpr(
        *quoted_columns, *(f"double(`{name}`) AS {v}" for v, name in sources)
    )
    is_complete = f"abs({' + '.join(VARIABLES)}) < double('inf')"
    return renamed_df.selectExpr(
        *quoted_columns, *(f"if({is_complete}, {v}, NULL) AS {v}" for v in VARIABLES)
    )


def moment_aggregates() -> list[Column]:
    """Return the aggregates for a moments table. Constant variables get exactly zero covariance."""
    is_constant = {v: f"min({v}) = max({v})" for v in VARIABLES}
    means = [f"if({is_constant[v]}, min({v}), avg({v})) AS mean_{v}" for v in VARIABLES]
    covariances = [
        f"if({is_constant[v]} OR {is_constant[w]}, 0d, covar_pop({v}, {w})) AS cov_{v}{w}"
        for v, w in PAIRS
    ]
    return [F.expr(sql) for sql in ["count(y) AS n_samples", *means, *covariances]]


def group_moments(
    df: DataFrame,
    keys: Sequence[str],
    target: str = "reach_log",
    features: Sequence[str] = FEATURE_COLUMNS,
) -> DataFrame:
    """Compute moments per group, excluding incomplete rows and rows with a null key."""
    variables_df = select_regression_variables(df, keys, target, features)
    moments = variables_df.groupBy(*keys).agg(*moment_aggregates())
    return moments.dropna(subset=[*keys, "mean_y"])


def cumulative_moments(
    partial_moments: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Combine partial moments into cumulative moments per group, without rescanning source rows.

    Means are offset by the group's first partial mean, which avoids catastrophic cancellation and
    keeps constant variables exactly constant.
    """
    quoted_keys = [f"`{name}`" for name in [*keys, order_by]]
    window = (
        f"OVER (PARTITION BY {', '.join(quoted_keys[:-1])} ORDER BY {quoted_keys[-1]})"
    )
    baseline_df = partial_moments.selectExpr(
        "*", *(f"first(mean_{v}) {window} AS from_{v}" for v in VARIABLES)
    )
    shift = {v: f"(mean_{v} - from_{v})" for v in VARIABLES}
    running_sums = baseline_df.selectExpr(
        *quoted_keys,
        f"sum(n_samples) {window} AS n_samples",
        *(f"from_{v}" for v in VARIABLES),
        *(f"sum(n_samples * {shift[v]}) {window} AS sum_{v}" for v in VARIABLES),
        *(
            f"sum(n_samples * (cov_{v}{w} + {shift[v]} * {shift[w]})) {window} AS sum_{v}{w}"
            for v, w in PAIRS
        ),
    )
    means = {f"mean_{v}": F.expr(f"from_{v} + mean_{v}") for v in VARIABLES}
    return (
        moments_from_sums(running_sums)
        .withColumns(means)
        .select(*keys, order_by, *MOMENT_COLUMNS)
    )


def moments_from_sums(sums: DataFrame) -> DataFrame:
    """Add means and covariances to a table of weighted or unweighted sums (``SUM_COLUMNS``)."""

    def average(variables: str) -> str:
        return f"try_divide(double(sum_{variables}), n_samples)"

    def covariance(v: str, w: str) -> str:
        return f"{average(v + w)} - mean_{v} * mean_{w}"

    means = (f"{average(v)} AS mean_{v}" for v in VARIABLES)
    variance_checks = (
        f"{covariance(v, v)} > {_NOISE_TOLERANCE}d * {average(v + v)} AS varies_{v}"
        for v in VARIABLES
    )
    means_df = sums.selectExpr("*", *means).selectExpr("*", *variance_checks)
    covariances = (
        f"if(varies_{v} AND varies_{w}, {covariance(v, w)}, 0d) AS cov_{v}{w}"
        for v, w in PAIRS
    )
    return means_df.selectExpr("*", *covariances).drop(
        *(f"varies_{v}" for v in VARIABLES)
    )


def solve_least_squares(moments: DataFrame) -> DataFrame:
    """Add the minimum-norm slopes, ``intercept`` and in-sample ``r_squared`` to a moments table.

    Let C be the covariance matrix of the features and b their covariances with the target. At full
    rank, eliminating the first feature leaves two equations. At lower ranks the Cayley-Hamilton
    theorem gives the pseudo-inverse in closed form: ``(trace(C) b - C b) / (sum of 2x2 minors)``
    at rank 2, and ``b / trace(C)`` at rank 1.
    """
    reduced_df = moments.selectExpr(
        "*",
        "cov_ll + cov_cc + cov_ss AS _trace",
        "cov_ll * cov_cc - cov_lc * cov_lc AS _minor_lc",
        "cov_ll * cov_ss - cov_ls * cov_ls AS _minor_ls",
        "cov_cc * cov_ss - cov_cs * cov_cs AS _minor_cs",
        "cov_ll * cov_cs - cov_lc * cov_ls AS _rest_cs",
        "cov_ll * cov_cy - cov_lc * cov_ly AS _rest_cy",
        "cov_ll * cov_sy - cov_ls * cov_ly AS _rest_sy",
    ).selectExpr(
        "*",
        "_minor_lc + _minor_ls + _minor_cs AS _minors",
        "_minor_lc * _minor_ls - _rest_cs * _rest_cs AS _determinant",
    )
    minors_scale = "(cov_ll * cov_cc + cov_ll * cov_ss + cov_cc * cov_ss)"
    determinant_scale = (
        "cov_ll * (cov_ll * _minor_cs + cov_cc * _minor_ls + cov_ss * _minor_lc)"
    )
    rank_df = reduced_df.selectExpr(
        "*",
        f"""CASE WHEN _trace = 0 THEN 0
                 WHEN _minors <= {RANK_TOLERANCE}d * {minors_scale} THEN 1
                 WHEN _determinant <= {RANK_TOLERANCE}d * {determinant_scale} THEN 2
                 ELSE 3 END AS _rank""",
        "try_divide(_minor_ls * _rest_cy - _rest_cs * _rest_sy, _determinant) AS _unique_c",
        "try_divide(_minor_lc * _rest_sy - _rest_cs * _rest_cy, _determinant) AS _unique_s",
        "try_divide(cov_ly - cov_lc * _unique_c - cov_ls * _unique_s, cov_ll) AS _unique_l",
    )

    def slope(v: str) -> str:
        others = [w for w in PREDICTORS if w != v]
        rank2_numerator = " + ".join(
            f"cov_{w}{w} * cov_{v}y - {cov_column_name(v, w)} * cov_{w}y"
            for w in others
        )
        return f"""CASE _rank WHEN 3 THEN _unique_{v}
                              WHEN 2 THEN ({rank2_numerator}) / _minors
                              WHEN 1 THEN cov_{v}y / _trace
                              ELSE 0d END"""

    slope_names = list(zip(PREDICTORS, SLOPE_COLUMNS))
    explained_variance = " + ".join(f"{name} * cov_{v}y" for v, name in slope_names)
    return rank_df.selectExpr(
        "*", *(f"{slope(v)} AS {name}" for v, name in slope_names)
    ).selectExpr(
        *(f"`{name}`" for name in [*moments.columns, *SLOPE_COLUMNS]),
        f"mean_y - ({' + '.join(f'{name} * mean_{v}' for v, name in slope_names)}) AS intercept",
        f"if(cov_yy = 0, 1d, least(greatest(({explained_variance}) / cov_yy, 0d), 1d)) AS r_squared",
    )
