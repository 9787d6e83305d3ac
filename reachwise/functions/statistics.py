"""Statistical expressions over named columns.

Spark's running mean of a constant column can be off by a rounding error once partial aggregates are
merged, which leaves a tiny variance and a meaningless z-score or correlation. The aggregates here
detect a constant column with ``min = max`` instead.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

DOUBLE_BITS = 53
MIN_P_VALUE = 1e-9

_MAX_SPLITTABLE_VALUE = 1e290
_QUADRATURE_POINTS = 32
# Beyond this many standard errors the density of a correlation is below double precision.
_TAIL_LENGTH = 9


def mean(column: str) -> Column:
    """Return the mean, with no rounding error for a constant column."""
    return F.expr(
        f"if({_is_constant(f'`{column}`')}, double(min(`{column}`)), avg(`{column}`))"
    )


def standard_deviation(column: str, *, population: bool = False) -> Column:
    """Return the standard deviation, which is exactly 0 for a single value or a constant column."""
    stddev_func = "stddev_pop" if population else "stddev_samp"
    return F.expr(f"if({_is_constant(f'`{column}`')}, 0d, {stddev_func}(`{column}`))")


def pearson(x_col: str, y_col: str) -> Column:
    """Return Pearson's r over non-null pairs, or null if either column is constant across them."""
    x = f"if(`{y_col}` IS NULL, NULL, `{x_col}`)"
    y = f"if(`{x_col}` IS NULL, NULL, `{y_col}`)"
    r = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return F.expr(f"""CASE WHEN {_is_constant(x)} OR {_is_constant(y)} THEN NULL
                 WHEN abs({r}) > 1 THEN signum({r})
                 ELSE {r} END""")


def pearson_p_value(r: str, n: str) -> Column:
    """Return the two-sided p-value of correlation ``r`` over ``n`` pairs, or null if ``n < 3``.

    Equivalent to Student's t-test with ``n - 2`` degrees of freedom: under the null hypothesis,
    the angle ``asin(r)`` has a density proportional to ``cos(angle) ** (n - 3)``. The density is
    smooth, so Gauss-Legendre quadrature integrates its tail to nearly full precision for any ``n``.
    """
    nodes, weights = np.polynomial.legendre.leggauss(_QUADRATURE_POINTS)
    points = ", ".join(
        f"array({(node + 1) / 2}d, {weight / 2}d)"
        for node, weight in zip(nodes, weights)
    )

    def integrate_tail(angle: str) -> str:
        width = f"least(pi() / 2 - {angle}, {_TAIL_LENGTH} / sqrt(`{n}` - 2))"
        log_cosine = f"log1p(-2 * pow(sin(({angle} + {width} * point[0]) / 2), 2))"
        density = f"coalesce(exp((`{n}` - 3) * {log_cosine}), 0)"
        merge_expr = f"(area, point) -> area + point[1] * {density}"
        return f"{width} * aggregate(array({points}), 0d, {merge_expr})"

    p_value = F.expr(
        f"({integrate_tail(f'asin(abs(`{r}`))')}) / ({integrate_tail('0')})"
    )
    clamped = F.when(p_value < MIN_P_VALUE, 0.0).otherwise(F.least(p_value, F.lit(1.0)))
    return F.when(F.expr(f"`{n}` > 2 AND `{r}` IS NOT NULL"), clamped)


def finite_or_null(column: str) -> Column:
    """Cast the column to double, replacing NaN and infinite values with null."""
    return F.expr(
        f"if(abs(double(`{column}`)) < double('inf'), double(`{column}`), NULL)"
    )


def round_to_significant_bits(column: str, bits: int) -> Column:
    """Round a double to ``bits`` significant bits using Veltkamp splitting.

    The rounding is monotonic, so it buckets any column into ordered ranges without knowing its
    scale. Each additional bit splits a bucket in two.
    """
    if bits >= DOUBLE_BITS:
        return F.col(column)
    value = f"least(greatest(`{column}`, -{_MAX_SPLITTABLE_VALUE}d), {_MAX_SPLITTABLE_VALUE}d)"
    scaled = f"({value} * {2 ** (DOUBLE_BITS - bits) + 1}d)"
    return F.expr(f"{scaled} - ({scaled} - {value})")


def _is_constant(expr: str) -> str:
    return f"min({expr}) = max({expr})"
