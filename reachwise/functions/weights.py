"""Expressions over the weights of likes, comments and shares."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reachwise.schema import COUNT_COLUMNS, SLOPE_COLUMNS, WEIGHT_COLUMNS

INTERACTION_NAMES = tuple(count.capitalize() for count in COUNT_COLUMNS)


def relative_weights() -> dict[str, Column]:
    """Normalize absolute slopes to sum to 1, keyed by weight column; all 0 if every slope is 0."""
    total = " + ".join(f"abs({slope})" for slope in SLOPE_COLUMNS)
    return {
        weight: F.expr(f"if({total} = 0, 0d, abs({slope}) / ({total}))")
        for weight, slope in zip(WEIGHT_COLUMNS, SLOPE_COLUMNS)
    }


def select_by_max_weight(choices: Sequence[Column]) -> Column:
    """Select whichever of three values has the largest weight. Ties go to likes, then comments."""
    max_weight = F.greatest(*WEIGHT_COLUMNS)
    likes, comments, shares = choices
    return (
        F.when(F.col(WEIGHT_COLUMNS[0]) == max_weight, likes)
        .when(F.col(WEIGHT_COLUMNS[1]) == max_weight, comments)
        .otherwise(shares)
    )


def dominant_interaction() -> Column:
    """Return ``Likes``, ``Comments`` or ``Shares``, whichever has the largest weight."""
    return select_by_max_weight([F.lit(name) for name in INTERACTION_NAMES])


def weighted_sum(
    weights: Sequence[str], values: Sequence[str], start: str = "0d"
) -> Column:
    """Return ``start`` plus each weight column times its value column, summed left to right."""
    products = (
        f"`{weight}` * `{value}`" for weight, value in zip(weights, values, strict=True)
    )
    return F.expr(" + ".join([start, *products]))
