"""Preconditioned conjugate gradient solver for linear systems with one unknown per DataFrame row.

Each iteration takes one matrix-vector product and one write, and collects only three sums to the
driver (Chronopoulos and Gear 1989).
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachwise.sources.scratch import ScratchSlot


def solve_conjugate_gradient(
    initial_state: DataFrame,
    with_product: Callable[[DataFrame], DataFrame],
    tolerance: float,
) -> DataFrame:
    """Solve a positive definite system and add the solution as the ``effect`` column.

    ``initial_state`` holds each unknown's right-hand side in ``residual`` and its diagonal matrix
    entry in ``diagonal``. ``with_product`` multiplies the matrix by the ``guess`` column and adds
    the result as ``product``. Iteration stops once the residual norm is within ``tolerance``.
    """
    slot = ScratchSlot("effects")
    static_cols = initial_state.drop("residual").columns
    state = initial_state.selectExpr(
        "*", "0d AS effect", "0d AS direction", "0d AS change"
    )
    rho, alpha = float("inf"), 1.0
    while True:
        preconditioned = state.selectExpr("*", "residual / diagonal AS guess")
        state = slot.store(with_product(preconditioned))
        prev_rho = rho
        residual_norm, rho, curvature = state.selectExpr(
            "sqrt(sum(residual * residual))",
            "sum(residual * guess)",
            "sum(product * guess)",
        ).first()
        if not (residual_norm or 0) > tolerance:
            return state
        beta = rho / prev_rho
        alpha = rho / (curvature - beta * rho / alpha)
        direction = F.col("guess") + beta * F.col("direction")
        direction_product = F.col("product") + beta * F.col("change")
        state = state.select(
            *static_cols,
            (F.col("residual") - alpha * direction_product).alias("residual"),
            (F.col("effect") + alpha * direction).alias("effect"),
            direction.alias("direction"),
            direction_product.alias("change"),
        )
