"""Feature expressions. Undefined logarithms and division by zero return null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reachwise.schema import COUNT_COLUMNS

WEEKEND_DAYS = (5, 6)


def log_count(count: Column | str) -> Column:
    """Return ``ln(x + 1)``, the scale on which reach and impressions are predicted."""
    return F.log1p(count)


def log_log(count: Column | str) -> Column:
    """Return ``ln(ln(x + 1) + 1)``, which compresses the heavy tails of interaction counts."""
    return F.log1p(F.log1p(count))


def total_interactions() -> Column:
    """Sum likes, comments and shares as doubles to avoid integer overflow."""
    return F.expr(" + ".join(f"double({count})" for count in COUNT_COLUMNS))


def interactions_per(denominator_col: str) -> Column:
    """Divide total interactions by ``denominator_col + 1``: rate for reach, density for age."""
    return F.try_divide(
        total_interactions(), F.expr(f"double(`{denominator_col}`) + 1")
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def calendar_parts(timestamp: Column | str) -> dict[str, Column]:
    """Return the hour, the weekday (Monday is 0) and a 0/1 weekend flag, keyed by column name."""
    weekday = F.weekday(timestamp)
    return {
        "hour_of_day": F.hour(timestamp),
        "day_of_week": weekday,
        "is_weekend": weekday.isin(*WEEKEND_DAYS).cast("int"),
    }


def period_start(timestamp_col: str, period: str) -> Column:
    """Return the first day of the ``month`` or ``quarter``, regardless of the session time zone."""
    return F.trunc(F.col(timestamp_col).cast("date"), period)
