"""Detect distribution drift between training posts and later posts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachwise.functions.statistics import round_to_significant_bits
from reachwise.operators.ranking import with_running_sums
from reachwise.schema import SEGMENT_COLUMNS, require_columns

# Critical value of the two-sample Kolmogorov-Smirnov test at the 5% significance level.
CRITICAL_VALUE = 1.358

_CELL_BITS = 8


def distribution_drift(
    train: DataFrame,
    test: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = SEGMENT_COLUMNS,
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between train and test per group and column.

    Null, NaN and negative values are ignored. ``ks_distance`` and ``drifted`` are null if either
    side has no valid values. Value counts are aggregated map-side, and no task sorts a whole group.
    """

    def unpivot_values(posts: DataFrame, is_train: bool) -> DataFrame:
        require_columns(posts, [*keys, *columns])
        unpivoted_df = posts.unpivot(list(keys), list(columns), "column_name", "value")
        value_or_sentinel = F.expr("if(value >= 0 AND NOT isnan(value), value, -1)")
        return unpivoted_df.withColumns(
            {"value": value_or_sentinel, "is_train": F.lit(is_train)}
        )

    group_keys = [*keys, "column_name"]
    combined_df = unpivot_values(train, True).unionByName(unpivot_values(test, False))
    counts_df = combined_df.groupBy(*group_keys, "value").agg(
        F.expr("count_if(value >= 0 AND is_train) AS n_train"),
        F.expr("count_if(value >= 0 AND NOT is_train) AS n_test"),
        F.expr("double(value) AS magnitude"),
    )
    bucket = round_to_significant_bits("magnitude", _CELL_BITS)
    count_columns = ["n_train", "n_test"]
    cumulative_df = with_running_sums(
        counts_df, group_keys, bucket, ["value"], count_columns
    )
    train_cdf, test_cdf = (
        F.try_divide(f"{c}_so_far", f"{c}_total") for c in count_columns
    )
    distances_df = cumulative_df.groupBy(*group_keys).agg(
        F.expr("sum(n_train) AS n_train"),
        F.expr("sum(n_test) AS n_test"),
        F.max(F.abs(train_cdf - test_cdf)).alias("ks_distance"),
    )
    threshold = CRITICAL_VALUE * F.expr(
        "sqrt(try_divide(1, n_train) + try_divide(1, n_test))"
    )
    return distances_df.withColumn(
        "drifted", (F.col("ks_distance") > threshold).cast("int")
    )
