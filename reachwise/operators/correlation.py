"""Summary statistics and correlations for numeric columns, each computed in a single scan.

NaN and infinite values are treated as missing.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachwise.frames import create_local_dataframe, aggregate_to_rows
from reachwise.functions.labels import correlation_direction, correlation_strength
from reachwise.functions.statistics import (
    standard_deviation,
    finite_or_null,
    mean,
    pearson,
    pearson_p_value,
)
from reachwise.schema import require_columns

Pairs = Sequence[tuple[str, str]]


def summarize_columns(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return counts, mean, sample standard deviation, min and max per group and column."""
    summaries = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.expr(f"count(`{column}`) AS n_values"),
            F.expr(f"count(*) - count(`{column}`) AS n_missing"),
            F.expr(f"count_if(`{column}` < 0) AS n_negative"),
            *(
                value.alias(f"{name}_value")
                for name, value in _profile_column(column).items()
            ),
        )
        for column in columns
    ]
    return aggregate_to_rows(_select_finite_columns(df, keys, columns), summaries, keys)


def correlate(df: DataFrame, pairs: Pairs, keys: Sequence[str] = ()) -> DataFrame:
    """Return Pearson's r, its labels and its p-value per group and column pair.

    Uses pairwise deletion: each pair includes only rows where both columns have a value.
    """
    numeric_df = _select_finite_columns(
        df, keys, (column for pair in pairs for column in pair)
    )
    if not keys:
        # An all-null row gives every pair a result on empty input without affecting the statistics.
        null_row = [None] * len(numeric_df.columns)
        numeric_df = numeric_df.union(
            create_local_dataframe(df.sparkSession, [null_row], numeric_df.schema)
        )
    # Unpivot the pairs, because one wide aggregation over many pairs exceeds codegen limits.
    pair_structs = ", ".join(f"struct(`{x}` AS x, `{y}` AS y)" for x, y in pairs)
    unpivoted_df = numeric_df.select(
        *keys, F.expr(f"posexplode(array({pair_structs})) AS (_pair, _values)")
    )
    grouped_pairs = unpivoted_df.select(*keys, "_pair", "_values.*").groupBy(
        *keys, "_pair"
    )
    correlations_df = grouped_pairs.agg(
        F.expr("count(x, y) AS n_pairs"), pearson("x", "y").alias("correlation")
    )
    col1, col2 = (F.get(F.lit(list(names)), "_pair") for names in zip(*pairs))
    return correlations_df.select(
        *keys,
        col1.alias("col1"),
        col2.alias("col2"),
        "n_pairs",
        *_with_correlation_labels(F.col("correlation")),
        pearson_p_value("correlation", "n_pairs").alias("p_value"),
    )


def correlation_report(df: DataFrame, pairs: Pairs) -> DataFrame:
    """Return each pair's correlation, with each column profiled over all its non-missing values."""
    pair_structs = [
        F.struct(
            F.lit(col1).alias("col1"),
            F.lit(col2).alias("col2"),
            pearson(col1, col2).alias("correlation"),
            *(
                value.alias(f"col1_{name}")
                for name, value in _profile_column(col1).items()
            ),
            *(
                value.alias(f"col2_{name}")
                for name, value in _profile_column(col2).items()
            ),
        )
        for col1, col2 in pairs
    ]
    numeric_df = _select_finite_columns(
        df, [], (column for pair in pairs for column in pair)
    )
    report_df = aggregate_to_rows(numeric_df, pair_structs)
    profile_columns = [
        name for name in report_df.columns if name.startswith(("col1_", "col2_"))
    ]
    return report_df.select(
        "col1",
        "col2",
        *_with_correlation_labels(F.col("correlation")),
        *profile_columns,
    )


def _select_finite_columns(
    df: DataFrame, keys: Sequence[str], columns: Iterable[str]
) -> DataFrame:
    unique_columns = list(dict.fromkeys(columns))
    require_columns(df, [*keys, *unique_columns])
    return df.select(
        *keys, *(finite_or_null(column).alias(column) for column in unique_columns)
    )


def _profile_column(column: str) -> dict[str, Column]:
    return {
        "mean": mean(column),
        "std": F.when(F.count(column) > 1, standard_deviation(column)),
        "min": F.min(column),
        "max": F.max(column),
    }


def _with_correlation_labels(r: Column) -> list[Column]:
    strength = correlation_strength(r)
    direction = correlation_direction(r)
    return [r, strength.alias("strength"), direction.alias("direction")]
