import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reachwise.operators.quantiles import estimate_medians, quantiles
from tests.helpers import collect_by_key, frame

FRACTIONS = [0, 0.01, 0.5, 0.9, 0.99, 1]


def make_edge_case_groups() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(1)
    return {
        "one": np.array([3.0]),
        "ten": np.arange(1.0, 11),
        "constant": np.full(50, 0.1),
        "signed": rng.normal(size=4000) * 10.0 ** rng.integers(-200, 200, 4000),
        "one cell": 1e9 + rng.integers(0, 900, 3000),
        "adjacent doubles": 1 + rng.permutation(2001) * 2.0**-52,
        "mostly tied": np.concatenate(
            [np.full(3000, 5.0), 5 + rng.normal(size=400) * 1e-7]
        ),
    }


def assert_exact_quantiles(spark, groups):
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    df = frame(spark, "key string, x double", rows).repartition(5)
    actual = collect_by_key(
        quantiles(df, ["x"], FRACTIONS, ["key"]).frame, "key", "fraction"
    )
    assert len(actual) == len(groups) * len(FRACTIONS)
    for (name, fraction), row in actual.items():
        sorted_values = sorted(groups[name])
        position = fraction * (len(groups[name]) - 1)
        lower = sorted_values[math.floor(position)]
        upper = sorted_values[math.ceil(position)]
        assert row.quantile == lower + position % 1 * (upper - lower), (name, fraction)
        assert row.n_values == len(sorted_values)


def test_quantiles_are_exact_for_edge_case_distributions(spark):
    assert_exact_quantiles(spark, make_edge_case_groups())


def test_quantiles_are_exact_when_groups_exceed_broadcast_limit(spark, tiny_broadcasts):
    assert_exact_quantiles(spark, make_edge_case_groups())


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.floats(-1e305, 1e305), min_size=1), min_size=10, max_size=20)
)
def test_quantiles_are_exact_for_arbitrary_doubles(spark, groups):
    assert_exact_quantiles(
        spark, {str(index): values for index, values in enumerate(groups)}
    )


def test_missing_values_and_null_keys_are_ignored(spark):
    rows = [("a", x, None) for x in [1.0, 2.0, 3.0, 4.0, None, math.nan]] + [
        (None, 9.0, 9)
    ]
    df = frame(spark, "key string, x double, y long", rows)
    actual = quantiles(df, ["x", "y"], [0.5], ["key"])
    assert list(map(tuple, actual.frame.collect())) == [("a", "x", 0.5, 4, 2.5)]


def test_approx_quantiles_are_within_rank_error(spark):
    permuted = spark.range(0, 200_003, 1, 6).selectExpr("id * 7919 % 200003 AS rank")
    for row in quantiles(permuted, ["rank"], FRACTIONS, accuracy=1000).frame.collect():
        assert abs(row.quantile - row.fraction * 200_003) <= 201


def test_estimate_medians_returns_row_for_all_missing_column(spark):
    posts = frame(
        spark, "x double, y double", [(1.0, None), (2.0, math.nan), (9.0, None)]
    )
    actual = estimate_medians(posts, ["x", "y"]).collect()
    assert list(map(tuple, actual)) == [("x", 3, 2.0), ("y", 0, None)]


def test_quantiles_rejects_out_of_range_fraction(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        quantiles(spark.range(3), ["id"], [90])
