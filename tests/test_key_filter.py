import math

import pytest

from reachwise.operators import key_filter
from reachwise.operators.key_filter import mark_candidates
from tests.helpers import collect_column, frame, get_physical_plan


@pytest.fixture
def rows(spark):
    return spark.range(100_000).selectExpr(
        "string(id DIV 3) AS page", "id % 3 AS slot", "id"
    )


def compute_pass_rates(df):
    marked = mark_candidates(df, df.filter("id % 10 = 0"), ["page", "slot"], "passes")
    assert marked.columns == [*df.columns, "passes"]
    assert "Exchange hashpartitioning" not in get_physical_plan(marked)
    rate_exprs = (f"avg(int(passes)) FILTER (WHERE id % 10 {op} 0)" for op in "=>")
    n_rows, *pass_rates = marked.selectExpr("count(*)", *rate_exprs).first()
    assert n_rows == 100_000
    return pass_rates


@pytest.mark.parametrize(
    ("max_pages", "most"), [(key_filter.MAX_PAGES, 0.01), (40, 0.2)]
)
def test_filter_has_no_false_negatives_and_few_false_positives(
    rows, monkeypatch, max_pages, most
):
    monkeypatch.setattr(key_filter, "MAX_PAGES", max_pages)
    true_positive_rate, false_positive_rate = compute_pass_rates(rows)
    assert true_positive_rate == 1 and false_positive_rate < most


def test_all_rows_pass_when_filter_capacity_is_exceeded(rows, monkeypatch):
    monkeypatch.setattr(key_filter, "MAX_PAGES", 2)
    assert compute_pass_rates(rows) == [1, 1]


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ("int(id)", "id"),
        ("collate('a' || id, 'UTF8_LCASE')", "collate('A' || id, 'UTF8_LCASE')"),
        ("struct(nullif(id, 3) AS a)", "struct(nullif(id, 3) AS a)"),
    ],
)
def test_filter_follows_join_key_equality(spark, left, right):
    probe_df, build_df = (
        spark.range(20).selectExpr(f"{key} AS key") for key in (left, right)
    )
    assert (
        collect_column(mark_candidates(probe_df, build_df, ["key"], "passes"), "passes")
        == [True] * 20
    )


def test_filter_matches_signed_zero_and_nan_keys(spark):
    probe_df, build_df = (
        frame(spark, "key double", [zero, math.nan]) for zero in (0.0, -0.0)
    )
    assert collect_column(
        mark_candidates(probe_df, build_df, ["key"], "passes"), "passes"
    ) == [True, True]


def test_filter_built_from_empty_table_rejects_all_rows(spark):
    probe_df = frame(spark, "key long", [1, None])
    marked = mark_candidates(probe_df, probe_df.filter("false"), ["key"], "passes")
    assert collect_column(marked, "passes") == [False, False]
