import pytest

from reachwise.operators import lookup
from reachwise.operators.lookup import Lookup
from tests.helpers import (
    assert_same_rows,
    collect_column,
    frame,
    get_physical_plan,
    spark_usage,
)


@pytest.fixture
def rows(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 5 > 0 THEN id % 90 END"
    return spark.range(900).selectExpr(f"{key_expr} AS key", "id AS _hot_key")


@pytest.fixture
def table(spark):
    return spark.range(60).selectExpr("id AS key", "id * id AS square")


@pytest.mark.parametrize("compute", [Lookup.of, Lookup.stored])
def test_small_lookup_uses_broadcast_join_without_shuffle(rows, table, compute):
    plan = get_physical_plan(compute(table).attach_to(rows, ["key"]))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_large_lookup_matches_plain_join_with_hot_and_null_keys(
    tiny_broadcasts, rows, table, how
):
    large_lookup = Lookup.of(table)
    assert not large_lookup.small
    assert_same_rows(
        large_lookup.attach_to(rows, ["key"], how), rows.join(table, "key", how)
    )


def test_wide_rows_can_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 1000)
    assert not Lookup.of(frame(spark, "key string", ["x" * 2000])).small


def test_hot_key_broadcast_respects_size_limit(spark, rows, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 2500)
    wide_df = spark.range(60).selectExpr("id AS key", "repeat('x', 1000) AS text")
    broadcast_dfs = []
    monkeypatch.setattr(
        lookup.F, "broadcast", lambda df: broadcast_dfs.append(df) or df
    )
    assert_same_rows(
        Lookup.of(wide_df).attach_to(rows, ["key"]), rows.join(wide_df, "key", "left")
    )
    assert (
        7 in collect_column(broadcast_dfs[-1], "key") and broadcast_dfs[-1].count() == 2
    )


def test_large_lookup_is_computed_once(spark, tiny_broadcasts):
    n_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(len(batch))
            yield batch

    assert (
        Lookup.of(spark.range(50).mapInArrow(count_rows, "id long")).frame.count() == 50
    )
    assert n_computed.value == 50


@pytest.mark.parametrize("how", ["left", "inner"])
def test_large_lookup_avoids_shuffling_unmatched_rows(spark, tiny_broadcasts, how):
    input_df = spark.range(200_000).selectExpr("id AS key", "id % 7 AS other")
    large_lookup = Lookup.stored(
        spark.range(0, 200_000, 50).selectExpr("id AS key", "1 AS entry")
    )
    joined = large_lookup.narrowed(lambda df: df.hint("merge")).attach_to(
        input_df, ["key"], how
    )
    with spark_usage(spark) as usage:
        actual = joined.selectExpr("count(other)", "sum(entry)").first()
    assert actual == (200_000 if how == "left" else 4000, 4000)
    assert 7900 < usage.shuffled_rows < 10_000
