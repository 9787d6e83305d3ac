import math

from reachwise.operators import trends
from reachwise.operators.ranking import top_per_group
from reachwise.queries.inputs import Inputs
from tests.helpers import collect_by_key, frame, get_physical_plan

SCHEMA = "platform string, post_type string, reach_log double"


def collect_grouped_values(df, column):
    values_by_platform = {}
    for row in df.orderBy("reach_log").collect():
        values_by_platform.setdefault(row.platform, []).append(row[column])
    return values_by_platform


def segments(spark, **values):
    rows = [
        (None if key == "null" else key, "Image", x)
        for key, xs in values.items()
        for x in xs
    ]
    return frame(spark, SCHEMA, rows).repartition(3)


def test_labels_top_decile_as_trending_including_ties(spark):
    posts = segments(
        spark,
        ten=[float(x) for x in range(1, 11)],
        equal=[0.1] * 3,
        single=[4.0],
        gaps=[None, 2.0, math.nan],
        unknown=[None],
        null=[9.0],
    )
    labelled = trends.label_trending(posts)
    assert collect_grouped_values(labelled, "threshold")["ten"][0] == 9.1
    assert collect_grouped_values(labelled, "is_trending") == {
        "ten": [0] * 9 + [1],
        "equal": [1, 1, 1],
        "single": [1],
        "gaps": [0, 1, 0],
        "unknown": [0],
        None: [0],
    }
    assert (
        trends.filter_trending(trends.label_trending(posts, percentile=50)).count()
        == 10
    )


def test_zscores_are_zero_when_variance_is_zero(spark):
    posts = segments(
        spark,
        three=[1.0, 2.0, 3.0],
        equal=[0.1] * 7,
        single=[None, 4.0],
        null=[1.0, 5.0],
    )
    assert collect_grouped_values(
        trends.add_zscores(posts, {"reach_log": "z"}), "z"
    ) == {
        "three": [-1, 0, 1],
        "equal": [0] * 7,
        "single": [None, 0],
        None: [0, 0],
    }


def test_unknown_segments_and_missing_zscores_use_defaults(spark):
    posts = frame(
        spark, "platform string, likes_zscore double", [("known", 2.0), ("new", 2.0)]
    )
    schema = (
        "platform string, alpha_likes double, beta_comments double, gamma_shares double"
    )
    weights = frame(spark, schema, [("known", 0.5, 0.25, 0.25)])
    results = collect_by_key(
        trends.add_weighted_score(posts, weights, ["platform"]), "platform"
    )
    summary = {
        key: (row.weighted_score, row.primary_driver) for key, row in results.items()
    }
    assert summary == {"known": (1.0, "Likes"), "new": (0.66, "Shares")}


def test_labelling_does_not_shuffle_posts(spark, tiny_dir):
    plan = get_physical_plan(
        trends.add_zscores(Inputs(spark, tiny_dir).labelled_train())
    )
    assert "Exchange hashpartitioning" not in plan and "Window" not in plan


def test_top_per_group_applies_partial_limit_before_shuffle(spark, tiny_dir):
    posts = Inputs(spark, tiny_dir).train
    plan = get_physical_plan(top_per_group(posts, ["platform"], ["reach"], 5))
    assert "Partial" in plan[plan.index("Exchange") :].split("WindowGroupLimit")[1]


def test_label_trending_ranks_by_requested_column(spark):
    exprs = (
        "'a' AS platform",
        "'b' AS post_type",
        "id AS reach",
        "log10(id) AS reach_log",
    )
    labelled = trends.label_trending(spark.range(1, 101).selectExpr(*exprs))
    assert trends.filter_trending(labelled).count() == 10
