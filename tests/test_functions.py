import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from reachwise.functions import features, statistics, text, weights
from tests.helpers import collect_column, frame


def evaluate(spark, schema, rows, expression):
    return collect_column(
        frame(spark, schema, rows).select(expression.alias("result")), "result"
    )


def test_log_log_is_null_outside_its_domain(spark):
    actual = evaluate(
        spark, "x double", [0.0, math.e - 1, -0.5, -1.0, None], features.log_log("x")
    )
    assert actual[:3] == pytest.approx([0, math.log(2), math.log(1 - math.log(2))])
    assert actual[3:] == [None, None]


def test_interactions_per_avoids_overflow_and_division_by_zero(spark):
    rows = [(2**62, 2**62, 2**62, 2), (1, 2, 3, -1)]
    schema = "likes long, comments long, shares long, reach long"
    assert evaluate(spark, schema, rows, features.interactions_per("reach")) == [
        2.0**62,
        None,
    ]


def test_calendar_parts_ignore_session_time_zone(spark):
    dst_gap_timestamp = datetime(2023, 3, 12, 2, 30)
    timestamps = [
        datetime(2025, 1, 4, 23),
        dst_gap_timestamp,
        datetime(2024, 4, 1),
        None,
    ]
    posts = frame(spark, "t timestamp_ntz", timestamps)
    parts = posts.select(*features.calendar_parts("t").values())
    assert list(map(tuple, parts.collect())) == [
        (23, 5, 1),
        (2, 6, 1),
        (0, 0, 0),
        (None,) * 3,
    ]
    quarter_starts = evaluate(
        spark, "t timestamp_ntz", timestamps, features.period_start("t", "quarter")
    )
    assert quarter_starts == [
        date(2025, 1, 1),
        date(2023, 1, 1),
        date(2024, 4, 1),
        None,
    ]


def test_parse_timestamp_returns_null_for_malformed_or_invalid_input(spark):
    invalid = [
        "",
        "2023-02-29 00:00:00",
        "2023-01-01 00:00:60",
        "2023-01-01",
        "0000-01-01 00:00:00",
    ]
    invalid += [
        "2023-01-01 00:00:00\n",
        " 2023-01-01 00:00:00",
        "2023-01-01 00:00:00.5",
        None,
    ]
    raw_timestamps = ["2023-03-12 02:30:00", *invalid]
    actual = evaluate(
        spark, "t string", raw_timestamps, text.parse_timestamp(F.col("t"))
    )
    assert actual == [datetime(2023, 3, 12, 2, 30), *[None] * len(invalid)]


def test_hashtags_are_extracted_from_entire_caption(spark):
    captions = ["#A b#a #_9é ## #", "word " * 20_000 + "#end", None]
    assert evaluate(spark, "c string", captions, text.extract_hashtags("c")) == [
        ["a", "_9"],
        ["end"],
        None,
    ]


def test_keywords_are_lowercased_trimmed_and_deduplicated(spark):
    actual = evaluate(
        spark, "k string", [" Jazz,jazz ,,CRÊPES,\tgo", ""], text.parse_keywords("k")
    )
    assert actual == [["jazz", "crêpes", "\tgo"], []]


def test_relative_weights_use_absolute_slopes(spark):
    slopes = frame(
        spark,
        "alpha_raw double, beta_raw double, gamma_raw double",
        [(-2.0, 1.0, 1.0), (0.0, 0.0, 0.0)],
    )
    actual = slopes.select(*weights.relative_weights().values()).collect()
    assert list(map(tuple, actual)) == [(0.5, 0.25, 0.25), (0, 0, 0)]


def test_dominant_interaction_prefers_likes_then_comments_on_ties(spark):
    schema = "alpha_likes double, beta_comments double, gamma_shares double"
    rows = [(0.4, 0.4, 0.2), (0.2, 0.4, 0.4), (0.33, 0.33, 0.34)]
    actual = evaluate(spark, schema, rows, weights.dominant_interaction())
    assert actual == ["Likes", "Comments", "Shares"]


@pytest.mark.parametrize(
    ("r", "n", "expected"),
    [
        (0.5, 3, 1 - 2 / math.pi * math.asin(0.5)),
        (-0.8, 4, 0.2),
        (0.6, 6, 1 - 0.6 * (1 + 0.64 / 2)),
        (0.0, 50, 1.0),
        (2e-6, 10**12, math.erfc(math.sqrt(2))),
        (0.5, 1000, 0.0),
        (1.0, 3, 0.0),
        (0.5, 2, None),
        (None, 9, None),
    ],
)
def test_p_values_match_closed_forms(spark, r, n, expected):
    (actual,) = evaluate(
        spark, "r double, n long", [(r, n)], statistics.pearson_p_value("r", "n")
    )
    assert actual == (None if expected is None else pytest.approx(expected, rel=1e-10))


@pytest.mark.parametrize("bits", [13, 33])
def test_round_to_significant_bits_is_monotonic_across_magnitudes(spark, bits):
    rng = np.random.default_rng(0)
    wide_range = rng.normal(size=3000) * 10.0 ** rng.integers(-320, 308, 3000)
    near_one = 1 + rng.random(3000) * 2.0 ** -(bits - 4)
    values = sorted([*wide_range, *near_one, 0.0, math.inf, -math.inf])
    rounded = evaluate(
        spark, "x double", values, statistics.round_to_significant_bits("x", bits)
    )
    assert all(a <= b for a, b in zip(rounded, rounded[1:]))
    assert (
        2
        < len({r for r in rounded if 1 <= r <= max(near_one) + 2.0 ** -(bits - 2)})
        < 15
    )
