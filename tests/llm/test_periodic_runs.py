"""Test periodic run detection against a brute-force search over all periods and positions."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from reachwise.llm.periodic_runs import find_runs, most_repeated_run
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    spaced_words,
    with_conflicting_columns,
)


def brute_force_periodic_runs(text, min_words: int = 6, min_repeats: int = 4) -> tuple:
    words, runs = spaced_words(text), []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            length = len(list(group))
            span = words[start : start + length + period]
            is_candidate = is_match and len(span) >= max(
                min_words, min_repeats * period
            )
            if is_candidate and all(
                span[lag:] != span[:-lag] for lag in range(1, period)
            ):
                runs.append((start, len(span), period))
            start += length
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    collapsed = " ".join(word for i, word in enumerate(words) if i not in dropped)
    return len(words), sorted(runs, key=lambda run: run[::2]), len(dropped), collapsed


def collect_results(docs, **options) -> list[tuple]:
    rows = find_runs(docs, **options).orderBy("doc_id").collect()
    return [
        (r.n_words, list(map(tuple, r.runs)), r.n_dropped, r.collapsed_text)
        for r in rows
    ]


def generate_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    if not depth:
        return rng.choices("abA"[: rng.randint(1, 3)], k=rng.randint(1, 4))
    words = []
    for _ in range(rng.randint(1, 2)):
        pattern = generate_nested_repeats(rng, rng.randrange(depth))
        words += (pattern * 6)[: rng.randint(1, 6 * len(pattern))]
    return words


@pytest.mark.parametrize(
    ("min_words", "min_repeats"), [(6, 4), (1, 3), (20, 3), (6, 5)]
)
def test_nested_and_overlapping_runs(spark, min_words, min_repeats):
    rng = random.Random(min_words)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_nested_repeats(rng, 4)) for _ in range(150)),
    ]
    actual = collect_results(
        documents(spark, texts), min_words=min_words, min_repeats=min_repeats
    )
    assert actual == [
        brute_force_periodic_runs(text, min_words, min_repeats) for text in texts
    ]
    assert sum(len(runs) for _, runs, *_ in actual) > 150


def test_finds_minimum_length_runs_at_any_period_and_offset(spark):
    cases = [
        (start, period, too_short)
        for start in range(20)
        for period in range(1, 40)
        for too_short in (0, 1)
    ]
    lengths = [max(6, 4 * period) - too_short for _, period, too_short in cases]
    texts = [
        " ".join(
            [
                *(f"x{n}" for n in range(start)),
                *(f"w{n % period}" for n in range(length)),
            ]
        )
        for (start, period, _), length in zip(cases, lengths)
    ]
    expected = [
        [] if too_short else [(start, n, period)]
        for (start, period, too_short), n in zip(cases, lengths)
    ]
    assert [
        runs for _, runs, *_ in collect_results(documents(spark, texts))
    ] == expected


def test_polynomial_hash_collisions_do_not_cause_false_positives(spark):
    """The Thue-Morse word and its complement are the known worst case for polynomial hashes."""
    word = ["ab"[i.bit_count() % 2] for i in range(2048)]
    complement = ["ba"[i.bit_count() % 2] for i in range(2048)]
    text = " ".join(
        (word + complement + complement + word + word + word + complement)
        + ["end"]
        + word * 4
    )
    assert collect_results(documents(spark, [text]))[0][1] == [
        (7 * 2048 + 1, 4 * 2048, 2048)
    ]


def test_long_texts_are_searched_without_truncation(spark):
    pattern = " ".join(f"w{i}" for i in range(30_000))
    texts = [
        "ha " * 100_000 + "oh " + "ha " * 100_000,
        f"{generate_text(1, 300_000)} {f'{pattern} ' * 4}",
    ]
    short_period_result, long_period_result = collect_results(documents(spark, texts))
    assert short_period_result[1:] == (
        [(0, 100_000, 1), (100_001, 100_000, 1)],
        199_998,
        "ha oh ha",
    )
    assert long_period_result[1:3] == ([(300_000, 120_000, 30_000)], 90_000)


def test_runs_do_not_cross_document_boundaries(spark):
    texts = [
        "la la la la la",
        "la la la la la",
        "la la la la la la",
        "la la la la la la",
    ]
    actual = collect_results(documents(spark, texts, n_partitions=1))
    assert [runs for _, runs, *_ in actual] == [[], [], [(0, 6, 1)], [(0, 6, 1)]]


def test_most_repeated_run_breaks_ties_by_earliest_start(spark):
    texts = ["a b " * 6 + "c " * 6, "c " * 6 + "a b " * 6 + "a", "no run"]
    result = find_runs(documents(spark, texts)).orderBy("doc_id")
    most_repeated = [
        row[0] for row in result.select(most_repeated_run(F.col("runs"))).collect()
    ]
    assert most_repeated == [(0, 12, 2), (6, 13, 2), None]


def test_conflicting_columns_empty_input_no_shuffle_and_invalid_min_repeats(spark):
    row = find_runs(
        with_conflicting_columns(documents(spark, ["x " * 9]), "runs")
    ).first()
    assert (row.doc, row.runs, row.collapsed_text) == ("mine", [(0, 9, 1)], "x")
    assert find_runs(documents(spark, [])).collect() == []
    assert "Exchange" not in get_physical_plan(find_runs(spark.range(3), "id"))
    with pytest.raises(ValueError, match="three times"):
        find_runs(spark.range(3), "id", min_repeats=2)
