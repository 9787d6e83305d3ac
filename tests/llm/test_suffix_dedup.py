import random
from collections import defaultdict

import pytest

from reachwise.llm.suffix_dedup import find_repeats, remove_repeats
from tests.helpers import collect_by_key, frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    generate_text,
    spaced_words,
    with_conflicting_columns,
)


def brute_force_duplicate_positions(texts, width):
    """Return word positions in duplicated windows, with and without each window's first occurrence."""
    occurrences_by_window = defaultdict(list)
    for doc_id, words in enumerate(map(spaced_words, texts)):
        for start in range(len(words) - width + 1):
            occurrences_by_window[tuple(words[start : start + width])].append(
                (doc_id, start)
            )
    repeated, copied = ([set() for _ in texts] for _ in range(2))
    for occurrences in occurrences_by_window.values():
        for rank, (doc_id, start) in enumerate(
            occurrences if len(occurrences) > 1 else []
        ):
            for positions in (repeated, copied) if rank else (repeated,):
                positions[doc_id].update(range(start, start + width))
    return repeated, copied


def assert_matches_brute_force(spark, texts, width):
    docs = with_conflicting_columns(
        documents(spark, texts), "copied_spans", "seed", "positions"
    )
    rows = collect_by_key(find_repeats(docs, width), "doc_id")
    for kind, expected in zip(
        ("repeated", "copied"), brute_force_duplicate_positions(texts, width)
    ):
        assert any(expected) and not all(expected)
        for doc_id, text in enumerate(texts):
            spans, words = rows[doc_id][f"{kind}_spans"], spaced_words(text)
            positions = [
                pos for span in spans for pos in range(span.start_word, span.end_word)
            ]
            assert positions == sorted(expected[doc_id])
            assert rows[doc_id][f"n_{kind}_words"] == len(positions)
            for start, end, start_byte, end_byte in spans:
                assert (
                    spaced_words(text.encode()[start_byte:end_byte].decode())
                    == words[start:end]
                )


def test_finds_partially_overlapping_passages(spark):
    rng = random.Random(1)
    passage = generate_words(0, 140, "abcdeéü東")
    texts = []
    for i in range(120):
        start = rng.randrange(90)
        excerpt = passage[start : start + rng.choice([30, 49, 50, 51, 70])]
        prefix = generate_text(i + 1, rng.randrange(40))
        texts.append(f"{prefix}\n{'  '.join(excerpt)} {generate_text(-i, 3)}")
    texts += [
        *EDGE_CASE_TEXTS,
        "again " * 120,
        f"{generate_text(500, 55)} and {generate_text(500, 55)}",
        generate_text(501, 300),
    ]
    texts += [
        f"{generate_text(600 + n, 5)} {generate_text(502, 49)} {generate_text(700 + n, 5)}"
        for n in range(3)
    ]
    assert_matches_brute_force(spark, texts, 50)


@pytest.mark.parametrize("width", [2, 11])
def test_handles_two_word_vocabulary_with_shuffle_joins(spark, tiny_broadcasts, width):
    """With so few distinct seeds, each spans several tasks and most neighbours match only partially."""
    rng = random.Random(width)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(80)]
    assert_matches_brute_force(spark, [*texts, ""], width)


def test_keeps_only_first_occurrence(spark):
    passage = generate_text(1, 60, "abcdé")
    long_text = generate_text(2, 400_000)
    rows = [
        (5, f"{long_text} {passage}", 1),
        (5, f"{long_text} {passage}", 1),
        (6, f"Über {passage}\nend", 1),
        (None, f"{passage} tail", 1),
        (7, f" {passage}\n", 1),
        (8, None, 1),
    ]
    docs = with_conflicting_columns(
        frame(spark, "doc_id long, text string, n long", rows), "rest"
    )
    deduped_df = remove_repeats(docs, length_col="n")
    assert deduped_df.dtypes == docs.dtypes
    expected = [*rows[:2], (6, "Über \nend", 9), (None, " tail", 5), rows[5]]
    actual = [row[:3] for row in deduped_df.filter("rest = 'mine'").collect()]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
