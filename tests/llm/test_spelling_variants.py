"""Test spelling variant grouping against a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from reachwise.llm import spelling_variants
from reachwise.llm.edit_scan import SortedStringRanges
from reachwise.llm.spelling_variants import count_words, group_variants
from tests.helpers import collect_by_key, collect_column, frame
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns

COUNTS_SCHEMA = "word string, n long"


def is_one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted([first, second], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def brute_force_spelling_variants(
    counts: dict, min_length: int, min_count: int = 5, dominance: int = 5
) -> dict:
    counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    most_frequent = {
        word: min(candidates, key=lambda w: (-counts[w], w))
        for word, candidates in neighbours.items()
        if candidates
    }
    forms = {
        word: form
        for word, form in most_frequent.items()
        if counts[form] >= dominance * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return {
        word: (
            word,
            forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(forms.get(word)),
        )
        for word, n in counts.items()
    }


def generate_dense_word_counts(seed: int, n_words: int, lengths: range) -> dict:
    """Generate word counts with frequent ties, using a small alphabet so most words have neighbours."""
    rng = random.Random(seed)
    words = (
        rng.choices("abé🙂", [6, 4, 1, 1], k=rng.choice(lengths))
        for _ in range(n_words)
    )
    return {"".join(word): 5 ** rng.randrange(7) for word in words}


@pytest.mark.parametrize("min_length", [1, 6])
def test_neighbours_forms_and_roots_match_brute_force(spark, min_length):
    counts = generate_dense_word_counts(min_length, 1200, range(1, 10))
    actual = collect_by_key(
        group_variants(frame(spark, COUNTS_SCHEMA, counts.items()), min_length), "word"
    )
    assert actual == brute_force_spelling_variants(counts, min_length)
    assert any(row.form not in (None, row.root) for row in actual.values())


def test_splitting_large_ranges_preserves_neighbours(
    spark, monkeypatch, tiny_broadcasts
):
    monkeypatch.setattr(spelling_variants, "WORDS_PER_RANGE", 20)
    counts = {
        f"anticonstitution{suffix}": n
        for suffix, n in generate_dense_word_counts(2, 500, range(6)).items()
    }
    variants_df = group_variants(frame(spark, COUNTS_SCHEMA, counts.items()))
    assert collect_by_key(variants_df, "word") == brute_force_spelling_variants(
        counts, 6
    )


def test_handles_ranges_spanning_multiple_batches(spark):
    counts_df = spark.range(100_000).selectExpr(
        "format_string('no%05d', id) AS word", "5 AS n"
    )
    assert group_variants(counts_df).groupBy("n_near").count().collect() == [
        (45, 100_000)
    ]


def test_long_variant_chain_resolves_to_single_root(spark):
    counts = [("a" * (6 + step), 5 ** (step + 1)) for step in range(20)]
    assert set(
        collect_column(group_variants(frame(spark, COUNTS_SCHEMA, counts)), "root")
    ) == {"a" * 25}


def test_neighbour_scan_prunes_most_of_sorted_list(monkeypatch):
    ranges = SortedStringRanges(
        pa.array(f"{n:05}" for n in range(100_000)), np.arange(100_000) == 0
    )
    calls, original_next_band = [], ranges._next_band
    monkeypatch.setattr(
        ranges, "_next_band", lambda *args: calls.append(1) or original_next_band(*args)
    )
    actual = [int(entry) for _, (entry,) in ranges.neighbours(np.array([31_415]))]
    assert actual == [
        n for n in range(100_000) if is_one_edit_apart(f"{n:05}", "31415")
    ]
    assert len(calls) < 2_000


def test_count_words_extracts_latin_letter_runs_and_lowercases_only_ascii(spark):
    docs = with_conflicting_columns(
        documents(spark, ["Éa-ÉA éa2éa", "x" * 10**6]), "word", "n"
    )
    assert dict(count_words(docs).collect()) == {"Éa": 2, "éa": 2, "x" * 10**6: 1}
    counts = dict(count_words(documents(spark, EDGE_CASE_TEXTS)).collect())
    assert (counts["same"], counts["Ärger"], len(counts)) == (2, 1, 10)


def test_handles_nulls_duplicates_long_words_and_conflicting_columns(spark):
    long_word = "ab" * 3_000
    rows = [
        (None, 9),
        ("nothing", None),
        ("", 9),
        ("listed", 3),
        ("listed", 3),
        ("lasted", 30),
    ]
    counts_df = frame(
        spark,
        COUNTS_SCHEMA,
        [*rows, (long_word, 25), (long_word[:-1], 5), (f"b{long_word}", 6)],
    )
    actual = collect_by_key(
        group_variants(with_conflicting_columns(counts_df, "form", "low", "root")),
        "word",
    )
    assert {word: row[1:] for word, row in actual.items()} == {
        "listed": ("lasted", "lasted", 6, 1, 30),
        "lasted": (None, "lasted", 30, 1, None),
        long_word: (None, long_word, 25, 2, None),
        long_word[:-1]: (long_word, long_word, 5, 1, 25),
        f"b{long_word}": (None, f"b{long_word}", 6, 1, None),
    }


def test_accepts_empty_input_and_rejects_dominance_that_allows_cycles(spark):
    counts_df = count_words(documents(spark, []))
    assert group_variants(counts_df).collect() == []
    with pytest.raises(ValueError, match="loop"):
        group_variants(counts_df, dominance=1)
