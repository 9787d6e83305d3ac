"""Test substring deduplication against a brute-force reference that tracks every window seen."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reachwise.llm import substring_dedup, super_kmers
from reachwise.llm.arrays import binary_array
from reachwise.llm.substring_dedup import count_prior_occurrences, dedup_substrings
from reachwise.llm.super_kmers import plan_routes
from reachwise.llm.word_codes import WordCode, parse_packed_words
from reachwise.llm.words import Words
from tests.helpers import collect_by_key, frame, spark_usage
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    spaced_words,
    with_conflicting_columns,
)


def brute_force_substring_dedup(texts, width: int) -> list[tuple]:
    seen, results = set(), []
    for words in map(spaced_words, texts):
        removed = set()
        for start in range(len(words) - width + 1):
            if (window := tuple(words[start : start + width])) in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        results.append((len(words), len(removed), kept_text, sorted(removed)))
    return results


def collect_results(docs, width: int) -> list[tuple]:
    rows = dedup_substrings(docs, width).orderBy(F.asc_nulls_last("doc_id")).collect()
    removed_positions = [
        [pos for span in row.removed_spans for pos in range(*span)] for row in rows
    ]
    return [
        (row.n_words, row.n_removed, row.kept_text, positions)
        for row, positions in zip(rows, removed_positions)
    ]


def generate_overlapping_texts(seed: int, n_texts: int) -> list[str]:
    """Generate texts that mix random words, excerpts of shared passages and repetitive runs."""
    rng = random.Random(seed)
    passages = [generate_text(-i, 90).split() for i in range(1, 5)]

    def generate_fragment() -> str:
        start = rng.randrange(60)
        length = rng.randint(1, 60)
        return rng.choice(
            [
                generate_text(rng.random(), length),
                " ".join(rng.choice(passages)[start : start + length]),
                "\n".join(rng.choices(["ja", "Ja"], [9, 1], k=length)),
            ]
        )

    return [
        " \t".join(generate_fragment() for _ in range(rng.randint(1, 6)))
        for _ in range(n_texts)
    ]


@pytest.mark.parametrize("width", [1, 7, 20])
def test_removes_exactly_the_words_in_duplicate_windows(spark, width):
    texts = [
        *generate_overlapping_texts(width, 300),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    assert collect_results(
        documents(spark, texts, n_partitions=5), width
    ) == brute_force_substring_dedup(texts, width)


def test_result_is_independent_of_sampling_and_broadcasting(
    spark, monkeypatch, tiny_broadcasts
):
    monkeypatch.setattr(super_kmers, "MAX_CROWDED_SEEDS", 0)
    monkeypatch.setattr(super_kmers, "MAX_CODED_WORDS", 0)
    texts = generate_overlapping_texts(1, 200)
    assert collect_results(documents(spark, texts), 20) == brute_force_substring_dedup(
        texts, 20
    )


def test_handles_long_texts_and_buckets_spanning_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(super_kmers, "MAX_CROWDED_SEEDS", 0)
    low_cardinality_text = " ".join(
        random.Random(0).choices(["heads", "tails"], k=400_000)
    )
    texts = [
        low_cardinality_text,
        f"{generate_text(1, 400_000)} {generate_text(1, 25)}",
        "ha " * 50_000,
    ]
    assert collect_results(documents(spark, texts), 20) == brute_force_substring_dedup(
        texts, 20
    )


def test_identical_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = generate_text(1, 30)
    actual = collect_results(
        documents(spark, [text] * 8, [None, None, 5, 5, 5, 5, 9, 9], 4), 20
    )
    assert [n_removed for _, n_removed, *_ in actual] == [0] * 4 + [30] * 4


def test_distinct_texts_with_same_id_keep_shared_passage_once(spark):
    texts = [f"{generate_text(seed, 5)} {generate_text(0, 20)}" for seed in (1, 2)]
    docs = frame(spark, "name string, body string", [("same", text) for text in texts])
    actual = dedup_substrings(docs, id_col="name", text_col="body").collect()
    assert sorted(row.n_removed for row in actual) == [0, 20]


def test_handles_conflicting_columns_empty_input_and_invalid_width(spark):
    docs = documents(spark, [generate_text(0, 20)] * 2)
    docs = with_conflicting_columns(docs, "n_removed", "spans", "owner", "bucket")
    rows = collect_by_key(dedup_substrings(docs), "doc_id")
    assert [rows[doc_id].n_removed for doc_id in (0, 1)] == [0, 20]
    assert {(row.doc, row.spans, row.owner) for row in rows.values()} == {("mine",) * 3}
    assert dedup_substrings(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least one word"):
        dedup_substrings(docs, 0)


def test_heavily_duplicated_text_shuffles_windows_once_per_task(spark):
    docs = spark.range(0, 5_000, 1, 4).select(F.col("id").alias("doc_id"))
    with spark_usage(spark) as usage:
        deduped_df = dedup_substrings(
            docs.withColumn("text", F.lit(generate_text(0, 500)))
        )
        assert dict(deduped_df.groupBy("n_removed").count().collect()) == {
            0: 1,
            500: 4_999,
        }
    assert usage.shuffled_rows < 4 * 5_000


def test_routing_groups_windows_and_avoids_skew_from_common_phrase(spark):
    texts = [
        f"{generate_text(n, 25)} {generate_text(0, 15)} {generate_text(-n - 9999, 25)}"
        for n in range(1, 2001)
    ]
    router = plan_routes(documents(spark, texts), 20, sum(map(len, texts)), n_tasks=8)
    batches = [columns for _, columns in router.super_kmers(pa.array(texts))]
    bucket_sizes = Counter(np.concatenate([batch["bucket"] for batch in batches]))
    assert max(bucket_sizes.values()) < 100 and bucket_sizes.total() < 2000 * 46 / 5


def test_packing_assigns_unique_codes_and_short_codes_to_common_words():
    known = [f"word{n}" for n in range(10_000)]
    unknown = ["\x00", "\x01\x01", "é", "a" * 900]
    words = Words.of(pa.array([" ".join(2 * (known + unknown))]), fold_case=False)
    codes, offsets = WordCode.of(pa.array(known)).pack(words)
    unpacked = parse_packed_words(binary_array(codes, offsets[[0, -1]]))
    assert unpacked.ids().tolist() == words.ids().tolist()
    assert np.diff(offsets)[[0, 17, 18, 9_999, 10_003]].tolist() == [1, 1, 2, 3, 901]


def test_window_counts_are_exact_when_all_hashes_collide(monkeypatch):
    monkeypatch.setattr(
        substring_dedup, "mix", lambda ids: np.zeros(len(ids), np.uint64)
    )
    ids = np.array([1, 2, 1, 2, 1, 3, 1, 2], np.int32)
    assert count_prior_occurrences(ids, np.arange(7), 2).tolist() == [
        0,
        0,
        1,
        1,
        0,
        0,
        2,
    ]
