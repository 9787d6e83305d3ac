import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reachwise.llm.blocks import block_slices, with_computed_columns
from reachwise.llm.components import connected_components
from reachwise.llm.sampling import sample_by_label
from reachwise.llm.words import ALPHANUMERIC, Words, window_hashes
from tests.helpers import collect_column, frame, get_physical_plan
from tests.llm.corpus import documents, lower_ascii, generate_text, spaced_words

TEXTS = st.lists(st.text("aAbÄ東 .\n\x00\x1c\x85", max_size=30), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_tokenization_matches_reference_regexes(texts):
    block = pa.array(["skipped", *texts], pa.string())[1:]
    tokenize_alphanumeric = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    for words, tokenize in (
        (Words.of(block), spaced_words),
        (Words.of(block, ALPHANUMERIC), tokenize_alphanumeric),
    ):
        expected = [tokenize(lower_ascii(text)) for text in texts]
        actual = [word.decode() for word in words.strings().to_pylist()]
        assert words.counts.tolist() == [len(tokens) for tokens in expected]
        assert actual == [word for tokens in expected for word in tokens]
        pairs = set(zip(actual, words.hashes().tolist()))
        assert (
            len(pairs) == len(set(actual)) == len({word_hash for _, word_hash in pairs})
        )


@given(st.lists(st.integers(0, 1), max_size=40), st.integers(1, 14))
def test_window_hashes_match_only_for_equal_windows(values, width):
    hashes = Words.of(pa.array([" ".join(map(str, values))])).hashes()
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    actual = window_hashes(hashes, width).tolist()
    assert len(actual) == len(windows)
    assert len(set(zip(windows, actual))) == len(set(windows)) == len(set(actual))


def test_block_slices_cover_all_rows_and_split_after_oversized_text():
    texts = pa.array(["ab", "cd", "x" * 50, "", "ef"])
    assert list(block_slices(texts, 10)) == [slice(0, 3), slice(3, 5)]
    assert list(block_slices(texts[:0], 10)) == []


def test_filter_on_computed_columns_evaluates_udf_once(spark):
    def compute_lengths(texts):
        return {"size": np.array([len(text) for text in texts.to_pylist()])}

    result_df = with_computed_columns(
        documents(spark, ["a", "bcd"]), "size long", compute_lengths, F.col("text")
    )
    result_df = result_df.filter("size > 1")
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1
    assert collect_column(result_df, "text") == ["bcd"]


def test_sample_is_bounded_per_label_and_robust_to_heavy_duplication(spark):
    rows = [("big", generate_text(seed, 20)) for seed in range(600)] + [
        ("big", "flood " * 20)
    ] * 300
    rows += [
        ("small", "only one"),
        ("long", "x" * 9000),
        (None, "no label"),
        ("small", ""),
    ]
    examples = frame(spark, "label string, text string", rows)
    sample = sorted(sample_by_label(examples.repartition(4), 24_000).collect())
    assert 6000 < sum(len(text) for label, text in sample if label == "big") <= 8000
    assert [label for label, _ in sample if label != "big"] == ["long", "small"]
    assert sorted(sample_by_label(examples.coalesce(1), 24_000).collect()) == sample


def test_finds_connected_components_of_permuted_chain_and_star_graphs(spark):
    chain = np.random.default_rng(0).permutation(24).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 150)),
        (300, 300),
    ]
    actual = dict(connected_components(frame(spark, "a long, b long", edges)).collect())
    expected_star = dict.fromkeys([*range(101, 150), 200], 100)
    assert actual == dict.fromkeys(range(1, 24), 0) | expected_star
