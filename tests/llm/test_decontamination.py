import random
import re

import numpy as np
import pyarrow as pa
import pytest

from reachwise.llm import decontamination
from reachwise.llm.decontamination import (
    BenchmarkWindows,
    decontaminate,
    find_contamination,
)
from reachwise.llm.spans import SPAN_FIELDS
from tests.helpers import collect_by_key, collect_column, frame, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text(1, 20)


def benchmark(spark, items):
    return frame(spark, "item_id long, text string", items)


def brute_force_contamination(text, items, window_words):
    def tokenize(raw_text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(raw_text))

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        width = min(window_words, len(item_words))
        windows = {
            tuple(item_words[i : i + width])
            for i in range(len(item_words) - width + 1)
            if width
        }
        for i in range(len(words) - width + 1):
            if tuple(words[i : i + width]) in windows:
                hit_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    item_ids = sorted(str(item_id) for item_id in matched_ids - {None})
    return (
        len(words),
        len(hit_positions),
        item_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("broadcast_text_bytes", [2**20, 200])
def test_contamination_matches_brute_force(spark, broadcast_text_bytes):
    rng = random.Random(2)

    def random_text(n_words):
        return "".join(
            rng.choice("abcdABé1") + rng.choice("  ,\n_") for _ in range(n_words)
        )

    items = [(item_id, random_text(rng.randint(3, 12))) for item_id in range(25)]
    items += [
        (3, "b b"),
        (None, "same row"),
        (30, None),
        (31, " ... "),
        (32, "ONE"),
        items[0],
    ]
    texts = [random_text(rng.randint(0, 200)) for _ in range(80)] + EDGE_CASE_TEXTS
    result = find_contamination(
        with_conflicting_columns(
            documents(spark, texts), "n_hit", "item_ids", "hit_spans"
        ),
        benchmark(spark, items),
        window_words=5,
        broadcast_text_bytes=broadcast_text_bytes,
    )
    rows = collect_by_key(
        result.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        "doc_id",
    )
    expected = [brute_force_contamination(text, items, 5) for text in texts]
    assert [rows[doc_id][1:] for doc_id in range(len(texts))] == expected
    assert len({contaminated for *_, contaminated in expected}) == 2


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        decontamination, "window_hashes", lambda hashes, _: np.zeros_like(hashes)
    )
    windows = BenchmarkWindows([("1", "red fox"), ("2", "blue hen")], 13)
    spans_type = pa.list_(pa.struct([(name, pa.int32()) for name in SPAN_FIELDS]))
    result = windows.scan(
        pa.array(["a blue hen", "blue fox"]), pa.array([[], []], spans_type)
    )
    assert result["item_ids"].to_pylist() == [["2"], []]


def test_drops_documents_with_at_least_five_percent_contaminated_words(spark):
    texts = [
        f"{generate_text(2, 380)} {BENCHMARK_ITEM}",
        f"{generate_text(2, 381)} {BENCHMARK_ITEM}",
        f"{generate_text(3, 400_000)} {BENCHMARK_ITEM}",
    ]
    docs = with_conflicting_columns(documents(spark, [*texts, None]), "contaminated")
    items = benchmark(spark, [(1, BENCHMARK_ITEM.upper())])
    cleaned = decontaminate(docs, items)
    assert cleaned.columns == docs.columns and set(
        collect_column(cleaned, "contaminated")
    ) == {"mine"}
    assert sorted(collect_column(cleaned, "doc_id")) == [1, 2, 3]
    assert sorted(collect_column(find_contamination(docs, items), "n_hit")) == [
        0,
        20,
        20,
        20,
    ]


def test_removes_contaminated_spans_without_shuffle(spark):
    texts = [
        f"Über 東京: {BENCHMARK_ITEM}. Middle {BENCHMARK_ITEM.upper()}",
        "clean",
        None,
        BENCHMARK_ITEM,
    ]
    docs = frame(spark, "text string", texts)
    cleaned = decontaminate(docs, benchmark(spark, [(1, BENCHMARK_ITEM)]), "spans")
    assert "Exchange" not in get_physical_plan(cleaned)
    assert collect_column(cleaned, "text") == [
        "Über 東京: . Middle ",
        "clean",
        None,
        "",
    ]


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, BENCHMARK_ITEM)])
        ).collect()
        == []
    )
    row = find_contamination(
        documents(spark, [BENCHMARK_ITEM]), benchmark(spark, [])
    ).first()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (
        20,
        0,
        [],
        False,
    )
