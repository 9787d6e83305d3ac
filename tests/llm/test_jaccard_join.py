import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reachwise.llm import jaccard_join, tiles
from reachwise.llm.arrays import mix, lengths_to_offsets
from reachwise.llm.cores import core_forests, find_cores
from reachwise.llm.jaccard_join import drop_near_duplicates, jaccard_components
from reachwise.llm.partenum import compute_signatures
from reachwise.llm.shingles import ShingleSets
from tests.helpers import collect_column, frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    lower_ascii,
    generate_text,
    spaced_words,
    with_conflicting_columns,
)


def brute_force_jaccard_clusters(texts, width, threshold):
    def build_shingles(words):
        starts = range(max(len(words) - width + 1, 1))
        return {tuple(words[i : i + width]) for i in starts} - {()}

    sets = [build_shingles(spaced_words(lower_ascii(text))) for text in texts]
    component_ids, n_links = list(range(len(sets))), [0] * len(sets)
    for (a, left), (b, right) in combinations(enumerate(sets), 2):
        if left and len(left & right) >= threshold * len(left | right):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if label == high else label for label in component_ids]
    return list(zip(range(len(sets)), map(len, sets), component_ids, n_links))


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate edit chains, one large cluster, exact duplicates and boilerplate-heavy texts."""
    rng, texts = random.Random(seed), []
    for cluster_id, n_words in enumerate([4, 9, 17, 33, 35, 60, 66, 68, 130, 260, 100]):
        versions = [generate_words(cluster_id, n_words)]
        for _ in range(70 if n_words == 100 else 10):
            words = list(rng.choice(versions))
            pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[pos : pos + rng.randint(0, 2)] = generate_words(
                rng.random(), rng.randint(0, 3)
            )
            versions.append(words)
        texts += map(" ".join, versions)
    texts += [
        f"{generate_text(77, 40)} {generate_text(1000 + n, n % 12)}" for n in range(40)
    ]
    texts += [*EDGE_CASE_TEXTS, "two words", "words two", texts[50].upper()] + [
        texts[-1]
    ] * 30
    rng.shuffle(texts)
    return texts


@given(
    st.integers(1, 600),
    st.integers(30, 100),
    st.floats(0, 1),
    st.floats(0, 1),
    st.randoms(),
)
@settings(max_examples=400, deadline=None)
def test_sets_at_the_threshold_share_a_signature(
    n_shared, percent, split, common_fraction, rng
):
    threshold = Fraction(percent, 100)
    n_unshared = int(n_shared / threshold) - n_shared
    elements = mix(np.arange(n_shared + n_unshared) + rng.getrandbits(40))
    n_left = round(n_unshared * split)
    left = elements[: n_left + n_shared]
    right = elements[n_left:]
    sets = ShingleSets(
        np.concatenate([left, right]), lengths_to_offsets([len(left), len(right)])
    )
    set_ids, hashes, _ = compute_signatures(
        sets, sets.shingles % 100 < 100 * common_fraction, threshold
    )
    assert set(hashes[set_ids == 0]) & set(hashes[set_ids == 1])


def test_sets_that_share_only_boilerplate_share_no_signature():
    elements = mix(np.arange(300))
    sets = ShingleSets(
        np.concatenate([elements[:200], elements[100:]]), lengths_to_offsets([200, 200])
    )
    _, hashes, is_hot_key = compute_signatures(
        sets, np.isin(sets.shingles, elements[100:200]), Fraction(4, 5)
    )
    assert len(set(hashes)) == len(hashes) and not is_hot_key.any()


def test_components_and_link_counts_match_brute_force(spark):
    texts = generate_near_duplicates(1)
    result = jaccard_components(documents(spark, texts), shingle_words=3, threshold=0.9)
    assert sorted(result.collect()) == brute_force_jaccard_clusters(
        texts, 3, Fraction(9, 10)
    )


def test_small_tiles_and_shuffle_joins_match_brute_force(
    spark, monkeypatch, tiny_broadcasts
):
    monkeypatch.setattr(tiles, "STRIP_SETS", 7)
    monkeypatch.setattr(tiles, "STRIP_SHINGLES", 500)
    texts = generate_near_duplicates(2)
    result = jaccard_components(documents(spark, texts))
    assert sorted(result.collect()) == brute_force_jaccard_clusters(
        texts, 5, Fraction(4, 5)
    )


def test_cores_preserve_link_counts_and_components(spark, monkeypatch):
    """Cover variants of one text at a range of edit distances, both inside and outside a core."""
    monkeypatch.setattr(tiles, "STRIP_SETS", 7)
    rng = random.Random(4)
    texts = [generate_text(5, 150)] * 3
    for i in range(150):
        words = texts[0].split()
        for pos in rng.sample(range(len(words)), 1 + i % 6):
            words[pos] = rng.choice(["this", "that", f"own{i}"])
        texts.append(" ".join(words))
    rng.shuffle(texts)
    docs = documents(spark, texts)
    expected = brute_force_jaccard_clusters(texts, 5, Fraction(4, 5))
    assert sorted(jaccard_components(docs).collect()) == expected
    without_link_counts = jaccard_components(docs, count_links=False)
    assert sorted(without_link_counts.collect()) == [row[:3] for row in expected]
    root_ids = sorted({component_id for _, _, component_id, _ in expected})
    assert (
        1 < len(root_ids)
        and sorted(collect_column(drop_near_duplicates(docs), "doc_id")) == root_ids
    )


def test_tile_rows_scale_linearly_for_dense_cluster(spark, monkeypatch):
    monkeypatch.setattr(tiles, "STRIP_SETS", 10)
    rows = [
        (node, f"{generate_text(1, 100)} own{node}", 97, 2, [3, 1, 2])
        for node in range(1000)
    ]
    rows.append((1000, generate_text(2, 101), 97, 1, [1, 2]))
    schema = "node long, text string, n_shingles long, copies long, pivots array<long>"
    candidates = frame(spark, schema, rows)
    cores = find_cores(candidates, 5, Fraction(9, 10))
    assert collect_column(core_forests(cores), "n_links") == [2 * 999] * 1000
    # The unrelated document is paired with the cluster's 100 strips and its own (first pivot only).
    assert tiles.replicate_to_tiles(candidates, cores).count() == 1000 + 100 + 1


def test_tile_rows_scale_linearly_for_templated_documents(spark, monkeypatch):
    """Each text differs from the template by one word, except three outliers that differ by four."""
    tile_row_counts = []

    def verify_tiles_spy(tiled, width, threshold):
        tile_row_counts.append(tiled.count())
        return tiles.verify_tiles(tiled, width, threshold)

    monkeypatch.setattr(jaccard_join, "verify_tiles", verify_tiles_spy)
    template = generate_words(8, 150)
    for size in (4_000, 16_000):
        edits = [{i % 150} for i in range(size)] + [{20, 50, 80, 110}] * 3
        texts = [
            " ".join(
                f"own{i}" if pos in positions else word
                for pos, word in enumerate(template)
            )
            for i, positions in enumerate(edits)
        ]
        result = jaccard_components(documents(spark, texts), 3, 0.9, count_links=False)
        assert sorted(collect_column(result, "component_id")) == [0] * size + [
            size,
            size + 1,
            size + 2,
        ]
    assert 0 < tile_row_counts[1] <= 5 * tile_row_counts[0]


def test_deduplication_keeps_one_row_per_component(spark):
    long_text = generate_text(1, 400_000)
    text = generate_text(2, 50)
    other_text = generate_text(3, 50)
    rows = [
        (1, long_text),
        (2, f"{long_text} more"),
        (None, text),
        (7, text),
        (7, text),
        (8, f"{text} more"),
    ]
    rows += [(8, other_text), (None, "alone"), (3, None), (4, None), (5, "")]
    ids, texts = zip(*rows)
    docs = with_conflicting_columns(
        documents(spark, texts, ids), "leads", "n_links", "digest"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    actual = [
        (row.doc_id, row.text)
        for row in deduplicated.filter("leads = 'mine'").collect()
    ]
    assert sorted(actual, key=str) == sorted([rows[0], rows[3], *rows[6:]], key=str)


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert jaccard_components(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        jaccard_components(documents(spark, []), threshold=0)
