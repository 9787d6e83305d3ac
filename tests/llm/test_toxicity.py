import math
import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from reachwise.llm.sentences import OVERLAP_BYTES, WINDOW_BYTES, Sentences
from reachwise.llm.string_kernel import Landmarks, SubsequenceKernel
from reachwise.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    inject_noise_bytes,
)
from tests.helpers import collect_by_key, collect_column, frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)

# The insults and their obfuscated spellings are synthetic test data.
INSULTS = ["wazzockhead", "numptyface", "clodhopper", "jackwagon"]
NON_TOXIC_WORDS = generate_words(0, 400)
SCHEMA = "text string, toxic int"


def generate_sentence(rng: random.Random, *extra_words: str) -> str:
    words = [*rng.choices(NON_TOXIC_WORDS, k=rng.randint(4, 12)), *extra_words]
    rng.shuffle(words)
    return " ".join(words).capitalize() + "."


@pytest.fixture(scope="module")
def model(spark):
    """Fit on an even mix of single- and multi-sentence texts, with one toxic sentence per toxic text."""
    rng = random.Random(1)
    rows = [(None, 1), ("", 1), ("...", 1), ("no label", None)]
    for i in range(600):
        is_toxic = i % 3 == 0
        sentences = [generate_sentence(rng) for _ in range(i % 2 * 7)]
        sentences.append(generate_sentence(rng, *rng.sample(INSULTS, is_toxic)))
        rng.shuffle(sentences)
        rows.append((" ".join(sentences), int(is_toxic)))
    return fit_toxicity(frame(spark, SCHEMA, rows + rows[-5:]))


def count_subsequences(string: bytes, kernel: SubsequenceKernel) -> Counter:
    weighted_counts = Counter()
    for length, start in product(kernel.lengths, range(len(string))):
        candidates = range(
            start + 1, min(start + length + kernel.max_gaps, len(string))
        )
        for tail_indices in combinations(candidates, length - 1):
            indices, length_diff = (start, *tail_indices), max(kernel.lengths) - length
            weight = (
                kernel.decay ** (indices[-1] - start + 1 - length)
                * kernel.shorter**length_diff
            )
            if indices[-1] - start + 1 == length and string[start] == string[
                indices[-1]
            ] == ord(" "):
                weight = kernel.whole_word
            weighted_counts[bytes(string[i] for i in indices)] += weight
    return weighted_counts


def compute_dot_products(rows: list[Counter], columns: list[Counter]) -> np.ndarray:
    return np.array(
        [[sum(a[k] * b[k] for k in a.keys() & b) for b in columns] for a in rows]
    )


def collect_predictions(spark, model, texts) -> list[int]:
    rows = collect_by_key(score_toxicity(documents(spark, texts), model), "doc_id")
    return [rows[doc_id].predicted for doc_id in range(len(texts))]


@pytest.mark.parametrize(
    "kernel", [SubsequenceKernel(), SubsequenceKernel((1, 2), 9, 0.5)]
)
def test_kernel_matches_brute_force_subsequence_counts(kernel):
    words = [
        word.encode() for word in ["a", "", "aaaaaaaaa", *generate_words(1, 40, "ab é")]
    ]
    vectors = [count_subsequences(word, kernel) for word in words]
    exact_kernel = compute_dot_products(vectors, vectors[:15])
    expected = exact_kernel / [
        math.hypot(*vector.values()) or 1 for vector in vectors[:15]
    ]
    landmarks = Landmarks(kernel, pa.array(words[:15]))
    weights = np.linspace(-1, 2, 15)
    assert landmarks.similarities(pa.array(words)) == pytest.approx(expected, abs=1e-6)
    assert landmarks.weighted_sums(pa.array(words), weights) == pytest.approx(
        expected @ weights
    )
    features = expected @ landmarks.nystrom_map()
    assert features @ features[:15].T == pytest.approx(exact_kernel, abs=0.01)


def test_sentence_splitting_normalizes_obfuscation_and_covers_full_text():
    texts = [
        "You W.a*z-z, you! É f o o l\nA b. 3.5",
        "",
        "?!",
        "x" * 40,
        " ".join(NON_TOXIC_WORDS[:99]),
    ]
    actual = Sentences.of(pa.array(texts))
    sentences = [sentence.decode() for sentence in actual.strings.to_pylist()]
    assert sentences[:4] == [" you wazz you ", " é fool ", " ab35 ", f" {'x' * 40} "]
    assert actual.offsets.tolist() == [0, 3, 3, 3, 4, len(sentences)]
    padded_text = f" {texts[-1]} "
    windows = sentences[4:]
    assert len(windows) > 1 and max(map(len, windows)) == WINDOW_BYTES
    for start in range(len(padded_text)):
        assert any(
            padded_text[start : start + OVERLAP_BYTES] in window for window in windows
        )


def test_collapses_repeated_phrases_within_each_sentence():
    actual = Sentences.of(
        pa.array(["ha " * 50 + ". " + "ha " * 50, "so be it " * 40 + "now"])
    )
    assert actual.strings.to_pylist() == [
        b" ha ha ha ",
        b" ha ha ha ",
        b" so be it so it now ",
    ]


def test_margins_match_dense_kernel_svm(spark):
    """Compare with dual coordinate descent on the full Nyström kernel matrix."""
    rng = random.Random(5)
    kernel = SubsequenceKernel()
    cost = 0.3
    rows = [
        (generate_sentence(rng, *rng.sample(INSULTS, n % 2)), n % 2) for n in range(40)
    ]
    svm = fit_toxicity(frame(spark, SCHEMA, rows), 12, kernel, cost, n_steps=10).machine
    clean_sentences = Sentences.of(
        pa.array([text for text, _ in rows])
    ).strings.to_pylist()
    strings = (
        clean_sentences
        + inject_noise_bytes(pa.array(clean_sentences[1::2])).to_pylist()
    )
    labels = np.array([-1, 1] * 20 + [1] * 20)

    landmark_vectors = [
        count_subsequences(landmark, kernel)
        for landmark in svm.landmarks.strings.to_pylist()
    ]
    cross_kernel = compute_dot_products(
        [count_subsequences(string, kernel) for string in strings], landmark_vectors
    )
    gram = (
        cross_kernel
        @ np.linalg.pinv(compute_dot_products(landmark_vectors, landmark_vectors))
        @ cross_kernel.T
        + 1
    )
    duals = np.zeros(len(strings))
    for _, i in product(range(3000), range(len(strings))):
        gradient = 1 - labels[i] * (gram[i] @ (duals * labels) - 1) - duals[i] / cost
        duals[i] = max(duals[i] + gradient / (gram[i, i] + 1 / cost), 0)
    expected = gram @ (duals * labels) - 1
    assert svm.margins(pa.array(strings)) == pytest.approx(expected, abs=1e-3)


def test_detects_split_noisy_and_embedded_insults(spark, model):
    rng = random.Random(6)
    obfuscated = [
        "waz zock head",
        "waxzzoxckhxead",
        "num pty face",
        "q" * 26 + "wazzockhead" + "q" * 9,
    ]
    toxic_texts = [generate_sentence(rng, word) for word in obfuscated]
    toxic_texts += [
        "q" * n + "clodhopper" + "q" * 60 for n in range(130, WINDOW_BYTES + 5, 3)
    ]
    assert collect_predictions(spark, model, toxic_texts) == [1] * len(toxic_texts)
    unseen_texts = [" ".join(generate_words(seed, 12)) for seed in range(100, 600)]
    assert np.mean(collect_predictions(spark, model, unseen_texts)) < 0.02


def test_model_learns_two_letter_words_and_word_order(spark):
    rng = random.Random(7)
    cases = {"fu": 1, "ok": 0, "you stink": 1, "stink you": 0}
    rows = [
        (generate_sentence(rng, phrase), label)
        for phrase, label in list(cases.items()) * 100
    ]
    fitted_model = fit_toxicity(frame(spark, SCHEMA, rows))
    texts = [generate_sentence(rng, phrase) for phrase in list(cases) * 10]
    assert collect_predictions(spark, fitted_model, texts) == list(cases.values()) * 10


def test_conflicting_labels_and_tied_sentences_give_neutral_score(spark):
    text = "The same words. " * 12
    fitted_model = fit_toxicity(frame(spark, SCHEMA, [(text, 0), (text, 1)]), n_steps=2)
    scores = collect_column(
        score_toxicity(documents(spark, [text]), fitted_model), "score"
    )
    assert scores == pytest.approx([0.5])


def test_classifies_unseen_sentences_and_obfuscated_insults(spark, model):
    rng = random.Random(2)
    obfuscated = [
        "wazzxockhead",
        "NUMPTYYFACE",
        "c l o d h o p p e r",
        "j.a.c.k*wagon",
        "clodhoper",
    ]
    toxic_texts = [generate_sentence(rng, word) for word in INSULTS + obfuscated]
    texts = toxic_texts + [
        " ".join(generate_sentence(rng) for _ in range(n)) for n in range(1, 40)
    ]
    rows = collect_by_key(score_toxicity(documents(spark, texts), model), "doc_id")
    assert [rows[n].predicted for n in range(len(texts))] == [
        text in toxic_texts for text in texts
    ]
    assert all(
        row.predicted == (row.score >= 0.7) and 0 < row.score < 1
        for row in rows.values()
    )


def test_keeps_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, model):
    rng = random.Random(3)
    long_text = " ".join(
        generate_sentence(rng, *INSULTS[: n > 36_000]) for n in range(40_000)
    )
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, long_text]), "score", "predicted"
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns and set(
        collect_column(filtered_df, "predicted")
    ) == {"mine"}
    assert sorted(collect_column(filtered_df, "doc_id")) == list(
        range(len(EDGE_CASE_TEXTS))
    )
    blank_scores_df = score_toxicity(documents(spark, EDGE_CASE_TEXTS[:3]), model)
    assert collect_column(blank_scores_df, "score") == [0, 0, 0]


@pytest.mark.parametrize("rows", [[], [("Only kind words.", 0)]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, rows):
    fitted_model = fit_toxicity(frame(spark, SCHEMA, rows), n_steps=1)
    assert (
        collect_column(
            score_toxicity(documents(spark, INSULTS), fitted_model), "predicted"
        )
        == [0] * 4
    )
    assert score_toxicity(documents(spark, []), fitted_model).collect() == []
