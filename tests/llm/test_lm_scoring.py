import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from reachwise.llm.arrays import GOLDEN_GAMMA, mix
from reachwise.llm.lm_scoring import score_texts, train_language_model
from reachwise.llm.maxent import SHORTLIST, Tokens, hashed_leaves
from tests.helpers import collect_by_key, collect_column
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    lower_ascii,
    generate_text,
    spaced_words,
    with_conflicting_columns,
)

FILLER_WORDS = generate_words(0, 1500)


def generate_bracketed_text(seed: int) -> str:
    """Wrap random words in bracket pairs; only a skip-gram feature predicts the closing bracket."""
    rng = random.Random(seed)
    kinds = rng.choices("1234", k=40)
    return " ".join(
        f"Open{kind} {rng.choice(FILLER_WORDS)} close{kind} then" for kind in kinds
    )


TRAINING_TEXTS = [
    generate_bracketed_text(seed) for seed in range(400)
] + EDGE_CASE_TEXTS


def tokenize_text(text):
    return [*spaced_words(lower_ascii(text)), None]


@pytest.fixture(scope="module")
def model(spark):
    """Train a model that broadcasts only the shortlist, so most tokens are looked up by a join."""
    return train_language_model(
        documents(spark, TRAINING_TEXTS), broadcast_tokens=SHORTLIST
    )


def test_counts_and_base_scores_are_exact(spark, model):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokenize_text(text))
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    texts = [generate_bracketed_text(1000), *EDGE_CASE_TEXTS, generate_text(7, 400_000)]
    docs = with_conflicting_columns(documents(spark, texts), "score", "id", "n_tokens")
    rows = collect_by_key(score_texts(docs, model), "doc_id")
    for doc_id, text in enumerate(texts):
        token_counts, row = [counts[token] for token in tokenize_text(text)], rows[
            doc_id
        ]
        base_score = sum(
            math.log10((n + 1) / (model.n_tokens + len(counts) + 1))
            for n in token_counts
        )
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(base_score) and -math.inf < row.score < 0


def test_context_and_skip_gram_features_improve_held_out_scores(spark, model):
    matched = generate_bracketed_text(1000)
    rotated_words = matched.translate(str.maketrans("1234", "2341")).split()
    mismatched = " ".join(
        new if "close" in new else old
        for old, new in zip(matched.split(), rotated_words)
    )
    rows = collect_by_key(
        score_texts(documents(spark, [matched, mismatched]), model), "doc_id"
    )
    assert rows[0].score > rows[0].base_score + 0.3 * rows[0].n_tokens
    assert rows[0].score > rows[1].score + 10


@pytest.mark.parametrize(
    "history", ["", "open1 zzz", f"then open2 {FILLER_WORDS[3]} close2"]
)
def test_next_token_probabilities_sum_to_one(model, history):
    counts = Counter(
        word for text in TRAINING_TEXTS for word in tokenize_text(text)[:-1]
    )
    oov_words = [f"{a}{b}#" for a in "abcdefghijklmnop" for b in "abcdefghijklmnop"]
    classes = (
        hashed_leaves(Tokens.of(pa.array([" ".join(oov_words)])), 1) // 32
    ).tolist()
    next_words = [*counts, *dict(zip(classes, oov_words)).values(), ""]
    tokens = Tokens.of(pa.array([f"{history} {word}" for word in next_words]))
    ranks = model.parameters.ranks(tokens)
    idx = tokens.offsets[:-1] + len(history.split())
    log_probs, known_adjustments = model.parameters.log_probabilities(tokens, ranks)
    adjustments = np.zeros(len(ranks))
    next_counts = np.array([counts[word] for word in next_words])
    adjustments[ranks < 0] = known_adjustments
    probs = np.exp(
        log_probs[idx]
        + ((ranks[idx] < 0) & (next_counts > 0))
        * (adjustments[idx] + np.log1p(next_counts))
    )
    assert probs.sum() == pytest.approx(1, abs=1e-4)


def test_broadcast_and_joined_counts_give_the_same_scores(spark, model):
    broadcast_model = train_language_model(documents(spark, TRAINING_TEXTS), n_steps=0)
    broadcast_model.parameters.weights[:] = model.parameters.weights
    docs = documents(
        spark, [generate_bracketed_text(1001), "x", "y z"], ids=[None, 5, 5]
    )
    actual, expected = (
        sorted(collect_column(score_texts(docs, lm), "score"))
        for lm in (model, broadcast_model)
    )
    assert len(actual) == 3 and actual == pytest.approx(expected)


@pytest.mark.parametrize("limit", [0, 1000, 10**6])
def test_broadcast_vocabulary_is_limited_to_most_frequent_tokens(spark, limit):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokenize_text(text))
    model = train_language_model(
        documents(spark, TRAINING_TEXTS), n_steps=0, broadcast_tokens=limit
    )
    broadcast_counts = model.parameters.counts.tolist()
    assert SHORTLIST <= len(broadcast_counts) <= max(limit, SHORTLIST)
    assert (
        broadcast_counts
        == sorted(counts.values(), reverse=True)[: len(broadcast_counts)]
    )
    assert (len(broadcast_counts) == len(counts)) == (limit >= len(counts))


def test_handles_empty_inputs(spark, model):
    assert score_texts(documents(spark, []), model).collect() == []
    untrained = train_language_model(documents(spark, []))
    row = score_texts(documents(spark, ["two words"]), untrained).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0) and row.score < 0


def test_distinguishes_rare_words_with_shared_prefix_when_predicting_rare_words(spark):
    frequent_text = " ".join(f"w{i}" for i in range(2 * SHORTLIST))
    texts = [
        f"{frequent_text} {frequent_text} {n} paris france parma frosinone"
        for n in range(40)
    ]
    trained = train_language_model(documents(spark, texts), hash_bits=15)
    eval_docs = documents(
        spark, ["paris france parma frosinone", "parma france paris frosinone"]
    )
    rows = collect_by_key(score_texts(eval_docs, trained), "doc_id")
    assert rows[0].score > rows[1].score + 1


def test_model_is_independent_of_partitioning(spark, model):
    repartitioned_model = train_language_model(
        documents(spark, TRAINING_TEXTS, n_partitions=32)
    )
    docs = documents(spark, [generate_bracketed_text(1000)])
    expected, actual = (
        score_texts(docs, lm).first() for lm in (model, repartitioned_model)
    )
    assert actual.score - actual.base_score == pytest.approx(
        expected.score - expected.base_score, rel=0.005
    )


def compute_reference_token_probabilities(text: str, counts: Counter, weights: dict):
    """Yield each token's within-leaf probability and per-level softmaxes, without vectorization."""
    tokens = Tokens.of(pa.array([text]))
    shortlist = sorted(counts, key=lambda token: (-counts[token], token))[:SHORTLIST]
    leaves = {token: token[1] for token in counts} | {
        t: n * 32**2 for n, t in enumerate(shortlist)
    }
    leaf_masses = [(leaves[token], n + 1) for token, n in counts.items()]
    leaf_masses += [(rare_class * 32**3, 1) for rare_class in range(16, 32)]
    node_masses, context = Counter(), [0, 0, 0]
    for (leaf, mass), level in product(leaf_masses, range(4)):
        node_masses[level, leaf // 32 ** (3 - level)] += mass
    for token in zip(tokens.hashes.tolist(), hashed_leaves(tokens, 3).tolist()):
        leaf = leaves.get(token, token[1] >> 15 << 15)
        softmaxes = []
        features = [
            context[-1],
            context[-1] * int(GOLDEN_GAMMA) + context[-2],
            context[-2],
            context[-3],
        ]
        for level in range(4 if token in counts and token not in shortlist else 2):
            node, outcome = divmod(leaf // 32 ** (3 - level), 32)
            salt = int(mix(np.array([node + 32**level]))[0])
            buckets = [
                ((feature ^ salt) * int(GOLDEN_GAMMA) % 2**64) >> 51
                for feature in features
            ]
            rows = [(level > 0, *bucket) for bucket in enumerate(buckets)]
            logits = [sum(weights.get((row, k), 0) for row in rows) for k in range(32)]
            scores = [
                node_masses[level, 32 * node + k] * math.exp(logit)
                for k, logit in enumerate(logits)
            ]
            softmaxes.append((rows, outcome, [score / sum(scores) for score in scores]))
        yield (counts[token] + 1) / node_masses[3, leaf], softmaxes
        context.append(token[0] % 2**64)


def test_first_step_fast_path_gives_the_same_feature_counts(spark):
    parameters = train_language_model(
        documents(spark, TRAINING_TEXTS), n_steps=0
    ).parameters
    tokens = Tokens.of(
        pa.array(
            [generate_bracketed_text(seed) for seed in range(60)] + ["", "never seen"]
        )
    )
    fast_path_counts = parameters.feature_counts(tokens)
    # Softmax is invariant to adding the same constant to all logits.
    parameters.weights += 0.125
    np.testing.assert_allclose(
        fast_path_counts, parameters.feature_counts(tokens), rtol=1e-3, atol=1e-6
    )


def test_gradient_step_and_score_match_reference_implementation(spark):
    text = " ".join(generate_bracketed_text(seed) for seed in range(25))
    tokens = Tokens.of(pa.array([text]))
    observed = Counter()
    expected = Counter()
    counts = Counter(zip(tokens.hashes.tolist(), hashed_leaves(tokens, 3).tolist()))
    for _, softmaxes in compute_reference_token_probabilities(text, counts, {}):
        for rows, outcome, probs in softmaxes:
            observed.update((row, outcome) for row in rows)
            expected.update({(row, k): probs[k] for row in rows for k in range(32)})
    weights = {
        c: 1.2 * (observed[c] - e) / (observed[c] + e + 12) for c, e in expected.items()
    }

    trained = train_language_model(
        documents(spark, [text]), n_steps=1, broadcast_tokens=SHORTLIST
    )
    reference_score = sum(
        math.log10(
            within_leaf_prob
            * math.prod(probs[outcome] for _, outcome, probs in softmaxes)
        )
        for within_leaf_prob, softmaxes in compute_reference_token_probabilities(
            generate_bracketed_text(99), counts, weights
        )
    )
    actual = score_texts(
        documents(spark, [generate_bracketed_text(99)]), trained
    ).first()
    assert len(counts) > SHORTLIST and actual.score == pytest.approx(
        reference_score, abs=0.02
    )
