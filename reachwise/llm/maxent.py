"""NumPy kernels for a hashed maximum-entropy language model (Goodman 2001; Mikolov et al. 2011).

    P(token | history) = P(class | history) * P(subclass | class, history) * ...

This is a hierarchical softmax with 32 outcomes per node. The logits are the outcomes' log unigram
priors plus one weight row per context feature: the previous token (bigram), the previous two
(trigram), and the tokens two and three positions back (skip-grams). Whole tokens are hashed to rows
together with the parent class, so the weight table has a fixed size.

The 512 most frequent tokens (the shortlist) fill 16 classes and need only two softmax steps. Every
other token is assigned to one of 16 more classes by its prefix, and its full hash then determines a
path of ``levels`` further steps to a leaf. Tokens that collide on a leaf split its probability by
their smoothed counts, so a vocabulary of any size is fully modelled. Each prefix class reserves a
leaf for unknown tokens.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from reachwise.llm.arrays import GOLDEN_GAMMA, mix, ranges
from reachwise.llm.words import Words

WIDTH = 32
FREQUENT_CLASSES = 16
SHORTLIST = FREQUENT_CLASSES * WIDTH
# Lookback distances of the tokens in each feature.
FEATURES = ((1,), (1, 2), (2,), (3,))

_END, _END_INITIALS = 0, 2**16
_BATCH_TOKENS = 2**11
_ONE = np.float32(1)
# Mass assigned to empty leaves, only to avoid log(0).
_EPSILON = 1e-15


@dataclass(frozen=True)
class Tokens:
    """Word tokens for a batch of texts, with an end token appended to each text."""

    hashes: np.ndarray
    initials: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        words = Words.of(texts)
        second_pos = np.minimum(words.starts + 1, words.ends - 1)
        initials = (
            words.data[words.starts].astype(np.int32) << 8 | words.data[second_pos]
        )
        return cls(
            np.insert(words.hashes().view(np.int64), words.offsets[1:], _END),
            np.insert(initials, words.offsets[1:], _END_INITIALS),
            words.offsets + np.arange(len(words.offsets)),
        )


def hashed_leaves(tokens: Tokens, levels: int) -> np.ndarray:
    """Return the leaf index that each token uses if it is not in the shortlist.

    The base-32 digits encode the path from the root. A second digit of 0 means an unknown token.
    """
    classes = FREQUENT_CLASSES + mix(tokens.initials) % (WIDTH - FREQUENT_CLASSES)
    subtree_size = WIDTH ** (levels - 1)
    leaf_offsets = subtree_size + tokens.hashes.view(np.uint64) % (
        (WIDTH - 1) * subtree_size
    )
    return (classes * WIDTH**levels + leaf_offsets).view(np.int64)


@dataclass(frozen=True)
class LevelEvents:
    """Softmax events at one tree level: token indices, feature rows, classes and outcomes."""

    level: int
    tokens: np.ndarray
    rows: np.ndarray
    classes: np.ndarray
    outcomes: np.ndarray


class ModelParameters:
    """Model state needed by a task. Its size depends on the settings and the tokens passed in.

    ``hashes``, ``counts`` and ``leaves`` list the most frequent tokens in rank order. ``mass`` is
    the sum of count + 1 over the whole vocabulary for each of the ``hashed_leaves``.
    """

    def __init__(
        self, hashes, counts, leaves, mass: np.ndarray, hash_bits: int, levels: int
    ):
        self.tokens = pd.Index(hashes)
        self.counts = counts
        self.hash_bits, self.levels = hash_bits, levels
        self.weights = np.zeros((2 * len(FEATURES) << hash_bits, WIDTH), np.float32)

        shortlist_mass = counts[:SHORTLIST] + 1.0
        mass = mass - np.bincount(leaves[:SHORTLIST], shortlist_mass, len(mass))
        mass[np.arange(len(shortlist_mass)) * WIDTH ** (levels - 1)] = shortlist_mass
        mass[np.arange(FREQUENT_CLASSES, WIDTH) * WIDTH**levels] = 1
        mass = mass.clip(_EPSILON)
        self.log_mass = np.log(mass).astype(np.float32)
        self.priors = []
        while len(mass) > 1:
            child_mass = mass.reshape(-1, WIDTH)
            mass = child_mass.sum(axis=1)
            self.priors.insert(0, np.log(child_mass / mass[:, None]).astype(np.float32))

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state)
        self.weights, self.priors = _aligned_copy(self.weights), list(
            map(_aligned_copy, self.priors)
        )

    def ranks(self, tokens: Tokens) -> np.ndarray:
        """Return each token's frequency rank, or -1 if it is not in ``self.tokens``."""
        return self.tokens.get_indexer(tokens.hashes)

    def log_probabilities(
        self, tokens: Tokens, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return natural log-probabilities, treating unranked tokens as unknown.

        The second array holds one correction per unranked token. If such a token is in the full
        vocabulary with count ``c``, add its correction and ``log(c + 1)`` to its log-probability.
        """
        leaves = self._leaves(tokens, ranks)
        unknown_logp = np.zeros(len(ranks))
        known_logp = np.log1p(np.append(self.counts, 0)[ranks]) - self.log_mass[leaves]
        for events in self.batches(tokens, ranks):
            odds, totals = self.odds(events)
            logp = np.log(
                odds.take(np.arange(0, odds.size, WIDTH) + events.outcomes) / totals
            )
            known_logp[events.tokens] += logp
            if events.level < 2:
                unknown_logp[events.tokens] += (
                    np.log(odds[:, 0] / totals) if events.level else logp
                )
        return (
            np.where(ranks < 0, unknown_logp, known_logp),
            (known_logp - unknown_logp)[ranks < 0],
        )

    def odds(self, events: LevelEvents) -> tuple[np.ndarray, np.ndarray]:
        """Return the softmax numerators and denominator for each event."""
        logits = self.priors[events.level].take(events.classes, axis=0)
        buffer = np.empty_like(logits)
        for rows in events.rows:
            logits += self.weights.take(rows, axis=0, out=buffer, mode="clip")
        odds = np.exp(logits, out=logits)
        return odds, odds @ np.ones(WIDTH, np.float32)

    def batches(self, tokens: Tokens, ranks: np.ndarray) -> Iterator[LevelEvents]:
        """Yield batches of the events on each token's root-to-leaf path, level by level."""
        leaves = self._leaves(tokens, ranks)
        context_hashes = _hash_contexts(tokens)
        rare_indices = np.flatnonzero((ranks < 0) | (ranks >= SHORTLIST))
        for level in range(self.levels + 1):
            token_indices = np.arange(len(ranks)) if level < 2 else rare_indices
            # The root level has dedicated weight rows because it benefits most from context.
            regions = np.arange(len(FEATURES))[:, None] + bool(level) * len(FEATURES)
            salts = mix(np.arange(WIDTH**level) + WIDTH**level)
            for start in range(0, len(token_indices), _BATCH_TOKENS):
                batch = token_indices[start : start + _BATCH_TOKENS]
                nodes = leaves[batch] // WIDTH ** (self.levels - level)
                classes = nodes // WIDTH
                outcomes = nodes & WIDTH - 1
                keys = context_hashes.take(batch, axis=1, mode="clip")
                keys ^= salts.take(classes)
                keys *= GOLDEN_GAMMA
                keys >>= 64 - self.hash_bits
                rows = keys.view(np.int64) + (regions << self.hash_bits)
                yield LevelEvents(level, batch, rows, classes, outcomes)

    def feature_counts(self, tokens: Tokens) -> np.ndarray:
        """Return the observed and expected counts of each weight's (feature, outcome) pair.

        Their difference is the gradient of the log-likelihood.
        """
        observed, expected = counts = _aligned_zeros((2, *self.weights.shape))
        batches = self.batches(tokens, self.ranks(tokens))
        if not self.weights.any():
            self._count_untrained(batches, observed, expected)
            return counts
        for events in batches:
            _add_ones(observed, events.rows, events.outcomes)
            probs, totals = self.odds(events)
            probs *= 1 / totals[:, None]
            for rows in events.rows:
                _add_rows(expected, rows, probs)
        return counts

    def _count_untrained(
        self, batches: Iterator[LevelEvents], observed, expected
    ) -> None:
        """Accumulate counts for all-zero weights, where probabilities depend only on the class.

        The first two levels have few enough classes to count events per (row, class) and derive
        the expected counts with a single matrix product.
        """
        prior_probs = [np.exp(prior) for prior in self.priors]
        class_counts = np.zeros_like(observed)
        for events in batches:
            _add_ones(observed, events.rows, events.outcomes)
            if events.level == 1:
                _add_ones(class_counts, events.rows, events.classes)
            elif events.level > 1:
                probs = prior_probs[events.level].take(events.classes, axis=0)
                for rows in events.rows:
                    _add_rows(expected, rows, probs)
        n_root_rows = len(FEATURES) << self.hash_bits
        expected[:n_root_rows] = (
            observed[:n_root_rows].sum(axis=1, keepdims=True) * prior_probs[0]
        )
        expected[n_root_rows:] += class_counts[n_root_rows:] @ prior_probs[1]

    def _leaves(self, tokens: Tokens, ranks: np.ndarray) -> np.ndarray:
        shortlist_leaves = ranks * WIDTH ** (self.levels - 1)
        return np.where(
            (ranks >= 0) & (ranks < SHORTLIST),
            shortlist_leaves,
            hashed_leaves(tokens, self.levels),
        )


def _hash_contexts(tokens: Tokens) -> np.ndarray:
    """Hash the context tokens of each feature, left-padding each text with end tokens."""
    context_hashes = np.zeros((len(FEATURES), len(tokens.hashes)), np.uint64)
    for feature_hashes, distances in zip(context_hashes, FEATURES):
        for distance in distances:
            lagged = np.roll(tokens.hashes.view(np.uint64), distance)
            n_padded = np.minimum(np.diff(tokens.offsets), distance)
            lagged[ranges(tokens.offsets[:-1], n_padded)] = _END
            feature_hashes[:] = feature_hashes * GOLDEN_GAMMA + lagged
    return context_hashes


def _add_ones(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> None:
    np.add.at(table.ravel(), (rows * WIDTH + columns).ravel(), _ONE)


def _add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Scatter-add whole rows, using the slower ``np.add.at`` only for duplicate row indices."""
    row_dtype = f"V{table.strides[0]}"
    positions = np.arange(len(rows), dtype=np.int16)
    sums = table.take(rows, axis=0, mode="clip")
    sums += values
    table.view(row_dtype).put(rows, sums.view(row_dtype))
    # For duplicate row indices, ``put`` keeps only the last write.
    last_positions = np.empty(len(table), np.int16)
    last_positions.put(rows, positions)
    overwritten = np.flatnonzero(last_positions.take(rows) != positions)
    # View float pairs as complex numbers to add two outcomes per operation.
    pair_indices = (
        rows[overwritten, None] * (WIDTH // 2) + np.arange(WIDTH // 2)
    ).ravel()
    updates = values.take(overwritten, axis=0).view(np.complex64).ravel()
    np.add.at(table.view(np.complex64).ravel(), pair_indices, updates)


def _aligned_zeros(shape: tuple[int, ...]) -> np.ndarray:
    """Allocate a zeroed array, aligned so that each row spans two cache lines instead of three."""
    buffer = np.zeros(np.prod(shape) + WIDTH, np.float32)
    start = -buffer.ctypes.data // buffer.itemsize % WIDTH
    return buffer[start : start - WIDTH].reshape(shape)


def _aligned_copy(table: np.ndarray) -> np.ndarray:
    return np.add(table, 0, out=_aligned_zeros(table.shape))
