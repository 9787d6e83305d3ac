"""Piece lattices for a batch of pre-tokens, built on a single trie to share common prefixes."""

import numpy as np
import pandas as pd
import pyarrow as pa

from reachwise.llm.arrays import to_bytes_and_offsets, lengths_to_offsets, run_starts
from reachwise.llm.pieces import PieceModel

ROOT = 0


class PrefixTrie:
    """A trie of byte strings with one node per distinct prefix, numbered in breadth-first order."""

    def __init__(self, strings: pa.Array):
        data, offsets = to_bytes_and_offsets(strings)
        self.terminals = np.zeros(len(strings), np.int64)
        self.levels = [1]
        transitions = [np.zeros(1, np.int64)]
        pending = np.arange(len(strings))
        positions = offsets[:-1]
        while len(pending):
            children, level_transitions = pd.factorize(
                self.terminals[pending] << 8 | data[positions]
            )
            self.terminals[pending] = self.levels[-1] + children
            self.levels.append(self.levels[-1] + len(level_transitions))
            transitions.append(level_transitions)
            has_next = positions + 1 < offsets[pending + 1]
            pending = pending[has_next]
            positions = positions[has_next] + 1
        self.parents, self.values = np.divmod(np.concatenate(transitions), 256)

    def __len__(self) -> int:
        return self.levels[-1]


class Lattice:
    """A segmentation lattice with an edge from the start node to the end node of each piece match.

    Edges are sorted by target node; the incoming edges of ``node`` start at ``edge_offsets[node]``.
    ``best`` holds the Viterbi score of every prefix and ``best_edges`` the last edge of its path.
    """

    def __init__(self, pre_tokens: pa.Array, model: PieceModel):
        self.trie = PrefixTrie(pre_tokens)
        self.sources, self.targets, self.pieces = _build_edges(self.trie, model)
        self.scores = model.scores[self.pieces]
        self.edge_offsets = lengths_to_offsets(
            np.bincount(self.targets, minlength=len(self.trie))
        )
        self.best = self.forward(np.maximum, self.scores)

        optimal_edges = np.flatnonzero(self.losses() == 0)
        self.best_edges = np.append(
            -1, optimal_edges[run_starts(self.targets[optimal_edges])]
        )

    def forward(self, reduce_op: np.ufunc, weights: np.ndarray) -> np.ndarray:
        """Run the forward pass, reducing the total weights of all paths to each prefix."""
        totals = np.zeros(len(self.trie))
        for start, end in zip(self.trie.levels, self.trie.levels[1:]):
            offsets = self.edge_offsets[start : end + 1]
            edges = slice(offsets[0], offsets[-1])
            incoming_scores = totals[self.sources[edges]] + weights[edges]
            totals[start:end] = reduce_op.reduceat(
                incoming_scores, offsets[:-1] - offsets[0]
            )
        return totals

    def losses(self) -> np.ndarray:
        """Return how far the best path through each edge falls below its target's best score."""
        return self.best[self.targets] - self.best[self.sources] - self.scores

    def path_lengths(self) -> np.ndarray:
        """Return the number of pieces on the best path to each prefix."""
        lengths = np.zeros(len(self.trie), np.int64)
        for start, end in zip(self.trie.levels, self.trie.levels[1:]):
            lengths[start:end] = lengths[self.sources[self.best_edges[start:end]]] + 1
        return lengths


def _build_edges(
    trie: PrefixTrie, model: PieceModel
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build edges by walking up from each node while the traversed bytes are a piece suffix."""
    edge_batches = []
    needs_byte_fallback = np.arange(len(trie)) != ROOT
    sources = targets = np.flatnonzero(needs_byte_fallback)
    states = np.zeros(len(targets), np.int64)
    while len(targets):
        states = model.step_back(states, trie.values[sources])
        sources = trie.parents[sources]
        pieces = model.piece_at[states]
        matches = np.flatnonzero(pieces >= 0)
        edge_batches.append((sources[matches], targets[matches], pieces[matches]))
        needs_byte_fallback[targets[matches[model.is_character[pieces[matches]]]]] = (
            False
        )
        active = (states > 0) & (sources != ROOT)
        sources = sources[active]
        targets = targets[active]
        states = states[active]
    fallback_nodes = np.flatnonzero(needs_byte_fallback)
    edge_batches.append(
        (
            trie.parents[fallback_nodes],
            fallback_nodes,
            model.byte_ids[trie.values[fallback_nodes]],
        )
    )

    sources, targets, pieces = map(np.concatenate, zip(*edge_batches))
    order = np.argsort(targets, kind="stable")
    return sources[order], targets[order], pieces[order]
