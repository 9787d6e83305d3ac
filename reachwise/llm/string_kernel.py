"""The gap-weighted subsequence kernel on byte strings (Lodhi et al. 2002).

A string's features are its subsequences of several lengths. An occurrence that skips ``g`` bytes
has weight ``decay ** g``, so an inserted character or space weakens a match but does not break it.
The kernel is the inner product of two feature vectors, and landmark vectors are L2-normalized.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa

from reachwise.llm.arrays import (
    to_bytes_and_offsets,
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
    run_offsets,
    run_starts,
)
from reachwise.llm.blocks import BLOCK_BYTES, block_slices

_CHUNK_BYTES = 2**14
_NOWHERE, _ROOT = 0, 1
_SPACE = ord(" ")


@dataclass(frozen=True)
class SubsequenceKernel:
    """Parameters and feature extraction for the gap-weighted subsequence kernel.

    A subsequence's weight is multiplied by ``shorter`` for each byte below the maximum length. A
    gapless occurrence that starts and ends with a space has weight ``whole_word`` instead. Very
    short words have few other subsequences and would otherwise be dominated by longer words.
    """

    lengths: tuple[int, ...] = (4, 5)
    max_gaps: int = 2
    decay: float = 0.8
    shorter: float = 0.5
    whole_word: float = 4.0

    def __post_init__(self):
        if not (
            self.lengths
            and set(self.lengths) <= {1, 2, 3, 4, 5}
            and 0 <= self.max_gaps <= 15
        ):
            raise ValueError("lengths must be from 1 to 5, and max_gaps from 0 to 15")

    @property
    def reach(self) -> int:
        """The maximum number of bytes an occurrence can span."""
        return max(self.lengths) + self.max_gaps

    def weights(self, length: int, gaps: int, between_spaces: np.ndarray) -> np.ndarray:
        """Return the weights of occurrences with the given length and number of gaps."""
        base_weight = np.float32(
            self.shorter ** (max(self.lengths) - length) * self.decay**gaps
        )
        if gaps:
            return np.full(len(between_spaces), base_weight)
        return np.where(between_spaces, self.whole_word, base_weight)

    def features(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalized feature vectors in COO format: string index, subsequence, value.

        A subsequence is encoded as an integer: a leading 1 byte followed by its own bytes.
        """
        data, offsets = to_bytes_and_offsets(strings)
        byte_to_row = offsets_to_row_indices(offsets)
        occurrences = []
        remaining_bytes = offsets[byte_to_row + 1] - np.arange(len(data))
        for length in self.lengths:
            for tail_positions in combinations(
                range(1, length + self.max_gaps), length - 1
            ):
                positions = (0, *tail_positions)
                starts = np.flatnonzero(remaining_bytes > positions[-1])
                codes = np.int64(_ROOT)
                for step in positions:
                    codes = codes << 8 | data[starts + step]
                between_spaces = (data[starts] == _SPACE) & (codes & 255 == _SPACE)
                weights = self.weights(
                    length, positions[-1] + 1 - length, between_spaces
                )
                occurrences.append((byte_to_row[starts], codes, weights))
        row_indices, codes, weights = map(np.concatenate, zip(*occurrences))
        order = np.lexsort((row_indices, codes))
        is_first = run_starts(row_indices[order], codes[order])
        values = np.bincount(np.cumsum(is_first) - 1, weights[order])
        row_indices = row_indices[order[is_first]]
        codes = codes[order[is_first]]
        return (
            row_indices,
            codes,
            values / np.sqrt(np.bincount(row_indices, values**2))[row_indices],
        )


class Landmarks:
    """Short reference strings against which the kernel is evaluated.

    Their subsequences are stored in a trie, which is traversed from every byte of a text with every
    gap pattern. Patterns with a common prefix share traversal steps.
    """

    def __init__(self, kernel: SubsequenceKernel, strings: pa.Array):
        self.kernel, self.strings = kernel, strings
        self._owners, codes, self._values = kernel.features(strings)
        max_length = max(kernel.lengths)
        prefixes = [codes >> 8 * n_dropped for n_dropped in range(max_length)]
        nodes = np.unique(np.concatenate([[_NOWHERE, _ROOT], *prefixes]))
        self._n_holders = np.bincount(
            np.searchsorted(nodes, codes), minlength=len(nodes)
        )
        self._offsets = lengths_to_offsets(self._n_holders)

        # Symbol 0 is reserved for bytes that do not occur in any landmark.
        alphabet = np.unique(to_bytes_and_offsets(strings)[0])
        child_codes = nodes[_ROOT + 1 :]
        if len(alphabet) > 255:
            raise ValueError(
                "The landmarks must leave a byte value unused, as UTF-8 does"
            )
        self._symbols = np.zeros(256, np.uint8)
        self._symbols[alphabet] = np.arange(1, len(alphabet) + 1)
        n_internal_nodes = np.count_nonzero(nodes < 256**max_length)
        self._children = np.zeros((n_internal_nodes, len(alphabet) + 1), np.int32)
        edges = (
            np.searchsorted(nodes, child_codes >> 8),
            self._symbols[child_codes & 255],
        )
        self._children[edges] = np.arange(_ROOT + 1, len(nodes))

    def __len__(self) -> int:
        return len(self.strings)

    def similarities(self, strings: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between the strings (rows) and the landmarks (columns)."""
        result = np.zeros((len(strings), len(self)))
        for rows, symbols, offsets in self._chunks(strings, _CHUNK_BYTES):
            row_starts = offsets_to_row_indices(offsets) * len(self)
            sums = result[rows].ravel()
            for edges, weights in self._walk(symbols, np.arange(offsets[-1])):
                nodes = self._children.take(edges)
                matches = np.flatnonzero(nodes)
                n_postings = self._n_holders.take(nodes[matches])
                posting_indices = ranges(self._offsets.take(nodes[matches]), n_postings)
                flat_indices = np.repeat(
                    row_starts[matches], n_postings
                ) + self._owners.take(posting_indices)
                products = np.repeat(weights[matches], n_postings) * self._values.take(
                    posting_indices
                )
                np.add.at(sums, flat_indices, products)
        return result

    def weighted_sums(self, strings: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Compute ``similarities(strings) @ coefficients`` without building the kernel matrix.

        The cost per string is independent of the number of landmarks. A start position's
        contribution depends only on the next ``reach`` bytes, so equal windows are traversed once.
        """
        posting_scores = self._values * coefficients[self._owners]
        node_scores = np.bincount(
            offsets_to_row_indices(self._offsets), posting_scores, len(self._n_holders)
        )
        edge_scores = node_scores.astype(np.float32).take(self._children)
        result = np.zeros(len(strings))
        for rows, symbols, offsets in self._chunks(strings, BLOCK_BYTES):
            order, group_offsets = _sort_windows(
                symbols, offsets[-1], self.kernel.reach
            )
            starts = order.take(group_offsets[:-1])
            window_scores = np.zeros(len(starts), np.float32)
            position_scores = np.empty(len(order), np.float32)
            for chunk_start in range(0, len(starts), _CHUNK_BYTES):
                chunk = slice(chunk_start, chunk_start + _CHUNK_BYTES)
                for edges, weights in self._walk(symbols, starts[chunk]):
                    window_scores[chunk] += (
                        edge_scores.take(edges, mode="clip") * weights
                    )
            position_scores[order] = np.repeat(window_scores, np.diff(group_offsets))
            result[rows] = np.add.reduceat(position_scores, offsets[:-1], dtype=float)
        return result

    def nystrom_map(self) -> np.ndarray:
        """Return the map from similarities to features whose inner products approximate the kernel."""
        kernel_matrix = self.similarities(self.strings)
        norms = np.where(kernel_matrix.diagonal() > 0, kernel_matrix.diagonal(), 1)
        eigenvalues, eigenvectors = np.linalg.eigh(kernel_matrix / norms[:, None])
        keep_mask = eigenvalues > 1e-4
        return eigenvectors[:, keep_mask] / np.sqrt(eigenvalues[keep_mask])

    def _chunks(self, strings: pa.Array, chunk_bytes: int) -> Iterator[tuple]:
        """Yield (row slice, symbols, offsets) per chunk, padded so no match spans two strings."""
        n_padding = self.kernel.max_gaps + 1
        for rows in block_slices(strings, chunk_bytes):
            data, offsets = to_bytes_and_offsets(strings[rows])
            symbols = np.insert(
                self._symbols.take(data), np.repeat(offsets[1:], n_padding), 0
            )
            padded = np.pad(symbols, (0, max(self.kernel.reach, 8)))
            yield rows, padded, offsets + n_padding * np.arange(len(offsets))

    def _walk(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each start's final trie edge and weight, for every length and gap pattern."""
        kernel = self.kernel
        n_symbols = np.intp(self._children.shape[1])
        lookahead = [
            symbols[step:].take(starts).astype(np.intp) for step in range(kernel.reach)
        ]
        is_space = [step_symbols == self._symbols[_SPACE] for step_symbols in lookahead]
        stack = [(_ROOT * n_symbols, 1, [0])]
        while stack:
            node_offsets, length, gap_counts = stack.pop()
            for gaps in gap_counts:
                last_step = length - 1 + gaps
                edges = node_offsets + lookahead[last_step]
                if length in kernel.lengths:
                    yield edges, kernel.weights(
                        length, gaps, is_space[0] & is_space[last_step]
                    )
                if length < max(kernel.lengths):
                    child_offsets = self._children.take(edges, mode="clip") * n_symbols
                    stack.append(
                        (child_offsets, length + 1, range(gaps, kernel.max_gaps + 1))
                    )


def _sort_windows(
    symbols: np.ndarray, n_starts: int, window_size: int
) -> tuple[np.ndarray, ...]:
    """Return start positions sorted by window content, and the offsets of runs of equal windows."""
    base = int(symbols.max()) + 1
    index_bits = int(n_starts).bit_length()
    keys, n_keys = np.zeros(n_starts, np.int64), 1
    for step in range(window_size):
        if n_keys * base << index_bits >= 2**63:
            keys, distinct_keys = pd.factorize(keys)
            n_keys = len(distinct_keys)
        keys *= base
        keys += symbols[step : step + n_starts]
        n_keys *= base
    keys <<= index_bits
    keys |= np.arange(n_starts)
    keys.sort()
    order = keys & 2**index_bits - 1
    keys >>= index_bits
    return order, run_offsets(run_starts(keys))
