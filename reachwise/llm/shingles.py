"""Word shingle sets for a block of texts, stored as 64-bit hashes."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from reachwise.llm.arrays import mix, lengths_to_offsets, ranges, reduce_rows
from reachwise.llm.words import Words, window_hashes


@dataclass(frozen=True)
class ShingleSets:
    shingles: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build each text's shingle set, splitting on ASCII whitespace and lowercasing A to Z.

        A text with fewer than ``width`` words has one shingle, and a text with no words has none.
        """
        words = Words.of(texts)
        hashes = words.hashes()
        counts = words.counts
        text_starts = words.offsets[:-1]
        n_full_shingles = np.maximum(counts - width + 1, 0)
        short_rows = np.flatnonzero((counts > 0) & (counts < width))
        offsets = lengths_to_offsets(np.maximum(n_full_shingles, counts > 0))

        shingles = np.zeros(offsets[-1], np.uint64)
        full_shingles = window_hashes(hashes, width)[words.window_starts(width)]
        shingles[ranges(offsets[:-1], n_full_shingles)] = full_shingles
        positional_hashes = mix(
            hashes[ranges(text_starts[short_rows], counts[short_rows])]
            ^ mix(ranges(0, counts[short_rows]))
        )
        shingles[offsets[short_rows]] = reduce_rows(
            positional_hashes, lengths_to_offsets(counts[short_rows])
        )

        text_salts = np.repeat(mix(np.arange(len(texts))), np.diff(offsets))
        is_first = ~pd.Series(shingles + text_salts).duplicated().to_numpy()
        return cls(shingles[is_first], lengths_to_offsets(is_first)[offsets])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self, seed: int = 0) -> np.ndarray:
        """Return an order-independent hash of each shingle set."""
        return reduce_rows(mix(self.shingles + np.uint64(seed)), self.offsets)

    def take(self, indices: np.ndarray) -> "ShingleSets":
        sizes = self.sizes[indices]
        return ShingleSets(
            self.shingles[ranges(self.offsets[indices], sizes)],
            lengths_to_offsets(sizes),
        )
