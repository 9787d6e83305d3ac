"""Vectorized word tokenization and hashing of text blocks, with no Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reachwise.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    to_bytes_and_offsets,
    list_array,
    mix,
    lengths_to_offsets,
    ranges,
    reduce_rows,
)

# Lookup tables marking which bytes are part of a word. Non-ASCII bytes always are.
NOT_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
ALPHANUMERIC = bytes(value > 0x7F or bytes([value]).isalnum() for value in range(256))

_LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A tokenized block of texts, with words indexed consecutively across the block."""

    data: np.ndarray
    text_offsets: np.ndarray  # byte offset of each text
    starts: np.ndarray  # byte offset of each word
    ends: np.ndarray
    offsets: np.ndarray  # index of each text's first word

    @classmethod
    def of(
        cls, texts: pa.Array, word_bytes: bytes = NOT_SPACE, fold_case: bool = True
    ) -> "Words":
        """Tokenize texts into maximal runs of ``word_bytes``. Case folding is ASCII-only."""
        data, text_offsets = to_bytes_and_offsets(texts)
        content = data.tobytes().lower() if fold_case else data.tobytes()
        is_word_byte = np.frombuffer(content.translate(word_bytes), bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        offsets = np.searchsorted(starts, text_offsets)
        return cls(
            np.frombuffer(content, np.uint8), text_offsets, starts, ends, offsets
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_at(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def strings(self) -> pa.Array:
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return binary_array(self.data, boundaries).take(2 * np.arange(len(self.starts)))

    def ids(self) -> np.ndarray:
        """Return dictionary-encoded word ids, valid only within this block."""
        return self.strings().dictionary_encode().indices.to_numpy()

    def outside(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a mask of the words outside all given spans. Spans may overlap."""
        n_starts, n_ends = (
            np.bincount(idx, minlength=len(self.starts) + 1) for idx in (starts, ends)
        )
        return np.cumsum(n_starts - n_ends)[:-1] == 0

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Join each text's words selected by ``mask`` with single spaces."""
        words_by_text = list_array(
            lengths_to_offsets(mask)[self.offsets], self.strings().filter(mask)
        )
        return pc.binary_join(words_by_text, pa.scalar(b" ", pa.large_binary()))

    def excerpts(self, first: np.ndarray, last: np.ndarray) -> list[bytes]:
        """Return the text from each ``first`` word to the matching ``last`` word, inclusive."""
        bounds = zip(self.starts[first].tolist(), self.ends[last].tolist())
        return [self.data[start:end].tobytes() for start, end in bounds]

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            value = uint64_view[starts] & _LOW_BYTES[np.minimum(remaining, 8)]
            return mix(mix(value) + remaining.view(np.uint64))

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_word_idx = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra_chunks)
        chunk_offsets = 8 * ranges(1, n_extra_chunks)
        chunk_hashes = hash_chunks(
            self.starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
        )
        hashes[long_word_idx] += reduce_rows(
            chunk_hashes, lengths_to_offsets(n_extra_chunks)
        )
        return hashes

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each ``width``-word window that fits within one text."""
        return ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))


def sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each window of ``width`` values by combining two smaller, possibly overlapping ones."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each window of ``width`` words, including windows that cross text boundaries."""
    return sliding_reduce(
        hashes, width, lambda left, right: mix(left * GOLDEN_GAMMA + right)
    )
