"""Sentence splitting into byte strings, normalized to undo common word obfuscations."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from reachwise.llm.arrays import (
    binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
    run_offsets,
    run_starts,
)
from reachwise.llm.words import ALPHANUMERIC, Words, window_hashes

# Longer sentences are split into windows. Any span up to the overlap size is intact in some window.
WINDOW_BYTES = 192
OVERLAP_BYTES = 48

_SPACE, _STOP, _LINE_BREAK = 1, 2, 4
_MARKS = np.zeros(256, np.uint8)
_MARKS[list(b" \t\r\v\f")] = _SPACE
_MARKS[list(b".!?")] = _STOP
_MARKS[ord("\n")] = _SPACE | _STOP | _LINE_BREAK


@dataclass(frozen=True)
class Sentences:
    strings: (
        pa.Array
    )  # each sentence's words in order, separated and surrounded by single spaces
    offsets: np.ndarray  # index of each text's first sentence

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Split texts into sentences at line breaks and at ``.``, ``!`` or ``?`` next to whitespace.

        Words are lowercased and stripped of punctuation, as in ``w.o-r*d``. Three or more
        consecutive single characters, as in ``w o r d``, are merged into one word. Within a
        sentence, a word repeated between the same two neighbours is deduplicated, so that
        repetitive text cannot accumulate many weak matches into a strong one.
        """
        tokens = Words.of(pc.utf8_lower(texts), ALPHANUMERIC, fold_case=False)
        lengths = tokens.ends - tokens.starts
        text_indices = offsets_to_row_indices(tokens.offsets)
        preceding_flags = np.roll(
            np.bitwise_or.reduceat(_MARKS.take(tokens.data), tokens.starts), 1
        )
        preceding_flags[run_starts(text_indices)] = _MARKS[ord("\n")]

        continues_word = (
            (lengths == 1)
            & np.roll(lengths == 1, 1)
            & (preceding_flags & _LINE_BREAK == 0)
        )
        continues_word &= np.roll(continues_word, 1) | np.roll(continues_word, -1)
        starts_word = (preceding_flags & _SPACE > 0) & ~continues_word
        word_bytes = tokens.data[
            np.frombuffer(tokens.data.tobytes().translate(ALPHANUMERIC), bool)
        ]
        words = binary_array(
            word_bytes, lengths_to_offsets(lengths)[run_offsets(starts_word)]
        )
        sentence_offsets = run_offsets(preceding_flags[starts_word] & _STOP > 0)
        text_offsets = np.searchsorted(
            text_indices[starts_word][sentence_offsets[:-1]], np.arange(len(texts) + 1)
        )

        keep_mask = ~_mark_repeated_words(words, sentence_offsets)
        word_bytes, word_offsets = to_bytes_and_offsets(words.filter(keep_mask))
        delimited_bytes = np.insert(word_bytes, word_offsets, ord(" "))
        sentence_offsets = lengths_to_offsets(keep_mask)[sentence_offsets]
        byte_offsets = word_offsets[sentence_offsets] + sentence_offsets
        starts, sizes, window_offsets = _split_into_windows(
            byte_offsets[:-1], np.diff(byte_offsets) + 1
        )
        strings = binary_array(
            delimited_bytes.take(ranges(starts, sizes)), lengths_to_offsets(sizes)
        )
        return cls(strings, window_offsets[text_offsets])


def _mark_repeated_words(words: pa.Array, sentence_offsets: np.ndarray) -> np.ndarray:
    """Flag words that already occurred between the same two neighbours in the same sentence."""
    codes = (
        offsets_to_row_indices(sentence_offsets) << 32
        | words.dictionary_encode().indices.to_numpy()
    )
    is_repeated = np.zeros(len(words), bool)
    is_repeated[1:-1] = pd.Series(window_hashes(codes.view(np.uint64), 3)).duplicated()
    return is_repeated


def _split_into_windows(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split spans into overlapping windows. Return their starts, sizes and per-span offsets."""
    stride = WINDOW_BYTES - OVERLAP_BYTES
    n_windows = np.maximum(-(-(sizes - OVERLAP_BYTES) // stride), 1)
    relative_starts = stride * ranges(0, n_windows)
    window_sizes = np.minimum(
        np.repeat(sizes, n_windows) - relative_starts, WINDOW_BYTES
    )
    return (
        np.repeat(starts, n_windows) + relative_starts,
        window_sizes,
        lengths_to_offsets(n_windows),
    )
