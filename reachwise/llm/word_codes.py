"""Lossless word compression with an end-tagged dense code (Brisaboa et al. 2003).

Every code ends in a *stop* byte, which never occurs in a valid UTF-8 word. Vocabulary words take
one to three bytes depending on their rank; out-of-vocabulary words are stored as literals followed
by a space. For any given vocabulary, two word sequences encode identically only if they are equal.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reachwise.llm.arrays import binary_array, to_bytes_and_offsets, lengths_to_offsets
from reachwise.llm.words import Words

_SPACE = 0x20
# ASCII whitespace other than space, plus the bytes that never occur in UTF-8.
_STOPS = np.array([*range(0x09, 0x0E), 0xC0, 0xC1, *range(0xF5, 0x100)], np.uint8)
_IS_STOP = np.isin(np.arange(256), [_SPACE, *_STOPS])
_DIGITS = np.flatnonzero(~_IS_STOP).astype(np.uint8)


@dataclass(frozen=True)
class WordCode:
    """Codebook of vocabulary words, most frequent first, and their short codes."""

    vocabulary: pa.Array
    codes: pa.Array

    @classmethod
    def of(cls, vocabulary: pa.Array) -> "WordCode":
        quotient, stop_idx = np.divmod(np.arange(len(vocabulary)), len(_STOPS))
        code_bytes = [_STOPS[stop_idx]]
        mask = [np.ones(len(vocabulary), bool)]
        while quotient.any():
            mask.insert(0, quotient > 0)
            quotient, digit_idx = np.divmod(np.maximum(quotient - 1, 0), len(_DIGITS))
            code_bytes.insert(0, _DIGITS[digit_idx])
        mask = np.column_stack(mask)
        codes = binary_array(
            np.column_stack(code_bytes)[mask], lengths_to_offsets(mask.sum(axis=1))
        )
        return cls(vocabulary.cast(pa.large_binary()), codes)

    def pack(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Encode all words and return the concatenated codes and their offsets."""
        dict_array = words.strings().dictionary_encode()
        space, empty = (pa.scalar(value, pa.large_binary()) for value in (b" ", b""))
        literals = pc.binary_join_element_wise(dict_array.dictionary, space, empty)
        codes = self.codes.take(pc.index_in(dict_array.dictionary, self.vocabulary))
        return to_bytes_and_offsets(
            pc.coalesce(codes, literals).take(dict_array.indices)
        )


def parse_packed_words(packed: pa.Array) -> Words:
    """Split packed strings into codes, which can be compared like words without a vocabulary."""
    data, text_offsets = to_bytes_and_offsets(packed)
    ends = np.flatnonzero(_IS_STOP[data]) + 1
    starts = np.append(0, ends)[:-1]
    return Words(
        data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
    )
