"""Unigram model and pre-tokenization derived from a SentencePiece vocabulary."""

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from reachwise.llm.arrays import (
    binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    run_offsets,
)

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "\u2581"
UNKNOWN_TEXT = " \u2047 "

# Each byte of an out-of-vocabulary character scores this much lower than the rarest piece.
_FALLBACK_PENALTY = 10.0
# Scores are quantized to this step so that sums are exact and equally likely paths tie exactly.
_SCORE_STEP = 2.0**-20


class PieceModel:
    """Piece vocabulary with log-probabilities and byte fallback for out-of-vocabulary characters.

    ``pieces`` maps each id to its text (with literal spaces) and score. ``byte_ids`` holds the ids
    of the 256 byte pieces. Unlisted ids, such as control symbols, decode to the empty string.
    """

    def __init__(
        self,
        pieces: Mapping[int, tuple[str, float]],
        byte_ids: Sequence[int],
        unknown_id: int,
    ):
        vocab_size = max(*pieces, *byte_ids, unknown_id) + 1
        self.byte_ids = np.array(byte_ids, np.int32)
        self.unknown_id = unknown_id
        self.is_character = np.zeros(vocab_size, bool)
        scores = np.full(
            vocab_size, min(score for _, score in pieces.values()) - _FALLBACK_PENALTY
        )
        surfaces = [b""] * vocab_size
        surfaces[unknown_id] = UNKNOWN_TEXT.encode()
        for byte, piece_id in enumerate(byte_ids):
            surfaces[piece_id] = bytes([byte])
        for piece_id, (text, score) in pieces.items():
            surfaces[piece_id], scores[piece_id] = text.encode(), score
            self.is_character[piece_id] = len(text) == 1
        self.scores = np.round(scores / _SCORE_STEP) * _SCORE_STEP
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self._index({surfaces[piece_id]: piece_id for piece_id in pieces})

    def _index(self, surface_to_id: Mapping[bytes, int]) -> None:
        """Build a trie of reversed pieces and record which byte pairs occur within a piece."""
        self.may_join = np.zeros((256, 256), bool)
        self.may_join[:, 0x80:0xC0] = True
        transitions, state_to_piece = {}, {}
        for surface, piece_id in surface_to_id.items():
            state = 0
            for byte in reversed(surface):
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            state_to_piece[state] = piece_id
            for pair in zip(surface, surface[1:]):
                self.may_join[pair] = True
        self._steps = pd.Index(np.fromiter(transitions, np.int64))
        self.piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self.piece_at[list(state_to_piece)] = list(state_to_piece.values())

    def step_back(self, states: np.ndarray, byte_values: np.ndarray) -> np.ndarray:
        """Advance each reversed-trie state by one byte. State 0 is both the root and no match."""
        return self._steps.get_indexer(states << 8 | byte_values) + 1

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model file that has byte fallback, by default from ``$TOKENIZER_DIR``.

        Unigram model scores are log-probabilities and are used unchanged. A BPE model stores merge
        ranks instead, which cannot be summed along a path. Its pieces are ordered by descending
        frequency, so they are assigned probabilities by Zipf's law, inversely proportional to id.
        """
        if not path and "TOKENIZER_DIR" not in os.environ:
            raise FileNotFoundError(
                "Name a tokenizer model, or set TOKENIZER_DIR to its folder"
            )
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        byte_ids = [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        if not all(map(processor.is_byte, byte_ids)):
            raise ValueError(
                f"{path} has no byte fallback, so it cannot encode every text"
            )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        ids = [
            i
            for i in range(len(processor))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([processor.get_score(i) for i in ids])
        if np.all(scores == np.round(scores)):
            zipf_weights = 1 / (np.array(ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        texts = [processor.id_to_piece(i).replace(SPACE_MARK, " ") for i in ids]
        return cls(dict(zip(ids, zip(texts, scores))), byte_ids, processor.unk_id())


@dataclass(frozen=True)
class PreTokens:
    """Texts split at boundaries that no piece can span, so each part is segmented independently.

    As in SentencePiece, non-empty texts are prefixed with a space. No normalization is applied.
    """

    distinct: pa.Array
    sequence: np.ndarray  # index into ``distinct`` for each occurrence
    offsets: np.ndarray  # start offset of each text in ``sequence``

    @classmethod
    def of(cls, texts: pa.Array, model: PieceModel) -> "PreTokens":
        data, text_offsets = to_bytes_and_offsets(texts)
        lengths = np.diff(text_offsets)
        data = np.insert(data, text_offsets[:-1][lengths > 0], ord(" "))
        text_offsets = lengths_to_offsets(lengths + (lengths > 0))
        is_start = np.ones(len(data), bool)
        is_start[1:] = ~model.may_join.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_start[text_offsets[:-1][lengths > 0]] = True
        boundaries = run_offsets(is_start)
        encoded = binary_array(data, boundaries).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, text_offsets),
        )
