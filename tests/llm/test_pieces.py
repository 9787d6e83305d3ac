"""Test segmentation and token counts against a brute-force enumeration of all segmentations."""

import math
import os
import random

import pytest
import sentencepiece

from reachwise.llm.pieces import DEFAULT_MODEL_FILE, PieceModel
from reachwise.llm.segmentation import decode, encode, explode_segmentations
from reachwise.llm.token_counts import count_tokens, aggregate_token_counts
from tests.helpers import collect_by_key, collect_column, frame, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

# Covers frequent score ties, a piece that spans a space, and a piece containing a character that
# has no vocabulary entry of its own.
TOY_VOCAB = {
    " ": -2,
    "a": -2,
    "b": -3,
    "ab": -4,
    "ba": -5,
    " a": -3,
    "aab": -7,
    "b a": -6.5,
    "aé": -4,
}
TOY_IDS = {text: 257 + i for i, text in enumerate(TOY_VOCAB)}
BYTE_SCORE = min(TOY_VOCAB.values()) - 10


@pytest.fixture(scope="module")
def toy_model():
    return PieceModel(
        {TOY_IDS[text]: (text, TOY_VOCAB[text]) for text in TOY_VOCAB}, range(1, 257), 0
    )


@pytest.fixture(scope="module")
def toy_texts():
    rng = random.Random(1)
    return ["".join(rng.choices("aaabb é", k=rng.randint(1, 13))) for _ in range(150)]


def enumerate_segmentations(text: str) -> dict[tuple, float]:
    if not text:
        return {(): 0.0}
    prefixes = [
        ((TOY_IDS[p],), TOY_VOCAB[p], len(p)) for p in TOY_VOCAB if text.startswith(p)
    ]
    if text[0] not in TOY_VOCAB:
        byte_ids = tuple(value + 1 for value in text[0].encode())
        prefixes.append((byte_ids, BYTE_SCORE * len(byte_ids), 1))
    return {
        ids + suffix_ids: score + suffix_score
        for ids, score, length in prefixes
        for suffix_ids, suffix_score in enumerate_segmentations(text[length:]).items()
    }


@pytest.mark.parametrize("n_best", [1, 3, 9])
def test_n_best_segmentations_match_brute_force(spark, toy_model, toy_texts, n_best):
    encoded = encode(documents(spark, toy_texts), toy_model, n_best)
    actual = collect_by_key(explode_segmentations(encoded), "doc_id", "rank")
    n_expected = 0
    for doc_id, text in enumerate(toy_texts):
        all_scores = enumerate_segmentations(" " + text)
        top_scores = sorted(all_scores.values(), reverse=True)[:n_best]
        rows = [actual[doc_id, rank + 1] for rank in range(len(top_scores))]
        assert (
            [row.score for row in rows]
            == top_scores
            == [all_scores[tuple(r.token_ids)] for r in rows]
        )
        assert len({tuple(row.token_ids) for row in rows}) == len(rows)
        n_expected += len(rows)
    assert len(actual) == n_expected


def test_counts_and_forward_scores_match_brute_force(spark, toy_model, toy_texts):
    docs = encode(documents(spark, toy_texts), toy_model, 1)
    for row in count_tokens(docs, toy_model).collect():
        scores = enumerate_segmentations(" " + row.text).values()
        assert (row.n_tokens, row.best_score) == (len(row.token_ids), max(scores))
        assert row.forward_score == pytest.approx(math.log(sum(map(math.exp, scores))))


def test_edge_case_and_long_texts_round_trip_through_both_decoders(spark, piece_model):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 400_000), "東京" * 20_000, "=" * 3000]
    docs = with_conflicting_columns(
        documents(spark, texts), "score", "Token_Ids", "n_tokens"
    )
    result = count_tokens(decode(encode(docs, piece_model), piece_model), piece_model)
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = collect_by_key(result, "doc_id")
    for doc_id, text in enumerate(texts):
        row = rows[doc_id]
        assert (
            row.decoded == (text or "") == processor.decode(row.token_ids)
            and row.round_trip
        )
        assert (row.n_tokens, row.best_score) == (len(row.token_ids), row.score)
        assert row.best_score <= row.forward_score <= 0 and row.row == "mine"
    assert (rows[0].token_ids, rows[0].alternatives, rows[0].forward_score) == (
        [],
        [],
        0,
    )


def test_token_counts_are_close_to_sentencepiece_bpe(spark, piece_model):
    text = "The quick brown foxes jumped over 12 lazy dogs, and nobody understood their motivation."
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    expected = len(sentencepiece.SentencePieceProcessor(model_file=path).encode(text))
    token_counts = count_tokens(
        frame(spark, "text string", [text, text, None]), piece_model
    )
    assert "Exchange" not in get_physical_plan(token_counts)
    assert tuple(aggregate_token_counts(token_counts).first()) == pytest.approx(
        (3, 2 * expected, expected), abs=2
    )


def test_decode_handles_null_special_and_invalid_ids(spark, piece_model):
    rows = [(None,), ([],), ([1, 2],), ([None],), ([-5, 99_999],), ([3 + 0xE2],)]
    decoded = decode(frame(spark, "token_ids array<int>", rows), piece_model)
    assert collect_column(decoded, "decoded") == ["", "", "", "⁇ ", "⁇  ⁇ ", "�"]


def test_empty_input_returns_no_rows(spark, piece_model):
    encoded = encode(documents(spark, []), piece_model)
    assert (
        count_tokens(
            decode(explode_segmentations(encoded), piece_model), piece_model
        ).collect()
        == []
    )
