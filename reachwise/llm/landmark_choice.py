"""Select spans from labelled sentences to use as landmarks for the string kernel."""

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachwise.llm.blocks import Columns, map_blocks
from reachwise.llm.sentences import Sentences
from reachwise.sources.scratch import materialize

# Longer words are split into overlapping parts of this size.
_PART_BYTES = 32
_STEM_BYTES = 6
# Pseudocount added to both labels' document counts to shrink the log ratios of rare terms.
_LOG_RATIO_PRIOR = 8
_LANDMARKS_PER_PHRASE = 16


def select_landmark_spans(sample: DataFrame, n_landmarks: int) -> pa.Array:
    """Select up to ``n_landmarks`` words and two-word phrases associated with the positive label.

    Words are scored by the texts that contain the word or one of its stems. A third of the words
    also occur in harmless texts, so the classifier can distinguish insults from look-alikes.
    Phrases are scored by how far their log ratio exceeds that of either word. Selecting a phrase
    also selects both of its words.
    """
    terms = _compute_term_log_ratios(sample)
    words = terms.filter("kind = 'word'")
    phrases = _select_top_phrases(terms, words, n_landmarks // _LANDMARKS_PER_PHRASE)
    landmarks = {span for pair in phrases for span in (*pair, b" ".join(pair))}

    n_words = n_landmarks - len(landmarks)
    ranked = materialize(_score_words(terms, words), "rated-words").orderBy(
        F.desc("rating"), "term"
    )
    ambiguous_words = ranked.filter("harmless > 0").limit(n_words // 3)
    toxic_only_words = ranked.filter("harmless = 0").limit(n_words - n_words // 3)
    landmarks |= {
        bytes(row.term) for row in toxic_only_words.union(ambiguous_words).collect()
    }
    return pa.array([b" %b " % span for span in sorted(landmarks)], pa.large_binary())


def _compute_term_log_ratios(sample: DataFrame) -> DataFrame:
    """Count ``toxic`` and ``harmless`` texts per word, stem and phrase, and add their log ratio."""

    def count_terms(block: pa.RecordBatch) -> Iterator[Columns]:
        sentences = Sentences.of(block["text"])
        counts_by_label = (Counter(), Counter())
        strings = sentences.strings.to_pylist()
        for label, (start, end) in zip(
            block["label"].to_pylist(), pairwise(sentences.offsets)
        ):
            counts_by_label[label].update(_terms(strings[start:end]))
        for label, counts in zip((False, True), counts_by_label):
            if counts:
                columns = dict(zip(("kind", "term", "next"), zip(*counts)))
                yield {
                    **columns,
                    "label": [label] * len(counts),
                    "n": list(counts.values()),
                }

    label, n = F.col("label"), F.col("n")
    schema = "kind string, term binary, next binary, label boolean, n long"
    terms = (
        map_blocks(sample, schema, count_terms)
        .groupBy("kind", "term", "next")
        .agg(
            F.sum(F.when(label, n).otherwise(0)).alias("toxic"),
            F.sum(F.when(~label, n).otherwise(0)).alias("harmless"),
        )
    )
    terms = materialize(terms, "labelled-terms")
    n_toxic, n_harmless = (
        total or 1 for total in terms.groupBy().sum("toxic", "harmless").first()
    )
    smoothed_toxic = (
        F.col("toxic") * ((n_toxic + n_harmless) / n_toxic) + _LOG_RATIO_PRIOR
    )
    smoothed_harmless = (
        F.col("harmless") * ((n_toxic + n_harmless) / n_harmless) + _LOG_RATIO_PRIOR
    )
    return terms.withColumn("leaning", F.log(smoothed_toxic / smoothed_harmless))


def _terms(sentences: list[bytes]) -> set[tuple[str, bytes, bytes]]:
    tokenized = [sentence.split() for sentence in sentences]
    words = {
        part
        for word in set().union(*tokenized)
        for part in _split_word(word, _PART_BYTES, 2)
    }
    return (
        {("word", word, b"") for word in words}
        | {
            ("stem", stem, b"")
            for word in words
            for stem in _split_word(word, _STEM_BYTES, _STEM_BYTES)
        }
        | {
            ("phrase", a[-_PART_BYTES:], b[:_PART_BYTES])
            for tokens in tokenized
            for a, b in pairwise(tokens)
        }
    )


def _split_word(word: bytes, size: int, overlap_factor: int) -> list[bytes]:
    """Split a word into windows of up to ``size`` bytes with stride ``size // overlap_factor``."""
    stride = size // overlap_factor
    return [
        word[start : start + size]
        for start in range(0, max(len(word) - size + stride, 1), stride)
    ]


def _select_top_phrases(
    terms: DataFrame, words: DataFrame, limit: int
) -> list[tuple[bytes, bytes]]:
    ranked = (
        terms.filter("kind = 'phrase' AND toxic > 1")
        .join(words.selectExpr("term", "leaning AS of_first"), "term")
        .join(words.selectExpr("term AS next", "leaning AS of_next"), "next")
        .withColumn("gain", F.expr("leaning - greatest(of_first, of_next, 0)"))
        .filter("gain > 0")
        .orderBy(F.desc("gain"), "term", "next")
    )
    return [(bytes(row.term), bytes(row.next)) for row in ranked.limit(limit).collect()]


def _score_words(terms: DataFrame, words: DataFrame) -> DataFrame:
    positions = F.sequence(
        F.lit(1), F.greatest(F.length("term") - _STEM_BYTES + 1, F.lit(1))
    )
    word_stems = F.transform(
        positions, lambda pos: F.col("term").substr(pos, F.lit(_STEM_BYTES))
    )
    stems = terms.filter("kind = 'stem'").selectExpr(
        "term AS stem", "leaning AS stem_leaning"
    )
    return (
        words.withColumn("stem", F.explode(word_stems))
        .join(stems, "stem")
        .groupBy("term", "harmless")
        .agg(F.max(F.col("leaning") + F.col("stem_leaning")).alias("rating"))
    )
