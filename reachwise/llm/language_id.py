"""Language identification using prediction by partial matching (PPM).

Each language has a tree of the byte contexts in its training texts. A text is assigned the language
whose tree would compress it into the fewest bits (Cleary and Witten 1984; Teahan and Harper 2003).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachwise.llm.arrays import to_bytes_and_offsets, ranges, reduce_rows
from reachwise.llm.blocks import Columns, map_blocks, share, with_computed_columns
from reachwise.llm.documents import normalize_text
from reachwise.llm.sampling import sample_by_label

UNDETERMINED = "und"
MAX_TRAINING_BYTES = 16 * 2**20

# Pads the context at the start of a text. This byte never occurs in UTF-8.
_START_PADDING_BYTE = 0xFF
_OUTPUT_SCHEMA = (
    "lang_pred string, score double, code_bits double, bits_per_byte double"
)


class ContextTree:
    """Static next-byte counts for one language, for every context of up to ``order`` bytes.

    A byte is encoded in the longest context in which it was observed. Each longer context costs an
    escape, whose count is the number of distinct bytes seen in that context (method C), and those
    bytes are excluded from shorter contexts. After the empty context, the model backs off to a
    uniform distribution over the remaining bytes, so the 256 byte probabilities always sum to one.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self.levels: list[_Level] = []
        for depth in range(order + 1):
            self.levels.append(
                _Level(ngrams, counts, depth, self.levels[-1] if depth else None)
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        probabilities = np.ones(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded_count = np.zeros(len(ngrams))
        excluded_bytes = np.zeros(len(ngrams))
        for level in reversed(self.levels):
            context_ids = level.contexts.get_indexer(
                (ngrams[pending] & level.mask) >> 8
            )
            matched = pending[context_ids >= 0]
            context_ids = context_ids[context_ids >= 0]
            ngram_ids = level.grams.get_indexer(ngrams[matched] & level.mask)
            escape_counts = level.n_bytes[context_ids]
            symbol_counts = np.where(
                ngram_ids >= 0, level.counts[ngram_ids], escape_counts
            )
            total = level.totals[context_ids] - excluded_count[matched] + escape_counts
            probabilities[matched] *= symbol_counts / total
            excluded_count[matched], excluded_bytes[matched] = (
                level.in_parent[context_ids],
                escape_counts,
            )
            is_encoded = np.zeros(len(ngrams), bool)
            is_encoded[matched[ngram_ids >= 0]] = True
            pending = pending[~is_encoded[pending]]
        probabilities[pending] /= 256 - excluded_bytes[pending]
        return -np.log2(probabilities)


class _Level:
    """All contexts of one length. A context's parent is that context without its first byte."""

    def __init__(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        depth: int,
        parent: "_Level | None",
    ):
        self.mask = 256 ** (depth + 1) - 1
        unique_ngrams, ngram_ids = np.unique(ngrams & self.mask, return_inverse=True)
        contexts, context_ids = np.unique(unique_ngrams >> 8, return_inverse=True)
        self.grams = pd.Index(unique_ngrams)
        self.contexts = pd.Index(contexts)
        self.counts = np.bincount(ngram_ids, counts)
        self.totals = np.bincount(context_ids, self.counts)
        self.n_bytes = np.bincount(context_ids)
        # Count excluded after an escape: the parent's total for the bytes seen in this context.
        self.in_parent = np.zeros(len(contexts))
        if parent:
            parent_ngram_ids = parent.grams.get_indexer(unique_ngrams & parent.mask)
            self.in_parent = np.bincount(context_ids, parent.counts[parent_ngram_ids])


@dataclass(frozen=True)
class LanguageModels:
    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the exact code length in bits for each language (rows) and text (columns)."""
        ngrams, offsets = _encode_byte_ngrams(texts, self.order)
        ngram_ids, unique_ngrams = pd.factorize(ngrams)
        ngram_bits = (tree.code_lengths(unique_ngrams) for tree in self.trees.values())
        bits = [reduce_rows(lengths[ngram_ids], offsets) for lengths in ngram_bits]
        return np.array(bits).reshape(len(self.trees), len(texts))


def fit_language_models(
    docs: DataFrame,
    order: int = 4,
    max_training_bytes: int = MAX_TRAINING_BYTES,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModels:
    """Fit one context tree per language by counting byte n-grams in labelled documents.

    ``max_training_bytes`` limits the training sample and therefore the trees, which have at most
    one leaf per byte. Whole documents are sampled by text hash, with the same budget for each
    language. Rows without a label or text are ignored, duplicate rows count once per occurrence,
    and empty input returns a model with no languages.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be from 0 to 6")

    def count_ngrams(block: pa.RecordBatch) -> Iterator[Columns]:
        for label in block["label"].unique():
            ngrams, _ = _encode_byte_ngrams(
                block["text"].filter(pc.equal(block["label"], label)), order
            )
            unique_ngrams, counts = np.unique(ngrams, return_counts=True)
            yield {
                "label": pa.repeat(label, len(unique_ngrams)),
                "gram": unique_ngrams,
                "n": counts,
            }

    label = F.col(label_col).cast("string").alias("label")
    examples = docs.select(label, normalize_text(text_col).alias("text"))
    sample = sample_by_label(examples, max_training_bytes)
    partial_counts = map_blocks(sample, "label string, gram long, n long", count_ngrams)
    counts = (
        partial_counts.groupBy("label", "gram").agg(F.sum("n").alias("n")).toArrow()
    )

    def build_tree(language: str) -> ContextTree:
        language_counts = counts.filter(pc.equal(counts["label"], language))
        return ContextTree(
            language_counts["gram"].to_numpy(), language_counts["n"].to_numpy(), order
        )

    languages = sorted(counts["label"].unique().to_pylist())
    return LanguageModels(
        order, {language: build_tree(language) for language in languages}
    )


def identify_languages(
    docs: DataFrame, models: LanguageModels, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the language that gives the full text the shortest code length.

    ``score`` is that language's posterior probability under a uniform prior, and ``code_bits`` and
    ``bits_per_byte`` report the code length. Ties go to the language that sorts first. Texts that
    are null or contain no letters get ``und``, score 0 and null lengths, as do all texts if the
    model has no languages. All rows are kept, including duplicates, and no shuffle is needed.
    Existing columns with the output names are overwritten, and empty input returns no rows.
    """
    models_bc = share(docs.sparkSession, models)
    return with_computed_columns(
        docs,
        _OUTPUT_SCHEMA,
        lambda t: _predict_languages(t, models_bc.value),
        normalize_text(text_col),
    )


def _predict_languages(texts: pa.Array, models: LanguageModels) -> Columns:
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    is_unknown = ~has_letter | (not models.trees)
    bits = models.code_lengths(texts) if models.trees else np.zeros((1, len(texts)))
    min_bits = bits.min(axis=0)
    labels = pa.array([*models.trees, UNDETERMINED])
    n_bytes = np.maximum(pc.binary_length(texts).to_numpy(), 1)
    return {
        "lang_pred": labels.take(
            np.where(is_unknown, len(models.trees), bits.argmin(axis=0))
        ),
        "score": np.where(is_unknown, 0.0, 1 / np.exp2(min_bits - bits).sum(axis=0)),
        "code_bits": pa.array(min_bits, mask=is_unknown),
        "bits_per_byte": pa.array(min_bits / n_bytes, mask=is_unknown),
    }


def _encode_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte and the preceding ``order`` bytes into an int64. Also return text offsets."""
    data, offsets = to_bytes_and_offsets(texts)
    packed = np.zeros((len(data), 8), np.uint8)
    for lag in range(order + 1):
        packed[:, lag] = np.roll(data, lag)
        pad_positions = ranges(offsets[:-1], np.minimum(np.diff(offsets), lag))
        packed[pad_positions, lag] = _START_PADDING_BYTE
    return packed.view("<i8").ravel(), offsets
