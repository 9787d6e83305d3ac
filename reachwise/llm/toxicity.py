"""Toxicity classification using a sentence-level SVM with a subsequence string kernel.

The kernel matches ordered byte subsequences, including across spaces. It is approximated using a
few hundred landmark spans from the labelled sentences (the Nystrom method), so the SVM is linear
in those features and is fitted by Newton's method on the squared hinge loss (Chapelle 2007).

A label may apply to a sentence or a longer text. All sentences in a non-toxic text are non-toxic.
In a toxic text, the 10% of sentences that the SVM scores highest are treated as toxic and the rest
are unlabelled (multiple-instance learning, Andrews et al. 2002). Each toxic sentence is also
augmented with noise bytes, so that obfuscated insults are detected despite their weaker match.

Logistic calibration maps a text's maximum margin and mean top-decile margin to its score.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachwise.llm.arrays import (
    binary_array,
    to_bytes_and_offsets,
    list_array,
    mix,
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
    reduce_rows,
)
from reachwise.llm.blocks import (
    BLOCK_BYTES,
    Columns,
    map_partitions,
    share,
    iter_text_blocks,
    with_computed_columns,
)
from reachwise.llm.documents import normalize_text
from reachwise.llm.landmark_choice import select_landmark_spans
from reachwise.llm.sampling import sample_by_label
from reachwise.llm.sentences import Sentences
from reachwise.llm.string_kernel import Landmarks, SubsequenceKernel
from reachwise.sources.scratch import materialize, scratch_scope

THRESHOLD = 0.7
MAX_TRAINING_BYTES = 8 * 2**20

_TRAINING_BYTES_PER_TASK = 2**20
_TRAINING_BLOCK_BYTES = BLOCK_BYTES // 8
_TOP_SENTENCE_DIVISOR = 10
# Possible gaps, in bytes, between injected noise bytes. Each augmented sentence uses one of them.
_NOISE_SPACINGS = np.array([3, 4, 5, 7])
_CURVE_PENALTY, _CURVE_STEPS = 0.1, 30


@dataclass(frozen=True)
class SentenceSVM:
    landmarks: Landmarks
    coefficients: np.ndarray
    bias: float

    def margins(self, sentences: pa.Array) -> np.ndarray:
        """Return each sentence's decision value: roughly <= -1 if non-toxic and >= 1 if toxic."""
        return self.landmarks.weighted_sums(sentences, self.coefficients) + self.bias

    def evidence(self, texts: pa.Array) -> Columns:
        """Return each text's max margin (``worst``), top-decile mean (``tenth``) and sentence counts."""
        sentences = Sentences.of(texts)
        margins = self.margins(sentences.strings).clip(-1, 1)
        offsets = sentences.offsets
        is_top_decile = _mark_top_decile(margins, offsets)
        n_top_decile = reduce_rows(is_top_decile * 1, offsets, empty=1)
        return {
            "worst": reduce_rows(margins, offsets, np.maximum, empty=-1),
            "tenth": reduce_rows(margins * is_top_decile, offsets, empty=-1)
            / n_top_decile,
            "n_sentences": np.diff(offsets),
            "n_toxic_sentences": reduce_rows((margins > 0) * 1, offsets),
        }


@dataclass(frozen=True)
class ToxicityModel:
    machine: SentenceSVM
    curve: np.ndarray


@scratch_scope()
def fit_toxicity(
    labelled: DataFrame,
    n_landmarks: int = 384,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    cost: float = 0.3,
    n_steps: int = 6,
    max_training_bytes: int = MAX_TRAINING_BYTES,
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit the model on sentences or longer texts labelled 1 (toxic) or 0 (non-toxic).

    ``max_training_bytes`` caps the training sample: whole texts are sampled by hash, with up to half
    of the budget per label. ``cost`` is the SVM's C parameter, which trades off loss against margin
    width. Each of the ``n_steps`` Newton steps runs one Spark job.

    Rows without a label or text are ignored, and duplicate rows count once. With no toxic examples,
    including on empty input, the model predicts every text as non-toxic.
    """
    label = (F.col(label_col).cast("int") > 0).alias("label")
    examples = labelled.select(label, normalize_text(text_col).alias("text"))
    n_tasks = max(max_training_bytes // _TRAINING_BYTES_PER_TASK, 1)
    sample = (
        sample_by_label(examples, max_training_bytes)
        .distinct()
        .repartition(n_tasks, "text")
    )
    sample = materialize(
        sample.sortWithinPartitions("text", "label"), "toxicity-examples"
    )

    landmarks = Landmarks(kernel, select_landmark_spans(sample, n_landmarks))
    # Project similarities to Nystrom features, passing the intercept term through unchanged.
    projection = np.pad(landmarks.nystrom_map(), (0, 1))
    projection[-1, -1] = 1
    svm = SentenceSVM(landmarks, np.zeros(len(landmarks)), 0.0)
    for _ in range(n_steps):
        moments = _sum_violator_moments(sample, svm)
        gram = projection.T @ moments[:, :-1] @ projection
        rhs = projection.T @ moments[:, -1]
        # Shrink the bias towards -1 so that unseen content defaults to non-toxic.
        rhs[-1] -= 1 / cost
        weights = projection @ np.linalg.solve(gram + np.eye(len(gram)) / cost, rhs)
        svm = SentenceSVM(landmarks, weights[:-1], float(weights[-1]))
    return ToxicityModel(svm, _fit_calibration_curve(sample, svm))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add a toxicity ``score`` in [0, 1] based on all sentences of each text, without a shuffle.

    The score estimates the probability of the toxic label, assuming balanced classes. ``predicted``
    is 1 when ``score >= threshold``, and ``n_toxic_sentences`` counts sentences with a positive
    margin. Null texts and texts with no words score 0. All rows are kept, and identical texts get
    identical scores. Existing columns with the output names are overwritten, and empty input
    returns no rows.
    """
    broadcast_model = share(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> Columns:
        margin_stats = broadcast_model.value.machine.evidence(texts)
        scores = _sigmoid(
            _calibration_features(margin_stats) @ broadcast_model.value.curve
        )
        scores[margin_stats["n_sentences"] == 0] = 0
        return {**margin_stats, "score": scores, "predicted": scores >= threshold}

    schema = "score double, predicted int, n_toxic_sentences long"
    return with_computed_columns(docs, schema, score_batch, normalize_text(text_col))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that ``score_toxicity`` predicts as toxic, preserving the input columns.

    Null and empty texts are kept, and long texts are not truncated. Duplicate rows are kept or
    dropped together. No columns are overwritten, and empty input returns no rows.
    """
    nested = docs.select(F.struct("*").alias("row"))
    scored = score_toxicity(nested, model, threshold, f"row.{text_col}")
    return scored.filter("predicted = 0").select("row.*")


def _mark_top_decile(margins: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the top 10% of each text's sentences by margin, including ties."""
    text_indices = offsets_to_row_indices(offsets)
    cutoff_indices = offsets[:-1] + (np.diff(offsets) - 1) // _TOP_SENTENCE_DIVISOR
    return (
        margins
        >= margins[np.lexsort((-margins, text_indices))][cutoff_indices[text_indices]]
    )


def _sum_violator_moments(sample: DataFrame, svm: SentenceSVM) -> np.ndarray:
    """Sum the outer products of ``x`` and ``[x, y]`` over labelled sentences that violate the margin.

    ``x`` holds a sentence's landmark similarities and a constant 1, and ``y`` is its label, -1 or 1.
    """
    broadcast_svm = share(sample.sparkSession, svm)
    n_features = len(svm.landmarks) + 1

    def accumulate_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.zeros((n_features, n_features + 1))
        for block in iter_text_blocks(batches, _TRAINING_BLOCK_BYTES):
            for examples in _iter_margin_violators(block, broadcast_svm.value):
                total += examples[:, :-1].T @ examples
        yield {"moments": list_array(np.array([0, total.size]), total.ravel())}

    # Collects one matrix per task; the sample size limit bounds the number of tasks.
    partial_sums = map_partitions(
        sample, "moments array<double>", accumulate_moments
    ).toArrow()["moments"]
    broadcast_svm.destroy()
    return (
        partial_sums.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, n_features, n_features + 1)
        .sum(axis=0)
    )


def _iter_margin_violators(
    block: pa.RecordBatch, svm: SentenceSVM
) -> Iterator[np.ndarray]:
    """Yield ``[x, y]`` rows for margin violators: labelled sentences, then augmented toxic ones."""
    sentences = Sentences.of(block["text"])
    margins = svm.margins(sentences.strings)
    in_toxic_text = block["label"].to_numpy(zero_copy_only=False)[
        offsets_to_row_indices(sentences.offsets)
    ]
    labels = np.where(in_toxic_text, _mark_top_decile(margins, sentences.offsets), -1)
    yield _build_training_examples(
        sentences.strings, labels * (labels * margins < 1), svm.landmarks
    )
    if svm.coefficients.any():
        augmented = inject_noise_bytes(sentences.strings.filter(labels > 0))
        yield _build_training_examples(
            augmented, svm.margins(augmented) < 1, svm.landmarks
        )


def inject_noise_bytes(sentences: pa.Array) -> pa.Array:
    """Insert 0xFF, which never occurs in UTF-8, at intervals derived from each sentence's hash."""
    data, offsets = to_bytes_and_offsets(sentences)
    hashes = (mix(reduce_rows(data.astype(np.int64), offsets)) >> 1).view(np.int64)
    spacings = _NOISE_SPACINGS[hashes % len(_NOISE_SPACINGS)]
    first_positions = 1 + hashes // len(_NOISE_SPACINGS) % spacings
    counts = np.maximum(-((first_positions - np.diff(offsets)) // spacings), 0)
    steps = np.repeat(spacings, counts) * ranges(0, counts)
    positions = np.repeat(offsets[:-1] + first_positions, counts) + steps
    return binary_array(
        np.insert(data, positions, 0xFF), offsets + lengths_to_offsets(counts)
    )


def _build_training_examples(
    sentences: pa.Array, labels: np.ndarray, landmarks: Landmarks
) -> np.ndarray:
    """Build ``[x, y]`` rows for the sentences with a non-zero label."""
    indices = np.flatnonzero(labels)
    similarities = landmarks.similarities(sentences.take(indices))
    return np.column_stack([similarities, np.ones(len(indices)), labels[indices]])


def _fit_calibration_curve(sample: DataFrame, svm: SentenceSVM) -> np.ndarray:
    """Fit a class-balanced logistic regression on the two margin features of each sampled text."""
    broadcast_svm = share(sample.sparkSession, svm)
    schema = "worst double, tenth double"
    scored = with_computed_columns(
        sample, schema, lambda texts: broadcast_svm.value.evidence(texts), F.col("text")
    )
    table = scored.drop("text").toArrow()
    features = _calibration_features(table)
    labels = table["label"].to_numpy().astype(int)
    n_per_label = np.bincount(labels, minlength=2)[labels]
    targets = (labels * n_per_label + 1) / (n_per_label + 2)
    weights = len(labels) / (2 * n_per_label)
    coefficients = np.zeros(features.shape[1])
    for _ in range(_CURVE_STEPS):
        probabilities = _sigmoid(features @ coefficients)
        gradient = (
            features.T @ (weights * (probabilities - targets))
            + _CURVE_PENALTY * coefficients
        )
        hessian = (
            features.T * weights * probabilities * (1 - probabilities)
        ) @ features
        coefficients -= np.linalg.solve(
            hessian + _CURVE_PENALTY * np.eye(len(coefficients)), gradient
        )
    return coefficients


def _calibration_features(margin_stats: Columns | pa.Table) -> np.ndarray:
    return np.column_stack(
        [
            margin_stats["worst"],
            margin_stats["tenth"],
            np.ones(len(margin_stats["worst"])),
        ]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
