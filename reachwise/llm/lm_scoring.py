"""Train a hashed maximum-entropy language model on a full corpus and score texts with it.

Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended to each
text. Tokens are identified by 64-bit hashes. See ``maxent`` for details of the model.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachwise.llm.arrays import list_array, lengths_to_offsets, reduce_rows
from reachwise.llm.blocks import (
    BLOCK_BYTES,
    Columns,
    map_blocks,
    map_partitions,
    share,
    iter_text_blocks,
    with_computed_columns,
)
from reachwise.llm.documents import normalize_text
from reachwise.llm.frequent import most_frequent
from reachwise.llm.maxent import (
    SHORTLIST,
    WIDTH,
    ModelParameters,
    Tokens,
    hashed_leaves,
)
from reachwise.sources.scratch import keeps_only_result, materialize

# Maximum number of token counts to broadcast. The remaining counts are looked up with a join.
BROADCAST_TOKENS = 2**19

# Expected counts are quantized to this step, so sums are exact in any order and compress well.
_COUNT_STEP = 2.0**-8
# Precision of the Gaussian prior on each weight. It regularizes weights with few observations.
_PRIOR = 6.0
_PARTIAL_SCORE_SCHEMA = """n_tokens long, n_known long, log_counts double, score double,
              unlisted array<long>, if_known array<float>"""


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: DataFrame  # every training ``token`` with its ``count``
    n_tokens: int
    n_distinct: int
    parameters: ModelParameters


def train_language_model(
    docs: DataFrame,
    n_steps: int = 2,
    hash_bits: int = 13,
    levels: int = 3,
    learning_rate: float = 0.6,
    broadcast_tokens: int = BROADCAST_TOKENS,
    text_col: str = "text",
) -> LanguageModel:
    """Count all tokens, then fit the feature weights in one epoch over all texts.

    Texts are split by hash into ``n_steps`` batches, one per step. Spark sums the gradients across
    tasks, and each weight is updated by its gradient divided by the accumulated curvature (a
    diagonal online Newton step). The model is therefore independent of partitioning, up to
    rounding. Each feature has ``2 ** (hash_bits + 1)`` rows of weights, and the class tree has
    about ``32 ** levels * 16`` leaves.

    A null or empty text is a single end token, duplicate rows count once per occurrence, and empty
    input returns a model that treats every token as unknown.
    """
    if levels < 1:
        raise ValueError("The tree of classes has at least one level")
    texts = docs.select(normalize_text(text_col).alias("text"))
    vocabulary = materialize(_count_tokens(texts, levels), "vocabulary")
    leaf_totals = vocabulary.groupBy("leaf").agg(F.sum("count"), F.count("*")).toArrow()
    leaves, counts, distinct_counts = (
        column.to_numpy() for column in leaf_totals.columns
    )

    top_tokens = most_frequent(vocabulary, broadcast_tokens).toArrow()
    if len(top_tokens) < SHORTLIST:
        top_tokens = (
            vocabulary.orderBy(F.desc("count"), "token").limit(SHORTLIST).toArrow()
        )
    top_tokens = top_tokens.sort_by([("count", "descending"), ("token", "ascending")])
    columns = (top_tokens[name].to_numpy() for name in ("token", "count", "leaf"))
    leaf_mass = np.bincount(
        leaves, counts + distinct_counts, WIDTH ** (levels + 1)
    ).astype(float)
    parameters = ModelParameters(*columns, leaf_mass, hash_bits, levels)
    curvature = _PRIOR
    for step in range(n_steps):
        batch = texts.where(F.pmod(F.xxhash64("text"), F.lit(n_steps)) == step)
        observed, expected = _aggregate_feature_counts(batch, parameters)
        curvature += (observed + expected) / 2
        parameters.weights += learning_rate * (observed - expected) / curvature
    vocabulary = vocabulary.select("token", "count")
    return LanguageModel(
        vocabulary, int(counts.sum()), int(distinct_counts.sum()), parameters
    )


@keeps_only_result
def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id and full-text likelihood scores for each input row.

    ``score`` is the model's log10 probability and ``perplexity`` is the inverse probability per
    token. ``base_score`` is a baseline from a unigram model with add-one smoothing and one unknown
    token. ``n_tokens`` counts all tokens and ``n_known`` counts those seen in training.

    Texts are not shuffled; only tokens missing from the broadcast list are, to join their counts.
    A null or empty text is a single end token. Rows are scored separately even with duplicate or
    null ids, other columns are ignored, and empty input returns no rows.
    """
    parameters_bc = share(docs.sparkSession, model.parameters)
    texts = docs.select(
        F.col(id_col).alias("id"), normalize_text(text_col).alias("text")
    )
    partial_scores = with_computed_columns(
        texts,
        _PARTIAL_SCORE_SCHEMA,
        lambda t: _score_block(t, parameters_bc.value),
        F.col("text"),
    )
    with_row_ids = partial_scores.drop("text").withColumn(
        "row", F.monotonically_increasing_id()
    )
    partial_scores = materialize(with_row_ids, "partial-scores")

    log_count = F.log10(F.col("count") + 1)
    rare_token_scores = (
        partial_scores.select("row", F.inline(F.arrays_zip("unlisted", "if_known")))
        .join(model.vocabulary, F.col("unlisted") == F.col("token"))
        .groupBy("row")
        .agg(F.count("*"), F.sum(log_count), F.sum(log_count + F.col("if_known")))
        .toDF("row", "n_more", "more", "more_score")
    )
    n_tokens = F.col("n_tokens")
    rare_log_counts = F.col("more")
    score = F.col("score") + F.col("more_score")
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)
    return (
        partial_scores.join(rare_token_scores, "row", "left")
        .fillna(0, ["n_more", "more", "more_score"])
        .select(
            F.col("id").alias(id_col),
            n_tokens,
            (F.col("n_known") + F.col("n_more")).alias("n_known"),
            (F.col("log_counts") + rare_log_counts - n_tokens * log_total).alias(
                "base_score"
            ),
            score.alias("score"),
            F.pow(10.0, -score / n_tokens).alias("perplexity"),
        )
    )


def _count_tokens(texts: DataFrame, levels: int) -> DataFrame:
    def count_block_tokens(block: pa.RecordBatch) -> Iterator[Columns]:
        tokens = Tokens.of(block["text"])
        token_ids, unique_hashes = pd.factorize(tokens.hashes)
        leaves = np.zeros(len(unique_hashes), np.int64)
        leaves[token_ids] = hashed_leaves(tokens, levels)
        yield {"token": unique_hashes, "leaf": leaves, "n": np.bincount(token_ids)}

    partial_counts = map_blocks(
        texts, "token long, leaf long, n long", count_block_tokens, 2 * BLOCK_BYTES
    )
    return partial_counts.groupBy("token").agg(
        F.sum("n").alias("count"), F.min("leaf").alias("leaf")
    )


def _aggregate_feature_counts(
    texts: DataFrame, parameters: ModelParameters
) -> tuple[np.ndarray, np.ndarray]:
    """Sum ``feature_counts`` over all texts. Each task emits sums for the weight rows it used."""
    parameters_bc = share(texts.sparkSession, parameters)
    count_cols = [f"cell_{i}" for i in range(2 * WIDTH)]

    def count_partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        observed, expected = sums = np.zeros(
            (2, *parameters_bc.value.weights.shape), np.float32
        )
        for block in iter_text_blocks(batches):
            sums += parameters_bc.value.feature_counts(Tokens.of(block["text"]))
        for rows in np.array_split(np.flatnonzero(observed.any(axis=1)), 16):
            quantized = np.hstack(
                [observed[rows], np.rint(expected[rows] / _COUNT_STEP)]
            )
            yield {
                "row": rows,
                **dict(zip(count_cols, quantized.T.astype(np.int64, order="C"))),
            }

    schema = ", ".join(["row int", *(f"{name} long" for name in count_cols)])
    by_row = map_partitions(texts, schema, count_partition_features).groupBy("row")
    aggregated = by_row.agg(
        F.array(*map(F.sum, count_cols)).cast("array<float>").alias("sums")
    ).toArrow()
    parameters_bc.destroy()
    sums = np.zeros((len(parameters.weights), len(count_cols)), np.float32)
    values = aggregated["sums"].combine_chunks().flatten().to_numpy()
    sums[aggregated["row"].to_numpy()] = values.reshape(-1, len(count_cols))
    return sums[:, :WIDTH], sums[:, WIDTH:] * _COUNT_STEP


def _score_block(texts: pa.Array, parameters: ModelParameters) -> Columns:
    tokens = Tokens.of(texts)
    ranks = parameters.ranks(tokens)
    counts = np.append(parameters.counts, 0)[ranks]
    unlisted_offsets = lengths_to_offsets(ranks < 0)[tokens.offsets]
    log_probs, known_token_adjustments = parameters.log_probabilities(tokens, ranks)
    return {
        "n_tokens": np.diff(tokens.offsets),
        "n_known": np.diff(tokens.offsets - unlisted_offsets),
        "log_counts": reduce_rows(np.log10(counts + 1), tokens.offsets),
        "score": reduce_rows(log_probs, tokens.offsets) / math.log(10),
        "unlisted": list_array(unlisted_offsets, tokens.hashes[ranks < 0]),
        "if_known": list_array(
            unlisted_offsets,
            (known_token_adjustments / math.log(10)).astype(np.float32),
        ),
    }
