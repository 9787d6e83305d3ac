"""Count tokens without materializing them, using dynamic programming over a trie of pre-tokens."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachwise.llm.arrays import reduce_rows
from reachwise.llm.blocks import Columns, share, with_computed_columns
from reachwise.llm.documents import normalize_text
from reachwise.llm.lattice import Lattice
from reachwise.llm.pieces import PieceModel, PreTokens

_OUTPUT_SCHEMA = (
    "n_pre_tokens long, n_tokens long, best_score double, forward_score double"
)


def count_tokens(
    docs: DataFrame, model: PieceModel, text_col: str = "text"
) -> DataFrame:
    """Add each text's token count and scores under a unigram model, without a shuffle.

    The distinct pre-tokens in each block of texts are stored in a trie. Forward scores are computed
    once per node and reused by all pre-tokens with that prefix. Each terminal node holds the token
    count and scores of its pre-token, which are then summed per text.

    ``n_tokens`` and ``best_score`` are the length and natural log-probability of the most likely
    segmentation, as returned by ``segmentation.encode``. Ties go to the shorter last piece.
    ``forward_score`` is the log of the total probability of all segmentations.
    Null and empty texts get zeros, and long texts are not truncated. All rows are kept, including
    duplicates. Existing columns with the output names are overwritten, and empty input returns no
    rows.
    """
    broadcast_model = share(docs.sparkSession, model)
    return with_computed_columns(
        docs,
        _OUTPUT_SCHEMA,
        lambda texts: _count_block_tokens(texts, broadcast_model.value),
        normalize_text(text_col),
    )


def aggregate_token_counts(
    token_counts: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``count_tokens`` output into document and token counts for data mixture planning."""
    return token_counts.groupBy(*keys).agg(
        F.count("*").alias("n_documents"),
        F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("n_tokens"),
        F.max("n_tokens").alias("longest"),
    )


def _count_block_tokens(texts: pa.Array, model: PieceModel) -> Columns:
    pre_tokens = PreTokens.of(texts, model)
    lattice = Lattice(pre_tokens.distinct, model)

    def sum_per_text(node_values: np.ndarray) -> np.ndarray:
        terminal_values = node_values[lattice.trie.terminals]
        return reduce_rows(terminal_values[pre_tokens.sequence], pre_tokens.offsets)

    return {
        "n_pre_tokens": np.diff(pre_tokens.offsets),
        "n_tokens": sum_per_text(lattice.path_lengths()),
        "best_score": sum_per_text(lattice.best),
        "forward_score": sum_per_text(lattice.forward(np.logaddexp, lattice.scores)),
    }
