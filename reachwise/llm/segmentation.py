"""SentencePiece N-best encoding of whole texts, and decoding.

A forward Viterbi pass scores every prefix. A* then searches the lattice backwards from the end of
the text. The prefix scores are an exact heuristic, so complete paths are popped from the priority
queue in score order (Nagata 1994; Kudo 2018).
"""

import heapq
from collections.abc import Iterator, Sequence
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachwise.llm.arrays import (
    binary_array,
    to_bytes_and_offsets,
    list_array,
    lengths_to_offsets,
    ranges,
    reduce_rows,
)
from reachwise.llm.blocks import Columns, share, temp_column_name, with_computed_columns
from reachwise.llm.documents import normalize_text
from reachwise.llm.lattice import ROOT, Lattice
from reachwise.llm.pieces import PieceModel, PreTokens

_EDIT_TYPE = "struct<position int, length int, token_ids array<int>>"
_OUTPUT_SCHEMA = (
    "token_ids array<int>, score double, "
    f"alternatives array<struct<score double, edits array<{_EDIT_TYPE}>>>, round_trip boolean"
)


def encode(
    docs: DataFrame, model: PieceModel, n_best: int = 4, text_col: str = "text"
) -> DataFrame:
    """Add the ``n_best`` most likely segmentations of each text, without a shuffle.

    ``token_ids`` is the best segmentation and ``score`` its natural log-probability.
    ``alternatives`` holds up to ``n_best - 1`` others, best first. Each is stored as ``edits`` to
    the best one, where an edit replaces ``length`` ids starting at the zero-based ``position``.
    ``explode_segmentations`` expands them. ``round_trip`` is true if the ids decode to the text.

    Null and empty texts get no ids and score 0. Long texts are not truncated. Ties go to the path
    with the shorter last piece, so identical texts get identical results. All rows are preserved,
    existing columns with the output names are overwritten, and empty input returns no rows.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    shared_model = share(docs.sparkSession, model)
    return with_computed_columns(
        docs,
        _OUTPUT_SCHEMA,
        lambda texts: _encode_block(texts, shared_model.value, n_best),
        normalize_text(text_col),
    )


def explode_segmentations(encoded_df: DataFrame) -> DataFrame:
    """Explode ``encode`` output to one row per segmentation, with 1-based ``rank``, ids and score."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit.position + edit["length"] + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, edit.position), edit.token_ids, suffix)

    best_path = F.struct("score", F.array().cast(f"array<{_EDIT_TYPE}>").alias("edits"))
    index_col = temp_column_name()
    path_col = temp_column_name()
    paths = F.posexplode(F.concat(F.array(best_path), "alternatives")).alias(
        index_col, path_col
    )
    output_columns = {
        "rank": F.col(index_col) + 1,
        "token_ids": F.aggregate(
            F.reverse(F.col(path_col).edits), "token_ids", apply_edit
        ),
        "score": F.col(path_col).score,
    }
    return (
        encoded_df.select("*", paths)
        .withColumns(output_columns)
        .drop(index_col, path_col, "alternatives")
    )


def decode(
    df: DataFrame,
    model: PieceModel,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add the decoded text for each list of token ids. This is the exact inverse of ``encode``.

    A null or empty list decodes to an empty string. Control ids are skipped, null and
    out-of-vocabulary ids become the unknown-piece marker, and invalid UTF-8 becomes U+FFFD.
    """
    shared_model = share(df.sparkSession, model)
    bytes_col = temp_column_name()
    ids = F.col(ids_col).try_cast("array<int>")
    decoded_df = with_computed_columns(
        df,
        f"{bytes_col} binary",
        lambda id_lists: {bytes_col: _decode(id_lists, shared_model.value)},
        ids,
    )
    return decoded_df.withColumn(output_col, normalize_text(bytes_col)).drop(bytes_col)


def search_backwards(
    lattice: Lattice, terminals: Sequence[int]
) -> Iterator[tuple[float, list[list[int]]]]:
    """Yield all paths through a pre-token sequence, best first, as (score, ids per pre-token).

    A hypothesis is a partial path from a node to the end. Its priority is its own score plus the
    Viterbi score of the prefix before that node. Ties are broken in LIFO order, so the search
    completes one of many tied paths instead of expanding them all.
    """
    prefix_scores = np.append(0.0, np.cumsum(lattice.best[terminals])).tolist()
    tiebreaker = count(0, -1)
    heap = [(-prefix_scores[-1], next(tiebreaker), 0.0, len(terminals), ROOT, None)]
    while heap:
        _, _, score, position, node, path = heapq.heappop(heap)
        if node == ROOT and position == 0:
            ids = [[] for _ in terminals]
            while path:
                pre_token_index, piece, path = path
                ids[pre_token_index].append(piece)
            yield score, ids
            continue
        if node == ROOT:
            position, node = position - 1, terminals[position - 1]
        for edge in reversed(
            range(lattice.edge_offsets[node], lattice.edge_offsets[node + 1])
        ):
            source = lattice.sources.item(edge)
            new_score = score + lattice.scores.item(edge)
            estimate = prefix_scores[position] + lattice.best.item(source) + new_score
            new_path = (position, lattice.pieces.item(edge), path)
            heapq.heappush(
                heap,
                (-estimate, next(tiebreaker), new_score, position, source, new_path),
            )


class _ViterbiPaths:
    """The Viterbi path of each distinct pre-token and its score margin over the second-best path."""

    def __init__(self, lattice: Lattice):
        losses = lattice.losses()
        losses[lattice.best_edges[1:]] = np.inf
        node_margins = reduce_rows(losses, lattice.edge_offsets, np.minimum, np.inf)

        nodes = lattice.trie.terminals
        self.lengths = lattice.path_lengths()[nodes]
        self.offsets = lengths_to_offsets(self.lengths)
        self.ids = np.zeros(self.offsets[-1], np.int32)
        self.margins = np.full(len(nodes), np.inf)
        path_indices = np.arange(len(nodes))
        positions = self.offsets[1:] - 1
        while len(nodes):
            edges = lattice.best_edges[nodes]
            self.ids[positions] = lattice.pieces[edges]
            self.margins[path_indices] = np.minimum(
                self.margins[path_indices], node_margins[nodes]
            )
            is_active = lattice.sources[edges] != ROOT
            nodes = lattice.sources[edges[is_active]]
            path_indices = path_indices[is_active]
            positions = positions[is_active] - 1


def _encode_block(texts: pa.Array, model: PieceModel, n_best: int) -> Columns:
    pre_tokens = PreTokens.of(texts, model)
    lattice = Lattice(pre_tokens.distinct, model)
    paths = _ViterbiPaths(lattice)
    sequence = pre_tokens.sequence
    terminals = lattice.trie.terminals[sequence]
    margins = paths.margins[sequence]
    token_offsets = lengths_to_offsets(paths.lengths[sequence])
    ids = paths.ids[ranges(paths.offsets[sequence], paths.lengths[sequence])]
    scores = reduce_rows(lattice.best[terminals], pre_tokens.offsets)

    def find_alternatives(start: int, end: int, best_score: float) -> list[tuple]:
        # Varying the n - 1 pre-tokens with the smallest margins already gives n paths. Varying any
        # other pre-token costs at least as much, so the search can skip the rest.
        candidates = start + np.sort(
            np.argsort(margins[start:end], kind="stable")[: n_best - 1]
        )
        positions = (token_offsets[candidates] - token_offsets[start]).tolist()
        (top_score, best_path), *alternatives = islice(
            search_backwards(lattice, terminals[candidates]), n_best
        )
        return [
            (best_score - top_score + score, _compute_edits(positions, best_path, path))
            for score, path in alternatives
        ]

    bounds = pre_tokens.offsets.tolist()
    id_lists = list_array(token_offsets[pre_tokens.offsets], ids)
    return {
        "token_ids": id_lists,
        "score": scores,
        "alternatives": list(
            map(find_alternatives, bounds, bounds[1:], scores.tolist())
        ),
        "round_trip": pc.equal(_decode(id_lists, model), texts.cast(pa.large_binary())),
    }


def _compute_edits(
    positions: list[int], best_path: list[list[int]], other_path: list[list[int]]
) -> list[tuple]:
    return [
        (position, len(old), new)
        for position, old, new in zip(positions, best_path, other_path)
        if old != new
    ]


def _decode(id_lists: pa.Array, model: PieceModel) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id)
    data, piece_offsets = to_bytes_and_offsets(model.surfaces.take(ids))
    offsets = piece_offsets[
        lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    ]
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    leading_spaces = text_starts[data[text_starts] == ord(" ")]
    return binary_array(
        np.delete(data, leading_spaces),
        offsets - np.searchsorted(leading_spaces, offsets),
    )
