"""Exact Jaccard similarities within neighbourhoods of candidate sets, in tiles of bounded size."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachwise.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    run_starts,
)
from reachwise.llm.blocks import Columns, map_partitions, iter_text_blocks
from reachwise.llm.shingles import ShingleSets
from reachwise.operators.lookup import Lookup
from reachwise.session import get_task_count

# Each neighbourhood is hash-partitioned into strips of about this size. A tile compares two strips.
STRIP_SETS = 768
STRIP_SHINGLES = 500_000

_MATRIX_CELLS = 2**22


def count_strips(n_sets: Column, n_shingles: Column) -> Column:
    """Return the number of strips needed for ``n_sets`` sets with ``n_shingles`` shingles in total."""
    load = F.greatest(n_sets / STRIP_SETS, n_shingles / STRIP_SHINGLES)
    return F.least(F.ceil(load), n_sets)


def replicate_to_tiles(candidates: DataFrame, cores: Lookup) -> DataFrame:
    """Replicate each ``node, text, n_shingles, copies, pivots`` row to every tile that needs it.

    A pair is resolved under its smallest common pivot, or by the core containing both sets, so each
    row lists the pivots and core that take precedence in ``earlier``. A *circle* is a group of sets
    with the same first ``earlier`` entry. In a large neighbourhood, the largest circle gets
    dedicated strips, which are compared only with strips outside that circle.
    """
    centres = cores.narrowed(lambda df: df.select("node", "centre"))
    is_earlier = "place < pivot OR (rank = 0 AND centre IS NOT NULL)"
    members = (
        centres.attach_to(candidates, ["node"])
        .withColumn("pivot", F.explode("pivots"))
        .withColumn(
            "earlier",
            F.expr(f"filter(sort_array(pivots), (place, rank) -> {is_earlier})"),
        )
        .withColumn("circle", F.get("earlier", 0))
    )
    with_plans = _plan_large_pivots(members).attach_to(members, ["pivot"])
    n_outer = F.col("n_outer")
    n_inner = F.col("n_inner")
    other_strip = F.col("other")
    is_inner = F.col("circle") == F.col("largest_circle")
    node_hash = F.xxhash64("node")
    strip = F.when(is_inner, n_outer + F.pmod(node_hash, n_inner)).otherwise(
        F.pmod(node_hash, n_outer)
    )
    n_paired = F.when(is_inner, n_outer).otherwise(n_outer + n_inner)
    paired_strips = F.explode(
        F.when(n_paired > 0, F.sequence(F.lit(0), n_paired - 1))
    ).alias("other")
    replicated = with_plans.fillna({"n_outer": 1, "n_inner": 0}).select(
        "*", paired_strips
    )
    return replicated.select(
        "pivot",
        (
            F.least(strip, other_strip) * (n_outer + n_inner)
            + F.greatest(strip, other_strip)
        ).alias("tile"),
        F.signum(strip - other_strip).cast("int").alias("side"),
        "node",
        "copies",
        "earlier",
        "text",
    )


def verify_tiles(tiled: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Find similar pairs of sets within each tile, excluding pairs that share an ``earlier`` entry.

    Returns one row per matched set and tile, with ``node``, ``root`` (the smallest node in its
    connected component within the tile) and ``n_links`` (the sum of its neighbours' ``copies``).
    """
    partitioned = tiled.repartition(get_task_count(tiled.sparkSession), "pivot", "tile")
    sorted_tiles = partitioned.sortWithinPartitions("pivot", "tile", "side")

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _TileBatch(rows, width, threshold).forest()
            for rows in _rebatch_by_tile(batches)
        )

    return map_partitions(
        sorted_tiles, "node long, root long, n_links long", verify_partition
    )


def _plan_large_pivots(members: DataFrame) -> Lookup:
    """Find each multi-strip pivot's ``largest_circle`` and the strip counts inside and outside it."""
    size_cols = ("n_sets", "n_shingles")
    circle_sizes = members.groupBy("pivot", "circle").agg(
        F.count("*").alias("n_sets"), F.sum("n_shingles").alias("n_shingles")
    )
    largest = F.max(F.when(F.col("circle").isNotNull(), F.struct(*size_cols, "circle")))
    totals = circle_sizes.groupBy("pivot").agg(
        largest.alias("largest"), *(F.sum(name).alias(name) for name in size_cols)
    )
    inner_sizes = [F.coalesce(F.col("largest")[name], F.lit(0)) for name in size_cols]
    outer_sizes = [
        F.col(name) - inner_size for name, inner_size in zip(size_cols, inner_sizes)
    ]
    plans = totals.where(count_strips(*map(F.col, size_cols)) > 1).select(
        "pivot",
        F.col("largest.circle").alias("largest_circle"),
        count_strips(*inner_sizes).alias("n_inner"),
        count_strips(*outer_sizes).alias("n_outer"),
    )
    return Lookup.stored(plans)


class _TileBatch:
    """A batch of consecutive, complete tiles. In a two-strip tile, rows with side -1 come first."""

    def __init__(self, rows: pa.RecordBatch, width: int, threshold: Fraction):
        self.threshold = threshold
        self.offsets = _tile_offsets(rows).tolist()
        self.nodes, self.copies, self.sides = (
            rows[name].to_numpy() for name in ("node", "copies", "side")
        )
        self.sets = ShingleSets.of(rows["text"], width)
        self.sizes = self.sets.sizes
        n_earlier = pc.list_value_length(rows["earlier"]).to_numpy()
        self.earlier = ShingleSets(
            rows["earlier"].flatten().to_numpy(), lengths_to_offsets(n_earlier)
        )

    def forest(self) -> Columns:
        n_links = np.zeros(len(self.nodes), np.int64)
        roots = self.nodes.copy()
        for start, end in zip(self.offsets, self.offsets[1:]):
            right_start = start + np.count_nonzero(self.sides[start:end] < 0)
            is_diagonal = self.sides[start] == 0
            left = slice(start, end if is_diagonal else right_start)
            right = slice(right_start, end)
            adjacency = self._linked(left, right)
            if is_diagonal:
                adjacency = np.triu(adjacency, 1)
            n_links[left] += adjacency @ self.copies[right]
            n_links[right] += self.copies[left] @ adjacency
            a, b = np.nonzero(adjacency)
            roots[start:end] = _min_node_per_component(
                self.nodes[start:end], a, b + right_start - start
            )
        has_links = n_links > 0
        return {
            "node": self.nodes[has_links],
            "root": roots[has_links],
            "n_links": n_links[has_links],
        }

    def _linked(self, left: slice, right: slice) -> np.ndarray:
        intersection = _intersection_sizes(self.sets, left, right)
        union = self.sizes[left, None] + self.sizes[right] - intersection
        is_similar = (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )
        return is_similar & (_intersection_sizes(self.earlier, left, right) == 0)


def _intersection_sizes(sets: ShingleSets, left: slice, right: slice) -> np.ndarray:
    """Return the intersection size of every left/right pair of sets. Self-pairs are undefined.

    Multiplies two indicator matrices that have columns only for elements shared by two sets.
    """
    side_offsets = [sets.offsets[rows.start : rows.stop + 1] for rows in (left, right)]
    sizes = np.zeros([len(offsets) - 1 for offsets in side_offsets], np.int64)
    elements = sets.shingles[side_offsets[0][0] : side_offsets[1][-1]]
    if not len(elements) or not sizes.size:
        return sizes
    codes, distinct = pd.factorize(elements)
    codes = [
        codes[offsets[0] - side_offsets[0][0] : offsets[-1] - side_offsets[0][0]]
        for offsets in side_offsets
    ]
    n_left, n_right = (
        np.bincount(side_codes, minlength=len(distinct)) for side_codes in codes
    )
    is_shared = n_left * n_right > (left == right)
    columns = [
        np.where(is_shared, np.cumsum(is_shared) - 1, -1)[side_codes]
        for side_codes in codes
    ]
    rows = [offsets_to_row_indices(offsets) for offsets in side_offsets]
    n_columns = np.count_nonzero(is_shared)

    def build_indicator_matrix(side: int, start: int, width: int) -> np.ndarray:
        in_range = (columns[side] >= start) & (columns[side] < start + width)
        matrix = np.zeros((sizes.shape[side], width), np.float32)
        matrix[rows[side][in_range], columns[side][in_range] - start] = 1
        return matrix

    chunk_size = _MATRIX_CELLS // max(sizes.shape)
    for start in range(0, n_columns, chunk_size):
        width = min(chunk_size, n_columns - start)
        sizes += (
            build_indicator_matrix(0, start, width)
            @ build_indicator_matrix(1, start, width).T
        ).astype(np.int64)
    return sizes


def _min_node_per_component(
    nodes: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, given edges as indices ``a`` and ``b``."""
    order = np.argsort(nodes)
    labels = np.argsort(order)
    while len(a):
        min_labels = np.minimum(labels[a], labels[b])
        np.minimum.at(labels, a, min_labels)
        np.minimum.at(labels, b, min_labels)
        labels = labels[order[labels]]
        if np.array_equal(labels[a], labels[b]):
            break
    return nodes[order[labels]]


def _tile_offsets(rows: pa.RecordBatch) -> np.ndarray:
    return run_offsets(run_starts(rows["pivot"].to_numpy(), rows["tile"].to_numpy()))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile is split across batches."""
    remainder = None
    for block in iter_text_blocks(batches):
        rows = block if remainder is None else pa.concat_batches([remainder, block])
        last_tile_start = int(_tile_offsets(rows)[-2])
        remainder = rows[last_tile_start:]
        if last_tile_start:
            yield rows[:last_tile_start]
    if remainder is not None:
        yield remainder
