"""Inference for forests stored in a table: each task streams subtrees over a block of points.

Each point is shuffled once, to the block where its votes are summed. Groups with many points or a
large forest are partitioned into blocks of neighbouring points. Each block's bounding box is routed
through the top levels (the crown) of every tree, so a block receives only the subtrees its points
can reach. If the replicated subtrees add up to gigabytes, the trees are applied in several passes
and the running sums are kept on the points.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachwise.operators.lookup import Lookup, join_lookup
from reachwise.operators.trees import apply_trees
from reachwise.schema import extend_schema
from reachwise.session import repartition_round_robin, split_into_batches
from reachwise.sources.scratch import ScratchSlot, release_shuffles

POINTS_PER_BLOCK = 250_000
# A forest with more parts than this is spread over several blocks, regardless of the point count.
PARTS_PER_BLOCK = 1_000
# Approximate disk limit for the subtrees shuffled to the blocks in one pass.
BYTES_PER_WAVE = 2 * 2**30

_CELL_BITS = 20
_FOREST = ("n_parts", "n_crown_nodes")
_TALLY = "n_votes int, total double, n_unseen int, unseen_total double"
_SUMS = ("n_votes", "n_unseen", "total", "unseen_total")


def aggregate_votes(
    points: DataFrame, trees: DataFrame, keys: Sequence[str], inputs: Sequence[str]
) -> DataFrame:
    """Add each point's vote count ``n_votes`` (one per tree in its group) and vote sum ``total``.

    ``points`` must include their forest's ``n_parts`` and ``n_crown_nodes``. If they have ``draws``,
    ``n_unseen`` and ``unseen_total`` hold the same aggregates over the out-of-bag votes.
    """
    accumulator = VoteAccumulator(points, keys, inputs)
    *earlier_chunks, last = (
        _waves(trees, accumulator.blocks, keys) if accumulator.is_divided else [trees]
    )
    for chunk in earlier_chunks:
        accumulator.record(chunk)
    return accumulator.result(last)


class VoteAccumulator:
    """Holds the points of ``aggregate_votes``, partitioned into blocks, and their running sums."""

    def __init__(self, points: DataFrame, keys: Sequence[str], inputs: Sequence[str]):
        self._keys = keys
        self._inputs = inputs
        self._slot = ScratchSlot("votes")
        if "draws" in points.columns:
            points = _with_out_of_bag_mask(points)
        points, self.blocks = _assign_blocks(points, keys, inputs, self._slot)
        zeros = dict(zip(_SUMS, map(F.lit, (0, 0, 0.0, 0.0))))
        self._points = points.drop(*_FOREST).withColumns(zeros)
        self.is_divided = not self.blocks.frame.filter(
            "n_crown_nodes > 0 OR _block > 0"
        ).isEmpty()

    def record(self, trees: DataFrame) -> None:
        """Add and materialize the votes of complete trees, which can then be discarded."""
        self._points = self._slot.store(self._with_votes(trees))
        release_shuffles(trees.sparkSession)

    def result(self, last: DataFrame | None = None) -> DataFrame:
        """Return the points with all recorded votes, plus those of the ``last`` trees if given."""
        return (self._points if last is None else self._with_votes(last)).drop(
            "_block", "_unseen"
        )

    def _with_votes(self, trees: DataFrame) -> DataFrame:
        if self.is_divided:
            routed_subtrees = _route_subtrees_to_blocks(trees, self.blocks, self._keys)
        else:
            routed_subtrees = self.blocks.attach_to(
                trees.filter("nodes IS NOT NULL"), self._keys, "inner"
            )
        return _add_votes(self._points, routed_subtrees, self._keys, self._inputs)


def _with_out_of_bag_mask(points: DataFrame) -> DataFrame:
    """Replace ``draws`` with ``_unseen``, a bitmask of the trees for which a point is out-of-bag."""

    def encode_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            draws = batch["draws"].flatten().to_numpy().reshape(len(batch), -1)
            bits = pa.array(map(bytes, np.packbits(draws == 0, axis=1)), pa.binary())
            yield batch.drop_columns("draws").append_column("_unseen", bits)

    return points.mapInArrow(
        encode_masks, extend_schema(points.drop("draws"), "_unseen binary")
    )


def _waves(trees: DataFrame, blocks: Lookup, keys: Sequence[str]) -> list[DataFrame]:
    """Split the trees into ordered chunks, sized assuming each block receives its whole forest."""
    sizes = trees.groupBy(*keys).agg(
        F.expr("sum(length(nodes)) AS _n_bytes"), F.expr("max(batch) + 1 AS _n_batches")
    )
    sizes_per_block = blocks.frame.select(*keys).join(sizes, list(keys))
    n_bytes, n_batches = sizes_per_block.selectExpr(
        "sum(_n_bytes)", "max(_n_batches)"
    ).first()
    chunks = split_into_batches(n_batches or 1, (n_bytes or 0) / BYTES_PER_WAVE)
    return [
        trees.filter(F.col("batch").between(chunk[0], chunk[-1])) for chunk in chunks
    ]


def _add_votes(
    points: DataFrame, visits: DataFrame, keys: Sequence[str], inputs: Sequence[str]
) -> DataFrame:
    """Add the votes of the subtrees routed to each block (``visits``) to its points' sums."""
    block_keys = [*keys, "_block"]
    base_points = points.drop(*_SUMS)
    columns = base_points.columns

    def score_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        point_arrays = []

        def iter_subtrees() -> Iterator[dict]:
            for batch in batches:
                point_arrays.append(batch["point"].drop_null())
                yield from (subtree.as_py() for subtree in batch["subtree"].drop_null())

        subtrees = iter_subtrees()
        subtree = next(subtrees, None)
        block_points = pa.RecordBatch.from_struct_array(pa.concat_arrays(point_arrays))
        # Sort for CPU cache locality: neighbouring points traverse mostly the same nodes.
        block_points = block_points.sort_by([(name, "ascending") for name in inputs])
        x = np.array([block_points[name].to_numpy() for name in inputs])
        is_out_of_bag = None
        if "_unseen" in block_points.column_names:
            bits = np.frombuffer(
                b"".join(block_points["_unseen"].to_numpy(False)), np.uint8
            )
            is_out_of_bag = (
                np.unpackbits(bits).reshape(len(block_points), -1).view(bool)
            )
        sums = [block_points[name].to_numpy() for name in _SUMS]
        counts = np.array(sums[:2])
        totals = np.array(sums[2:])
        while subtree:
            low, high = (
                np.array([*subtree[bound].values()])[:, None]
                for bound in ("low", "high")
            )
            in_bounds = np.flatnonzero(((low <= x) & (x <= high)).all(axis=0))
            votes = apply_trees(
                subtree["nodes"], subtree["batch_size"], x.take(in_bounds, axis=1)
            )
            counts[0, in_bounds] += subtree["batch_size"]
            totals[0, in_bounds] += votes.sum(axis=1)
            if is_out_of_bag is not None:
                oob_mask = is_out_of_bag[
                    in_bounds, subtree["batch"] : subtree["batch"] + votes.shape[1]
                ]
                counts[1, in_bounds] += oob_mask.sum(axis=1, dtype=np.int32)
                totals[1, in_bounds] += votes.sum(axis=1, where=oob_mask)
            subtree = next(subtrees, None)
        aggregates = zip(_SUMS, (*counts, *totals))
        yield pa.record_batch(
            {name: block_points[name] for name in columns} | dict(aggregates)
        )

    point = F.struct(*points.columns).alias("point")
    # Pass the bounds as structs, because Arrow takes quadratic time on consecutive null lists.
    bounds = (
        F.struct(
            *(F.col(bound)[index].alias(name) for index, name in enumerate(inputs))
        ).alias(bound)
        for bound in ("low", "high")
    )
    subtree = F.struct("batch", "batch_size", "nodes", *bounds).alias("subtree")
    combined = points.select(*block_keys, point).unionByName(
        visits.select(*block_keys, "batch", subtree), allowMissingColumns=True
    )
    # Points have a null batch, so they sort first. A fixed tree order makes the sums deterministic.
    ordered = repartition_round_robin(
        combined, keys, F.col("_block")
    ).sortWithinPartitions("_task", *block_keys, "batch")
    return ordered.groupBy("_task", *block_keys).applyInArrow(
        score_block, extend_schema(base_points, _TALLY).toNullable()
    )


def _assign_blocks(
    points: DataFrame, keys: Sequence[str], inputs: Sequence[str], slot: ScratchSlot
) -> tuple[DataFrame, Lookup]:
    """Return the points with their ``_block``, and each block's bounding box (``low``, ``high``)."""

    def summarize_blocks(df: DataFrame) -> Lookup:
        low, high = (F.array(*map(agg_func, inputs)) for agg_func in (F.min, F.max))
        columns = (F.count("*").alias("n_points"), low.alias("low"), high.alias("high"))
        return Lookup.of(df.groupBy(*keys, "_block", *_FOREST).agg(*columns))

    unsplit_points = points.withColumn("_block", F.lit(0).cast("long"))
    groups = summarize_blocks(unsplit_points)
    n_blocks = (
        f"ceil(greatest(n_points / {POINTS_PER_BLOCK}, n_parts / {PARTS_PER_BLOCK}))"
    )
    block_size = F.expr(f"ceil(n_points / {n_blocks}) AS _block_size")
    large_groups = groups.narrowed(
        lambda df: df.filter(f"{n_blocks} > 1").select(*keys, block_size)
    )
    if large_groups.frame.isEmpty():
        return unsplit_points, groups

    unsplit_points = slot.store(unsplit_points)
    # Materialize the cells: they are expensive, and a join with many of them rescans the points.
    cell_slot = ScratchSlot("cells")
    with_cells = cell_slot.store(
        _with_z_order_cells(
            large_groups.attach_to(unsplit_points, keys, "inner"), keys, inputs
        )
    )
    running_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("_cell"))
    cells = (
        with_cells.groupBy(*keys, "_cell").count().withColumn("_up_to", running_count)
    )
    # A random offset within the cell lets even identical points spread across several blocks.
    block_id = F.expr("(_up_to - 1 - floor(rand() * count)) DIV _block_size AS _block")
    split_points = join_lookup(with_cells, cells, [*keys, "_cell"], "inner").select(
        *points.columns, block_id
    )
    assigned = slot.store(
        large_groups.attach_to(unsplit_points, keys, "left_anti").unionByName(
            split_points
        )
    )
    cell_slot.clear()
    return assigned, summarize_blocks(assigned)


def _with_z_order_cells(
    points: DataFrame, keys: Sequence[str], inputs: Sequence[str]
) -> DataFrame:
    """Add ``_cell``, the point's Z-order index in a grid built from its group's quantiles."""
    n_bits = max(_CELL_BITS // len(inputs), 1)
    fractions = [step / 2**n_bits for step in range(1, 2**n_bits)]
    bin_edges = F.array(
        *(F.percentile_approx(name, fractions, 1_000) for name in inputs)
    )
    with_edges = join_lookup(
        points, points.groupBy(*keys).agg(bin_edges.alias("_marks")), keys, "inner"
    )
    ranks = {
        f"_rank_{index}": F.expr(
            f"size(filter(_marks[{index}], mark -> mark < `{name}`))"
        )
        for index, name in enumerate(inputs[:_CELL_BITS])
    }
    bit_exprs = [
        f"bigint(getbit({rank}, {bit}))" for bit in range(n_bits) for rank in ranks
    ]
    cell = " + ".join(
        f"shiftleft({bit_expr}, {shift})" for shift, bit_expr in enumerate(bit_exprs)
    )
    # A nullable join key would add a null check that recomputes the rank for every bit.
    non_null_cell = F.expr(f"coalesce({cell}, 0L) AS _cell")
    return with_edges.withColumns(ranks).select(*points.columns, non_null_cell)


def _route_subtrees_to_blocks(
    trees: DataFrame, blocks: Lookup, keys: Sequence[str]
) -> DataFrame:
    """Return one row per block and reachable subtree, with the bounds of the points reaching it."""
    tree_keys = [*keys, "batch"]
    subtrees = trees.filter("nodes IS NOT NULL")

    def route_boxes(boxes: pa.Table, top_nodes: pa.Table) -> pa.Table:
        if not len(boxes):
            return boxes
        splits = {row["part"]: row for row in top_nodes.to_pylist()}
        low, high = (np.array(boxes[bound].to_pylist()) for bound in ("low", "high"))
        stack = [(0, np.arange(len(boxes)), low, high)]
        results = []
        while stack:
            part, rows, low, high = stack.pop()
            if not (split := splits.get(part)):
                results.append((np.full(len(rows), part, np.int32), rows, low, high))
                continue
            left_high = high.copy()
            right_low = low.copy()
            axis = split["input"]
            left_high[:, axis] = np.minimum(high[:, axis], split["threshold"])
            right_low[:, axis] = np.maximum(
                low[:, axis], np.nextafter(split["threshold"], np.inf)
            )
            for child, start, end in (
                (split["left"], low, left_high),
                (split["right"], right_low, high),
            ):
                if (overlaps := start[:, axis] <= end[:, axis]).any():
                    stack.append(
                        (child, rows[overlaps], start[overlaps], end[overlaps])
                    )
        parts, rows, low, high = map(np.concatenate, zip(*results))
        columns = dict(zip(boxes.column_names, boxes.take(rows).columns))
        return pa.table(
            columns | {"part": parts, "low": low.tolist(), "high": high.tolist()}
        )

    roots = trees.filter("part = 0").select(*tree_keys, "part")
    boxes = roots.join(blocks.frame.select(*keys, "_block", "low", "high"), list(keys))
    top_nodes = trees.filter("input IS NOT NULL")
    top_nodes = top_nodes.select(
        *map(
            _realias_column, [*tree_keys, "part", "input", "threshold", "left", "right"]
        )
    )
    routes = boxes.groupBy(*tree_keys).cogroup(top_nodes.groupBy(*tree_keys))
    routes = routes.applyInArrow(route_boxes, boxes.schema.toNullable())
    return Lookup.stored(routes).attach_to(subtrees, [*tree_keys, "part"], "inner")


def _realias_column(name: str) -> Column:
    """Give a column a new expression ID, as the two sides of a cogroup must not share one."""
    return F.col(name).alias(name)
