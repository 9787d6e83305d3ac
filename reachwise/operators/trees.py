"""In-memory decision trees with exact splits, trained on small datasets in ``forests`` tasks.

A batch of trees is stored as a single node array with the roots first. A row goes to the ``right``
child if its ``input`` feature exceeds the node's ``number``. A leaf has no split feature, and its
``number`` is the prediction.

Each level lists the left children of the previous level, followed by the right children. Child
indices can be derived from this order, so only ``input`` and ``number`` are serialized.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from reachwise.operators.packing import pack, unpack

NODE = np.dtype([("input", "i1"), ("number", "<f8"), ("left", "<i4"), ("right", "<i4")])
LEAF = -1
# Features whose gains are within this relative tolerance are tied. Ties are broken randomly.
_TIE = 1e-9
# Each sort-order entry holds a value's rank in the high 32 bits and a sample index in the low 32.
_EXAMPLE = 2**32 - 1
# Magic byte (never a valid feature index) that tells compressed trees from raw ``NODE`` records.
_COMPRESSED = b"\xfe"


@dataclass(frozen=True)
class SplitRule:
    """Settings for choosing the split that most reduces a node's weighted squared error.

    For binary targets, this error is half the Gini impurity and a leaf's mean is a probability, so
    the same criterion works for classification. ``class_weights`` holds the weights of the two
    labels, each at least 1. Each node evaluates ``n_inputs`` features sampled at random from its
    non-constant features, or all features if ``n_inputs`` is None.
    """

    max_depth: float = math.inf
    n_inputs: int | None = None
    class_weights: tuple[float, float] | None = None

    def weights(self, n_draws: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return sample weights from the bootstrap counts and any class weights."""
        return n_draws * (
            np.take(self.class_weights, y.astype(int)) if self.class_weights else 1.0
        )


class GrownTrees(NamedTuple):
    nodes: bytes
    gains: np.ndarray  # Error reduction per tree and feature
    counts: (
        np.ndarray | None
    )  # Bootstrap counts of labels 0 and 1 per node, if class-weighted


def grow_trees(
    x: np.ndarray,
    y: np.ndarray,
    draws: np.ndarray,
    rule: SplitRule,
    rng: np.random.Generator,
) -> GrownTrees:
    """Grow one tree per row of ``draws``, which holds a bootstrap count for each column of ``x``.

    Nodes are split until their targets or features are constant, up to ``rule.max_depth``.
    """
    in_bag = draws > 0
    # One row per feature, with samples grouped by node and sorted by that feature within each node.
    order = np.array([_sort_entries_per_tree(values, in_bag) for values in x])
    rows = np.nonzero(in_bag)[1]
    x, y = x.take(rows, axis=1), y.take(rows)
    # Store weights and targets as complex numbers so they can be indexed and summed together.
    pairs = rule.weights(draws[in_bag], y).astype(complex)
    pairs.imag = y
    sizes = in_bag.sum(axis=1)
    tree_ids = np.arange(len(draws))
    levels = []
    counts = []
    gains = np.zeros((len(draws), len(x)))
    side = np.empty(len(y), np.int8)
    while len(sizes):
        nodes, node_ends = np.arange(len(sizes)), np.cumsum(sizes) - 1
        starts, n_entries = node_ends + 1 - sizes, order.shape[1]
        candidates, entries = _select_candidate_features(
            order, starts, sizes, rule.n_inputs, rng
        )
        sample_ids = entries & _EXAMPLE
        terms = pairs.take(sample_ids)
        node_pairs = (
            terms[0] if rule.n_inputs is None else pairs.take(order[0] & _EXAMPLE)
        )
        size, total = (
            np.add.reduceat(part, starts)
            for part in (node_pairs.real, node_pairs.real * node_pairs.imag)
        )
        if rule.class_weights:
            label_counts = np.column_stack([size - total, total]) / rule.class_weights
            counts.append(np.rint(label_counts).astype(int))
            y_min = 1.0 * (counts[-1][:, 0] == 0)
            y_max = 1.0 * (counts[-1][:, 1] > 0)
        else:
            targets = node_pairs.imag.copy()
            y_min, y_max = (
                ufunc.reduceat(targets, starts) for ufunc in (np.minimum, np.maximum)
            )
        mean = total / size
        np.multiply(terms.imag - mean.repeat(sizes), terms.real, out=terms.imag)

        best_gains, best_positions = _find_best_splits(entries, terms, node_ends, size)
        best_idx = (best_gains * rng.uniform(1, 1 + _TIE, best_gains.shape)).argmax(
            axis=0
        )
        gain, positions, features = (
            values.take(best_idx * len(nodes) + nodes)
            for values in (best_gains, best_positions, candidates)
        )
        is_split = (gain >= 0) & (y_min < y_max) & (len(levels) < rule.max_depth)
        np.add.at(gains.ravel(), tree_ids * len(x) + features, gain * size * is_split)

        split_ids = np.flatnonzero(is_split)
        node_values = mean.clip(y_min, y_max)
        offsets, last_left = features.take(split_ids) * len(y), positions.take(
            split_ids
        )
        lower, upper = (
            x.take(offsets + sample_ids.take(pos)) for pos in (last_left, last_left + 1)
        )
        midpoint = lower / 2 + upper / 2
        node_values[split_ids] = np.where(midpoint < upper, midpoint, lower)
        levels.append((np.where(is_split, features, LEAF).astype(np.int8), node_values))

        if len(sample_ids) > 1:
            sample_ids = sample_ids.take(
                (best_idx * n_entries).repeat(sizes) + np.arange(n_entries)
            )
        n_left = (positions + 1 - best_idx * n_entries - starts) * is_split
        child_sizes = np.column_stack([n_left, sizes - n_left])
        side[sample_ids.ravel()] = np.column_stack(
            [is_split, np.int8(2) * is_split]
        ).repeat(child_sizes.ravel())
        order = _partition_entries(order, side.take(order & _EXAMPLE))
        sizes = child_sizes.take(split_ids, axis=0).T.ravel()
        tree_ids = np.tile(tree_ids.take(split_ids), 2)

    packed = _compress(*map(np.concatenate, zip(*levels)))
    return GrownTrees(packed, gains, np.concatenate(counts) if counts else None)


def pack_tree(nodes: np.ndarray) -> bytes:
    """Serialize one tree's ``NODE`` records, given with the root first and the rest in any order."""
    levels, n_visited = [nodes[:1]], 1
    while len(splits := levels[-1][levels[-1]["input"] != LEAF]):
        levels.append(nodes[np.append(splits["left"], splits["right"])])
        if (n_visited := n_visited + len(levels[-1])) > len(nodes):
            raise ValueError("A tree reaches some node twice")
    ordered = np.concatenate(levels)
    return _compress(ordered["input"], ordered["number"])


def unpack_trees(packed: bytes, n_trees: int) -> dict[str, np.ndarray]:
    """Deserialize a batch of trees into one array per ``NODE`` field."""
    if not packed.startswith(_COMPRESSED):
        return {name: np.frombuffer(packed, NODE)[name].copy() for name in NODE.names}
    features, numbers_by_feature = unpack(packed.removeprefix(_COMPRESSED))
    numbers, (left, right) = np.empty(len(features)), np.zeros((2, len(features)), int)
    numbers[np.argsort(features, kind="stable")] = numbers_by_feature
    start, end = 0, n_trees
    while len(splits := start + np.flatnonzero(features[start:end] != LEAF)):
        start, end = end, end + 2 * len(splits)
        left[splits], right[splits] = np.arange(start, end).reshape(2, -1)
    return {"input": features, "number": numbers, "left": left, "right": right}


def apply_trees(packed: bytes, n_trees: int, x: np.ndarray) -> np.ndarray:
    """Return predictions of shape ``(n_samples, n_trees)``. Each column of ``x`` is a sample."""
    nodes = unpack_trees(packed, n_trees)
    offsets = nodes["input"].astype(int) * x.shape[1]
    numbers = nodes["number"]
    children = np.column_stack([nodes["left"], nodes["right"]]).ravel()
    node_ids, rows = np.divmod(np.arange(n_trees * x.shape[1]), x.shape[1])
    votes = np.empty(len(node_ids))
    active = np.arange(len(node_ids))
    x_flat = x.ravel()
    while len(active):
        offset = offsets.take(node_ids)
        number = numbers.take(node_ids)
        if len(at_leaf := np.flatnonzero(offset < 0)):
            votes[active.take(at_leaf)], remaining = number.take(
                at_leaf
            ), np.flatnonzero(offset >= 0)
            state = (active, node_ids, rows, offset, number)
            active, node_ids, rows, offset, number = (
                values.take(remaining) for values in state
            )
        node_ids = children.take(2 * node_ids + (x_flat.take(offset + rows) > number))
    return votes.reshape(n_trees, -1).T


def _compress(features: np.ndarray, numbers: np.ndarray) -> bytes:
    """Compress nodes, grouping thresholds by feature because they often repeat within one."""
    return _COMPRESSED + pack([features, numbers[np.argsort(features, kind="stable")]])


def _sort_entries_per_tree(values: np.ndarray, in_bag: np.ndarray) -> np.ndarray:
    """Return the in-bag entries, grouped by tree and sorted by ``values`` within each tree."""
    sort_indices = np.argsort(values)
    values = values.take(sort_indices)
    ranks = np.cumsum(np.append(False, values[1:] != values[:-1]))
    sample_ids = (
        (np.cumsum(in_bag) - 1).reshape(in_bag.shape).take(sort_indices, axis=1)
    )
    return (ranks * (_EXAMPLE + 1) + sample_ids).compress(
        in_bag.take(sort_indices, axis=1).ravel()
    )


def _select_candidate_features(
    order, starts, sizes, n_inputs: int | None, rng
) -> tuple[np.ndarray, ...]:
    """Return each node's candidate features and their sorted entries, one row per candidate."""
    if n_inputs is None:
        return np.arange(len(order))[:, None].repeat(len(sizes), axis=1), order
    non_constant = (
        order.take(starts, axis=1) ^ order.take(starts + sizes - 1, axis=1) > _EXAMPLE
    )
    candidates = np.argsort(
        rng.uniform(size=non_constant.shape) - non_constant, axis=0
    )[:n_inputs]
    flat_indices = (candidates * order.shape[1]).repeat(sizes, axis=1)
    flat_indices += np.arange(order.shape[1])
    return candidates, order.take(flat_indices)


def _find_best_splits(entries, terms, node_ends, size) -> tuple[np.ndarray, np.ndarray]:
    """Return the gain and position of the best split for each candidate feature and node.

    Gain is the error reduction per unit weight. Only splits between distinct values are evaluated,
    and a node with no valid split gets -1. The position is the index of the last entry before the
    split, flattened across candidates.
    """
    best_gains = []
    positions = []
    cum_weight = np.cumsum(size)
    for feature_entries, feature_terms in zip(entries, terms):
        is_end = np.append(feature_entries[:-1] ^ feature_entries[1:] > _EXAMPLE, True)
        is_end[node_ends] = True
        run_ends = np.flatnonzero(is_end)
        last_run = run_ends.searchsorted(node_ends)
        first_run = np.append(0, last_run[:-1] + 1)
        n_runs = last_run + 1 - first_run
        # Residuals sum to 0 within each node, so their cumulative sum resets at node boundaries.
        sums = np.cumsum(feature_terms, out=feature_terms).take(run_ends)
        weight_product = (sums.real - (cum_weight - size).repeat(n_runs)) * (
            cum_weight.repeat(n_runs) - sums.real
        )
        weight_product[last_run] = 1
        gains = sums.imag**2 / weight_product
        gains[last_run] = -1
        best_gains.append(np.maximum.reduceat(gains, first_run))
        position = np.maximum.reduceat(
            run_ends * (gains == best_gains[-1].repeat(n_runs)), first_run
        )
        positions.append(len(positions) * len(feature_entries) + position)
    return np.array(best_gains), np.array(positions)


def _partition_entries(order: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Stably partition each row into side 1 (left) and side 2 (right), dropping side 0."""
    partitioned = np.empty((len(order), np.count_nonzero(sides[0])), order.dtype)
    for entries, row_sides, row in zip(order, sides, partitioned):
        left = np.flatnonzero(row_sides == 1)
        right = np.flatnonzero(row_sides == 2)
        # Use mode="clip" because ``take`` buffers its output in the default mode.
        entries.take(left, out=row[: len(left)], mode="clip")
        entries.take(right, out=row[len(left) :], mode="clip")
    return partitioned
