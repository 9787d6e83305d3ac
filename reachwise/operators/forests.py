"""Train one random forest per segment in parallel, with exact splits and unlimited depth.

MLlib fits one model per call, bins the features, caps the depth at 30 and holds the model on the
driver. Here the trees are stored in a table. Nodes with more than ``ROWS_PER_TASK`` rows form a
tree's crown and are split by Spark aggregations (see ``crowns``). The subtree below each smaller
node is trained in a single task (see ``trees``), as in Panda et al. 2009. Both choose the same best
split, so the limit only affects the execution plan. Prediction streams the subtrees over blocks of
rows (see ``voting``).
"""

import math
from abc import ABC, abstractmethod
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from reachwise.frames import union_all
from reachwise.functions.weights import relative_weights
from reachwise.operators import trees
from reachwise.operators.bagging import with_draws
from reachwise.operators.crowns import grow_crowns
from reachwise.operators.lookup import Lookup, join_lookup, computed
from reachwise.operators.metrics import r_squared
from reachwise.operators.packing import decode_count_rows, find_run_starts, unpack
from reachwise.operators.row_blocks import with_packed_draws
from reachwise.operators.trees import SplitRule, grow_trees
from reachwise.operators.voting import VoteAccumulator, aggregate_votes
from reachwise.schema import (
    FEATURE_COLUMNS,
    MIN_SAMPLES,
    MODEL_COLUMNS,
    SEED,
    SEGMENT_COLUMNS,
    SLOPE_COLUMNS,
    extend_schema,
    require_columns,
)
from reachwise.session import repartition_round_robin, split_into_batches
from reachwise.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    materialize_to_folder,
    materialize_in_batches,
)

OPTIONAL_INPUTS = ("engagement_density",)
ROWS_PER_TASK = 300_000
# A segment that fits in one task is replicated to this many tasks, each training some of its trees.
TASKS_PER_SEGMENT = 8
# Trees are trained in waves of about this many bootstrap draws, or roughly 1 GB of shuffle data.
DRAWS_PER_WAVE = 80_000_000
# Transient forests use smaller waves of about 160 MB each.
DRAWS_PER_PASSING_WAVE = 20_000_000
IMPORTANCE = "_importance"
# Schema of a forest part: either the subtrees trained by one task or a single crown split.
PART = """batch int, batch_size int, part int, nodes binary, gains array<array<double>>,
          counts array<long>, input int, threshold double, left int, right int, mean double"""

# Approximate total row count across the trees that a task trains at the same time.
_ROWS_AT_ONCE = 40_000
_MEAN_VOTE = (
    "if(n_votes = n_trees, total / n_trees, raise_error('A forest has lost trees'))"
)

# Pickle the tree functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(trees)


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. Without ``max_depth``, a tree has about as many nodes as rows."""

    n_trees: int = 100
    max_depth: int | None = None
    seed: int = SEED


DEFAULT_FOREST = ForestSettings()


class Forests(ABC):
    """Base class for models with one forest per ``keys`` group, using ``inputs`` as features."""

    keys: list[str]
    inputs: list[str]

    def predict(self, posts: DataFrame, output_col: str) -> DataFrame:
        """Add a prediction column, null for posts with no forest or a null required feature.

        Feature vectors are deduplicated so that each is scored only once.
        """
        require_columns(posts, [*self.keys, *self.inputs])
        imputed_cols = _impute_inputs(self.inputs)
        join_keys = [*self.keys, *imputed_cols]
        imputed_posts = posts.withColumns(imputed_cols)
        predictions = self.votes(imputed_posts.select(*join_keys).distinct()).select(
            *join_keys, "_prediction"
        )
        scored_posts = Lookup.stored(predictions).attach_to(imputed_posts, join_keys)
        not_null_checks = (
            f"`{name}` IS NOT NULL"
            for name in self.inputs
            if name not in OPTIONAL_INPUTS
        )
        prediction = F.expr(f"if({' AND '.join(not_null_checks)}, _prediction, NULL)")
        return scored_posts.select(*posts.columns, prediction.alias(output_col))

    @abstractmethod
    def votes(self, points: DataFrame) -> DataFrame:
        """Return points that have a forest, with ``_prediction`` and the ``aggregate_votes`` sums.

        The job fails if any tree's vote is missing, for example because a file was lost.
        """


@dataclass(frozen=True)
class SegmentForests(Forests):
    """Fitted forests stored as two tables.

    ``segments`` holds the keys, ``n_trees``, the forest size and the feature importances.
    ``trees`` has one row per part: the keys, ``batch`` (the index of its first tree), the ``part``
    number (0 at the root), and either the subtree's ``nodes`` or a split on ``input`` and
    ``threshold`` with child parts ``left`` and ``right``.
    """

    segments: DataFrame
    trees: DataFrame

    @property
    def keys(self) -> list[str]:
        return self.segments.columns[: self.segments.columns.index("n_trees")]

    @property
    def inputs(self) -> list[str]:
        non_key_cols = self.segments.columns[len(self.keys) :]
        return [
            name.removesuffix(IMPORTANCE)
            for name in non_key_cols
            if name.endswith(IMPORTANCE)
        ]

    def votes(self, points: DataFrame) -> DataFrame:
        sizes = self.segments.select(*self.keys, "n_trees", "n_parts", "n_crown_nodes")
        points = join_lookup(points, sizes, self.keys, "inner")
        vote_totals = aggregate_votes(
            points, self.trees, self.keys, list(_impute_inputs(self.inputs))
        )
        return vote_totals.withColumn("_prediction", F.expr(_MEAN_VOTE))


class TransientForests(Forests):
    """Forests that are never stored in full: each wave of trees is trained, applied and discarded.

    Predictions match those of stored forests exactly, but every call retrains all the trees.
    """

    def __init__(self, trainer: "Growth"):
        self._growth = trainer
        self.keys = trainer.keys
        self.inputs = trainer.inputs

    def votes(self, points: DataFrame) -> DataFrame:
        predictions, _ = self._growth.vote_in_passing(points)
        return predictions


def train_forests(
    posts: DataFrame,
    keys: Sequence[str] = SEGMENT_COLUMNS,
    target: str = "engagement_rate",
    *,
    settings: ForestSettings = DEFAULT_FOREST,
    min_samples: int = MIN_SAMPLES,
    keep_trees: bool = True,
) -> SegmentForests | TransientForests:
    """Train a forest for each segment with at least ``min_samples`` complete rows.

    Uses the three features, plus ``engagement_density`` if present. Each tree is trained on a
    bootstrap sample the size of its segment. Full-depth trees are far larger than their training
    data, so disable ``keep_trees`` for forests that predict only once.
    """
    trainer = _prepare_regression(posts, keys, target, settings, min_samples)
    return trainer.forests() if keep_trees else TransientForests(trainer)


def fit_forests(
    posts: DataFrame,
    keys: Sequence[str] = SEGMENT_COLUMNS,
    target: str = "engagement_rate",
    *,
    settings: ForestSettings = DEFAULT_FOREST,
    min_samples: int = MIN_SAMPLES,
    keep_trees: bool = True,
) -> tuple[DataFrame, SegmentForests | TransientForests]:
    """Train forests as in ``train_forests`` and return the weights table along with them.

    The raw weights are the importances of the three features. R-squared is measured in-sample.
    """
    trainer = _prepare_regression(posts, keys, target, settings, min_samples)
    if keep_trees:
        forests = trainer.forests()
        predictions = forests.votes(trainer.examples())
        segments = forests.segments
    else:
        forests = TransientForests(trainer)
        predictions, segments = trainer.vote_in_passing(trainer.examples())
    r_squared_col = r_squared("_prediction", "y").alias("r_squared")
    metrics = predictions.groupBy(*keys).agg(
        r_squared_col, F.expr("count(*) n_samples")
    )
    raw_weights = {
        name: F.col(f"{feature}{IMPORTANCE}")
        for name, feature in zip(SLOPE_COLUMNS, FEATURE_COLUMNS)
    }
    metadata = {
        "intercept": F.lit(0.0),
        "model_type": F.lit("rf"),
        "target_col": F.lit(target),
    }
    weights = join_lookup(metrics, segments, keys, "inner").withColumns(
        raw_weights | metadata
    )
    return (
        computed(weights.withColumns(relative_weights()).select(*keys, *MODEL_COLUMNS)),
        forests,
    )


def out_of_bag(
    posts: DataFrame,
    keep: Sequence[str] = ("post_id",),
    keys: Sequence[str] = SEGMENT_COLUMNS,
    target: str = "engagement_rate",
    *,
    settings: ForestSettings = DEFAULT_FOREST,
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """Train the forests and compute out-of-bag predictions for the training rows.

    Returns each row's ``keep`` columns, keys and target, plus two predictions: ``fitted`` averages
    all trees, and ``out_of_bag`` averages the ``n_oob`` trees that did not sample the row (null if
    there are none).
    """
    trainer = _prepare_regression(posts, keys, target, settings, min_samples)
    resampled = materialize(trainer.resampled(keep), "resampled")
    return (
        trainer.forests(resampled)
        .votes(resampled)
        .select(
            *keep,
            *keys,
            F.col("y").alias(target),
            F.expr("_prediction AS fitted"),
            F.expr("n_unseen AS n_oob"),
            F.expr("try_divide(unseen_total, n_unseen) AS out_of_bag"),
        )
    )


class Growth:
    """Forest trainer that holds the training rows, with target ``y``, and the hyperparameters."""

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        inputs: Sequence[str],
        settings: ForestSettings,
        rule: SplitRule = SplitRule(),
        min_samples: int = 1,
    ):
        self.keys = list(keys)
        self.inputs = list(inputs)
        self.settings = settings
        max_depth = math.inf if settings.max_depth is None else settings.max_depth
        self.rule = replace(rule, max_depth=max_depth)
        self.values = list(_impute_inputs(inputs))
        self.rows = rows.withColumns(_impute_inputs(inputs))
        sizes = rows.groupBy(*keys).agg(F.expr("count(*) AS n_rows"))
        block_cols = {
            "n_blocks": F.ceil(F.col("n_rows") / ROWS_PER_TASK),
            "_group": F.xxhash64(*keys),
        }
        self.sizes = Lookup.of(
            sizes.where(f"n_rows >= {min_samples}").withColumns(block_cols)
        )

    def examples(self, keep: Sequence[str] = ()) -> DataFrame:
        return self.rows.select(*self.keys, *self.values, "y", *keep)

    def resampled(self, keep: Sequence[str] = ()) -> DataFrame:
        """Return the training examples with per-tree bootstrap counts in ``draws``."""
        n_trees = self.settings.n_trees
        seed = self.settings.seed
        return with_draws(self.examples(keep), self.keys, self.sizes, n_trees, seed)

    def forests(self, resampled: DataFrame | None = None) -> SegmentForests:
        """Train the forests, reusing a materialized ``resampled`` result if one is given."""
        folder = create_scratch_folder(self.rows.sparkSession, "parts")
        with scratch_scope():
            parts = materialize_in_batches(
                self._waves(DRAWS_PER_WAVE, resampled), folder
            )
        return SegmentForests(computed(self._describe(parts)), parts)

    def vote_in_passing(self, points: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the forests' ``votes`` and ``segments``, storing one wave of trees at a time."""
        spark = points.sparkSession
        n_trees = F.lit(self.settings.n_trees)
        # Points are partitioned into blocks before training, so the forest size must be estimated.
        estimates = {"n_trees": n_trees, "n_parts": n_trees * F.col("n_blocks")}
        estimates["n_crown_nodes"] = estimates["n_parts"] - n_trees
        sizes = self.sizes.narrowed(
            lambda df: df.withColumns(estimates).select(*self.keys, *estimates)
        )
        votes_folder, gains_folder = (
            create_scratch_folder(spark, name) for name in ("votes", "gains")
        )
        with scratch_scope():
            accumulator = VoteAccumulator(
                sizes.attach_to(points, self.keys, "inner"), self.keys, self.values
            )
            for wave in self._waves(DRAWS_PER_PASSING_WAVE):
                parts = materialize_in_batches(
                    [wave], folder := create_scratch_folder(spark, "parts")
                )
                gains = materialize_in_batches(
                    [parts.drop("nodes", "counts")], gains_folder
                )
                accumulator.record(parts)
                folder.remove()
            vote_totals = materialize_to_folder(accumulator.result(), votes_folder)
        return vote_totals.withColumn(
            "_prediction", F.expr(_MEAN_VOTE)
        ), self._describe(gains)

    def _drawn(self, size: str, resampled: DataFrame | None) -> DataFrame:
        """Return examples from segments matching the ``size`` predicate, with ``draws`` as bytes."""
        sizes = self.sizes.narrowed(lambda df: df.where(size))
        if resampled is not None:
            return with_packed_draws(sizes.attach_to(resampled, self.keys, "inner"))
        n_trees = self.settings.n_trees
        seed = self.settings.seed
        rows = with_draws(
            self.examples(), self.keys, sizes, n_trees, seed, as_bytes=True
        )
        return sizes.attach_to(rows, self.keys, "inner")

    def _waves(
        self, draws_per_wave: int, resampled: DataFrame | None = None
    ) -> Iterator[DataFrame]:
        """Yield the parts of complete trees in tree order, about ``draws_per_wave`` draws at a time."""
        n_trees, builders = self.settings.n_trees, []
        n_rows, n_large_segment_rows = self.sizes.frame.selectExpr(
            "coalesce(sum(n_rows), 0)", "sum(if(n_blocks > 1, n_rows, 0))"
        ).first()
        waves = split_into_batches(n_trees, n_rows * n_trees / draws_per_wave)
        if n_rows != n_large_segment_rows:
            rows = self._drawn("n_blocks = 1", resampled)
            rows = materialize(rows, "drawn") if len(waves) > 1 else rows
            builders.append(partial(self._whole_trees, rows))
        if n_large_segment_rows:
            builders.append(self._crowned_trees(self._drawn("n_blocks > 1", resampled)))
        for wave in waves:
            if parts := [part for builder in builders for part in builder(wave)]:
                yield union_all(parts)

    def _whole_trees(self, rows: DataFrame, wave: range) -> Iterator[DataFrame]:
        """Train the tree batches that start in this wave, if any."""
        trees_per_task = math.ceil(self.settings.n_trees / TASKS_PER_SEGMENT)
        if batch_starts := [tree for tree in wave if tree % trees_per_task == 0]:
            replicated = rows.withColumn("batch", F.explode(F.lit(batch_starts)))
            batch_cols = {
                "draws": F.expr(f"substring(draws, batch + 1, {trees_per_task})"),
                "part": F.lit(0),
            }
            partitioned = repartition_round_robin(
                replicated.withColumns(batch_cols),
                self.keys,
                F.expr(f"batch DIV {trees_per_task}"),
            )
            yield self._subtrees(partitioned, self.keys, level_starts=[0])

    def _crowned_trees(self, rows: DataFrame) -> Callable[[range], Iterator[DataFrame]]:
        """Train all crowns and return a function that completes the trees of a given wave."""
        n_trees = self.settings.n_trees
        seed = self.settings.seed
        rows = rows.select("_group", *self.values, "y", "draws")
        crowns = grow_crowns(rows, self.values, n_trees, self.rule, seed, ROWS_PER_TASK)

        def train_subtrees(examples: DataFrame) -> DataFrame:
            partitioned = repartition_round_robin(
                examples, ["_group", "part"], F.col("batch")
            )
            return self._subtrees(partitioned, ["_group"], crowns.level_starts)

        leaves = train_subtrees(
            union_all(crowns.leaves).withColumn("draws", F.array("n_draws"))
        )
        gains = (
            F.expr(f"if(input = {index}, gain, 0d)")
            for index in range(len(self.inputs))
        )
        part_cols = {
            "batch_size": F.lit(1),
            "nodes": F.lit(None),
            "gains": F.array(F.array(*gains)),
        }
        splits = (
            level.withColumns(part_cols).select(*leaves.columns)
            for level in crowns.splits
        )
        crown_parts = materialize(
            union_all([leaves, *splits]).repartition("batch"), "crowns"
        )
        key_lookup = self.sizes.narrowed(
            lambda sizes: sizes.select("_group", *self.keys)
        )

        def complete_trees(wave: range) -> Iterator[DataFrame]:
            wave_crowns = crown_parts.where(F.col("batch").between(wave[0], wave[-1]))
            parts = train_subtrees(crowns.examples(wave)).unionByName(wave_crowns)
            keyed_parts = key_lookup.attach_to(parts, ["_group"], "inner")
            yield keyed_parts.select(*self.keys, *parts.drop("_group").columns)

        return complete_trees

    def _subtrees(
        self, rows: DataFrame, group_cols: list[str], level_starts: list[int]
    ) -> DataFrame:
        """Train the subtrees at each ``part``, one per ``draws`` entry, starting at tree ``batch``.

        The input is either individual rows or, for a single tree, chunks of packed ``examples``.
        """
        rule = self.rule
        seed = self.settings.seed
        value_cols = [*self.values, "y"]
        node_keys = ["_task", *group_cols, "batch", "part"]
        unpacked_cols = [*value_cols, "draws"]
        is_packed = "draws" not in rows.columns
        output_schema = extend_schema(rows.select(*group_cols), PART).toNullable()
        arrow_schema = to_arrow_schema(output_schema)

        def decode_chunks(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            # Each chunk is a slice of one sorted block, and the blocks cover consecutive ranges.
            chunks = [unpack(chunk.as_buffer()) for chunk in group["examples"]]
            chunks.sort(
                key=lambda chunk: [
                    values[end] for end in (0, -1) for values in chunk[:-1]
                ]
            )
            *data, draws = map(np.concatenate, zip(*chunks))
            return np.array(data), draws[:, None]

        def decode_rows(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            group = group.select(unpacked_cols).sort_by(
                [(name, "ascending") for name in value_cols]
            )
            data = np.array([group[name].to_numpy() for name in value_cols])
            draws = group["draws"]
            if pa.types.is_nested(draws.type):
                return data, draws.combine_chunks().flatten().to_numpy().reshape(
                    len(group), -1
                )
            return data, decode_count_rows(draws)

        def train_group(key: tuple, group: pa.Table) -> pa.Table:
            # Sort the rows and seed per node so that task retries produce identical trees.
            data, draws = decode_chunks(group) if is_packed else decode_rows(group)
            key_values = {name: value.as_py() for name, value in zip(node_keys, key)}
            run_starts = find_run_starts(data)
            data = data[:, run_starts]
            draws = np.add.reduceat(draws.T, run_starts, 1, np.int64)
            depth = bisect_right(level_starts, key_values["part"]) - 1
            subtree_rule = replace(rule, max_depth=rule.max_depth - depth)
            parts = []
            for offset in range(
                0, len(draws), batch_size := max(_ROWS_AT_ONCE // len(run_starts), 1)
            ):
                first_tree = key_values["batch"] + offset
                batch_draws = draws[offset : offset + batch_size]
                rng = np.random.default_rng([seed, first_tree, key_values["part"]])
                nodes, gains, counts = grow_trees(
                    data[:-1], data[-1], batch_draws, subtree_rule, rng
                )
                subtree_fields = {
                    "nodes": nodes,
                    "gains": gains.tolist(),
                    "batch_size": len(batch_draws),
                }
                counts = None if counts is None else counts.ravel()
                parts.append(
                    key_values
                    | subtree_fields
                    | {"batch": first_tree, "counts": counts}
                )
            return pa.Table.from_pylist(parts, arrow_schema)

        payload_cols = ["examples"] if is_packed else unpacked_cols
        return (
            rows.select(*node_keys, *payload_cols)
            .groupBy(*node_keys)
            .applyInArrow(train_group, output_schema)
        )

    def _describe(self, parts: DataFrame) -> DataFrame:
        """Compute each forest's size and feature importances.

        A feature's importance is its share of a tree's total gain, averaged over trees that split.
        """
        importance_cols = [f"`{name}{IMPORTANCE}`" for name in self.inputs]
        exploded = parts.select(*self.keys, "batch", "input", F.posexplode("gains"))
        per_tree = exploded.groupBy(*self.keys, "batch", "pos").agg(
            F.expr("count_if(pos = 0) AS n_parts"),
            F.expr("count(input) AS n_crown_nodes"),
            *(
                F.expr(f"sum(col[{index}]) AS {name}")
                for index, name in enumerate(importance_cols)
            ),
        )
        total_gain = " + ".join(importance_cols)
        return per_tree.groupBy(*self.keys).agg(
            F.lit(self.settings.n_trees).alias("n_trees"),
            F.expr("sum(n_parts) AS n_parts"),
            F.expr("sum(n_crown_nodes) AS n_crown_nodes"),
            *(
                F.expr(f"coalesce(avg(try_divide({n}, {total_gain})), 0d) AS {n}")
                for n in importance_cols
            ),
        )


def _prepare_regression(
    posts: DataFrame,
    keys: Sequence[str],
    target: str,
    settings: ForestSettings,
    min_samples: int,
) -> Growth:
    require_columns(posts, [*keys, *FEATURE_COLUMNS, target])
    with_target = posts.withColumn("y", F.col(target).cast("double"))
    rows = with_target.dropna(subset=[*keys, *FEATURE_COLUMNS, "y"])
    inputs = [
        *FEATURE_COLUMNS,
        *(name for name in OPTIONAL_INPUTS if name in posts.columns),
    ]
    return Growth(rows, keys, inputs, settings, min_samples=min_samples)


def _impute_inputs(inputs: Sequence[str]) -> dict[str, Column]:
    """Return expressions that replace null and NaN with 0, as trees cannot handle missing values."""
    return {
        f"_{name}": F.expr(f"nanvl(coalesce(double(`{name}`), 0d), 0d)")
        for name in inputs
    }
