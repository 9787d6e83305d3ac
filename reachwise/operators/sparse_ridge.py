"""Ridge regression on any number of sparse binary features (traits), with one effect per trait.

There is no feature hashing or pruning of rare traits, and the solver converges to a specified
tolerance, which MLlib's L-BFGS cannot guarantee. Conjugate gradient needs only products with the
normal-equations matrix, each of which takes one pass over the rows. The vector is broadcast if the
trait count is small enough, and joined to the rows otherwise.

Mutually exclusive traits, such as creators, can be left out of the broadcast vector. When all rows
of such a *local* trait are in one block, its optimal effect can be solved there given the others.
Iterating on only the remaining *shared* traits (the Schur complement) reaches the same optimum.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachwise.operators import packing
from reachwise.operators.gradients import solve_conjugate_gradient
from reachwise.operators.lookup import join_lookup
from reachwise.operators.packing import pack, unpack
from reachwise.sources.scratch import (
    keeps_only_result,
    materialize,
    create_scratch_folder,
    materialize_in_batches,
)

# A vector of this many effects takes 32 MB.
BROADCAST_TRAITS = 4_000_000
ENTRIES_PER_TASK = 2_000_000
# The residual norm divided by the penalty approximately bounds the error in the effects.
TOLERANCE = 1e-9

# Tasks emit their partial sums in slices of this many traits.
_SLICE = 2**16

cloudpickle.register_pickle_by_value(packing)


@keeps_only_result
def fit_ridge(
    rows: DataFrame,
    penalty: float,
    intercept: Column | None = None,
    owner: Column | None = None,
) -> DataFrame:
    """Regress ``y`` on arrays of distinct ``traits``; return ``trait``, ``n_rows`` and ``effect``.

    Minimizes the squared error plus ``penalty`` times the sum of squared effects. ``intercept``
    optionally adds an unpenalized trait to every row. ``owner`` optionally selects each row's trait
    from a high-cardinality category; it affects only the execution plan.
    """
    if penalty <= 0:
        raise ValueError(f"Only a positive penalty gives unique effects, not {penalty}")
    if intercept is not None:
        rows = rows.withColumn("traits", F.array_append("traits", intercept))
    if owner is None:
        owner = F.lit(None).cast(rows.schema["traits"].dataType.elementType)
    new_columns = {"row": F.monotonically_increasing_id(), "owner": owner}
    rows = materialize(
        rows.withColumns(new_columns).select("traits", "y", *new_columns), "traits"
    )
    entries = rows.selectExpr(
        "row", "y", "owner", "size(traits) size", "explode(traits) trait"
    )
    trait_stats = entries.groupBy("trait").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("sum(y) AS residual"),
        F.expr(
            f"every(trait <=> owner) AND sum(size) <= {ENTRIES_PER_TASK} AS is_local"
        ),
    )
    trait_penalty = F.when(F.col("trait") == intercept, 0.0).otherwise(float(penalty))
    new_columns = {
        "diagonal": F.col("n_rows") + trait_penalty,
        "id": F.monotonically_increasing_id(),
    }
    equations = materialize(trait_stats.withColumns(new_columns), "equations")
    n_shared = equations.filter("NOT is_local").count()
    solve = _solve_by_broadcast if n_shared <= BROADCAST_TRAITS else _solve_by_joins
    solution = solve(entries["row", "y", "trait"], equations, TOLERANCE * penalty)
    return solution.select("trait", "n_rows", "effect")


def _solve_by_joins(
    entries: DataFrame, equations: DataFrame, tolerance: float
) -> DataFrame:
    """Solve with joins, salting frequent traits and replicating their ``guess`` to each shard."""
    n_shards = F.ceil(F.col("n_rows") / ENTRIES_PER_TASK)
    skewed = equations.filter(n_shards > 1).select("trait", n_shards.alias("n_shards"))
    shard = F.expr("pmod(xxhash64(row), coalesce(n_shards, 1)) AS shard")
    entries = materialize(
        join_lookup(entries, skewed, ["trait"])["row", "trait", shard], "entries"
    )

    def with_product(state: DataFrame) -> DataFrame:
        all_shards = F.explode(F.sequence(F.lit(0), n_shards - 1)).alias("shard")
        by_row = entries.join(
            state["trait", "guess", all_shards], ["trait", "shard"]
        ).groupBy("row")
        by_trait = entries.join(by_row.agg(F.sum("guess").alias("fit")), "row").groupBy(
            "trait"
        )
        joined = state.join(by_trait.agg(F.sum("fit").alias("pull")), "trait")
        return joined.withColumn(
            "product", F.expr("pull + (diagonal - n_rows) * guess")
        )

    return solve_conjugate_gradient(equations, with_product, tolerance)


def _solve_by_broadcast(
    entries: DataFrame, equations: DataFrame, tolerance: float
) -> DataFrame:
    spark = entries.sparkSession
    shared_traits = (
        equations.filter("NOT is_local")["id", "n_rows", "diagonal"]
        .toArrow()
        .sort_by("id")
    )
    ids, n_rows, diagonal = (column.to_numpy() for column in shared_traits.columns)

    def to_dataframe(**columns: np.ndarray) -> DataFrame:
        return spark.createDataFrame(pa.table({"id": ids, **columns}))

    trait_indices = to_dataframe(place=np.arange(len(ids), dtype=np.int32))
    design = _materialize_design_matrix(
        entries, equations.join(trait_indices, "id", "left")
    )
    effects = np.zeros(len(ids))
    direction = np.zeros(len(ids))
    rho = math.inf
    residual = -_pull(design, effects, less_targets=True)
    while np.linalg.norm(residual) > tolerance:
        preconditioned = residual / diagonal
        prev_rho = rho
        rho = residual @ preconditioned
        direction = preconditioned + rho / prev_rho * direction
        product = _pull(design, direction) + (diagonal - n_rows) * direction
        step_size = rho / (direction @ product)
        effects = effects + step_size * direction
        residual = residual - step_size * product
    return equations.join(
        to_dataframe(effect=effects).union(_local_effects(design, effects)), "id"
    )


def _materialize_design_matrix(entries: DataFrame, equations: DataFrame) -> DataFrame:
    """Store rows in packed blocks, co-located by local trait. Rows without one get ``owner`` -1."""

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(filter(len, batches)):
            partition = pa.concat_batches(batches)
            y, owner, inv_diagonal = (
                partition[name].to_numpy() for name in ("y", "owner", "share")
            )
            ids, first_indices, codes = np.unique(
                owner, return_index=True, return_inverse=True
            )
            block = {
                "places": [partition["places"].flatten().to_numpy()],
                "rows": [partition["places"].value_lengths().to_numpy(), codes],
                "targets": [y],
                "owners": [ids, inv_diagonal[first_indices]],
            }
            yield pa.record_batch(
                {name: [pack(columns)] for name, columns in block.items()}
            )

    local_exprs = (
        "if(is_local, id, -1) AS owner",
        "if(is_local, 1 / diagonal, 0d) AS share",
    )
    indexed = join_lookup(
        entries, equations.selectExpr("trait", "place", *local_exprs), ["trait"]
    )
    rows = indexed.groupBy("row").agg(
        F.expr("collect_list(place) AS places"),
        F.expr("coalesce(double(first(y)), 0d) AS y"),
        F.expr("coalesce(max(owner), -1) AS owner"),
        F.expr("coalesce(max(share), 0d) AS share"),
    )
    spark = entries.sparkSession
    n_entries = equations.agg(F.sum("n_rows")).first()[0] or 1
    partition_key = F.expr("if(owner < 0, row, owner)")
    blocks = rows.repartition(
        math.ceil(n_entries / ENTRIES_PER_TASK), partition_key
    ).mapInArrow(
        pack_partition, "places binary, rows binary, targets binary, owners binary"
    )
    design = materialize_in_batches([blocks], create_scratch_folder(spark, "design"))
    return design.coalesce(spark.sparkContext.defaultParallelism)


def _make_block_fitter(
    broadcast_vector: Broadcast, less_targets: bool
) -> Callable[..., Iterator[tuple]]:
    """Build a task function that fits each block's local traits to ``broadcast_vector``'s residuals.

    It yields each entry's trait index and row error, followed by the local trait IDs and effects.
    """

    def fit_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for block in (row for batch in batches for row in batch.to_struct_array()):
            (trait_indices,), (lengths, codes), (ids, inv_diagonal) = (
                unpack(block[name].as_buffer()) for name in ("places", "rows", "owners")
            )
            row_indices = np.arange(len(lengths)).repeat(lengths)
            errors = np.bincount(
                row_indices, broadcast_vector.value.take(trait_indices), len(lengths)
            )
            if less_targets:
                errors = errors - unpack(block["targets"].as_buffer())[0]
            effects = -np.bincount(codes, errors) * inv_diagonal
            yield trait_indices, (errors + effects[codes]).repeat(lengths), ids, effects

    return fit_blocks


def _pull(
    design: DataFrame, guess: np.ndarray, less_targets: bool = False
) -> np.ndarray:
    """Sum the row predictions for each shared trait, subtracting the targets if ``less_targets``."""
    broadcast_vector = design.sparkSession.sparkContext.broadcast(guess)
    n_traits = len(guess)
    fit_blocks = _make_block_fitter(broadcast_vector, less_targets)

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n_traits)
        for trait_indices, errors, *_ in fit_blocks(batches):
            np.add.at(sums, trait_indices, errors)
        for start in range(0, n_traits, _SLICE):
            yield pa.record_batch(
                {"start": [start], "sums": [sums[start:][:_SLICE].tobytes()]}
            )

    def merge_sums(partials: pa.Table) -> pa.Table:
        sums = sum(np.frombuffer(part.as_buffer()) for part in partials["sums"])
        return pa.table({"start": partials["start"][:1], "sums": [sums.tobytes()]})

    schema = "start long, sums binary"
    slices = (
        design.mapInArrow(sum_partition, schema)
        .groupBy("start")
        .applyInArrow(merge_sums, schema)
    )
    packed_sums = b"".join(slices.toArrow().sort_by("start")["sums"].to_pylist())
    broadcast_vector.destroy()
    return np.frombuffer(packed_sums)


def _local_effects(design: DataFrame, shared_effects: np.ndarray) -> DataFrame:
    """Return the ``id`` and ``effect`` of each local trait, given the shared effects."""
    fit_blocks = _make_block_fitter(
        design.sparkSession.sparkContext.broadcast(shared_effects), less_targets=True
    )

    def solve_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *_, ids, local_effects in fit_blocks(batches):
            yield pa.record_batch(
                {"id": ids[ids >= 0], "effect": local_effects[ids >= 0]}
            )

    return design.mapInArrow(solve_partition, "id long, effect double")
