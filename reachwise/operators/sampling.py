"""Reproducible random splits, folds and samples with exact sizes.

Each row's random draw is a hash of its values; duplicates after the first also hash in their copy
number. Results therefore depend only on the data and the seed, while duplicates still follow a
hypergeometric distribution across splits, as if the rows were permuted individually. Split
boundaries are placed at exact ranks of the draws, which are found without a global sort.
"""

import math
import random
from bisect import bisect_right
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reachwise.frames import create_local_dataframe, constant_group_key
from reachwise.functions.randomness import random_bits, uniform
from reachwise.operators.lookup import Lookup, join_lookup, computed
from reachwise.operators.ranking import with_running_sums
from reachwise.operators.repeats import distinct_hashes
from reachwise.schema import SEED, require_columns
from reachwise.session import get_task_count
from reachwise.sources.scratch import materialize

COPY_NUMBER = "copy_number"
COPIES_PER_TASK = 100_000
# A bucket containing a cut point is subdivided until it has at most this many draws to rank.
ROWS_AT_CUT = 100_000

_BITS_PER_PASS = 10
_DRAW_BITS = 64
_SAMPLE_BITS = 13

# Takes the ``_size`` of each ``_stratum`` and the total row count; adds the cut points' ``_ranks``.
_CutRanks = Callable[[DataFrame, int], DataFrame]


def add_copy_numbers(frame: DataFrame) -> DataFrame:
    """Add ``copy_number``, a zero-based index among duplicates that makes every row unique.

    Duplicates are counted map-side and then exploded again. To avoid skew, heavily duplicated rows
    are first split into blocks and repartitioned, so that no single task generates all the copies.
    """
    counts = frame.groupBy(*frame.columns).agg(F.expr("count(*) AS _copies"))
    regular = counts.filter(f"_copies <= {COPIES_PER_TASK}").selectExpr(
        "*", "0L AS _first"
    )
    skewed = counts.filter(f"_copies > {COPIES_PER_TASK}").selectExpr(
        "*", f"explode(sequence(0L, _copies - 1, {COPIES_PER_TASK}L)) AS _first"
    )
    blocks = regular.unionByName(
        skewed.repartition(get_task_count(frame.sparkSession), *skewed.columns)
    )
    copy_numbers = f"sequence(_first, least(_first + {COPIES_PER_TASK}, _copies) - 1)"
    return blocks.select(
        *frame.columns, F.expr(f"explode({copy_numbers}) AS {COPY_NUMBER}")
    )


def add_row_ids(frame: DataFrame, id_column: str = "post_id") -> DataFrame:
    """Prepend a unique, deterministic ID built from each row's content hash and copy number."""
    row_json = F.to_json(
        F.struct(*(F.col(name).cast("string") for name in frame.columns))
    )
    row_id = F.concat_ws("-", F.substring(F.sha2(row_json, 256), 1, 32), COPY_NUMBER)
    return add_copy_numbers(frame).select(row_id.alias(id_column), *frame.columns)


def sample_rows(frame: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, or return all rows if there are fewer.

    The seed determines which ranks are sampled, and only the buckets containing them are sorted.
    """
    with_draws = frame.withColumn("_draw", uniform(frame.columns, seed, "sample"))
    bucketed = with_draws.withColumn("_cell", F.floor(F.col("_draw") * 2**_SAMPLE_BITS))
    bucket_sizes = sorted(bucketed.groupBy("_cell").count().collect())
    offsets = [0, *accumulate(n_rows for _, n_rows in bucket_sizes)]
    ranks_by_bucket: dict[int, list[int]] = {}
    for rank in random.Random(seed).sample(range(offsets[-1]), min(size, offsets[-1])):
        index = bisect_right(offsets, rank) - 1
        ranks_by_bucket.setdefault(bucket_sizes[index][0], []).append(
            rank - offsets[index]
        )

    schema = StructType.fromDDL("_cell long, _ranks array<long>")
    rank_lookup = create_local_dataframe(
        frame.sparkSession, ranks_by_bucket.items(), schema
    )
    candidates = join_lookup(bucketed, rank_lookup, ["_cell"], "inner")
    counts = candidates.groupBy(*candidates.columns).agg(F.expr("count(*) AS _copies"))
    bucket_window = Window.partitionBy("_cell").orderBy("_draw", *frame.columns)
    matching_ranks = (
        "explode(filter(_ranks, rank -> rank >= _up_to - _copies AND rank < _up_to))"
    )
    ranked = counts.withColumn("_up_to", F.sum("_copies").over(bucket_window))
    return ranked.withColumn("_rank", F.expr(matching_ranks)).select(*frame.columns)


def split_train_test(
    frame: DataFrame, train_percent: float = 70, seed: int = SEED
) -> DataFrame:
    """Add ``dataset``: ``train`` for ``floor(n * train_percent / 100)`` rows, else ``test``."""
    if not 0 < train_percent < 100:
        raise ValueError(
            f"The train percentage lies strictly between 0 and 100: {train_percent}"
        )

    def add_cut_ranks(sizes: DataFrame, n_rows: int) -> DataFrame:
        return sizes.withColumn(
            "_ranks", F.lit([math.floor(n_rows * (train_percent / 100))])
        )

    return _with_dataset_labels(
        _assign_stratified_parts(frame, [], 2, add_cut_ranks, seed)
    )


def split_stratified(
    frame: DataFrame, label: str, test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add ``dataset``: ``test`` for ``ceil(n * test_fraction)`` rows, stratified by ``label``."""
    require_columns(frame, [label])
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"The test fraction lies strictly between 0 and 1: {test_fraction}"
        )

    def add_cut_ranks(sizes: DataFrame, n_rows: int) -> DataFrame:
        n_train = n_rows - math.ceil(n_rows * Fraction(str(test_fraction)))
        return allocate_quotas(sizes, n_train, n_rows).withColumn(
            "_ranks", F.array("_quota")
        )

    return _with_dataset_labels(
        _assign_stratified_parts(frame, [label], 2, add_cut_ranks, seed)
    )


def assign_folds(
    frame: DataFrame, keys: Sequence[str] = (), n_folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Add a one-based ``fold`` column. Within each group, fold sizes differ by at most one."""
    require_columns(frame, keys)
    if n_folds < 2:
        raise ValueError(f"There are at least two folds, not {n_folds}")

    def add_cut_ranks(sizes: DataFrame, _: int) -> DataFrame:
        # The stratum is a seeded hash, so it randomizes which folds get an extra row.
        rank = f"(_size * cut + pmod(_stratum, {n_folds})) DIV {n_folds}"
        return sizes.selectExpr(
            "*", f"transform(sequence(1, {n_folds - 1}), cut -> {rank}) _ranks"
        )

    assigned = _assign_stratified_parts(frame, keys, n_folds, add_cut_ranks, seed)
    return assigned.withColumn("fold", F.col("_part") + 1).drop("_part")


def allocate_quotas(sizes: DataFrame, places: int, total: int) -> DataFrame:
    """Add an integer ``_quota`` per ``_stratum``, proportional to ``_size`` (largest remainder)."""
    numerator = f"cast(_size AS decimal(19)) * {places}"
    shares = sizes.selectExpr(
        "*",
        f"{numerator} DIV {total} AS _whole",
        f"{numerator} % {total} AS _rest",
        "1 AS _one",
    )
    bucket = F.struct(-F.col("_rest"), F.shiftright("_stratum", 56))
    ranked = with_running_sums(shares, [], bucket, ["_stratum"], ["_whole", "_one"])
    quota = f"_whole + int(_one_so_far <= {places} - _whole_total) AS _quota"
    return ranked.selectExpr(*sizes.columns, quota)


def _with_dataset_labels(frame: DataFrame) -> DataFrame:
    return frame.withColumn("dataset", F.expr("if(_part = 0, 'train', 'test')")).drop(
        "_part"
    )


def _assign_stratified_parts(
    frame: DataFrame,
    keys: Sequence[str],
    n_parts: int,
    add_cut_ranks: _CutRanks,
    seed: int,
) -> DataFrame:
    """Add ``_part``, the number of the stratum's cut points at or below the row's random draw."""
    draw = random_bits(frame.columns, seed, "split")
    stratum = (
        random_bits(keys, seed, "stratum")
        if keys
        else constant_group_key(frame.columns[0])
    )
    with_draws, draws = _assign_unique_draws(
        frame.withColumns({"_stratum": stratum, "_draw": draw})
    )
    sizes = computed(draws.groupBy("_stratum").agg(F.expr("count(*) AS _size")))
    n_rows, max_size = (
        n or 0 for n in sizes.selectExpr("sum(_size)", "max(_size)").first()
    )
    cut_points = _draws_at_ranks(draws, add_cut_ranks(sizes, n_rows), max_size)
    cut_flags = (f"if(get(_cuts, {cut}) <= _draw, 1, 0)" for cut in range(n_parts - 1))
    part = F.expr(" + ".join(cut_flags)).alias("_part")
    return join_lookup(with_draws, cut_points, ["_stratum"]).select(
        *frame.columns, part
    )


def _assign_unique_draws(frame: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows, each with a unique ``_draw``, and a materialized table of strata and draws.

    If the duplicate draws are few enough to broadcast, only their rows are shuffled for numbering.
    """
    distinct_draws = materialize(
        distinct_hashes(frame, "_draw", along="_stratum"), "draws"
    )
    duplicates = Lookup.of(distinct_draws.filter("is_repeated").select("_draw"))
    unique_draws = distinct_draws.filter("NOT is_repeated").select("_stratum", "_draw")
    if duplicates.frame.isEmpty():
        return frame, unique_draws

    candidates = (
        duplicates.attach_to(frame, ["_draw"], "left_semi")
        if duplicates.small
        else frame
    )
    salted_draw = F.expr(
        f"if({COPY_NUMBER} = 0, _draw, xxhash64(_draw, {COPY_NUMBER}))"
    )
    salted = materialize(
        add_copy_numbers(candidates).withColumn("_draw", salted_draw).drop(COPY_NUMBER),
        "copies",
    )
    if not duplicates.small:
        return salted, salted.select(*unique_draws.columns)
    unique_rows = duplicates.attach_to(frame, ["_draw"], "left_anti")
    return unique_rows.unionByName(salted), unique_draws.union(
        salted.select(*unique_draws.columns)
    )


def _draws_at_ranks(draws: DataFrame, ranks: DataFrame, max_size: int) -> DataFrame:
    """Return each stratum's ``_cuts``, the draws at its zero-based ``_ranks``.

    Draws are bucketed by their leading bits and counted. Only buckets containing a requested rank
    are subdivided, and only the draws in the final buckets are sorted.
    """
    bits = 0
    buckets = Lookup.of(ranks.selectExpr("_stratum", "0L AS _cell", "_ranks"))
    while max_size > ROWS_AT_CUT and bits + _BITS_PER_PASS < _DRAW_BITS:
        buckets = Lookup.of(
            _cells_with_ranks(
                _filter_to_cells(draws, buckets, bits), bits + _BITS_PER_PASS
            )
        )
        bits = bits + _BITS_PER_PASS
        max_size = buckets.frame.agg(F.max("_size")).first()[0] or 0
    cut_draws = _cells_with_ranks(
        _filter_to_cells(draws, buckets, bits).repartition("_stratum"), _DRAW_BITS
    )
    cuts_expr = "flatten(collect_list(array_repeat(_cell, size(_ranks)))) AS _cuts"
    return cut_draws.groupBy("_stratum").agg(F.expr(cuts_expr))


def _filter_to_cells(draws: DataFrame, buckets: Lookup, bits: int) -> DataFrame:
    return buckets.attach_to(draws, ["_stratum"], "inner").filter(
        F.col("_cell") == _cell(bits)
    )


def _cells_with_ranks(draws: DataFrame, bits: int) -> DataFrame:
    """Return the sub-buckets of each ``_cell`` that contain its ``_ranks``, with relative ranks."""
    sub_buckets = draws.groupBy(
        "_stratum", "_cell", "_ranks", _cell(bits).alias("_finer")
    ).count()
    running_count = F.sum("count").over(
        Window.partitionBy("_stratum", "_cell").orderBy("_finer")
    )
    relative_ranks = "transform(_ranks, rank -> rank - _up_to + count)"
    matching_ranks = (
        f"filter({relative_ranks}, rank -> rank >= 0 AND rank < count) AS _ranks"
    )
    columns = ("_stratum", "_finer AS _cell", "count AS _size", matching_ranks)
    return (
        sub_buckets.withColumn("_up_to", running_count)
        .selectExpr(*columns)
        .filter("size(_ranks) > 0")
    )


def _cell(bits: int) -> Column:
    return F.shiftright("_draw", _DRAW_BITS - bits) if bits else F.lit(0)
