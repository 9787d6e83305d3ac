"""Estimate standard errors of the weights with the Poisson bootstrap.

When sampling n of n rows with replacement, each row's count is approximately Poisson(1) and nearly
independent of the others. Each task can therefore resample its own rows, and all refits share one
scan. Distinct rows are shuffled once to number their duplicates; after that, only the per-refit
sums are shuffled.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachwise.operators.linear import weights_from_moments
from reachwise.operators.lookup import Lookup, join_lookup
from reachwise.operators.moments import (
    PAIRS,
    SUM_COLUMNS,
    VARIABLES,
    select_regression_variables,
    group_moments,
    moments_from_sums,
)
from reachwise.operators.sampling import add_copy_numbers
from reachwise.schema import (
    COUNT_COLUMNS,
    MIN_SAMPLES,
    SEED,
    SEGMENT_COLUMNS,
    WEIGHT_COLUMNS,
    extend_schema,
)

REFITS = 200

# The increment and the mixing steps (shift, multiplier) of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIXING_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))
_DRAWS_PER_WORD = 4
# Sized so that a block's random draws fit in the CPU cache.
_BLOCK_ROWS = 128


def bootstrap_weights(
    posts: DataFrame,
    keys: Sequence[str] = SEGMENT_COLUMNS,
    target: str = "reach_log",
    *,
    refits: int = REFITS,
    seed: int = SEED,
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """Return the ``weight`` and its bootstrap ``std_error`` per fitted group and ``metric``."""
    moments_lookup = Lookup.of(
        group_moments(posts, keys, target).where(f"n_samples >= {min_samples}")
    )
    samples_df = add_copy_numbers(select_regression_variables(posts, keys, target))
    centered_df = moments_lookup.attach_to(samples_df, keys, "inner").select(
        *keys,
        F.xxhash64(F.lit(seed), *samples_df.columns).alias("row_seed"),
        *(F.expr(f"{v} - mean_{v} AS {v}") for v in VARIABLES),
    )
    grouped_sums = _compute_resampled_sums(centered_df, list(keys), refits).groupBy(
        *keys, "refit"
    )
    moments_df = moments_from_sums(
        grouped_sums.agg(*(F.expr(f"sum({c}) AS {c}") for c in SUM_COLUMNS))
    )
    grouped_refits = weights_from_moments(
        moments_df, keys, target, min_samples=1
    ).groupBy(*keys)
    std_errors_df = grouped_refits.agg(
        *(F.expr(f"stddev_samp({name}) AS {name}_error") for name in WEIGHT_COLUMNS)
    )

    weights_df = weights_from_moments(moments_lookup.frame, keys, target, min_samples)
    stack_args = ", ".join(
        f"'{metric}', n_samples, {name}, {name}_error"
        for metric, name in zip(COUNT_COLUMNS, WEIGHT_COLUMNS)
    )
    return join_lookup(std_errors_df, weights_df, keys, "inner").select(
        *keys,
        F.expr(f"stack(3, {stack_args}) AS (metric, n_samples, weight, std_error)"),
    )


def _compute_resampled_sums(df: DataFrame, keys: list[str], refits: int) -> DataFrame:
    """Compute Poisson-weighted partial sums per Arrow batch, group and refit."""
    poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    inverse_cdf = np.searchsorted(
        poisson_cdf, (np.arange(2**16) + 0.5) / 2**16
    ).astype(np.uint8)
    counters = np.arange(1, math.ceil(refits / _DRAWS_PER_WORD) + 1, dtype=np.uint64)
    sum_fields = ", ".join(f"{name} double" for name in SUM_COLUMNS)
    schema = extend_schema(df.select(*keys), f"refit int, {sum_fields}")

    # Nested functions are pickled by value, so executors do not need this package installed.
    def draw_poisson_counts(seeds: np.ndarray) -> np.ndarray:
        state = seeds[:, None] + counters * np.uint64(_GOLDEN_GAMMA)
        for shift, multiplier in _MIXING_STEPS:
            state = (state ^ (state >> np.uint64(shift))) * np.uint64(multiplier)
        return inverse_cdf.take(state.view(np.uint16))[:, :refits].astype(float)

    def resample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, group in batch.dropna().groupby(keys):
                seeds = group["row_seed"].to_numpy().view(np.uint64)
                values = {v: group[v].to_numpy() for v in VARIABLES}
                products = (values[v] * values[w] for v, w in PAIRS)
                terms = np.array([np.ones(len(group)), *values.values(), *products])
                blocks = (
                    slice(start, start + _BLOCK_ROWS)
                    for start in range(0, len(group), _BLOCK_ROWS)
                )
                sums = sum(
                    terms[:, block] @ draw_poisson_counts(seeds[block])
                    for block in blocks
                )
                yield pd.DataFrame(
                    dict(zip(schema.names, [*key, range(refits), *sums]))
                )

    # Sort so that each batch contains few groups and emits few partial sums.
    return df.sortWithinPartitions(F.hash(*keys)).mapInPandas(resample, schema)
