"""Score posts with a model and calibrate the scores to the target's scale."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reachwise.frames import aggregate_to_rows
from reachwise.functions.statistics import round_to_significant_bits
from reachwise.functions.weights import weighted_sum
from reachwise.operators.forests import SegmentForests
from reachwise.operators.lookup import join_lookup, computed
from reachwise.operators.quantiles import RankSearch, quantiles
from reachwise.operators.ranges import Range
from reachwise.operators.sampling import sample_rows
from reachwise.schema import (
    FEATURE_COLUMNS,
    SEED,
    SEGMENT_COLUMNS,
    SLOPE_COLUMNS,
    WEIGHT_COLUMNS,
    require_columns,
)

SCORE_COLUMN = "predicted_engagement_score"
COEFFICIENTS = ("alpha", "beta", "gamma")
CALIBRATION_SAMPLE_SIZE = 100
# A target's expected range spans its 1st to 99th percentile.
EXPECTED_RANGE_QUANTILES = (0.01, 0.99)

# Eight buckets per power of two, so fewer than 35,000 buckets cover all doubles.
_CELL_BITS = 4


@dataclass(frozen=True)
class EngagementModel:
    """A weights table and, optionally, the random forests it was derived from."""

    weights: DataFrame
    forests: SegmentForests | None = None

    def __post_init__(self) -> None:
        require_columns(self.weights, _coefficient_columns(self.weights))

    def target(self) -> str:
        """Return the name of the target column."""
        return self._label("target_col", "reach_log")

    def family(self) -> str:
        """Return the model type, ``linear`` or ``rf``."""
        return self._label("model_type", "linear")

    def score(
        self, posts: DataFrame, keys: Sequence[str] = SEGMENT_COLUMNS
    ) -> DataFrame:
        """Score posts with their segment's forest, falling back to its stored weights."""
        scored = score_linear(posts, self.weights, keys)
        if self.forests is None:
            return scored
        predicted = self.forests.predict(scored, "_by_forest")
        return predicted.withColumn(
            SCORE_COLUMN, F.coalesce("_by_forest", SCORE_COLUMN)
        ).drop("_by_forest")

    def _label(self, column: str, legacy_default: str) -> str:
        row = column in self.weights.columns and self.weights.first()
        return row[column] if row else legacy_default


@dataclass(frozen=True)
class ScoreSpread:
    """Approximate distributions of scores and actuals from the first pass of a ``RankSearch``.

    For each quantile, the brackets of all groups are merged into a bounded number of coarse buckets.
    """

    actual: str
    scores: list[list[Row]]
    actuals: list[list[Row]]

    @classmethod
    def of(cls, search: RankSearch, actual_col: str) -> "ScoreSpread":
        bucket_keys = (
            "column_name",
            "fraction",
            round_to_significant_bits("low", _CELL_BITS),
        )
        buckets = (
            search.brackets()
            .groupBy(*bucket_keys)
            .agg(
                F.expr("sum(n_values) AS n"),
                F.expr("sum(total) AS total"),
                F.expr("sum(floor(position) + 1) AS n_up_to"),
                F.expr("sum(n_values - floor(position)) AS n_from"),
                F.expr("min(low) AS low"),
                F.expr("max(high) AS high"),
            )
        )
        by_fraction = {SCORE_COLUMN: defaultdict(list), actual_col: defaultdict(list)}
        for row in buckets.collect():
            by_fraction[row.column_name][row.fraction].append(row)
        return cls(
            actual_col,
            *(list(by_fraction[name].values()) for name in (SCORE_COLUMN, actual_col)),
        )

    def offset(self, scored: DataFrame, sample_size: int | None = None) -> float:
        """Compute the same ``score_offset`` as ``align_to_actual``, usually without an extra scan.

        The brackets give lower bounds on the number of actuals on each side of the mean score.
        The data is scanned for the mean score's exact rank only if those bounds are inconclusive.
        """
        if not self.scores or not self.actuals:
            return 0.0
        score_buckets = self.scores[0]
        actual_buckets = self.actuals[0]
        n_values = sum(row.n for row in actual_buckets)
        mean_score = math.fsum(row.total for row in score_buckets) / sum(
            row.n for row in score_buckets
        )
        n_below = max(
            sum(row.n_up_to for row in buckets if row.high < mean_score)
            for buckets in self.actuals
        )
        n_above = max(
            sum(row.n_from for row in buckets if row.low > mean_score)
            for buckets in self.actuals
        )
        if _counts_confirm_in_range(
            n_values, n_below, n_above
        ) or _is_in_expected_range(scored, self.actual, mean_score):
            return 0.0
        mean_actual = math.fsum(row.total for row in actual_buckets) / n_values
        return _compute_score_offset(
            scored, self.actual, mean_actual - mean_score, sample_size
        )

    def bounds(self, offset: float) -> Range:
        """Return the min and max across actuals and shifted scores, using quantiles 0 and 1."""
        distributions = ((self.scores, offset), (self.actuals, 0.0))
        bucket_shifts = (
            (row, shift)
            for dist, shift in distributions
            for buckets in dist
            for row in buckets
        )
        edges = [
            edge + shift for row, shift in bucket_shifts for edge in (row.low, row.high)
        ]
        return Range(min(edges, default=None), max(edges, default=None))


def scoring_coefficients(
    weights: DataFrame, keys: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Select ``alpha``, ``beta``, ``gamma`` and ``intercept`` from either weights table schema.

    The coefficients are the raw slopes. The legacy schema has none, so its relative weights are
    used instead, with an intercept of 0.
    """
    source_columns = _coefficient_columns(weights)
    require_columns(weights, [*keys, *source_columns])
    aliases = zip([*source_columns, "0d"], [*COEFFICIENTS, "intercept"])
    return weights.select(
        *keys, *(F.expr(f"{source} AS {name}") for source, name in aliases)
    )


def score_linear(
    posts: DataFrame, weights: DataFrame, keys: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Add the linear score and ``has_model``. Both are 0 where the segment has no weights."""
    require_columns(posts, [*keys, *FEATURE_COLUMNS])
    entry = f"struct({', '.join(COEFFICIENTS)}, intercept, 1 AS has_model)"
    unique_entry = (
        f"if(count(*) = 1, first({entry}), raise_error('A segment has weights twice'))"
    )
    models = (
        scoring_coefficients(weights, keys)
        .groupBy(*keys)
        .agg(F.expr(f"{unique_entry} entry"))
    )
    joined = join_lookup(posts, models.select(*keys, "entry.*"), keys).fillna(
        {"has_model": 0}
    )
    linear_score = weighted_sum(COEFFICIENTS, FEATURE_COLUMNS, start="intercept")
    score = F.when(F.expr("has_model = 1"), linear_score).otherwise(0.0)
    return joined.select(*posts.columns, score.alias(SCORE_COLUMN), "has_model")


def compute_expected_range(posts: DataFrame, target: str) -> Range:
    """Return the percentile range of ``target`` in which a model's mean score should fall."""
    quantiles_df = quantiles(posts, [target], EXPECTED_RANGE_QUANTILES).frame
    bounds = dict(quantiles_df.select("fraction", "quantile").collect())
    return Range(*(bounds.get(fraction) for fraction in EXPECTED_RANGE_QUANTILES))


def describe_targets(posts: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Return one row per target with its non-null count, expected range and mean."""
    quantiles_df = quantiles(posts, targets, EXPECTED_RANGE_QUANTILES).frame
    bounds = {
        (row.column_name, row.fraction): row.quantile for row in quantiles_df.collect()
    }
    target_stats = [
        F.struct(
            F.lit(target).alias("target_col"),
            F.count(target).alias("n_rows"),
            *(
                F.lit(bounds.get((target, fraction))).cast("double").alias(name)
                for fraction, name in zip(
                    EXPECTED_RANGE_QUANTILES, ["range_low", "range_high"]
                )
            ),
            F.avg(target).alias("mean_value"),
        )
        for target in targets
    ]
    return aggregate_to_rows(posts, target_stats)


def calibration_sample(
    scored: DataFrame,
    actual_col: str,
    size: int = CALIBRATION_SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Return a reproducible sample with its mean residual (actual - score) as ``score_offset``."""
    sample = computed(sample_rows(scored, size, seed))
    mean_residual = sample.selectExpr(f"avg(`{actual_col}` - {SCORE_COLUMN})").first()[
        0
    ]
    return sample.withColumn("score_offset", F.lit(mean_residual).cast("double"))


def align_scale(
    scored: DataFrame,
    expected: Range,
    actual_col: str | None = None,
    sample_size: int | None = None,
) -> DataFrame:
    """Shift scores by a constant ``score_offset`` if their mean is strictly outside ``expected``.

    The offset aligns the mean score with the mean of ``actual_col``, over all rows or a sample.
    Without actuals, the mean score is shifted to the midpoint of the range.
    """
    mean_score, mean_actual = scored.agg(
        F.avg(SCORE_COLUMN), F.avg(actual_col or SCORE_COLUMN)
    ).first()
    if (
        mean_score is None
        or expected.low is None
        or expected.low <= mean_score <= expected.high
    ):
        return shift_scores(scored, 0.0)
    if actual_col is None:
        return shift_scores(scored, (expected.low + expected.high) / 2 - mean_score)
    return shift_scores(
        scored,
        _compute_score_offset(
            scored, actual_col, mean_actual - mean_score, sample_size
        ),
    )


def align_to_actual(
    scored: DataFrame, actual_col: str, sample_size: int | None = None
) -> DataFrame:
    """Calibrate scores like ``align_scale``, using the expected range of ``actual_col``.

    No percentiles are computed. The scan for the means also builds a coarse histogram of actuals.
    A second scan finds the mean score's exact rank only if the histogram is inconclusive.
    """
    buckets = (
        scored.groupBy(round_to_significant_bits(actual_col, _CELL_BITS))
        .agg(
            F.count(SCORE_COLUMN).alias("n_scores"),
            F.sum(SCORE_COLUMN).alias("scores"),
            F.count(actual_col).alias("n"),
            F.sum(F.col(actual_col).cast("double")).alias("total"),
            F.min(actual_col).alias("low"),
            F.max(actual_col).alias("high"),
        )
        .collect()
    )
    actual_buckets = [row for row in buckets if row.n]
    n_scores = sum(row.n_scores for row in buckets)
    n_values = sum(row.n for row in actual_buckets)
    if not n_scores or not n_values:
        return shift_scores(scored, 0.0)
    mean_score = math.fsum(row.scores or 0 for row in buckets) / n_scores
    mean_actual = math.fsum(row.total for row in actual_buckets) / n_values

    n_below = sum(row.n for row in actual_buckets if row.high < mean_score)
    n_above = sum(row.n for row in actual_buckets if row.low > mean_score)
    if _counts_confirm_in_range(n_values, n_below, n_above) or _is_in_expected_range(
        scored, actual_col, mean_score
    ):
        return shift_scores(scored, 0.0)
    return shift_scores(
        scored,
        _compute_score_offset(
            scored, actual_col, mean_actual - mean_score, sample_size
        ),
    )


def shift_scores(scored: DataFrame, offset: float) -> DataFrame:
    """Add ``offset`` to every score and record it in ``score_offset``."""
    return scored.withColumns(
        {SCORE_COLUMN: F.col(SCORE_COLUMN) + offset, "score_offset": F.lit(offset)}
    )


def _counts_confirm_in_range(n_values: int, n_below: int, n_above: int) -> bool:
    """Check whether the minimum counts below and above a value prove it is in the expected range."""
    low_rank, high_rank = (
        fraction * (n_values - 1) for fraction in EXPECTED_RANGE_QUANTILES
    )
    return low_rank <= n_below - 1 and n_values - n_above <= high_rank


def _is_in_expected_range(
    scored: DataFrame, actual_col: str, mean_score: float
) -> bool:
    actual = F.col(actual_col)
    n_values, n_below, n_at_or_below, max_below, min_above = (
        scored.dropna(subset=actual_col)
        .agg(
            F.count("*"),
            F.count_if(actual < mean_score),
            F.count_if(actual <= mean_score),
            F.max(F.when(actual < mean_score, actual)),
            F.min(F.when(actual > mean_score, actual)),
        )
        .first()
    )
    # Find the first and last rank at which the sorted, interpolated actuals equal the mean score.
    first_rank, last_rank = n_below, n_at_or_below - 1
    if 0 < n_below == n_at_or_below < n_values:
        first_rank = last_rank = (
            n_below - 1 + (mean_score - max_below) / (min_above - max_below)
        )
    low_rank, high_rank = (
        fraction * (n_values - 1) for fraction in EXPECTED_RANGE_QUANTILES
    )
    return low_rank <= last_rank and first_rank <= high_rank


def _compute_score_offset(
    scored: DataFrame, actual_col: str, global_offset: float, sample_size: int | None
) -> float:
    if sample_size is None:
        return global_offset
    pairs = scored.select(actual_col, SCORE_COLUMN).dropna()
    return calibration_sample(pairs, actual_col, sample_size).first().score_offset


def _coefficient_columns(weights: DataFrame) -> tuple[str, ...]:
    return (
        (*SLOPE_COLUMNS, "intercept")
        if SLOPE_COLUMNS[0] in weights.columns
        else WEIGHT_COLUMNS
    )
