"""Exact and approximate quantiles for groups of any size.

Spark's exact ``percentile`` collects all distinct values of a group in one task. This module uses
counts instead: a histogram on the values' leading bits identifies the cell (bin) containing the
target rank, and the next pass refines only that cell with 20 more bits. A double has 53 significant
bits, so three passes always suffice. Integers up to about 130,000 each get their own cell, so count
columns usually need one pass. Only per-cell aggregates are shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachwise.frames import aggregate_to_rows
from reachwise.functions.statistics import DOUBLE_BITS, round_to_significant_bits
from reachwise.operators.lookup import Lookup
from reachwise.schema import require_columns

DEFAULT_ACCURACY = 10_000

_BITS_PER_PASS = (13, 33, DOUBLE_BITS)
_WHOLE_NUMBER_CELLS = 2**17
_REQUEST = ("fraction", "n_values", "total", "position")


@dataclass(frozen=True)
class RankSearch:
    """A search for order statistics whose first pass has located the cell of each target rank.

    The first-pass statistics can often be reused by other computations to save a scan.
    """

    values: DataFrame
    columns: Sequence[str]
    keys: Sequence[str]
    cells: Lookup

    @classmethod
    def start(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        fractions: Sequence[float],
        keys: Sequence[str] = (),
        position: Column | None = None,
    ) -> "RankSearch":
        """Scan the input once to locate the cell of each ``position``, per group and column.

        ``position`` is zero-based and may reference the keys, ``fraction``, ``n_values`` and
        ``n_negative``. It defaults to the quantile position, ``fraction * (n_values - 1)``.
        """
        position = F.expr("fraction * (n_values - 1)") if position is None else position
        values = _values(df, columns, keys)
        cells = _locate_initial_cells(values, [*keys, "_column"], fractions, position)
        # Without grouping keys, the result is bounded: one numeric row per column and fraction.
        return cls(
            values, columns, keys, Lookup.of(cells) if keys else Lookup.bounded(cells)
        )

    def brackets(self) -> DataFrame:
        """Return ``n_values``, ``total`` and the first-pass bounds per group, column and fraction.

        The value at ``floor(position)`` is in ``[low, high]``, and both bounds occur in the data.
        """
        cells = self.cells.frame
        bounds = map(F.expr, ["_low AS low", "_high AS high"])
        cells = cells.coalesce(1) if cells.isLocal() else cells
        return cells.select(*self.keys, _column_name(self.columns), *_REQUEST, *bounds)

    def values_around(self, fraction: float | None = None) -> Lookup:
        """Find the sorted value at ``floor(position)`` (``lower``) and the next one (``upper``).

        At the last position, ``upper`` equals ``lower``. If ``fraction`` is given, all other
        fractions are skipped.
        """
        group_keys = [*self.keys, "_column"]
        request_keys = [*group_keys, *_REQUEST]
        is_unresolved = "lower IS NULL OR upper IS NULL"
        # Later passes return no more rows than the first, whose size has already been checked.
        make_lookup = Lookup.bounded if self.cells.frame.isLocal() else Lookup.of
        result = self.cells
        if fraction is not None:
            result = result.narrowed(
                lambda df: df.filter(F.col("fraction") == fraction)
            )
        for bits in _BITS_PER_PASS[1:]:
            pending = result.narrowed(lambda df: df.filter(is_unresolved))
            if pending.frame.isEmpty():
                break
            joined_df = pending.attach_to(self.values, group_keys, "inner")
            candidates = joined_df.filter("_value BETWEEN _low AND _high")
            refined_cells = _histogram(
                candidates,
                [*request_keys, "_rank", "_beyond"],
                round_to_significant_bits("_value", bits),
            )
            resolved_df = result.frame.filter(f"NOT ({is_unresolved})")
            result = make_lookup(
                _select_rank_cell(refined_cells, request_keys).unionByName(resolved_df)
            )

        output_columns = [
            _column_name(self.columns),
            "fraction",
            "n_values",
            "position",
            "lower",
            "upper",
        ]
        return result.narrowed(lambda df: df.select(*self.keys, *output_columns))

    def quantiles(
        self, fraction: float | None = None, scale: Callable[[str], Column] = F.col
    ) -> Lookup:
        """Finish the search and interpolate, giving the same rows as the ``quantiles`` function."""
        interpolated = "lower + (position - floor(position)) * (upper - lower)"
        quantile = f"if(lower = upper OR position = floor(position), lower, {interpolated}) AS quantile"
        output_columns = [
            *self.keys,
            "column_name",
            "fraction",
            "n_values",
            F.expr(quantile),
        ]
        scaled_bounds = {bound: scale(bound) for bound in ("lower", "upper")}
        bounds = self.values_around(fraction)
        return bounds.narrowed(
            lambda df: df.withColumns(scaled_bounds).select(*output_columns)
        )


def quantiles(
    df: DataFrame,
    columns: Sequence[str],
    fractions: Sequence[float],
    keys: Sequence[str] = (),
    accuracy: int | None = None,
    scale: Callable[[str], Column] = F.col,
) -> Lookup:
    """Compute ``n_values`` and ``quantile`` per group, ``column_name`` and ``fraction``.

    Quantiles are exact by default, interpolated linearly at position ``fraction * (n - 1)``. With
    ``accuracy``, they are approximated in one pass with a rank error of at most ``n / accuracy``.
    An increasing ``scale`` function, such as a logarithm, gives the quantiles of the scaled values.
    Nulls, NaNs and rows with a null key are ignored; groups with no values are omitted.
    """
    if not all(0 <= fraction <= 1 for fraction in fractions):
        raise ValueError(f"Fractions lie between 0 and 1, unlike {list(fractions)}")
    if accuracy is not None:
        estimates = estimated_quantiles(df, columns, fractions, keys, accuracy)
        return Lookup.of(estimates.withColumn("quantile", scale("quantile")))
    return RankSearch.start(df, columns, fractions, keys).quantiles(scale=scale)


def estimated_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    fractions: Sequence[float],
    keys: Sequence[str] = (),
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Approximate the output of ``quantiles`` using one mergeable sketch per group and column."""
    fractions_sql = _array_literal_sql(fractions)
    grouped = _values(df, columns, keys).groupBy(*keys, "_column")
    estimates = grouped.agg(
        F.expr("count(*) AS n_values"),
        F.expr(f"percentile_approx(_value, {fractions_sql}, {accuracy}) AS _estimates"),
    )
    pairs = F.inline(F.expr(f"arrays_zip({fractions_sql}, _estimates)")).alias(
        "fraction", "quantile"
    )
    return estimates.select(*keys, _column_name(columns), "n_values", pairs)


def estimate_medians(
    df: DataFrame, columns: Sequence[str], accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """Return one row per column with the exact ``n_values`` and ``approx_median`` (null if empty)."""
    require_columns(df, columns)
    values = {column: f"nanvl(double(`{column}`), NULL)" for column in columns}
    estimates = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.expr(f"count({value}) AS n_values"),
            F.expr(f"percentile_approx({value}, 0.5d, {accuracy}) AS approx_median"),
        )
        for column, value in values.items()
    ]
    return aggregate_to_rows(df, estimates)


def values_around(
    df: DataFrame,
    columns: Sequence[str],
    fractions: Sequence[float],
    keys: Sequence[str],
    position: Column,
) -> Lookup:
    """Run a full ``RankSearch`` for the ``lower`` and ``upper`` values at each ``position``."""
    return RankSearch.start(df, columns, fractions, keys, position).values_around()


def _values(df: DataFrame, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Unpivot the columns to long format so that one scan covers all of them."""
    require_columns(df, [*keys, *columns])
    casts_sql = ", ".join(f"double(`{column}`)" for column in columns)
    unpivoted_df = df.select(
        *keys, F.expr(f"posexplode(array({casts_sql})) AS (_column, _value)")
    )
    return unpivoted_df.dropna()


def _locate_initial_cells(
    values: DataFrame,
    group_keys: Sequence[str],
    fractions: Sequence[float],
    position: Column,
) -> DataFrame:
    """Locate each target position's cell, computing the group sizes it needs in the same pass."""
    # Both terms of the cell key are monotonic, so their sum is too, with the boundaries of both.
    integer_cell = F.expr(f"floor(least(greatest(_value, 0), {_WHOLE_NUMBER_CELLS}))")
    group_window = _cumulative_window_sql(group_keys, "UNBOUNDED FOLLOWING")
    terms = {
        "n_values": "_size",
        "n_negative": "if(_high < 0, _size, 0)",
        "total": "_sum",
    }
    cells = (
        _histogram(
            values,
            group_keys,
            round_to_significant_bits("_value", _BITS_PER_PASS[0]) + integer_cell,
        )
        .withColumns(
            {
                name: F.expr(f"sum({term}) {group_window}")
                for name, term in terms.items()
            }
        )
        .selectExpr("*", f"explode({_array_literal_sql(fractions)}) AS fraction")
        .withColumn("position", position)
        .selectExpr("*", "floor(position) AS _rank", "double(NULL) AS _beyond")
    )
    return _select_rank_cell(cells, [*group_keys, *_REQUEST])


def _histogram(
    values: DataFrame, group_keys: Sequence[str], cell_key: Column
) -> DataFrame:
    """Compute each cell's ``_size``, ``_sum``, minimum (``_low``) and maximum (``_high``).

    ``_before`` counts the group's values in lower cells. ``_next`` is the smallest value of the
    following cell.
    """
    aggregates = (
        "count(*) _size",
        "sum(_value) _sum",
        "min(_value) _low",
        "max(_value) _high",
    )
    cells = values.groupBy(*group_keys, cell_key.alias("_cell")).agg(
        *map(F.expr, aggregates)
    )
    return cells.selectExpr(
        "*",
        f"sum(_size) {_cumulative_window_sql(group_keys, 'CURRENT ROW')} - _size AS _before",
        f"lead(_low) OVER ({_cell_window_spec(group_keys)}) AS _next",
    )


def _cell_window_spec(group_keys: Sequence[str]) -> str:
    return (
        f"PARTITION BY {', '.join(f'`{name}`' for name in group_keys)} ORDER BY _cell"
    )


def _cumulative_window_sql(group_keys: Sequence[str], frame_end: str) -> str:
    return f"OVER ({_cell_window_spec(group_keys)} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"


def _select_rank_cell(cells: DataFrame, request_keys: Sequence[str]) -> DataFrame:
    """Select the cell containing ``_rank`` and make ``_rank`` relative to that cell.

    ``_beyond`` carries the smallest value above the cell between passes. ``lower`` and ``upper``
    stay null until they can be determined from the cell's bounds.
    """

    def value_at(rank: str) -> str:
        return f"""CASE WHEN {rank} = _size THEN coalesce(_beyond, _high)
                        WHEN {rank} = 0 OR _low = _high THEN _low
                        WHEN {rank} = _size - 1 THEN _high END"""

    target_cells = cells.filter(
        "_rank >= _before AND _rank < _before + _size"
    ).selectExpr(
        *(f"`{name}`" for name in request_keys),
        "_size",
        "_low",
        "_high",
        "_rank - _before AS _rank",
        "coalesce(_next, _beyond) AS _beyond",
    )
    return target_cells.selectExpr(
        "*", f"{value_at('_rank')} lower", f"{value_at('_rank + 1')} upper"
    )


def _column_name(columns: Sequence[str]) -> Column:
    return F.get(F.lit(list(columns)), "_column").alias("column_name")


def _array_literal_sql(fractions: Sequence[float]) -> str:
    return f"array({', '.join(f'{float(fraction)}d' for fraction in fractions)})"
