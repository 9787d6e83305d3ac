"""Size-bounded stratified sampling of labelled texts for classifier training."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachwise.frames import create_local_dataframe

_CELLS_PER_HALVING = 32


def sample_by_label(examples: DataFrame, max_bytes: int) -> DataFrame:
    """Sample whole ``(label, text)`` rows up to ``max_bytes`` of text, split evenly across labels.

    Rows are hashed by text into at most 2,000 buckets (cells) of geometrically decreasing size, and
    each label takes the cells that fit its budget. The sample is independent of partitioning, no
    text is shuffled, and a heavily duplicated text only excludes its own cell. If no cell fits, the
    label falls back to the distinct texts of its smallest cell, which exceeds the budget only if
    it is too small for those few texts. Rows with a null label or a null or empty text are dropped.
    """
    uniform_hash = (F.shiftrightunsigned(F.xxhash64("text"), 2) + 1) / 2.0**62
    valid_df = examples.filter(F.col("label").isNotNull() & (F.col("text") != ""))
    bucketed_df = valid_df.withColumn(
        "cell", F.floor(F.log2(uniform_hash) * _CELLS_PER_HALVING)
    )

    cell_sizes_df = bucketed_df.groupBy("label", "cell").agg(
        F.sum(F.octet_length("text"))
    )
    cells_by_label = defaultdict(list)
    for label, cell, n_bytes in sorted(cell_sizes_df.collect()):
        cells_by_label[label].append((n_bytes, cell))
    selected_cells = {
        label: _select_cells_within_budget(cells, max_bytes / len(cells_by_label))
        for label, cells in cells_by_label.items()
    }

    def filter_by_cells(cell_keys: list[tuple]) -> DataFrame:
        keys_df = create_local_dataframe(
            examples.sparkSession, cell_keys, bucketed_df.select("label", "cell").schema
        )
        return bucketed_df.join(
            F.broadcast(keys_df), keys_df.columns, "left_semi"
        ).select("label", "text")

    sample_df = filter_by_cells(
        [(label, cell) for label, cells in selected_cells.items() for cell in cells]
    )
    fallback_keys = [
        (label, min(cells_by_label[label])[1])
        for label, cells in selected_cells.items()
        if not cells
    ]
    return (
        sample_df.union(filter_by_cells(fallback_keys).distinct())
        if fallback_keys
        else sample_df
    )


def _select_cells_within_budget(
    cells: list[tuple[int, int]], budget_bytes: float
) -> list[int]:
    selected = []
    for n_bytes, cell in cells:
        if n_bytes <= budget_bytes:
            budget_bytes -= n_bytes
            selected.append(cell)
    return selected
