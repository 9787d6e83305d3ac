"""Grouping of rare spelling variants under their canonical form.

Two words at edit distance 1 match outside the half in which they first differ. The vocabulary is
therefore blocked into sorted *ranges* of words that match outside one half, and each word is
compared only within its own ranges (see ``edit_scan``). A range too large for one task, e.g. when a
third of all words share a prefix, is split recursively. Each pair belongs to exactly one range, so
tasks can count a word's neighbours and pick the best without materializing the pairs.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachwise.frames import union_all
from reachwise.llm.arrays import run_offsets, run_starts
from reachwise.llm.blocks import Columns, map_partitions
from reachwise.llm.documents import normalize_text
from reachwise.llm.edit_scan import SortedStringRanges
from reachwise.operators.lookup import Lookup
from reachwise.session import get_task_count
from reachwise.sources.scratch import ScratchSlot, keeps_only_result, materialize

LATIN_WORD = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 6
MIN_COUNT = 5
DOMINANCE = 5
WORDS_PER_RANGE = 5_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Blocking key: words in a range share a ``frame``, the characters before ``low`` and from ``high`` on.
_RANGE = ("low", "high", "frame")


def count_words(
    docs: DataFrame, text_col: str = "text", pattern: str = LATIN_WORD
) -> DataFrame:
    """Return each ``word`` that matches ``pattern`` after lowercasing A to Z, with its count ``n``.

    Null and empty texts have no words, long texts are not truncated, and duplicate rows are counted
    each time. Other columns are ignored, and empty input returns no rows.
    """
    lowercased = F.translate(normalize_text(text_col), _UPPER, _UPPER.lower())
    words_df = docs.select(
        F.explode(F.regexp_extract_all(lowercased, F.lit(pattern), 0)).alias("word")
    )
    return words_df.groupBy("word").agg(F.count("*").alias("n"))


@keeps_only_result
def group_variants(
    counts: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance: float = DOMINANCE,
) -> DataFrame:
    """Group the spelling variants in the output of ``count_words``.

    Returns one row per word with at least ``min_length`` code points and ``min_count`` occurrences.
    ``n_near`` counts the other eligible words that differ by one inserted, deleted or substituted
    code point. The most frequent of them, with ties broken by code point order, is the word's
    ``form`` if ``form_n`` is at least ``dominance`` times ``n``; otherwise both are null. ``root``
    is the canonical form reached by following ``form`` transitively, and identifies the group.

    Rows with a null word or count are dropped, and counts of duplicate words are summed. Long words
    are not truncated. Other columns are ignored, and empty input returns no rows.
    """
    if dominance <= 1 or min_count < 1:
        raise ValueError(
            "Forms could loop unless dominance exceeds 1 and min_count is positive"
        )
    totals_df = counts.groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    is_eligible = (F.length("word") >= max(min_length, 1)) & (F.col("n") >= min_count)
    vocabulary = materialize(totals_df.filter(is_eligible), "vocabulary")

    best_neighbour = F.min(
        F.when(F.col("n_near") > 0, F.struct(-F.col("near_n"), "near", "near_n"))
    )
    per_word = _count_neighbours(vocabulary).groupBy("word", "n")
    per_word = per_word.agg(
        F.sum("n_near").alias("n_near"), best_neighbour.alias("best")
    )
    form = F.when(F.col("best.near_n") >= dominance * F.col("n"), F.col("best"))
    forms_df = per_word.withColumns({"form": form["near"], "form_n": form["near_n"]})
    forms_df = materialize(forms_df.drop("best"), "forms")
    resolved_df = forms_df.join(
        _resolve_canonical_forms(forms_df.dropna(subset="form")), "word", "left"
    )
    return resolved_df.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _count_neighbours(vocabulary: DataFrame) -> DataFrame:
    """Return the neighbour count ``n_near`` and best neighbour ``near`` per word and range."""
    entries_df = union_all(_build_range_entries(vocabulary))
    partitioned_df = entries_df.repartition(
        get_task_count(entries_df.sparkSession), *_RANGE
    ).withColumns(
        {
            "rest": F.expr("substr(word, low + 1, length(word) - length(frame))"),
            "scale": F.expr("ceil(log2(greatest(high - low, 16)))"),
        }
    )
    return map_partitions(
        partitioned_df.sortWithinPartitions("scale", *_RANGE, "rest"),
        "word string, n long, n_near long, near string, near_n long",
        lambda batches: map(_count_neighbours_in_batch, _rebatch_by_range(batches)),
    )


def _build_range_entries(vocabulary: DataFrame) -> Iterator[DataFrame]:
    """Yield the entries of all ranges, indexing each word by its length and its length minus one."""
    entries_df = vocabulary.selectExpr(
        "*", "0 AS low", "explode(array(length(word), length(word) - 1)) AS high"
    ).selectExpr("*", "high AS size")
    midpoint_sql = "int((low + high) DIV 2)"
    halves_sql = f"""if(high - low > 1, array(array(low, {midpoint_sql}), array({midpoint_sql}, high)),
                    array(array(low, high)))"""
    while True:
        entries_df = entries_df.selectExpr(
            "word", "n", "size", f"explode({halves_sql}) AS half"
        ).selectExpr(
            "* EXCEPT (half)",
            "half[0] AS low",
            "half[1] AS high",
            "concat(left(word, half[0]), right(word, size - half[1])) AS frame",
        )
        range_sizes_df = entries_df.filter("high - low > 1").groupBy(*_RANGE).count()
        oversized_ranges = Lookup.of(
            range_sizes_df.filter(F.col("count") > WORDS_PER_RANGE).drop("count")
        )
        yield oversized_ranges.attach_to(entries_df, _RANGE, "left_anti")
        if oversized_ranges.frame.isEmpty():
            return
        entries_df = materialize(
            oversized_ranges.attach_to(entries_df, _RANGE, "left_semi"), "long-ranges"
        )


def _rebatch_by_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted entries so that no range is split and very long words get separate batches."""
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        last_range_start = run_offsets(_range_starts(rows))[-2]
        carryover = [rows[last_range_start:]]
        scale_offsets = run_offsets(
            run_starts(rows["scale"].to_numpy()[:last_range_start])
        )
        yield from (
            rows[start:end] for start, end in zip(scale_offsets, scale_offsets[1:])
        )
    yield from carryover


def _range_starts(rows: pa.RecordBatch) -> np.ndarray:
    return run_starts(
        *(rows[name].dictionary_encode().indices.to_numpy() for name in _RANGE)
    )


def _count_neighbours_in_batch(rows: pa.RecordBatch) -> Columns:
    sorted_ranges = SortedStringRanges(rows["rest"], _range_starts(rows))
    high = rows["high"].to_numpy()
    is_longer = sorted_ranges.lengths > high - rows["low"].to_numpy()
    ends_word = high == rows["size"].to_numpy()
    frequency_order = pc.sort_indices(
        rows, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    ranks = np.argsort(frequency_order)
    n_near = np.zeros(len(rows), np.int64)
    best_ranks = np.full(len(rows), len(rows) - 1)

    def record_neighbours(
        word_indices: np.ndarray, neighbour_indices: np.ndarray
    ) -> None:
        np.add.at(n_near, word_indices, 1)
        np.minimum.at(best_ranks, word_indices, ranks[neighbour_indices])

    for queries, matches in sorted_ranges.neighbours(np.flatnonzero(~is_longer)):
        # Pairs whose first mismatch comes after this range's half are counted in a later range.
        first_mismatch = (
            sorted_ranges.chars[queries] != sorted_ranges.chars[matches]
        ).argmax(axis=1)
        in_range = (first_mismatch < sorted_ranges.lengths[queries]) | ends_word[
            queries
        ]
        record_neighbours(queries[in_range], matches[in_range])
        record_neighbours(
            matches[in_range & is_longer[matches]],
            queries[in_range & is_longer[matches]],
        )
    best_neighbours = rows.take(frequency_order[best_ranks])
    neighbour_columns = {
        "n_near": n_near,
        "near": best_neighbours["word"],
        "near_n": best_neighbours["n"],
    }
    return {"word": rows["word"], "n": rows["n"], **neighbour_columns}


def _resolve_canonical_forms(forms_df: DataFrame) -> DataFrame:
    """Resolve each ``word`` to its root form by pointer jumping, doubling the hops on each pass."""
    slot = ScratchSlot("roots")
    links_df = forms_df.select("word", F.col("form").alias("root"))
    while True:
        next_hop_lookup = Lookup.stored(links_df.toDF("root", "further"))
        joined_df = slot.store(next_hop_lookup.attach_to(links_df, ["root"]))
        links_df = joined_df.select("word", F.coalesce("further", "root").alias("root"))
        if joined_df.dropna(subset="further").isEmpty():
            return links_df
