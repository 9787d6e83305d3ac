"""Detect benchmark contamination in training data and remove the affected spans or documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachwise.llm.arrays import list_array, ranges, run_offsets, run_starts
from reachwise.llm.blocks import Columns, share, temp_column_name, with_computed_columns
from reachwise.llm.documents import normalize_text
from reachwise.llm.spans import (
    SPAN_FIELDS,
    SPAN_ARRAY_TYPE,
    empty_spans,
    remove_spans,
    count_span_words,
)
from reachwise.llm.words import ALPHANUMERIC, Words, window_hashes
from reachwise.sources.scratch import materialize

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
# Maximum benchmark text per broadcast. Its lookup tables are about ten times as large.
BROADCAST_TEXT_BYTES = 16 * 2**20

_FILTER_BITS = 22
_LAYOUT = f"n_words long, hit_spans {SPAN_ARRAY_TYPE}, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
    text_col: str = "text",
    broadcast_text_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with a benchmark of ``item_id, text`` rows.

    Words are runs of ASCII letters, digits and characters from other scripts, with A to Z
    lowercased. Each item is split into sliding windows of ``window_words`` words; a shorter item
    forms a single window. The window hashes are broadcast, every document window is looked up, and
    each hit is verified word by word. Documents are never shuffled. A benchmark larger than
    ``broadcast_text_bytes`` is broadcast in chunks, with one scan per chunk.

    Adds ``n_words``; ``hit_spans``, the merged spans of matching windows; ``n_hit``, the number of
    words in those spans; ``item_ids``, the distinct matching item ids as sorted strings; and
    ``contaminated``, true if there are hits covering at least ``min_hit_percent`` of the words.

    Null and empty texts have no words, so such documents are clean and such items match nothing. An
    item with a null id produces hits but is omitted from ``item_ids``. Long texts are not
    truncated, all rows are kept, including duplicates, and existing columns with the same name as
    an output column are overwritten. If ``docs`` is empty, so is the result.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    empty_hits = {
        "hit_spans": empty_spans(),
        "item_ids": F.array().cast("array<string>"),
    }
    annotated = docs.withColumns(empty_hits)
    for chunk_index, items in enumerate(
        _split_benchmark(benchmark, broadcast_text_bytes)
    ):
        if chunk_index:
            # Materialize the previous scan so that no task needs two benchmark chunks at once.
            annotated = materialize(annotated, "contamination")
        annotated = _match_benchmark_windows(
            annotated, text_col, BenchmarkWindows(items, window_words)
        )
    n_hit = F.col("n_hit")
    return annotated.withColumn(
        "n_hit", count_span_words(F.col("hit_spans"))
    ).withColumn(
        "contaminated",
        (n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words")),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    text_col: str = "text",
    **options,
) -> DataFrame:
    """Drop contaminated ``"documents"``, or remove all matching ``"spans"`` from the texts.

    The result has the columns of ``docs``. See ``find_contamination`` for options and edge cases.
    """
    if remove not in ("documents", "spans"):
        raise ValueError('remove must be "documents" or "spans"')
    nested = docs.select(F.struct("*").alias("row"))
    annotated = find_contamination(
        nested, benchmark, text_col=f"row.{text_col}", **options
    )
    if remove == "documents":
        return annotated.filter(~F.col("contaminated")).select("row.*")
    cleaned = remove_spans(F.col(f"row.{text_col}"), F.col("hit_spans"))
    return annotated.select(
        F.col("row").withField(text_col, cleaned).alias("row")
    ).select("row.*")


class BenchmarkWindows:
    """The word windows (n-grams) of a benchmark chunk, with one hash index per window width."""

    def __init__(self, items: list[tuple[str | None, str]], window_words: int):
        self.item_ids = pa.array([item_id for item_id, _ in items], pa.string())
        words = Words.of(
            pa.array([text for _, text in items], pa.large_string()), ALPHANUMERIC
        )
        strings, hashes = words.strings(), words.hashes()
        widths = np.minimum(words.counts, window_words)
        self.sets = []
        for width in np.unique(widths[widths > 0]).tolist():
            width_mask = widths == width
            starts = ranges(
                words.offsets[:-1][width_mask], words.counts[width_mask] - width + 1
            )
            self.sets.append(
                _WindowIndex(strings, hashes, starts, words.text_at(starts), width)
            )

    def scan(self, texts: pa.Array, previous_spans: pa.Array) -> Columns:
        """Find the matching items for each text and merge their spans with ``previous_spans``."""
        words = Words.of(texts, ALPHANUMERIC)
        strings, hashes = words.strings(), words.hashes()
        flat_spans = previous_spans.flatten()
        first_word = words.offsets[pc.list_parent_indices(previous_spans).to_numpy()]
        starts = [first_word + flat_spans.field("start_word").to_numpy()]
        ends = [first_word + flat_spans.field("end_word").to_numpy()]
        text_item_pairs = [np.zeros(0, np.int64)]
        for index in self.sets:
            positions, window_ids = index.find(words, strings, hashes)
            starts.append(positions)
            ends.append(positions + index.width)
            text_item_pairs.append(index.items_of(words.text_at(positions), window_ids))
        text_indices, item_indices = np.divmod(
            np.unique(np.concatenate(text_item_pairs)), 2**32
        )
        item_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return {
            "n_words": words.counts,
            "hit_spans": _merge_spans(
                words, np.concatenate(starts), np.concatenate(ends)
            ),
            "item_ids": list_array(item_offsets, self.item_ids.take(item_indices)),
        }


class _WindowIndex:
    """Maps distinct windows of one width to their items via a bitmap filter and sorted hashes."""

    def __init__(self, strings, word_hashes, starts, item_indices, width: int):
        self.strings, self.width = strings, width
        hashes = window_hashes(word_hashes, width)[starts]
        order = np.argsort(hashes)
        hashes = hashes[order]
        starts = starts[order]
        self.items = item_indices[order]
        is_new = run_starts(hashes)
        is_new[1:] |= ~self._equal(strings, starts[1:], starts[:-1])
        self.item_offsets = run_offsets(is_new)
        self.hashes = hashes[is_new]
        self.starts = starts[is_new]
        self.shift = 64 - min(len(hashes).bit_length() + 6, _FILTER_BITS)
        self.filter = np.zeros(2 ** (64 - self.shift), bool)
        self.filter[hashes >> self.shift] = True

    def find(self, words: Words, strings, word_hashes) -> tuple[np.ndarray, np.ndarray]:
        """Return the word position and window id of each verified match."""
        positions = words.window_starts(self.width)
        hashes = window_hashes(word_hashes, self.width)[positions]
        is_candidate = self.filter[(hashes >> self.shift).view(np.int64)]
        first = np.searchsorted(self.hashes, hashes[is_candidate])
        n_equal = np.searchsorted(self.hashes, hashes[is_candidate], "right") - first
        positions = np.repeat(positions[is_candidate], n_equal)
        window_ids = ranges(first, n_equal)
        is_match = self._equal(strings, positions, self.starts[window_ids])
        return positions[is_match], window_ids[is_match]

    def items_of(self, text_indices: np.ndarray, window_ids: np.ndarray) -> np.ndarray:
        """Return the (text, item) index pairs sharing a window, packed as ``text << 32 | item``."""
        text_indices, window_ids = np.divmod(
            np.unique(text_indices << 32 | window_ids), 2**32
        )
        first = self.item_offsets[window_ids]
        n_items = self.item_offsets[window_ids + 1] - first
        return (
            np.repeat(text_indices, n_items) << 32 | self.items[ranges(first, n_items)]
        )

    def _equal(
        self, strings: pa.Array, positions: np.ndarray, benchmark_positions: np.ndarray
    ) -> np.ndarray:
        is_equal = np.ones(len(positions), bool)
        for offset in range(self.width):
            words_equal = pc.equal(
                strings.take(positions + offset),
                self.strings.take(benchmark_positions + offset),
            )
            is_equal &= words_equal.to_numpy(zero_copy_only=False)
        return is_equal


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> Iterator[list[tuple]]:
    """Yield chunks of items of at most ``max_bytes``. An oversized item gets its own chunk.

    Always yields at least one chunk, which may be empty.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), normalize_text("text").alias("text")
    )
    sized_items = items.withColumn(
        "size", F.octet_length(F.concat_ws(" ", "item_id", "text"))
    )
    chunk, remaining_bytes = [], max_bytes
    for item_id, text, size in sized_items.filter(
        F.col("text") != ""
    ).toLocalIterator():
        if chunk and size > remaining_bytes:
            yield chunk
            chunk, remaining_bytes = [], max_bytes
        chunk.append((item_id, text))
        remaining_bytes -= size
    yield chunk


def _match_benchmark_windows(
    docs: DataFrame, text_col: str, windows: BenchmarkWindows
) -> DataFrame:
    broadcast_windows = share(docs.sparkSession, windows)
    previous_ids_col = temp_column_name()
    annotated = with_computed_columns(
        docs.withColumn(previous_ids_col, F.col("item_ids")),
        _LAYOUT,
        lambda texts, spans: broadcast_windows.value.scan(texts, spans),
        normalize_text(text_col),
        F.col("hit_spans"),
    )
    merged_ids = F.sort_array(
        F.array_union(previous_ids_col, F.array_compact("item_ids"))
    )
    return annotated.withColumn("item_ids", merged_ids).drop(previous_ids_col)


def _merge_spans(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Merge adjacent or overlapping word spans within each text."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    text_indices = words.text_at(starts)
    is_start = run_starts(text_indices)
    is_start[1:] |= starts[1:] > max_ends[:-1]
    text_indices = text_indices[is_start]
    starts = starts[is_start]
    ends = max_ends[run_offsets(is_start)[1:] - 1]
    first_word = words.offsets[text_indices]
    first_byte = words.text_offsets[text_indices]
    fields = [
        starts - first_word,
        ends - first_word,
        words.starts[starts] - first_byte,
        words.ends[ends - 1] - first_byte,
    ]
    spans = pa.StructArray.from_arrays(fields, SPAN_FIELDS)
    return list_array(
        np.searchsorted(text_indices, np.arange(len(words.offsets))), spans
    )
