"""Detect periodic word runs (tandem repeats) with online sparse dynamic programming over diagonals.

In a text's word-level self-match matrix, a run of period q is a sequence of consecutive matches on
the diagonal at lag q. Words are scanned once, from left to right. Each earlier occurrence of a word
increments the match length at its lag. A diagonal closes on a mismatch and immediately emits a run
if it is long enough. Only active diagonals are stored.

Checking every occurrence would take quadratic time. These rules prune most without missing a run:

- Every run has a minimum number of consecutive matches, so an occurrence counts only if its
  preceding context also matches.
- A run with a long period covers a long span of its diagonal, so few words need a long lookback. A
  diagonal found late is backfilled with its earlier matches, and opens only once they span a period.
- Multiples of an active period are skipped.

This leaves a logarithmic number of diagonals active at any word (Crochemore and Rytter 1995).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachwise.llm.arrays import GOLDEN_GAMMA, list_array, mix, offsets_to_row_indices
from reachwise.llm.blocks import Columns, with_computed_columns
from reachwise.llm.documents import normalize_text
from reachwise.llm.words import Words, window_hashes

MIN_WORDS = 6
MIN_REPEATS = 4

_RUN_FIELDS = ("start", "length", "period")
_OUTPUT_SCHEMA = """n_words long, runs array<struct<start long, length long, period long>>,
             n_dropped long, collapsed_text string"""


def find_runs(
    docs: DataFrame,
    text_col: str = "text",
    min_words: int = MIN_WORDS,
    min_repeats: int = MIN_REPEATS,
) -> DataFrame:
    """Add each text's periodic ``runs``, and the text with each run collapsed to a single period.

    Words are split on ASCII whitespace. A run is a maximal span in which words ``period`` apart are
    identical. It has no smaller period, and its ``length`` is at least ``min_words`` words and
    ``min_repeats`` periods. Runs may overlap and are sorted by ``start`` (a zero-based word index),
    then by period. ``collapsed_text`` drops the words after the first period of each run and joins
    the rest with single spaces. ``n_dropped`` counts the dropped words and ``n_words`` all words.

    Null and empty texts have no words and collapse to the empty string. Long texts are not
    truncated. Rows are processed independently without a shuffle, so duplicates get equal results.
    Existing columns with the output names are overwritten, and empty input returns no rows.
    """
    if min_repeats < 3:
        raise ValueError("A run repeats its period at least three times")
    process_block = partial(
        _find_runs_in_block, min_words=min_words, min_repeats=min_repeats
    )
    return with_computed_columns(
        docs, _OUTPUT_SCHEMA, process_block, normalize_text(text_col)
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the first run with the highest exact length-to-period ratio, or null if none exist."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_more_repeats, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_more_repeated)


def _find_runs_in_block(texts: pa.Array, min_words: int, min_repeats: int) -> Columns:
    words = Words.of(texts, fold_case=False)
    unsorted_runs = np.fromiter(
        _MatchMatrices(words, min_words, min_repeats).runs(), (np.int64, 3)
    )
    starts, lengths, periods = unsorted_runs[
        np.lexsort((unsorted_runs[:, 2], unsorted_runs[:, 0]))
    ].T
    keep_mask = words.outside(starts + periods, starts + lengths)
    relative_starts = starts - words.offsets[words.text_at(starts)]
    runs = pa.StructArray.from_arrays([relative_starts, lengths, periods], _RUN_FIELDS)
    return {
        "n_words": words.counts,
        "runs": list_array(np.searchsorted(starts, words.offsets), runs),
        "n_dropped": np.diff(
            np.searchsorted(np.flatnonzero(~keep_mask), words.offsets)
        ),
        "collapsed_text": words.joined(keep_mask),
    }


class _MatchMatrices:
    """Self-match matrices for a block of texts. Word positions are relative to the block."""

    def __init__(self, words: Words, min_words: int, min_repeats: int):
        self.words = words
        self.min_words = min_words
        self.min_repeats = min_repeats
        self.context = min(
            self._matches_needed(lag) for lag in range(1, max(min_words, 1) + 1)
        )
        ids = words.ids()
        hashes = mix(ids)
        powers = np.cumprod(np.full(len(ids), GOLDEN_GAMMA))
        self.previous = self._link_occurrences(hashes)
        self.ids = memoryview(ids)
        self.powers = memoryview(powers)
        self.sums = memoryview(np.cumsum(np.append(np.uint64(0), hashes * powers)))

    def runs(self) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, length, period)`` for each run as soon as the scan passes its end."""
        ids = self.ids
        previous = memoryview(self.previous)
        repeat_positions = np.flatnonzero(self.previous >= 0)
        text_starts = self.words.offsets[self.words.text_at(repeat_positions)]
        active: dict[int, int] = {}
        end = 0
        for pos, text_start in zip(
            memoryview(repeat_positions), memoryview(text_starts)
        ):
            for lag, match_length in list(active.items()):
                if pos == end and ids[pos - lag] == ids[pos]:
                    active[lag] = match_length + 1
                else:
                    yield from self._ended(lag, active.pop(lag), end)
            end = pos + 1
            # One of any q consecutive positions has a lowest set bit above q / 2, so its lookback
            # covers lag q.
            lookback = min(
                2 * ((end - text_start) & (text_start - end)) + self.context,
                (end - text_start) // 2,
            )
            prev_pos = previous[pos]
            while prev_pos >= pos - lookback:
                if (lag := pos - prev_pos) not in active and self._is_new_period(
                    lag, end, active
                ):
                    active[lag] = self._matches_before(lag, text_start, end)
                prev_pos = previous[prev_pos]
        for lag, match_length in active.items():
            yield from self._ended(lag, match_length, end)

    def _matches_needed(self, lag: int) -> int:
        return max(self.min_words, self.min_repeats * lag) - lag

    def _ended(
        self, lag: int, match_length: int, end: int
    ) -> Iterator[tuple[int, int, int]]:
        if match_length >= self._matches_needed(lag):
            yield end - match_length - lag, match_length + lag, lag

    def _link_occurrences(self, hashes: np.ndarray) -> np.ndarray:
        """Map each word to the previous position in its text with the same context hash, or -1."""
        starts = self.words.window_starts(self.context)
        text_indices = offsets_to_row_indices(self.words.offsets)[starts]
        contexts = window_hashes(hashes, self.context)[starts]
        # Pack the position into the low bits so that a plain sort keeps occurrences in order.
        shift = len(starts).bit_length()
        sorted_keys = np.sort(
            contexts >> shift << shift | np.arange(len(starts), dtype=np.uint64)
        )
        order = (sorted_keys & (2**shift - 1)).view(np.int64)
        contexts = sorted_keys >> shift
        is_repeat = (contexts[1:] == contexts[:-1]) & (
            text_indices[order[1:]] == text_indices[order[:-1]]
        )
        last_positions = starts[order] + self.context - 1
        previous = np.full(len(hashes), -1)
        previous[last_positions[1:][is_repeat]] = last_positions[:-1][is_repeat]
        return previous

    def _is_new_period(self, lag: int, end: int, active: dict[int, int]) -> bool:
        """Check by rolling hash whether the last ``lag`` words match the ``lag`` words before them.

        Returns False if they only repeat a shorter active period.
        """
        for period, match_length in active.items():
            if lag % period == 0 and match_length + period >= lag:
                return False
        prefix_sums, middle = self.sums, end - lag
        shifted_hash = (prefix_sums[middle] - prefix_sums[middle - lag]) * self.powers[
            lag - 1
        ]
        return (prefix_sums[end] - prefix_sums[middle] - shifted_hash) % 2**64 == 0

    def _matches_before(self, lag: int, text_start: int, end: int) -> int:
        pos = end - 1
        while pos - lag >= text_start and self.ids[pos] == self.ids[pos - lag]:
            pos -= 1
        return end - 1 - pos
