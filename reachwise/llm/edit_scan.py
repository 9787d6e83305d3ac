"""Find strings at edit distance 1 using dynamic programming over a sorted list.

Each query is compared with the entries in order, computing one edit matrix row per character. Rows
for the prefix shared with the previous entry are reused. Once every cell in a row exceeds distance
1, all entries with that prefix are skipped. Only the three cells around the diagonal can be within
distance 1, so each row stores just that band. The scan is vectorized across queries, with each
query tracking its own position.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reachwise.llm.arrays import offsets_to_row_indices, run_offsets

_OVER_MAX_DISTANCE = 2
_PAD_CHARACTER = -1


class SortedStringRanges:
    """Ranges of distinct strings, each sorted in ascending order, delimited by ``range_starts``.

    Strings are padded to the maximum length, so they should have similar lengths.
    """

    def __init__(self, strings: pa.Array, range_starts: np.ndarray):
        self.lengths = pc.utf8_length(strings).to_numpy().astype(np.int64)
        depths = np.arange(self.lengths.max() + 2)
        self.chars = np.full((len(strings), len(depths)), _PAD_CHARACTER, np.int32)
        code_points = "".join(strings.to_pylist()).encode("utf-32-le")
        self.chars[depths < self.lengths[:, None]] = np.frombuffer(
            code_points, np.int32
        )

        # Length of the longest common prefix of each entry and the previous one.
        self.common = np.zeros(len(strings), np.int64)
        self.common[1:] = (self.chars[1:] != self.chars[:-1]).argmax(axis=1)
        self.common[range_starts] = 0
        # Skip table: for each entry and depth, the next entry that differs at or before that depth.
        self.beyond = np.full(self.chars.shape, len(strings), np.int32)
        branch_points = np.nonzero(self.common[1:, None] <= depths)
        self.beyond[branch_points] = branch_points[0] + 1
        self.beyond = np.minimum.accumulate(self.beyond[::-1])[::-1]
        self.ranges = run_offsets(range_starts)

    def neighbours(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, match) index pairs at edit distance 1 within the same range."""
        range_ids = offsets_to_row_indices(self.ranges)[queries]
        entries = self.ranges[range_ids]
        ends = self.ranges[range_ids + 1]
        depths = np.zeros(len(queries), np.int64)
        # Cell c of row d: distance between d characters of the entry and d + c - 1 of the query.
        rows = np.empty((3, *self.chars.shape), np.int8)
        rows[:, :, 0] = [[_OVER_MAX_DISTANCE], [0], [1]]
        while len(queries):
            band = self._next_band(rows[:, queries, depths], queries, entries, depths)
            rows[:, queries, depths + 1] = band
            at_entry_end = depths == self.lengths[entries]
            query_ids = queries[at_entry_end]
            candidate_ids = entries[at_entry_end]
            cells = self.lengths[query_ids] - self.lengths[candidate_ids] + 1
            distances = rows[cells.clip(0, 2), query_ids, depths[at_entry_end]]
            if (is_match := (distances == 1) & (cells >= 0) & (cells <= 2)).any():
                yield query_ids[is_match], candidate_ids[is_match]

            should_advance = at_entry_end | (band.min(axis=0) == _OVER_MAX_DISTANCE)
            entries = np.where(should_advance, self.beyond[entries, depths], entries)
            depths = np.where(
                should_advance, self.common.take(entries, mode="clip"), depths + 1
            )
            active = entries < ends
            queries = queries[active]
            entries = entries[active]
            depths = depths[active]
            ends = ends[active]

    def _next_band(
        self,
        prev_band: np.ndarray,
        queries: np.ndarray,
        entries: np.ndarray,
        depths: np.ndarray,
    ) -> np.ndarray:
        """Compute the next row's band. Cells past the end of a query never affect earlier ones."""
        query_chars = self.chars[queries, depths + np.arange(-1, 2)[:, None]]
        band = prev_band + (query_chars != self.chars[entries, depths])
        band[:2] = np.minimum(band[:2], prev_band[1:] + 1)
        for cell in (1, 2):
            band[cell] = np.minimum(band[cell], band[cell - 1] + 1)
        return np.minimum(band, _OVER_MAX_DISTANCE)
