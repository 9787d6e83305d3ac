"""Split texts into super-k-mers: runs of consecutive windows that share a minimiser.

A window's minimiser is the lowest-ranked of its seeds, the shorter word sequences inside it. It is
used as the bucket key, so identical windows are co-located. Adjacent windows usually share a
minimiser, so they can be shuffled as a single string (Li et al. 2013).

A very frequent seed would be a hot key and skew its bucket. Such *crowded* seeds rank last, and a
window with only crowded seeds is bucketed by the hash of all its words. The crowded seeds and the
words that get short codes are estimated from a sample. Identical windows get the same bucket and
encoding under any estimate, so the sample affects shuffle cost but never the results.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachwise.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    ranges,
    run_offsets,
    run_starts,
)
from reachwise.llm.blocks import BLOCK_BYTES, Columns, map_blocks
from reachwise.llm.frequent import most_frequent
from reachwise.llm.word_codes import WordCode
from reachwise.llm.words import Words, sliding_reduce, window_hashes
from reachwise.sources.scratch import materialize, scratch_scope

SAMPLE_BYTES = 2**24
# A seed with at least this many occurrences is crowded: its windows fill roughly one block.
CROWDED_OCCURRENCES = 20_000
# These limits cap the broadcast size at about 20 MB.
MAX_CROWDED_SEEDS = 2**20
MAX_CODED_WORDS = 2**18
MAX_CODED_BYTES = 32

_SAMPLE_BYTES_PER_TASK = 2**13
_LEAST_EVIDENCE = 4
_CROWDED = np.uint64(1 << 63)


@dataclass(frozen=True)
class WindowPartitioner:
    """Assigns each window of ``width`` words to a bucket for counting and encodes it for the shuffle."""

    width: int
    crowded: np.ndarray  # sorted seed hashes
    code: WordCode

    def super_kmers(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, Columns]]:
        """Yield super-k-mers in bounded-size batches of (source text indices, columns)."""
        words = Words.of(texts, fold_case=False)
        windows = words.window_starts(self.width)
        if not len(windows):
            return
        minimisers = self._minimisers(words.hashes())[windows]
        text_indices = words.text_at(windows)
        runs = run_offsets(run_starts(minimisers, text_indices))
        minimisers = minimisers[runs[:-1]]
        text_indices = text_indices[runs[:-1]]
        starts = windows[runs[:-1]]
        ends = windows[runs[1:] - 1] + self.width

        codes, offsets = self.code.pack(words)
        lengths = offsets[ends] - offsets[starts]
        batch_offsets = run_offsets(run_starts(np.cumsum(lengths) // BLOCK_BYTES))
        for batch in map(slice, batch_offsets, batch_offsets[1:]):
            encoded = codes[ranges(offsets[starts[batch]], lengths[batch])]
            yield text_indices[batch], {
                "start_word": starts[batch] - words.offsets[text_indices[batch]],
                "end_word": ends[batch] - words.offsets[text_indices[batch]],
                "bucket": minimisers[batch].astype(np.int32),
                "is_crowded": minimisers[batch] >= _CROWDED,
                "text": binary_array(encoded, lengths_to_offsets(lengths[batch])),
            }

    def _minimisers(self, hashes: np.ndarray) -> np.ndarray:
        seeds = window_hashes(hashes, get_seed_width(self.width))
        ranks = seeds & ~_CROWDED
        if len(self.crowded):
            nearest = self.crowded.take(
                np.searchsorted(self.crowded, seeds), mode="clip"
            )
            ranks[nearest == seeds] |= _CROWDED
        min_ranks = sliding_reduce(
            ranks, self.width - get_seed_width(self.width) + 1, np.minimum
        )
        return np.where(
            min_ranks < _CROWDED,
            min_ranks,
            window_hashes(hashes, self.width) | _CROWDED,
        )


def get_seed_width(width: int) -> int:
    """Return a fifth of the window width, so that each word is shuffled about three times."""
    return max(width // 5, 1)


@scratch_scope()
def plan_routes(
    texts: DataFrame, width: int, n_bytes: int, n_tasks: int
) -> WindowPartitioner:
    """Build a partitioner from sampled word and seed counts, for ``n_bytes`` of text over ``n_tasks``."""

    def count_seeds_and_words(block: pa.RecordBatch) -> Iterator[Columns]:
        words = Words.of(block["text"], fold_case=False)
        seeds = window_hashes(words.hashes(), get_seed_width(width))
        seeds, counts = np.unique(
            seeds[words.window_starts(get_seed_width(width))], return_counts=True
        )
        yield {"word": pa.nulls(len(seeds)), "seed": seeds, "count": counts}
        distinct, counts = words.strings().value_counts().flatten()
        yield {"word": distinct, "seed": pa.nulls(len(distinct)), "count": counts}

    fraction = min(
        max(SAMPLE_BYTES, _SAMPLE_BYTES_PER_TASK * n_tasks) / max(n_bytes, 1), 1.0
    )
    sample = texts.select("text").sample(fraction=fraction, seed=0)
    counts = map_blocks(
        sample, "word binary, seed long, count long", count_seeds_and_words
    ).groupBy("word", "seed")
    counts = materialize(
        counts.agg(F.sum("count").alias("count")).filter("count > 1"), "sample"
    )

    # Each occurrence adds up to ``width`` windows. Keep every seed below 10% of a task's windows.
    words_per_task = n_bytes / 6 / n_tasks
    skew_threshold = max(
        fraction * min(CROWDED_OCCURRENCES, words_per_task / width / 10),
        _LEAST_EVIDENCE,
    )
    seeds = most_frequent(
        counts.filter(f"seed IS NOT NULL AND count >= {skew_threshold}"),
        MAX_CROWDED_SEEDS,
    )
    words = most_frequent(
        counts.filter(F.length("word") <= MAX_CODED_BYTES), MAX_CODED_WORDS
    )
    ranked_words = words.toArrow().sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    hot_seeds = np.sort(seeds.toArrow()["seed"].to_numpy().view(np.uint64))
    return WindowPartitioner(
        width, hot_seeds, WordCode.of(ranked_words["word"].combine_chunks())
    )
