"""PartEnum signatures: sets that meet a similarity threshold always share one (Arasu et al. 2006).

*Bands.* Sets are assigned to bands by the bit length of their size. A pair is matched in the band
of its smaller set, so each set also emits signatures in every lower band that could contain a
match. Within a band, the Jaccard threshold gives a bound ``k`` on a pair's Hamming distance, the
number of shingles in only one of the two sets.

*Partition.* The shingle domain is hashed into groups, and each group into three parts.

*Enumeration.* Each combination of two of a group's three parts gives a signature, a hash of the
set's shingles in those parts. A mismatch on one of a group's signatures implies at least one
differing shingle, and a mismatch on all three implies at least two. For a matching pair, the
implied distance cannot exceed ``k``.

There are more groups than this bound requires, so a set can drop its least selective signatures,
such as empty or boilerplate-only ones. As in prefix filtering, all sets in a band rank signatures
the same way and keep the top ones, so both sets of a matching pair keep their highest-ranked shared
signature. The ranking affects only the number of candidates, never which matches are found.
"""

from fractions import Fraction

import numpy as np

from reachwise.llm.arrays import mix, lengths_to_offsets, offsets_to_row_indices, ranges
from reachwise.llm.shingles import ShingleSets

PARTS = 3

_SPARE_GROUPS = 1.5
_MIN_GROUPS = 8
# Shingle counts are capped at this value when scoring a signature's selectivity.
_RARE_SHINGLE_WEIGHT = 7


def compute_signatures(
    sets: ShingleSets, is_common: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each selected signature's set index, its hash, and whether it has no rare shingles."""
    set_indices, bands, n_groups, max_distances = _assign_size_bands(
        sets.sizes, threshold
    )
    part_offsets = lengths_to_offsets(n_groups * PARTS)
    sizes = sets.sizes[set_indices]
    shingle_indices = ranges(sets.offsets[set_indices], sizes)
    shingles = sets.shingles[shingle_indices]
    parts = (shingles >> 32).view(np.int64) * np.repeat(n_groups * PARTS, sizes) >> 32
    parts += np.repeat(part_offsets[:-1], sizes)

    sums = np.zeros(part_offsets[-1], np.uint64)
    np.add.at(sums, parts, shingles)
    n_shingles = _sum_other_parts(np.bincount(parts, minlength=len(sums)))
    n_rare = _sum_other_parts(
        np.bincount(parts[~is_common[shingle_indices]], minlength=len(sums))
    )
    scores = np.minimum(n_rare, _RARE_SHINGLE_WEIGHT) * (
        _RARE_SHINGLE_WEIGHT + 1
    ) + np.minimum(n_shingles, _RARE_SHINGLE_WEIGHT)

    selected = _select_top_signatures(
        scores.astype(np.uint8), part_offsets, max_distances
    )
    rows = np.searchsorted(part_offsets, selected, "right") - 1
    salts = mix((selected - part_offsets[rows]) << 8 | bands[rows])
    return (
        set_indices[rows],
        mix(_sum_other_parts(sums)[selected] + salts),
        n_rare[selected] == 0,
    )


def _assign_size_bands(
    sizes: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Return the set index, band, group count and distance bound ``k`` per (set, band) pair."""

    def max_distance(smaller_size: np.ndarray) -> np.ndarray:
        return (
            smaller_size
            * (threshold.denominator - threshold.numerator)
            // threshold.numerator
        )

    min_match_sizes = -(-sizes * threshold.numerator // threshold.denominator)
    max_band, min_band = (
        np.frexp(size)[1].astype(np.int64) for size in (sizes, min_match_sizes)
    )
    n_bands = np.where(sizes > 0, max_band - min_band + 1, 0)
    set_indices = offsets_to_row_indices(lengths_to_offsets(n_bands))
    bands = ranges(min_band, n_bands)
    max_sizes = 2**bands - 1
    n_groups = np.maximum(
        np.ceil((max_distance(max_sizes) + 1) / 2 * _SPARE_GROUPS), _MIN_GROUPS
    )
    return (
        set_indices,
        bands,
        n_groups.astype(np.int64),
        max_distance(np.minimum(sizes[set_indices], max_sizes)),
    )


def _sum_other_parts(part_values: np.ndarray) -> np.ndarray:
    """For each part, sum the values of the other two parts in its group."""
    first, second, third = part_values.reshape(-1, PARTS).T
    return np.column_stack([second + third, first + third, first + second]).ravel()


def _select_top_signatures(
    scores: np.ndarray, offsets: np.ndarray, max_distances: np.ndarray
) -> np.ndarray:
    """Select each row's signatures by descending score until any matching set must share one.

    Ties are broken by position. A group's highest- and lowest-ranked signatures each add one to the
    distance implied by mismatching them all.
    """
    a, b, c = scores.reshape(-1, PARTS).T
    is_middle = np.column_stack(
        [(a >= b) != (a >= c), (a >= b) == (b >= c), (a >= c) != (b >= c)]
    )
    rows = offsets_to_row_indices(offsets)
    sort_keys = (rows << 8 | ~scores) << 32 | np.arange(len(scores))
    ranked = np.sort(sort_keys) & 0xFFFFFFFF
    implied_distances = lengths_to_offsets(~is_middle.ravel()[ranked])
    return ranked[
        implied_distances[:-1]
        <= (implied_distances[offsets[:-1]] + max_distances)[rows]
    ]
