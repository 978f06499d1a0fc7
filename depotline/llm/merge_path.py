"""Align two tokenizations of the same bytes using merge-path partitioning (Odeh et al., 2012).

Merging the two sorted lists of token end offsets traces a path through the grid of all token pairs,
and the cells on that path are the overlapping pairs. Binary searches along evenly spaced diagonals
find where the path crosses them. This splits the path into partitions of equal work, regardless of
token sizes. The partitions are independent, so they are processed together with vectorized operations.
"""

from typing import NamedTuple

import numpy as np

STEPS_PER_PARTITION = 64


class Overlaps(NamedTuple):
    """The zero-based token indices and group index of each overlap, in order.

    A group ends at every token boundary shared by both tokenizations.
    """

    a: np.ndarray
    b: np.ndarray
    groups: np.ndarray


def find_diagonal_crossings(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """For each diagonal d, count how many of the first d merged offsets come from A; A wins ties."""
    low = np.maximum(diagonals - len(b_ends), 0)
    high = np.minimum(diagonals, len(a_ends))
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) // 2
        is_a_first = a_ends[mid] <= b_ends[diagonals[active] - mid - 1]
        low[active[is_a_first]] = mid[is_a_first] + 1
        high[active[~is_a_first]] = mid[~is_a_first]
    return low


def find_overlaps(
    a_ends: np.ndarray, b_ends: np.ndarray, steps: int = STEPS_PER_PARTITION
) -> Overlaps:
    """Return all overlaps between two lists of non-empty tokens that start at 0 and end at the same offset."""
    diagonals = np.arange(0, len(a_ends) + len(b_ends), steps)
    a = find_diagonal_crossings(a_ends, b_ends, diagonals)
    b = diagonals - a

    # Pad with empty tokens so the last partition takes as many steps as the others.
    padding = np.full(steps, a_ends.max(initial=0))
    a_bounds, b_bounds = (
        np.concatenate([[0], ends, padding]) for ends in (a_ends, b_ends)
    )
    prev_end = np.maximum(a_bounds[a], b_bounds[b])
    group_counts = np.zeros(len(diagonals), np.int32)
    cells = np.empty((3, steps, len(diagonals)), np.int32)
    is_overlap = np.empty((steps, len(diagonals)), bool)
    for step in range(steps):
        a_end, b_end = a_bounds[1:][a], b_bounds[1:][b]
        end = np.minimum(a_end, b_end)
        is_overlap[step] = end > prev_end
        cells[0, step], cells[1, step], cells[2, step] = a, b, group_counts
        group_counts += a_end == b_end
        a += a_end <= b_end
        b += a_end > b_end
        prev_end = end

    # Make group indices global: each partition starts in the group the previous one left open.
    cells[2] += np.cumsum(group_counts, dtype=np.int32) - group_counts
    overlap_indices = np.flatnonzero(is_overlap.T)
    return Overlaps(*(field.T.ravel()[overlap_indices] for field in cells))
