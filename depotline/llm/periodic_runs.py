"""Detect and collapse periodic runs of words, such as repetition loops in generated text.

A square (tandem repeat) is a string that occurs twice in a row. It is branching if the next word
breaks the period, and each run ends in one such square per period. The two halves of a branching
square of period ``d`` start suffixes in different children of an LCP interval of depth ``d``. It is
therefore enough to take each suffix on the smaller side and look up the positions ``d`` words before
and after it in the inverse suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004). Left-rotating the
squares then gives the runs. The implementation is vectorised across many texts and takes
O(n log n) steps for texts of n words.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from depotline.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    chunk_slices,
    expand_counts,
    with_batch_columns,
)
from depotline.llm.suffix_sorting import Buckets
from depotline.llm.words import tokenize

RUN_FIELDS = ("start", "length", "period")

# Approximate chunk size, both for words indexed together (texts are never split) and for lookups.
SLAB_SIZE = 1 << 16


def collapse_runs(
    documents: DataFrame,
    min_words: int = 6,
    min_repeats: int = 4,
    text_col: str = "text",
) -> DataFrame:
    """Add each text's ``runs``, and a ``collapsed`` text with each run reduced to one period.

    Words are split on ASCII whitespace and compared exactly. A run is a span of words that cannot be
    extended in either direction with its smallest ``period``, and whose ``length`` is at least
    ``min_words`` words and ``min_repeats`` periods. Runs may overlap or nest, and are sorted by
    ``start`` (a 0-based word offset) and then by period. ``collapsed`` drops every word that is past
    the first period of any run and joins the rest with single spaces.

    A null, empty or blank text has no runs and collapses to an empty string. All rows, including
    duplicates, are kept with their other columns; existing ``runs`` and ``collapsed`` columns are
    overwritten. Empty input gives empty output. Requires no shuffle, and up to 400 bytes of memory
    per word of a text.
    """
    if min_repeats < 2:
        raise ValueError("a run holds its period at least twice")
    run_schema = ", ".join(f"{name}:long" for name in RUN_FIELDS)
    collapse = partial(_collapse_batch, min_words, min_repeats)
    return with_batch_columns(
        documents,
        text_col,
        collapse,
        f"runs array<struct<{run_schema}>>, collapsed string",
    )


def find_all_runs(symbols: np.ndarray) -> np.ndarray:
    """Find all runs of at least two periods, sorted by start and period.

    The three rows of the result hold the starts, the ends and the smallest periods.
    """
    index = _EnhancedSuffixArray(symbols)
    square_starts, periods = np.concatenate(
        [np.zeros((2, 0), int), *index.branching_squares()], axis=1
    )
    run_starts = square_starts - index.common_suffix(
        square_starts, square_starts + periods
    )
    candidates = np.stack([run_starts, square_starts + 2 * periods, periods])

    # Multiples of a period produce the same run, so deduplicate and keep the smallest period.
    candidates = candidates[:, np.lexsort(candidates[::-1])]
    runs = candidates[:, np.diff(candidates[:2], prepend=-1).any(axis=0)]
    return runs[:, np.lexsort(runs[[2, 0]])]


class _EnhancedSuffixArray:
    """A suffix array with its inverse and the LCP of each suffix with its predecessor."""

    def __init__(self, symbols: np.ndarray):
        buckets = Buckets(symbols, depth=1)
        # Prefix-doubling ranks: two substrings of length 2^k are equal if the k-th array has the
        # same value at their start positions.
        self._names = []
        while not buckets.is_sorted:
            self._names.append(np.append(buckets.pointers, -1).astype(np.int32))
            buckets.refine(2 * buckets.depth)
        self.suffixes = buckets.suffixes
        self.inverse = buckets.pointers
        self.lcp = np.zeros(len(symbols) + 1, np.int32)
        self.lcp[1:-1] = self._common_prefix(self.suffixes[:-1], self.suffixes[1:])

    def branching_squares(self) -> Iterator[np.ndarray]:
        """Yield two-row arrays with the starts and periods of all branching squares.

        Each index with a positive LCP splits a child interval from its earlier siblings. For each
        suffix on the smaller side of the split, the square's other half is looked up on the larger.
        """
        splits = np.flatnonzero(self.lcp)
        starts, ends = self._sides(splits)
        is_left_smaller = splits - starts < ends - splits
        smaller = np.where(is_left_smaller, [starts, splits], [splits, ends])
        larger = np.where(is_left_smaller, [splits, ends], [starts, splits])
        for chunk in chunk_slices(
            lengths_to_offsets(smaller[1] - smaller[0]), SLAB_SIZE
        ):
            split_indices, offsets = expand_counts(
                smaller[1, chunk] - smaller[0, chunk]
            )
            split_indices += chunk.start
            suffixes = self.suffixes[smaller[0][split_indices] + offsets]
            depths = self.lcp[splits[split_indices]]
            low = larger[0][split_indices]
            high = larger[1][split_indices]
            for candidates in (suffixes + depths, suffixes - depths):
                ranks = self.inverse.take(candidates, mode="clip")
                hits = np.flatnonzero((low <= ranks) & (ranks < high))
                hits = hits[self.suffixes[ranks[hits]] == candidates[hits]]
                yield np.stack(
                    [np.minimum(suffixes[hits], candidates[hits]), depths[hits]]
                )

    def common_suffix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common suffix length before each pair of positions, ``left < right``."""
        lengths = np.zeros(len(left), np.int64)
        for level, ranks in reversed(list(enumerate(self._names))):
            extended = lengths + (1 << level)
            left_ranks, right_ranks = (
                ranks.take(ends - extended, mode="clip") for ends in (left, right)
            )
            lengths = np.where(
                (extended <= left) & (left_ranks == right_ranks), extended, lengths
            )
        return lengths

    def _common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length of each pair of suffixes.

        Most pairs differ immediately, so each level only processes the pairs that still match.
        """
        matches_by_level, pairs = [], np.arange(len(left))
        for ranks in self._names:
            pairs = pairs[ranks[left[pairs]] == ranks[right[pairs]]]
            matches_by_level.append((ranks, pairs))
        lengths = np.zeros(len(left), np.int64)
        for level, (ranks, pairs) in reversed(list(enumerate(matches_by_level))):
            matched_lengths = lengths[pairs]
            is_match = (
                ranks[left[pairs] + matched_lengths]
                == ranks[right[pairs] + matched_lengths]
            )
            lengths[pairs] = matched_lengths + is_match * (1 << level)
        return lengths

    def _sides(self, splits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of the LCP interval each split divides, and the end of the next child."""
        sparse_table = [self.lcp]
        while sparse_table[-1].any():
            range_min = sparse_table[-1].copy()
            span = 1 << len(sparse_table) - 1
            np.minimum(
                range_min[:-span], sparse_table[-1][span:], out=range_min[:-span]
            )
            sparse_table.append(range_min)
        depths = self.lcp[splits]
        starts = splits.copy()
        ends = splits + 1
        for level, range_min in reversed(list(enumerate(sparse_table[:-1]))):
            span = 1 << level
            starts -= (range_min.take(starts - span, mode="clip") >= depths) * span
            ends += (range_min[ends] > depths) * span
        return starts - 1, ends


def _collapse_batch(
    min_words: int, min_repeats: int, texts: pa.Array
) -> list[pa.Array]:
    words = tokenize(texts)
    run_chunks = [np.zeros((3, 0), np.int64)]
    for chunk in chunk_slices(words.bounds, SLAB_SIZE):
        offsets = words.bounds[chunk.start : chunk.stop + 1]
        # Give each text a disjoint symbol range so that runs cannot cross text boundaries.
        symbols = (
            offsets_to_row_indices(offsets) * len(words.distinct)
            + words.codes[offsets[0] : offsets[-1]]
        )
        runs = find_all_runs(symbols)
        runs[:2] += offsets[0]
        run_chunks.append(
            runs[:, runs[1] - runs[0] >= np.maximum(min_words, min_repeats * runs[2])]
        )
    starts, ends, periods = np.concatenate(run_chunks, axis=1)

    run_offsets = np.searchsorted(starts, words.bounds)
    fields = [
        starts - words.bounds[offsets_to_row_indices(run_offsets)],
        ends - starts,
        periods,
    ]
    runs = to_list_array(pa.StructArray.from_arrays(fields, RUN_FIELDS), run_offsets)

    size = len(words.codes) + 1
    coverage_deltas = np.bincount(starts + periods, minlength=size) - np.bincount(
        ends, minlength=size
    )
    keep_mask = np.cumsum(coverage_deltas[:-1]) == 0
    collapsed_words = to_list_array(
        words.distinct.take(words.codes[keep_mask]),
        lengths_to_offsets(keep_mask)[words.bounds],
    )
    return [runs, pc.binary_join(collapsed_words, " ")]
