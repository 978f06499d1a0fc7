"""Split texts into overlapping segments so that identical windows are shuffled to the same task.

A window is a fixed-length substring. Its anchor (minimizer) is the minimum hash of the slightly
shorter n-grams it contains, so identical windows have the same anchor wherever they occur. Adjacent
windows usually share an anchor, and a segment is the text covered by a run of such windows. Each
window belongs to exactly one segment.
"""

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

from depotline.llm.batches import to_list_array, expand_counts
from depotline.llm.words import splitmix64, get_hash_multipliers, encode_utf8

SEGMENT_SCHEMA = (
    "struct<start:int, size:int, anchor:long, anchor_recurs:boolean, digest:binary>"
)

# Number of windows hashed at a time, sized to keep the arrays in the CPU cache.
WINDOWS_PER_CHUNK = 1 << 15


@dataclass(frozen=True)
class Anchoring:
    """Minimizer scheme with windows of ``length`` bytes and anchors of ``length - slack`` bytes."""

    length: int
    slack: int

    def tighter(self) -> "Anchoring":
        """Return a scheme with longer, more selective anchors; at zero slack they span the window."""
        return Anchoring(self.length, self.slack // 8)

    def pieces(self, texts: pa.Array) -> list[pa.ListArray]:
        """Return each text's segments. ``anchor_recurs`` flags those that may repeat internally."""
        data, offsets = encode_utf8(texts)
        run_starts, anchor_positions, anchors = self._anchor_runs(data)
        anchor_changes = run_starts[1:][anchors[1:] != anchors[:-1]]
        window_ends = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
        splits = np.unique(np.concatenate([anchor_changes, offsets, window_ends]))
        row_indices = np.searchsorted(offsets, splits[:-1], "right") - 1

        # Periodic text has the same anchor throughout, so cap the number of windows per segment.
        max_windows = 2 * self.slack + 1
        segment_counts = -(-np.diff(splits) // max_windows) * (
            splits[:-1] < window_ends[row_indices]
        )
        span_indices, segment_indices = expand_counts(segment_counts)
        starts = splits[span_indices] + segment_indices * max_windows
        last_windows = np.minimum(starts + max_windows, splits[span_indices + 1]) - 1

        first_run, last_run = (
            np.searchsorted(run_starts, [starts, last_windows], "right") - 1
        )
        view = memoryview(data)
        ends = last_windows + self.length
        contents = map(view.__getitem__, map(slice, starts.tolist(), ends.tolist()))
        digests = [blake2b(content, digest_size=16).digest() for content in contents]
        fields = {
            "start": (starts - offsets[row_indices[span_indices]]).astype(np.int32),
            "size": (ends - starts).astype(np.int32),
            "anchor": anchors[first_run],
            "anchor_recurs": anchor_positions[first_run] != anchor_positions[last_run],
            "digest": pa.array(digests, pa.binary()),
        }
        segments = pa.record_batch(fields).to_struct_array()
        return [to_list_array(segments, np.searchsorted(starts, offsets))]

    def _anchor_runs(self, data: np.ndarray) -> np.ndarray:
        """Return the start, anchor position and hash of each run of windows sharing an anchor."""
        runs = [np.zeros((3, 0), np.int64)]
        position_bits = (WINDOWS_PER_CHUNK + self.length).bit_length()
        for start in range(0, len(data) - self.length + 1, WINDOWS_PER_CHUNK):
            chunk = data[start : start + WINDOWS_PER_CHUNK + self.length - 1]
            hashes = _rolling_hashes(chunk, self.length - self.slack)
            sort_keys = hashes >> position_bits << position_bits | np.arange(
                len(hashes)
            )
            positions = (
                _sliding_window_reduce(np.minimum, sort_keys, self.slack + 1)
                & (1 << position_bits) - 1
            )
            run_starts = np.flatnonzero(np.diff(positions, prepend=-1))
            runs.append(
                [
                    start + run_starts,
                    start + positions[run_starts],
                    hashes[positions[run_starts]],
                ]
            )
        return np.concatenate(runs, axis=1)


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Return the hash of every substring of ``length`` bytes."""
    multipliers = iter(get_hash_multipliers(length.bit_length()))
    hashes = _sliding_window_reduce(
        lambda a, b: a * next(multipliers) + b, data.astype(np.uint64), length
    )
    return splitmix64(hashes).view(np.int64)


def _sliding_window_reduce(
    combine: Callable, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Reduce each sliding window by repeated doubling; the last two ranges combined may overlap."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values
