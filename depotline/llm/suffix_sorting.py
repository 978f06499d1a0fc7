"""Suffix sorting for one partition of a corpus, using bucket-pointer refinement.

Suffixes with a common prefix form a bucket, and each suffix has a pointer to its bucket. The
initial buckets group suffixes by q-gram. A bucket is refined by sorting its suffixes on the bucket
pointers at a given offset (Schürmann and Stoye, 2007). The pointers are updated in place and serve
as the sort keys of the next pass, so each pass can double the prefix length. All unresolved buckets
at the same depth are refined in a single sort, and singleton buckets are skipped in later passes.
"""

import numpy as np

# For blocks under 2 MB, a q-gram, its length and its position fit in one 64-bit sort key.
Q = 5


class Buckets:
    """Suffixes sorted by their first ``depth`` symbols; a prefix sorts before any longer string.

    ``suffixes`` is the partially sorted suffix array. ``pointers[i]`` is the index in that array at
    which the bucket of suffix ``i`` starts, so once all buckets are singletons, ``pointers`` is the
    inverse suffix array.
    """

    def __init__(self, prefix_keys: np.ndarray, depth: int):
        """Build buckets from ``prefix_keys``, the sort keys of each suffix's first ``depth`` symbols."""
        self.depth = depth
        self.suffixes = np.arange(len(prefix_keys))
        self.pointers = np.zeros(len(prefix_keys), np.int64)
        self._open_places = np.arange(len(prefix_keys))
        self._split(np.arange(len(prefix_keys)), prefix_keys)

    @classmethod
    def of_bytes(cls, data: np.ndarray) -> "Buckets":
        padded = np.concatenate([data, np.zeros(Q, np.uint8)])
        qgrams = np.zeros(len(data), np.int64)
        for shift in range(Q):
            qgrams = qgrams << 8 | padded[shift : shift + len(data)]
        lengths = np.minimum(np.arange(len(data), 0, -1), Q)
        return cls(qgrams << Q.bit_length() | lengths, Q)

    @property
    def is_sorted(self) -> bool:
        return not len(self._open_places)

    def refine(self, depth: int) -> None:
        """Split buckets until suffixes share a bucket only if their first ``depth`` symbols match."""
        offset = min(self.depth, depth - self.depth)
        if offset <= 0 or self.is_sorted:
            return
        size = len(self.pointers)
        unresolved = self.suffixes[self._open_places]
        shifted = unresolved + offset
        shifted_buckets = (self.pointers.take(shifted, mode="clip") + 1) * (
            shifted < size
        )
        self._split(
            unresolved, self.pointers[unresolved] << size.bit_length() | shifted_buckets
        )
        self.depth += offset
        self.refine(depth)

    def _split(self, unresolved: np.ndarray, keys: np.ndarray) -> None:
        """Sort the unresolved suffixes by key, and start a new bucket wherever the key changes."""
        keys, order = _sort_with_indices(keys)
        unresolved = unresolved[order]
        positions = self._open_places
        is_boundary = np.ones(len(keys) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        self.suffixes[positions] = unresolved
        self.pointers[unresolved] = np.maximum.accumulate(positions * is_boundary[:-1])
        self._open_places = positions[~(is_boundary[:-1] & is_boundary[1:])]


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    Indices are packed into the keys when they fit, which is several times faster than ``argsort``.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 64:
        order = np.argsort(keys)
        return keys[order], order
    packed = keys.astype(np.uint64) << index_bits | np.arange(
        len(keys), dtype=np.uint64
    )
    packed.sort()
    return packed >> index_bits, (packed & (1 << index_bits) - 1).view(np.int64)
