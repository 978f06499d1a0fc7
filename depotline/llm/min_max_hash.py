"""Shingle sets, min-max hash signatures, and exact similarity clustering for small batches of texts.

Each permutation of the shingles yields two samples, its minimum and its maximum. Each sample collides
between two sets with probability equal to their Jaccard similarity, so a signature takes half the
hashing of plain MinHash and its estimate has slightly lower variance (Ji et al., 2013).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from depotline.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    matrix_to_list_array,
    offsets_to_row_indices,
)
from depotline.llm.words import (
    splitmix64,
    get_hash_multipliers,
    lookup_indices,
    hash_shingles,
    tokenize,
)

SHINGLES_PER_BATCH = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold and LSH banding parameters.

    Texts are similar if their word shingle sets have a Jaccard similarity of at least ``percent``.
    Words are split on ASCII whitespace and ASCII letters are lowercased. A text shorter than one
    shingle is treated as a single shingle. The band count is chosen so that a pair exactly at the
    threshold shares no band with probability at most ``miss_probability``.
    """

    percent: int = 80
    shingle_words: int = 5
    permutations_per_band: int = 3
    miss_probability: float = 1e-6

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - (self.percent / 100) ** (2 * self.permutations_per_band)
        return (
            math.ceil(math.log(self.miss_probability, band_miss_prob))
            if band_miss_prob
            else 1
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = tokenize(pc.ascii_lower(texts))
        hashes = words.hashes()
        shingles = hash_shingles(hashes, self.shingle_words)
        sets = []
        for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            if end - start >= self.shingle_words:
                sorted_shingles = np.sort(
                    shingles[start : end - self.shingle_words + 1]
                )
                sets.append(
                    sorted_shingles[
                        np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                    ]
                )
            else:
                sets.append(hash_shingles(hashes[start:end], max(end - start, 1)))
        return sets

    def sketch(self, texts: pa.Array) -> list:
        """Return each text's shingle count, shingle set digest, and LSH bucket for every band."""
        sets = self.shingle_sets(texts)
        signatures = compute_signatures(
            sets, self.bands * self.permutations_per_band
        ).astype(np.uint64)
        salted = splitmix64(signatures + get_hash_multipliers(signatures.shape[1]))
        buckets = salted.reshape(len(sets), self.bands, -1).sum(axis=2).view(np.int64)
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        return [list(map(len, sets)), digests, matrix_to_list_array(buckets)]

    def components(self, texts: pa.Array) -> np.ndarray:
        """Label each text with the smallest index in its connected component of similar texts."""
        sets = self.shingle_sets(texts)
        sizes = np.array(list(map(len, sets)))
        overlaps = _intersection_sizes(sets)
        is_similar = (
            100 * overlaps >= self.percent * (sizes + sizes[:, None] - overlaps)
        ) & (overlaps > 0)
        labels = np.arange(len(sets))
        while True:
            new_labels = np.where(is_similar, labels, labels[:, None]).min(axis=1)
            new_labels = np.minimum(new_labels, labels)
            if (new_labels == labels).all():
                return labels
            labels = new_labels[new_labels]

    def prefixes(self, texts: pa.Array, is_pivot: np.ndarray) -> list:
        """Return each text's shingle count, size bound and prefix for prefix filtering.

        The prefix (Bayardo et al., 2007) holds the smallest shingles that occur in no pivot text, one
        more than a similar text may be missing. Two similar texts either share a prefix shingle or
        overlap only on pivot shingles. In the latter case, neither has more shingles than the other's
        size bound, which is 0 if that case is impossible.
        """
        sets = self.shingle_sets(texts)
        sizes = np.array(list(map(len, sets)))
        shingles = np.concatenate(sets)
        row_ids = offsets_to_row_indices(lengths_to_offsets(sizes))
        is_non_pivot = (
            lookup_indices(np.unique(shingles[is_pivot[row_ids]]), shingles) < 0
        )
        shingles = shingles[is_non_pivot]
        row_ids = row_ids[is_non_pivot]
        n_non_pivot = np.bincount(row_ids, minlength=len(sets))

        max_missing = sizes * (100 - self.percent) // 100
        in_prefix = (
            np.arange(len(row_ids)) - lengths_to_offsets(n_non_pivot)[row_ids]
            <= max_missing[row_ids]
        )
        offsets = lengths_to_offsets(np.minimum(n_non_pivot, max_missing + 1))
        size_bounds = np.where(
            n_non_pivot <= max_missing,
            100 * (sizes - n_non_pivot) // self.percent - n_non_pivot,
            0,
        )
        return [
            sizes,
            size_bounds,
            to_list_array(shingles[in_prefix].view(np.int64), offsets),
        ]


def compute_signatures(sets: list[np.ndarray], permutations: int) -> np.ndarray:
    """Return each set's minimum and maximum under every permutation, or zeros for an empty set."""
    sizes = np.array(list(map(len, sets)))
    values = np.concatenate(sets).astype(np.uint32)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    signatures = np.zeros((2 * permutations, len(sets)), np.uint32)
    permuted = np.empty_like(values)
    for i, multiplier in enumerate(
        get_hash_multipliers(permutations).astype(np.uint32)
    ):
        np.multiply(values, multiplier, out=permuted)
        signatures[2 * i, sizes > 0] = np.minimum.reduceat(permuted, starts)
        signatures[2 * i + 1, sizes > 0] = np.maximum.reduceat(permuted, starts)
    return np.ascontiguousarray(signatures.T)


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes, ignoring shingles that occur in only one set."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    row_ids = offsets_to_row_indices(lengths_to_offsets(list(map(len, sets))))[order]
    is_repeat = np.zeros(len(shingles) + 1, bool)
    is_repeat[1:-1] = shingles[1:] == shingles[:-1]
    is_shared = is_repeat[:-1] | is_repeat[1:]
    row_ids = row_ids[is_shared]
    column_ids = np.cumsum(~is_repeat[:-1][is_shared]) - 1

    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, column_ids.max(initial=-1) + 1, SHINGLES_PER_BATCH):
        batch = slice(*np.searchsorted(column_ids, [start, start + SHINGLES_PER_BATCH]))
        incidence = np.zeros((len(sets), column_ids[batch][-1] - start + 1), np.float32)
        incidence[row_ids[batch], column_ids[batch] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
