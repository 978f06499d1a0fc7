"""Feature hashing of words and character n-grams into a fixed number of buckets."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.llm.batches import (
    lengths_to_offsets,
    map_batches,
    offsets_to_row_indices,
    chunk_slices,
    expand_counts,
)
from depotline.llm.words import hash_strings, tokenize, encode_utf8

NUM_BUCKETS = 1 << 21

# Prefix and suffix n-gram lengths. Prefixes generalise over a word's inflections and compounds, and
# the suffix captures its ending.
BEGINNINGS, ENDING = (4, 5, 6, 7), 3

# Bytes of text to extract terms from per chunk.
SLAB_BYTES = 1 << 19


@dataclass(frozen=True)
class SparseTermMatrix:
    """A sparse text-by-bucket matrix in COO format.

    For each entry, ``forms`` counts the distinct words hashed to it and ``densities`` sums their
    densities.
    """

    rows: np.ndarray
    buckets: np.ndarray
    forms: np.ndarray
    densities: np.ndarray


def word_buckets(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted buckets of each word, its prefixes and its suffix, and a deduplication mask.

    A short word equals its own prefixes and so hashes to the same bucket several times. The mask
    selects the first occurrence.
    """
    prefixes = [pc.utf8_slice_codeunits(words, 0, length) for length in BEGINNINGS]
    suffix = pc.utf8_replace_slice(words, 0, -ENDING, " ")
    terms = pa.concat_arrays([words, *prefixes, suffix]).dictionary_encode()
    is_short = pc.utf8_length(terms.dictionary).to_numpy() <= BEGINNINGS[0]
    buckets = (2 * hash_strings(terms.dictionary) % NUM_BUCKETS).astype(
        np.int32
    ) + is_short
    bucket_table = np.sort(
        buckets[terms.indices.to_numpy()].reshape(len(prefixes) + 2, -1).T
    )
    return bucket_table, np.diff(bucket_table, prepend=-1) > 0


def is_short_term(buckets: np.ndarray) -> np.ndarray:
    """Flag the odd buckets, which are reserved for short terms.

    They are kept separate because a rare short term is much more informative than a rare word.
    """
    return buckets & 1


def hash_terms(
    texts: pa.Array, bucket_filter: np.ndarray | None = None
) -> SparseTermMatrix:
    """Hash each full text into sorted matrix entries, restricted to ``bucket_filter`` if given.

    A word's density is its count per hundred words, capped at 1. This gives little weight to a
    one-off word in a long text, and stops a heavily repeated word from dominating.
    """
    words = tokenize(texts)
    bucket_table, is_selected = word_buckets(words.distinct)
    if bucket_filter is not None:
        is_selected &= np.isin(bucket_table, bucket_filter, kind="table")
    buckets_per_word = is_selected.sum(axis=1)
    pairs = (offsets_to_row_indices(words.bounds) << 32 | words.codes)[
        buckets_per_word[words.codes] > 0
    ]
    pairs, counts = np.unique(pairs, return_counts=True)
    rows, word_ids = pairs >> 32, pairs & 0xFFFFFFFF
    densities = np.minimum(100 * counts / np.diff(words.bounds)[rows], 1)

    pair_indices, positions = expand_counts(buckets_per_word[word_ids])
    flat_indices = (
        rows[pair_indices] * NUM_BUCKETS
        + bucket_table[is_selected][
            lengths_to_offsets(buckets_per_word)[word_ids[pair_indices]] + positions
        ]
    )
    flat_indices, inverse, word_counts = np.unique(
        flat_indices, return_inverse=True, return_counts=True
    )
    density_sums = np.bincount(
        inverse, densities[pair_indices], len(flat_indices)
    ).astype(float)
    return SparseTermMatrix(
        flat_indices // NUM_BUCKETS,
        flat_indices % NUM_BUCKETS,
        word_counts,
        density_sums,
    )


def count_votes(examples: DataFrame, most: int) -> DataFrame:
    """Count the votes per ``bucket`` from ``positive`` texts and from all ``others``.

    A text contributes one vote per distinct word hashed to the bucket, capped at ``most``.
    """

    def count_batch(texts: pa.Array, is_positive: pa.Array) -> list[np.ndarray]:
        votes = np.zeros((2, NUM_BUCKETS), np.int32)
        labels = is_positive.cast(pa.int8()).to_numpy()
        for chunk in chunk_slices(encode_utf8(texts)[1], SLAB_BYTES):
            terms = hash_terms(texts[chunk])
            flat_indices = (
                labels[chunk][terms.rows].astype(int) * NUM_BUCKETS + terms.buckets
            )
            np.add.at(
                votes.ravel(),
                flat_indices,
                np.minimum(terms.forms, most).astype(np.int32),
            )
        nonzero_buckets = np.flatnonzero(votes.any(axis=0)).astype(np.int32)
        return [nonzero_buckets, *votes[:, nonzero_buckets]]

    schema = "bucket int, others int, positive int"
    partial_counts = map_batches(
        examples.select("text", "positive"), count_batch, schema
    ).groupBy("bucket")
    return partial_counts.agg(
        *(F.sum(label).cast("int").alias(label) for label in ("positive", "others"))
    )
