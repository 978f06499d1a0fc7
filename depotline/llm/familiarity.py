"""Likelihood of a text's words, character n-grams and word order under a trusted corpus."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from depotline.llm.batches import map_batches, offsets_to_row_indices
from depotline.llm.ngrams import NUM_BUCKETS, count_votes, is_short_term, word_buckets
from depotline.llm.words import TokenizedTexts, tokenize, encode_utf8

# A transition pairs the last byte of a word with the first byte of the next. All uppercase
# initials map to the same value.
TRANSITION_BUCKETS = 1 << 16

# Additive smoothing for observed and expected transition counts, and a floor on the affinity so
# that a single unusual transition cannot dominate a text's score.
JOINT_SMOOTHING, LEAST_AFFINITY = 3, -4


@dataclass(frozen=True)
class FamiliarityModel:
    """Trusted document frequency per bucket, and log observed/expected ratio per transition."""

    counts: np.ndarray
    affinities: np.ndarray

    def likelihoods(self, words: TokenizedTexts, is_trusted: np.ndarray) -> np.ndarray:
        """Return each text's transition affinity and term rarity, averaged over its words.

        Rarity is measured as surprisal and as the fraction of unseen terms, both for short terms
        and for all terms. A text flagged in ``is_trusted`` is part of the training counts, so it is
        scored leave-one-out.
        """
        buckets, is_new = word_buckets(words.distinct)
        text_indices = offsets_to_row_indices(words.bounds)
        word_counts = np.diff(words.bounds)
        lookup_indices = words.codes + len(buckets) * is_trusted[text_indices]
        discounts = np.arange(1 + is_trusted.any(), dtype=np.float32)[:, None, None]
        counts = np.maximum(self.counts[buckets] - discounts, 0)
        surprisal = 1 - np.log1p(counts) / np.log(
            2.0 + int(self.counts.max()), dtype=np.float32
        )

        transitions, transition_text_indices = _extract_transitions(words)
        means = [
            np.bincount(
                transition_text_indices, self.affinities[transitions], len(word_counts)
            )
            / (word_counts + 10)
        ]
        for term_mask in (is_new & (is_short_term(buckets) > 0), is_new):
            for rarity in (surprisal, counts == 0):
                per_word = (
                    (rarity * term_mask).sum(axis=2) / term_mask.sum(axis=1)
                ).ravel()
                means.append(
                    np.bincount(
                        text_indices, per_word[lookup_indices], len(word_counts)
                    )
                    / (word_counts + 1)
                )
        return np.column_stack(means)


def fit_familiarity_model(trusted_df: DataFrame) -> FamiliarityModel:
    """Count the terms and transitions in the ``text`` column. Every row must be ``positive``."""

    def count_transitions(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(_extract_transitions(tokenize(texts))[0], return_counts=True)

    term_counts_df = count_votes(trusted_df, most=1).drop("others")
    transitions_df = map_batches(
        trusted_df.select("text"), count_transitions, "joint int, count long"
    )
    observed = (
        _to_dense_array(
            transitions_df.groupBy("joint").sum("count"), TRANSITION_BUCKETS
        )
        .reshape(256, 256)
        .astype(float)
    )
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / max(
        observed.sum(), 1
    )
    affinities = np.log((observed + JOINT_SMOOTHING) / (expected + JOINT_SMOOTHING))
    return FamiliarityModel(
        _to_dense_array(term_counts_df, NUM_BUCKETS),
        affinities.clip(LEAST_AFFINITY).ravel(),
    )


def _extract_transitions(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return all word transitions within texts, and the index of the text each belongs to."""
    (data, offsets), text_indices = encode_utf8(words.distinct), offsets_to_row_indices(
        words.bounds
    )
    is_capitalized = pc.utf8_is_upper(pc.utf8_slice_codeunits(words.distinct, 0, 1))
    first_bytes = np.where(
        is_capitalized.to_numpy(zero_copy_only=False), ord("A"), data[offsets[:-1]]
    )
    last_bytes = data[offsets[1:] - 1].astype(np.int32)
    is_same_text = text_indices[1:] == text_indices[:-1]
    transitions = last_bytes[words.codes[:-1]] << 8 | first_bytes[words.codes[1:]]
    return transitions[is_same_text], text_indices[1:][is_same_text]


def _to_dense_array(counts_df: DataFrame, size: int) -> np.ndarray:
    """Collect (index, count) rows into a dense array, with 0 at missing indices."""
    indices, counts = (column.to_numpy() for column in counts_df.toArrow().columns)
    array = np.zeros(size, np.min_scalar_type(counts.max(initial=0)))
    array[indices] = counts
    return array
