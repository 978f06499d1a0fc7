"""Language identification with a string kernel.

The kernel of two texts is the number of character n-grams they share, over all lengths up to
``MAX_NGRAM_ORDER``, normalized so that self-similarity is 1. A one-vs-rest ridge regression is
fitted per language in the span of a few landmark texts (the Nyström approximation).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.llm.batches import (
    list_array_to_matrix,
    matrix_to_list_array,
    with_batch_columns,
)
from depotline.llm.corpus import select_sampled_rows, sample_keys
from depotline.sources.scratch import materialize

UNDETERMINED = "und"

MAX_NGRAM_ORDER = 4
SPECTRUM_BITS = 16
SPECTRUM_SIZE = 1 << SPECTRUM_BITS

TEXTS_PER_BATCH = 64
CHARACTERS_PER_STEP = 1 << 18

# 2^32 divided by the golden ratio, the standard multiplier for multiplicative hashing.
_HASH_FACTOR = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Linear classifier whose ``weights`` have one row per hashed n-gram and one column per language.

    The weights are the landmark spectra multiplied by their regression coefficients, so prediction
    takes a single matrix product instead of evaluating the kernel against every landmark.
    """

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        labels = np.array([*self.languages, UNDETERMINED])
        label_indices = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        has_letter = _has_letter(texts)
        if self.languages and has_letter.any():
            decision_values = _kernel_products(texts.filter(has_letter), self.weights)
            clipped = np.maximum(decision_values, 0).astype(float)
            label_indices[has_letter] = decision_values.argmax(axis=1)
            scores[has_letter] = clipped.max(axis=1) / np.maximum(
                clipped.sum(axis=1), 1e-12
            )
        return [labels[label_indices], scores]


def fit_language_model(
    documents: DataFrame,
    sample_size: int = 4_000,
    landmarks: int = 256,
    ridge: float = 0.1,
) -> LanguageModel:
    """Fit a model to predict ``lang`` from ``text`` on at most ``sample_size`` rows.

    Rows are sampled by ``doc_id``. Both the sample and the ``landmarks`` are stratified equally by
    language. Rows with a null id, a null language or no letters are ignored, and duplicate ids count
    once. If there are no training examples, the model has no languages.
    """
    labelled_df = documents.select("doc_id", "text", "lang").filter(F.isnotnull("lang"))
    sample_df = select_sampled_rows(
        labelled_df, sample_keys(labelled_df, "doc_id", sample_size, "lang")
    )
    sample_df = materialize(sample_df.filter(F.col("text").rlike(r"\p{L}")))

    landmarks_df = sample_df.join(
        F.broadcast(sample_keys(sample_df, "doc_id", landmarks, "lang")), "doc_id"
    )
    landmarks_df = with_batch_columns(
        landmarks_df, "text", _packed_spectra, "spectrum binary"
    )
    spectra = [
        row.spectrum
        for row in sorted(landmarks_df.select("doc_id", "spectrum").collect())
    ]
    if not spectra:
        return LanguageModel([], np.zeros((SPECTRUM_SIZE, 0), np.float32))
    packed = np.frombuffer(b"".join(spectra), np.uint8).reshape(len(spectra), -1)

    def compute_landmark_kernels(texts: pa.Array) -> list[pa.Array]:
        return [
            matrix_to_list_array(
                _kernel_products(texts, _unpack_normalized_spectra(packed).T)
            )
        ]

    examples = with_batch_columns(
        sample_df, "text", compute_landmark_kernels, "kernels array<float>"
    )
    examples = examples.select("doc_id", "lang", "kernels").toArrow().sort_by("doc_id")
    kernels = list_array_to_matrix(examples["kernels"], len(packed), float)
    languages, label_indices = np.unique(
        examples["lang"].to_pylist(), return_inverse=True
    )

    basis = _unpack_normalized_spectra(packed)
    normal_matrix = kernels.T @ kernels + ridge * (basis @ basis.T)
    targets = np.eye(len(languages))[label_indices]
    coefficients = np.linalg.lstsq(normal_matrix, kernels.T @ targets, rcond=1e-9)[0]
    return LanguageModel(languages.tolist(), basis.T @ coefficients.astype(np.float32))


def identify_languages(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its ``score``.

    The score is that language's share of the positive regression outputs. Prediction uses the full
    text and is case-insensitive. The result is ``und`` with score 0 if the text is null or has no
    letters, or if the model has no languages. Ties go to the language that sorts first.

    All rows and other columns are preserved, existing columns with the output names are overwritten,
    and empty input gives empty output. Each text needs up to ten times its size in memory.
    """
    return with_batch_columns(
        documents, text, model.predict, "lang_pred string, score double"
    )


def mark_ngrams(text: str, spectrum: np.ndarray) -> None:
    """Set the hash bucket of each n-gram in ``spectrum``, padding the text with a space on both sides."""
    padded = f" {text} "
    for start in range(0, len(padded), CHARACTERS_PER_STEP):
        chunk = padded[start : start + CHARACTERS_PER_STEP + MAX_NGRAM_ORDER - 1]
        code_points = np.frombuffer(chunk.lower().encode("utf-32-le"), np.uint32)
        hashes = np.ones(len(code_points) + 1, np.uint32)
        for offset in range(MAX_NGRAM_ORDER):
            hashes = (hashes[:-1] + code_points[offset:]) * _HASH_FACTOR
            spectrum[(hashes >> (32 - SPECTRUM_BITS)).astype(np.intp)] = True


def _iter_spectrum_blocks(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield row blocks of the boolean matrix indicating which hashed n-grams each text contains."""
    for start in range(0, len(texts), TEXTS_PER_BATCH):
        batch = texts[start : start + TEXTS_PER_BATCH].to_pylist()
        spectra = np.zeros((len(batch), SPECTRUM_SIZE), bool)
        for text, spectrum in zip(batch, spectra):
            mark_ngrams(text, spectrum)
        yield spectra


def _norms(spectra: np.ndarray) -> np.ndarray:
    return np.sqrt(
        [[np.count_nonzero(spectrum)] for spectrum in spectra], dtype=np.float32
    )


def _kernel_products(texts: pa.Array, columns: np.ndarray) -> np.ndarray:
    """Multiply the L2-normalized spectra of the texts by the ``columns`` matrix."""
    blocks = [
        block.astype(np.float32) @ columns / _norms(block)
        for block in _iter_spectrum_blocks(texts)
    ]
    return np.concatenate(blocks)


def _packed_spectra(texts: pa.Array) -> list[list[bytes]]:
    return [
        [
            np.packbits(spectrum).tobytes()
            for block in _iter_spectrum_blocks(texts)
            for spectrum in block
        ]
    ]


def _unpack_normalized_spectra(packed: np.ndarray) -> np.ndarray:
    spectra = np.unpackbits(packed, axis=1)
    return spectra / _norms(spectra)


def _has_letter(texts: pa.Array) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
