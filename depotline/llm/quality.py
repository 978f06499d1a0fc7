"""Quality classifier trained on trusted documents and unlabelled web text (PU learning).

No negative examples are needed: the fraction of good text in the corpus is estimated, and the
classifier minimises the non-negative unbiased risk for that class prior. The features are the
likelihoods of a text's hashed words, character n-grams and word order under the trusted texts, plus
character and repetition statistics. The unlabelled set is augmented with corrupted copies of some
of its texts, so that gibberish is detected even if the sample contains none.
"""

import random
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from depotline.llm import pu_learning
from depotline.llm.batches import (
    list_array_to_matrix,
    map_batches,
    matrix_to_list_array,
    offsets_to_row_indices,
    chunk_slices,
    with_batch_columns,
)
from depotline.llm.familiarity import FamiliarityModel, fit_familiarity_model
from depotline.llm.words import TokenizedTexts, hash_shingles, tokenize, encode_utf8
from depotline.sources.scratch import materialize

# Fraction of the unlabelled texts that also get a corrupted copy.
CORRUPTED_FRACTION = 0.3

# Approximate maximum size of each chunk of texts during feature extraction.
SLAB_BYTES = 1 << 21

_SENTENCE_MARKS = ".,;:'\"()-"
_CHARACTER_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    _SENTENCE_MARKS,
    "!?",
    "".join(char for char in string.punctuation if char not in _SENTENCE_MARKS + "!?"),
    "\n",
]
_BYTE_IN_CLASS = np.array(
    [
        [chr(byte) in char_class for char_class in _CHARACTER_CLASSES]
        for byte in range(256)
    ],
    float,
)

# Match words that have no letters, are all caps, end in multiple symbols, or are very long.
_WORD_SHAPE_PATTERNS = [
    r"^\PL+$",
    r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    r"[^\pL\pN]{2}$",
    r"^.{25}",
]
_REPEATED_PHRASE_WORDS = 3

# Shorter texts may still read naturally after their words are shuffled.
_MIN_SHUFFLED_WORDS = 30

# Floor on the feature scale, so that low-variance features do not dominate after standardisation.
_MIN_FEATURE_SCALE = 0.05


@dataclass(frozen=True)
class QualityModel:
    """Quality classifier over features standardised with ``centre`` and ``scale``.

    ``prior`` is the fraction of good documents in the corpus, excluding the corrupted copies.
    """

    familiarity: FamiliarityModel
    centre: np.ndarray
    scale: np.ndarray
    classifier: pu_learning.Classifier
    prior: float

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        features = _extract_features(
            self.familiarity, texts, np.zeros(len(texts), bool)
        )
        scores = self.classifier.scores((features - self.centre) / self.scale)
        has_word = pc.match_substring_regex(texts, "[^[:space:]]").fill_null(False)
        return [scores * has_word.to_numpy(zero_copy_only=False)]


def fit_quality_model(
    documents: DataFrame,
    trusted: DataFrame,
    sample_size: int = 10_000,
    prior: float | None = None,
) -> QualityModel:
    """Train a quality classifier on ``documents``, using the ``trusted`` ids as positives.

    Samples up to ``sample_size`` trusted and ``sample_size`` unlabelled documents, deduplicated by
    ``doc_id``; rows with a null id are ignored. ``prior`` is the fraction of good documents and is
    estimated if omitted. With no trusted documents, every text scores ``prior``, or 0.5 if omitted.
    """
    texts = materialize(
        pu_learning.sample_training_examples(documents, trusted, sample_size)
    )
    familiarity = fit_familiarity_model(texts.filter("positive"))
    examples, original_fraction = _build_examples(texts, familiarity)
    examples, centre, scale = examples.standardised(_MIN_FEATURE_SCALE)
    classifier = pu_learning.fit(examples, prior and prior * original_fraction)
    return QualityModel(
        familiarity,
        centre,
        scale,
        classifier,
        min(classifier.prior / original_fraction, 1),
    )


def score_quality(
    documents: DataFrame, model: QualityModel, text: str = "text", score: str = "score"
) -> DataFrame:
    """Add a ``score`` column in [0, 1] for each full text; higher is closer to the trusted texts.

    Null, empty and blank texts score 0, and identical texts get the same score. All rows and other
    columns are preserved, an existing ``score`` column is overwritten, and empty input gives empty
    output. Scoring a text takes about 30 times its size in memory.
    """
    return with_batch_columns(documents, text, model.predict, f"{score} double")


def corrupt_text(text: str, rng: random.Random) -> str:
    """Corrupt a text by shuffling its words, truncating it, or randomising its letters."""
    words, strategy = text.split(), rng.randrange(3)
    if strategy == 0 and len(words) >= _MIN_SHUFFLED_WORDS:
        return " ".join(rng.sample(words, len(words)))
    if strategy == 1:
        return " ".join(words[: rng.randint(1, 3)]).lower().rstrip(string.punctuation)
    letters = rng.choices(string.ascii_lowercase, k=len(text))
    return "".join(new if old.islower() else old for old, new in zip(text, letters))


def _build_examples(
    texts: DataFrame, familiarity: FamiliarityModel
) -> tuple[pu_learning.Examples, float]:
    """Return the augmented training examples and the uncorrupted fraction of the unlabelled set."""

    def augment_and_featurize(*columns: pa.Array) -> list:
        rows = [
            (*row, False) for row in zip(*(column.to_pylist() for column in columns))
        ]
        for key, text, _, is_unlabelled, _ in list(rows):
            rng = random.Random(key)
            if is_unlabelled and text and rng.random() < CORRUPTED_FRACTION:
                rows.append((key, corrupt_text(text, rng), False, True, True))
        keys, texts, *flags = zip(*rows)
        features = _extract_features(
            familiarity, pa.array(texts, pa.string()), np.array(flags[0])
        )
        return [keys, *flags, matrix_to_list_array(features)]

    input_df = texts.selectExpr(
        "string(doc_id) AS key", "text", "positive", "unlabelled"
    )
    schema = "key string, positive boolean, unlabelled boolean, copy boolean, row array<double>"
    table = map_batches(input_df, augment_and_featurize, schema).toArrow()
    table = table.sort_by([("key", "ascending"), ("copy", "ascending")])
    positive, unlabelled, is_corrupted = (
        flag.to_numpy() for flag in table.columns[1:4]
    )
    num_features = _extract_features(
        familiarity, pa.array([""]), np.zeros(1, bool)
    ).shape[1]
    features = list_array_to_matrix(table["row"], num_features, float)
    corrupted_fraction = (
        is_corrupted.sum() / unlabelled.sum()
        if positive.any() and is_corrupted.any()
        else 0
    )
    return pu_learning.Examples(features, positive, unlabelled), 1 - corrupted_fraction


def _extract_features(
    familiarity: FamiliarityModel, texts: pa.Array, is_trusted: np.ndarray
) -> np.ndarray:
    feature_chunks = []
    for chunk in chunk_slices(encode_utf8(texts)[1], SLAB_BYTES):
        words = tokenize(texts[chunk])
        likelihoods = familiarity.likelihoods(words, is_trusted[chunk])
        feature_chunks.append(
            np.hstack([_compute_text_statistics(texts[chunk], words), likelihoods])
        )
    return np.vstack(feature_chunks)


def _compute_text_statistics(texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
    """Compute per-text ratios of character classes, word shapes, repeats and unpunctuated endings.

    The denominators are smoothed so that one unusual word does not dominate a very short text.
    """
    data, byte_offsets = encode_utf8(texts)
    row_indices = offsets_to_row_indices(words.bounds)
    codes = words.codes
    phrase_hashes = hash_shingles(codes.astype(np.uint64), _REPEATED_PHRASE_WORDS)

    byte_counts = np.zeros((len(texts), 256))
    repeated_phrases = np.zeros(len(texts))
    for row in range(len(texts)):
        byte_counts[row] = np.bincount(
            data[byte_offsets[row] : byte_offsets[row + 1]], minlength=256
        )
        start, end = words.bounds[row : row + 2]
        sorted_hashes = np.sort(
            phrase_hashes[start : max(start, end - _REPEATED_PHRASE_WORDS + 1)]
        )
        repeated_phrases[row] = np.count_nonzero(
            sorted_hashes[1:] == sorted_hashes[:-1]
        )

    def count_words(mask: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices[mask], minlength=len(texts))

    shape_masks = [
        pc.match_substring_regex(words.distinct, pattern)
        for pattern in _WORD_SHAPE_PATTERNS
    ]
    word_counts = [
        count_words(mask.to_numpy(zero_copy_only=False)[codes]) for mask in shape_masks
    ]
    repeats_previous = (np.diff(codes, prepend=-1) == 0) & (
        np.diff(row_indices, prepend=-1) == 0
    )
    is_last = np.diff(row_indices, append=-1) != 0
    ends_with_alnum = pc.match_substring_regex(
        words.distinct.take(codes[is_last]), r"[\pL\pN]$"
    )
    is_last[is_last] = ends_with_alnum.to_numpy(zero_copy_only=False)
    word_counts += [
        count_words(repeats_previous),
        repeated_phrases,
        count_words(is_last),
    ]
    return np.hstack(
        [
            byte_counts @ _BYTE_IN_CLASS / (np.diff(byte_offsets)[:, None] + 20),
            np.column_stack(word_counts) / (np.diff(words.bounds)[:, None] + 2),
        ]
    )
