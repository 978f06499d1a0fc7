"""Batch tokenization and 64-bit hashing of words and shingles. Null texts are treated as empty."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from depotline.llm.batches import lengths_to_offsets, flatten_lists

# Lookup table that maps non-alphanumeric ASCII bytes to a space and leaves other bytes unchanged.
_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)


def encode_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def decode_utf8(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets; the inverse of :func:`encode_utf8`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace each code point outside a word or number with a space."""
    lowercased = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pN\pM]", " "
    )
    data, offsets = encode_utf8(lowercased)
    return decode_utf8(_PUNCTUATION_TO_SPACE[data], offsets)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words; text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_strings(self.distinct)[self.codes]


def tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace: space, tab, line feed, vertical tab, form feed, carriage return."""
    tokens, offsets = flatten_lists(pc.ascii_split_whitespace(texts))
    is_word = pc.binary_length(tokens).to_numpy() > 0
    words = tokens.filter(is_word).dictionary_encode()
    return TokenizedTexts(
        words.dictionary, words.indices.to_numpy(), lengths_to_offsets(is_word)[offsets]
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def get_hash_multipliers(count: int) -> np.ndarray:
    """Return deterministic odd multipliers; each one permutes the hash space modulo 2**64."""
    return splitmix64(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)


def hash_shingles(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a hash for each shingle of ``size`` consecutive words."""
    num_shingles = max(len(word_hashes) - size + 1, 0)
    shingles = word_hashes[:num_shingles]
    for shift, multiplier in enumerate(get_hash_multipliers(size - 1), 1):
        shingles = shingles * multiplier + word_hashes[shift : shift + num_shingles]
    return splitmix64(shingles)


def lookup_indices(value_set: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``value_set``, which must be unique, or -1 if not found."""
    return pc.index_in(pa.array(values), pa.array(value_set)).fill_null(-1).to_numpy()
