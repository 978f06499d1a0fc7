"""Byte-level BPE: encode text to token IDs with character offsets, and decode to bytes and text.

The tokenizers library applies the merges. It maps every byte to a printable character, and
inverting that mapping gives each token's bytes. Those bytes are used for decoding, and their
lengths give each token's offsets. Each task caches word encodings to avoid re-encoding them.
"""

import base64
import os
from abc import ABC, abstractmethod
from dataclasses import dataclass
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from depotline.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    flatten_lists,
    offsets_to_row_indices,
    with_batch_columns,
)
from depotline.llm.words import decode_utf8, encode_utf8

# Capacity of each task's word cache, in token IDs. The first words seen are cached; none is evicted.
REMEMBERED_IDS = 2_000_000
WORDS_PER_RUN = 64

# Printable bytes map to themselves; the others map, in order, to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
BYTE_TO_CHARACTER = {byte: byte for byte in _PRINTABLE} | {
    byte: 0x100 + index for index, byte in enumerate(_UNPRINTABLE)
}
CHARACTER_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHARACTER.items()}

# The second-to-last UTF-8 bytes of the non-ASCII whitespace characters.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer and the bytes of each of its token IDs."""

    definition: str | bytes
    token_bytes: pa.Array

    def bytes_of(self, id_lists: pa.Array) -> pa.Array:
        """Return each list's concatenated token bytes; a null or unknown ID decodes as U+FFFD."""
        replacement = pa.array(
            ["\N{REPLACEMENT CHARACTER}".encode()], pa.large_binary()
        )
        lookup = pa.concat_arrays([self.token_bytes, replacement])
        unknown_id = len(self.token_bytes)
        values, offsets = flatten_lists(id_lists)
        ids = values.fill_null(unknown_id).to_numpy()
        data, token_offsets = encode_utf8(
            lookup.take(np.where(ids < 0, unknown_id, ids.clip(max=unknown_id)))
        )
        return decode_utf8(data, token_offsets[offsets]).view(pa.large_binary())


def load_vocabulary(name: str, directory: str | None = None) -> Vocabulary:
    """Load a ``.json`` tokenizer or a ``.tiktoken`` rank file, by default from ``$TOKENIZER_DIR``.

    Rank files use the standard byte-level split pattern, and JSON files must specify that pattern.
    """
    path = Path(directory or os.environ["TOKENIZER_DIR"], name)
    tokenizer = (
        _load_tiktoken_tokenizer(path)
        if path.suffix == ".tiktoken"
        else Tokenizer.from_file(str(path))
    )
    pre_tokenizer = tokenizer.pre_tokenizer
    is_standard = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel) and pre_tokenizer.use_regex
    )
    if (
        not is_standard
        or pre_tokenizer.add_prefix_space
        or tokenizer.normalizer is not None
    ):
        raise ValueError(
            f"{path} is not a lossless byte-level tokenizer with the standard pattern"
        )
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    token_bytes = [
        token.translate(CHARACTER_TO_BYTE).encode("latin-1") for token in tokens
    ]
    return Vocabulary(tokenizer.to_str(), pa.array(token_bytes, pa.large_binary()))


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    match_special_tokens: bool = False,
) -> DataFrame:
    """Tokenize each full text, adding the token ``ids`` and their ``starts`` and ``ends`` offsets.

    Offsets are in code points and end-exclusive; a token that contains part of a character spans
    the whole character. Special token strings are treated as ordinary text unless
    ``match_special_tokens`` is set. Null and empty texts produce empty lists. All rows, including
    duplicates, are preserved with their other columns. Existing columns with the output names are
    overwritten, and empty input gives empty output. Memory usage is about 40 times the size of a
    text, or 200 times if the text is a single very long word.
    """
    encoder = ByteLevelEncoder(vocabulary, match_special_tokens)
    schema = "ids array<int>, starts array<int>, ends array<int>"
    return with_batch_columns(documents, text, encoder.ids_and_offsets, schema)


def encode_packed(
    documents: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    match_special_tokens: bool = False,
) -> DataFrame:
    """Like :func:`encode`, but add only ``packed_ids``: little-endian unsigned 32-bit integers.

    Training jobs read IDs in this format, and Spark can slice and hash it without per-ID overhead.
    """
    encoder = ByteLevelEncoder(vocabulary, match_special_tokens)
    return with_batch_columns(
        documents,
        text,
        lambda texts: [_pack_ids(encoder.ids(texts))],
        "packed_ids binary",
    )


def decode(rows: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids") -> DataFrame:
    """Add or overwrite ``decoded_bytes`` and ``decoded_text`` for each list of token IDs.

    The bytes are concatenated before UTF-8 decoding, so a character split across tokens is
    restored. If a list starts or ends mid-character, the bytes keep the partial sequence and the
    text shows U+FFFD. A null or unknown ID decodes as U+FFFD, and a null list as empty.
    """
    decoded = with_batch_columns(
        rows,
        ids_col,
        lambda id_lists: [vocabulary.bytes_of(id_lists)],
        "decoded_bytes binary",
    )
    decoded_text = F.make_valid_utf8(F.col("decoded_bytes").cast("string"))
    return decoded.withColumn("decoded_text", decoded_text)


def round_trip(
    documents: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Encode and decode in one Python worker, using half the memory of two separate steps.

    Adds ``packed_ids``, ``starts``, ``ends`` and ``decoded_bytes``, as the separate steps do.
    """
    encoder = ByteLevelEncoder(vocabulary, match_special_tokens=False)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids, starts, ends = encoder.ids_and_offsets(texts)
        return [_pack_ids(ids), starts, ends, vocabulary.bytes_of(ids)]

    schema = (
        "packed_ids binary, starts array<int>, ends array<int>, decoded_bytes binary"
    )
    return with_batch_columns(documents, text, encode_and_decode, schema)


def _pack_ids(id_lists: pa.Array) -> pa.Array:
    ids, offsets = flatten_lists(id_lists)
    return decode_utf8(ids.to_numpy().astype("<u4"), 4 * offsets).view(
        pa.large_binary()
    )


def _load_tiktoken_tokenizer(path: Path) -> Tokenizer:
    """Build a tokenizer that merges adjacent tokens whose concatenation has a rank, lowest first."""
    ranks = {
        base64.b64decode(token)
        .decode("latin-1")
        .translate(BYTE_TO_CHARACTER): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    merges = [
        (token[:split], token[split:])
        for token in sorted(ranks, key=ranks.get)
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of offsets where whitespace definitely starts or a comma or period follows a-z.

    No match of the split pattern spans or looks across these offsets, so encoding the parts
    separately gives the same IDs as encoding the whole text.
    """
    is_split = np.zeros(len(data) + 1, bool)
    prev_bytes, next_bytes = data[:-1], data[1:]
    follows_non_space = prev_bytes > ord(" ")
    non_ascii_indices = np.flatnonzero(prev_bytes > 127)
    follows_non_space[non_ascii_indices] = ~np.isin(
        prev_bytes[non_ascii_indices - 1], _WIDE_SPACE_BYTES
    )
    follows_lowercase = (prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))
    is_split[1:-1] = follows_non_space & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_split[1:-1] |= follows_lowercase & (
        (next_bytes == ord(",")) | (next_bytes == ord("."))
    )
    return is_split


class CachingWordEncoder(ABC):
    """Base class that encodes texts word by word, caching up to ``memory`` token IDs."""

    def __init__(self, memory: int):
        self._memory = memory
        self._places: dict[bytes, int] = {}
        self._word_ids = pa.array([], pa.list_(pa.int32()))

    @abstractmethod
    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask over all offsets, including the end, where splitting preserves the IDs."""

    @abstractmethod
    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs of each word."""

    def ids(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = encode_utf8(texts)
        is_split = self.cuts(data)
        is_split[text_offsets] = True
        word_offsets = np.flatnonzero(is_split)
        words = decode_utf8(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_lists(
            self._ids_of_words(words.dictionary).take(words.indices)
        )
        return to_list_array(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        keys = words.view(pa.large_binary()).to_numpy(zero_copy_only=False)
        cache_indices = np.fromiter(
            map(self._places.get, keys, repeat(-1)), np.int64, len(keys)
        )
        is_miss = cache_indices < 0
        cache_indices[is_miss] = len(self._word_ids) + np.arange(is_miss.sum())
        word_ids = pa.concat_arrays(
            [self._word_ids, self.encode_words(words.filter(is_miss))]
        )
        if len(word_ids.values) <= self._memory:
            self._places.update(zip(keys[is_miss], cache_indices[is_miss].tolist()))
            self._word_ids = word_ids
        return word_ids.take(cache_indices)


class ByteLevelEncoder(CachingWordEncoder):
    """Per-task byte-level BPE encoder."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        match_special_tokens: bool,
        memory: int = REMEMBERED_IDS,
    ):
        super().__init__(memory)
        self._definition = vocabulary.definition
        self._match_special_tokens = match_special_tokens
        self._token_sizes = pc.binary_length(vocabulary.token_bytes).to_numpy()
        self._tokenizer: Tokenizer | None = None

    def cuts(self, data: np.ndarray) -> np.ndarray:
        return _find_safe_split_points(data)

    def ids_and_offsets(self, texts: pa.Array) -> list[pa.ListArray]:
        id_lists = self.ids(texts)
        ids, id_offsets = flatten_lists(id_lists)
        data, text_offsets = encode_utf8(texts)
        char_offsets = np.zeros(len(data) + 1, np.int32)
        np.cumsum((data & 0xC0) != 0x80, out=char_offsets[1:])
        token_offsets = lengths_to_offsets(self._token_sizes[ids.to_numpy()])
        text_char_starts = char_offsets[text_offsets][
            offsets_to_row_indices(id_offsets)
        ]
        starts = char_offsets[token_offsets[:-1] + 1] - 1 - text_char_starts
        ends = char_offsets[token_offsets[1:]] - text_char_starts
        return [
            id_lists,
            to_list_array(starts, id_offsets),
            to_list_array(ends, id_offsets),
        ]

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each run of words as one string, then split the IDs by word using token lengths."""
        if self._tokenizer is None:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.encode_special_tokens = not self._match_special_tokens
        data, word_offsets = encode_utf8(words)
        is_run_boundary = ~_find_safe_split_points(data)[word_offsets]
        is_run_boundary[::WORDS_PER_RUN] = True
        id_arrays = [np.zeros(0, np.int32)]
        for run in decode_utf8(data, word_offsets[is_run_boundary]).to_pylist():
            [encoding] = self._tokenizer.encode_batch_fast(
                [run], add_special_tokens=False
            )
            id_arrays.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(id_arrays)
        return to_list_array(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_sizes[ids]), word_offsets),
        )
