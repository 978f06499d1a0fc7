"""Token alignment between two tokenizers, for cross-tokenizer model distillation.

Tokenizer A is a byte-level BPE. Tokenizer B is a SentencePiece model, which prepends a space to the
text, so A gets the same prefix space. Two tokens are linked if their byte ranges overlap, and the
token boundaries shared by both tokenizers split a text into groups. Counting links over a corpus
yields a mapping from one vocabulary to the other.
"""

import os
import uuid
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from depotline.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    flatten_lists,
    map_batches,
    chunk_slices,
    with_batch_columns,
)
from depotline.llm.bpe import ByteLevelEncoder, Vocabulary, CachingWordEncoder
from depotline.llm.merge_path import find_overlaps
from depotline.llm.words import decode_utf8, encode_utf8
from depotline.operators.grouping import aggregate_by_key
from depotline.sources.scratch import materialize

ALIGNMENT_SCHEMA = (
    "n_a long, n_b long, n_groups long, n_links long, groups string, links binary"
)

# Approximate size of each chunk of texts encoded and aligned together. Texts are never split.
SLAB_BYTES = 1 << 19

# Each task holds two tokenizers, so each gets a smaller word cache than a standalone encoder.
REMEMBERED_IDS = 500_000

# The character SentencePiece uses to represent a space.
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Separator after an ID in ``groups``: within a side, after side A, after side B, and at the end.
_SEPARATORS = (",", "|", ";", "")


@dataclass(frozen=True)
class TokenizerPair:
    """Two vocabularies. A pair of token IDs is packed into one integer: ``a_id * b_size + b_id``."""

    a: Vocabulary
    b: Vocabulary

    @property
    def b_size(self) -> int:
        return len(self.b.token_bytes)

    @property
    def pair_type(self) -> np.dtype:
        return np.min_scalar_type(len(self.a.token_bytes) * self.b_size)


def load_sentencepiece_vocabulary(
    name: str, directory: str | None = None
) -> Vocabulary:
    """Load a SentencePiece model, by default from ``$TOKENIZER_DIR``. Pieces must not span words."""
    model = Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes()
    processor = SentencePieceProcessor(model_proto=model)
    pieces = [
        processor.id_to_piece(token_id) for token_id in range(processor.vocab_size())
    ]
    if any(_SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces):
        raise ValueError(f"{name} has pieces that span words")
    token_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(i)
            else piece.replace(_SPACE_MARKER, " ").encode()
        )
        for i, piece in enumerate(pieces)
    ]
    return Vocabulary(model, pa.array(token_bytes, pa.large_binary()))


def align_tokens(
    documents: DataFrame, tokenizers: TokenizerPair, text: str = "text"
) -> DataFrame:
    """Add each full text's alignment ``groups`` and ``links``, plus token, group and link counts.

    ``groups`` lists token IDs in the format ``a1,a2|b1;a3|b2,b3``. ``links`` holds the linked pairs
    in order, packed as the tokenizers' ``pair_type``. Special tokens are never matched. A text that
    is null, empty or does not round-trip byte for byte through both tokenizers has no tokens: its
    counts are 0, and its groups and links are empty.

    All rows, including duplicates, are preserved with their other columns. Existing columns with
    the output names are overwritten, and empty input gives empty output. Memory usage is about 100
    times the size of a text.
    """
    return with_batch_columns(
        documents, text, _Aligner(tokenizers).align, ALIGNMENT_SCHEMA
    )


def count_links(aligned: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return each linked ``pair`` with its ``a_id``, ``b_id`` and total ``count`` over all rows.

    ``is_best`` flags the most frequent pair for each B ID, including ties. Links are pre-aggregated
    within each batch, so frequent pairs do not skew the shuffle.
    """
    pair_type = tokenizers.pair_type

    def count_pairs(links: pa.Array) -> list[np.ndarray]:
        pairs, counts = np.unique(
            encode_utf8(links)[0].view(pair_type), return_counts=True
        )
        return [pairs.astype(np.int64), counts]

    counts = map_batches(
        aligned.select("links"), count_pairs, "pair long, count long"
    ).groupBy("pair")
    counts = materialize(
        counts.agg(
            F.expr(f"pair div {tokenizers.b_size}").alias("a_id"),
            (F.col("pair") % tokenizers.b_size).alias("b_id"),
            F.sum("count").alias("count"),
        )
    )
    with_max = counts.join(
        aggregate_by_key(counts, ["b_id"], highest=F.max("count")), "b_id"
    )
    return with_max.select(
        *counts.columns, (F.col("count") == F.col("highest")).alias("is_best")
    )


def score_links(
    aligned: DataFrame,
    counts: DataFrame,
    tokenizers: TokenizerPair,
    max_broadcast: int = 2_000_000,
) -> DataFrame:
    """Replace ``links`` with ``n_best`` (links flagged ``is_best``) and ``count_sum`` (total count).

    Links missing from ``counts`` contribute nothing. Pairs that account for more than
    ``1 / max_broadcast`` of all links are broadcast; there are at most ``max_broadcast`` of them.
    The remaining links are joined, so the join has no hot keys. The parameter does not affect the
    result.
    """
    counts = materialize(counts.select("pair", "count", F.col("is_best").cast("long")))
    total_links = counts.agg(F.sum("count")).scalar()
    frequent_pairs = (
        counts.filter(F.col("count") > total_links / max_broadcast)
        .toArrow()
        .sort_by("pair")
    )
    lookup_table = np.stack(
        [np.append(column.to_numpy(), -1) for column in frequent_pairs.columns]
    )
    broadcast_lookup = aligned.sparkSession.sparkContext.broadcast(lookup_table)
    pair_type = tokenizers.pair_type

    def score_frequent_links(links: pa.Array) -> list:
        data, byte_offsets = encode_utf8(links)
        pairs = data.view(pair_type)
        offsets = byte_offsets // pair_type.itemsize
        encoded = pa.array(pairs).dictionary_encode()
        lookup = broadcast_lookup.value
        distinct_pairs = encoded.dictionary.to_numpy().astype(np.int64)
        codes = encoded.indices.to_numpy()
        candidates, count, is_best = lookup[
            :, np.searchsorted(lookup[0, :-1], distinct_pairs)
        ]
        is_frequent = candidates == distinct_pairs
        sums = [
            np.diff(lengths_to_offsets((metric * is_frequent)[codes])[offsets])
            for metric in (is_best, count)
        ]
        rare_indices = np.flatnonzero(~is_frequent[codes])
        return [
            *sums,
            to_list_array(
                pairs[rare_indices].astype(np.int64),
                np.searchsorted(rare_indices, offsets),
            ),
        ]

    row_id_col, rare_col = (f"_{uuid.uuid4().hex}" for _ in range(2))
    schema = f"n_best long, count_sum long, {rare_col} array<long>"
    scored = with_batch_columns(aligned, "links", score_frequent_links, schema).drop(
        "links"
    )
    scored = materialize(scored.withColumn(row_id_col, F.monotonically_increasing_id()))
    rare_links = scored.select(row_id_col, F.explode(rare_col).alias("pair")).join(
        counts, "pair"
    )
    sums = F.struct(F.sum("is_best").alias("n_best"), F.sum("count").alias("count_sum"))
    scored = scored.drop(rare_col).join(
        rare_links.groupBy(row_id_col).agg(sums.alias(rare_col)), row_id_col, "left"
    )
    totals = {
        name: F.col(name) + F.zeroifnull(F.col(rare_col)[name])
        for name in ("n_best", "count_sum")
    }
    return scored.withColumns(totals).drop(row_id_col, rare_col)


class _SentencePieceEncoder(CachingWordEncoder):
    """Encoder for texts that already start with the prefix space SentencePiece would add."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__(REMEMBERED_IDS)
        self._processor = SentencePieceProcessor(model_proto=vocabulary.definition)

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask with a split point before each space that is not adjacent to another."""
        is_space = data == ord(" ")
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-2] = ~is_space[:-2] & is_space[1:-1] & ~is_space[2:]
        return is_split

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        stripped_words = pc.utf8_slice_codeunits(words, 1).to_pylist()
        ids = (
            self._processor.encode(stripped_words, num_threads=1)
            if stripped_words
            else []
        )
        return pa.array(ids, pa.list_(pa.int32()))


class _Aligner:
    """Per-task aligner holding both encoders and a precomputed string for each ID and separator."""

    def __init__(self, tokenizers: TokenizerPair):
        self._tokenizers = tokenizers
        self._a = ByteLevelEncoder(
            tokenizers.a, match_special_tokens=False, memory=REMEMBERED_IDS
        )
        self._b = _SentencePieceEncoder(tokenizers.b)
        ids = range(max(len(tokenizers.a.token_bytes), tokenizers.b_size))
        self._spellings = pa.array(
            [f"{token_id}{separator}" for token_id in ids for separator in _SEPARATORS]
        )

    def align(self, texts: pa.Array) -> list[pa.Array]:
        # Release memory from the previous batch, whose output was several times its input size.
        pa.default_memory_pool().release_unused()
        texts = pc.if_else(pc.not_equal(texts, ""), texts, None)
        prefixed = pc.utf8_replace_slice(texts, 0, 0, " ").cast(pa.large_binary())
        chunk_results = []
        for chunk in chunk_slices(encode_utf8(prefixed)[1], SLAB_BYTES):
            a_lists = self._a.ids(prefixed[chunk])
            b_lists = self._b.ids(prefixed[chunk])
            is_lossless = pc.and_(
                pc.equal(self._tokenizers.a.bytes_of(a_lists), prefixed[chunk]),
                pc.equal(self._tokenizers.b.bytes_of(b_lists), prefixed[chunk]),
            )
            row_indices = pc.if_else(is_lossless, np.arange(len(a_lists)), None)
            chunk_results.append(
                self._align_ids(a_lists.take(row_indices), b_lists.take(row_indices))
            )
        return [pa.concat_arrays(column) for column in zip(*chunk_results)]

    def _align_ids(
        self, a_lists: pa.ListArray, b_lists: pa.ListArray
    ) -> list[pa.Array]:
        """Align all texts as one sequence; this is safe because every text ends a group."""
        tokenizers = self._tokenizers
        a_ids, a_offsets, a_ends = _flatten_tokens(a_lists, tokenizers.a)
        b_ids, b_offsets, b_ends = _flatten_tokens(b_lists, tokenizers.b)
        links = find_overlaps(a_ends, b_ends)
        link_offsets = np.searchsorted(links.a, a_offsets)
        group_last_links = np.flatnonzero(np.diff(links.groups, append=-1))
        a_splits, b_splits = (
            np.r_[0, side[group_last_links] + 1] for side in (links.a, links.b)
        )

        # Interleave the IDs so that each group's A tokens are followed by its B tokens.
        interleaved = np.empty(len(a_ids) + len(b_ids), np.int32)
        interleaved[
            np.arange(len(a_ids)) + np.repeat(b_splits[:-1], np.diff(a_splits))
        ] = a_ids
        interleaved[
            np.arange(len(b_ids)) + np.repeat(a_splits[1:], np.diff(b_splits))
        ] = b_ids
        separator_codes = np.zeros(len(interleaved), np.int8)
        token_offsets = a_offsets + b_offsets
        separator_codes[a_splits[1:] + b_splits[:-1] - 1] = _SEPARATORS.index("|")
        separator_codes[a_splits[1:] + b_splits[1:] - 1] = _SEPARATORS.index(";")
        separator_codes[token_offsets[token_offsets > 0] - 1] = _SEPARATORS.index("")
        group_bytes, byte_offsets = encode_utf8(
            self._spellings.take(interleaved * len(_SEPARATORS) + separator_codes)
        )

        pair_type = tokenizers.pair_type
        pairs = a_ids.astype(pair_type)[links.a] * tokenizers.b_size
        pairs += b_ids.astype(pair_type)[links.b]
        offset_arrays = [
            a_offsets,
            b_offsets,
            np.searchsorted(group_last_links, link_offsets),
            link_offsets,
        ]
        return [
            *(pa.array(np.diff(offsets)) for offsets in offset_arrays),
            decode_utf8(group_bytes, byte_offsets[token_offsets]),
            decode_utf8(pairs, link_offsets * pair_type.itemsize).view(
                pa.large_binary()
            ),
        ]


def _flatten_tokens(
    id_lists: pa.ListArray, vocabulary: Vocabulary
) -> tuple[np.ndarray, ...]:
    """Return the flattened token IDs, each text's offsets, and each token's end byte offset."""
    ids, offsets = flatten_lists(id_lists)
    sizes = pc.binary_length(vocabulary.token_bytes).take(ids)
    return ids.to_numpy(), offsets, np.cumsum(sizes.to_numpy())
