"""Test token alignment against both tokenizer libraries and a byte-level brute force. Texts are synthetic."""

import hashlib
import os
import random
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from depotline.llm import alignment, bpe
from depotline.llm.merge_path import find_diagonal_crossings, find_overlaps
from depotline.llm.queries import token_alignments
from tests.llm.support import (
    index_by_id,
    create_documents_df,
    create_edge_case_documents_df,
    read_rows,
)

A_FILE = "byte_bpe_50k.json"
B_FILE = "piece_bpe_32k.model"
TOKEN_END_OFFSETS = st.sets(st.integers(1, 60)).map(
    lambda ends: np.array([*sorted(ends), 61])
)
SNIPPETS = [
    *"abe.,'1é中🙂\n\r\t\0 　�",
    " ",
    " ",
    "   ",
    "the",
    "tion",
    "'s",
    "<s>",
    "<unk>",
    "<0x41>",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizers():
    a_vocab = bpe.load_vocabulary(A_FILE)
    b_vocab = alignment.load_sentencepiece_vocabulary(B_FILE)
    return alignment.TokenizerPair(a_vocab, b_vocab)


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    folder = os.environ["TOKENIZER_DIR"]
    a_tokenizer = Tokenizer.from_file(f"{folder}/{A_FILE}")
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(model_file=f"{folder}/{B_FILE}")


def brute_force_byte_alignment(a_sizes, b_sizes) -> list[tuple[int, int, int]]:
    """Return the distinct (A token, B token, group) index triples over all bytes."""
    a_indices, b_indices = (
        [n for n, size in enumerate(sizes) for _ in range(size)]
        for sizes in (a_sizes, b_sizes)
    )
    shared_boundaries = set(accumulate(a_sizes)) & set(accumulate(b_sizes))
    groups = accumulate(
        int(offset in shared_boundaries) for offset in range(len(a_indices))
    )
    return list(dict.fromkeys(zip(a_indices, b_indices, groups)))


def brute_force_alignment(
    text: str | None,
) -> tuple[list[int], str, list[tuple[int, int]]]:
    """Return a text's ``[n_a, n_b, n_groups, n_links]``, serialized groups and linked id pairs."""
    a_tokenizer, b_tokenizer = libraries()
    if not text or "▁" in text:
        return [0] * 4, "", []
    encoded = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = b_tokenizer.encode(text)
    a_ids = encoded.ids
    pieces = (b_tokenizer.id_to_piece(n).replace("▁", " ") for n in b_ids)
    b_sizes = [
        1 if b_tokenizer.is_byte(n) else len(piece.encode())
        for n, piece in zip(b_ids, pieces)
    ]
    links = brute_force_byte_alignment(list(map(len, encoded.tokens)), b_sizes)
    groups = [({}, {}) for _ in range(links[-1][2] + 1)]
    for i, j, group in links:
        groups[group][0][i], groups[group][1][j] = str(a_ids[i]), str(b_ids[j])
    serialized = ";".join(
        "|".join(",".join(side.values()) for side in group) for group in groups
    )
    sizes = [len(a_ids), len(b_ids), len(groups), len(links)]
    return sizes, serialized, [(a_ids[i], b_ids[j]) for i, j, _ in links]


def weights(link_lists: list[list]) -> list[list[int]]:
    """Return the expected ``n_best`` and ``count_sum`` for each list of links."""
    counts = Counter(link for links in link_lists for link in links)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return [
        [
            sum(counts[link] == max_counts[link[1]] for link in links),
            sum(map(counts.get, links)),
        ]
        for links in link_lists
    ]


@settings(deadline=None, database=None)
@given(TOKEN_END_OFFSETS, TOKEN_END_OFFSETS)
def test_diagonal_crossings_match_serial_merge(a_ends, b_ends):
    merged = sorted([(end, "a") for end in a_ends] + [(end, "b") for end in b_ends])
    expected = [0, *accumulate(side == "a" for _, side in merged)]
    assert (
        find_diagonal_crossings(a_ends, b_ends, np.arange(len(expected))).tolist()
        == expected
    )


@settings(deadline=None, database=None, max_examples=300)
@given(TOKEN_END_OFFSETS, TOKEN_END_OFFSETS, st.integers(1, 9))
def test_overlaps_and_groups_are_independent_of_chunk_size(a_ends, b_ends, chunk_size):
    expected = brute_force_byte_alignment(
        np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0)
    )
    assert list(zip(*find_overlaps(a_ends, b_ends, chunk_size))) == expected


def assert_aligned(rows: list, tokenizers) -> None:
    for row in rows:
        pairs = np.frombuffer(row.links, tokenizers.pair_type).tolist()
        links = [divmod(pair, tokenizers.b_size) for pair in pairs]
        sizes = [row.n_a, row.n_b, row.n_groups, row.n_links]
        assert (sizes, row.groups, links) == brute_force_alignment(row.text)


def random_texts(count: int) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(SNIPPETS, k=rng.randrange(12))) for _ in range(count)]


def test_random_text_alignment_matches_reference_tokenizers(
    spark, monkeypatch, tokenizers
):
    monkeypatch.setattr(alignment, "SLAB_BYTES", 2000)
    df = create_documents_df(
        spark, [*random_texts(5000), "a ▁bar comes back as a blank", "next"]
    )
    assert_aligned(alignment.align_tokens(df, tokenizers).collect(), tokenizers)


@pytest.mark.parametrize("max_broadcast", [1, 100, 10**6])
def test_link_scores_are_independent_of_broadcast_threshold(
    spark, tokenizers, max_broadcast
):
    texts = random_texts(200) + ["the same text"] * 100
    aligned = alignment.align_tokens(create_documents_df(spark, texts), tokenizers)
    counts = alignment.count_links(aligned, tokenizers)
    link_lists = [brute_force_alignment(text)[2] for text in texts]
    expected = Counter(link for links in link_lists for link in links)
    assert {(row.a_id, row.b_id): row["count"] for row in counts.collect()} == expected
    rows = sorted(
        alignment.score_links(aligned, counts, tokenizers, max_broadcast).collect()
    )
    assert [[row.n_best, row.count_sum] for row in rows] == weights(link_lists)


def test_handles_edge_case_rows(spark, tokenizers):
    def align_and_score(df) -> list:
        aligned = alignment.align_tokens(df, tokenizers)
        counts = alignment.count_links(aligned, tokenizers)
        return alignment.score_links(aligned, counts, tokenizers).collect()

    df = create_edge_case_documents_df(
        spark, "links", "groups", "n_best", "pair", "count", "is_best"
    )
    assert_aligned(alignment.align_tokens(df, tokenizers).collect(), tokenizers)
    rows = align_and_score(df)
    assert len(rows) == df.count() and {row.pair for row in rows} == {"mine"}
    expected = weights([brute_force_alignment(row.text)[2] for row in rows])
    assert [[row.n_best, row.count_sum] for row in rows] == expected
    assert align_and_score(df.limit(0)) == []
    assert align_and_score(create_documents_df(spark, [None]))[0][2:] == (
        0,
        0,
        0,
        0,
        "",
        0,
        0,
    )


def test_sample_alignments_match_brute_force(spark, sample):
    documents = read_rows(sample, "documents")
    sizes, groups, links = zip(
        *(brute_force_alignment(row["text"]) for row in documents)
    )
    digests = [text and hashlib.sha256(text.encode()).hexdigest() for text in groups]
    assert index_by_id(token_alignments(spark, sample)) == {
        row["doc_id"]: (row["doc_id"], *doc_sizes, *doc_weights, digest)
        for row, doc_sizes, doc_weights, digest in zip(
            documents, sizes, weights(links), digests
        )
    }
