"""Test that BPE ids and offsets match the tokenizer libraries and that decoding round-trips."""

import base64
import hashlib
import os
import random
import struct
from pathlib import Path

import pytest
import tiktoken
from tokenizers import Tokenizer

from depotline.llm import bpe
from depotline.llm.queries import token_round_trip
from tests.llm.support import (
    index_by_id,
    create_documents_df,
    create_df,
    create_edge_case_documents_df,
    prose,
    read_rows,
)
from tests.support import session_settings

# The pre-tokenization regex that the tiktoken rank files expect.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0    　​",
    *"aZ7.,'!é中🙂",
    *["  ", "\n\n", "'s", "'ll", " the", "word", "2024", "<|endoftext|>", "é"],
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def plain_encoder():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def random_texts(count: int) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(count)]


@pytest.mark.parametrize("remembered", [0, 500, bpe.REMEMBERED_IDS])
def test_ids_match_tiktoken_for_any_cache_size(
    spark, monkeypatch, vocabulary, plain_encoder, remembered
):
    monkeypatch.setattr(bpe, "REMEMBERED_IDS", remembered)
    texts = random_texts(3000) + [prose(seed) for seed in range(50)]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}):
        rows = bpe.encode(create_documents_df(spark, texts), vocabulary).collect()
    assert [row.ids for row in rows] == [
        plain_encoder.encode_ordinary(row.text) for row in rows
    ]


@pytest.mark.parametrize("special", [False, True])
def test_offsets_and_special_tokens_match_reference_tokenizer(spark, special):
    vocabulary = bpe.load_vocabulary("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.encode_special_tokens = not special
    encoded = bpe.encode(
        create_documents_df(spark, random_texts(500)),
        vocabulary,
        match_special_tokens=special,
    )
    for row in encoded.collect():
        expected = tokenizer.encode(row.text, add_special_tokens=False)
        assert (row.ids, list(zip(row.starts, row.ends))) == (
            expected.ids,
            expected.offsets,
        )


def test_encode_then_decode_preserves_edge_case_rows(spark, vocabulary):
    input_df = create_edge_case_documents_df(spark, "ids", "decoded_text", "note")
    rows = bpe.decode(bpe.encode(input_df, vocabulary), vocabulary).collect()
    assert len(rows) == input_df.count()
    for row in rows:
        assert (row.decoded_text, row.note) == (row.text or "", "mine")
        assert bool(row.ids) == bool(row.text)
    assert (
        bpe.decode(bpe.encode(input_df.limit(0), vocabulary), vocabulary).collect()
        == []
    )


def test_round_trip_preserves_edge_case_rows(spark, vocabulary, plain_encoder):
    input_df = create_edge_case_documents_df(spark, "packed_ids", "starts", "note")
    rows = bpe.round_trip(input_df, vocabulary).collect()
    assert len(rows) == input_df.count()
    for row in rows:
        ids = plain_encoder.encode_ordinary(row.text or "")
        assert (row.packed_ids, len(row.starts)) == (
            struct.pack(f"<{len(ids)}I", *ids),
            len(ids),
        )
        assert (row.decoded_bytes.decode(), row.note) == (row.text or "", "mine")
    assert bpe.round_trip(input_df.limit(0), vocabulary).collect() == []


def test_decode_handles_partial_characters_and_unknown_ids(
    spark, vocabulary, plain_encoder
):
    emoji_ids = plain_encoder.encode_ordinary("🙂")
    id_lists = [emoji_ids, emoji_ids[:1], emoji_ids[1:], [64, -1, None, 99_999], None]
    rows = index_by_id(
        bpe.decode(
            create_df(spark, "id int, ids array<int>", enumerate(id_lists)), vocabulary
        )
    )
    assert rows[0].decoded_text == "🙂"
    assert rows[1].decoded_text == "�"
    assert rows[1].decoded_bytes + rows[2].decoded_bytes == "🙂".encode()
    assert [rows[3].decoded_text, rows[4].decoded_text] == ["a" + "�" * 3, ""]


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary("word_bpe_49k.json")


def test_sample_digests_match_reference(spark, sample, plain_encoder):
    rows = index_by_id(token_round_trip(spark, sample))
    for document in read_rows(sample, "documents"):
        text = document["text"]
        ids = plain_encoder.encode_ordinary(document["text"])
        assert rows.pop(document["doc_id"])[1:] == (
            len(ids),
            hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
            len(text),
        )
    assert not rows
