"""Tests that sequence packing preserves all tokens, minimizes padding and solves subset sum."""

import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from depotline.llm import packing
from depotline.llm.queries import packed_sequences
from tests.llm.support import index_by_id, create_df, read_rows

LENGTH_HISTOGRAMS = st.dictionaries(st.integers(1, 30), st.integers(0, 4), max_size=5)


def pack_token_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def assert_contiguous_sequences(rows: list, capacity: int) -> int:
    """Assert that offsets and sequence IDs are contiguous and no sequence exceeds ``capacity``.

    Return the number of sequences.
    """
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and set(sequence_lengths) == set(
        range(len(sequence_lengths))
    )
    return len(sequence_lengths)


@settings(deadline=None, database=None)
@given(LENGTH_HISTOGRAMS, st.integers(0, 60))
def test_subset_sum_matches_brute_force(length_counts, capacity):
    selected = packing.solve_subset_sum(length_counts, capacity)
    combinations = product(*(range(count + 1) for count in length_counts.values()))
    totals = (sum(map(int.__mul__, length_counts, counts)) for counts in combinations)
    assert selected <= Counter(length_counts)
    assert sum(selected.elements()) == max(
        total for total in totals if total <= capacity
    )


def test_large_scale_plan_has_few_patterns_and_is_near_optimal():
    rng = random.Random(1)
    counts = {
        length: rng.randrange(10**11) // (20 + length) for length in range(1, 1025)
    }
    patterns = packing.plan_patterns(counts, 1024)
    packed_counts = Counter()
    for pattern in patterns:
        assert sum(pattern.pieces.elements()) <= 1024
        packed_counts.update(
            {length: n * pattern.sequences for length, n in pattern.pieces.items()}
        )
    lower_bound = sum(length * count for length, count in counts.items()) / 1024
    assert packed_counts == Counter(counts) and len(patterns) < 3000
    assert sum(pattern.sequences for pattern in patterns) < 1.001 * lower_bound


def test_minimum_slack_outperforms_first_fit_decreasing():
    patterns = packing.plan_patterns({5: 1, 4: 2, 3: 1, 2: 2}, 10)
    assert sum(pattern.sequences for pattern in patterns) == 2


def test_documents_round_trip_through_packed_sequences(spark):
    encoded_docs = [
        None,
        *(pack_token_ids(list(range(100 * n, 100 * n + n))) for n in range(40)),
    ]
    df = create_df(spark, "doc_id long, packed_ids binary", enumerate(encoded_docs))
    df = df.selectExpr("*", "'mine' AS length", "'mine' AS `rank`", "'mine' AS `a.b`")
    packed_df = packing.pack_pieces(
        packing.split_into_pieces(df, end_id=2, capacity=8), capacity=8
    )
    sequences = index_by_id(packing.assemble_sequences(packed_df))
    pieces = packed_df.collect()
    assert_contiguous_sequences(pieces, 8)
    restored = defaultdict(bytes)
    for row in sorted(pieces, key=lambda row: row.piece):
        assert 4 * row.start == len(restored[row.doc_id]) and (
            row.length == 8 or row.piece == 0
        )
        assert row["rank"] == row["a.b"] == "mine"
        sequence = sequences[row.sequence_id]
        assert row.offset in sequence.offsets
        restored[row.doc_id] += sequence.packed_ids[4 * row.offset :][: 4 * row.length]
    assert restored == {
        n: (ids or b"") + pack_token_ids([2]) for n, ids in enumerate(encoded_docs)
    }


def test_handles_duplicate_rows_and_invalid_lengths(spark):
    lengths = [3] * 900 + [4] * 450 + [None, 0, 11]
    pieces_df = create_df(
        spark, "length int, offset string", [(n, "mine") for n in lengths]
    )
    packed_df = packing.pack_pieces(pieces_df, capacity=10)
    rows = packed_df.collect()
    assert (
        packing.assemble_sequences(
            packed_df.selectExpr("*", "X'00' AS packed_ids")
        ).count()
        == 450
    )
    assert Counter(row.length for row in rows if row.sequence_id is None) == Counter(
        [None, 0, 11]
    )
    assert (
        assert_contiguous_sequences(
            [row for row in rows if row.sequence_id is not None], 10
        )
        == 450
    )
    assert packing.pack_pieces(pieces_df.limit(0)).collect() == []


def test_sample_corpus_is_split_and_packed_with_minimal_padding(spark, sample):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    token_ids_by_doc = {
        row["doc_id"]: [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 2]
        for row in read_rows(sample, "documents")
    }
    rows = packed_sequences(spark, sample).collect()
    total_tokens = sum(map(len, token_ids_by_doc.values()))
    for row in rows:
        piece = token_ids_by_doc[row.doc_id][row.start :][: row.length]
        assert row.ids_crc32 == zlib.crc32(pack_token_ids(piece))
    assert sum(row.length for row in rows) == total_tokens
    assert assert_contiguous_sequences(rows, 1024) <= 1.01 * total_tokens / 1024
