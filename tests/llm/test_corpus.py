"""Tests for the held-out split and key sampling."""

import zlib
from collections import Counter

import pytest

from depotline.llm.corpus import (
    MAX_SAMPLE_SIZE,
    held_out,
    select_sampled_rows,
    sample_keys,
)
from tests.llm.support import create_df


def test_held_out_split_uses_crc32_of_id(spark):
    ids = [*range(-5, 100), None]
    rows = (
        create_df(spark, "doc_id long", zip(ids)).select("doc_id", held_out()).collect()
    )
    assert dict(rows) == {
        n: n is not None and zlib.crc32(str(n).encode()) % 5 == 0 for n in ids
    }


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(20_000).selectExpr("id", "if(id < 10, 0, sign(id - 500)) AS g")
    sampled_keys = sample_keys(df, "id", 211, balance="g").collect()
    group_counts = Counter(
        row.g for row in df.filter(df.id.isin([n for (n,) in sampled_keys])).collect()
    )
    assert (
        len(sampled_keys) == 211
        and group_counts[0] == 11
        and min(group_counts[-1], group_counts[1]) > 70
    )
    assert (
        sample_keys(df.repartition(5), "id", 211, balance="g").collect() == sampled_keys
    )


def test_small_table_is_fully_sampled_and_deduplicated_by_key(spark):
    df = create_df(
        spark,
        "id long, text string",
        [(1, "b"), (1, "a"), (None, "c"), (2, None)] * 500,
    )
    sampled_df = select_sampled_rows(df, sample_keys(df, "id", 2))
    assert sorted(sampled_df.collect()) == [(1, "a"), (2, None)]


def test_rejects_sample_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="at most"):
        sample_keys(spark.range(1), "id", MAX_SAMPLE_SIZE + 1)
