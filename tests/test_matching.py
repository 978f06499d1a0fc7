"""Tests for matching feed keys to stored keys with different spellings. All names are fictional."""

import random
import unicodedata
from collections import defaultdict

import pytest

from depotline.masterdata.matching import FIELD_DOMAINS, match_feed_keys
from tests.support import select_sorted, get_physical_plan, write_tables

# Case-mapping and normalization edge cases, plus combining marks, whitespace and homoglyphs.
UNICODE_ALPHABET = [*"IİıiAaÅåÇçŞşßẞΣσςǅ \t ﬁＡÅ", "̇", "̧", "̊", "̨", "​"]


def reference_match_key(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text.rstrip(" ").lower())
    return decomposed.replace("i̇", "i").replace("ı", "i")


def run_matching(
    spark, source_dir, stored_names: list[str], feed_names: list[str | None], **options
) -> list[tuple]:
    source = write_tables(
        source_dir,
        partners=[{"partner_name": name} for name in stored_names],
        master_feed=[{"partner_name": name} for name in feed_names],
    )
    result_df = match_feed_keys(spark, source, **options)
    return select_sorted(
        result_df, "feed_id", "feed_value", "match_count", "stored_id", "stored_value"
    )


def test_random_spellings_match_reference_implementation(spark, tmp_path, as_if_large):
    rng = random.Random(1)
    names = [
        "".join(rng.choices(UNICODE_ALPHABET, k=rng.randint(0, 3))) for _ in range(2000)
    ]
    stored_names = names[:400]
    feed_names = names[400:]
    stored_by_key = defaultdict(list)
    for stored_id, name in enumerate(stored_names, 1):
        stored_by_key[reference_match_key(name)].append((stored_id, name))
    expected = [
        (feed_id, name, len(matches), *matches[0])
        for feed_id, name in enumerate(feed_names, 1)
        if name.strip(" ")
        and name not in stored_names
        and (matches := stored_by_key[reference_match_key(name)])
    ]
    assert (
        len(expected) > 100
        and run_matching(spark, tmp_path, stored_names, feed_names) == expected
    )


def test_folds_turkish_i_variants_but_preserves_accents_and_leading_spaces(
    spark, tmp_path
):
    stored_names = ["İzmir Işık", "izmir isik", "İZMİR IŞIK", " "]
    feed_names = [
        "IZMIR İŞİK  ",
        "İzmir Işık",
        " izmir isik",
        "ızmır ısık",
        "izmir isík",
        "",
        "  ",
        None,
    ]
    assert run_matching(spark, tmp_path, stored_names, feed_names) == [
        (1, "IZMIR İŞİK  ", 2, 1, "İzmir Işık"),
        (4, "ızmır ısık", 1, 2, "izmir isik"),
    ]


@pytest.mark.parametrize(
    "collation, found",
    [
        ("tr_CI_RTRIM", ["ÇINAR", "çınar "]),
        ("tr_CI", ["ÇINAR"]),
        ("UNICODE_CI_AI", ["Cınar"]),
    ],
)
def test_collation_overrides_default_normalization(
    spark, tmp_path, as_if_large, collation, found
):
    feed_names = ["ÇINAR", "ÇİNAR", "çınar ", "Cınar", "Çınar"]
    rows = run_matching(spark, tmp_path, ["Çınar"], feed_names, collation=collation)
    assert [row[1] for row in rows] == found
    assert "Python" not in get_physical_plan(
        match_feed_keys(spark, str(tmp_path), collation=collation)
    )


def test_each_field_matches_its_own_domain_regardless_of_entity(spark, tmp_path):
    lookup_kinds = [
        "UNIT",
        "CATEGORY",
        "CITY",
        "TOWN",
        "DISTRICT",
        "DISTRICT",
        "BRANCH",
    ]
    source = write_tables(
        tmp_path,
        lookups=[
            {"kind": kind, "code": "Code", "name": "Name"} for kind in lookup_kinds
        ],
        partners=[{"partner_id": 8, "partner_name": "Name", "is_active": False}],
        products=[{"product_id": 9, "sku": "Code", "product_name": "Name"}],
        master_feed=[dict.fromkeys(FIELD_DOMAINS, text) for text in ("NAME", "CODE")],
    )
    assert select_sorted(
        match_feed_keys(spark, source), "feed_id", "field", "match_count", "stored_id"
    ) == [
        (1, "category_name", 1, 2),
        (1, "city", 1, 3),
        (1, "district", 2, 5),
        (1, "partner_name", 1, 8),
        (1, "town", 1, 4),
        (2, "component_sku", 1, 9),
        (2, "sku", 1, 9),
        (2, "unit_code", 1, 1),
    ]
