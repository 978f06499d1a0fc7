"""Find feed keys that are near matches for stored master data.

Loads use exact string matching. A feed from a database with a looser collation can therefore
insert "ACME " as a duplicate of "Acme", or fail to match "İZMİR". This check reports such keys
before loading.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.functions.conditions import is_blank
from depotline.operators.grouping import aggregate_by_key, stack
from depotline.sources.tables import Tables

# Maps each feed field to the master data domain it references.
FIELD_DOMAINS = {
    "partner_name": "PARTNER",
    "sku": "PRODUCT",
    "component_sku": "PRODUCT",
    "unit_code": "UNIT",
    "category_name": "CATEGORY",
    "city": "CITY",
    "town": "TOWN",
    "district": "DISTRICT",
}


def match_feed_keys(
    spark: SparkSession, source: str, *, collation: str | None = None
) -> DataFrame:
    """Return feed names and codes that have a near match in master data but no exact match.

    By default, values are compared using :func:`normalize_match_key`. If a Spark ``collation`` such
    as ``tr_CI_RTRIM`` or ``UNICODE_CI_AI`` is given, they are compared under that collation instead.
    For each feed row and field, the result has the number of matching stored rows, active or not,
    and the id and value of the match with the lowest id. Null and blank values never match.
    """
    tables = Tables(spark, source)

    def build_match_key(column: str) -> Column:
        return (
            F.collate(column, collation) if collation else normalize_match_key(column)
        )

    stored_values = _get_stored_values(tables)
    exact_keys = aggregate_by_key(stored_values, ["domain", "stored_value"]).toDF(
        "domain", "feed_value"
    )
    unmatched_values = _get_feed_values(tables).join(
        exact_keys, exact_keys.columns, "left_anti"
    )
    candidates = aggregate_by_key(
        stored_values.withColumn("key", build_match_key("stored_value")),
        ["domain", "key"],
        match_count=F.count("*"),
        first=F.min(F.struct("stored_id", "stored_value")),
    )
    near_matches = unmatched_values.withColumn(
        "key", build_match_key("feed_value")
    ).join(candidates, ["domain", "key"])
    return near_matches.select(
        "feed_id", "field", "feed_value", "match_count", "first.*"
    )


def normalize_match_key(column: str) -> Column:
    """Trim trailing spaces, lowercase, apply NFD normalization and fold Turkish variants of i.

    I, İ, ı and i compare equal regardless of the keyboard layout used for data entry, while other
    accents and leading whitespace remain significant. No collation behaves this way, and Spark has
    no built-in function for Unicode decomposition.
    """

    @F.arrow_udf("string")
    def normalize_nfd(values: pa.Array) -> pa.Array:
        return pc.utf8_normalize(values, "NFD")

    # Without an explicit collation, lowercasing would depend on the system locale.
    lowercased = F.lower(F.collate(F.rtrim(column), "UNICODE"))
    i_variants_pattern = "\N{LATIN SMALL LETTER DOTLESS I}|i\N{COMBINING DOT ABOVE}"
    return F.regexp_replace(
        normalize_nfd(F.collate(lowercased, "UTF8_BINARY")), i_variants_pattern, "i"
    )


def _get_feed_values(tables: Tables) -> DataFrame:
    fields = [
        F.expr(f"struct('{name}' AS field, '{domain}' AS domain, {name} AS feed_value)")
        for name, domain in FIELD_DOMAINS.items()
    ]
    feed_values = tables["master_feed"].select("feed_id", F.inline(F.array(*fields)))
    return feed_values.filter(~is_blank("feed_value"))


def _get_stored_values(tables: Tables) -> DataFrame:
    kind = F.col("kind")
    lookups = tables["lookups"].filter(
        kind.isin("UNIT", "CATEGORY", "CITY", "TOWN", "DISTRICT")
    )
    domain_dfs = [
        tables["partners"].select(F.lit("PARTNER"), "partner_id", "partner_name"),
        tables["products"].select(F.lit("PRODUCT"), "product_id", "sku"),
        lookups.select(kind, "lookup_id", F.expr("if(kind = 'UNIT', code, name)")),
    ]
    return stack(df.toDF("domain", "stored_id", "stored_value") for df in domain_dfs)
