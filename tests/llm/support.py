"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "north": "ka ri sto ul vek mö lin dra hu sk".split(),
    "south": "la mi co ez ño ba que ti ra do".split(),
    "east": "жа ко ли ну пре ст ви да ом ек".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "1 2 3 ... 4",
    "x",
    "\0",
    "🙂" * 3,
    "ünï cödé 中文",
    "z" * 50_000,
]


def prose(seed: int, num_words: int = 120, language: str = "north") -> str:
    """Generate sentences of random syllables. The output is deterministic for given arguments."""
    rng = random.Random(f"{language}{seed}")
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    sentences = (" ".join(words[start : start + 9]) for start in range(0, num_words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(list(rows), schema).coalesce(2)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_df(spark, "doc_id long, text string", enumerate(texts))


def create_edge_case_documents_df(
    spark: SparkSession, *extra_columns: str
) -> DataFrame:
    """Create documents from ``EDGE_CASE_TEXTS``, plus a very long text, a duplicate row and a null id.

    Each of ``extra_columns`` is added with the literal value "mine", to test column name collisions.
    """
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, prose(50, 100_000)),
        *[(51, prose(51))] * 2,
    ]
    df = create_df(spark, "doc_id long, text string", [*rows, (None, prose(52))])
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in extra_columns))


def index_by_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}


def write_corpus(folder: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_rows(source: str, table: str) -> list[dict]:
    return pq.read_table(f"{source}/{table}.parquet").to_pylist()
