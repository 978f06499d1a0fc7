"""Pipeline stages that turn raw documents into training sequences.

Each stage takes ``(spark, documents, source)``, where ``source`` is the directory of the corpus
tables, and fits any model it needs on its input documents. Filter stages preserve all input columns
regardless of their names, and empty input gives empty output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.llm import bpe, packing
from depotline.llm.corpus import held_out, read_table
from depotline.llm.language import UNDETERMINED, fit_language_model, identify_languages
from depotline.llm.near_duplicates import drop_near_duplicates
from depotline.llm.quality import QualityModel, fit_quality_model, score_quality
from depotline.sources.scratch import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

MIN_LANGUAGE_SCORE = 0.4
MIN_QUALITY_SCORE = 0.3
END_OF_DOCUMENT_ID = 2


def run_stages(spark: SparkSession, source: str, stages: Sequence[Stage]) -> DataFrame:
    """Run the stages in order, materializing each result to the shared scratch directory."""
    df = read_table(spark, source, "documents")
    for stage in stages:
        df = materialize(stage(spark, df, source))
    return df


def keep_identified_languages(
    spark: SparkSession,
    documents: DataFrame,
    source: str,
    min_score: float = MIN_LANGUAGE_SCORE,
) -> DataFrame:
    """Drop texts that are null, have no letters, or do not match any labelled language well.

    A document's own ``lang`` may be null or incorrect. If there is no training data for any
    language, all texts containing a letter are kept. Duplicate rows are kept or dropped together.
    """
    model = fit_language_model(documents.filter(~held_out()))
    if not model.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return (
        identify_languages(_wrap_row_in_struct(documents), model)
        .filter(is_identified)
        .select("row.*")
    )


def keep_good_quality(
    spark: SparkSession,
    documents: DataFrame,
    source: str,
    min_score: float = MIN_QUALITY_SCORE,
) -> DataFrame:
    """Drop texts that are null, blank, or dissimilar to those marked as good in ``labels``.

    If none are marked, all non-blank texts are kept. Duplicate rows are kept or dropped together.
    """
    scored = score_quality(
        _wrap_row_in_struct(documents), train_quality_model(spark, documents, source)
    )
    return scored.filter(F.col("score") >= min_score).select("row.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, documents: DataFrame, source: str
) -> DataFrame:
    """Deduplicate documents with at least 80% five-word shingle similarity, keeping the lowest id.

    Null and blank texts never count as duplicates. One row is kept per id, and null ids are dropped.
    """
    return drop_near_duplicates(documents)


def pack_documents(
    spark: SparkSession,
    documents: DataFrame,
    source: str,
    tokenizer: str = "byte_bpe_50k.json",
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Tokenize, split and pack all rows; return each piece's position and token id checksum.

    A null or empty text yields one piece containing only the end-of-document token. Duplicate rows
    and rows with a null id are packed like any other row.
    """
    vocabulary = bpe.load_vocabulary(tokenizer, tokenizer_folder)
    encoded = bpe.encode_packed(documents, vocabulary, match_special_tokens=True)
    pieces = packing.split_into_pieces(
        encoded.select("doc_id", "packed_ids"), END_OF_DOCUMENT_ID
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("packed_ids")).drop("packed_ids")
    )


def train_quality_model(
    spark: SparkSession, documents: DataFrame, source: str
) -> QualityModel:
    """Train a quality classifier, using documents marked as good in ``labels`` as positives."""
    trusted = read_table(spark, source, "labels").filter(
        ~held_out() & (F.col("quality") == 1)
    )
    return fit_quality_model(documents.filter(~held_out()), trusted)


def _wrap_row_in_struct(documents: DataFrame) -> DataFrame:
    """Select ``text`` and a ``row`` struct of all columns, so new columns cannot overwrite them."""
    return documents.select("text", F.struct("*").alias("row"))
