"""Queries that run each operator on a directory of corpus tables, given ``(spark, source)``.

``documents`` has doc_id, text and lang; ``labels`` has doc_id, quality and toxic for a subset of
the documents; ``pages`` has page_id, url and html; ``embeddings`` has vec_id and embedding. Rows
marked ``held_out`` are excluded from training, so they can be used to evaluate model accuracy.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.llm import alignment, bpe, neighbours, stages
from depotline.llm.corpus import held_out, read_table
from depotline.llm.fingerprints import evaluate_edit_sensitivity
from depotline.llm.html_text import extract_main_text, fit_extraction_model
from depotline.llm.language import fit_language_model, identify_languages
from depotline.llm.licenses import LicenseIndex, scan_licenses
from depotline.llm.min_max_hash import SimilarityConfig
from depotline.llm.near_duplicates import find_near_duplicates
from depotline.llm.quality import score_quality
from depotline.llm.repeats import remove_repeats
from depotline.llm.toxicity import fit_toxicity_model, score_toxicity
from depotline.sources.scratch import materialize

LOG = logging.getLogger(__name__)


def token_round_trip(
    spark: SparkSession,
    source: str,
    tokenizer: str = "byte_bpe_50k.tiktoken",
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Encode and decode each document, returning digests to verify the round trip is lossless."""
    vocabulary = bpe.load_vocabulary(tokenizer, tokenizer_folder)
    return bpe.round_trip(read_table(spark, source, "documents"), vocabulary).select(
        "doc_id",
        F.size("starts").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0))
        .cast("long")
        .alias("n_chars"),
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Return the predicted language and confidence score for each document."""
    documents = read_table(spark, source, "documents")
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(
    spark: SparkSession, source: str, threshold: float = 0.5
) -> DataFrame:
    """Score each document's toxicity, using only the toxic ids and toxic rate from the labels."""
    documents = read_table(spark, source, "documents")
    labels = read_table(spark, source, "labels").filter(~held_out())
    is_toxic = F.col("toxic") == 1
    toxic_rate = labels.agg(F.avg(is_toxic.cast("int"))).first()[0]
    # A positive-only label set gives no information about the corpus's class prior.
    prior = None if toxic_rate == 1 else toxic_rate
    model = fit_toxicity_model(
        documents.filter(~held_out()), labels.filter(is_toxic), prior
    )
    return _to_predictions(score_toxicity(documents, model), threshold)


def quality_scores(
    spark: SparkSession, source: str, threshold: float = stages.MIN_QUALITY_SCORE
) -> DataFrame:
    """Score each document's quality, using only the ids of good documents from the labels."""
    documents = read_table(spark, source, "documents")
    model = stages.train_quality_model(spark, documents, source)
    return _to_predictions(score_quality(documents, model), threshold)


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Compare each document's fingerprint with those of an edited copy and the next document."""
    return evaluate_edit_sensitivity(read_table(spark, source, "documents"))


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return stages.pack_documents(spark, read_table(spark, source, "documents"), source)


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, source, "pages")
    return extract_main_text(pages, fit_extraction_model(pages)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def nearest_neighbours(
    spark: SparkSession, source: str, k: int = 20, query_step: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each vector whose id is divisible by ``query_step``.

    All vectors are indexed. The search is tuned on the non-query vectors, and recall is then
    measured on the queries.
    """
    embeddings = read_table(spark, source, "embeddings")
    is_query = F.col("vec_id") % query_step == 0
    index = neighbours.build_index(embeddings)
    queries = embeddings.filter(is_query)
    probe_ratio = neighbours.calibrate_probe_ratio(
        index, embeddings.filter(~is_query), k
    )
    metrics = neighbours.evaluate_index(index, queries, k, probe_ratio)
    LOG.info("recall %.3f against brute force, scoring %.3f of the vectors", *metrics)
    return neighbours.search(index, queries, k, probe_ratio)


def duplicate_groups(spark: SparkSession, source: str, percent: int = 85) -> DataFrame:
    """Group exact and near duplicates, and flag the document to keep in each group."""
    return find_near_duplicates(
        read_table(spark, source, "documents"), SimilarityConfig(percent)
    )


def declared_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Return the licences declared in the documents and the location of each match."""
    return scan_licenses(read_table(spark, source, "documents"), LicenseIndex())


def token_alignments(
    spark: SparkSession,
    source: str,
    tokenizer_a: str = "byte_bpe_50k.json",
    tokenizer_b: str = "piece_bpe_32k.model",
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Align two tokenizers' output for each document and score the links by corpus frequency."""
    tokenizers = alignment.TokenizerPair(
        bpe.load_vocabulary(tokenizer_a, tokenizer_folder),
        alignment.load_sentencepiece_vocabulary(tokenizer_b, tokenizer_folder),
    )
    aligned = alignment.align_tokens(read_table(spark, source, "documents"), tokenizers)
    summary_cols = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = materialize(
        aligned.select(*summary_cols, "links", digest.alias("groups_sha256"))
    )
    link_counts = alignment.count_links(aligned, tokenizers)
    scored = alignment.score_links(aligned, link_counts, tokenizers)
    return scored.select(*summary_cols, "n_best", "count_sum", "groups_sha256")


def repeated_passages(
    spark: SparkSession, source: str, min_length: int = 400
) -> DataFrame:
    """Report how much of each document is removed by corpus-wide substring deduplication."""
    num_bytes = F.zeroifnull(F.octet_length("text")).cast("long")
    return remove_repeats(read_table(spark, source, "documents"), min_length).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _to_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)
