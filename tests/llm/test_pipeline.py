"""Per-stage and end-to-end tests for the corpus pipeline, using a synthetic corpus."""

import pyarrow as pa
import pytest

import corpus_pipeline
from depotline.llm.corpus import read_table
from depotline.sources.scratch import materialize
from tests.llm.support import create_edge_case_documents_df, prose, write_corpus

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})

CLEAN = range(200)
UNREADABLE = range(200, 203)
JUNK = range(300, 340)
COPIES = range(400, 420)


def make_clean_document(doc_id: int) -> dict:
    language = ("north", "south")[doc_id % 2]
    return {
        "doc_id": doc_id,
        "text": prose(doc_id, 100 + 3 * doc_id, language),
        "lang": language,
    }


@pytest.fixture(scope="module")
def corpus(tmp_path_factory) -> str:
    rows = [
        make_clean_document(n) | ({"lang": None} if n % 7 == 0 else {}) for n in CLEAN
    ]
    rows += [
        {"doc_id": n, "text": text} for n, text in zip(UNREADABLE, [None, "", "12 34"])
    ]
    rows += [
        make_clean_document(n)
        | {"text": make_clean_document(n)["text"].replace(" ", "### ")}
        for n in JUNK
    ]
    rows += [make_clean_document(n - 400) | {"doc_id": n} for n in COPIES]
    rows[-1]["text"] += " ka ri"
    labels = [{"doc_id": n, "quality": 1 if n % 3 else None} for n in CLEAN]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=pa.Table.from_pylist([*rows, rows[1]], DOCUMENTS_SCHEMA),
        labels=pa.Table.from_pylist(labels, LABELS_SCHEMA),
    )


def test_each_filter_removes_expected_documents_and_preserves_schema(spark, corpus):
    extra_columns = ("score", "lang_pred", "row", "kept")
    df = read_table(spark, corpus, "documents").selectExpr(
        "*", *(f"7 AS {name}" for name in extra_columns)
    )
    expected_rows = set(df.collect())
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [UNREADABLE, JUNK, COPIES]
    ):
        input_dtypes = df.dtypes
        df = materialize(stage(spark, df, corpus))
        expected_rows = {row for row in expected_rows if row.doc_id not in removed_ids}
        assert df.dtypes == input_dtypes and set(df.collect()) == expected_rows
    assert df.count() == len(CLEAN)


def test_pipeline_packs_exactly_the_clean_documents(spark, corpus):
    pieces = corpus_pipeline.run(spark, corpus).collect()
    assert sorted(row.doc_id for row in pieces if row.piece == 0) == list(CLEAN)
    assert (
        len({(row.sequence_id, row.offset) for row in pieces})
        == len(pieces)
        > len(CLEAN)
    )


def test_each_stage_handles_unlabeled_edge_case_rows(spark, tmp_path):
    source = write_corpus(tmp_path, labels=LABELS_SCHEMA.empty_table())
    edge_case_df = create_edge_case_documents_df(
        spark, "packed_ids", "length"
    ).selectExpr("*", "string(NULL) AS lang")
    doc_ids = {row.doc_id for row in edge_case_df.collect()}
    removed_ids_per_stage = [{0, 1, 2, 3, 5, 6}, {0, 1, 2}, {None}, set()]
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, removed_ids_per_stage, strict=True
    ):
        assert {
            row.doc_id for row in stage(spark, edge_case_df, source).collect()
        } == doc_ids - removed_ids


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    source = write_corpus(
        tmp_path,
        documents=DOCUMENTS_SCHEMA.empty_table(),
        labels=LABELS_SCHEMA.empty_table(),
    )
    assert corpus_pipeline.run(spark, source).collect() == []
