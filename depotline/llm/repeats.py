"""Exact substring deduplication: remove long repeated strings from a corpus with a suffix array.

The full suffix array is never built. Only its buckets are needed: the groups of suffixes that share
their first ``min_length`` bytes. Texts are split into segments whose anchors co-locate each bucket
(:mod:`depotline.llm.anchors`), the segments are partitioned by anchor, and each task sorts its
suffixes by bucket-pointer refinement (:mod:`depotline.llm.suffix_sorting`).

Three optimisations limit task size and skew. Segments whose anchor occurs only once cannot share a
bucket and are filtered out. Identical segments are deduplicated by a 128-bit digest and shuffled
once with their count. When too many distinct segments share an anchor, they are recursively
repartitioned by longer anchors. Full texts are shuffled twice: to extract the segment bytes, and to
join the repeated spans back.
"""

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotline.llm.anchors import SEGMENT_SCHEMA, Anchoring
from depotline.llm.batches import (
    to_list_array,
    flatten_lists,
    offsets_to_row_indices,
    with_batch_columns,
)
from depotline.llm.suffix_sorting import Buckets, Q
from depotline.llm.words import encode_utf8
from depotline.operators.grouping import aggregate_by_key
from depotline.sources.scratch import materialize, materialize_with_metrics

# Long enough to be unique in typical text, but short enough that a segment covers many windows.
ANCHOR_BYTES = 64

# Target size of a sort block. A block may exceed it to include all segments of its last anchor.
BLOCK_BYTES = 1 << 17


def remove_repeats(
    documents: DataFrame,
    min_length: int = 400,
    text: str = "text",
    key: str = "doc_id",
    max_anchor_bytes: int = BLOCK_BYTES // 2,
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that occurs more than once.

    Adds ``removed_spans``, the maximal repeated spans of each full text as end-exclusive UTF-8 byte
    offsets, and ``kept_bytes``, the remaining bytes, which may be cut mid-character. All
    occurrences are removed, including overlapping ones and those within a single text. Matches
    never cross text boundaries.

    Nothing is removed from null, empty or short texts; null is treated as empty. Duplicate rows
    count as repeats of each other. ``key`` only distributes identical texts across tasks, so it may
    be null or non-unique. All rows and other columns are preserved, existing output columns are
    overwritten, and empty input gives empty output. A task needs a few times the size of its
    longest text in memory, or about 60 times if that text is a single repeated byte.
    ``max_anchor_bytes`` limits how much data is sorted together and does not affect the result.
    """
    if min_length < Q:
        raise ValueError(f"min_length must be at least {Q} bytes")
    text_id_col, spans_col = (f"_{uuid.uuid4().hex}" for _ in range(2))
    rows = documents.withColumns(
        {
            text_id_col: F.struct(
                F.col(key).alias("key"), F.xxhash64(text).alias("hash")
            ),
            text: F.col(text).cast("binary"),
        }
    )
    texts = rows.select(text_id_col, text, F.lit(1)).toDF("text_id", "data", "copies")
    anchoring = Anchoring(min_length, min_length - min(ANCHOR_BYTES, min_length // 2))
    spans_by_text = _merge_into_maximal_spans(
        _find_repeated_spans(texts, anchoring, max_anchor_bytes)
    )

    rows = rows.join(spans_by_text.toDF(text_id_col, spans_col), text_id_col, "left")
    affected_text = F.when(F.isnotnull(spans_col), F.col(text)).alias("data")
    rows = with_batch_columns(
        rows, F.struct(affected_text, spans_col), _remove_spans, "kept_bytes binary"
    )
    return rows.withColumns(
        {
            text: F.col(text).cast(documents.schema[text].dataType),
            "kept_bytes": F.coalesce("kept_bytes", text, F.lit(b"")),
            "removed_spans": F.coalesce(spans_col, F.array()),
        }
    ).drop(text_id_col, spans_col)


def _find_repeated_spans(
    texts: DataFrame, anchoring: Anchoring, max_anchor_bytes: int
) -> DataFrame:
    """Return ``text_id``, ``start`` and ``end`` for each run of repeated windows; runs may overlap.

    ``texts`` must have the columns ``text_id``, ``data`` and ``copies`` (the occurrence count).
    """
    segments = _segments_with_shared_anchors(texts, anchoring)
    distinct_segments = segments.groupBy("digest", "anchor", "size").agg(
        F.sum("copies").alias("copies"),
        F.min(F.struct("text_id", "start")).alias("example"),
    )
    is_skewed = (F.sum("size") > max_anchor_bytes) & F.lit(anchoring.slack > 0)
    distinct_segments = distinct_segments.join(
        aggregate_by_key(distinct_segments, ["anchor"], is_crowded=is_skewed), "anchor"
    )
    distinct_segments, metrics = materialize_with_metrics(
        _with_segment_bytes(distinct_segments, texts), crowded=F.count_if("is_crowded")
    )

    repeats = (
        distinct_segments.filter(~F.col("is_crowded"))
        .repartition("anchor")
        .dropDuplicates(["anchor", "digest"])
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_find_repeats_in_blocks, anchoring.length),
            "digest binary, first int, end int",
        )
    )
    if metrics["crowded"]:
        skewed = distinct_segments.filter("is_crowded").withColumnRenamed(
            "digest", "text_id"
        )
        skewed = skewed.select(*texts.columns)
        # Recursion can return one span per window; merge them before the join fans out to each copy.
        skewed_spans = _merge_into_maximal_spans(
            _find_repeated_spans(skewed, anchoring.tighter(), max_anchor_bytes)
        )
        repeats = repeats.union(skewed_spans.select("text_id", F.inline("spans")))
    span_cols = [F.col("start") + F.col("first"), F.col("start") + F.col("end")]
    return (
        segments.join(repeats, "digest")
        .select("text_id", *span_cols)
        .toDF("text_id", "start", "end")
    )


def _merge_into_maximal_spans(repeats: DataFrame) -> DataFrame:
    """Return sorted ``spans`` per ``text_id``, with overlapping and adjacent spans merged."""
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end")))
    spans_by_text = aggregate_by_key(repeats, ["text_id"], found=sorted_spans)
    return spans_by_text.select(
        "text_id", _merge_overlapping_spans("found").alias("spans")
    )


def _segments_with_shared_anchors(texts: DataFrame, anchoring: Anchoring) -> DataFrame:
    segmented = with_batch_columns(
        texts, "data", anchoring.pieces, f"pieces array<{SEGMENT_SCHEMA}>"
    )
    segments = materialize(segmented.select("text_id", "copies", F.inline("pieces")))
    occurrences = F.sum(F.col("copies") + F.col("anchor_recurs").cast("int"))
    shared_anchors = aggregate_by_key(
        segments, ["anchor"], is_shared=occurrences > 1
    ).filter("is_shared")
    return materialize(
        segments.drop("anchor_recurs").join(shared_anchors, "anchor", "left_semi")
    )


def _with_segment_bytes(distinct_segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the bytes of each distinct segment, read from its ``example`` occurrence."""
    segment = F.struct(
        "example.start", "size", "digest", "anchor", "copies", "is_crowded"
    )
    segments_by_text = aggregate_by_key(
        distinct_segments,
        ["example.text_id"],
        pieces=F.sort_array(F.collect_list(segment)),
    )
    extracted = with_batch_columns(
        texts.join(segments_by_text, "text_id"),
        F.struct("data", "pieces"),
        _extract_segment_bytes,
        "data array<binary>",
    )
    exploded = extracted.select(F.inline(F.arrays_zip("pieces", "data")))
    return exploded.select("pieces.*", "data").drop("start")


def _extract_segment_bytes(rows: pa.StructArray) -> list[pa.ListArray]:
    texts, segment_lists = rows.flatten()
    (data, text_offsets), (segments, list_offsets) = encode_utf8(texts), flatten_lists(
        segment_lists
    )
    starts = (
        text_offsets[offsets_to_row_indices(list_offsets)]
        + segments.field("start").to_numpy()
    )
    ends = starts + segments.field("size").to_numpy()
    segment_bytes = [
        data[start:end].tobytes() for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return [to_list_array(pa.array(segment_bytes, pa.binary()), list_offsets)]


def _find_repeats_in_blocks(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each segment's runs of windows whose suffix bucket has more than one occurrence."""
    for block in _iter_anchor_blocks(batches):
        data, offsets = encode_utf8(block["data"])
        buckets = Buckets.of_bytes(data)
        buckets.refine(length)

        row_indices = offsets_to_row_indices(offsets)
        window_starts = np.flatnonzero(
            np.arange(length, len(data) + length) <= offsets[1:][row_indices]
        )
        bucket_ids = buckets.pointers[window_starts]
        bucket_counts = np.bincount(
            bucket_ids, block["copies"].to_numpy()[row_indices[window_starts]]
        )
        is_repeated = np.zeros(len(data), bool)
        is_repeated[window_starts] = bucket_counts[bucket_ids] > 1

        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
        )
        segment_indices = row_indices[run_starts]
        spans = (
            np.stack([run_starts, run_ends - 1 + length]) - offsets[segment_indices]
        ).astype(np.int32)
        yield pa.record_batch(
            [block["digest"].take(segment_indices), *spans], ["digest", "first", "end"]
        )


def _iter_anchor_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch anchor-sorted segments into blocks, never splitting an anchor across blocks."""
    pending = []
    for batch in filter(len, batches):
        segments = pa.concat_batches([*pending, batch])
        anchors = segments["anchor"].to_numpy()
        sizes = segments["size"].to_numpy()
        anchor_starts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
        block_ids = (np.cumsum(sizes) - sizes)[anchor_starts] // BLOCK_BYTES
        block_starts = anchor_starts[np.diff(block_ids, prepend=-1) > 0].tolist()
        yield from (
            segments[start:end] for start, end in zip(block_starts, block_starts[1:])
        )
        pending = [segments[block_starts[-1] :]]
    yield from pending


def _merge_overlapping_spans(column: str) -> Column:
    """Merge adjacent or overlapping spans. Both starts and ends must be in ascending order."""
    spans = F.col(column)

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(left["end"] < right["start"], F.lit(True))

    first_spans = F.filter(spans, lambda span, i: has_gap(F.get(spans, i - 1), span))
    last_spans = F.filter(spans, lambda span, i: has_gap(span, F.get(spans, i + 1)))
    return F.arrays_zip(
        first_spans["start"].alias("start"), last_spans["end"].alias("end")
    )


def _remove_spans(rows: pa.StructArray) -> list[list[bytes | None]]:
    def remove_from_text(data: bytes, spans: list[dict]) -> bytes:
        boundaries = [
            0,
            *(offset for span in spans for offset in span.values()),
            len(data),
        ]
        return b"".join(
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )

    texts, span_lists = (field.to_pylist() for field in rows.flatten())
    return [
        [
            spans and remove_from_text(data, spans)
            for data, spans in zip(texts, span_lists)
        ]
    ]
