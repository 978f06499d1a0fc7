"""Detect license notices in documents.

A notice is a tiny fraction of a document, so MinHash bands are computed over sliding windows of the
text. Each template is indexed in segments. Windows are twice the segment length and overlap by half,
so any occurrence of a segment falls within one window and is similar enough to it to share a band.
Candidates are then verified by exact containment of the template's shingles in the surrounding text.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.llm.batches import lengths_to_offsets, with_batch_columns
from depotline.llm.license_notices import NAMES, NOTICES, SPDX_TAG
from depotline.llm.words import (
    splitmix64,
    get_hash_multipliers,
    lookup_indices,
    hash_shingles,
    tokenize,
    normalize_texts,
)

# Keep shingles short because some notices have only three words.
SHINGLE_WORDS = 2
MAX_SEGMENT_LENGTH = 16
ROWS_PER_BAND = 2
WINDOWS_PER_CHUNK = 256

_MATCH_SCHEMA = "license string, containment double, start long, end long, kind string"


class _Template(NamedTuple):
    license: str
    kind: str
    shingles: frozenset[int]
    required: list[bytes]
    length: int


class _Match(NamedTuple):
    """A match of ``found`` template shingles, spanning text shingles ``first`` to ``last`` inclusive."""

    found: int
    containment: float
    license: str
    first: int
    last: int
    kind: str


class LicenseIndex:
    """MinHash LSH index over each license's ``notices``, ``names`` and SPDX tag.

    A notice matches if at least a ``containment`` fraction of its shingles occur and each phrase
    between asterisks occurs verbatim. Names and tags must match in full. Matching ignores case and
    punctuation. The false negative rate of the banding is at most ``miss_probability``.
    """

    def __init__(
        self,
        notices: Mapping[str, Sequence[str]] = NOTICES,
        names: Mapping[str, Sequence[str]] = NAMES,
        containment: float = 0.85,
        miss_probability: float = 1e-6,
    ):
        self.containment = containment
        self.bands = compute_band_count(containment, miss_probability)
        self._multipliers = get_hash_multipliers(self.bands * ROWS_PER_BAND).astype(
            np.uint32
        )
        self._templates: list[_Template] = []
        self._buckets: dict[int, dict[int, set[int]]] = defaultdict(dict)
        for spdx_id in {**notices, **names}:
            self._add(spdx_id, "tag", f"*{SPDX_TAG.format(license=spdx_id)}*")
            for notice in notices.get(spdx_id, ()):
                self._add(spdx_id, "notice", notice)
            for name in names.get(spdx_id, ()):
                self._add(spdx_id, "name", f"*{name}*")
        self._shingles = np.array(
            sorted(
                {
                    shingle
                    for template in self._templates
                    for shingle in template.shingles
                }
            ),
            np.uint64,
        )

    def scan(self, texts: pa.Array) -> list[list]:
        """Return each text's matches as (license, containment, start, end, kind) tuples."""
        normalized = normalize_texts(texts)
        words = tokenize(normalized)
        shingles = hash_shingles(words.hashes(), SHINGLE_WORDS)
        is_indexed = lookup_indices(self._shingles, shingles) >= 0
        matches = [[] for _ in texts]
        for row in np.unique(
            np.searchsorted(words.bounds, np.flatnonzero(is_indexed), "right") - 1
        ):
            start, end = words.bounds[row : row + 2]
            row_slice = slice(start, end - SHINGLE_WORDS + 1)
            if row_matches := self._matches(shingles[row_slice], is_indexed[row_slice]):
                spans = [
                    word.span()
                    for word in re.finditer("[^ ]+", normalized[row].as_py())
                ]
                matches[row] = [
                    (
                        spdx_id,
                        containment,
                        spans[first][0],
                        spans[last + SHINGLE_WORDS - 1][1],
                        kind,
                    )
                    for _, containment, spdx_id, first, last, kind in row_matches
                ]
        return [matches]

    def _add(self, spdx_id: str, kind: str, template: str) -> None:
        words = tokenize(normalize_texts(pa.array(template.split("*"))))
        shingles = hash_shingles(words.hashes(), SHINGLE_WORDS)
        if not len(shingles):
            raise ValueError(
                f"a template of {spdx_id} has fewer than {SHINGLE_WORDS} words"
            )
        segment_len = min(1 << len(shingles).bit_length() - 1, MAX_SEGMENT_LENGTH)
        starts = np.minimum(
            np.arange(0, len(shingles), segment_len), len(shingles) - segment_len
        )
        for key in self._band_keys(shingles, starts, segment_len).ravel().tolist():
            self._buckets[segment_len].setdefault(key, set()).add(len(self._templates))
        shingle_set = frozenset(shingles.tolist())
        required_spans = zip(words.bounds[1::2], words.bounds[2::2])
        required = [
            shingles[start : end - SHINGLE_WORDS + 1].tobytes()
            for start, end in required_spans
        ]
        self._templates.append(
            _Template(spdx_id, kind, shingle_set, required, len(shingles))
        )

    def _band_keys(
        self, shingles: np.ndarray, starts: np.ndarray, length: int
    ) -> np.ndarray:
        """Return one row of band keys per window, clipping windows at the end of the text."""
        windows = shingles.take(
            starts[:, None] + np.arange(length), mode="clip"
        ).astype(np.uint32)
        min_hashes = (windows[:, :, None] * self._multipliers).min(axis=1)
        return (
            splitmix64(min_hashes.astype(np.uint64))
            .reshape(len(starts), self.bands, -1)
            .sum(axis=2)
        )

    def _candidates(
        self, shingles: np.ndarray, is_indexed: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (template id, window midpoint) for each template that shares a band with a window.

        Windows with too few indexed shingles to contain most of a segment are skipped before hashing.
        """
        prefix_counts = lengths_to_offsets(is_indexed)
        for segment_len, buckets in self._buckets.items():
            starts = np.arange(0, len(shingles), segment_len)
            counts_at_end = prefix_counts.take(starts + 2 * segment_len, mode="clip")
            min_count = _best_segment_containment(self.containment) * segment_len
            starts = starts[counts_at_end - prefix_counts[starts] >= min_count]
            for offset in range(0, len(starts), WINDOWS_PER_CHUNK):
                chunk = starts[offset : offset + WINDOWS_PER_CHUNK]
                for start, keys in zip(
                    chunk, self._band_keys(shingles, chunk, 2 * segment_len).tolist()
                ):
                    for template_id in set().union(
                        *filter(None, map(buckets.get, keys))
                    ):
                        yield template_id, int(start) + segment_len

    def _verify(
        self, template_id: int, midpoint: int, shingles: np.ndarray
    ) -> _Match | None:
        """Return the shortest span near a window with the most template shingles, or None if no match."""
        template = self._templates[template_id]
        context_start = max(midpoint - 2 * template.length, 0)
        context = shingles[context_start : midpoint + 2 * template.length]
        if not all(phrase in context.tobytes() for phrase in template.required):
            return None
        context_shingles = context.tolist()
        n_found = len(template.shingles.intersection(context_shingles))
        n_total = len(template.shingles)
        if n_found < self.containment * n_total:
            return None
        last_seen, spans = {}, []
        for position, shingle in enumerate(context_shingles, context_start):
            if shingle in template.shingles:
                last_seen[shingle] = position
                if len(last_seen) == n_found:
                    spans.append((min(last_seen.values()), position))
        first, last = min(spans, key=lambda span: span[1] - span[0])
        return _Match(
            n_found, n_found / n_total, template.license, first, last, template.kind
        )

    def _matches(self, shingles: np.ndarray, is_indexed: np.ndarray) -> list[_Match]:
        """Return the best match per license, resolving overlaps by the number of matched shingles."""
        verified = {
            self._verify(*hit, shingles)
            for hit in self._candidates(shingles, is_indexed)
        }
        ranked = sorted(
            verified - {None}, key=lambda m: (-m.found, -m.containment, m[2:])
        )
        is_covered = np.zeros(len(shingles), bool)
        best_by_license = {}
        for match in ranked:
            span_covered = is_covered[match.first : match.last + 1]
            if span_covered.mean() < 0.5:
                span_covered[:] = True
                best_by_license.setdefault(match.license, match)
        return list(best_by_license.values())


def compute_band_count(containment: float, miss_probability: float) -> int:
    """Return the number of bands needed to retrieve a template at the given ``containment``.

    The template's best segment lies in a window of twice its length, which gives a lower bound on
    their Jaccard similarity.
    """
    if not 0.5 < containment <= 1:
        raise ValueError(
            f"containment must be above 0.5 and at most 1, not {containment}"
        )
    segment_containment = _best_segment_containment(containment)
    similarity = segment_containment / (3 - segment_containment)
    return math.ceil(math.log(miss_probability, 1 - similarity**ROWS_PER_BAND))


def scan_licenses(
    documents: DataFrame, index: LicenseIndex, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return one row per document ``key`` and ``license`` detected anywhere in its text.

    ``containment`` is the matched fraction of the best template, and ``start`` and ``end``
    (exclusive) are its code point offsets. Ties go to the earliest match. ``kind`` is ``notice``,
    ``tag`` or ``name``; the last means the license is only mentioned, since one license's text may
    refer to others.

    Texts without a match, including null and empty ones, produce no rows, and empty input gives
    empty output. Duplicate rows are not deduplicated, null keys are preserved, and other columns are
    ignored. Each text needs about 30 times its size in memory.
    """
    texts_df = documents.select(key, text).toDF("key", "text")
    scanned_df = with_batch_columns(
        texts_df, "text", index.scan, f"matches array<struct<{_MATCH_SCHEMA}>>"
    )
    return scanned_df.select(F.col("key").alias(key), F.inline("matches"))


def _best_segment_containment(containment: float) -> float:
    """Return a lower bound on the containment of a template's best segment.

    Full segments cover over half of the template, so at least one of them is missing at most twice
    the template's missing fraction.
    """
    return 1 - 2 * (1 - containment)
