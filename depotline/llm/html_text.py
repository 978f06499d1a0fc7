"""Extract the main text of web pages as the maximum-scoring subsequence of their tokens.

A word's score is the probability that a token of its zone and kind belongs to the main text. A
tag's score is the scaled log of that probability, so words are positive and tags negative. A single
pass finds the span with the highest sum (Pasternack and Roth, 2009). Probabilities start from a
prior and are updated with counts from labeled pages. Words within the span that score near zero
are treated as embedded boilerplate and dropped.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.llm.batches import map_batches, with_batch_columns
from depotline.llm.corpus import select_sampled_rows, sample_keys
from depotline.llm.html_features import (
    ARTICLE,
    BESIDE,
    BOILERPLATE_TAGS,
    LANDMARK_TAGS,
    LINKS,
    UNMARKED,
    Feature,
    features,
)
from depotline.llm.html_tokens import Page, Token

TAG_SCALE = 2.5
MIN_TAG_PROBABILITY = 0.1

# Weight floor so that kind alone never excludes a word, however skewed the labeled pages are.
MIN_UNMARKED_WEIGHT = 0.25

# Words scoring below INSET_WEIGHT are embedded boilerplate. Tags inside a hinted zone carry only a
# small penalty, so the selected span can extend across an ad in the middle of an article.
INSET_WEIGHT = 0.05
INSET_TAG_SHARE = 0.002

# Pseudo-count: the number of observations that each feature's prior probability is worth.
PRIOR_STRENGTH = 20
_PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 inline li ol p pre ul".split())


@dataclass(frozen=True)
class ExtractionModel:
    """Main-text and total token counts for each (zone, kind) feature."""

    counts: Mapping[Feature, tuple[int, int]] = field(default_factory=dict)

    def weight(self, zone: str, kind: str) -> float:
        main_count, total_count = self.counts.get((zone, kind), (0, 0))
        probability = (main_count + PRIOR_STRENGTH * _prior_probability(zone, kind)) / (
            total_count + PRIOR_STRENGTH
        )
        if kind.endswith("word"):
            return max(probability, MIN_UNMARKED_WEIGHT * (zone == UNMARKED))
        penalty_factor = 1 if zone in (ARTICLE, BESIDE, UNMARKED) else INSET_TAG_SHARE
        return (
            penalty_factor * TAG_SCALE * math.log(max(probability, MIN_TAG_PROBABILITY))
        )

    def main_texts(self, pages: pa.Array) -> list[list[str]]:
        weights, texts = {}, []
        for html in pages.to_pylist():
            page = Page(html or "")
            feature_keys = token_features(page)
            weights |= {
                key: self.weight(*key)
                for key in set(feature_keys)
                if key not in weights
            }
            weighted_tokens = [
                (weights[key], token) for key, token in zip(feature_keys, page.tokens)
            ]
            best_span = weighted_tokens[
                find_max_subarray(
                    weight * token.size for weight, token in weighted_tokens
                )
            ]
            content_tokens = [
                token
                for weight, token in best_span
                if token.is_tag or weight >= INSET_WEIGHT
            ]
            texts.append(
                "\n".join(text for text, _ in _iter_text_blocks(content_tokens))
            )
        return [texts]


def fit_extraction_model(
    pages: DataFrame, label: str | None = None, sample_size: int = 2_000
) -> ExtractionModel:
    """Fit token counts on at most ``sample_size`` pages, sampled by ``page_id``.

    The ``label`` column holds the ground-truth main text, one block per line. An unlabeled page is
    weakly labeled from its ``article`` or ``main`` element and then counted with those landmarks
    masked; unlabeled pages with neither are skipped. Each page is also counted with all landmarks
    and class names masked, so the model generalizes to pages that have none.
    """
    ground_truth = F.col(label) if label else F.lit(None).cast("string")
    labeled_df = pages.select("page_id", "html", ground_truth.alias("truth"))
    sample_df = select_sampled_rows(
        labeled_df, sample_keys(labeled_df, "page_id", sample_size)
    )
    schema = "zone string, kind string, within long, seen long"
    counts_df = map_batches(sample_df.select("html", "truth"), _count_tokens, schema)
    totals = counts_df.groupBy("zone", "kind").sum("within", "seen").collect()
    return ExtractionModel(
        {(zone, kind): tuple(counts) for zone, kind, *counts in totals}
    )


def extract_main_text(
    pages: DataFrame, model: ExtractionModel, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each full page's main blocks, in order and joined by newlines.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    A null, empty or boilerplate-only page gives an empty string. Ties between spans go to the
    first. All rows and other columns are preserved, an existing ``text`` column is replaced, and
    empty input gives empty output. A page needs about 1 KB of memory per element, plus roughly 15
    times the size of its text.
    """
    return with_batch_columns(pages, html_col, model.main_texts, "text string")


def token_features(page: Page, **feature_options: object) -> list[Feature]:
    """Return each token's zone and kind, using :func:`depotline.llm.html_features.features`."""
    element_features = features(page.elements, **feature_options)
    return [element_features[token.element][token.is_tag] for token in page.tokens]


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first contiguous slice with the maximum sum; empty if no score is positive."""
    best_span = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = end, 0.0
        elif running_sum > best_sum:
            best_span = slice(start, end)
            best_sum = running_sum
    return best_span


def _prior_probability(zone: str, kind: str) -> float:
    if zone != UNMARKED:
        return 0.98 if zone == ARTICLE else 0.002
    tag_name, *qualifiers = kind.split()
    return (
        0.9
        if LINKS not in qualifiers and (tag_name in _PROSE_TAGS or "word" in qualifiers)
        else 0.3
    )


def _iter_text_blocks(tokens: Sequence[Token]) -> Iterator[tuple[str, list[int]]]:
    """Yield the text of each non-empty block and the positions of its text tokens."""
    for is_break, group in groupby(
        enumerate(tokens), lambda item: item[1].text is None
    ):
        if not is_break:
            text_by_position = {
                position: token.text for position, token in group if token.text
            }
            if words := "".join(text_by_position.values()).split():
                yield " ".join(words), list(text_by_position)


def _label_tokens(page: Page, ground_truth: str | None) -> list[bool]:
    """Label each token as main text or not. Tags within its span or its blocks count as main."""
    if ground_truth is None:
        indexed_features = enumerate(zip(token_features(page), page.tokens))
        main_positions = {
            i
            for i, ((zone, _), token) in indexed_features
            if zone == ARTICLE and token.text
        }
    else:
        lines = set(ground_truth.split("\n"))
        main_positions = {
            i
            for text, positions in _iter_text_blocks(page.tokens)
            if text in lines
            for i in positions
        }
    main_positions = {
        position for position in main_positions if page.tokens[position].size
    }
    main_span = range(min(main_positions, default=0), max(main_positions, default=0))
    blocks = [page.elements[token.element].block for token in page.tokens]
    main_blocks = {blocks[position] for position in main_positions}
    return [
        position in main_positions
        or token.is_tag
        and (position in main_span or block in main_blocks)
        for position, (token, block) in enumerate(zip(page.tokens, blocks))
    ]


def _count_tokens(pages: pa.Array, truths: pa.Array) -> list[list]:
    main_counts, total_counts = Counter(), Counter()
    for html, ground_truth in zip(pages.to_pylist(), truths.to_pylist()):
        page = Page(html or "")
        labels = _label_tokens(page, ground_truth)
        if not any(labels):
            continue
        leak_free_features = token_features(
            page, blind_to=LANDMARK_TAGS if ground_truth is None else ()
        )
        masked_features = token_features(
            page, blind_to=LANDMARK_TAGS | BOILERPLATE_TAGS, reads_names=False
        )
        for token, is_main, *feature_keys in zip(
            page.tokens, labels, leak_free_features, masked_features
        ):
            for key in set(feature_keys):
                total_counts[key] += token.size
                main_counts[key] += token.size * is_main
    zones, kinds = ([key[i] for key in total_counts] for i in (0, 1))
    return [
        zones,
        kinds,
        [main_counts[key] for key in total_counts],
        list(total_counts.values()),
    ]
