"""Features for each element of a page: the zone that contains it, and its kind.

No content is removed here. Landmarks and class keywords only determine the zone, and the model's
weights decide how it scores. Both features use fixed vocabularies, so model size is independent of
the input pages.
"""

import re
from collections import Counter
from collections.abc import Collection, Sequence

from depotline.llm.html_tokens import Element

# Zones without a boilerplate hint: inside the main article, outside it, or on a page with none.
ARTICLE = "article"
BESIDE = "beside"
UNMARKED = "unmarked"

# Other zones are named after their hint: a tag, or a keyword in a class name, id or role.
OTHER_ARTICLE, HIDDEN = "other article", "hidden"
LANDMARK_TAGS = frozenset({"article", "main"})
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header iframe menu nav object select svg".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright disqus footer gdpr login "
    "masthead menu modal nav navbar navigation newsletter pager pagination popup promo replies "
    "respond share sharing signup skip sponsor sponsored subscribe toolbar topbar".split()
)
# Ambiguous keywords can also name article wrappers or long sections of an article. Those in
# _SECTION_WORDS can name any part of one.
_SECTION_WORDS = frozenset({"discussion", "header", "widget"})
AMBIGUOUS_WORDS = _SECTION_WORDS | frozenset(
    "banner notice popular rail recommended related reply sidebar social teaser trending".split()
)
# Articles under these hints are secondary content. Any other hint may just be an unclosed tag.
_SECONDARY_CONTENT_HINTS = frozenset(
    f"aside comment comments complementary dialog disqus footer {HIDDEN} replies".split()
)
# A name containing one of these describes the page, as in "has-sidebar" or "comments-open".
_MODIFIER_WORDS = frozenset(
    "category closed has layout no open tag with without".split()
)

# Block content types, and the kind assigned to tags that enter or leave a hinted zone.
PROSE = "prose"
LINKS = "links"
EMPTY = "empty"
BORDER = "border"

# Minimum word count for content to qualify as an article.
MIN_ARTICLE_WORDS = 40

_NAMING_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_PATTERN = re.compile(
    r"""\shidden(?:=|\s*$|\s+[\w-]+=)|display:\s*none""", re.IGNORECASE
)

Feature = tuple[str, str]


def features(
    elements: Sequence[Element],
    blind_to: Collection[str] = (),
    reads_names: bool = True,
) -> list[tuple[Feature, Feature]]:
    """Return two (zone, kind) features per element: one for its direct text, one for its tags.

    Tags listed in ``blind_to`` are treated as ``div``.
    """
    tag_names = [_name(element, blind_to) for element in elements]
    hints = [
        _get_boilerplate_hint(tag_name, element.attributes if reads_names else "")
        for tag_name, element in zip(tag_names, elements)
    ]
    title_counts = _sum_over_subtrees(
        elements, [tag_name == "h1" for tag_name in tag_names]
    )
    _clear_content_wrapper_hints(elements, tag_names, hints, title_counts)
    main_index = _find_main_element(elements, tag_names, hints, title_counts)
    prose_counts = _sum_over_subtrees(elements, [element.prose for element in elements])
    linked_counts = _sum_over_subtrees(
        elements, [element.linked for element in elements]
    )

    element_features = []
    root_zone = BESIDE if main_index else UNMARKED
    for index, (element, tag_name, hint) in enumerate(zip(elements, tag_names, hints)):
        block = element.block
        parent_zone = element_features[element.parent][0][0] if index else root_zone
        content_type = (
            LINKS
            if linked_counts[block] > prose_counts[block]
            else PROSE if prose_counts[block] else EMPTY
        )
        if (
            parent_zone == ARTICLE
            and hint in AMBIGUOUS_WORDS
            and prose_counts[index] >= linked_counts[index]
        ):
            is_article_section = (
                hint in _SECTION_WORDS
                or tag_name == "section"
                and prose_counts[index] >= MIN_ARTICLE_WORDS
            )
            hint = None if is_article_section else hint
        if tag_name == "article" and not hint:
            hint = OTHER_ARTICLE
        zone = ARTICLE if main_index and index == main_index else hint or parent_zone
        kind = tag_names[block]
        tag = kind if block in (0, index) else "inline"
        tag_kind = BORDER if zone != parent_zone else f"{tag} {content_type}"
        element_features.append(
            ((zone, f"{kind} {content_type} word"), (parent_zone, f"{tag_kind} tag"))
        )
    return element_features


def _name(element: Element, blind_to: Collection[str]) -> str:
    is_main = element.name in ("div", "section") and 'role="main"' in element.attributes
    tag_name = "main" if is_main else element.name
    return "div" if tag_name in blind_to else tag_name


def _get_boilerplate_hint(tag_name: str, attributes: str) -> str | None:
    """Return the strongest hint that an element is boilerplate, or None."""
    if tag_name in ("html", "body", "main"):
        return None
    keywords = {tag_name} & BOILERPLATE_TAGS
    if attributes:
        if _HIDDEN_PATTERN.search(attributes):
            return HIDDEN
        for identifier in " ".join(
            _NAMING_ATTRIBUTE_PATTERN.findall(attributes)
        ).split():
            parts = {part.lower() for part in _NAME_PART_PATTERN.findall(identifier)}
            if not parts & _MODIFIER_WORDS:
                keywords |= parts & BOILERPLATE_WORDS | parts & AMBIGUOUS_WORDS
    return min(keywords - AMBIGUOUS_WORDS or keywords, default=None)


def _sum_over_subtrees(elements: Sequence[Element], counts: list[int]) -> list[int]:
    for index in range(len(elements) - 1, 0, -1):
        counts[elements[index].parent] += counts[index]
    return counts


def _find_nearest_hinted_ancestors(
    elements: Sequence[Element], hints: Sequence[str | None]
) -> list[int]:
    """Return the index of each element's nearest hinted ancestor (or itself), or 0 if none."""
    ancestors = [0] * len(elements)
    for index, (element, hint) in enumerate(zip(elements, hints)):
        ancestors[index] = index if hint else ancestors[element.parent]
    return ancestors


def _clear_content_wrapper_hints(
    elements: Sequence[Element],
    tag_names: Sequence[str],
    hints: list[str | None],
    title_counts: Sequence[int],
) -> None:
    """Clear, in place, the hints on elements that wrap the main content.

    The bulk of the prose is taken to be the main content if its wrapper also contains the title or
    a landmark, or if the hint is weak and there is little unhinted prose.
    """
    prose_counts = Counter()
    hinted_ancestors = _find_nearest_hinted_ancestors(elements, hints)
    for element, ancestor in zip(elements, hinted_ancestors):
        prose_counts[ancestor] += element.prose
    has_unhinted_title = ("h1", 0) in zip(tag_names, hinted_ancestors)
    if has_unhinted_title and prose_counts[0] >= MIN_ARTICLE_WORDS:
        return
    landmark_ancestors = {
        ancestor
        for tag_name, ancestor in zip(tag_names, hinted_ancestors)
        if tag_name in LANDMARK_TAGS
    }
    for ancestor, word_count in prose_counts.most_common():
        has_content_marker = (
            title_counts[ancestor]
            or ancestor in landmark_ancestors
            and hints[ancestor] not in _SECONDARY_CONTENT_HINTS
        )
        is_weak_hint = hints[ancestor] in AMBIGUOUS_WORDS or hints[ancestor] == "form"
        if (
            not ancestor
            or has_content_marker
            and word_count >= MIN_ARTICLE_WORDS
            or is_weak_hint
            and word_count > 3 * prose_counts[0]
        ):
            while ancestor:
                hints[ancestor], ancestor = None, elements[ancestor].parent
            return


def _find_main_element(
    elements: Sequence[Element],
    tag_names: Sequence[str],
    hints: Sequence[str | None],
    title_counts: Sequence[int],
) -> int:
    """Return the index of the page's primary ``article``, else its ``main`` element, else 0.

    Teasers and comments also use ``article``, but they are preceded by more prose than they
    contain, or are short and have no title.
    """
    if LANDMARK_TAGS.isdisjoint(tag_names):
        return 0
    hinted_ancestors = _find_nearest_hinted_ancestors(elements, hints)
    unhinted_counts = [
        element.prose * (not ancestor)
        for element, ancestor in zip(elements, hinted_ancestors)
    ]
    subtree_counts = _sum_over_subtrees(elements, list(unhinted_counts))
    preceding_words = 0
    for index, (tag_name, word_count) in enumerate(zip(tag_names, subtree_counts)):
        is_long = word_count > preceding_words and word_count >= min(
            subtree_counts[0] / 4, 2 * MIN_ARTICLE_WORDS
        )
        has_main_title = title_counts[index] and (
            word_count > preceding_words or title_counts[index] == title_counts[0]
        )
        if (
            tag_name == "article"
            and not hinted_ancestors[index]
            and (is_long or has_main_title)
        ):
            return index
        preceding_words += unhinted_counts[index]
    return next(
        (
            i
            for i, tag_name in enumerate(tag_names)
            if tag_name == "main" and subtree_counts[i]
        ),
        0,
    )
