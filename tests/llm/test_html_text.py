"""Tests for main text extraction from HTML. All pages are synthetic."""

import random
import re
from html import unescape
from itertools import combinations
from statistics import mean

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from depotline.llm.html_text import (
    ExtractionModel,
    find_max_subarray,
    extract_main_text,
    fit_extraction_model,
    token_features,
)
from depotline.llm.html_tokens import Page
from depotline.llm.queries import page_texts
from tests.llm.support import index_by_id, create_df, prose, read_rows

PAGES_SCHEMA = "page_id long, html string"
FIRST = prose(1, 60)
SECOND = prose(2, 40)
CHATTER = prose(3, 90)
ARTICLE_TEMPLATE = f"<h1>A title</h1><p>{FIRST}</p>{{inset}}<p>{SECOND}<p>End."
EXPECTED_TEXT = f"A title\n{FIRST}\n{SECOND}\nEnd."
MENU_HTML = "<ul>" + "<li><a href='/x?a>b'>Link here</a>" * 8 + "</ul>"

LAYOUTS = {
    "landmarks": f"<header>Site</header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_TEMPLATE}</article>"
    f"<section><p>{CHATTER}</p></section></main><footer>{CHATTER}</footer>",
    "class names": f"<body class='has-sidebar'><div id=cookieNotice>{CHATTER}</div><div>{ARTICLE_TEMPLATE}"
    f"</div><div class='user-comments'><article><p>{CHATTER}</article></div>",
    "no hints": f"<div><div>{MENU_HTML}</div></div><div><div>{ARTICLE_TEMPLATE}</div></div><div><div>{MENU_HTML}</div>"
    "<div>Printed in 2020</div></div>",
    "a table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_TEMPLATE}<td>{MENU_HTML}</table>",
    "a form around all": f"<form><div class=menu>{MENU_HTML}<article>{ARTICLE_TEMPLATE}</article></form>",
    "a layout wrapper": f"<div class='content-sidebar-wrap'><div>{ARTICLE_TEMPLATE}</div>"
    f"<div class=sidebar><p>{SECOND}</div></div>",
    "long comments in a wrapper": f"<div class=sidebar-right><article>{ARTICLE_TEMPLATE}</article>"
    f"<div id=comments><p>{CHATTER * 9}</div></div><div>{SECOND}</div>",
    "a blog widget": f"<div class='widget Blog'><article>{ARTICLE_TEMPLATE}</article></div>",
    "page builder widgets": f"<article><h1>A title</h1><div class='builder-widget-container'><p>"
    f"{FIRST}</div>{{inset}}<div class='builder-widget-container'><p>{SECOND}<p>End.</article>",
    "a popular post": f"<nav>{MENU_HTML}</nav><article class='post popular'>{ARTICLE_TEMPLATE}</article>",
    "a section of discussion": f"<article><h1>A title</h1><p>{FIRST}</p>{{inset}}"
    f"<section id='discussion'><p>{SECOND}</section><p>End.</article>",
    "a teaser after it": f"<div>{ARTICLE_TEMPLATE}</div><article><h2>Next</h2><p>{CHATTER}</article>",
    "a teaser before it": f"<article><p>{prose(5, 12)}</article><article>{ARTICLE_TEMPLATE}</article>",
    "a comment as an article": f"<article>{ARTICLE_TEMPLATE}</article><article><p>{CHATTER * 9}</article>",
    "cut off": f"<nav>{MENU_HTML}</nav><article>{ARTICLE_TEMPLATE}</artic",
}
BOILERPLATE_SNIPPETS = [
    "",
    f"<div class='ad slot'>{MENU_HTML}Buy now</div>",
    "<div class=notice>This is an old post.</div><aside><p>See also</aside>",
    "<script>document.write('</p><p>no')</script><!-- <p>no</p> --><style>p>b{}</style>",
    "<form><label>Your address</label><input><button>Send</button></form><p hidden>no</p>",
]


@pytest.fixture(scope="module", params=["unfitted", "fitted"])
def model(request, spark, sample):
    if request.param == "unfitted":
        return ExtractionModel()
    return fit_extraction_model(spark.read.parquet(f"{sample}/pages.parquet"))


def main_text(model: ExtractionModel, html: str) -> str:
    return model.main_texts(pa.array([html]))[0][0]


def extract_article_text(html: str) -> str:
    article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
    blocks = (unescape(block).split() for block in re.split("<[^>]*>", article))
    return "\n".join(" ".join(words) for words in blocks if words)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_find_max_subarray_matches_brute_force(scores):
    offsets = range(len(scores) + 1)
    max_sum = max(sum(scores[start:end]) for start in offsets for end in offsets)
    assert sum(scores[find_max_subarray(scores)]) == max_sum


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(model, layout):
    for snippet in BOILERPLATE_SNIPPETS:
        assert main_text(model, LAYOUTS[layout].format(inset=snippet)) == EXPECTED_TEXT


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_title(model, layout):
    untitled_html = LAYOUTS[layout].format(inset="").replace("<h1>A title</h1>", "")
    assert main_text(model, untitled_html) == EXPECTED_TEXT.removeprefix("A title\n")


def test_handles_entities_inline_markup_and_whitespace(model):
    html = (
        "<ARTICLE><header><h1> Fish &amp;\n chips </h1></header><p>W<b>or</b>d <a href=x>link</a>, "
        "1 < 2 &lt;p&gt; &#233;&#x1F642;&nbsp;x<br>next<footer>Filed under</footer></ARTICLE>"
    )
    assert main_text(model, html) == "Fish & chips\nWord link, 1 < 2 <p> é🙂 x\nnext"


def test_learns_boilerplate_tags_from_labelled_pages(spark):
    def make_page(seed: int) -> str:
        return f"<blockquote>{prose(-seed, 9)}</blockquote><hr><p>{prose(seed)}</p>"

    labelled_df = create_df(
        spark,
        f"{PAGES_SCHEMA}, main string",
        [(n, make_page(n), prose(n)) for n in range(300)],
    )
    model = fit_extraction_model(labelled_df, label="main")
    assert main_text(ExtractionModel(), make_page(999)) != prose(999)
    assert main_text(model, make_page(999)) == prose(999)
    assert all(
        (model.weight(*key) > 0) == key[1].endswith("word") for key in model.counts
    )


def test_labelled_pages_override_class_name_heuristics(spark):
    def make_page(seed: int) -> str:
        return f"<div>{prose(-seed, 45)}</div><div class=comment><p>{prose(seed)}</p></div>"

    labelled_df = create_df(
        spark,
        f"{PAGES_SCHEMA}, main string",
        [(n, make_page(n), prose(n)) for n in range(50)],
    )
    assert main_text(ExtractionModel(), make_page(99)) == prose(-99, 45)
    assert main_text(
        fit_extraction_model(labelled_df, label="main"), make_page(99)
    ) == prose(99)


def test_main_text_matches_highest_scoring_token_span(model):
    rng = random.Random(1)
    tags = ["<p>", "<div>", "</div>", "<li>", "<td>", "<h2>", "<br>"]
    for _ in range(60):
        parts = (
            rng.choice(tags) + prose(rng.random(), rng.randrange(14)) for _ in range(12)
        )
        page = Page(html := "".join(parts))
        keyed_tokens = zip(token_features(page), page.tokens)
        scores = [model.weight(*key) * token.size for key, token in keyed_tokens]
        spans = [slice(*bounds) for bounds in combinations(range(len(scores) + 1), 2)]
        best_tokens = page.tokens[max(spans, key=lambda span: sum(scores[span]))]
        expected = "".join(
            " " if token.text is None else token.text for token in best_tokens
        )
        assert main_text(model, html).split() == expected.split()


def test_fitting_improves_accuracy_on_unseen_pages_without_semantic_markup(
    spark, sample
):
    train_df = spark.read.parquet(f"{sample}/pages.parquet").filter("page_id % 2 = 0")
    model = fit_extraction_model(train_df)
    assert not {"article", "beside"} & {zone for zone, _ in model.counts}
    pages = [page["html"] for page in read_rows(sample, "pages") if page["page_id"] % 2]
    stripped_pages = [
        re.sub(r"<(/?)(article|nav|footer|div)[^>]*>", r"<\1div>", html)
        for html in pages
    ]
    fitted_accuracy, unfitted_accuracy = (
        mean(
            main_text(extractor, html) == extract_article_text(page)
            for html, page in zip(stripped_pages, pages)
        )
        for extractor in (model, ExtractionModel())
    )
    assert fitted_accuracy > 0.97 and unfitted_accuracy < 0.5


def test_handles_edge_case_rows(spark):
    long_text = prose(4, 100_000)
    cases = {
        None: "",
        "": "",
        f"<nav>{MENU_HTML}</nav><footer>Only furniture</footer>": "",
        "no markup at all": "no markup at all",
        "<div>" * 20_000 + "deep" + "</span>" * 20_000: "deep",
        "<a b='" * 20_000: "",
        f"<p>{long_text}": long_text,
    }
    pages_df = create_df(
        spark, PAGES_SCHEMA, [*enumerate(cases), *enumerate(cases), (None, "")]
    )
    pages_df = pages_df.selectExpr("*", "'mine' AS text", "'mine' AS truth")
    rows = extract_main_text(pages_df, fit_extraction_model(pages_df)).collect()
    assert len(rows) == 2 * len(cases) + 1
    assert all((row.text, row.truth) == (cases[row.html], "mine") for row in rows)
    assert (
        extract_main_text(
            pages_df.limit(0), fit_extraction_model(pages_df.limit(0))
        ).collect()
        == []
    )


def test_extracts_articles_from_sample_data(spark, sample):
    rows = index_by_id(page_texts(spark, sample))
    for page in read_rows(sample, "pages"):
        text = extract_article_text(page["html"])
        assert rows.pop(page["page_id"])[1:] == (page["url"], text, len(text))
    assert not rows
