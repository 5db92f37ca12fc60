"""Test main-text extraction on handwritten pages, held-out layouts and the sample pages."""

import html
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyfold.llm.boosting import fit_trees
from tallyfold.llm.corpus import read_corpus
from tallyfold.llm.dom import parse_page
from tallyfold.llm.html_extraction import (
    decode,
    extract_main_text,
    fit_extractor,
    general_extractor,
    predict_main_texts,
)
from tallyfold.llm.page_layouts import generate_labelled_pages
from tallyfold.llm.queries import page_main_text
from tests.llm.support import collect_sorted_by_id

# All pages and reader comments here are synthetic.
FIRST_PARAGRAPH = (
    "The river rose through the night, and by morning the lower fields were under water. "
    * 2
)
SECOND_PARAGRAPH = "Farmers moved their herds to the ridge, where the grass had only just begun to grow."
READER_COMMENT = (
    "I have lived here for forty years and have never seen anything like it, not once. "
    * 3
)
BODY_HTML = f"<h1>Flood &amp; field</h1><p>{FIRST_PARAGRAPH}</p><h2>Higher ground</h2><p>{SECOND_PARAGRAPH}</p>"
EXPECTED_ARTICLE_TEXT = (
    f"Flood & field\n\n{FIRST_PARAGRAPH.strip()}\n\nHigher ground\n\n{SECOND_PARAGRAPH}"
)
NAV_LINKS_HTML = "<ul><li><a href=/a>Home</a><li><a href=/b>Weather</a><li><a href=/c>Markets</a></ul>"

PAGES = {
    "semantic": f"""<header><h1>Valley News</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{BODY_HTML}
        </article><section id=comments><h3>2 comments</h3><article><p>{READER_COMMENT}</p></article>
        </section></main><aside><p>{READER_COMMENT}</p></aside><footer>All rights reserved.</footer>""",
    "named": f"""<div class=cookieBanner>We use cookies to make this site work.</div>
        <div id=wrap><div class="story">{BODY_HTML}</div><div class=sidebar><p>{READER_COMMENT}</div>
        <div class=comment-list><div><p>{READER_COMMENT}</div></div></div><div id=foot>Imprint</div>""",
    "bare": f"""<div>{NAV_LINKS_HTML}</div><div><div>{BODY_HTML}</div></div>
        <div><a href=/i>Imprint</a> | <a href=/p>Privacy</a></div>""",
    "unwrapped": f"<div id=topnav>{NAV_LINKS_HTML}</div>{BODY_HTML}<ol class=commentlist><li>{READER_COMMENT}</ol>",
    "only marked": f"<div>{READER_COMMENT}</div><article>{BODY_HTML}</article><div><p>{READER_COMMENT}</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{BODY_HTML}<tr><td><a href=/i>Imprint</a></table>",
    "link left open": f"<div><a href=/>Valley News</div><div>{BODY_HTML}</div>",
    "interrupted": "<article>"
    + BODY_HTML.replace(
        "<h2>", '<div class="ad">Buy boots today, two for one.</div><h2>'
    )
    + "<form><p>Get our letter every week.</p><input></form><p hidden>Loading more.</p></article>",
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_only_article_text(name):
    assert predict_main_texts([PAGES[name]], general_extractor()) == [
        EXPECTED_ARTICLE_TEXT
    ]


def test_block_precision_and_recall_on_held_out_layouts():
    pages, expected_texts = zip(*generate_labelled_pages(300, seed=99))
    actual, expected = (
        {
            (page_index, block)
            for page_index, text in enumerate(texts)
            for block in text.split("\n\n")
        }
        for texts in (predict_main_texts(pages, general_extractor()), expected_texts)
    )
    assert len(actual & expected) >= 0.98 * max(len(actual), len(expected))


def test_parses_malformed_html_into_visible_blocks():
    page = """<title>t</title><script>x="</p>"</script><![if x]><p>a<b>b<br>c<p>d &lt;&#233;
        <!-- no --></p></p>e<div><svg><text>no</div><ul><li>f<li>g</ul></span>h"""
    assert [node.text for node in parse_page(page) if node.text] == [
        "ab c",
        "d <é",
        *"efgh",
    ]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f"<p title='&#{'9' * 5000};'>a&#{'9' * 5000};&#{'0' * 5000}66;", "a\ufffdB"),
        (
            "<p>a<span hidden>no<span>no</span></span>b<a href=/ style='display: none'>no</a>",
            "ab",
        ),
        ("<p>a<img hidden>b</br>c", "ab c"),
        ("<p>one <x-term>two</x-term> three", "one two three"),
    ],
    ids=["huge references", "hidden words", "empty elements", "custom element"],
)
def test_unusual_inline_markup_does_not_split_paragraph(page, text):
    assert [node.text for node in parse_page(page) if node.text] == [text]


def test_decode_excludes_descendants_of_dropped_elements():
    nodes = parse_page("<div>weak</div><div>strong</div>")
    selected_nodes = decode(nodes, [0.0, -3.0, 1.0, -1.0, 3.0])
    assert [node.text or node.tag for node in selected_nodes] == [
        "#page",
        "div",
        "strong",
    ]


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).integers(8, size=(4, 2000)).astype(np.float32)
    labels = (features[0] > 2) ^ (features[1] > 4)
    model = fit_trees(
        features[:, :1500], labels[:1500].astype(float), n_trees=30, depth=3
    )
    assert np.array_equal(model.log_odds(features[:, 1500:]) > 0, labels[1500:])


def test_extracts_exact_article_from_every_sample_page(spark, given_tables):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", b)).split()) for b in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected = [
        extract_article_text(row["html"])
        for row in collect_sorted_by_id(read_corpus(spark, given_tables, "pages"))
    ]
    rows = collect_sorted_by_id(page_main_text(spark, given_tables))
    assert [(row["text"], row["n_chars"]) for row in rows] == [
        (t, len(t)) for t in expected
    ]


def test_handles_edge_case_pages_and_empty_input(spark):
    long_page = f"<article>{f'<p>{SECOND_PARAGRAPH}' * 20_000}"
    pages = [
        None,
        "",
        "a < b",
        f"<nav>{NAV_LINKS_HTML}</nav>",
        "<div>" * 5000 + BODY_HTML,
        long_page,
        BODY_HTML,
        BODY_HTML,
    ]
    pages_df = spark.createDataFrame(
        zip([0, 1, 2, 3, 4, 5, 6, 6], pages), "page_id long, html string"
    )
    pages_df = pages_df.withColumn("text", F.lit("replaced"))
    texts = [row["text"] for row in collect_sorted_by_id(extract_main_text(pages_df))]
    assert texts[:4] == ["", "", "a < b", ""]
    assert texts[4:] == [
        EXPECTED_ARTICLE_TEXT,
        "\n\n".join([SECOND_PARAGRAPH] * 20_000),
        EXPECTED_ARTICLE_TEXT,
        EXPECTED_ARTICLE_TEXT,
    ]
    assert collect_sorted_by_id(extract_main_text(pages_df.limit(0))) == []


def test_fit_extractor_learns_site_specific_main_text(spark):
    quotes = [f"Quote {n}" for n in range(30)]
    pages = [
        (f"<article><p>{FIRST_PARAGRAPH}</article><aside>{quote}</aside>", quote)
        for quote in quotes
    ]
    model = fit_extractor(spark.createDataFrame(pages[1:], "html string, text string"))
    assert predict_main_texts([pages[0][0]], model) == ["Quote 0"]
