"""Tests for main text extraction on unseen pages. All pages are synthetic."""

import html
import itertools
import re

import numpy as np
import pytest

from hangarlake.llm import jobs
from hangarlake.llm.boosting import fit_boosted_trees
from hangarlake.llm.dom import LABEL_ATTRIBUTE, parse_page
from hangarlake.llm.main_text import choose_nodes, extract_main_text, fit_extractor
from hangarlake.llm.page_layouts import generate_labelled_layouts
from tests.lakes import rows_of
from tests.llm.corpora import generate_prose, read_rows, table

PAGES_SCHEMA = "page_id bigint, url string, html string"
FIRST = generate_prose(1, 70)
SECOND = generate_prose(2, 45)
OPINION = generate_prose(3, 90)
ARTICLE = f"<h1>Hail dents a wing</h1><p>{FIRST}</p><h2>What next</h2><p>{SECOND}</p><p>Short.</p>"
ARTICLE_TEXT = f"Hail dents a wing\n{FIRST}\nWhat next\n{SECOND}\nShort."
LINKS = "<a href=/>Home</a> <a href=/news>News</a> <a href=/about>About us</a>"
LAYOUTS = {
    "semantic": f"""<header><h1><a href=/>The Hangar</a></h1><nav>{LINKS}</nav></header>
        <div class="cookie-banner">We use cookies. By reading on you accept them. <button>OK</button></div>
        <main><article>{ARTICLE}</article>
        <section id="comments"><h3>2 comments</h3>
        <div><p>{OPINION}</p></div><div><p>{OPINION}</p></div></section></main>
        <aside><h3>About</h3><p>{OPINION}</p></aside><form><label>Your mail</label><input></form><footer>Imprint""",
    "furniture inside the article": f"""<nav>{LINKS}</nav><article>{ARTICLE}<div class="ad">Buy rivets today.</div>
        <aside>{OPINION}</aside><div class="comments"><p>{OPINION}</p></div>
        <footer>Filed under hail</footer></article>""",
    "class names": f"""<div id="page"><div id="topBar">{LINKS}</div><div class="layout with-sidebar">
        <div class="post-body">{ARTICLE}</div><div class="sidebar"><p>{OPINION}</p></div></div>
        <div class="commentList"><div class="comment">{OPINION}</div></div>
        <div id="footer">All rights reserved.</div>""",
    "misleading names": f"""<div role="dialog">Allow us to track you?</div><article class="author-kim comments-open">
        {ARTICLE.replace("<h2>", "<h2 id=related-search>")}<ins class="adsbygoogle">Buy rivets.</ins></article>""",
    "bare": f"<div>{LINKS}</div><div><div>{ARTICLE}</div><ul><li>{LINKS}<li>{LINKS}</ul></div><div>Imprint 2019</div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<tr><td colspan=2>Imprint 2019</table>",
    "article only": ARTICLE,
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(table(spark, [], PAGES_SCHEMA))


def extract_page_texts(spark, model, pages: list[str | None]) -> list[str]:
    pages_df = table(
        spark,
        [(page_id, None, page) for page_id, page in enumerate(pages)],
        PAGES_SCHEMA,
    )
    return [
        text
        for _, text in rows_of(extract_main_text(pages_df, model), "page_id", "text")
    ]


@pytest.mark.parametrize(
    "markup, blocks",
    [
        (
            "<p>a &amp;amp; &lt;b&gt;\n\t&#233;&nbsp;&eacute; <i>in</i>line",
            ["a &amp; <b> é é inline"],
        ),
        (
            "<p><b>one<br><p>two</b> more</p></p></div>three",
            ["one", "two more", "three"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>no --><![if x]>yes",
            ["yes"],
        ),
        (
            "<p hidden>no<p>yes<span style='DISPLAY: none'>no</span><select><option>no</select>",
            ["yes"],
        ),
        (
            "<b><div>one</b> two</div>1 < 2 &#" + "9" * 5000 + ";",
            ["one two", "1 < 2 �"],
        ),
    ],
)
def test_parses_malformed_html_into_text_blocks(markup, blocks):
    assert [text for text in parse_page(markup).texts if text] == blocks


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(5, 4000)).astype(np.float32)
    labels = (features[0] > 0.5) ^ (features[3] > -0.5)
    model = fit_boosted_trees(features[:, :3000], labels[:3000])
    assert np.mean((model.log_odds(features[:, 3000:]) > 0) == labels[3000:]) > 0.96


def test_choose_nodes_returns_best_consistent_selection():
    page = parse_page("<div><p>a<br>b</p><p>c</p><div></div></div>d<ul><li>e</ul>")

    def is_consistent(mask: tuple) -> bool:
        required_parents = {
            parent for node, parent in enumerate(page.parents) if node and mask[node]
        }
        return required_parents == {
            node for node, text in enumerate(page.texts) if mask[node] and not text
        }

    valid_masks = np.array(
        [
            *filter(
                is_consistent, itertools.product((False, True), repeat=len(page.tags))
            )
        ]
    )
    for log_odds in np.random.default_rng(0).normal(size=(200, len(page.tags))):
        assert (
            choose_nodes(page, log_odds)
            == valid_masks[np.argmax(valid_masks @ log_odds)].tolist()
        )


def test_extracts_exact_article_from_handwritten_layouts(spark, model):
    assert dict(
        zip(LAYOUTS, extract_page_texts(spark, model, [*LAYOUTS.values()]))
    ) == dict.fromkeys(LAYOUTS, ARTICLE_TEXT)


def test_exact_match_rate_on_held_out_layouts(spark, model):
    pages = generate_labelled_layouts(300, seed=1)
    expected = [
        "\n".join(filter(None, itertools.compress(page.texts, page.labelled)))
        for page in map(parse_page, pages)
    ]
    actual = extract_page_texts(
        spark, model, [page.replace(LABEL_ATTRIBUTE, "") for page in pages]
    )
    assert np.mean(np.array(actual, object) == np.array(expected, object)) > 0.9


def test_handles_empty_deeply_nested_and_long_pages(spark, model):
    nested_page = "<div>" * 20_000 + f"<article>{ARTICLE}"
    long_page = "<article>" + f"<p>{FIRST}" * 5000
    pages = [
        None,
        "",
        "<",
        "<html><body></body></html>",
        f"<nav>{LINKS}</nav>",
        nested_page,
        long_page,
    ]
    assert extract_page_texts(spark, model, pages) == [
        "",
        "",
        "<",
        "",
        "",
        ARTICLE_TEXT,
        "\n".join([FIRST] * 5000),
    ]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, model):
    pages_df = table(
        spark, [(1, "u", ARTICLE)] * 2 + [(None, None, ARTICLE)], PAGES_SCHEMA
    ).withColumnRenamed("a", "text")
    assert rows_of(extract_main_text(pages_df, model)) == [
        (1, "u", ARTICLE_TEXT)
    ] * 2 + [(None, None, ARTICLE_TEXT)]
    assert extract_main_text(table(spark, [], PAGES_SCHEMA), model).count() == 0


def test_extracts_article_element_text_from_sample_pages(spark, sample_lake):
    expected = []
    for page_id, url, page in read_rows(sample_lake, "pages", "page_id", "url", "html"):
        blocks = re.split(
            "<[^>]*>", page[page.index("<article>") : page.index("</article>")]
        )
        text = "\n".join(
            " ".join(words)
            for block in blocks
            if (words := html.unescape(block).split())
        )
        expected.append((page_id, url, text, len(text)))
    assert rows_of(jobs.page_main_text(spark, sample_lake)) == expected
