"""Tests for extraction on hand-written and held-out pages, and for decoding against brute force."""

import html
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from starmart.llm.boosting import BoostedTrees
from starmart.llm.dom_features import DomTrees
from starmart.llm.html_extraction import (
    generate_example_pages,
    fit_extractor,
    extract_main_texts,
    with_main_text,
)
from starmart.llm.page_layouts import example_page
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    prose,
    get_preserved_columns,
)
from tests.support import assert_same_rows, create_df, read_table_as_dicts

# All pages defined here are synthetic.
FIRST, SECOND, THIRD, REMARK = (" ".join(prose(seed, 45).split()) for seed in range(4))
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About us")
)
ARTICLE_HTML = (
    f"<h1>The title</h1><p>{FIRST}</p><p>{SECOND}</p><h2>A part</h2><p>{THIRD}</p>"
)
ARTICLE_TEXT = f"The title\n{FIRST}\n{SECOND}\nA part\n{THIRD}"
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav><ul>{NAV_LINKS_HTML}</ul></nav></header><main>
        <article>{ARTICLE_HTML}<footer>Filed under news</footer></article>
        <section id="comments"><h2>Replies</h2><article><p>{REMARK}</p></article></section>
        <form><p>Write to us, we read everything.</p><input></form></main>
        <aside><p>{REMARK}</p></aside><footer><p>{REMARK}</p></footer>""",
    "named": f"""<div class="cookieNotice"><p>{REMARK}</p></div><div id="top-menu">{NAV_LINKS_HTML}</div>
        <div class="page has-sidebar"><div class="post">{ARTICLE_HTML}</div>
        <div class="comment-list"><div class="comment-body"><p>{REMARK}</p></div></div>
        <div class="sidebar"><h3>About</h3><p>{REMARK}</p></div></div>
        <div class="site_footer">All rights reserved.</div>""",
    "unnamed": f"""<div><ul>{NAV_LINKS_HTML}</ul></div><div><div>{ARTICLE_HTML}</div>
        <div><h3>More</h3><ul>{NAV_LINKS_HTML}</ul></div></div><div>&copy; example.org</div>""",
    "table": f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td>&copy; example.org</table>",
    "interrupted": "<article>"
    + ARTICLE_HTML.replace(
        "<h2>", f'<div class="ad"><p>{REMARK}</p></div><aside>{REMARK}</aside><h2>'
    )
    + f'<div class="comments"><p>{REMARK}</p><p>{REMARK}</p></div></article>',
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(generate_example_pages(spark))


def extract_visible_text(page: str) -> str:
    trees = DomTrees([page])
    return trees.texts(np.ones(len(trees.parent), bool))[0]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_hand_written_layouts(model, layout):
    assert extract_main_texts(model, pa.array([LAYOUTS[layout]])).to_pylist() == [
        ARTICLE_TEXT
    ]


def test_precision_and_recall_on_held_out_layouts(model):
    trees = DomTrees(example_page(f"held out {i}") for i in range(300))
    predicted = trees.decode(model.logits(trees.features()))
    labels = trees.labels()
    n_correct = trees.own_chars[predicted & labels].sum()
    assert n_correct > 0.97 * max(
        trees.own_chars[predicted].sum(), trees.own_chars[labels].sum()
    )


def test_extracts_article_element_from_sample_pages(model, large_dir):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = [row["html"] for row in read_table_as_dicts(large_dir, "pages")]
    assert extract_main_texts(model, pa.array(pages)).to_pylist() == list(
        map(extract_article_text, pages)
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a \n\t b<br>c&nbsp;</p><p>&lt;&#233;&#x41;&amp;amp; &am",
            "a b c\n<éA&amp; &am",
        ),
        (
            "<p><b>un<i>closed<p>next</b> one<ul><li>x<li>y</ul>z",
            "unclosed\nnext one\nx\ny\nz",
        ),
        (
            '<title>t</title><script>a="</p>"</script><style>p{}</style>x<!-- <p>y -->z',
            "xz",
        ),
        (
            "<p>a<span hidden>b</span><button><div>c</div></button>d<p hidden>e<p>f",
            "ad\nf",
        ),
        (
            '<div>a<div style="display: none">b</div>c</span></p>d<hr>e</div></div>',
            "a\nc\nd\ne",
        ),
    ],
)
def test_extracts_visible_text_from_malformed_html(page, text):
    assert extract_visible_text(page) == text


@settings(deadline=None)
@given(
    strategies.lists(
        strategies.sampled_from(
            "<div> </div> <p> <li> <b> </b> <svg> <![x <a < &# x x".split()
        ),
        max_size=9,
    ),
    strategies.integers(0, 99),
)
def test_decoding_matches_exhaustive_search(fragments, seed):
    trees = DomTrees(["".join(fragments)])
    scores = np.random.default_rng(seed).normal(0.3, 1, len(trees.parent))

    def is_consistent(mask: np.ndarray) -> bool:
        elements = np.flatnonzero(mask & (trees.own_chars == 0))
        return set(trees.parent[mask & ~trees.is_page]) == set(elements)

    valid_masks = filter(
        is_consistent, map(np.array, product([False, True], repeat=len(scores)))
    )
    assert trees.decode(scores).tolist() == max(valid_masks, key=scores.dot).tolist()
    assert np.isfinite(trees.features()).all()


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(1).integers(0, 4, (5, 4000)).astype(np.float32)
    labels = (features[0] > 2) ^ (features[3] > 0)
    trees = BoostedTrees.fit(features[:, :2000], labels[:2000], n_trees=20)
    assert ((trees.logits(features[:, 2000:]) > 0) == labels[2000:]).all()


def test_handles_edge_case_pages_and_empty_input(spark, model):
    long_page = f"<nav>{NAV_LINKS_HTML}</nav><article>{f'<p>{FIRST}' * 6000}</article>"
    nested_page = "<div>" * 20_000 + f"<article>{ARTICLE_HTML}"
    rows = [
        (1, None),
        (2, ""),
        (3, long_page),
        (4, nested_page),
        *[(None, LAYOUTS["named"])] * 2,
    ]
    schema = "page_id long, html string"
    extracted = with_main_text(create_documents_df(spark, rows, schema), model)
    expected = ["", "", "\n".join([FIRST] * 6000), *[ARTICLE_TEXT] * 3]
    assert_same_rows(
        extracted.select("page_id", "text"), zip([n for n, _ in rows], expected)
    )
    assert get_preserved_columns(extracted) == set(CONFLICTING_COLUMNS)
    assert with_main_text(create_documents_df(spark, [], schema), model).collect() == []
    untrained = fit_extractor(create_df(spark, "html string", []))
    assert extract_main_texts(untrained, pa.array([ARTICLE_HTML])).to_pylist() == [""]
