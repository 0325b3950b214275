"""Tests for main-text extraction. All pages, including their comments and ads, are synthetic."""

import html
import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendcurve.llm.dom import parse_html
from spendcurve.llm.extraction import main_text, extract_article_text, train_extractor
from spendcurve.llm.queries import extract_page_texts
from spendcurve.llm.tables import SCHEMAS, read_corpus
from spendcurve.llm.tree_model import WRAPPER, Forest, name_hint_flags, sum_product
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support.compare import assert_rows
from tests.support.datasets import sample_dir

LABELLED_PAGES_SCHEMA = "page_id LONG, html STRING, text STRING"
HTML_FRAGMENTS = (
    "< > </ <p <div <li <td <a <svg <script ' \" = & <!-- x hidden /".split()
)


def _make_page(seed):
    """Build a labelled page of generic containers whose comments resemble its body text."""
    rng = random.Random(seed)

    def generate_paragraphs():
        return [
            generate_text(rng.random(), rng.choice([1, 20, 60])) + "."
            for _ in range(rng.randint(2, 6))
        ]

    def to_html(texts):
        return "".join(f"<p>{text}" for text in texts)

    title = generate_text(seed, 4)
    first = generate_paragraphs()
    second = generate_paragraphs()
    page = f"""<div><a href=/>{generate_text(seed, 2)}</a> <a href=/>more</a></div>
        <div><h1>{title}</h1>{to_html(first)}<div class=ad>{to_html(generate_paragraphs()[:1])}</div>
        {to_html(second)}</div><div id=comments><div><div>{to_html(generate_paragraphs())}</div></div></div>"""
    return seed, page, "\n\n".join([title, *first, *second])


@pytest.fixture(scope="module")
def extractor(spark):
    rows = [
        *map(_make_page, range(96)),
        (None, None, "x"),
        (1, "<p>x", None),
        (2, "", ""),
    ]
    return train_extractor(spark.createDataFrame(rows, LABELLED_PAGES_SCHEMA))


def _extract_text_blocks(page):
    return [text for text in parse_html(page).texts if text]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p> a\n\t<b>b</b>c<br>d&nbsp; </p><P>e", ["a bc d", "e"]),
        ("&amp;lt; &#233;&#x1F600; &copy &bogus; 1 < 2", ["&lt; é😀 © &bogus; 1 < 2"]),
        (
            '<script>"</p>"</SCRIPT >a<style>p{}</style><!-- <p>x -->b<title>t</title>',
            ["ab"],
        ),
        ("<div title='a>b' class=\"c\">a<p>b</div>c<hr>d", ["a", "b", "c", "d"]),
        ("<p hidden>x<p>a<span style='display: none'>x<span>y</span>z</span>b", ["ab"]),
        (
            "<div><button>x</div>a<svg><g/><text>x</text></svg><select><option>x</select>b",
            ["ab"],
        ),
        ("<ul><li>a<li>b<ul><li>c</ul></ul></span></div>d", ["a", "b", "c", "d"]),
        ("a<script>never closed", ["a"]),
        ("a<!-- never closed", ["a"]),
        ("&#" + "9" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=lambda value: str(value)[:30],
)
def test_parse_html_extracts_visible_text(page, blocks):
    assert _extract_text_blocks(page) == blocks


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_parses_to_valid_tree(fragments):
    tree = parse_html(" ".join(fragments) + "".join(fragments))
    assert all(parent < node for node, parent in enumerate(tree.parents) if node)


def test_name_hints_match_individual_words():
    hints = {
        "adBox": 1,
        "topnav": 1,
        "commentlist": 1,
        "post-footer": 3,
        "story_body": 2,
    }
    hints |= {"site-header": 4, "commentary": 0, "reading shadow navy": 0}
    assert {name: name_hint_flags(name) for name in hints} == hints


def test_sum_product_matches_brute_force():
    forest = Forest(
        [parse_html("<div><p>a</p>b</div><p>c"), parse_html(""), parse_html("d")]
    )
    scores = np.random.default_rng(0).normal(size=(len(forest.parents), 3, 3))
    expected = np.zeros_like(scores)
    for start, end in zip(forest.offsets, forest.offsets[1:]):
        nodes = np.arange(start, end)
        for states in map(np.array, product(range(3), repeat=end - start)):
            parent_states = np.append(
                WRAPPER, states[forest.parents[nodes[1:]] - start]
            )
            expected[nodes, parent_states, states] += np.exp(
                scores[nodes, parent_states, states].sum()
            )
    expected /= expected.sum(axis=(1, 2), keepdims=True)
    assert sum_product(forest, scores) == pytest.approx(expected)


def test_keeps_short_paragraphs_and_drops_long_comments_on_held_out_pages(
    spark, extractor
):
    rows = list(map(_make_page, range(1000, 1100)))
    result = spark.createDataFrame(rows, LABELLED_PAGES_SCHEMA).select(
        "page_id", "html", main_text(extractor)
    )
    assert_rows(result, rows)


def test_extracts_text_from_held_out_sample_pages(spark):
    pages = read_corpus(spark, sample_dir("sf0.01"), "pages")
    held_out = pages.filter("page_id % 2 = 0")
    expected = []
    for page_id, url, page in held_out.collect():
        article = re.sub(
            "<b>|<br>", "", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        blocks = (
            " ".join(html.unescape(part).split()) for part in re.split("<.*?>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    labelled = pages.filter("page_id % 2 = 1").withColumn(
        "text", extract_article_text()
    )
    assert_rows(extract_page_texts(held_out, labelled), expected)


def test_handles_empty_long_and_deeply_nested_pages(spark, extractor):
    _, page, text = _make_page(7)
    extra_paragraphs = [generate_text(n, 30) + " 😀." for n in range(20_000)]
    long_page = page.replace("</h1>", "</h1><p>" + "<p>".join(extra_paragraphs))
    cases = [(None, ""), ("", ""), ("<script>x", ""), (page, text), (page, text)]
    cases += [
        (long_page, text.replace("\n\n", "\n\n".join(["", *extra_paragraphs, ""]), 1)),
        (page + "<div>" * 5000, text),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame([(None, None, p) for p, _ in cases], SCHEMAS["pages"])
    )
    assert_rows(pages.select("html", main_text(extractor)), cases)


def test_extract_article_text_requires_single_main_article(spark):
    cases = [
        (
            "<article>a<nav>x</nav><div class=adBox>x</div><p>b</article><aside><article>x",
            "a\n\nb",
        ),
        ("<article>a</article><article>b</article>", None),
        (None, None),
    ]
    pages = spark.createDataFrame([case[:1] for case in cases], "html STRING")
    assert_rows(pages.select("html", extract_article_text()), cases)


def test_empty_pages_and_labels(spark):
    empty_df = spark.createDataFrame([], f"{LABELLED_PAGES_SCHEMA}, url STRING")
    assert extract_page_texts(empty_df, empty_df).isEmpty()
    assert train_extractor(empty_df).extract([_make_page(1)[1], "text"]) == ["", ""]


@pytest.mark.parametrize(
    ("page", "named_blocks"),
    [
        ("<span class=ad>a <span>b</span> c</span> <p>d", [("ad", "a b c"), ("", "d")]),
        ("<span class=ad>a</span> b", [("", "a b")]),
        ("a <span class=ad>b</span>", [("", "a b")]),
        ("<i class=share></i>a", [("", "a")]),
        ("<pre><span class=comment>a</span></pre>", [("", "a")]),
        ("<body class=menu>a", [("", "a")]),
        ("<site-footer id=x>a</site-footer>b", [("site-footer x", "a"), ("", "b")]),
        ("<p><user-name>a</user-name> b", [("", "a b")]),
        ("<div aria-label=Advert itemprop=x>a", [("x Advert", "a")]),
        ("<div aria-label='A story of cookies'>a", [("", "a")]),
    ],
)
def test_block_inherits_name_only_from_fully_enclosing_element(page, named_blocks):
    tree = parse_html(page)
    leaves = zip(tree.parents, tree.texts)
    assert [
        (tree.names[parent], text) for parent, text in leaves if text
    ] == named_blocks


def test_path_maxima_propagate_to_descendants_within_each_page():
    forest = Forest([parse_html("<div><p>a</div><p>b"), parse_html("c")])
    assert forest.path_maxima(np.array([1, 3, 2, 0, 0, 0, 0, 0])).tolist() == [
        1,
        3,
        3,
        3,
        1,
        1,
        0,
        0,
    ]
