"""Test main text extraction on synthetic pages with layouts not seen in training."""

import html
import re
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boletim.llm import queries
from boletim.llm.html_blocks import extract_text_blocks
from boletim.llm.html_extraction import _extract, extract_main_text, fit_extractor
from boletim.llm.html_features import FEATURES, block_features
from boletim.llm.labelled_pages import (
    PAGE_BREAK,
    load_bundled_examples,
    stripped,
    unmarked,
)
from tests.llm.corpus import (
    SAMPLE_SCALE,
    sort_rows,
    generate_words,
    load_sample_table,
    with_conflicting_columns,
)
from tests.support import get_data_dir, create_df, collect_sorted_tuples

EXTRACTOR_TREE = fit_extractor()
FIRST, SECOND, NOISE = (" ".join(generate_words(seed, 40)) for seed in range(3))
ARTICLE = f"<h1>The title</h1><p>{FIRST}</p><p>Yes.<p>{SECOND}</p>"
MENU = "<ul><li><a href=/a>One</a><li><a href=/b>Two more</a></ul>"
LAYOUTS = {
    "semantic": f"""<header><p>{NOISE}</header><nav>{MENU}</nav>
        <main><article>{ARTICLE}</article><aside>{NOISE}</aside></main>""",
    "classes": f"""<div class='site-header'>{NOISE}</div>
        <div id=mainContent>{ARTICLE}</div><div class=sidebar><p>{NOISE}</div>""",
    "comments": f"""<article>{ARTICLE}<section class=comments><article><p>{NOISE}</article></section></article>
        <footer>{NOISE}""",
    "wrapped": f"""<body class=ad-free><form><div class='page has-sidebar'>
        <article class='post tag-social'>{ARTICLE}</article>""",
    "hidden": f"""<article>{ARTICLE}<p hidden>{NOISE}<div style='display: none'>{NOISE}</div>
        <form><p>{NOISE}</form></article>""",
    "bare": f"<title>Tab</title>{MENU}{ARTICLE}<script>let a = '<p>{NOISE}</p>'</script><!-- {NOISE} -->{MENU}",
    "unmarked noise": f"<div class=x1>{NOISE}</div><article>{ARTICLE}</article><div class=x2><p>{NOISE}</p></div>",
    "state of the article": f"{MENU}<article class='post comments-open'>{ARTICLE}</article><footer>{NOISE}",
    "state of the page": f"<div class='page menu-open'>{MENU}<article>{ARTICLE}</article></div>",
    "page-wide form": f"<form>{MENU}<div><div>{ARTICLE}</div></div><div id=footer>{NOISE}</div></form>",
    "named wrapper": f"<div class=content-sidebar-wrap><div>{ARTICLE}</div><div class=sidebar>{NOISE}</div></div>",
    "teaser": f"<main>{ARTICLE}</main><article><h3><a href=/n>Next story</a></h3><p>A few words on it.</article>",
    "topic as id": f"<article><h1>The title</h1><p>{FIRST}<section id=social-policy><h2>Yes.</h2><p>{SECOND}</article>",
    "nameless": f"""<div>We use cookies to make this site better, and by reading on you agree.</div>{MENU}
        <div>{ARTICLE}<div>Advertisement</div></div><div><h3>2 comments</h3><div>{NOISE}</div><div>Good!</div></div>
        <p>© 2024 The Paper. All rights reserved.""",
}
HELD_OUT_PAGES = (
    Path(__file__)
    .with_name("held_out_pages.html")
    .read_text("utf-8")
    .split(PAGE_BREAK)[1:]
)


def reference_main_blocks(page: str) -> list[str]:
    """Return the main text blocks by traversing the decision tree one block at a time."""
    blocks = extract_text_blocks(page)
    main_blocks = []
    for block, features in zip(blocks, block_features(blocks)):
        node = EXTRACTOR_TREE
        while node.at_most:
            node = (
                node.at_most if features[node.feature] <= node.threshold else node.above
            )
        main_blocks += [block.text] * node.verdict
    return main_blocks


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert _extract(EXTRACTOR_TREE, pa.array([LAYOUTS[layout]])).to_pylist() == [
        f"The title\n\n{FIRST}\n\nYes.\n\n{SECOND}"
    ]


@pytest.mark.parametrize(
    "paragraph",
    [
        "It closed at <span class=share-price>ten euros</span>, as <a class=related-link href=/r>we said</a> it would.",
        "See <a href=/r>the full report of the committee on the state of the bridges</a>.",
    ],
)
def test_preserves_inline_text_in_article_paragraphs(paragraph):
    page = f"{MENU}<article><h1>The title</h1><p>{FIRST}<p>{paragraph}<p>{SECOND}</article>"
    assert reference_main_blocks(page) == [
        "The title",
        FIRST,
        re.sub("<[^>]*>", "", paragraph),
        SECOND,
    ]


@pytest.mark.parametrize("change", [str, stripped])
def test_precision_and_recall_on_held_out_pages(change):
    n_correct = n_predicted = n_expected = 0
    for page, text in map(unmarked, HELD_OUT_PAGES):
        predicted, expected = reference_main_blocks(change(page)), (
            text.split("\n\n") if text else []
        )
        assert _extract(EXTRACTOR_TREE, pa.array([change(page)])).to_pylist() == [
            "\n\n".join(predicted)
        ]
        n_correct = n_correct + sum(block in expected for block in predicted)
        n_predicted = n_predicted + len(predicted)
        n_expected = n_expected + len(expected)
    assert n_correct / n_predicted >= 0.9 and n_correct / n_expected >= 0.9


def test_tree_splits_on_word_and_link_features_of_block_and_neighbours():
    def get_split_features(node) -> set[str]:
        return (
            {
                FEATURES[node.feature],
                *get_split_features(node.at_most),
                *get_split_features(node.above),
            }
            if node.at_most
            else set()
        )

    assert {
        "words",
        "link_density",
        "previous_words",
        "next_words",
        "next_link_density",
    } <= get_split_features(EXTRACTOR_TREE)


def test_decodes_entities_and_collapses_whitespace():
    page = "<p> a&amp;b &lt;p&gt;\n\t&#233;&nbsp;<b>un</b>split<br>next<br> <br>"
    page += "1 < 2 <a href=x>is true</a><div></div>end"
    blocks = [(block.text, block.link_density) for block in extract_text_blocks(page)]
    assert blocks == [("a&b <p> é unsplit next", 0), ("1 < 2 is true", 0.4), ("end", 0)]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "</",
                "<![",
                "<!--",
                "<p",
                "<a href",
                "=",
                "'",
                "&#",
                "9" * 5000,
                "x",
                "<br/>",
                " ",
                "<svg/>",
            ]
        )
    )
)
def test_malformed_markup_never_raises(fragments):
    assert all(
        block.text == block.text.strip() != ""
        for block in extract_text_blocks("".join(fragments))
    )


@pytest.mark.parametrize(
    "piece", ["<a ", "<!--", '<a b="', "<![", "</", "<script>", "<b c=' >", "</p>"]
)
def test_parses_unclosed_markup_in_linear_time(piece):
    assert extract_text_blocks("<p>text<p>" + piece * 100_000)[0].text == "text"


def test_decodes_character_references_of_any_length():
    assert (
        extract_text_blocks(f"&#{'9' * 5000};&#{'0' * 5000}65;<a title='a > b'>!")[
            0
        ].text
        == "\ufffdA!"
    )


def test_handles_edge_case_pages(spark):
    nested_page = "<div>" * 20_000 + "<article>" + f"<p>{FIRST}" * 3000
    rows = [
        (1, None),
        (2, ""),
        (3, MENU),
        (4, nested_page),
        (None, FIRST),
        (None, FIRST),
    ]
    pages = with_conflicting_columns(
        create_df(spark, "page_id bigint, html string", rows)
    ).selectExpr("*", "1 AS text")
    expected = [
        (1, ""),
        (2, ""),
        (3, ""),
        (4, "\n\n".join([FIRST] * 3000)),
        (None, FIRST),
        (None, FIRST),
    ]
    extracted = extract_main_text(pages, EXTRACTOR_TREE)
    assert extracted.columns == pages.columns and collect_sorted_tuples(
        extracted, "page_id", "text"
    ) == sort_rows(expected)
    assert extract_main_text(pages.limit(0), EXTRACTOR_TREE).isEmpty()


def test_extractor_learns_from_custom_labelled_pages(spark):
    headings = [
        (
            page,
            "\n\n".join(b.text for b in extract_text_blocks(page) if b.element.heading),
        )
        for page, _ in load_bundled_examples()
    ]
    tree = fit_extractor(
        create_df(spark, "html string, text string", [*headings, (None, None)])
    )
    assert _extract(tree, pa.array([LAYOUTS["semantic"]])).to_pylist() == ["The title"]


def test_query_extracts_article_from_each_sample_page(spark):
    expected = []
    for page in load_sample_table("pages"):
        blocks = re.split(
            "<p>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_tuples(
        queries.main_texts(spark, get_data_dir(SAMPLE_SCALE))
    ) == sorted(expected)
