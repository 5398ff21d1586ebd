"""Tests for main text extraction. All pages defined here, malformed or not, are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from clickloom.llm import queries
from clickloom.llm.extraction import (
    find_max_subarray,
    extract_main_text,
    fit_token_weights,
)
from tests.llm.prose import generate_prose, with_conflicting_columns
from tests.support import table, tuples

FIRST, SECOND, OTHER = (" ".join(generate_prose(seed, 60).split()) for seed in range(3))
BOTH_PARAGRAPHS = f"{FIRST}\n\n{SECOND}"
BODY = f"<p>{FIRST}</p><p>{SECOND}</p>"
STORY = f"<h1>Title</h1>{BODY}"
TITLED = f"Title\n\n{BOTH_PARAGRAPHS}"
MENU = "<ul>" + "<li><a href='/x'>Some section</a></li>" * 8 + "</ul>"

PAGES = {
    None: "",
    "": "",
    "<html><body><div></div></body></html>": "",
    "just text, 1 < 2": "just text, 1 < 2",
    "<P>a<b>b</B>\n\t c &amp;lt; &#233;&nbsp;d<br>e<br><br>f": "ab c &lt; é d e\n\nf",
    f"<title>{OTHER}</title><script>a = '<p>{OTHER}'</script><!-- <p>{OTHER} -->{BODY}": BOTH_PARAGRAPHS,
    f"<div>{MENU}</div><div>Accept all now</div><div>{BODY}</div><div>{MENU}</div>": BOTH_PARAGRAPHS,
    f"<header>{OTHER}</header><div>{BODY}</div><div id=comments><p>{OTHER * 5}</div>": BOTH_PARAGRAPHS,
    f"<article>{BODY}</article><div><p>{OTHER}</p></div>": BOTH_PARAGRAPHS,
    f"<article><p>{FIRST}<div class='ad-slot'><div>{OTHER}</div></div><p>{SECOND}</article>": BOTH_PARAGRAPHS,
    f"<article><header><h1>Title</h1></header>{BODY}<p>End.</article>": f"Title\n\n{BOTH_PARAGRAPHS}\n\nEnd.",
    f"<main><div>{FIRST}</div><form><p>{OTHER}</form><div>{SECOND}</div></main>": BOTH_PARAGRAPHS,
    f"<form><nav>{MENU}</nav><article class='has-sidebar'>{BODY}</article></form>": BOTH_PARAGRAPHS,
    f"<p title='a > b'><a href=/x/>Linked</a> {FIRST}<p hidden>{OTHER}": f"Linked {FIRST}",
    f"<p>{FIRST}<ul><li>one<li>two</ul><table><tr><td>three<td>four</table>": (
        f"{FIRST}\n\none\n\ntwo\n\nthree\n\nfour"
    ),
    "<article>one two</article><article>three four</article>": "one two",
    f"{BODY}<p class='cut off": BOTH_PARAGRAPHS,
    "<article>" + BODY * 3000: "\n\n".join([BOTH_PARAGRAPHS] * 3000),
    "<div>" * 20_000 + BODY: BOTH_PARAGRAPHS,
    f"<p>Log in or sign up today</p>{MENU}{BODY}{MENU}<p>All rights are reserved</p>": BOTH_PARAGRAPHS,
    f"<table><tr><td>{MENU}<td>{STORY}<td>{MENU}Buy one, get one free</table>": TITLED,
    f"<div class='page sidebar-right'><div>{STORY}</div><div class=sidebar>{OTHER}</div>": TITLED,
    f"<div class=content-sidebar-wrap><article>{STORY}</article><aside>{OTHER}</aside>": TITLED,
    f"<form><div>{MENU}</div><div id=content>{STORY}</div><footer>{OTHER}</footer></form>": TITLED,
    "<div class=widget>" * 20_000 + STORY: TITLED,
    f"<div class=banner><h1>Site</h1><p>Our motto</div>{BODY}": BOTH_PARAGRAPHS,
    "<header><h1>Site</h1><p>Our motto</header>": "",
    f"<article class='post comments-open'>{BODY}</article>": BOTH_PARAGRAPHS,
    f"<div>{BODY}</div><div id=userComments><p>{OTHER * 3}</div><p class=sideBar>{OTHER}": BOTH_PARAGRAPHS,
    f"<p>{FIRST}<h2 id=related-work>More</h2><p>{SECOND}": f"{FIRST}\n\nMore\n\n{SECOND}",
    f"{BODY}<p aria-hidden=true>{OTHER}<p style='Visibility: hidden'>{OTHER}": BOTH_PARAGRAPHS,
    f"<a name=top><article><h1><a href=/x>Title</a></h1>{BODY}</article>": TITLED,
}


@pytest.mark.parametrize("trained", [True, False])
def test_extracts_main_text_from_varied_layouts(spark, medium_dir, trained):
    sample_df = queries.read_corpus_table(spark, medium_dir, "pages")
    weights = fit_token_weights(sample_df if trained else sample_df.limit(0))
    assert all(
        (weight > 0) == token_type.endswith("word")
        for token_type, weight in weights.items()
    )
    pages_df = table(spark, list(enumerate(PAGES)) * 2, "page_id long, html string")
    result_df = extract_main_text(
        with_conflicting_columns(pages_df, "text"), weights
    ).select("page_id", "text")
    assert sorted(tuples(result_df)) == sorted(list(enumerate(PAGES.values())) * 2)


def test_weights_generalize_to_held_out_pages_without_semantic_markup(
    spark, medium_dir
):
    pages_df = queries.read_corpus_table(spark, medium_dir, "pages")
    expected = {}
    for page_id, page in tuples(pages_df.select("page_id", "html")):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (" ".join(html.unescape(block).split()) for block in blocks)
        expected[page_id] = "\n\n".join(filter(None, texts))
    actual = tuples(queries.main_text(spark, medium_dir))
    assert {row[0]: row[2:] for row in actual} == {
        page_id: (text, len(text)) for page_id, text in expected.items()
    }

    plain_html_sql = (
        "regexp_replace(html, '<(/?)(article|nav|footer|div)[^>]*>', '<$1div>') AS html"
    )
    held_out_df = pages_df.filter("page_id % 2 = 1").selectExpr(
        "page_id", plain_html_sql
    )
    weights = fit_token_weights(pages_df.filter("page_id % 2 = 0"))
    actual = tuples(extract_main_text(held_out_df, weights, keep=["page_id"]))
    assert sum(expected[page_id] == text for page_id, text in actual) > 0.9 * len(
        actual
    )


def test_weights_reflect_training_labels(spark):
    def fit_list_item_weight(page: str) -> float:
        return fit_token_weights(table(spark, [(page,)] * 20, "html string"))["li"]

    assert (
        fit_list_item_weight(f"{MENU}<article>{BODY}")
        < -1
        < fit_list_item_weight(f"<article>{BODY}{MENU}")
    )


def test_learns_layout_from_ground_truth_without_semantic_markup(spark):
    def make_labelled_page(seed: int) -> tuple[int, str, str]:
        blocks = [
            " ".join(generate_prose(10 * seed + n, 4 + 4 * n).split()) for n in range(8)
        ]
        sections = "".join(
            f"<section><section><p>{block}</p></section></section>" for block in blocks
        )
        return seed, f"{MENU}{sections}{MENU}", "\n\n".join(blocks)

    edge_cases = [
        (100, None, "lost"),
        (102, BODY, None),
        (104, BODY, "not on the page"),
    ]
    pages_df = table(
        spark,
        [*map(make_labelled_page, range(40)), *edge_cases],
        "id long, html string, truth string",
    )

    def count_correct_pages(**fit_kwargs: str) -> int:
        weights = fit_token_weights(pages_df.filter("id % 2 = 0"), **fit_kwargs)
        return (
            extract_main_text(pages_df.filter("id % 2 = 1"), weights)
            .filter("text = truth")
            .count()
        )

    assert (count_correct_pages(), count_correct_pages(main_text="truth")) == (0, 20)


def test_empty_input_returns_no_rows(spark):
    pages_df = table(spark, [], "html string")
    assert not tuples(extract_main_text(pages_df, fit_token_weights(pages_df)))


@given(st.lists(st.integers(-5, 5), max_size=20))
def test_max_subarray_matches_brute_force(scores):
    bounds = range(len(scores) + 1)
    assert sum(scores[find_max_subarray(scores)]) == max(
        sum(scores[a:b]) for a in bounds for b in bounds
    )
