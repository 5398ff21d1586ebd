"""Tests for URL filtering. All URLs and pages are synthetic."""

from __future__ import annotations

import re
from urllib.parse import urljoin

import pytest

from clickloom.llm import queries
from clickloom.llm.url_filter import extract_alias_links, evaluate_urls
from tests.llm.prose import with_conflicting_columns
from tests.support import assert_rows, physical_plan, table, tuples

RULE_SCHEMA = "host string, path string, verdict string"
PAGE_SCHEMA = "url string, html string"
LINK_SCHEMA = "source string, target string"


def _html_with_canonical_link(target: str) -> str:
    return f"<html><head><LINK href='{target}' rel=canonical></head>"


@pytest.fixture
def rules(spark):
    extra_rules = [
        ("tie.org", "/", "block"),
        ("tie.org", "/", "allow"),
        (None, "/", "block"),
    ]
    return table(spark, [*queries.URL_RULES, *extra_rules], RULE_SCHEMA)


def test_longest_matching_rule_takes_precedence(spark, rules):
    cases = [
        (
            "HTTP://A.Example.NET/en/x?q=/#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("https://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("x://net/", "net", "/", "net/", "block"),
        ("https://internet/", "internet", "/", None, "allow"),
        (
            "x://É.example.com/de/://b\n",
            "É.example.com",
            "/de/://b\n",
            "example.com/de/",
            "block",
        ),
        ("https://example.com/de", "example.com", "/de", None, "allow"),
        ("https://a.net?/", "a.net", "", None, "allow"),
        ("https://tie.org/a", "tie.org", "/a", "tie.org/", "allow"),
        (
            "https://a.org/fr/" + "x" * 10**5,
            "a.org",
            "/fr/" + "x" * 10**5,
            "org/fr/",
            "allow",
        ),
        *((url, "", "", None, "allow") for url in (None, "", "example.net/", "://")),
    ] * 2
    pages_df = with_conflicting_columns(
        table(spark, [case[:1] for case in cases], "url string"), "host", "Rule"
    )
    evaluated_df = evaluate_urls(pages_df, rules, table(spark, [], LINK_SCHEMA))
    assert_rows(evaluated_df.select("url", "host", "path", "rule", "verdict"), cases)
    assert not re.search("Python|Pandas|Arrow", physical_plan(evaluated_df))


def test_blocks_propagate_to_aliases_but_stop_at_allow_rules(spark, rules, either_size):
    meta_refresh = '<meta http-equiv="Refresh" content="0; URL=//a.com/1?utm_source=x">'
    cases = [
        (
            "https://a.com/1",
            _html_with_canonical_link("https://uncrawled.net/page"),
            "block",
            "net/",
        ),
        ("http://A.com:80/x/../1#top", None, "block", "net/"),
        ("https://b.com/2", "<p>" * 50_000 + meta_refresh, "block", "net/"),
        ("https://b.com/deep/3", _html_with_canonical_link("../2"), "block", "net/"),
        ("https://short.com/4", "", "block", "net/"),
        (
            "https://c.org/fr/5",
            _html_with_canonical_link("https://a.com/1"),
            "allow",
            None,
        ),
        (
            "https://d.com/6",
            f"<!-- {_html_with_canonical_link('https://a.com/1')} -->",
            "allow",
            None,
        ),
        ("https://d.com/7", _html_with_canonical_link("/6"), "allow", None),
        ("https://a.com/1?page=2", _html_with_canonical_link(""), "allow", None),
        (None, _html_with_canonical_link("https://a.com/1"), "allow", None),
        *(
            (
                f"https://hot.com/{n}",
                _html_with_canonical_link("//b.com/2"),
                "block",
                "net/",
            )
            for n in range(300)
        ),
    ]
    pages_df = table(spark, [case[:2] for case in cases], PAGE_SCHEMA)
    redirects = [
        ("https://short.com/4", "https://b.com/deep/3"),
        (None, "https://d.com/6"),
    ]
    links_df = extract_alias_links(pages_df).union(table(spark, redirects, LINK_SCHEMA))
    evaluated_df = evaluate_urls(pages_df, rules, links_df)
    assert_rows(
        evaluated_df.select("url", "verdict", "blocked_by"),
        [(c[0], *c[2:]) for c in cases],
    )


def test_handles_rules_skewed_to_one_host(spark, either_size):
    user_rules = [("blogs.com", f"/user{n}/", "block") for n in range(0, 60_000, 2)]
    rules = table(
        spark, [*user_rules, ("blogs.com", "/user4/open", "allow")], RULE_SCHEMA
    )
    cases = [
        (
            f"https://www.blogs.com/user{n}/open",
            *((None, "allow") if n % 2 else (rule, "block")),
        )
        for n in range(5, 3000, 7)
        for rule in [f"blogs.com/user{n}/"]
    ] + [("https://blogs.com/user4/open", "blogs.com/user4/open", "allow")]
    pages_df = table(spark, [case[:1] for case in cases], "url string")
    evaluated_df = evaluate_urls(pages_df, rules, table(spark, [], LINK_SCHEMA))
    assert_rows(evaluated_df.select("url", "rule", "verdict"), cases)


def test_link_resolution_matches_urljoin(spark):
    bases = ["https://a.com", "https://a.com/", "http://a.com/b/c.html?q=/1#f"]
    references = ["http://z.org/y", "//z.org/y", "/y", "y/z", "?p=2", "#top"]
    rows = [
        (base, _html_with_canonical_link(reference))
        for base in bases
        for reference in references
    ]
    pages_df = table(spark, rows, PAGE_SCHEMA)
    assert_rows(
        extract_alias_links(pages_df),
        [(b, urljoin(b, ref)) for b in bases for ref in references],
    )


def test_handles_empty_pages_and_empty_rules(spark, rules):
    empty_df = table(spark, [], PAGE_SCHEMA)
    single_page_df = table(spark, [("x://a.net/", "")], PAGE_SCHEMA)
    assert not tuples(evaluate_urls(empty_df, rules, extract_alias_links(empty_df)))
    assert (
        evaluate_urls(
            single_page_df, rules.limit(0), extract_alias_links(single_page_df)
        )
        .first()
        .verdict
        == "allow"
    )


def test_url_verdicts_query_matches_reference(spark, medium_dir):
    expected = []
    for key, url in tuples(
        queries.read_corpus_table(spark, medium_dir, "pages").drop("html")
    ):
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = [
            (domain + path_prefix, verdict)
            for domain, path_prefix, verdict in queries.URL_RULES
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        longest_match = max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
        )
        expected.append((key, host, path, *longest_match))
    assert_rows(
        queries.url_verdicts(spark, medium_dir).drop("resource", "blocked_by"), expected
    )
