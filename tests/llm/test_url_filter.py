"""Test that blocks propagate to aliases and allow rules take precedence. All pages are synthetic."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from offblock.llm.url_filter import filter_urls
from offblock.sources.tables import create_local_dataframe
from tests.llm.support import (
    reference_connected_components,
    table,
    with_conflicting_columns,
)

RULES = [
    ("BAD.test", "/", "block"),
    ("bad.test", "/press/", "allow"),
    ("good.test", None, "allow"),
    ("tie.test", "/", "block"),
    ("tie.test", "/", "allow"),
    ("site.test", "/private/", "block"),
    ("www.only.test", "/", "block"),
    *((None, "/", "block"), ("free.test", "/", None), ("free.test", "/", "perhaps")),
]
REDIRECT_CHAIN = [*(f"http://hop{i}.test/" for i in range(20)), "http://bad.test/end"]


def make_canonical_link_html(target):
    return f'<head><LINK href="{target}" REL=canonical></head>'


# Case name -> (URL, HTML, expected verdict, expected rule, expected alias rule).
CASES = {
    "own rule": ("http://a.bad.test/x", None, "block", "bad.test/", None),
    "longest rule": ("http://bad.test/press/1", "", "allow", "bad.test/press/", None),
    "tied rules": ("http://tie.test/", "", "allow", "tie.test/", None),
    "no rule": ("http://free.test/", "<p>" * 500_000, "allow", None, None),
    "no subdomain": ("http://notbad.test/", "", "allow", None, None),
    "canonical": (
        "http://m1.test/",
        make_canonical_link_html("https://bad.test/1"),
        "block",
        None,
        "bad.test/",
    ),
    "second hand": (
        "http://m2.test/",
        make_canonical_link_html("//m1.test/#top"),
        "block",
        None,
        "bad.test/",
    ),
    "points out": (
        "http://bad.test/2",
        make_canonical_link_html("http://m3.test/"),
        "block",
        "bad.test/",
        None,
    ),
    "pointed at": ("http://m3.test/", "", "block", None, "bad.test/"),
    "redirects": (REDIRECT_CHAIN[0], "", "block", None, "bad.test/"),
    "refresh": (
        "http://m4.test/",
        "<meta http-equiv='Refresh' content='0; URL=http://bad.test/3'>",
        *("block", None, "bad.test/"),
    ),
    "relative": (
        "http://site.test/open/a/page",
        make_canonical_link_html("../.././private/page?a=1&amp;b=2"),
        *("block", None, "site.test/private/"),
    ),
    "commented out": (
        "http://m5.test/",
        f"<!-- {make_canonical_link_html('http://bad.test/4')} --><script>{make_canonical_link_html('http://bad.test/4')}",
        *("allow", None, None),
    ),
    "with www": (
        "http://www.only.test/a/?utm_source=x",
        "",
        "block",
        "www.only.test/",
        None,
    ),
    "without www": (
        "https://only.test/a/index.html",
        "",
        "block",
        None,
        "www.only.test/",
    ),
    "allowed": (
        "http://good.test/",
        make_canonical_link_html("http://bad.test/5"),
        "allow",
        "good.test",
        None,
    ),
    "stays blocked": ("http://bad.test/5", "", "block", "bad.test/", None),
    "allow first": (
        "http://m6.test/",
        make_canonical_link_html("http://bad.test/5"),
        "allow",
        None,
        "good.test",
    ),
    "circle": (
        "http://m7.test/",
        make_canonical_link_html("http://m7.test/"),
        "allow",
        None,
        None,
    ),
    "null": (None, make_canonical_link_html("http://bad.test/6"), "allow", None, None),
    "no scheme": (
        "bad.test/",
        make_canonical_link_html("http://bad.test/6"),
        "allow",
        None,
        None,
    ),
}


@pytest.fixture(scope="module")
def judged(spark):
    rows = [
        (page_id, url, html) for page_id, (url, html, *_) in enumerate(CASES.values())
    ]
    rows += [
        (
            None,
            f"http://farm{n % 300}.test/",
            make_canonical_link_html(REDIRECT_CHAIN[3]),
        )
        for n in range(600)
    ]
    pages_df = with_conflicting_columns(table(spark, "pages", rows))
    rules_df = create_local_dataframe(
        spark, RULES, "host string, path string, verdict string"
    )
    redirects_df = create_local_dataframe(
        spark,
        [*pairwise(REDIRECT_CHAIN), (None, REDIRECT_CHAIN[0])],
        "source string, target string",
    )
    return filter_urls(pages_df, rules_df, redirects_df).collect()


@pytest.mark.parametrize("case", CASES)
def test_verdict(judged, case):
    [row] = (row for row in judged if row.page_id == list(CASES).index(case))
    assert (row.verdict, row.rule, row.alias_rule) == CASES[case][2:]


def test_preserves_duplicate_pages_with_null_ids_in_one_alias_group(judged):
    counts = Counter(
        (row.verdict, row.alias_group) for row in judged if row.page_id is None
    )
    assert counts == {("block", "://bad.test/end"): 600}


def test_verdicts_match_reference_on_random_graph(spark):
    rng = random.Random(2)
    verdict_by_prefix = {
        "bad.test/": "block",
        "bad.test/press/": "allow",
        "free.test/": None,
    }
    prefixes = rng.choices(list(verdict_by_prefix), weights=[3, 1, 12], k=400)
    urls = [f"http://{prefix}{page_id}" for page_id, prefix in enumerate(prefixes)]
    links = [(page_id, rng.randrange(400)) for page_id in rng.sample(range(400), 220)]
    tags = {
        source: make_canonical_link_html(urls[target]) for source, target in links[::2]
    }
    pages_df = table(
        spark, "pages", [(n, url, tags.get(n)) for n, url in enumerate(urls)]
    )
    redirects = [(urls[source], urls[target]) for source, target in links[1::2]]

    groups = reference_connected_components(range(400), links)
    group_verdicts = {
        (groups[page_id], verdict_by_prefix[prefix])
        for page_id, prefix in enumerate(prefixes)
    }
    blocked = {
        group
        for group, verdict in group_verdicts
        if verdict == "block" and (group, "allow") not in group_verdicts
    }
    expected = [
        verdict_by_prefix[prefix]
        or ("block" if groups[page_id] in blocked else "allow")
        for page_id, prefix in enumerate(prefixes)
    ]
    rules_df = create_local_dataframe(
        spark, RULES, "host string, path string, verdict string"
    )
    result_df = filter_urls(
        pages_df,
        rules_df,
        create_local_dataframe(spark, redirects, "source string, target string"),
    )
    assert [row.verdict for row in result_df.orderBy("page_id").collect()] == expected


def test_allows_all_pages_when_rules_are_empty(spark):
    pages_df = table(spark, "pages", [(1, "http://bad.test/x", None)])
    rules_df = create_local_dataframe(
        spark, [], "host string, path string, verdict string"
    )
    assert filter_urls(pages_df, rules_df).first().verdict == "allow"
